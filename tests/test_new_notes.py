"""Notes without annotations are tagged for the concepts of their case."""

from __future__ import annotations

import re

from kiln.plans import risk
from kiln.sources.tables import read_table


def test_account_features_profile_codes_of_counterparties_and_times(spark, small_dir):
    table = risk.account_risk_features(spark, small_dir)
    profile = {(r.account_id, r.column_name): r for r in risk.account_code_profile(spark, small_dir).collect()}
    rows = table.collect()
    for r in rows:
        for c in ("counterparty", "txn_date", "txn_time"):
            p = profile.get((r.account_id, c))
            assert (r[f"{c}_code_mean"], r[f"{c}_code_max"]) == ((p.mean_value, p.max_value) if p else (None, None))
    assert rows
