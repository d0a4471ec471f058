"""Account-risk jobs against their reference SQL, plus small hand-checked cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kiln.operators import profile
from kiln.plans import risk as R
from kiln.plans import risk_sql as S
from kiln.plans.integrity import reference_integrity
from kiln.plans.integrity_sql import REFERENCE_INTEGRITY_SQL
from kiln.sources.tables import read_table
from tests.oracle import assert_same, duck_connection

CASES = [
    (R.ledger_ingest, S.LEDGER_INGEST_SQL),
    (R.account_flow_totals, S.ACCOUNT_FLOW_TOTALS_SQL),
    (R.monthly_account_flows, S.MONTHLY_ACCOUNT_FLOWS_SQL),
    (R.account_channel_counts, S.ACCOUNT_CHANNEL_COUNTS_SQL),
    (R.account_column_profile, S.ACCOUNT_COLUMN_PROFILE_SQL),
    (R.account_code_profile, S.ACCOUNT_CODE_PROFILE_SQL),
    (R.flagged_counterparty_exposure, S.FLAGGED_COUNTERPARTY_EXPOSURE_SQL),
    (reference_integrity, REFERENCE_INTEGRITY_SQL),
    (R.ledger_time_parts, S.LEDGER_TIME_PARTS_SQL),
    (R.category_codes, S.CATEGORY_CODES_SQL),
    (R.integer_downcast_report, S.INTEGER_DOWNCAST_REPORT_SQL),
    (R.table_preview, S.TABLE_PREVIEW_SQL),
    (R.account_spine, S.ACCOUNT_SPINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


def test_one_sided_flows(spark):
    accounts = spark.createDataFrame([Row(account_id="a"), Row(account_id="b")])
    ledger = spark.createDataFrame([Row(account_id="a", direction=1, amount=10.0)])
    r = {x.account_id: x for x in R.flow_totals(accounts, ledger).collect()}
    assert r["a"].inflow_total == 10.0 and r["a"].outflow_total is None
    assert r["a"].flow_ratio is None and r["a"].flow_diff is None
    assert r["b"].inflow_total is None


def test_median_even_and_odd(spark):
    from kiln.operators.profile import value_ranks

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 10.0), ("a", 2.0), ("b", 5.0), ("b", None)], "g string, value double")
    got = {r.g: r.median_value for r in value_ranks(df, ["g"]).collect()}
    assert got == {"a": 2.5, "b": 5.0}


def test_category_counts_zero_fill_with_null_categories(spark):
    events = spark.createDataFrame(
        [("a", "X"), ("a", "X"), ("a", None), ("b", "Y"), ("c", None)], "account_id string, channel string"
    )
    got = {(r.account_id, r.channel): r.n_txn for r in R.category_counts(events, "account_id", "channel").collect()}
    assert got == {("a", "X"): 2, ("a", "Y"): 0, ("b", "X"): 0, ("b", "Y"): 1, ("c", "X"): 0, ("c", "Y"): 0}


def test_category_counts_empty_domain(spark):
    events = spark.createDataFrame([("a", None)], "account_id string, channel string")
    assert R.category_counts(events, "account_id", "channel").count() == 0


def test_category_counts_of_many_categories(spark):
    events = spark.range(12_000).selectExpr("if(id % 3 = 0, 'a', 'b') AS account_id", "concat('c', id) AS channel")
    got = R.category_counts(events, "account_id", "channel")
    assert got.groupBy("account_id").agg({"n_txn": "sum", "channel": "count"}).orderBy("account_id").collect() == [
        ("a", 4_000, 12_000), ("b", 8_000, 12_000)
    ]


def test_risk_features_hold_all_channels_of_every_account(spark, mid_dir):
    table = R.account_risk_features(spark, mid_dir).select("account_id", "n_txn", "channel_counts").collect()
    n_channels = read_table(spark, mid_dir, "ledger").where("channel IS NOT NULL").select("channel").distinct().count()
    assert {len(r.channel_counts) for r in table} == {n_channels}
    assert all(sum(r.channel_counts) <= (r.n_txn or 0) for r in table) and any(sum(r.channel_counts) for r in table)


def test_compact_ledger_keeps_every_value(spark):
    rows = [("t1", 1, 300, "A"), ("t2", 0, 5, None), ("t3", 0, None, "B")]
    ledger = spark.createDataFrame(rows, "txn_id string, direction int, counterparty_name_len int, channel string")
    table, report = R.compact(ledger)
    assert dict(table.dtypes) == {"txn_id": "string", "direction": "tinyint", "counterparty_name_len": "smallint", "channel_A": "tinyint", "channel_B": "tinyint"}
    assert sorted(map(tuple, table.collect()), key=str) == [("t1", 1, 300, 1, 0), ("t2", 0, 5, 0, 0), ("t3", 0, None, 0, 1)]
    assert {r.column_name: r.bytes_saved for r in report.collect()} == {"direction": 9, "counterparty_name_len": 4, "channel": -4}


def test_keys_spread_over_tasks_have_the_same_profile(spark, monkeypatch):
    """Groups of even and odd size, with nulls, repeats and both zeros; one group has nulls alone."""
    zero = F.when(F.col("id") % 6 == 0, F.lit(-0.0)).when(F.col("id") % 6 == 3, F.lit(0.0))
    value = F.when((F.col("id") % 5 != 0) & (F.col("id") < 70), F.coalesce(zero, F.col("id") * 17 % 23 / 2))
    long = spark.range(75).select(F.floor(F.sqrt("id")).alias("k"), F.lit("x").alias("c"), value.alias("value")).where("k < 8 OR value IS NULL")
    read = lambda: sorted(tuple(r) for r in profile.profile_columns(long, ["k", "c"]).select("k", "n_distinct", "median_value", "min_value", "max_value").collect())
    want = read()
    found = profile.profile_columns(long, ["k", "c"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall("- Exchange .*REPARTITION_BY_COL", plan)) == 1
    monkeypatch.setattr(profile, "MOST_ROWS_AT_ONCE", 4)
    assert read() == want
