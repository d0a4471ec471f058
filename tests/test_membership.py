"""Paper-membership jobs against their reference SQL, plus properties of the learned vectors."""

from __future__ import annotations

import numpy as np
import pytest

from kiln.plans import membership as M
from kiln.plans import membership_sql as S
from tests.oracle import assert_same, duck_connection

CASES = [
    (M.membership_pairs, S.MEMBERSHIP_PAIRS_SQL),
    (M.coauthor_overlap, S.COAUTHOR_OVERLAP_SQL),
    (M.membership_class_balance, S.MEMBERSHIP_CLASS_BALANCE_SQL),
    (M.paper_ingest, S.PAPER_INGEST_SQL),
    (M.paper_text_features, S.PAPER_TEXT_FEATURES_SQL),
    (M.membership_group_ratios, S.MEMBERSHIP_GROUP_RATIOS_SQL),
    (M.author_group_folds, S.AUTHOR_GROUP_FOLDS_SQL),
    (M.standardized_pair_features, S.STANDARDIZED_PAIR_FEATURES_SQL),
    (M.org_centroid_distance, S.ORG_CENTROID_DISTANCE_SQL),
    (M.abstract_line_corpus, S.ABSTRACT_LINE_CORPUS_SQL),
    (M.abstract_tokens, S.ABSTRACT_TOKENS_SQL),
    (M.title_tokens, S.TITLE_TOKENS_SQL),
    (M.author_org_text, S.AUTHOR_ORG_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql, digits=8)
