"""Clinical-note span jobs against their reference SQL, plus hand-checked span rules."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kiln.functions.literals import parse_list_literal
from kiln.plans import spans as P
from kiln.plans import spans_sql as S
from tests.oracle import assert_same, duck_connection

CASES = [
    (P.annotation_ingest, S.ANNOTATION_INGEST_SQL),
    (P.annotation_spans, S.ANNOTATION_SPANS_SQL),
    (P.span_coverage, S.SPAN_COVERAGE_SQL),
    (P.annotation_offset_check, S.ANNOTATION_OFFSET_CHECK_SQL),
    (P.concept_text_normalize, S.CONCEPT_TEXT_NORMALIZE_SQL),
    (P.note_whitespace_flatten, S.NOTE_WHITESPACE_FLATTEN_SQL),
    (P.note_normalize, S.NOTE_NORMALIZE_SQL),
    (P.concept_annotation_counts, S.CONCEPT_ANNOTATION_COUNTS_SQL),
    (P.token_labels, S.TOKEN_LABELS_SQL),
    (P.token_budget, S.TOKEN_BUDGET_SQL),
    (P.span_examples, S.SPAN_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


def test_list_literals(spark):
    df = spark.createDataFrame(
        [("['0 2;8 13', '3 8']",), ('["it\'s", \'a\']',), ("[]",), ("['0 2'",), (None,)], "s string"
    )
    got = [r.p for r in df.select(parse_list_literal("s").alias("p")).collect()]
    assert got == [["0 2;8 13", "3 8"], ["it's", "a"], [], None, None]


def test_masked_examples_rates(spark, mid_dir):
    m = P.masked_note_examples(spark, mid_dir)
    stats = m.agg(F.avg(F.col("label").isNotNull().cast("double")).alias("chosen")).first()
    assert abs(stats.chosen - 0.15) <= 0.01
    again = P.masked_note_examples(spark, mid_dir)
    assert m.exceptAll(again).count() == 0
