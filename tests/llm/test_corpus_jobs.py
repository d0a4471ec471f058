"""Every corpus job on odd rows and on empty tables, and the pipeline from end to end."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import queries
from tests.llm.conftest import odd_rows, prose

JOBS = [
    queries.personal_data, queries.language_model_scores, queries.benchmark_overlap, queries.near_duplicate_groups,
    queries.toxicity_scores, queries.quality_scores, queries.page_verdicts, queries.quality_rules, queries.source_mix, queries.without_repeats,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_one_row_for_each_row(spark, folders, job):
    rows = job(spark, folders["odd"]).collect()
    assert len(rows) == (4 if job is queries.page_verdicts else len(odd_rows()))
    assert job(spark, folders["empty"]).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, folders):
    out = corpus_pipeline.run(spark, folders["odd"])
    assert out.columns == spark.read.parquet(folders["odd"] + "/documents.parquet").columns
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0 not in ids  # its text is a benchmark item
    assert not ids & {40, 41, 42, 44, 45}  # too short, or one word over and over
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_columns_named_like_their_own(spark, folders, name, stage):
    rng = random.Random(2)
    docs = spark.createDataFrame([(k, prose(rng, 60), f"s{k % 2}") for k in range(12)] + [(3, None, None)], "doc_id long, text string, source string")
    extra = ["_row", "_repeat", "_rules", "_stats", "_mix", "_copy", "_copies", "_doc", "_spans", "spans", "row", "key", "fp", "root", "a.b"]
    docs = docs.select(*[(F.col("doc_id") * 100 + k).alias(c) for k, c in enumerate(extra)], "*")
    out = stage(spark, docs, folders["odd"])
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[k] == r["doc_id"] * 100 + k for r in rows for k in range(len(extra)))
