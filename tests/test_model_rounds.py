"""Boosting rounds of the account flag model: early stopping in every fold, and the saved trees."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.plans.risk_models import flag_model_rounds
from kiln.session import output_dir
from kiln.sources.ingest import dataset_tag


def test_rounds_of_every_fold(spark, small_dir):
    rows = flag_model_rounds(spark, small_dir, k=3, patience=2, max_rounds=5).collect()
    trees = spark.read.parquet(output_dir(spark, f"account_flags/{dataset_tag(small_dir)}") + "/rounds_model")
    saved = {r.fold: r.n for r in trees.groupBy("fold").agg(F.max("round").alias("n")).collect()}
    for fold in range(3):
        own = sorted((r for r in rows if r.fold == fold), key=lambda r: r.round)
        best = [r for r in own if r.best]
        assert [r.round for r in own] == list(range(1, len(own) + 1)) and len(best) == 1
        assert best[0].auc == max(r.auc for r in own) and len(own) == min(best[0].round + 2, 5)
        assert saved[fold] == best[0].round
