"""Idempotent upserts of streaming aggregate updates into partitioned Parquet tables.

Stateful streaming aggregation emits, per micro-batch, the current absolute value of every
changed key. Replacing those keys in the target is therefore safe to repeat: a micro-batch
replayed after a failure writes the same values again. Only the partitions touched by the
batch are rewritten (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import path_exists


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partition: str) -> list:
    """Replace rows of ``batch``'s keys in the table at ``path``, rewriting only touched partitions.

    Keys are matched null-safely. Returns the touched partition values: one for each folder that is
    rewritten, all of which Spark's driver lists for the write anyway.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if path_exists(spark, path):
        current = spark.read.parquet(path).where(F.col(partition).isin(touched))
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = current.join(batch.select(*keys), cond, "left_anti") if keys else current.limit(0)
        merged = kept.unionByName(batch.select(*current.columns))
    else:
        merged = batch
    # the rewritten partitions are read above: materialise once so the write does not read what it replaces
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    return touched
