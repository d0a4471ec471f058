"""Distributed positions: global 0-based row index and index within groups.

A window without a partition clause runs on one task. Instead, rows are range-sorted (the
range partitioner splits even a single huge group over many tasks), each task numbers its own
rows through ``monotonically_increasing_id`` (partition id in the upper bits, row number in the
lower 33 bits), and a per-partition count table - one row per partition, so bounded by the
partition count - gives each partition its offset.

The numbered rows are checkpointed (written once to the shared checkpoint folder) before
they are counted and joined: the range partitioner samples with a per-run seed and adaptive
execution may coalesce partitions differently per run, so two evaluations of the same sort
need not agree on partition numbers. Reading one written copy makes the index exact and also
keeps it stable when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column | str], out: str = "idx") -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order ``order``.

    Ties in ``order`` get distinct, arbitrary positions, so pass a unique key as the last column.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = (
        numbered.withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a global window here is bounded by the partition count
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def index_within_groups(df: DataFrame, groups: list[str], order: list[Column | str], out: str = "idx") -> DataFrame:
    """Add ``out``: 0-based position of each row inside its group under ``order``.

    Uses the global index over (groups, order) minus the group's first position. The group
    start table is joined as adaptive execution sees fit: broadcast if its bytes are few, else
    shuffled, with a hot group's partition split.
    """
    indexed = global_index(df, [*groups, *order], out="_gidx")
    starts = indexed.groupBy(*groups).agg(F.min("_gidx").alias("_gstart"))
    return (
        indexed.join(starts, groups, "inner")
        .withColumn(out, F.col("_gidx") - F.col("_gstart"))
        .drop("_gidx", "_gstart")
    )


def snake_fold(rank: Column, k: int = 5) -> Column:
    """Deal ranks 0, 1, 2, ... to folds 0..k-1, then k-1..0, and so on (size-balanced group folds)."""
    block = F.floor(rank / k)
    pos = rank % k
    return F.when(block % 2 == 0, pos).otherwise(F.lit(k - 1) - pos).cast("int")
