"""Window-style operators written so that one huge group never lands in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

# Keys with more rows than this are spread over several tasks; keys are counted in so many groups by their hash.
MOST_ROWS_OF_KEY = 1_000_000
SIZE_GROUPS = 65_536


def event_gaps(
    df: DataFrame, key: str, epoch: str, out: str = "gap", tiebreak: list | None = None, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``out`` = seconds since the key's previous event in time order, null for its first event.

    The lag runs in windows partitioned by (key, time bucket), so a hot key is spread over its
    buckets; the first event of a bucket is then completed from the last time of the key's
    previous non-empty bucket (a small per-bucket table). Rows sharing a time get gap 0 after
    the first; ``tiebreak`` (columns or sort expressions) decides which of them is first, which
    matters only to features that look at other columns of the row. Rows with a null ``epoch``
    get a null gap and do not take part.
    """
    bucket = F.floor(F.col(epoch) / bucket_seconds)
    timed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(epoch, *(tiebreak or []))
    with_lag = timed.withColumn("_prev", F.when(F.col(epoch).isNotNull(), F.lag(epoch).over(w)))
    last_per_bucket = (
        timed.where(F.col(epoch).isNotNull())
        .groupBy(key, "_bucket")
        .agg(F.max(epoch).alias("_bmax"))
    )
    prev_bucket = last_per_bucket.select(
        key, "_bucket", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_bucket")).alias("_pbmax")
    )
    joined = with_lag.join(prev_bucket, [key, "_bucket"], "left")
    gap = F.col(epoch) - F.coalesce(F.col("_prev"), F.col("_pbmax"))
    return joined.withColumn(out, gap.cast("bigint")).drop("_bucket", "_prev", "_pbmax")


def split_by_size(df: DataFrame, key: str, most: int | None = None, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``df`` as two parts by ``key``: rows whose keys have few enough rows for one task each, and the others, if there are any.

    Rows are counted by a hash of their key, so little is shuffled, and a key with more than ``most`` rows always lies in
    the second part. ``rows`` are counted instead of ``df`` if they are given. The first part can be shuffled by ``key`` once and then sorted, numbered and summed up where it is.
    """
    place = F.pmod(F.xxhash64(key), F.lit(SIZE_GROUPS))
    counts = (df if rows is None else rows).groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    large = [r.place for r in counts.where(F.col("n") > (MOST_ROWS_OF_KEY if most is None else most)).select("place").collect()]
    return (df.where(~place.isin(large)), df.where(place.isin(large))) if large else (df, None)


def gaps_of_small_keys(df: DataFrame, key: str, epoch: str, out: str = "gap", tiebreak: list | None = None) -> DataFrame:
    """``event_gaps`` for keys that fit into one task, with a single shuffle by ``key``."""
    before = F.lag(epoch).over(Window.partitionBy(key).orderBy(F.col(epoch).asc_nulls_first(), *(tiebreak or [])))
    return df.withColumn(out, (F.col(epoch) - before).cast("bigint"))


def group_stat(df: DataFrame, group: list[str], exprs: dict[str, Column]) -> DataFrame:
    """Per-group aggregates attached to every row of the group.

    Written as an aggregate plus a join instead of a window: the aggregate combines partially
    before the shuffle and the join can be split by adaptive skew handling, whereas a window
    would sort a hot group inside one task.
    """
    stats = df.groupBy(*group).agg(*[e.alias(name) for name, e in exprs.items()])
    return df.join(stats, group, "left")


def prefix_sums(df: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each value column: the sum of that column over the rows of the same
    group that come earlier in ``order`` (ascending, nulls first). Rows must be unique in (group, order).

    A range-partitioned sort on (group, order) spreads even a hot group over many partitions. Each
    row gets its running sum inside its (group, partition) cell, and an offset - the group's totals in
    earlier partitions - comes from a table with one row per (group, partition) cell.
    """
    checkpoint_root(df.sparkSession)
    sorted_ = df.orderBy(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    cell = [*group, "_part"]
    local_w = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sorted_.select("*", *[F.coalesce(F.sum(v).over(local_w), F.lit(0)).alias(f"_{v}_local") for v in values])
    totals = sorted_.groupBy(*cell).agg(*[F.sum(v).alias(f"_{v}_cell") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*cell, *[F.coalesce(F.sum(f"_{v}_cell").over(earlier), F.lit(0)).alias(f"_{v}_offset") for v in values])
    lo, of = local.alias("_l"), offsets.alias("_o")
    joined = lo.join(of, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_o.{c}")) for c in cell])
    return joined.select(*[F.col(f"_l.{c}") for c in df.columns],
                         *[(F.col(f"_o._{v}_offset") + F.col(f"_l._{v}_local")).alias(f"{v}_before") for v in values])


def average_rank(df: DataFrame, group: list[str], score: str, out: str) -> DataFrame:
    """Ascending 1-based rank of ``score`` within ``group``; ties share their mean rank; null stays null.

    Rows are counted per (group, score), ranks come from skew-safe prefix sums of those counts and
    are joined back, so no task sorts a whole group.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(*group, score).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, group, [score], ["_c"]).select(
        *group, score, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).cast("double").alias(out)
    )
    left, right = df.alias("_d"), ranked.alias("_r")
    cond = [F.col(f"_d.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in group] + [F.col(f"_d.{score}") == F.col(f"_r.{score}")]
    return left.join(right, cond, "left").select(*[F.col(f"_d.{c}") for c in df.columns], F.col(f"_r.{out}"))
