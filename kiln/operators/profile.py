"""Per-group column profiles with an exact median that never buffers a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.windows import prefix_sums, split_by_size

# Keys with more rows than this are profiled by several tasks.
MOST_ROWS_AT_ONCE = 100_000


def unpivot_numeric(df: DataFrame, keys: list[str], columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (keys, column name, value as double) of the listed numeric columns."""
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(keys, columns, name, value)


def value_ranks(long: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Exact median and distinct count of the non-null ``value`` per group (mean of the two middle values for even counts).

    Equal values are counted first. The counts are summed up in value order over range partitions, so a
    huge group spans many tasks, and the values that hold the one or two middle positions give the median.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = prefix_sums(counts, groups, [value], ["_n"])
    sizes = placed.groupBy(*groups).agg(F.sum("_n").alias("_all"), F.count(F.lit(1)).alias("n_distinct"))
    upto = F.col("_n_before") + F.col("_n")
    holds = lambda position: (F.col("_n_before") <= position) & (position < upto)
    middle = holds(F.floor((F.col("_all") - 1) / 2)) | holds(F.floor(F.col("_all") / 2))
    return placed.join(sizes, groups).where(middle).groupBy(*groups).agg(F.avg(value).alias("median_value"), F.first("n_distinct").alias("n_distinct"))


def profile_columns(long: DataFrame, groups: list[str], value: str = "value", rows: DataFrame | None = None) -> DataFrame:
    """Mean, sample std, exact median, distinct count, min and max of ``value`` per group.

    ``long`` holds one row per (group, value), nulls included, so every group appears even
    when all its values are null (then every statistic is null except n_distinct = 0). ``rows`` are the rows that the values
    come from, with the first group column, and are counted to find its very frequent keys; by default those of ``long``.
    All other keys are shuffled once and profiled where they are.
    """
    v, key = F.col(value), groups[0]
    basic = [F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("std_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value")]
    columns = [*groups, "mean_value", "std_value", "median_value", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "min_value", "max_value"]
    few, many = split_by_size(long, key, MOST_ROWS_AT_ONCE, rows)
    # adding 0 makes one value of 0 and -0
    ranks = [F.percentile(v, 0.5).alias("median_value"), F.size(F.collect_set(v + F.lit(0.0))).alias("n_distinct")]
    # means are added up in the order of the rows, which collecting sets would change; both parts read the same shuffled rows
    few, found = few.repartition(key), None
    for part in (basic, ranks):
        part = few.groupBy(*groups).agg(*part)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    found = found.groupBy(*groups).agg(*[F.max(c).alias(c) for c in found.columns if c not in groups]).select(*columns)
    if many is None:
        return found
    return found.unionByName(many.groupBy(*groups).agg(*basic).join(value_ranks(many, groups, value), groups, "left").select(*columns))
