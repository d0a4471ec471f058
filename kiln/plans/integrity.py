"""Checks of the input tables as a whole, to run before the jobs that join them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kiln.sources.tables import read_table

# Every column that refers to another table, and the key it refers to.
REFERENCES = [
    ("account_flags.account_id", "accounts.account_id"),
    ("ledger.account_id", "accounts.account_id"),
    ("page_views.cust_wid", "bank_customers.cust_wid"),
    ("payments.cust_wid", "bank_customers.cust_wid"),
    ("train_authors.normal_data", "papers.paper_id"),
    ("train_authors.outliers", "papers.paper_id"),
    ("test_authors.papers", "papers.paper_id"),
    ("annotations.pn_num", "notes.pn_num"),
    ("annotations.feature_num", "concepts.feature_num"),
]


def missing_references(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: non-null values of the single column of ``source`` (or entries of its lists), those that the single column
    of ``target`` lacks, and how many different ones these are. Values are counted before they are joined."""
    value = F.col(source.columns[0])
    is_list = isinstance(source.schema[0].dataType, ArrayType)
    counts = source.select((F.explode(value) if is_list else value).alias("_v")).where("_v IS NOT NULL").groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    known = target.toDF("_v").distinct().withColumn("_known", F.lit(True))
    missing = F.col("_known").isNull()
    zero = F.lit(0).cast("bigint")
    return counts.join(known, "_v", "left").agg(
        F.coalesce(F.sum("_n"), zero).alias("n_values"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), zero).alias("n_missing"),
        F.count_if(missing).alias("n_missing_keys"),
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reference between the tables, with the number of values that point nowhere."""

    def column(name: str) -> DataFrame:
        table, col = name.split(".")
        return read_table(spark, data_dir, table).select(col)

    checks = [missing_references(column(s), column(t)).select(F.lit(s).alias("source"), F.lit(t).alias("target"), "*") for s, t in REFERENCES]
    return reduce(DataFrame.unionByName, checks)
