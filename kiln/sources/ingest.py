"""Typed ingest with quarantine: valid rows go to a clean table, the rest to a quarantine table with a reason.

Both tables are written with overwrite semantics to folders derived from the output root and
the input location, so a rerun - or a restart after a stop - replaces the previous attempt
instead of appending duplicates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import output_dir


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never overwrite each other."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column); ``reason`` is null for valid rows."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def ingest(
    spark: SparkSession,
    name: str,
    data_dir: str,
    clean: DataFrame,
    quarantine: DataFrame,
    partition_by: list[str] | None = None,
    out_root: str | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Write the clean and quarantine tables and return them read back, with the clean table's path."""
    root = out_root or output_dir(spark, f"{name}/{dataset_tag(data_dir)}")
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    write_table(clean, clean_path, partition_by)
    write_table(quarantine, quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path), clean_path
