"""Continuously maintained views and distinct pages per customer and calendar day.

Page views are read as a file stream. Rows whose time does not parse go to a quarantine sink
with a reason. Valid rows feed a stateful count per (customer, day, page); each micro-batch
upserts the changed counts into a page-level table partitioned by day, then recomputes the
day rows of the touched days from it. Late rows for earlier days simply update their day.
Progress and state live in checkpoint folders, so a restart resumes without losing or
double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import times
from kiln.session import output_dir
from kiln.sources.ingest import dataset_tag
from kiln.sources.tables import path_exists, read_table, stream_path
from kiln.streaming.upsert import upsert_partitions

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files in one micro-batch, so that a backlog is worked off in few large batches.
FILES_PER_BATCH = 1_000


def _use_rocksdb(spark: SparkSession) -> None:
    """Large per-key state belongs in RocksDB rather than the JVM heap (a no-op once state exists)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_daily_views(spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    _use_rocksdb(spark)
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    tagged = raw.withColumn("view_date", times.minute_date("acs_tm"))

    bad = tagged.where(F.col("view_date").isNull()).select(
        "cust_wid", "page_id", "acs_tm",
        F.when(F.col("acs_tm").isNull(), "acs_tm is null").otherwise("acs_tm is not yyyy-MM-dd HH:mm").alias("reason"),
    )
    q_bad = (bad.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoints/quarantine")
             .trigger(availableNow=True).start(f"{root}/quarantine"))

    counts = tagged.where(F.col("view_date").isNotNull()).groupBy("cust_wid", "view_date", "page_id").agg(
        F.count(F.lit(1)).alias("n_views")
    )
    pages_path, days_path = f"{root}/day_pages", f"{root}/daily_views"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        batch = changed.persist()  # several actions read it; the stateful aggregate runs once
        if not batch.isEmpty():
            update_days(batch)
        batch.unpersist()

    def update_days(batch: DataFrame) -> None:
        touched = upsert_partitions(batch, pages_path, ["cust_wid", "view_date", "page_id"], "view_date")
        pages = batch.sparkSession.read.parquet(pages_path).where(F.col("view_date").isin(touched))
        days = pages.groupBy("cust_wid", "view_date").agg(
            F.sum("n_views").cast("bigint").alias("n_views"), F.count("page_id").alias("n_pages")
        )
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("view_date").parquet(days_path)

    q = (counts.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{root}/_checkpoints/day_pages").trigger(availableNow=True).start())
    q.awaitTermination()
    q_bad.awaitTermination()
    if not path_exists(spark, days_path):  # no valid row has arrived yet
        return spark.createDataFrame([], "cust_wid string, view_date date, n_views bigint, n_pages bigint")
    return spark.read.parquet(days_path).select("cust_wid", "view_date", "n_views", "n_pages")


def daily_view_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain (customer, day) view and distinct-page counts from ``page_views`` read as a stream."""
    schema = read_table(spark, data_dir, "page_views").schema
    root = root or output_dir(spark, f"streams/daily_views/{dataset_tag(data_dir)}")
    return run_daily_views(spark, stream_path(spark, data_dir, "page_views"), schema, root)
