"""Running signed payment totals per customer, upserted as payments arrive.

A stateful streaming aggregate per customer (row count, sums of non-negative and negative
amounts, latest parseable time) emits changed customers each micro-batch; they replace their
rows in a target table bucketed by a hash of the customer key, rewriting only touched buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import times
from kiln.session import output_dir
from kiln.sources.ingest import dataset_tag
from kiln.sources.tables import path_exists, read_table, stream_path
from kiln.streaming.daily_views import FILES_PER_BATCH, _use_rocksdb
from kiln.streaming.upsert import upsert_partitions

BUCKETS = 64


def run_payment_balances(spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    _use_rocksdb(spark)
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    amt = F.col("trx_amt")
    totals = raw.groupBy("cust_wid").agg(
        F.count(F.lit(1)).alias("n_trx"),
        F.sum(F.when(amt >= 0, amt)).alias("pos_sum"),
        F.sum(F.when(amt < 0, amt)).alias("neg_sum"),
        F.max(times.minute_timestamp("trx_tm")).alias("last_tm"),
    )
    path = f"{root}/balances"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        batch = changed.withColumn("bucket", F.pmod(F.xxhash64("cust_wid"), F.lit(BUCKETS))).persist()
        if not batch.isEmpty():
            upsert_partitions(batch, path, ["cust_wid"], "bucket")
        batch.unpersist()

    q = (totals.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{root}/_checkpoints/balances").trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, path):  # no payment has arrived yet
        return spark.createDataFrame([], totals.schema)
    return spark.read.parquet(path).select("cust_wid", "n_trx", "pos_sum", "neg_sum", "last_tm")


def payment_balance_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain per-customer payment totals from ``payments`` read as a stream."""
    schema = read_table(spark, data_dir, "payments").schema
    root = root or output_dir(spark, f"streams/payment_balances/{dataset_tag(data_dir)}")
    return run_payment_balances(spark, stream_path(spark, data_dir, "payments"), schema, root)
