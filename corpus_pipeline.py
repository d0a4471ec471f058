"""From raw documents to a training mix: reject junk, drop near-duplicates and test items, mask personal data, mix sources.

Every stage takes (spark, docs, data_dir) and returns documents with their own columns, whatever these are called; the next
one reads what it wrote. Empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import decision_list, mixing, phrase_index, pii, simhash
from kiln.llm.common import documents
from kiln.session import scratch_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the fixed limits or the learned quality rules reject, null and empty texts among them."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return decision_list.without_rejected(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, and one row of those that are repeated.

    Texts without words are near-duplicates of each other. A row with a null id stays only if its group has no other.
    """
    return simhash.one_of_each(docs, shingle=4, radius=4)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which five percent or more is text of benchmark items; those without words stay."""
    return phrase_index.without_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null and empty texts stay as they are, and so do repeated rows."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources at target weights does.

    Null is a source like any other. Repeated rows are drawn one by one.
    """
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_items),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to what the one before has written to the shared folder."""
    docs, folder = documents(spark, data_dir), scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
