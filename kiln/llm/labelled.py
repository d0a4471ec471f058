"""A bounded sample of labelled texts to fit small classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; -1 for a null id, so such rows are in no held-out part."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(-1)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, learn: Column) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents that ``learn`` admits, chosen by a hash of their id.

    The chosen (doc_id, label) pairs are broadcast: ``max_rows`` bounds them at 16 bytes each. An id with
    two different labels is left out.
    """
    clean = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
        .where(F.col("_label") == F.col("_most")).select("doc_id", "_label").where(learn)
    )
    chosen = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("_label").alias(label))
