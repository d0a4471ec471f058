"""What the corpus operators share: stored intermediates, whole-text access in Arrow batches, word counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kiln.session import checkpoint_root

# ASCII capitals to small letters; all other bytes of a UTF-8 text stay.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# ASCII white space as UTF-8 bytes: exactly what bytes.split() and bytes.strip() treat as blank.
BLANK = b" \t\n\x0b\x0c\r"

# Makes Spark delete the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written copy.

    Later steps read it instead of computing it again, and lost executors lose nothing. With ``free_shuffles`` the
    shuffle files that led to it go at once, for steps that send much; ``df`` itself should not be used again then.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return documents with the columns they came with, whatever these are called.

    While the operator works, all columns but those that operators read have other names, so none can clash with its own.
    """

    @wraps(operator)
    def run(docs: DataFrame, *rest, **options) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source") else f"column_{k}" for k, c in enumerate(docs.columns)]
        return operator(docs.toDF(*names), *rest, **options).toDF(*docs.columns)

    return run


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes``; a longer single text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.concatenate(([0], np.cumsum(sizes)[:-1])) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space in a whole text; 0 for a null."""
    return pa.array([len(t.split()) for t in utf8(texts)], pa.int64())
