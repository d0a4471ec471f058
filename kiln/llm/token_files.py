"""Documents in flat token files that have no index, found by their end-of-document tokens.

Files of any size are read in blocks: a task seeks to its blocks' byte ranges and searches each for separators at once.
A document may reach over any number of blocks: a prefix scan over the blocks of a file, which sees two numbers of each,
hands every block the end of the last document before it and the number of documents so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.sources.files import open_stored, stored_files

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8


def _ends(separator: int, dtype: str, block_tokens: int):
    """For each block the places in the file just after its separators, and after the last token of the file."""

    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, closed = [], []
            for file, block, last in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "last"))):
                with open_stored(file) as source:
                    content = source.read_at(block_tokens * width, block * block_tokens * width)
                tokens = np.frombuffer(content, dtype, len(content) // width)
                found = np.flatnonzero(tokens == separator) + 1
                whole = not last or not len(tokens) or tokens[-1] == separator
                ends.append((block * block_tokens + np.append(found, [] if whole else [len(tokens)]).astype(np.int64)).tolist())
                closed.append(bool(whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(ends, pa.list_(pa.int64())), pa.array(closed)],
                ["file", "block", "ends", "closed"],
            )

    return run


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, doc, first_token, n_tokens) of every document in the token files below ``path``, separators not counted.

    ``dtype`` is the tokens' NumPy type. Tokens after the last separator are a document too; an empty file has none, and
    bytes at a file's end that make no whole token are left out.
    """
    width = np.dtype(dtype).itemsize
    step = block_bytes // width * width
    files = stored_files(spark, path)
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // (step * BLOCKS_PER_TASK) + 1
    last = F.greatest(F.ceil(F.floor(F.col("length") / width) * width / step), F.lit(1)) - 1
    blocks = files.select("file", last.alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks = blocks.select("file", "block", (F.col("block") == F.col("n")).alias("last")).repartition(tasks)
    found = stored(blocks.mapInArrow(_ends(separator, dtype, step // width), "file string, block long, ends array<long>, closed boolean"))
    found = found.where(F.size("ends") > 0)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("file", "block", F.element_at("ends", -1).alias("end"), F.size("ends").alias("n")).select(
        "file", "block", "n", F.coalesce(F.max("end").over(before), F.lit(0)).alias("begin"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs")
    )
    ended = found.join(scanned, ["file", "block"]).select("file", "closed", "begin", "docs", "n", "ends", F.posexplode("ends").alias("k", "end"))
    first = F.when(F.col("k") == 0, F.col("begin")).otherwise(F.get("ends", F.col("k") - 1))
    open_end = (~F.col("closed") & (F.col("k") == F.col("n") - 1)).cast("int")
    return ended.select(
        "file", (F.col("docs") + F.col("k")).alias("doc"), first.alias("first_token"), (F.col("end") - first - 1 + open_end).alias("n_tokens")
    )
