"""Raw file formats that inputs arrive in - headed CSV, keyed JSON objects and Arrow IPC (Feather)
files - and headed CSV output. Every reader returns an ordinary DataFrame, so the jobs run the
same on these files as on Parquet.

All readers split work by file (Arrow files also by record batch), so many files read in parallel;
no reader gathers a whole table in one task or on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str, columns: list[str] | None = None,
             multiline: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV with an explicit schema applied by position (the header's own names are replaced).

    ``columns`` keeps a subset (the scan then parses only those). ``multiline`` reads quoted fields
    that hold line breaks, as free-text notes do; such files are parsed one file per task.
    An empty field is null, a quoted empty one is an empty text.
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("encoding", encoding)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\0")
        .option("mode", "PERMISSIVE")
        .schema(schema)
    )
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Headed CSV parts in the folder ``path`` (no index column), replacing what was there.

    Fields holding the delimiter, quotes or line breaks are quoted and surrounding white space is
    kept, so ``read_csv(multiline=True)`` reads text back unchanged.
    """
    out = df.select(*columns) if columns else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_keyed_json(spark: SparkSession, path: str, value_schema: StructType | str, key: str = "id") -> DataFrame:
    """Files of JSON objects ``{key value: record}`` become one row per key: (key, record fields...).

    A file holds either one object, possibly pretty-printed over many lines (read whole, so one file
    must stay under Spark's 2 GB string limit), or one complete object per line. A file is read per
    line when every non-blank line parses on its own, else as one object. Shard large inputs over
    many files, which read in parallel.
    """
    value_type = value_schema if isinstance(value_schema, str) else value_schema.simpleString()
    map_type = f"map<string,{value_type}>"
    text = spark.read.text(path, wholetext=True)
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda line: F.length(F.trim(line)) > 0)
    per_line = F.transform(lines, lambda line: F.from_json(line, map_type))
    objects = F.when(F.forall(per_line, lambda m: m.isNotNull()), per_line).otherwise(
        F.array(F.from_json(F.col("value"), map_type))
    )
    rows = text.select(F.explode(objects).alias("m")).select(F.explode("m").alias(key, "_rec"))
    return rows.select(key, "_rec.*")


def read_keyed_json_lines(spark: SparkSession, path: str, value_schema: str, key: str = "id") -> DataFrame:
    """One JSON object ``{key value: record}`` with an entry on each line becomes one row per key, as in read_keyed_json.

    The outer braces stand on lines of their own. Line breaks inside texts are escaped in JSON, so every line can be
    read alone, and an object of any size is split over many tasks. A line that is no entry fails the job.
    Values that are no records come as one column, ``value``.
    """
    line = F.trim("value")
    entry = F.concat(F.lit("{"), F.regexp_replace(line, r",\z", ""), F.lit("}"))
    entries = spark.read.text(path).where(~line.isin("", "{", "}"))
    parsed = F.from_json(entry, f"map<string,{value_schema}>", {"mode": "FAILFAST"})
    rows = entries.select(F.explode(parsed).alias(key, "value"))
    return rows.select(key, "value.*") if value_schema.startswith("struct") else rows


def open_stored(path: str):
    """Open a file for reading at any place: a local path, or an address of a store such as ``hdfs:``, ``s3a:`` or ``gs:``."""
    import pyarrow.fs as stores

    if path.startswith(("/", "file:")):
        return stores.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, name = stores.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return store.open_input_file(name)


def stored_files(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """(file, length) of the files below ``path`` whose names fit a pattern, listed by Spark without reading them."""
    return spark.read.format("binaryFile").option("pathGlobFilter", names).load(path).select(F.col("path").alias("file"), "length")


def read_arrow_files(spark: SparkSession, path: str, names: str = "*.{arrow,feather}") -> DataFrame:
    """Arrow IPC / Feather files: a file, a glob or a folder in any store that both Spark and Arrow can read.

    The driver reads one file's schema only. A first pass counts each file's record batches on the executors, and
    ``mapInArrow`` then reads one (file, batch) piece per row, so a large file spreads over many tasks.
    """
    import pyarrow as pa
    import pyarrow.ipc as ipc
    from pyspark.sql.pandas.types import from_arrow_schema

    listing = stored_files(spark, path, names).select("file")
    first = listing.agg(F.min("file"), F.count(F.lit(1))).first()
    if not first[1]:
        raise FileNotFoundError(f"no Arrow files at {path}")
    with open_stored(first[0]) as source:
        schema = from_arrow_schema(ipc.open_file(source).schema)

    def count_batches(batches):
        for batch in batches:
            counts = []
            for p in batch.column("file").to_pylist():
                with open_stored(p) as source:
                    counts.append(ipc.open_file(source).num_record_batches)
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(counts, pa.int32())], names=["file", "n"])

    pieces = (
        listing.repartition(min(first[1], 256)).mapInArrow(count_batches, "file string, n int")
        .select("file", F.explode(F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1))).alias("batch"))
    )
    pieces = pieces.repartition(F.col("file"), F.col("batch"))

    def read_pieces(batches):
        for batch in batches:
            for p, i in zip(batch.column("file").to_pylist(), batch.column("batch").to_pylist()):
                with open_stored(p) as source:
                    yield ipc.open_file(source).get_batch(i)

    return pieces.mapInArrow(read_pieces, schema)
