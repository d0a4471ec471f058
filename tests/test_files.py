"""Round trips through the raw file formats: CSV (including multi-line notes), keyed JSON and Arrow files."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.ipc as ipc
from pyspark.sql import functions as F

from kiln.sources.files import read_arrow_files, read_csv, read_keyed_json, read_keyed_json_lines, write_csv
from kiln.sources.tables import read_table
from tests.oracle import spark_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_multiline_notes(spark, small_dir):
    notes = read_table(spark, small_dir, "notes")
    path = os.path.join(_scratch(), "notes_csv")
    write_csv(notes, path)
    back = read_csv(spark, path, notes.schema, multiline=True)
    assert spark_rows(back) == spark_rows(notes)
    assert back.where(F.col("pn_history").contains("\n")).count() > 0


def test_csv_schema_renames_by_position_and_subsets(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger").select("txn_id", "account_id", "amount")
    path = os.path.join(_scratch(), "ledger_csv")
    write_csv(ledger, path)
    back = read_csv(spark, path, "id string, acct string, amt double", columns=["acct", "amt"])
    assert back.columns == ["acct", "amt"]
    assert spark_rows(back) == spark_rows(ledger.select("account_id", "amount"))


def test_keyed_json_whole_object_and_lines(spark):
    # made-up paper records for the test
    records = {
        "p1": {"title": "A study", "year": "2001", "authors": [{"name": "A. B", "org": "X"}, {"name": "C", "org": ""}]},
        "p2": {"title": "Ünïcode, \"quoted\"", "year": "", "authors": []},
        "p3": {"title": "Line\nbreak", "year": "1999", "authors": [{"name": "D", "org": "Y"}]},
        "p4": {"title": "Second line object", "year": "2020", "authors": [{"name": "E", "org": "Z"}]},
    }
    root = _scratch()
    with open(os.path.join(root, "whole.json"), "w", encoding="utf-8") as f:
        json.dump({k: records[k] for k in ("p1", "p2")}, f, ensure_ascii=False, indent=2)
    with open(os.path.join(root, "lines.json"), "w", encoding="utf-8") as f:
        for k in ("p3", "p4"):
            f.write(json.dumps({k: records[k]}) + "\n")
    schema = "struct<title:string,year:string,authors:array<struct<name:string,org:string>>>"
    got = read_keyed_json(spark, root, schema, key="paper_id")
    assert got.columns == ["paper_id", "title", "year", "authors"]
    rows = {r.paper_id: (r.title, r.year, [(a.name, a.org) for a in r.authors]) for r in got.collect()}
    assert rows == {k: (v["title"], v["year"], [(a["name"], a["org"]) for a in v["authors"]]) for k, v in records.items()}


def test_arrow_files_split_by_batch(spark, small_dir):
    views = read_table(spark, small_dir, "page_views")
    table = pa.Table.from_pandas(views.toPandas(), preserve_index=False)
    root = _scratch()
    half = table.num_rows // 2
    for name, part in (("a.arrow", table.slice(0, half)), ("b.feather", table.slice(half))):
        with pa.OSFile(os.path.join(root, name), "wb") as sink, ipc.new_file(sink, part.schema) as writer:
            for batch in part.to_batches(max_chunksize=500):
                writer.write_batch(batch)
    with pa.OSFile(os.path.join(root, "c.arrow"), "wb") as sink, ipc.new_file(sink, table.schema):
        pass  # a file with a schema and no record batches
    back = read_arrow_files(spark, root)
    assert back.columns == views.columns
    assert spark_rows(back) == spark_rows(views)


def test_keyed_json_with_an_entry_on_each_line(spark, tmp_path):
    (tmp_path / "papers.json").write_text('{\n"a": {"title": "x, {\\n}", "year": null},\n"b": {"title": "", "year": "2001"}\n}\n')
    rows = read_keyed_json_lines(spark, str(tmp_path), "struct<title:string,year:string>", key="paper_id").collect()
    assert sorted(map(tuple, rows)) == [("a", "x, {\n}", None), ("b", "", "2001")]


def test_csv_keeps_line_breaks_quotes_and_blanks(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "a\nb", " tab\t ", 'say ""hi"", \\"x\\', "", "\\", '"', "\r", "\n"]
    body = "\n".join(['"k","t"'] + ['%d,"%s"' % (k, t.replace('"', '""')) for k, t in enumerate(texts)]) + "\n"
    (tmp_path / "notes.csv").write_bytes(body.encode())
    rows = read_csv(spark, str(tmp_path), "k int, t string", multiline=True).orderBy("k").collect()
    assert [r.t for r in rows] == texts
