"""Parsers of raw text fields on very long, escaped and malformed input."""

from __future__ import annotations

import ast
import time

from pyspark.sql import functions as F

from kiln.functions.literals import parse_list_literal
from kiln.functions.text import nonspace_tokens, word_runs
from kiln.functions.times import clock_seconds, minute_date


def test_list_literals_of_any_length_and_with_all_escapes(spark):
    texts = [
        repr(["x" * 1_000_000]), repr(["\\'" * 20_000, "b"]), repr(["a"] * 20_000), "[]", "['a', ]", "['a'", "['a' 'b']", "['a']\n",
        r"""['\xa0\x41 € \U0001F600 \101\0', "it's \"q\" \\n \n\t\r\a\b\f\v", '\q\
joined', '']""",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    got = {r.k: r.v for r in df.select("k", parse_list_literal("t").alias("v")).collect()}
    invalid = {5, 6, 7}
    assert all(got[k] is None for k in invalid)
    import warnings

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # the unknown escape is there on purpose
        assert all(got[k] == ast.literal_eval(t) for k, t in enumerate(texts) if k not in invalid)


def test_times_with_a_line_break_are_invalid(spark):
    df = spark.createDataFrame([("2024-01-02 03:04", "01:02:03"), ("2024-01-02 03:04\n", "01:02:03\n")], "m string, c string")
    rows = df.select(minute_date("m").isNotNull().alias("m"), clock_seconds("c").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(True, 3723), (False, None)]


def test_tokens_of_a_very_long_note(spark):
    text = "ab  cé\n" * 50_000 + "end"
    df = spark.createDataFrame([(text,), ("",), (None,), (" a",)], "t string").coalesce(1)
    began = time.time()
    long, empty, null, short = (r.t for r in df.select(nonspace_tokens("t").alias("t")).collect())
    assert time.time() - began < 60
    assert len(long) == 100_001 and empty == null == [] and [tuple(t) for t in short] == [("a", 1, 2)]
    assert all(text[t.start : t.end] == t.token for t in long[:: 997]) and long[-1].end == len(text)


def test_letter_numbers_are_word_characters(spark):
    row = spark.createDataFrame([("unit Ⅳa b",)], "t string").select(word_runs("t").alias("w")).first()
    assert row.w == ["unit", "Ⅳa"]
