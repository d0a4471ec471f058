"""Truncated SVD against NumPy, TF-IDF rules and word-vector properties."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F


def _matrix(spark, m=120, n=40, seed=0):
    rng = np.random.default_rng(seed)
    x = (rng.random((m, n)) < 0.15) * rng.random((m, n))
    rows = [(f"d{i:03d}", f"t{j:03d}", float(x[i, j])) for i in range(m) for j in range(n) if x[i, j] != 0]
    return x, spark.createDataFrame(rows, "doc string, term string, weight double")


def _cluster_sentences(spark, n=400, seed=5):
    """Sentences drawn from two page groups that never share a sentence."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        group = "a" if i % 2 else "b"
        rows.append((i, [f"{group}{int(p)}" for p in rng.integers(0, 6, size=8)]))
    return spark.createDataFrame(rows, "sid int, pages array<string>").repartition(4).orderBy("sid")


def test_bigrams_read_their_text_once(spark):
    """An expression inside a lambda runs again for every word, which takes time with the square of a text's length."""
    from kiln.functions import text

    made_up = spark.range(1).select(F.repeat(F.lit("ab cd "), 20_000).alias("t"))
    began = time.monotonic()
    assert made_up.select(F.size(text.with_bigrams(text.word_runs("t"))).alias("n")).first().n == 79_999
    assert time.monotonic() - began < 60
    short = spark.createDataFrame([("ab cd ef",), ("ab",), ("",), (None,)], "t string")
    assert [r.x for r in short.select(text.with_bigrams(text.word_runs("t")).alias("x")).collect()] == [["ab", "cd", "ef", "ab cd", "cd ef"], ["ab"], [], None]
