"""Small tables that the corpus tests build themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, key string"


def prose(rng: random.Random, n: int) -> str:
    """Made-up words in sentences."""
    return " ".join("".join(rng.choice("aeioubcdfghlmnprst") for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


def odd_rows() -> list[tuple]:
    """Made-up documents: nulls everywhere, empty and long texts, repeated rows and ids, and columns that operators use too."""
    rng = random.Random(5)
    rows = [(k, prose(rng, 60 + k), "en", f"s{k % 4}", 10, None, "x") for k in range(40)]
    long = prose(rng, 30_000)
    rows += [
        (40, None, None, None, None, None, None), (41, "", "en", "s0", 0, 7, "y"), (42, " \n\t ", "en", None, 3, 7, "y"),
        (None, prose(rng, 70), "en", "s1", 1, 1, None), (43, long, "en", "s2", 1, 1, None), (44, "x" * 50_000, "en", "s2", 1, 1, None),
        (45, "1 " * 5_000, "en", "s3", 1, 1, None), (46, "Éa b – “ç”", "fr", "s3", 1, 1, None),
    ]
    return rows + [rows[3]] * 3 + [(5, prose(rng, 80), "en", "s1", 9, 9, "z")]


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """A folder with odd tables and one with empty tables."""
    rows = odd_rows()
    labels = [(r[0], k % 2, (k // 2) % 2) for k, r in enumerate(rows)] + [(999, None, None), (None, 1, 1)]
    pages = [(1, "HTTP://A.Example.org/es/x?q", "<html>"), (2, None, None), (3, "no address", "<a>"), (4, "http://b.net", "")]
    items = [(1, rows[0][1]), (2, None), (3, ""), (None, rows[1][1]), (4, "word")]
    found = {}
    for name in ("odd", "empty"):
        folder = tmp_path_factory.mktemp(name)
        for table, data, schema in (
            ("documents", rows, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
            ("pages", pages, "page_id long, url string, html string"), ("benchmark", items, "item_id long, text string"),
        ):
            spark.createDataFrame(data, schema).where(F.lit(name == "odd")).coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
        found[name] = str(folder)
    return found
