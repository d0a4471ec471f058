"""Repeated passages against a plain search through all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kiln.llm import repeats
from kiln.llm.blocks import numbered, pack_numbers, ranges, read_numbers, same_windows
from tests.llm.conftest import odd_rows


def plainly(rows: list[tuple], window: int) -> list[tuple]:
    last = float("inf")
    words = [(last if d is None else d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first: dict[tuple, float] = {}
    for d, w in words:
        for k in range(len(w) - window + 1):
            first[tuple(w[k : k + window])] = min(first.get(tuple(w[k : k + window]), last), d)
    out = []
    for (d, _), (key, w) in zip(rows, words):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < key for j in range(window)}
        out.append((d, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


def passages(rng: random.Random) -> list[tuple]:
    draw = lambda n: [rng.choice("a b c dd é A x1".split()) for _ in range(n)]
    shared = [draw(rng.randint(3, 30)) for _ in range(6)]
    rows = []
    for k in range(150):
        parts = [draw(rng.randint(0, 12)) + rng.choice(shared) for _ in range(rng.randint(0, 4))]
        rows.append((k if k % 11 else None, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rng.shuffle(rows)
    return [*rows, rows[0], (3, "a " * 40), (4, "a " * 50), (5, None), (6, "")]


@pytest.mark.parametrize("window, bucket_bytes", [(13, 16 << 20), (5, 400), (2, 3000), (1, 3000)])
def test_words_of_repeated_windows_go(spark, window, bucket_bytes):
    rows = passages(random.Random(window))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in repeats.remove_repeats(docs, window, bucket_bytes).collect()]
    assert sorted(got, key=repr) == sorted(plainly(rows, window), key=repr)


def test_popular_minimisers_are_dealt_again_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    rng = random.Random(2)
    opening = "this page is licensed to all readers of the world under the same terms as before".split()
    rows = [(k, " ".join([*(rng.choice("aeiou") + str(rng.randrange(999)) for _ in range(15)), *opening])) for k in range(300)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 13, 2000).collect()
    assert sorted(map(tuple, got)) == plainly(rows, 13)
    assert sum(r.n_removed for r in got) >= 299 * len(opening)


def test_odd_and_empty_documents(spark, folders):
    rows = [(r[0], r[1]) for r in odd_rows()]
    read = lambda name: spark.read.parquet(f"{folders[name]}/documents.parquet")
    assert sorted(map(tuple, repeats.remove_repeats(read("odd")).collect()), key=repr) == sorted(plainly(rows, 13), key=repr)
    assert repeats.remove_repeats(read("empty")).count() == 0


def test_windows_with_equal_keys_are_compared_whole():
    codes = np.random.default_rng(4).integers(0, 3, 500)
    starts = np.arange(490)
    for key in (None, np.zeros(490, np.uint64)):
        same = same_windows(codes, starts, 4, key)
        pairs = {(int(s), tuple(codes[k : k + 4].tolist())) for k, s in enumerate(same)}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_packed_numbers_and_ranges():
    values = np.array([5, -3, 2**62, 0, 0, 7])
    assert (read_numbers(pack_numbers(values, "<i8"), "<i8") == values).all() and len(read_numbers(pack_numbers(values[:0], "<i8"), "<i8")) == 0
    assert ranges(np.array([4, 9, 1]), np.array([2, 0, 3])).tolist() == [4, 5, 1, 2, 3]
    assert numbered([b"b", b"a", b"b"], 3)[0].tolist() == [0, 1, 0]
