"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kiln.llm import phrases


def plainly(rows: list[tuple], least: int) -> set[tuple]:
    found = set()
    for lang in {r[0] for r in rows}:
        f = Counter()
        for _, text in (r for r in rows if r[0] == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
        total = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            score, k = min((1000 * a * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and b >= a and inside(q) for q, b in often.items()):
                found.add((lang or "und", " ".join(p), a, f[p[:k]], f[p[k:]], total, score))
    return found


def texts(rng: random.Random) -> list[tuple]:
    common = ["in the name of", "New york City hall", "é è", "as a matter of fact we", "x"]
    rows = []
    for k in range(400):
        words = " ".join(rng.choice([*"abcdefghij", "The", rng.choice(common)]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None]), re.sub(" ", lambda m: rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " , "]), words)))
    return rows + rows[:30] + [("en", None), ("de", ""), ("de", " \n."), ("en", "a " * 300), ("en", "b\x1cc \x00 d")]


@pytest.mark.parametrize("period, block_bytes, shard", [(48, 8 << 20, 4_000_000), (3, 500, 200), (1, 3000, 4_000_000)])
def test_collocations_against_plain_counts(spark, monkeypatch, period, block_bytes, shard):
    plain = phrases.parse
    monkeypatch.setattr(phrases, "SHARD_PAIRS", shard)
    rows = texts(random.Random(period))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = phrases.collocations(docs, least=12).select("lang", "phrase", "a", "l", "r", "n", "score").collect()
    expected = plainly(rows, 12)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50
    assert plain([b"a b c d e f g h i"], period)[0]


@pytest.mark.parametrize("period", [1, 2, 5, 48])
def test_every_phrase_begins_in_one_chunk(period):
    rng = random.Random(period)
    rows = [" ".join(rng.choice("abc.") for _ in range(rng.randint(0, 50))).encode() for _ in range(60)]
    chunks, n = phrases.parse(rows, period)
    got = Counter()
    for chunk, times in zip(chunks, n.tolist()):
        words = chunk.split()
        for k in range(len(words) - phrases.OVERLAP):
            got[b" ".join(words[k : k + 5])] += times
    expected = Counter()
    for words in map(phrases._tokens, rows):
        expected.update(b" ".join(words[k : k + 5]) for k in range(len(words) - phrases.OVERLAP))
    assert got == expected


def test_ranks_and_empty_tables(spark, folders):
    docs = spark.createDataFrame([("en", "to be or not to be. so be it")] * 5, "lang string, text string")
    best = phrases.best_collocations(docs, top=2, least=5).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in best] == [(1, "so be it"), (2, "to be or not to")]
    for name in ("odd", "empty"):
        assert phrases.best_collocations(spark.read.parquet(f"{folders[name]}/documents.parquet"), 10, 10_000).count() == 0
