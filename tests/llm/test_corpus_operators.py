"""Operators over whole corpora against brute force on small ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kiln.llm import mixing, ngram_trie, phrase_index, simhash, token_files, url_filter
from kiln.llm.common import SHUFFLE_CLEANUP, stored
from kiln.llm.components import components
from tests.llm.conftest import prose


def linked(n: int, edges) -> list[int]:
    root = list(range(n))
    for a, b in edges:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_freed_shuffles_leave_the_stored_rows(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    kept = stored(spark.range(50).repartition(4, "id").groupBy((F.col("id") % 5).alias("k")).count(), free_shuffles=True)
    assert {r.k: r["count"] for r in kept.collect()} == dict.fromkeys(range(5), 10)
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(40)] + [(50, k) for k in range(51, 80)] + [(90, 90)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    rng.shuffle(edges)
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    root = linked(200, edges)
    assert got == {k: root[k] for e in edges for k in e if root[k] < k}


@pytest.mark.parametrize("tile", [8, 4096])
def test_links_keep_every_component(spark, tile):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-(2**62), 2**62, 60)
    prints = [int(seeds[k % 60]) ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 4), replace=False)) for k in range(400)]
    prints = sorted({*prints, 0, 3, -1})
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, tile).collect()
    place = {p: k for k, p in enumerate(prints)}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4]
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in found)
    assert linked(len(prints), [(place[r.a], place[r.b]) for r in found]) == linked(len(prints), near)


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_linked_fingerprints_share_a_key(spark, radius):
    rng = np.random.default_rng(radius)
    pairs = []
    for a in rng.integers(-(2**63), 2**63 - 1, 60).tolist():
        flips = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        pairs.append((a, int(np.uint64((a ^ flips) & (2**64 - 1)).astype(np.int64))))
    keys = lambda c: F.array(*simhash._keys(F.col(c), radius))
    shared = spark.createDataFrame(pairs, "a long, b long").select(F.arrays_overlap(keys("a"), keys("b")).alias("x"))
    assert all(r.x for r in shared.collect())


def test_comparisons_grow_slower_than_all_pairs(spark):
    rng = np.random.default_rng(5)
    prints = spark.createDataFrame([(int(p),) for p in rng.integers(-(2**63), 2**63 - 1, 8000)], "fp long")
    sizes = prints.select(F.explode(F.array(*simhash._keys(F.col("fp"), 4))).alias("key")).groupBy("key").count()
    compared = sizes.select(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert compared < 8000 * 7999 / 2 / 50_000


def test_fingerprints_against_plain_counts():
    rng = random.Random(6)
    for n in (0, 1, 3, 4, 5, 90):
        words = [rng.choice(["Aa", "b", "\u00c9", "c,"]) for _ in range(n)]
        small = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        shingles = [" ".join(small[k : k + 4]) for k in range(max(n - 3, 1))] if n else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        plain = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(" \t".join(words).encode(), 4) & (2**64 - 1) == plain


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(7)
    text = prose(rng, 400)
    rows = [(3, text, 1), (2, text + " more", 2), (9, prose(rng, 300), 3), (9, prose(rng, 300), 4), (2, text + " more", 2), (None, text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root long")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.root for r in kept.collect()) == [2, 3, 4]


def test_phrases_against_plain_search(spark):
    rng = random.Random(8)
    draw = lambda n: " ".join(rng.choice("aa bb cc D-d é9".split()) for _ in range(n))
    docs, items = [(k, draw(rng.randint(0, 60))) for k in range(60)] + [(70, None)], [(k, draw(rng.randint(0, 9))) for k in range(20)]
    found = phrase_index.find_items(
        phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string")),
        spark.createDataFrame(items, "item_id long, text string"), window=5, slack=0,
    )
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in found.collect():
        text, hit, ids = words(dict(docs)[row.doc_id]), set(), set()
        for item, phrase in ((i, words(t)) for i, t in items):
            for w in (phrase[k : k + 5] for k in range(max(len(phrase) - 5, 0) + 1) if phrase):
                for k in (k for k in range(len(text)) if text[k : k + len(w)] == w):
                    hit |= set(range(k, k + len(w)))
                    ids.add(str(item))
        assert (row.n_words, row.n_hit, row.items) == (len(text), len(hit), sorted(ids))


def test_proximity_allows_words_in_between():
    places = lambda text, phrase: [np.array([k for k, w in enumerate(text.split()) if w == p]) for p in phrase.split()]
    assert phrase_index.phrase_starts(places("a x b y c a b c", "a b c"), 2).tolist() == [0, 5]
    assert phrase_index.phrase_starts(places("a x b y c a b c", "a b c"), 1).tolist() == [5]
    assert phrase_index.phrase_starts(places("a x b y c a b c", "a b c")).tolist() == [5]


def test_elias_fano_reads_and_finds():
    rng = np.random.default_rng(0)
    for n, top in ((1, 9), (50, 60), (3000, 2**48), (70_000, 2**30)):
        values = np.unique(rng.integers(0, top, n).astype(np.uint64))
        coded = ngram_trie.EliasFano(values)
        assert (coded[np.arange(len(values))] == values).all()
        asked = np.concatenate((values, rng.integers(0, top, 500).astype(np.uint64)))
        place = np.minimum(np.searchsorted(values, asked), len(values) - 1)
        assert (coded.find(asked) == np.where(values[place] == asked, place, -1)).all()


@pytest.mark.parametrize("shard_tokens, order", [(4_000_000, 2), (150, 2), (4_000_000, 3), (60, 4)])
def test_language_model_against_plain_counts(spark, shard_tokens, order):
    rng = random.Random(9)
    rows = [(k, " ".join(rng.choice("the of And to in x y z".split() + [prose(rng, 1)]) for _ in range(rng.randint(0, 50)))) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_trie.score_texts(docs, F.col("doc_id") % 4 != 0, 3.0, shard_tokens, order).collect()}
    tokens = {k: t.lower().split() + ["\n"] for k, t in rows}
    # contexts that reach before a text's start are filled up
    context = lambda words, i, n: tuple((["\n"] * n + words)[i : i + n])
    one, grams, contexts = Counter(), Counter(), Counter()
    for k in (k for k in tokens if k % 4):
        one.update(tokens[k])
        for n in range(1, order):
            for i, w in enumerate(tokens[k]):
                grams[context(tokens[k], i, order)[order - n :], w] += 1
                contexts[context(tokens[k], i, order)[order - n :]] += 1
    n, v, unknown = one.total(), len(one), (sum(c == 1 for c in one.values()) + 1) / (one.total() + 2)
    for k, words in tokens.items():
        base, score = sum(math.log10((one[w] + 1) / (n + v + 1)) for w in words), 0.0
        for i, w in enumerate(words):
            p = (1 - unknown) * one[w] / n if one[w] else unknown
            for size in range(1, order):
                before = context(words, i, order)[order - size :]
                p = (grams[before, w] + 3 * p) / (contexts[before] + 3)
            score += math.log10(p)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in one for w in words), n)
        assert got[k].base_score == pytest.approx(base) and abs(got[k].score - score) <= 0.021 * (order - 1) * len(words)


def test_blocks_ask_only_shards_that_hold_their_words():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "learn": [True, False], "text": ["a b c a", "d"]})
    block = next(ngram_trie._encode(iter([texts]))).to_pylist()[0] | {"block": 0}
    batch = pa.RecordBatch.from_pylist([block])
    assert sum(b.num_rows for b in ngram_trie._ask_words(10_000)(iter([batch]))) <= 5
    assert sum(b.num_rows for b in ngram_trie._ask_grams([{}, {}], 10_000)(iter([batch]))) <= 7


def test_document_lengths_over_block_edges(spark, tmp_path):
    rng, expected = np.random.default_rng(1), defaultdict(list)
    for name, sizes, closed in (("a", [0, 3, 40, 0, 17, 1], True), ("b", [100, 5], False), ("c", [], True)):
        parts = [np.append(rng.integers(1, 9, n), 0) for n in sizes]
        flat = np.concatenate([np.zeros(0), *parts]).astype("<u2")
        (tmp_path / name).write_bytes((flat if closed else flat[:-1]).tobytes())
        expected[name] = sizes
    # eight tokens fill a block; the odd byte after them is no token
    (tmp_path / "d").write_bytes(np.ones(8, "<u2").tobytes() + b"\1")
    expected["d"] = [8]
    rows = token_files.document_lengths(spark, str(tmp_path), 0, "<u2", block_bytes=16).collect()
    got = defaultdict(dict)
    for r in rows:
        got[r.file.rsplit("/", 1)[1]][r.doc] = (r.first_token, r.n_tokens)
    for name, sizes in expected.items():
        starts = np.cumsum([0] + [n + 1 for n in sizes])[:-1].tolist() if sizes else []
        assert got[name] == dict(enumerate(zip(starts, sizes)))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "c", None, "d"])) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sizes(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        source = rows[r.doc_id][2]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    level, total = set(), 1.5 * sum(sizes.values())
    for source, size in sizes.items():
        assert abs(taken[source] - target[source]) <= 60 and target[source] <= 2 * size + 1e-6
        if target[source] < 2 * size - 1e-6:
            level.add(round(target[source] / weight[source], 6))
    assert len(level) == 1 and sum(target.values()) == pytest.approx(total)


def test_targets_against_sharing_the_excess_step_by_step(spark):
    rng = random.Random(9)
    for n in (1, 2, 5, 9):
        sizes = {f"s{k}": rng.choice([0, 1, 40, 900, 10_000]) for k in range(n)} | {None: 70}
        weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sizes)}
        target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
        while left > 1e-9:
            below = [s for s in sizes if target[s] < 2 * sizes[s]]
            shares = {s: left * weight[s] / sum(weight[x] for x in below) for s in below}
            left = 0.0
            for s, more in shares.items():
                left += max(target[s] + more - 2 * sizes[s], 0.0)
                target[s] = min(target[s] + more, 2.0 * sizes[s])
        rows = spark.createDataFrame([(str(s), s, size) for s, size in sizes.items()], "key string, source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows, [5, 2, 1], 1.5, 2.0).collect()}
        assert got == pytest.approx(target)


def test_equal_rows_are_drawn_one_by_one(spark):
    rows = [(1, "w " * 50, "a")] * 100 + [(k, "w " * 50, "b") for k in range(2, 102)] + [(2, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sizes(docs.withColumn("_copy", F.lit(1))).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.mix_sizes(docs.repartition(7)).collect())
    taken = sum(r.taken for r in got if r.doc_id == 1)
    assert abs(taken - next(r.target for r in got if r.doc_id == 1)) <= 50
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'a'").count() * 50 == taken


def test_aliases_share_a_verdict_and_allow_wins(spark):
    link = lambda to: f'<head><link rel="canonical" href="{to}"></head>'
    pages = [
        (1, "https://bad.com/x/1", ""), (2, "http://mirror.net/a", link("https://www.bad.com/x/1.html")),
        (3, "http://other.net/b", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a/">'),
        (4, "http://both.net/c", link("http://bad.com/x/2")), (5, "http://both.net/c?ref=1", link("http://good.com/")), (6, "http://alone.net", ""),
    ]
    policy = [("block", "bad.com", "/x"), ("allow", "good.com", "/")]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), policy).collect()}
    assert got == {1: ("bad.com/x", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_every_link_of_a_page_counts_and_queries_tell_pages_apart(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://a.net/one", canonical.format("http://a.net/one") + refresh.format("http://bad.com/x/1")),
        (2, "http://b.net/dir/old.html", refresh.format("new.html")), (3, "http://b.net/dir/new", canonical.format("//bad.com/x/2")),
        (4, "http://c.net/view?id=1", canonical.format("http://bad.com/x/3")), (5, "http://c.net/view?id=2", ""),
        (6, "http://c.net/view?utm_source=mail&id=1", ""), (7, "http://c.net/p/q/r", canonical.format("../../view?id=1&amp;utm_medium=x")),
        (8, "http://d.net/", '<base href="http://bad.com/x/">' + canonical.format("4")), (9, "http://e.net/", canonical.format("mailto:x@bad.com")),
        (10, "http://f.net", refresh.format("?id=3")), (11, "http://f.net/?id=3", canonical.format("http://bad.com/y/../x/5")),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(table, [("block", "bad.com", "/x")]).collect()}
    assert {k for k, v in got.items() if v == "allow"} == {5, 9} and len(got) == 11
