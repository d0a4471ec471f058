"""Phrases whose words occur together far more often than their parts would by chance, counted over a prefix-free parse.

Texts are cut wherever four tokens in a row have a hash that is a multiple of PERIOD, and each chunk runs on over the four
tokens of the next cut. Cuts depend on content alone, so copied text gives the same chunks: these form a dictionary with
frequencies, and phrases are counted once in each distinct chunk, times its frequency. A phrase of up to five words that
begins before a chunk's last four tokens lies whole within it, and one that begins later is the next chunk's.

A phrase is frequent only if all its word pairs are. Blocks of the dictionary ask for the frequent pairs first, and count
longer phrases only where these follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.blocks import mixed, numbered, pack_numbers, pack_text, packed_rows, read_numbers, read_text, rolled, same_windows, word_hashes
from kiln.llm.common import LOWER, stored, text_blocks, utf8

LONGEST = 5
OVERLAP = LONGEST - 1
PERIOD = 48
BLOCK_BYTES = 8 << 20
# Word pairs, with repeats from block to block, that one shard adds up.
SHARD_PAIRS = 4_000_000
# Stands for a punctuation mark or line end, which no phrase crosses; no UTF-8 text has this byte.
BREAK = b"\xff"
BREAKS = LOWER.translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10))

CHUNK = "lang string, chunk binary, n long"
BLOCK = "lang string, chunks binary, n binary, words long, pairs long"
QUESTION = "shard long, block long, pairs binary, n binary"
ANSWER = "block long, pairs binary"
COUNT = "lang string, phrase string, size int, n long"


def _tokens(text: bytes) -> list[bytes]:
    """Words and breaks of a text, closed by as many breaks as chunks overlap; nothing if it has no word."""
    words = text.translate(BREAKS).replace(BREAK, b" " + BREAK + b" ").split()
    return words + [BREAK] * OVERLAP if words else []


def parse(texts: list[bytes], period: int = PERIOD) -> tuple[list[bytes], np.ndarray]:
    """The distinct chunks of the texts, their tokens joined by one space, and how often each occurs."""
    streams = [s for s in map(_tokens, texts) if s]
    if not streams:
        return [], np.zeros(0, np.int64)
    flat = list(chain.from_iterable(streams))
    ends = np.cumsum([len(s) for s in streams])
    codes, terms = numbered(flat, len(flat))
    keys = mixed(rolled(word_hashes(terms)[codes], np.arange(len(flat) - OVERLAP + 1), OVERLAP))
    cut = np.zeros(len(flat) + 1, bool)
    cut[: len(keys)] = keys % np.uint64(period) == 0
    for k in range(1, OVERLAP + 1):
        cut[ends - k] = False
    cut[0] = cut[ends] = True
    begin = np.flatnonzero(cut)
    begin, after = begin[:-1], begin[1:]
    after = np.where(np.isin(after, ends), after, after + OVERLAP)
    edges = np.concatenate(([0], np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)))
    joined = b" ".join(flat)
    number, chunks = numbered((joined[a:b] for a, b in zip(edges[begin].tolist(), (edges[after] - 1).tolist())), len(begin))
    return chunks, np.bincount(number)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        texts, langs = utf8(block.column("text")), block.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            chunks, n = parse([t for t, own in zip(texts, langs) if own == lang])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(chunks), pa.string()), "chunk": pa.array(chunks, pa.binary()), "n": n})


class Chunks:
    """The tokens of many distinct chunks, with the frequency of each where a phrase that begins there is counted."""

    def __init__(self, lang: str, chunks: list[bytes], n: np.ndarray) -> None:
        tokens = b" ".join(chunks).split()
        self.codes, self.terms = numbered(tokens, len(tokens))
        ends = np.cumsum([c.count(b" ") + 1 for c in chunks])
        self.weight = np.repeat(n, np.diff(ends, prepend=0))
        for k in range(1, OVERLAP + 1):
            self.weight[ends - k] = 0
        self.word = self.codes != (self.terms.index(BREAK) if BREAK in self.terms else -1)
        inside = self.word[:-1] & self.word[1:]
        inside[ends[:-1] - 1] = False
        self.pairs = np.flatnonzero(inside)
        seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
        # 48 bits are enough to tell which pairs may be frequent; the phrases found are counted by their words
        self.keys = mixed(rolled(word_hashes(self.terms)[self.codes], self.pairs, 2) ^ seed) >> np.uint64(16)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the dictionary's rows into blocks of one language."""
    held: dict[str, list] = {}

    def packed(lang: str) -> pa.RecordBatch:
        _, chunks, n = held.pop(lang)
        n = np.array(n, np.int64)
        c = Chunks(lang, chunks, n)
        return pa.RecordBatch.from_pydict({
            "lang": [lang], "chunks": [pack_text(b"\n".join(chunks))], "n": [pack_numbers(n, "<i8")],
            "words": [int(c.weight[c.word].sum())], "pairs": [len(np.unique(c.keys))],
        })

    for batch in batches:
        for lang, chunk, n in zip(*(c.to_pylist() for c in batch.columns)):
            own = held.setdefault(lang, [0, [], []])
            own[0] += len(chunk)
            own[1].append(chunk)
            own[2].append(n)
            if own[0] >= BLOCK_BYTES:
                yield packed(lang)
    for lang in list(held):
        yield packed(lang)


def _opened(row: dict) -> Chunks:
    return Chunks(row["lang"], read_text(row["chunks"]).split(b"\n"), read_numbers(row["n"], "<i8"))


def _ask(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packed_rows(batches):
            c = _opened(row)
            keys, place = np.unique(c.keys, return_inverse=True)
            n = np.bincount(place, c.weight[c.pairs], minlength=len(keys)).astype(np.int64)
            # shards are ranges of the sorted keys
            shard = (keys >> np.uint64(16)) * np.uint64(shards) >> np.uint64(32)
            for own in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(shard)) + 1) if len(keys) else []:
                yield pa.RecordBatch.from_pydict({
                    "shard": shard[own[:1]].astype(np.int64), "block": [row["block"]],
                    "pairs": [pack_numbers(keys[own], "<u8")], "n": [pack_numbers(n[own], "<i8")],
                })

    return run


def _answer(least: int):
    def run(asked: pa.Table) -> pa.Table:
        """Those of each block's pairs that occur ``least`` times or more in all blocks."""
        pairs = [read_numbers(v, "<u8") for v in asked.column("pairs").to_pylist()]
        n = np.concatenate([read_numbers(v, "<i8") for v in asked.column("n").to_pylist()])
        keys = np.concatenate(pairs)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        often = keys[order[starts[np.add.reduceat(n[order], starts) >= least]]]
        found = [pack_numbers(p[np.isin(p, often)], "<u8") for p in pairs]
        return pa.table({"block": asked.column("block"), "pairs": pa.array(found, pa.binary())})

    return run


def _count(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Words of a block, and phrases of frequent pairs, with their counts."""
    row = block.to_pylist()[0]
    c = _opened(row)
    often = np.concatenate([np.zeros(0, "<u8"), *(read_numbers(v, "<u8") for v in answers.column("pairs").to_pylist())])
    going = np.zeros(len(c.codes) + LONGEST, bool)
    going[c.pairs] = np.isin(c.keys, often)
    frequent = going.copy()
    phrases, sizes, counts = [], [], []
    for size in range(1, LONGEST + 1):
        if size > 2:
            going[: len(c.codes)] &= frequent[size - 2 : len(c.codes) + size - 2]
        at = np.flatnonzero((c.word if size == 1 else going[: len(c.codes)]) & (c.weight > 0))
        same = same_windows(c.codes, at, size)
        first = np.unique(same, return_index=True)[1]
        phrases += [b" ".join([c.terms[k] for k in c.codes[p : p + size].tolist()]) for p in at[first].tolist()]
        sizes.append(np.full(len(first), size, np.int32))
        counts.append(np.bincount(same, c.weight[at]).astype(np.int64))
    return pa.table({
        "lang": pa.array([row["lang"]] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
        "size": np.concatenate(sizes), "n": np.concatenate(counts),
    })


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of one to five words that occur ``least`` times or more, and (lang, words).

    Phrases are counted within pieces between the marks . , ; : ! ? and line ends, in lower case (A-Z only), overlaps
    included. A null language is ``und``, a null text has no words.
    """
    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_parse, CHUNK)
    dictionary = parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))
    blocks = stored(dictionary.mapInArrow(_pack, BLOCK).withColumn("block", F.monotonically_increasing_id()))
    shards = (blocks.agg(F.sum("pairs")).first()[0] or 0) // SHARD_PAIRS + 1
    answers = blocks.mapInArrow(_ask(shards), QUESTION).groupBy("shard").applyInArrow(_answer(least), ANSWER)
    counted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_count, COUNT)
    frequent = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(frequent), blocks.groupBy("lang").agg(F.sum("words").alias("words"))


def _big(name: str) -> str:
    return f"cast({name} as decimal(38, 0))"


def collocations(docs: DataFrame, least: int = 100) -> DataFrame:
    """Phrases of two to five words that hold together, with the cut that explains each best.

    Returns lang, phrase, a (its count), l and r (the counts of its two parts), n (the language's words) and score, the
    whole part of 1000 * a * n / (l * r): a thousand times what chance would give. Of all cuts the lowest score counts, and
    of equal ones the first. A phrase is left out if a longer one around it, of at most five words, is as frequent.
    """
    counts, words = phrase_counts(docs, least)
    counts = counts.withColumn("parts", F.split("phrase", " "))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", "parts", F.col("n").alias("a"))
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    cuts = phrases.join(words, "lang").select(
        "lang", "phrase", "a", F.col("words").alias("n"), "parts", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select("lang", "phrase", "a", "n", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr(f"{_big('1000')} * {_big('a')} * {_big('n')} div ({_big('l')} * {_big('r')})")
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("best"))
    inner = phrases.where("size > 2").select(
        "lang", "a", "parts", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).select("lang", "a", "parts", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    held = best.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("best.a")))
    return held.select("lang", "phrase", *[F.col(f"best.{c}").alias(c) for c in ("a", "l", "r", "n", "score")])


def best_collocations(docs: DataFrame, top: int, least: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then alphabet, ranked from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return collocations(docs, least).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
