"""Removal of passages that an earlier document already has, wherever they stand in a text.

A passage is repeated if some window of its words also starts in a document with a smaller id. To find these, windows
are not written one by one: consecutive windows that share a minimiser (their least three-word hash) travel as one packed
string to the minimiser's bucket. Equal windows have equal minimisers, so a bucket sees all copies of its windows; it
sorts them, compares them word by word, and tells each block of texts the smallest id that holds each window.

A block sends equal strings once, so copies of a passage cost little however many there are. A minimiser that very many
different strings share (all the ways into a popular passage) is dealt out again, each of its windows by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.blocks import mixed, numbered, pack_numbers, pack_text, packed_rows, ranges, read_numbers, read_text, rolled, same_windows, word_hashes
from kiln.llm.common import stored, text_blocks, utf8

WINDOW = 13
GRAM = 3
BLOCK_BYTES = 8 << 20
# Bytes of packed strings that one bucket has at a time, before compression.
BUCKET_BYTES = 16 << 20
# Blocks that show which minimisers are too frequent for one bucket. They decide how work is dealt, never what is found.
PROBED_BLOCKS = 100
# At most this many minimisers are dealt out again; any that is left has less than a millionth of all windows.
MOST_DEALT = 1 << 20
# Stands for a missing id: after all others.
LAST = np.iinfo(np.int64).max

BLOCK = "doc_ids array<long>, texts binary, size long"
QUESTION = "bucket long, block long, strings binary, at binary, low binary, high binary"
ANSWER = "block long, at binary, low binary"
KEPT = "doc_id long, text string, n_words long, n_removed long"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        texts = b"\n".join(b" ".join(t.split()) for t in utf8(block.column("text")))
        yield pa.RecordBatch.from_pydict({
            "doc_ids": pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())), "texts": [pack_text(texts)], "size": [len(texts)],
        })


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Strings:
    """The words of a block, and the packed strings that hold its windows.

    String k begins at word ``begin[k]``, holds ``size[k]`` windows and equals the distinct string ``number[k]``.
    """

    def __init__(self, texts: list[bytes], doc_ids: np.ndarray, window: int, dealt: np.ndarray) -> None:
        self.words = [t.split() for t in texts]
        flat = list(chain.from_iterable(self.words))
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        self.doc_ids = doc_ids[self.doc]
        ends = np.cumsum(sizes)[self.doc]
        self.windows = np.flatnonzero(np.arange(len(flat)) + window <= ends)
        if not len(self.windows):
            self.begin = self.size = self.number = self.first = self.key = self.windows
            self.distinct: list[bytes] = []
            return
        codes, words = numbered(flat, len(flat))
        hashes = word_hashes(words)[codes]
        gram = min(GRAM, window)
        grams = mixed(rolled(hashes, np.arange(len(flat) - gram + 1), gram))
        key = _least(grams, window - gram + 1)[self.windows]
        alone = np.isin(key, dealt)
        key[alone] = mixed(rolled(hashes, self.windows[alone], window))
        new = alone | (np.diff(key, prepend=~key[:1]) != 0) | (np.diff(self.windows, prepend=-2) != 1)
        runs = np.flatnonzero(new)
        self.begin, self.size = self.windows[runs], np.diff(np.append(runs, len(key)))
        edges = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)
        joined = b" ".join(flat)
        cuts = zip((edges[self.begin] - np.array([len(w) for w in words])[codes[self.begin]] - 1).tolist(), (edges[self.begin + self.size + window - 2] - 1).tolist())
        self.number, self.distinct = numbered((joined[a:b] for a, b in cuts), len(runs))
        self.first = np.unique(self.number, return_index=True)[1]
        self.key = key[runs][self.first]


def _opened(row: dict, window: int, dealt: np.ndarray) -> Strings:
    ids = np.array([LAST if d is None else d for d in row["doc_ids"]], np.int64)
    return Strings(read_text(row["texts"]).split(b"\n"), ids, window, dealt)


def _shares(window: int, least: float):
    """The minimisers that more than ``least`` of a block's different strings have, and their shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packed_rows(batches):
            keys, n = np.unique(_opened(row, window, np.zeros(0, np.uint64)).key, return_counts=True)
            often = (n > 1) & (n > least * n.sum())
            yield pa.RecordBatch.from_pydict({"key": keys[often].astype(np.uint64).view(np.int64), "share": n[often] / max(n.sum(), 1)})

    return run


def _ask(window: int, buckets: int, dealt: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in packed_rows(batches):
            s = _opened(row, window, dealt)
            low, high = np.full(len(s.distinct), LAST), np.full(len(s.distinct), np.iinfo(np.int64).min)
            np.minimum.at(low, s.number, s.doc_ids[s.begin])
            np.maximum.at(high, s.number, s.doc_ids[s.begin])
            bucket = (mixed(s.key.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            at = s.begin[s.first]
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[own[:1]], "block": [row["block"]], "strings": [pack_text(b"\n".join([s.distinct[k] for k in own]))],
                    "at": [pack_numbers(at[own], "<i8")], "low": [pack_numbers(low[own], "<i8")], "high": [pack_numbers(high[own], "<i8")],
                })

    return run


def _answer(window: int):
    def run(asked: pa.Table) -> pa.Table:
        """For each window that a document of a block shares with an earlier one: the smallest id that has it."""
        parts = [read_text(s).split(b"\n") for s in asked.column("strings").to_pylist()]
        strings = list(chain.from_iterable(parts))
        words = b" ".join(strings).split()
        sizes = np.fromiter((s.count(b" ") + 1 for s in strings), np.int64, len(strings))
        held = sizes - window + 1
        starts = ranges(np.cumsum(sizes) - sizes, held)
        same = same_windows(numbered(words, len(words))[0], starts, window)
        read = lambda name: np.concatenate([read_numbers(v, "<i8") for v in asked.column(name).to_pylist()])
        low = np.full(int(same.max()) + 1, LAST)
        np.minimum.at(low, same, np.repeat(read("low"), held))
        low = low[same]
        again = np.flatnonzero(low < np.repeat(read("high"), held))
        row = np.repeat(np.repeat(np.arange(len(parts)), [len(p) for p in parts]), held)[again]
        at, low = ranges(read("at"), held)[again], low[again]
        cuts = np.flatnonzero(np.diff(row)) + 1
        blocks = asked.column("block").to_numpy()
        found = [(blocks[r[0]], pack_numbers(a, "<i8"), pack_numbers(b, "<i8")) for r, a, b in zip(*(np.split(x, cuts) for x in (row, at, low))) if len(r)]
        kinds = (pa.int64(), pa.binary(), pa.binary())
        return pa.table({n: pa.array([f[k] for f in found], kinds[k]) for k, n in enumerate(("block", "at", "low"))})

    return run


def _remove(window: int, dealt: np.ndarray):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        s = _opened(row, window, dealt)
        low = np.full(len(s.doc), LAST)
        for at, least in zip(answers.column("at").to_pylist(), answers.column("low").to_pylist()):
            low[read_numbers(at, "<i8")] = read_numbers(least, "<i8")
        # answers are about the first of equal strings
        shift = np.repeat(s.begin[s.first][s.number] - s.begin, s.size) if len(s.begin) else s.begin
        again = s.windows[low[s.windows + shift] < s.doc_ids[s.windows]]
        n = len(s.doc)
        covered = np.cumsum(np.bincount(again, minlength=n + 1) - np.bincount(again + window, minlength=n + 1))[:n] > 0
        removed = np.bincount(s.doc[covered], minlength=len(s.words))
        cuts = np.cumsum([len(w) for w in s.words])
        stay = np.split(~covered, cuts[:-1])
        texts = [b" ".join(compress(w, k) if gone else w) for w, k, gone in zip(s.words, stay, removed)]
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": np.array([len(w) for w in s.words], np.int64), "n_removed": removed.astype(np.int64),
        })

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) without the words that repeated windows cover.

    Returns doc_id, text (the words that stay, joined by one space), n_words and n_removed for every row. Words are runs
    without ASCII white space and are compared as they are. A null text has no words. Rows with one id never take words
    from each other, nor does a text from itself; a null id counts as larger than all others.
    """
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode, BLOCK)
    blocks = stored(encoded.withColumn("block", F.monotonically_increasing_id()))
    size, n_blocks = blocks.agg(F.sum("size"), F.count(F.lit(1))).first()
    # a word stands in three strings on average
    buckets = 3 * (size or 0) // bucket_bytes + 1
    fair = 1 / (4 * buckets)
    probed = blocks.where(F.pmod(F.xxhash64("block"), F.lit(n_blocks // PROBED_BLOCKS + 1)) == 0)
    shares = probed.mapInArrow(_shares(window, fair / 4), "key long, share double").groupBy("key").agg(F.sum("share").alias("share"))
    often = shares.where(F.col("share") > fair * probed.count()).orderBy(F.desc("share"), "key").limit(MOST_DEALT).select("key").toArrow()
    dealt = often.column("key").to_numpy().view(np.uint64)
    answers = blocks.mapInArrow(_ask(window, buckets, dealt), QUESTION).groupBy("bucket").applyInArrow(_answer(window), ANSWER)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(window, dealt), KEPT)
