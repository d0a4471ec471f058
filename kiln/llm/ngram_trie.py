"""An n-gram language model in Elias-Fano tries, counted from and scored on a corpus of any size.

Texts are encoded in blocks: token numbers into the block's own sorted vocabulary. What a block needs to know about
the corpus it asks for once per distinct word or n-gram, packed into a few rows, one per shard of the model that holds
any of them; a shard adds up what all blocks have counted, lays its part of the model out as a trie, and answers every block from it.
The next step joins the answers to the block. So no token is ever a row, every shard has a bounded share of the n-grams
(those of a frequent context are dealt to several shards), and nothing is gathered on the driver but three totals
and the contexts that are too frequent for one shard.

The model has one level per order: the n-grams of one level are the contexts of the next. In a level's tries, contexts are a sorted sequence in Elias-Fano code, and so are the pointers to where each context's
successors begin. Successors are searched between two pointers, and hold their smoothed probability in 8 bits.

p(word | context) = (count(context, word) + MU * p(word | shorter context)) / (count(context) + MU), so that an unseen
context leaves the probability to the shorter one. Without a context, p(word) is the word's share of all
tokens less what is set aside for unknown words: the share of words seen once, by Good and Turing.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import LOWER, stored, text_blocks, utf8

BLOCK_BYTES = 8 << 20
# Tokens of the corpus for each shard of the model.
SHARD_TOKENS = 4_000_000
MU = 100.0
# Ends every text and is the context of its first word; no word holds a blank.
END = b" "
# 8-bit steps of a probability's logarithm; the last value says that the pair is not in the model.
STEP, ABSENT = 0.04, 255
# Stands for the context of a text's first word where contexts are longer than a word.
START = 0x5BD1E9955BD1E995
# Hashes of contexts that occur too often for one shard, with their count and the shards they are dealt to.
Frequent = dict[int, tuple[int, int]]


def _mapped(values: np.ndarray) -> np.ndarray:
    """A copy in a memory map of its own, outside the Python heap and given back with the trie."""
    out = np.frombuffer(mmap.mmap(-1, max(values.nbytes, 1)), dtype=values.dtype, count=len(values))
    out[:] = values
    return out


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Place of the k-th set bit; ``before`` counts the set bits ahead of each word."""
    at = np.searchsorted(before, k, side="right") - 1
    rest, bits = k - before[at], words[at]
    place = at * 64
    for width in (32, 16, 8, 4, 2, 1):
        here = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        on = rest >= here
        rest = rest - here * on
        bits = bits >> (on * width).astype(np.uint64)
        place += width * on
    return place


class EliasFano:
    """Ascending whole numbers below 2**48: low bits packed side by side, high bits as steps in a bit map."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        n = len(values)
        self.low_bits = max(int(np.log2((int(values[-1]) + 1) / n)), 0) if n else 0
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros((int(high[-1]) + n) // 64 * 64 + 128 if n else 64, dtype=np.uint8)
        bits[high + np.arange(n)] = 1
        self.steps = _mapped(np.packbits(bits, bitorder="little").view("<u8"))
        ones = np.cumsum(np.bitwise_count(self.steps).astype(np.int64))
        self.ones = _mapped(np.concatenate(([0], ones[:-1])))
        parts = [np.zeros(0, np.uint8)]
        for k in range(0, n, 1 << 16):
            low = values[k : k + (1 << 16), None] >> np.arange(self.low_bits, dtype=np.uint64) & np.uint64(1)
            parts.append(np.packbits(low.astype(np.uint8).ravel(), bitorder="little"))
        self.low = _mapped(np.concatenate([*parts, np.zeros(8, np.uint8)]))

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        words = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return words[at >> 3] >> (at & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = _select(self.steps, self.ones, i) - i
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1."""
        values = values.astype(np.uint64)
        zeros = np.arange(len(self.ones)) * 64 - self.ones
        high, low = (values >> np.uint64(self.low_bits)).astype(np.int64), values & np.uint64((1 << self.low_bits) - 1)
        inside = high < len(self.ones) * 64 - self.ones[-1] - int(np.bitwise_count(self.steps[-1]))
        # numbers with one high part lie between two neighbouring zeros of the bit map
        edge = lambda h: _select(~self.steps, zeros, h) - h
        at = np.where(high > 0, edge(np.where(inside, np.maximum(high - 1, 0), 0)), 0)
        end = np.where(inside, edge(np.where(inside, high, 0)), 0)
        found = np.full(len(values), -1, dtype=np.int64)
        going = np.flatnonzero(at < end)
        while len(going):
            hit = self._low(at[going]) == low[going]
            found[going[hit]] = at[going[hit]]
            at[going] += 1
            going = going[~hit & (at[going] < end[going])]
        return found


class Trie:
    """Contexts, pointers to their successors, successors, and a quantised probability for each of these."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, levels: np.ndarray) -> None:
        """Entries sorted by context, then by successor."""
        starts = np.flatnonzero(np.diff(contexts, prepend=contexts[:1] + np.uint64(1))) if len(contexts) else np.zeros(0, int)
        self.contexts = EliasFano(contexts[starts])
        self.pointers = EliasFano(np.append(starts, len(contexts)))
        self.successors, self.levels = _mapped(successors), _mapped(levels)

    def look_up(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The level of each successor, ``sizes`` of them for each context, or ABSENT."""
        node = self.contexts.find(contexts)
        known = np.maximum(node, 0)
        lo = np.repeat(self.pointers[known].astype(np.int64), sizes)
        end = np.repeat(np.where(node < 0, self.pointers[known], self.pointers[known + 1]).astype(np.int64), sizes)
        hi = end.copy()
        if not len(self.successors):
            return np.full(len(successors), ABSENT, np.uint8)
        while (lo < hi).any():
            mid = (lo + hi) // 2
            less = (lo < hi) & (self.successors[np.minimum(mid, len(self.successors) - 1)] < successors)
            lo, hi = np.where(less, mid + 1, lo), np.where(less | (lo >= hi), hi, mid)
        at = np.minimum(lo, len(self.successors) - 1)
        return np.where((lo < end) & (self.successors[at] == successors), self.levels[at], ABSENT).astype(np.uint8)


def _pack(values: np.ndarray, kind: str | None = None, ascending: bool = False) -> bytes:
    """An array as compressed bytes after its size; an ascending one as its steps, which take fewer bits."""
    values = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    raw = values.astype(kind or values.dtype).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _read(packed: bytes, kind: str, ascending: bool = False) -> np.ndarray:
    values = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), kind)
    return np.cumsum(values, dtype=values.dtype) if ascending else values


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


BLOCK = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("ends", pa.binary()), ("codes", pa.binary()), ("words", pa.binary()), ("counts", pa.binary()),
    ("tokens", pa.int64()),
])
REQUEST = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
GRAMS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("contexts", pa.binary()), ("sizes", pa.binary()), ("successors", pa.binary()), ("counts", pa.binary()),
])
ANSWER = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("answer", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64()), ("once", pa.int64()), ("frequent", pa.binary())])
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
DDL = {"string": "string", "int64": "long", "int32": "int", "binary": "binary", "list<element: int64>": "array<long>", "list<element: bool>": "array<boolean>"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {DDL[str(f.type).replace('item', 'element')]}" for f in schema)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        docs = [[*t.translate(LOWER).split(), END] for t in utf8(block.column("text"))]
        learn = block.column("learn").to_pylist()
        sizes = np.array([len(d) for d in docs])
        codes, terms = pd.factorize(np.array([w for d in docs for w in d], dtype=object))
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in terms], dtype="<u8")
        words, place = np.unique(hashes, return_inverse=True)
        codes = place[codes]
        counts = np.bincount(codes[np.repeat(np.array(learn, bool), sizes)], minlength=len(words))
        yield _batch([{
            "doc_ids": block.column("doc_id").to_pylist(), "learn": learn, "ends": _pack(np.cumsum(sizes), "<i8"), "tokens": len(codes),
            "codes": _pack(codes, "<u4"), "words": _pack(words, ascending=True), "counts": _pack(counts, "<i8"),
        }], BLOCK)


def _ask_words(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = _read(row["words"], "<u8", ascending=True), _read(row["counts"], "<i8")
            # shards are ranges of the sorted hashes, so that answers in shard order line up with the words
            cuts = np.searchsorted(words, np.array([(k << 64) // shards for k in range(1, shards)], dtype=np.uint64))
            parts = zip(np.split(words, cuts), np.split(counts, cuts))
            yield _batch([
                {"shard": k, "block": row["block"], "words": _pack(w, ascending=True), "counts": _pack(c)} for k, (w, c) in enumerate(parts) if len(w)
            ], REQUEST)

    return run


def _add_words(asked: pa.Table, shard_tokens: int) -> pa.Table:
    """Counts over all blocks for every word of a shard, for each block in its own order, and the words too frequent for one shard."""
    words = [_read(w, "<u8", ascending=True) for w in asked.column("words").to_pylist()]
    counts = np.concatenate([_read(c, "<i8") for c in asked.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    order = np.argsort(place, kind="stable")
    starts = np.flatnonzero(np.diff(place[order], prepend=-1))
    total = np.add.reduceat(counts[order], starts) if len(starts) else counts
    answers = np.split(total[place], np.cumsum([len(w) for w in words])[:-1])
    often = total > shard_tokens
    totals = [int(total.sum()), int((total > 0).sum()), int((total == 1).sum()), distinct[often].tobytes() + total[often].tobytes()]
    return pa.Table.from_pylist([
        dict(zip(ANSWER.names, (b, s, _pack(a, "<i8"), *(totals if k == 0 else (0, 0, 0, b"")))))
        for k, (b, s, a) in enumerate(zip(asked.column("block").to_pylist(), asked.column("shard").to_pylist(), answers))
    ], ANSWER)


def _chained(contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, from the 48 and 32 bits that a trie keeps of context and successor."""
    values = (contexts * np.uint64(0x9E3779B97F4A7C15) + successors.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ values >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)


class _Level:
    """The distinct n-grams of a block in (context, successor) order, and the shard of each.

    ``before`` has the context of every token, by its place in ``hashes``.
    """

    def __init__(self, hashes: np.ndarray, words: np.ndarray, before: np.ndarray, codes: np.ndarray, frequent: Frequent, shards: int) -> None:
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.hashes = hashes[order]
        keys, self.place = np.unique(place[before] * len(words) + codes, return_inverse=True)
        self.context, self.successor = keys // len(words), keys % len(words)
        # a context with more than one shard's share of all tokens is dealt to several by its successors
        parts = np.ones(len(hashes), np.uint64)
        if frequent:
            often = np.array(sorted(frequent), np.uint64)
            at = np.minimum(np.searchsorted(often, self.hashes), len(often) - 1)
            parts = np.where(often[at] == self.hashes, np.array([frequent[k][1] for k in often.tolist()], np.uint64)[at], parts)
        dealt = self.hashes[self.context] + words[self.successor] % parts[self.context] * np.uint64(0x9E3779B97F4A7C15)
        self.shard = ((dealt ^ dealt >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) % np.uint64(shards)


class _Block:
    """A block's tokens and its n-grams by level, from pairs on."""

    def __init__(self, row: dict) -> None:
        self.words = _read(row["words"], "<u8", ascending=True)
        self.codes = _read(row["codes"], "<u4").astype(np.int64)
        self.ends = _read(row["ends"], "<i8")
        self.starts = np.concatenate(([0], self.ends[:-1]))
        # every text ends with END, so the next begins after it
        self.before = np.concatenate((self.codes[-1:], self.codes[:-1]))

    def levels(self, frequent: list[Frequent], shards: int) -> Iterator[_Level]:
        hashes, before = self.words, self.before
        for often in frequent:
            level = _Level(hashes, self.words, before, self.codes, often, shards)
            yield level
            # the n-gram that ends at the token before is the next context
            grams = _chained(level.hashes[level.context] >> np.uint64(16), self.words[level.successor] >> np.uint64(32))
            hashes = np.append(grams, np.uint64(START))
            before = np.concatenate(([0], level.place[:-1]))
            before[self.starts] = len(grams)


def _ask_grams(frequent: list[Frequent], shards: int):
    """Ask about the n-grams of the last level that ``frequent`` has an entry for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            *_, level = block.levels(frequent, shards)
            learn = np.repeat(np.array(row["learn"], bool), np.diff(block.ends, prepend=0))
            counts = np.bincount(level.place[learn], minlength=len(level.context))
            by_shard = np.argsort(level.shard, kind="stable")
            for own in np.split(by_shard, np.flatnonzero(np.diff(level.shard[by_shard])) + 1):
                contexts, sizes = np.unique(level.context[own], return_counts=True)
                yield _batch([{
                    "shard": int(level.shard[own[0]]), "block": row["block"],
                    "contexts": _pack(level.hashes[contexts] >> np.uint64(16), ascending=True), "sizes": _pack(sizes, "<u4"),
                    "successors": _pack(block.words[level.successor[own]] >> np.uint64(32), "<u4"),
                    "counts": _pack(counts[own], "<u4"),
                }], GRAMS)

    return run


def _answer_grams(frequent: Frequent, mu: float, shard_tokens: int):
    def run(asked: pa.Table) -> pa.Table:
        """Build a shard's trie from what all blocks have counted, and look every block's n-grams up in it."""
        read = lambda name, kind, *how: [_read(v, kind, *how) for v in asked.column(name).to_pylist()]
        contexts, sizes, successors = read("contexts", "<u8", True), read("sizes", "<u4"), read("successors", "<u4")
        all_sizes, all_next = np.concatenate(sizes), np.concatenate(successors)
        owner = np.repeat(np.concatenate(contexts), all_sizes)
        order = np.lexsort((all_next, owner))
        owner, all_next = owner[order], all_next[order]
        starts = np.flatnonzero((np.diff(owner, prepend=owner[:1] + np.uint64(1)) != 0) | (np.diff(all_next, prepend=all_next[:1]) != 0))
        counts = np.add.reduceat(np.concatenate(read("counts", "<u4"))[order].astype(np.int64), starts)
        starts, counts = starts[counts > 0], counts[counts > 0]
        # a context's count is the sum over its successors, unless other shards hold some of them
        heads, place = np.unique(owner[starts], return_inverse=True)
        totals = np.bincount(place, counts, minlength=len(heads))
        for word, (count, _) in frequent.items():
            totals[heads == np.uint64(word >> 16)] = count
        share = counts / (totals[place] + mu)
        levels = np.clip(np.rint(-np.log10(share) / STEP), 0, ABSENT - 1).astype(np.uint8)
        trie = Trie(owner[starts], all_next[starts], levels)
        often = counts > shard_tokens
        packed = _chained(owner[starts[often]], all_next[starts[often]]).tobytes() + counts[often].tobytes()
        return pa.Table.from_pylist([
            dict(zip(ANSWER.names, (b, s, _pack(trie.look_up(*one)), 0, 0, 0, b"" if k else packed)))
            for k, (b, s, *one) in enumerate(zip(asked.column("block").to_pylist(), asked.column("shard").to_pylist(), contexts, sizes, successors))
        ], ANSWER)

    return run


def _score(tokens: int, words: int, once: int, frequent: list[Frequent], shards: int, mu: float):
    unknown = (once + 1) / (tokens + 2)
    names = [c.split()[0] for c in SCORES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            counts = np.concatenate([_read(a, "<i8") for a in row["word_answers"]])
            count, texts = counts[block.codes], counts[block.before[0]]
            p = np.where(count > 0, (1 - unknown) * count / max(tokens, 1), unknown)
            context_count = counts[block.before].astype(float)
            for k, level in enumerate(block.levels(frequent, shards)):
                found = np.full(len(level.context), ABSENT, np.uint8)
                parts = [part for part in row["gram_answers"] if part["level"] == k]
                by_shard = np.argsort(level.shard, kind="stable")
                found[by_shard] = np.concatenate([_read(part["answer"], "u1") for part in sorted(parts, key=lambda part: part["shard"])])
                seen = np.where(found == ABSENT, 0, 10.0 ** (-STEP * found.astype(float)))[level.place]
                p = np.minimum(seen + mu / (context_count + mu) * p, 1.0)
                # the share of an n-gram gives back its count as a context, as nearly as its 8 bits tell
                context_count = np.roll(np.rint(seen * (context_count + mu)), 1)
                context_count[block.starts] = texts
            add = lambda x: np.add.reduceat(x, block.starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array([not x for x in row["learn"]]), pa.array(block.ends - block.starts),
                pa.array(add((count > 0).astype(np.int64))), pa.array(add(np.log10((count + 1) / (tokens + words + 1)))), pa.array(add(np.log10(p))),
            ], names)

    return run


def _frequent(answers: DataFrame, shard_tokens: int) -> Frequent:
    """The contexts too frequent for one shard; there is at most one for each shard."""
    found: Frequent = {}
    for (packed,) in answers.where("octet_length(frequent) > 0").select("frequent").collect():
        half = len(packed) // 2
        counts = np.frombuffer(packed[half:], "<i8").tolist()
        found |= zip(np.frombuffer(packed[:half], "<u8").tolist(), [(c, c // shard_tokens + 1) for c in counts])
    return found


def score_texts(docs: DataFrame, learn: Column, mu: float = MU, shard_tokens: int = SHARD_TOKENS, order: int = 3) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model of those that ``learn`` admits.

    The model looks at up to ``order`` - 1 words before each word; ``order`` is at least 2.
    Returns doc_id, held_out (not learned from), n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams) and score (the n-gram model), both log10 of the text's probability.
    A null text has no words but its end. Without training texts all words are unknown.
    """
    encoded = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(_encode, _ddl(BLOCK))
    blocks = stored(encoded.withColumn("block", F.monotonically_increasing_id()))
    shards = (blocks.agg(F.sum("tokens")).first()[0] or 0) // shard_tokens + 1
    by_shard = lambda asked, answer: stored(asked.groupBy("shard").applyInArrow(answer, _ddl(ANSWER)), free_shuffles=True)

    words = by_shard(blocks.select("block", "words", "counts").mapInArrow(_ask_words(shards), _ddl(REQUEST)), lambda asked: _add_words(asked, shard_tokens))
    tokens, distinct, once = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("words"), F.sum("once")).first())
    frequent, answers = [_frequent(words, shard_tokens)], []
    texts = frequent[0].get(xxhash.xxh64_intdigest(END))
    for level in range(order - 1):
        grams = by_shard(blocks.mapInArrow(_ask_grams(list(frequent), shards), _ddl(GRAMS)), _answer_grams(frequent[-1], mu, shard_tokens))
        answers.append(grams.select("block", F.struct(F.lit(level).alias("level"), "shard", "answer").alias("part")))
        if level < order - 2:
            frequent.append(_frequent(grams, shard_tokens) | ({START: texts} if texts else {}))

    word_answers = words.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "answer")))["answer"].alias("word_answers"))
    gram_answers = reduce(DataFrame.unionByName, answers).groupBy("block").agg(F.collect_list("part").alias("gram_answers"))
    answered = blocks.drop("counts", "tokens").join(word_answers, "block").join(gram_answers, "block")
    scored = answered.mapInArrow(_score(tokens, distinct, once, frequent, shards, mu), SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
