"""A distributed positional inverted index of a corpus, and exact phrase and proximity search of test items in it.

The index is split by documents: one row holds a block of some megabytes of text, with the sorted postings of
each of its terms. Positions run through the block with a gap after every document, so that no phrase reaches from
one document into the next. A phrase is found by intersecting the postings of its terms, each shifted by its offset,
from the rarest term of the block on; most phrases end at the first term that the block lacks. Postings never move:
every block answers for its own documents, and the test items come to it in chunks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import LOWER, keeps_columns, stored, text_blocks, utf8

BLOCK_BYTES = 4 << 20
# Text of the test items that a task holds at once.
CHUNK_BYTES = 8 << 20

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SPLIT = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in LOWER)
INDEX = "doc_ids array<long>, starts binary, terms array<binary>, offsets binary, postings binary"
HITS = "block long, doc int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>, near array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(SPLIT).split()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        docs = [words_of(t) for t in utf8(block.column("text"))]
        counts = np.array([len(d) for d in docs])
        starts = np.concatenate(([0], np.cumsum(counts + 1))).astype(np.int32)
        codes, terms = pd.factorize(np.array([w for d in docs for w in d], dtype=object))
        positions = np.arange(len(codes)) + np.repeat(np.arange(len(docs)), counts)
        postings = positions[np.argsort(codes, kind="stable")].astype(np.int32)
        offsets = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(terms))))).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_ids": pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "starts": pa.array([starts.tobytes()], pa.binary()),
            "terms": pa.array([list(terms)], pa.list_(pa.binary())),
            "offsets": pa.array([offsets.tobytes()], pa.binary()),
            "postings": pa.array([postings.tobytes()], pa.binary()),
        })


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all whole texts of ``docs`` (doc_id, text), one row for each block of documents."""
    index = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_index, INDEX)
    return stored(index.withColumn("block", F.monotonically_increasing_id()))


def phrase_starts(postings: list[np.ndarray], slack: int = 0) -> np.ndarray:
    """Where the terms with these postings follow each other, with at most ``slack`` other words in between in all."""
    sizes = [len(p) for p in postings]
    order = np.argsort(sizes, kind="stable")
    rarest = int(order[0])
    if not slack:
        at = postings[rarest] - rarest
        for k in order[1:]:
            if not len(at):
                break
            wanted = at + k
            found = np.searchsorted(postings[k], wanted)
            at = at[postings[k][np.minimum(found, sizes[k] - 1)] == wanted]
        return at
    # starts that have the rarest term where it could belong; then the earliest chain of terms from each of them
    first, rare = postings[0], postings[rarest]
    found = np.minimum(np.searchsorted(rare, first + rarest), len(rare) - 1)
    at = first[(rare[found] >= first + rarest) & (rare[found] <= first + rarest + slack)]
    last = at
    for p in postings[1:]:
        found = np.searchsorted(p, last, side="right")
        going = found < len(p)
        at, last = at[going], p[found[going]]
    return at[last - at < len(postings) + slack]


class Phrases:
    """The distinct windows of a chunk of test items, as numbers into its vocabulary."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of((text or "").encode())]
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                windows[tuple(words[k : k + window])].add(item_id)
        self.vocabulary = list(vocabulary)
        self.windows = list(windows.items())


def _search(phrases: Phrases, slack: int):
    def block_hits(row: dict) -> Iterator[dict]:
        starts, offsets, postings = (np.frombuffer(row[c], dtype=np.int32) for c in ("starts", "offsets", "postings"))
        place = {t: k for k, t in enumerate(row["terms"])}
        own = [place.get(w, -1) for w in phrases.vocabulary]
        hit = np.zeros(int(starts[-1]) + 1, dtype=np.int32)
        exact: dict[int, set] = defaultdict(set)
        near: dict[int, set] = defaultdict(set)
        for window, items in phrases.windows:
            terms = [own[w] for w in window]
            if min(terms) < 0:
                continue
            lists = [postings[offsets[t] : offsets[t + 1]] for t in terms]
            at = phrase_starts(lists)
            np.add.at(hit, at, 1)
            np.add.at(hit, at + len(window), -1)
            for found, about in ((exact, at), (near, phrase_starts(lists, slack) if slack else at[:0])):
                for d in np.unique(np.searchsorted(starts, about, side="right") - 1).tolist():
                    found[d] |= items
        covered = np.diff((np.cumsum(hit) > 0).astype(np.int8), prepend=0)
        begins, ends = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
        cuts = np.searchsorted(begins, starts)
        for d, doc_id in enumerate(row["doc_ids"]):
            lo, hi = cuts[d], cuts[d + 1]
            yield {
                "block": row["block"], "doc": d, "doc_id": doc_id, "n_words": int(starts[d + 1] - starts[d] - 1),
                "spans": [{"start": int(a - starts[d]), "end": int(b - starts[d])} for a, b in zip(begins[lo:hi], ends[lo:hi])],
                "items": sorted(i for i in exact[d] if i is not None) if d in exact else [],
                "near": sorted(i for i in near[d] - exact.get(d, set()) if i is not None) if d in near else [],
            }

    schema = pa.schema([
        ("block", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(block_hits(batch.slice(k, 1).to_pylist()[0])), schema)

    return run


def _covered(spans: Column) -> Column:
    """Words in the union of possibly overlapping spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    add = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0))).alias("n"),
        F.greatest(acc["upto"], s["end"]).alias("upto"),
    )
    return F.aggregate(F.array_sort(spans), start, add, lambda acc: acc["n"].cast("long"))


def find_items(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 3) -> DataFrame:
    """What the corpus holds of the test ``items`` (item_id, text), one row per indexed document.

    A phrase is a run of ``window`` words of an item, or all words of a shorter one; items without words have none.
    Returns doc_id, n_words, spans (word ranges that exact phrases cover, which may overlap), n_hit (words in them), items
    (ids of items with an exact phrase) and near (ids of others with a phrase that up to ``slack`` other words interrupt).
    Texts of items with a null id count, but have no id to return.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    found = None
    for k in range(chunks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == k).collect()
        part = index.mapInArrow(_search(Phrases([tuple(r) for r in rows], window), slack), HITS)
        found = part if found is None else found.unionByName(part)
    gather = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    return (
        found.groupBy("block", "doc")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
             gather("items").alias("items"), gather("near").alias("near"))
        .select("doc_id", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), "items", F.array_except("near", "items").alias("near"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """Search every text of ``docs`` for the items of ``benchmark`` and mark those of which ``min_percent`` percent is found."""
    found = find_items(build_index(docs), benchmark)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


@keeps_columns
def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """The documents that are not contaminated; rows are told apart by id and text."""
    row = F.xxhash64("doc_id", "text")
    bad = contamination(docs.select(row.alias("doc_id"), "text"), benchmark, min_percent).where("contaminated").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row).join(bad, "_row", "left_anti").select(*[f"`{c}`" for c in docs.columns])
