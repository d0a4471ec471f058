"""Near-duplicate documents by SimHash fingerprints compared exactly in tiles.

Two fingerprints within ``radius`` bits agree in at least two of radius + 2 parts of their bits, so only
fingerprints that share two parts need comparing. Within such a group they are laid out in tiles by population
count; tiles whose counts differ by more than the radius hold no link and are skipped, and the others are
compared whole with exclusive-or and bit counts. A group of any size is cut into tiles of bounded size, and
each pair of tiles is a row of its own for any task to take.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kiln.llm.common import LOWER, keeps_columns, stored, utf8
from kiln.llm.components import components

SEED = 42
TILE = 4096
# Rows of a tile compared with another tile at once.
STRIP = 64
# Tiles of up to this many fingerprints are searched for any link together, before each with one is compared alone.
SMALL = 16


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: each bit as most of its shingles' hashes have it; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(shingle: int = 4) -> Column:
    """SimHash of the whole column ``text`` as a signed long; a null text has no words."""

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in utf8(texts)], pa.int64())

    return of("text")


def _linked(a: np.ndarray, b: np.ndarray, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits between two tiles, as few as still connect all that are linked.

    A union of labels drops a link only if others already join its two ends.
    """
    nodes = a if same else np.concatenate((a, b))
    label, shift = np.arange(len(nodes)), 0 if same else len(a)
    left, right = [], []
    for top in range(0, len(a), STRIP):
        strip = a[top : top + STRIP]
        near = np.bitwise_count(strip[:, None] ^ b[None, :]) <= radius
        if same:
            near &= np.arange(len(b))[None, :] > np.arange(top, top + len(strip))[:, None]
        for i in np.flatnonzero(near.any(axis=1)):
            own = label[top + i]
            if (label[shift:][near[i]] == own).all():
                continue
            others = np.flatnonzero(near[i]) + shift
            new, first = np.unique(label[others], return_index=True)
            fresh = new != own
            if fresh.any():
                left += [top + i] * int(fresh.sum())
                right += others[first[fresh]].tolist()
                label[np.isin(label, new)] = own
    return nodes[left], nodes[right]


def _worth_comparing(tiles: pa.ListArray, radius: int) -> np.ndarray:
    """Which tiles are large or hold a link."""
    sizes = np.diff(tiles.offsets.to_numpy())
    small = sizes <= SMALL
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = small[owner]
    owner, prints = owner[inside], tiles.flatten().to_numpy(zero_copy_only=False).view(np.uint64)[inside]
    found = ~small
    for apart in range(1, SMALL):
        near = (owner[apart:] == owner[:-apart]) & (np.bitwise_count(prints[apart:] ^ prints[:-apart]) <= radius)
        found[owner[apart:][near]] = True
    return found


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
            within = batch.column("two").is_null().to_numpy(zero_copy_only=False)
            chosen = batch.filter(pa.array(_worth_comparing(batch.column("one"), radius) | ~within))
            for one, two in zip(chosen.column("one"), chosen.column("two")):
                a = one.values.to_numpy(zero_copy_only=False).view(np.uint64)
                b = two.values.to_numpy(zero_copy_only=False).view(np.uint64) if two.is_valid else a
                for side, found in zip(ends, _linked(a, b, not two.is_valid, radius)):
                    side.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(s).view(np.int64)) for s in ends], ["a", "b"])

    return run


def _keys(fp: Column, radius: int) -> list[Column]:
    """Numbers of which two fingerprints within ``radius`` bits share at least one: each holds two parts of the bits."""
    n = radius + 2
    cuts = [64 * k // n for k in range(n + 1)]
    parts = [F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(i), F.lit(j), parts[i], parts[j]) for i, j in combinations(range(n), 2)]


def links(prints: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within ``radius`` bits of each other, directly or through others."""
    spread = prints.select("fp", F.bit_count("fp").alias("pop"), F.explode(F.array(*_keys(F.col("fp"), radius))).alias("part"))
    # a part that more than one tile of fingerprints share is dealt out by population count and hash
    counts = spread.groupBy("part", "pop").agg(F.count(F.lit(1)).alias("n"))
    large = counts.groupBy("part").agg(F.sum("n").alias("all"), F.max("n").alias("most")).where(F.col("all") > tile)
    large = large.select("part", F.ceil(F.col("most") / tile).alias("split"))
    dealt = spread.join(large, "part", "left").withColumn(
        "cell",
        F.when(F.col("split").isNotNull(), F.struct(F.col("pop").alias("pop"), F.pmod(F.xxhash64("fp"), "split").alias("salt"))),
    )
    tiles = dealt.groupBy("part", "cell").agg(F.collect_list("fp").alias("fps"), F.min("pop").alias("lo"), F.max("pop").alias("hi"))
    tiles = tiles.where((F.size("fps") > 1) | F.col("cell").isNotNull())
    within = tiles.select(F.col("fps").alias("one"), F.lit(None).cast("array<long>").alias("two"))
    cut = stored(tiles.where(F.col("cell").isNotNull()))
    x, y = cut.alias("x"), cut.alias("y")
    between = x.join(
        y,
        (F.col("x.part") == F.col("y.part")) & (F.col("x.cell") < F.col("y.cell")) & (F.col("y.lo") - F.col("x.hi") <= radius),
    ).repartition("x.part", "x.cell", "y.cell").select(F.col("x.fps").alias("one"), F.col("y.fps").alias("two"))
    return within.unionByName(between).mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows (doc_id, fp): what links of ``radius`` bits reach from each row.

    ``component_id`` is the smallest doc_id reachable, itself included; ``root`` the smallest fingerprint. Rows with
    one fingerprint are always together. Null ids are passed over; a component of nothing else has a null.
    """
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(groups, radius))
    rooted = groups.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "root", "component_id"), "fp")


def near_duplicate_ids(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text)."""
    prints = stored(docs.select("doc_id", fingerprint(shingle).alias("fp")))
    return near_duplicates(prints, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


@keeps_columns
def one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest id stays.

    Of fully repeated rows one stays, and of several texts under one id the one with the smallest hash. A row
    with a null id stays only if its component has no other.
    """
    row = F.xxhash64("doc_id", "text")
    prints = stored(docs.select("doc_id", fingerprint(shingle).alias("fp"), row.alias("_row")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    chosen = near_duplicates(prints, radius).groupBy("root").agg(F.min(order)["_row"].alias("_row")).select("_row")
    kept = docs.withColumn("_row", row).join(chosen, "_row")
    # the join has put repeated rows side by side, so numbering them moves nothing again
    repeat = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return kept.withColumn("_repeat", repeat).where("_repeat = 1").select(*[f"`{c}`" for c in docs.columns])
