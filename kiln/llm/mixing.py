"""Mix sources to target weights by Pareto order sampling.

Every source gets a target size in words. A document's expected number of copies is its source's
target over its size; the whole part of it is certain, and the rest is the document's inclusion
probability in a sample of fixed size. For that sample documents are ranked by random odds over
inclusion odds, and the lowest ranks are taken until their words fill what the whole copies leave.

The cut in the ranking is found for all sources at once by narrowing it down ten bits at a time:
each pass sums words per source and bin, so that no source, however large, is sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.common import keeps_columns, stored, word_count
from kiln.operators.indexing import index_within_groups

BITS, PASSES = 10, 3
RANK_BITS = BITS * PASSES
MAX_BROADCAST_BYTES = 8 << 20


def _key(source: Column) -> Column:
    """A source as a join key that also matches null with null."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("null"))


def _at_hand(per_source: DataFrame) -> DataFrame:
    """A stored table of one row per source, broadcast if it is small, so that documents stay where they are.

    Beyond the limit it is joined by a shuffle, in which adaptive execution splits large sources.
    """
    size = per_source.agg(F.sum(F.octet_length("key") + 64)).first()[0] or 0
    return F.broadcast(per_source) if size <= MAX_BROADCAST_BYTES else per_source


def _uniform(hashed: Column) -> Column:
    """A hash as a number in (0, 1)."""
    return (F.shiftrightunsigned(hashed, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def with_draw(docs: DataFrame, seed: int = 0, weight: Column | None = None) -> DataFrame:
    """Add ``_mix``: source key, size in words, a repeatable random number in (0, 1) and the document's weight.

    The number depends on id, text and seed alone, so reruns agree; ``own_draws`` tells equal rows apart.
    A null text has size 0; a null or negative weight counts as 0.
    """
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    weight = F.lit(1.0) if weight is None else F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return docs.withColumn(
        "_mix",
        F.struct(
            _key(F.col("source")).alias("key"), word_count("text").alias("size"), hashed.alias("row"), _uniform(hashed).alias("u"), weight.alias("weight")
        ),
    )


def equal_rows(drawn: DataFrame) -> DataFrame:
    """(row, key) of the documents that ``drawn``, a stored, narrow table, holds more than once."""
    counts = drawn.groupBy(F.col("_mix.row").alias("row"), F.col("_mix.key").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return stored(counts.where("n > 1").select("row", "key"))


def own_draws(drawn: DataFrame, repeated: DataFrame) -> DataFrame:
    """Number equal rows and give each a random number of its own; only they are shuffled.

    n equal rows get the same n numbers in every run, whichever of them gets which.
    """
    if repeated.isEmpty():
        return drawn
    docs = drawn.select(F.struct(*[F.col(f"`{c}`") for c in drawn.columns]).alias("_doc"))
    same = (F.col("_doc._mix.row") == F.col("row")) & (F.col("_doc._mix.key") == F.col("key"))
    marked = docs.join(_at_hand(repeated), same, "left")
    numbered = index_within_groups(marked.where("row IS NOT NULL"), ["row", "key"], [], "_copy")
    own = F.when(F.col("_copy") > 0, F.xxhash64("row", "_copy")).otherwise(F.col("row"))
    apart = numbered.select(F.col("_doc").withField("_mix.u", _uniform(own)).alias("_doc"))
    return marked.where("row IS NULL").select("_doc").unionByName(apart).select("_doc.*")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Target words of each source, from one row (key, source, source_size, ...) per source.

    Weights go to the sources in code point order, null last, repeating. Together the targets are
    ``share`` of all words; none is above ``max_copies`` times its source, and what that cuts off goes
    to the others by weight. That is the level at which min(cap, level * weight) adds up to the total.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_fill = Window.orderBy("_fill", "key")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("_w", F.get(table, (F.row_number().over(place) - 1) % len(weights)))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("_fill", F.col("_cap") / F.col("_w"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_w").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = ranked.withColumn("_level", left / open_weight)
    level = F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "key", "_level"))).over(everything)["_level"]
    return levelled.withColumn(
        "target", F.least(F.col("_cap"), F.coalesce(level * F.col("_w"), F.col("_cap")))
    ).drop("_w", "_cap", "_fill", "_total", "_level")


def _copies(scale: Column, max_copies: float) -> Column:
    return F.least(F.col("_mix.weight") * scale, F.lit(float(max_copies)))


def _rank(copies: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to whole numbers below 2**30; null if no share is left."""
    part = copies - F.floor(copies)
    u = F.col("_mix.u")
    ratio = (u / (1 - u)) / (part / (1 - part))
    top = F.lit((1 << RANK_BITS) - 1)
    return F.when(part > 0, F.least(F.floor(ratio / (1 + ratio) * F.lit(float(1 << RANK_BITS))), top).cast("long"))


def sampling_plan(
    drawn: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """One row per source: its size, target, the scale from weight to expected copies, and the cut in its ranking.

    ``drawn`` comes from ``with_draw`` and is read once per pass, so hand in a stored, narrow copy.
    """
    size = F.col("_mix.size")
    sizes = drawn.groupBy(F.col("_mix.key").alias("key")).agg(
        F.first("source").alias("source"), F.sum(size).alias("source_size"), F.sum(size * F.col("_mix.weight")).alias("_weighted")
    )
    targets = source_targets(sizes, weights, share, max_copies).withColumn(
        "scale", F.when(F.col("_weighted") > 0, F.col("target") / F.col("_weighted")).otherwise(0.0)
    )
    targets = stored(targets.drop("_weighted"))

    own = drawn.select("_mix").join(_at_hand(targets).select("key", "scale"), F.col("_mix.key") == F.col("key"))
    copies = _copies(F.col("scale"), max_copies)
    ranked = own.select("key", size.alias("size"), F.floor(copies).alias("whole"), _rank(copies).alias("rank"))
    certain = ranked.groupBy("key").agg(F.sum(F.col("size") * F.col("whole")).alias("certain"))
    cut = stored(
        targets.join(certain, "key").select("key", (F.col("target") - F.col("certain")).alias("open"), F.lit(0).cast("long").alias("cut"))
    )
    for step in range(1, PASSES + 1):
        shift = RANK_BITS - step * BITS
        bins = (
            ranked.join(_at_hand(cut), "key")
            .where(F.shiftright("rank", shift + BITS) == F.col("cut"))
            .groupBy("key", F.shiftright("rank", shift).alias("bin"))
            .agg(F.sum("size").alias("words"), F.first("open").alias("open"))
        )
        upto = Window.partitionBy("key").orderBy("bin")
        filled = bins.withColumn("upto", F.sum("words").over(upto))
        # the first bin that reaches the open words, or the last bin if all of them together do not
        bin_row = F.struct("bin", "upto", "words")
        found = filled.groupBy("key").agg(
            F.coalesce(F.min(F.when(F.col("upto") >= F.col("open"), bin_row)), F.max(bin_row)).alias("hit"),
            F.first("open").alias("open"),
        )
        cut = stored(
            found.select(
                "key",
                (F.col("open") - (F.col("hit.upto") - F.col("hit.words"))).alias("open"),
                F.col("hit.bin").alias("cut"),
                F.col("hit.words").alias("edge"),
            )
        )
    # the bin at the edge is taken whole if that comes nearer to the target than leaving it out
    cut = cut.select("key", (F.col("cut") + F.when(F.col("edge") <= 2 * F.col("open"), 1).otherwise(0)).alias("cut"))
    return _at_hand(stored(targets.join(cut, "key", "left").drop("source")))


def with_copies(drawn: DataFrame, plan: DataFrame, max_copies: float = 2.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times each document is taken, by joining on the source alone."""
    copies = _copies(F.col("_plan.scale"), max_copies)
    taken = F.floor(copies) + F.coalesce((_rank(copies) < F.col("_plan.cut")).cast("long"), F.lit(0))
    plan = plan.select(F.col("key").alias("_plan_key"), F.struct("source_size", "target", "scale", "cut").alias("_plan"))
    return drawn.join(plan, F.col("_mix.key") == F.col("_plan_key"), "left").withColumn("_copies", taken).drop("_plan_key")


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, in words.

    Returns doc_id, size, source_size, target and taken for every row of ``docs`` (doc_id, text, source).
    Equal rows are drawn one by one. Sources without words have target 0. An empty table gives no rows.
    """
    drawn = stored(with_draw(docs, seed).select("doc_id", "source", "_mix"))
    drawn = own_draws(drawn, equal_rows(drawn))
    mixed = with_copies(drawn, sampling_plan(drawn))
    return mixed.select(
        "doc_id",
        F.col("_mix.size").alias("size"),
        F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        (F.col("_copies") * F.col("_mix.size")).alias("taken"),
    )


@keeps_columns
def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns and no text shuffled but that of equal rows."""
    drawn = with_draw(docs, seed)
    narrow = stored(drawn.select("source", "_mix"))
    repeated = equal_rows(narrow)
    mixed = with_copies(own_draws(drawn, repeated), sampling_plan(own_draws(narrow, repeated)))
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return mixed.where("_copies > 0").select(*[F.col(f"`{c}`") for c in docs.columns], copy.alias("_copy")).drop("_copy")
