"""Personal data in whole texts: fixed patterns, and what stands where personal data usually stands.

Emails, IP addresses, card and phone numbers are found by pattern and check. They are then seeds: the words around
them become lexical patterns, and a graph links patterns to the identifiers they surround. Patterns are scored by
how much of what they surround is known to be of one kind, identifiers by their best pattern, in turns. What a
pattern of high confidence surrounds, and no fixed pattern has found, is personal data too.

Everything here is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import let, starts_of
from kiln.llm.common import keeps_columns, stored

# In the order in which spans with one start are listed. A look-behind lets a match begin only where a run of its
# characters does, or where the last match ended, which keeps the search linear in long runs and finds the same.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these has none of the kind, and is not searched further.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Words with an @ or five digits look like identifiers.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D@0-9]*+[@0-9])(?=[^\x20\x09-\x0D@]*+@|(?:[^\x20\x09-\x0D0-9]*+[0-9]){5})[^\x20\x09-\x0D]++"

# Characters on either side of an identifier in which its neighbouring words are read.
AROUND = 48
# Texts are searched in parts of about this many characters, so that time grows with a text and not with its square. They
# are cut after a tab or line end, or between a blank and a letter, where no identifier can go on.
PART = r"(?s).{4000,}?(?:(?<=[\x09-\x0D])|(?<=\x20)(?=[A-Za-z]))|.+"
SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled and cast to one digit, adds up with the rest to tens."""
    digits = F.reverse(_digits(value))

    def add(total: Column, k: Column) -> Column:
        d = F.substring(digits, k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _matches(text: Column, pattern: str, kind: str | None) -> Column:
    """All matches with their place in code points: the gaps between them come from splitting at the same pattern."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    size = lambda p: F.coalesce(F.length(p["value"]), F.lit(0))

    def placed(parts: Column) -> Column:
        def span(p: Column, at: Column) -> Column:
            start = (at + F.length(p["gap"])).cast("int")
            return F.struct(start.alias("start"), (start + size(p)).alias("end"), F.lit(kind).cast("string").alias("kind"), p["value"].alias("value"))

        return F.zip_with(parts, starts_of(F.transform(parts, lambda p: F.length(p["gap"]) + size(p))), span)

    return F.filter(let(pieces, placed), lambda s: s["value"].isNotNull())


def base_spans(text: Column) -> Column:
    """Spans (start, end, kind, value) of all four kinds in start order, then in the order of KINDS; none for a null."""

    def of(kind: str) -> Column:
        checked = F.filter(_matches(text, KINDS[kind], kind), lambda s: CHECKS[kind](s["value"]))
        return F.coalesce(F.when(text.rlike(NEEDS[kind]), checked), F.array().cast(SPAN))

    return in_order(F.concat(*map(of, KINDS)))


def in_order(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _patterns(text: Column, span: Column) -> Column:
    """Lexical patterns around a span: its left word, its two left words, and its left and right word together."""
    space = r"[\x20\x09-\x0D]+"
    before = F.substring(text, F.greatest(span["start"] - AROUND, F.lit(0)) + 1, F.least(span["start"], F.lit(AROUND)))
    after = F.substring(text, span["end"] + 1, F.lit(AROUND))
    words = lambda part: F.filter(F.split(F.lower(F.regexp_replace(part, "[0-9]+", "0")), space), lambda w: w != "")
    left, right = words(before), words(after)
    one, two, then = F.try_element_at(left, F.lit(-1)), F.try_element_at(left, F.lit(-2)), F.try_element_at(right, F.lit(1))
    return F.filter(
        F.array(F.concat(one, F.lit(" _")), F.concat(two, F.lit(" "), one, F.lit(" _")), F.concat(one, F.lit(" _ "), then)),
        lambda p: p.isNotNull(),
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Each text in parts: ``_row``, ``doc`` (its other columns), ``part`` and ``at`` (its number and place), ``text``, and the
    characters ``before`` and ``after``. A text without characters is one part without a number."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]

    def placed(pieces: Column) -> Column:
        near = lambda k, cut: F.coalesce(cut(F.get(pieces, k), F.lit(AROUND)), F.lit(""))
        part = lambda p, k: F.struct(p.alias("text"), near(k - 1, F.right).alias("before"), near(k + 1, F.left).alias("after"))
        return F.zip_with(F.transform(pieces, part), starts_of(F.transform(pieces, lambda p: F.length(p))), lambda p, at: F.struct(p.alias("p"), at.cast("int").alias("at")))

    pieces = F.regexp_extract_all("text", F.lit(PART), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("doc"), F.when(F.length("text") > 0, let(pieces, placed)).alias("parts"))
    return rows.select("_row", "doc", F.posexplode_outer("parts").alias("part", "piece")).select("_row", "doc", "part", "piece.at", "piece.p.*")


def _seen(parts: DataFrame) -> DataFrame:
    """Base spans of every part, and every occurrence of an identifier, known or not, with the patterns around it."""
    text = F.col("text")
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    unknown = F.when(text.rlike("[@0-9]"), F.filter(_matches(text, IDENTIFIER, None), lambda s: ~overlaps(s)))
    ahead = F.length("before")
    moved = lambda s: F.struct((s["start"] + ahead).alias("start"), (s["end"] + ahead).alias("end"))
    around = lambda s: let(moved(s), lambda m: _patterns(F.concat("before", "text", "after"), m))
    return (
        parts.withColumn("base", base_spans(text))
        .withColumn("all", F.concat("base", F.coalesce(unknown, F.array().cast(SPAN))))
        .withColumn("all", F.transform("all", lambda s: F.struct(s.alias("span"), around(s).alias("patterns"))))
        .drop("text", "before", "after")
    )


def confident_patterns(seen: DataFrame, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that mostly surround identifiers of one kind.

    A pattern's confidence in a kind is the summed score of its known identifiers of that kind over all different
    identifiers it surrounds; it needs ``support`` of them known. Identifiers start known from the base spans; in every
    round those around which a confident pattern stands become known with its confidence. Rounds go on until one brings
    no more confident patterns.
    """
    edges = stored(
        seen.select(F.explode("all").alias("o")).select(F.explode("o.patterns").alias("pattern"), F.lower("o.span.value").alias("value"), "o.span.kind")
        .groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    )
    known = edges.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind"), F.lit(1.0).alias("score"))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= support)
    n_trusted = -1
    while True:
        trusted = stored(
            edges.drop("kind").join(known, "value").groupBy("pattern", "kind")
            .agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= support)
            .join(sizes, "pattern").withColumn("confidence", F.col("sum") / F.col("size"))
            .where(F.col("confidence") >= confidence).select("pattern", "kind", "confidence")
        )
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted <= n_before:
            return trusted
        reached = edges.drop("kind").join(trusted, "pattern").select("value", "kind", F.col("confidence").alias("score"))
        known = (
            known.unionByName(reached).groupBy("value")
            .agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", "best.score")
        )


def _found(docs: DataFrame) -> DataFrame:
    """One row (doc, parts) for each row of ``docs``; a part has its number, place, and base and other spans from its start."""
    seen = stored(_seen(_parts(docs)))
    more = (
        seen.select("_row", "part", F.explode("all").alias("o")).where("o.span.kind IS NULL")
        .select("_row", "part", "o.span", F.explode("o.patterns").alias("pattern")).join(confident_patterns(seen), "pattern")
        .groupBy("_row", "part", "span.start", "span.end").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"), F.first("span.value").alias("value"))
        .groupBy("_row", "part").agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("more"))
    )
    joined = seen.drop("all").join(more, ["_row", "part"], "left")
    spans = in_order(F.concat("base", F.coalesce("more", F.array().cast(SPAN))))
    part = F.struct(F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("at", F.lit(0)).alias("at"), "base", spans.alias("spans"))
    return joined.groupBy("_row").agg(F.first("doc").alias("doc"), F.array_sort(F.collect_list(part)).alias("parts"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (without text) with ``base``, the spans that fixed patterns find, and ``spans``, all spans in order.

    Texts are searched whole; a null text has no spans. Offsets are code points, ends exclusive. Repeated rows are kept.
    """
    def whole(kind: str) -> Column:
        moved = lambda p: F.transform(p[kind], lambda s: F.struct(
            (s["start"] + p["at"]).alias("start"), (s["end"] + p["at"]).alias("end"), s["kind"].alias("kind"), s["value"].alias("value")
        ))
        return F.flatten(F.transform("parts", moved)).alias(kind)

    return _found(docs).select("doc.*", whole("base"), whole("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


@keeps_columns
def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; rows are matched by id and text, all other columns stay.

    A null or empty text stays as it is, and repeated rows stay alike.
    """
    row = F.xxhash64("doc_id", "text")
    found = _found(docs.select(row.alias("_row_key"), "text")).where(F.exists("parts", lambda p: F.size(p["spans"]) > 0))
    found = found.groupBy("doc._row_key").agg(F.first("parts.spans").alias("_spans"))
    joined = docs.withColumn("_row_key", row).join(found, "_row_key", "left")
    pieces = F.regexp_extract_all("text", F.lit(PART), F.lit(0))
    text = F.when(F.col("_spans").isNotNull(), F.array_join(F.zip_with(pieces, "_spans", masked), "")).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
