"""Text column expressions: whitespace flattening, tokenizers and phrase normalisation.

Word characters are spelled as one explicit Unicode class so that every engine that reads the
same pattern agrees on what a word is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, combining marks, decimal digits, letter numbers such as Ⅳ, and connector punctuation (underscore and kin).
WORD_CLASS = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]"
WORD_RUN = WORD_CLASS + "{2,}"
# Characters that prose tokenisation turns into spaces, besides digits.
PROSE_SEPARATORS = ",.:-()/%<>"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_whitespace(c) -> Column:
    """Each newline, carriage return and tab becomes one space, so character offsets are kept."""
    return F.translate(_c(c), "\n\r\t", "   ")


def prose_tokens(c) -> Column:
    """Lower-case (null as ''), digits and , . : - ( ) / % < > to spaces, split on whitespace runs.

    Leading or trailing white space yields an empty first or last token, which is kept.
    """
    s = F.lower(F.coalesce(_c(c), F.lit("")))
    s = F.regexp_replace(s, r"[\p{Nd},.:\-()/%<>]", " ")
    return F.split(s, r"(?U)\s+", -1)


def title_tokens(c) -> Column:
    """Lower-case, delete '.' and ',', split on single spaces (double spaces give empty tokens)."""
    return F.split(F.translate(F.lower(_c(c)), ".,", ""), " ", -1)


def word_runs(c) -> Column:
    """Runs of two or more word characters, in order."""
    return F.regexp_extract_all(_c(c), F.lit(WORD_RUN), 0)


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: inside a lambda, an expression runs again for every element."""
    return F.transform(F.array(value), use)[0]


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by every adjacent pair of tokens joined by one space."""

    def joined(t: Column) -> Column:
        pairs = F.when(
            F.size(t) >= 2,
            F.transform(F.sequence(F.lit(0), F.size(t) - 2), lambda i: F.concat(t[i], F.lit(" "), t[i + 1])),
        ).otherwise(F.array().cast("array<string>"))
        return F.concat(t, pairs)

    return let(tokens, joined)


def starts_of(lengths: Column) -> Column:
    """Sum of all lengths before each one, by way of the sums of blocks of about the root of their number."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda acc, x: acc + x)

    def of(v: Column) -> Column:
        n, step = F.size(v), F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.sequence(F.lit(0), F.floor((n - 1) / step).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(v, b * step + 1, step)))
        before = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))

        def start(ahead: Column) -> Column:
            return F.transform(v, lambda _, i: ahead[F.floor(i / step).cast("int")] + total(F.slice(v, F.floor(i / step).cast("int") * step + 1, i % step)))

        return let(before, start)

    return let(lengths, of)


def nonspace_tokens(c) -> Column:
    """Maximal runs of non-white-space characters with 0-based start and end-exclusive end.

    Returns array<struct<token:string,start:int,end:int>>, empty for a null or empty text. Offsets are found by
    splitting on white space and adding up lengths, all inside the JVM.
    """
    s = _c(c)
    # pieces alternate between runs of white space and runs of other characters
    pieces = F.split(s, r"(?U)(?<=\s)(?=\S)|(?<=\S)(?=\s)", -1)

    def tokens(parts: Column) -> Column:
        placed = F.zip_with(
            parts, starts_of(F.transform(parts, lambda p: F.length(p))),
            lambda p, at: F.struct(p.alias("token"), at.cast("int").alias("start"), (at + F.length(p)).cast("int").alias("end")),
        )
        return F.filter(placed, lambda t: t["token"].rlike(r"^(?U)\S"))

    none = F.array().cast("array<struct<token:string,start:int,end:int>>")
    return F.when(s.isNull() | (F.length(s) == 0), none).otherwise(let(pieces, tokens))


def normalize_concept(c) -> Column:
    """In order: 'I-year' -> '1-year', '-OR-' -> ' or ', every remaining hyphen -> space."""
    s = F.replace(_c(c), F.lit("I-year"), F.lit("1-year"))
    s = F.replace(s, F.lit("-OR-"), F.lit(" or "))
    return F.replace(s, F.lit("-"), F.lit(" "))


def punctuation_pieces(c) -> Column:
    """Lower-case, split on white space runs, then split each punctuation character off as its own piece."""
    s = F.lower(_c(c))
    pieces = F.regexp_extract_all(s, F.lit(r"(?U)\p{P}|[^\p{P}\s]+"), 0)
    return F.filter(pieces, lambda p: F.length(p) > 0)
