"""Parsing list-of-strings literals such as ``['a', "it's"]`` inside the JVM.

A cell is valid when the whole text is one bracketed, comma-separated list of single- or
double-quoted strings (a trailing comma allowed). Elements are unquoted and their backslash
escapes undone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats never go back, so entries and lists of any length match without deep recursion.
ELEMENT = r"""'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+\""""
LIST_LITERAL = r"\A\[\s*+(?:(?:" + ELEMENT + r")(?:\s*+,\s*+(?:" + ELEMENT + r"))*+\s*+,?\s*+)?\]\z"
ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[\s\S])"
# What single characters after a backslash stand for; a backslash before a line break joins the lines.
SINGLE = {"'": "'", '"': '"', "\\": "\\", "n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\n": ""}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_list_literal(c) -> Column:
    return F.coalesce(_c(c).rlike(LIST_LITERAL), F.lit(False))


def _character(escape: Column) -> Column:
    """The character an escape stands for; an unknown escape stays as it is."""
    kind, rest = F.substring(escape, 2, 1), F.substring(escape, F.lit(3), F.length(escape))
    code = F.when(kind.isin("x", "u", "U") & (rest != ""), F.conv(rest, 16, 10)).when(
        kind.rlike("[0-7]"), F.conv(F.substring(escape, F.lit(2), F.length(escape)), 8, 10)
    ).cast("bigint")
    real = (code < 0xD800) | code.between(0xE000, 0x10FFFF)
    found = F.when(real, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    for letter, char in SINGLE.items():
        found = F.when(kind == letter, F.lit(char)).otherwise(found)
    return F.coalesce(found, escape)


def unescape(c: Column) -> Column:
    """Undo the backslash escapes of a Python string literal, named characters aside."""
    between = F.split(c, ESCAPE, -1)
    escapes = F.regexp_extract_all(c, F.lit(ESCAPE), F.lit(0))
    joined = F.array_join(F.zip_with(between, escapes, lambda text, e: F.concat(text, F.coalesce(_character(e), F.lit("")))), "")
    return F.when(F.contains(c, F.lit("\\")), joined).otherwise(c)


def parse_list_literal(c) -> Column:
    """array<string> of the literal's elements, or null when the text is not a valid literal."""
    s = _c(c)
    elems = F.regexp_extract_all(s, F.lit(ELEMENT), 0)
    unquoted = F.transform(elems, lambda e: unescape(F.substring(e, F.lit(2), F.length(e) - 2)))
    return F.when(is_list_literal(s), unquoted)
