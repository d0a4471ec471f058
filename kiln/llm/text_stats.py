"""Statistics of whole texts that tell prose from junk: lengths, symbols, capitals, repeated lines and words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kiln.llm.common import BLANK, utf8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = [
    "log_words", "mean_word", "symbol_share", "upper_share", "digit_share", "mark_share",
    "bare_mark_share", "dup_line_share", "repeat_share", "distinct_share", "top_word_share",
]

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~" + SYMBOLS
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
# Bytes 0x80-0xBF continue a UTF-8 character, so code points are the bytes without them.
CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, first finds included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    again = np.fromiter((found[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


def text_stats(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and ratios of one text; every ratio of an empty text is 0."""
    words = text.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(RATIOS)
    held = lambda kinds: len(text) - len(text.translate(None, kinds))
    chars = len(text.translate(None, BLANK + CONTINUATION))
    symbols = held(SYMBOLS)
    lines = [x for x in text.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    found = Counter(words)
    bare = sum(c for w, c in found.items() if not w.strip(MARKS))
    return [n, chars, symbols, dup_lines, repeats], [
        float(np.log1p(n)), chars / n, symbols / chars, held(UPPER) / chars, held(DIGITS) / chars, held(MARKS) / chars,
        bare / n, dup_lines / len(lines), repeats / n, len(found) / n, max(found.values()) / n,
    ]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(r, DoubleType()) for r in RATIOS]))
def document_stats(texts: pa.Array) -> pa.Array:
    """A struct of all statistics for each text; a null counts as empty."""
    rows = [text_stats(t) for t in utf8(texts)]
    counts = np.array([r[0] for r in rows], dtype=np.int64).reshape(len(rows), len(COUNTS))
    ratios = np.array([r[1] for r in rows], dtype=np.float64).reshape(len(rows), len(RATIOS))
    columns = [*map(pa.array, counts.T.copy()), *map(pa.array, ratios.T.copy())]
    return pa.StructArray.from_arrays(columns, names=COUNTS + RATIOS)
