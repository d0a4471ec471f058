"""Toxic language by a learned lexicon, found even when misspelled, and scored by how and where it is used.

Words that mark toxic texts are learned from labels and laid out as a trie. Intersected with the automaton that
accepts everything within one edit, the trie becomes one table of states, and all distinct words of a block of
texts run through it together, one character at a time. What surrounds a match then tells abuse from quotation:
a term between quotation marks within its window counts on its own, with a weight fitted like all others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from kiln.llm.common import stored, text_blocks
from kiln.llm.labelled import labelled_texts

# Labelled texts to learn from, one half for the lexicon and one for the weights.
MAX_ROWS = 40_000
# Terms that share one table of states; a larger lexicon has several tables.
TABLE_TERMS = 400
# Terms of fewer letters must match exactly: one edit makes too many harmless words of them.
FUZZY_FROM = 5
# So must terms whose misspellings occur in more than this share of the clean texts learned from.
HARMLESS = 0.001
# Words on either side of a match in which quotation marks are looked for.
WINDOW = 8
# Bytes of text that are split into words at a time: as Python strings, words take many times their size.
BLOCK_BYTES = 1 << 20

QUOTES = "\"'“”„‟«»‹›‘’"
# ASCII characters other than letters part words.
APART = {c: " " for c in range(128) if not chr(c).isalpha()} | {ord(c): " " for c in QUOTES}
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + QUOTES
FEATURES = ["any", "terms", "weight", "rate", "misspelled", "quoted", "quoted_rate"]


class LexiconAutomaton:
    """Accepts the terms of a lexicon, and what is one insertion, deletion or substitution away from the ``loose`` ones."""

    def __init__(self, terms: list[str], loose: set[str]) -> None:
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for k, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = k
        self.longest = max(map(len, terms), default=0) + 1
        letters = sorted({c for t in terms for c in t})
        self.classes = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 256 else np.uint16)
        self.classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

        def state(exact: set[int], edited: set[int]) -> tuple[frozenset[int], frozenset[int]]:
            skipped = {child for n in exact for child in children[n].values()}
            return frozenset(exact), frozenset((edited | skipped) - exact)

        start, dead = state({0}, set()), (frozenset(), frozenset())
        number, todo, rows = {dead: 0, start: 1}, [dead, start], []
        for exact, edited in todo:
            changed = exact | {child for n in exact for child in children[n].values()}
            row = []
            for c in (None, *letters):
                to = state({children[n][c] for n in exact if c in children[n]}, changed | {children[n][c] for n in edited if c in children[n]})
                if to not in number:
                    number[to] = len(todo)
                    todo.append(to)
                row.append(number[to])
            rows.append(row)
        self.table = np.array(rows, dtype=np.int32)
        near = {n for n, k in ends.items() if terms[k] in loose}
        hits = [([ends[n] for n in e if n in ends], [ends[n] for n in d if n in near]) for e, d in todo]
        self.term = np.array([min(e or d, default=-1) for e, d in hits], dtype=np.int32)
        self.edits = np.array([0 if e else 1 for e, _ in hits], dtype=np.int8)

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of a term it is, or is one edit from, else -1; and the edits."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        letters = self.classes[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64) if len(words) else sizes
        states = np.where(sizes <= self.longest, 1, 0).astype(np.int32)
        going = np.flatnonzero(states)
        for k in range(self.longest):
            going = going[(sizes[going] > k) & (states[going] > 0)]
            states[going] = self.table[states[going], letters[starts[going] + k]]
        return self.term[states], self.edits[states]


class Lexicon:
    """A lexicon of any size over as many automata as it needs."""

    def __init__(self, terms: list[str], loose: set[str]) -> None:
        self.terms = terms
        self.parts = [(k, LexiconAutomaton(terms[k : k + TABLE_TERMS], loose)) for k in range(0, len(terms), TABLE_TERMS)]

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of a term it is, or else is one edit from, else -1; and the edits."""
        term, edits = np.full(len(words), -1), np.ones(len(words), np.int8)
        for first, part in self.parts:
            found, changed = part.match(words)
            better = (found >= 0) & ((term < 0) | (changed < edits))
            term[better], edits[better] = found[better] + first, changed[better]
        return term, edits


def words_of(token: str) -> list[str]:
    """What a run without white space may say: itself without the marks at its ends, and the words that marks in it part."""
    whole, parts = token.strip(MARKS), token.translate(APART).split()
    return parts if not whole or parts == [whole] else [whole, *parts]


def quotations(tokens: list[str]) -> list[tuple[int, int]]:
    """First and last token of every quotation: an opening mark and the next closing one, at most two windows apart."""
    found, opened = [], None
    for at, token in enumerate(tokens):
        if token[0] in QUOTES and (opened is None or at - opened > 2 * WINDOW):
            opened = at
        closed = token.rstrip(".,;:!?")
        if opened is not None and closed[-1:] and closed[-1] in QUOTES and (len(closed) > 1 or at > opened):
            if at - opened <= 2 * WINDOW:
                found.append((opened, at))
            opened = None
    return found


def _features(texts: list[str], lexicon: Lexicon, weights: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """One row of FEATURES per text, and the terms found in it."""
    docs = [[w for token in t.lower().split() for w in words_of(token)] for t in texts]
    codes, words = pd.factorize(np.array([w for d in docs for w in d], dtype=object))
    term, edits = lexicon.match(list(words))
    places = np.flatnonzero(term[codes] >= 0) if len(words) else np.empty(0, int)
    owner = np.searchsorted(np.cumsum([len(d) for d in docs]), places, side="right")
    held: dict[int, dict[str, tuple[int, int]]] = defaultdict(dict)
    for d, c in zip(owner.tolist(), codes[places].tolist()):
        held[d][words[c]] = (int(term[c]), int(edits[c]))
    rows, found = np.zeros((len(texts), len(FEATURES))), [[] for _ in texts]
    for d, matches in held.items():
        plain, spelled, quoted, n_plain, n_quoted = set(), set(), set(), 0, 0
        raw = texts[d].lower().split()
        inside = {k for a, b in quotations(raw) for k in range(a, b + 1)}
        for at, token in enumerate(raw):
            for word in words_of(token):
                if word not in matches:
                    continue
                k, edit = matches[word]
                if at in inside:
                    quoted.add(k)
                    n_quoted += 1
                else:
                    plain.add(k)
                    n_plain += 1
                    if not edit:
                        spelled.add(k)
        weight = float(weights[list(plain)].sum()) if plain else 0.0
        rows[d] = [
            bool(plain), np.log1p(len(plain)), np.log1p(weight), np.log1p(1000 * n_plain / len(raw)),
            np.log1p(len(plain - spelled)), np.log1p(len(quoted - plain)), np.log1p(1000 * n_quoted / len(raw)),
        ]
        found[d] = sorted({lexicon.terms[k] for k in plain | quoted})
    return rows, found


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The whole texts of a column in blocks of about BLOCK_BYTES; a null text is empty."""
    for block in text_blocks(iter([pa.record_batch([texts], names=["text"])]), "text", BLOCK_BYTES):
        yield [t or "" for t in block.column("text").to_pylist()]


@F.arrow_udf(ArrayType(StringType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.string())
    parts = [pa.array([sorted({w for token in set(t.lower().split()) for w in words_of(token)}) for t in block], kind) for block in _blocks(texts)]
    return pa.concat_arrays([pa.array([], kind), *parts])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the log odds of each term, the terms that may be misspelled, and the weights of FEATURES with a constant last."""

    terms: list[str]
    loose: set[str]
    odds: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(rows @ self.weights[:-1] + self.weights[-1])))


def learn_lexicon(texts: DataFrame, least: int = 4) -> tuple[list[str], np.ndarray, set[str]]:
    """Words that make label 1 likelier (text, toxic), by how much, and which of them may be misspelled.

    Words are counted once per different text. All that pass the tests are kept; the texts learned from bound them.
    """
    once = texts.dropDuplicates(["text"])
    n = once.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    bad, good = float(n.get(1, 0)), float(n.get(0, 0))
    counts = stored(
        once.select(F.explode(_distinct_words("text")).alias("word"), "toxic").groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    top = (
        counts.where((F.col("bad") >= least) & (F.length("word") >= 3)).withColumn("odds", odds).where("odds > 2")
        .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "word").toPandas()
    )
    terms = top["word"].tolist()
    long = {t for t in terms if len(t) >= FUZZY_FROM}
    lexicon = Lexicon(terms, long)

    @F.arrow_udf(StringType())
    def misspelled(words: pa.Array) -> pa.Array:
        found, edits = lexicon.match(words.to_pylist())
        return pa.array([terms[k] if k >= 0 and e else None for k, e in zip(found, edits)], pa.string())

    harmless = (
        counts.where("good > 0").select(misspelled("word").alias("term"), "good").where("term IS NOT NULL")
        .groupBy("term").agg(F.sum("good").alias("good")).where(F.col("good") > HARMLESS * good).toPandas()
    )
    return terms, top["odds"].to_numpy(float), long - set(harmless["term"])


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the constant is not shrunk."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, hold = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + hold, x.T @ (p - y) + hold @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = MAX_ROWS) -> ToxicityModel | None:
    """Learn from ``labels.toxic`` where ``learn`` admits the doc_id; None unless both labels occur in both halves."""
    texts = labelled_texts(docs, labels, "toxic", max_rows, learn).withColumn("half", F.pmod(F.xxhash64(F.lit(2), "text"), F.lit(2)))
    terms, odds, loose = learn_lexicon(texts.where("half = 0"))
    if not terms:
        return None
    lexicon = Lexicon(terms, loose)

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(column: pa.Array) -> pa.Array:
        rows = [row for block in _blocks(column) for row in _features(block, lexicon, odds)[0].tolist()]
        return pa.array(rows, pa.list_(pa.float64()))

    rows = texts.where("half = 1").select("doc_id", "toxic", features("text").alias("x")).toPandas().sort_values(["doc_id", "toxic"])
    if rows["toxic"].nunique() < 2:
        return None
    return ToxicityModel(terms, loose, odds, _fit(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(float)))


def toxicity(model: ToxicityModel | None) -> Column:
    """A struct for each whole ``text``: score (probability of label 1) and terms found; 0 and none without a model."""
    lexicon = Lexicon(model.terms, model.loose) if model else None

    @F.arrow_udf("score double, terms array<string>")
    def judge(column: pa.Array) -> pa.Array:
        scores, found = [], []
        for texts in _blocks(column) if lexicon else ():
            rows, terms = _features(texts, lexicon, model.odds)
            scores += model.score(rows).tolist()
            found += terms
        if lexicon is None:
            scores, found = [0.0] * len(column), [[]] * len(column)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))], names=["score", "terms"])

    return judge("text")
