"""Quality rules learned from labelled statistics as an ordered decision list.

Sequential covering: grow a conjunction of thresholds on two thirds of the rows until it holds no
wanted text, prune it on the other third, keep it if it is precise there, remove what it covers, and
go on with the rest. The list is then one Spark CASE expression over the statistics, so that anyone
can read why a text was rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import keeps_columns
from kiln.llm.labelled import labelled_texts
from kiln.llm.text_stats import RATIOS, document_stats

# Labelled texts the rules are fitted on.
MAX_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    """``name`` is above (or at most) ``limit``."""

    name: str
    above: bool
    limit: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.limit if self.above else values <= self.limit

    def column(self, stats: str) -> Column:
        value = F.col(f"{stats}.{self.name}")
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.limit:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    hit = np.ones(len(x), dtype=bool)
    for c in rule:
        hit &= c.holds(x[:, names.index(c.name)])
    return hit


def _best_condition(x: np.ndarray, bad: np.ndarray, names: list[str], cuts: int) -> Condition | None:
    """The threshold with the largest information gain for the rows left under the rule so far."""
    n_bad, n = bad.sum(), len(bad)
    now, best, found = np.log2(n_bad / n), 1e-9, None
    for j, name in enumerate(names):
        order = np.argsort(x[:, j], kind="stable")
        values, marks = x[order, j], np.cumsum(bad[order])
        ends = np.flatnonzero(values[1:] > values[:-1])
        if len(ends) > cuts:
            ends = ends[np.linspace(0, len(ends) - 1, cuts).astype(int)]
        for above in (False, True):
            p = (n_bad - marks[ends]) if above else marks[ends]
            total = (n - ends - 1) if above else ends + 1
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / total) - now), 0)
            if len(gain) and gain.max() > best:
                k = ends[int(gain.argmax())]
                # nearer to the bad side of the gap, so that a text between the classes is kept
                bad_side, good_side = (values[k + 1], values[k]) if above else (values[k], values[k + 1])
                best, found = gain.max(), Condition(name, above, float(0.9 * bad_side + 0.1 * good_side))
    return found


def learn_rules(
    x: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9, least: int = 5,
    max_conditions: int = 4, cuts: int = 256, seed: int = 0,
) -> list[Rule]:
    """Ordered conjunctions that reject bad rows; none if either class is missing.

    A rule must cover ``least`` rows and be right for ``precision`` of them, both over all rows left and
    over the part it was pruned on.
    """
    grow = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left, rules = np.ones(len(x), dtype=bool), []
    while (left & grow & bad).any():
        rule: Rule = ()
        rows = left & grow
        while len(rule) < max_conditions and (rows & ~bad).any():
            found = _best_condition(x[rows], bad[rows], names, cuts)
            if found is None:
                break
            rule += (found,)
            rows &= _covers((found,), x, names)

        def worth(r: Rule) -> float:
            hit = _covers(r, x, names) & left & ~grow
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, x, names) & left
        if not rule or hit.sum() < least or bad[hit].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_column(rules: list[Rule], stats: str) -> Column:
    """The rule that rejects a text, as its own words, else null: one CASE, the first that fits decides."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        fits = rule[0].column(stats)
        for c in rule[1:]:
            fits &= c.column(stats)
        verdict = F.when(fits, " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> list[Rule]:
    """Learn rejection rules from ``labels.quality`` (0 is bad) on at most ``max_rows`` labelled texts."""
    sample = labelled_texts(docs, labels, "quality", max_rows, F.lit(True)).withColumn("s", document_stats("text"))
    rows = sample.select("doc_id", *[f"s.{r}" for r in RATIOS], "quality").toPandas().sort_values(["doc_id", *RATIOS])
    if not len(rows):
        return []
    return learn_rules(rows[RATIOS].to_numpy(float), rows["quality"].to_numpy() == 0, RATIOS)


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add ``_rules``: the statistics, whether the fixed limits fail, the rule that rejects, and ``kept``.

    Fixed limits reject texts of under ``min_words`` words and those of which more than ``max_repeat_percent``
    percent of the words lie in repeated three-word windows; a null or empty text so fails too. The learned
    list judges the rest; without labels it is empty and keeps them.
    """
    rules = fit_rules(docs, labels)
    judged = docs.withColumn("_stats", document_stats("text"))
    failed = (F.col("_stats.n_words") < min_words) | (
        100 * F.col("_stats.n_repeat_words") > max_repeat_percent * F.col("_stats.n_words")
    )
    rule = rules_column(rules, "_stats")
    return judged.withColumn(
        "_rules", F.struct("_stats", failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept"))
    ).drop("_stats")


@keeps_columns
def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps; repeated rows are judged alike, and null and empty texts go."""
    return judge(docs, labels).where("_rules.kept").select(*docs.columns)
