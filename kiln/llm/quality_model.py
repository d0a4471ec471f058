"""Text quality from trusted positives and unlabelled web text: non-negative positive-unlabelled learning.

Only texts marked good are trusted; everything else is unlabelled. With the share of good texts (the class
prior) the risk on bad texts is estimated as the unlabelled risk less the prior's part of the positive risk,
and never let below zero, which is what keeps a flexible model from fitting noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import utf8
from kiln.llm.labelled import labelled_texts
from kiln.llm.text_stats import RATIOS, document_stats, text_stats

# Texts of each kind, trusted and unlabelled, that the model is fitted on.
MAX_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """An additive model: each statistic falls into one of its bins, and the bins' weights add up to the log odds."""

    edges: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_binned(x, self.edges) @ self.weights))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """One column per bin of each statistic, 1 where the value lies in it, and a constant."""
    parts = [np.eye(len(e) + 1)[np.searchsorted(e, x[:, j], side="left")] for j, e in enumerate(edges)]
    return np.hstack([*parts, np.ones((len(x), 1))])


def fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 24, steps: int = 1500,
    rate: float = 0.05, decay: float = 1e-4,
) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss by Adam over full batches."""
    both = np.vstack([positive, unlabelled])
    edges = [np.unique(np.quantile(both[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(both.shape[1])]
    p, u = _binned(positive, edges), _binned(unlabelled, edges)
    w, m, v = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        good = -prior * (p.T @ (1 - sp)) / len(p)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad = (u.T @ su) / len(u) - prior * (p.T @ sp) / len(p)
        # below zero the risk on bad texts is overfitted: step back up instead of further down
        gradient = (good + bad if bad_risk >= 0 else -bad) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(edges, w, prior)


def _stats_of(texts: DataFrame) -> np.ndarray:
    rows = texts.select("doc_id", document_stats("text").alias("s")).select("doc_id", *[f"s.{r}" for r in RATIOS]).toPandas()
    return rows.sort_values(["doc_id", *RATIOS])[RATIOS].to_numpy(float)


def train(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = MAX_ROWS) -> QualityModel | None:
    """Fit on trusted texts (``labels.quality`` is 1 and ``learn`` admits the doc_id) and unlabelled ones.

    The class prior is the share of good ones among the labels that ``learn`` admits. None without such labels.
    """
    known = labels.where(learn & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    if prior is None:
        return None
    positive = _stats_of(labelled_texts(docs, labels.where("quality = 1"), "quality", max_rows, learn))
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(max_rows)
    unlabelled = _stats_of(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi"))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, min(max(prior, 0.01), 0.99))


def quality_score(model: QualityModel | None) -> Column:
    """Probability that a whole text is good; 0.5 for all if there was nothing to learn from."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(model.score(np.array([text_stats(t)[1] for t in utf8(texts)])))

    return score("text")
