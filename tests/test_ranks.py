"""Skew-safe prefix sums, average ranks and exact AUC against brute force on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from kiln.operators.windows import average_rank, prefix_sums


def _rows(n=1500, seed=1):
    """One hot group holding most rows, small groups, a null group and some null scores."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else [None, "a", "b"][int(rng.integers(0, 3))]
        s = None if rng.random() < 0.03 else float(np.round(rng.random(), 2))
        out.append((i, g, s, int(rng.random() < 0.3)))
    return out


@pytest.fixture(scope="module")
def table(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, "i int, g string, s double, y int").repartition(5)


def _brute_rank(rows, g, s):
    same = [r[2] for r in rows if r[1] == g and r[2] is not None]
    return sum(1 for x in same if x < s) + (sum(1 for x in same if x == s) + 1) / 2


def test_average_rank_matches_brute_force(table):
    rows, df = table
    got = {r.i: r.rk for r in average_rank(df, ["g"], "s", "rk").collect()}
    assert len(got) == len(rows)
    for i, g, s, _y in rows:
        assert got[i] == (None if s is None else pytest.approx(_brute_rank(rows, g, s)))


def test_prefix_sums_over_groups(spark):
    df = spark.createDataFrame([("x", 1, 2), ("x", 2, 3), ("x", 5, 4), (None, 1, 7), (None, 3, 1), ("y", 0, 9)],
                               "g string, o int, v int")
    got = {(r.g, r.o): r.v_before for r in prefix_sums(df, ["g"], ["o"], ["v"]).collect()}
    assert got == {("x", 1): 0, ("x", 2): 2, ("x", 5): 5, (None, 1): 0, (None, 3): 7, ("y", 0): 0}


def _brute_auc(pairs):
    low = float("-inf")
    pos = [low if s is None else s for s, y in pairs if y == 1]
    neg = [low if s is None else s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
