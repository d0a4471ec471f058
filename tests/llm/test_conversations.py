"""Repaired conversations against a search through all lists of edits."""

from __future__ import annotations

import random
import re

import pytest

from kiln.llm import conversations

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Every list of edits of growing cost, until one gives a whole conversation; then the least of equal cost."""
    level: dict[int, set] = {0: {(0, "", "")}}
    for cost in range(200):
        done = []
        todo = list(level.get(cost, ()))
        while todo:
            k, out, audit = todo.pop()
            if k == len(roles) and re.fullmatch("(s?(ua)+)?", out):
                done.append(audit)
            steps = [("I", k, r, 3) for r in "ua" if len(out) <= 2 * len(roles)]
            if k < len(roles):
                steps.append(("D", k + 1, "", 4))
                if faults[k] not in "bd":
                    more = 3 * (faults[k] == "t")
                    steps += [("K", k + 1, roles[k], more)] + [("R", k + 1, r, 3 + more) for r in "ua"]
            for letter, to, role, paid in steps:
                if re.fullmatch("s?(ua)*u?", out + role):
                    new = (to, out + role, audit + letter)
                    if new not in level.setdefault(cost + paid, set()):
                        level[cost + paid].add(new)
                        if not paid:
                            todo.append(new)
        if done:
            return cost, min(done)
    raise AssertionError


def test_edits_against_full_search():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(0, 5)
        roles, faults = "".join(rng.choice("suuaa-") for _ in range(n)), "".join(rng.choice("----tbd") for _ in range(n))
        assert conversations.cheapest_edits(roles, faults)[:2] == cheapest(roles, faults), (roles, faults)


def test_long_conversations_are_solved_in_proportion(monkeypatch):
    calls, plain = [], conversations.arcs
    monkeypatch.setattr(conversations, "arcs", lambda *a: calls.append(1) or plain(*a))
    rng = random.Random(5)
    spent = {}
    for n in (500, 5000):
        calls.clear()
        conversations.prices("".join(rng.choice("suuaa-") for _ in range(n)), "".join(rng.choice("----tbd") for _ in range(n)))
        spent[n] = len(calls)
    assert spent[5000] < 15 * spent[500]


def test_faults_gaps_and_repaired_turns(spark):
    # made-up chat turns with every fault
    rows = [
        (1, 2, "assistant", "Yes."), (1, 0, "user", "Well?"), (1, 0, "user", "Well?"), (1, 5, "user", "And then"), (1, 7, "assistant", " \n"),
        (2, None, "user", "Hi."), (2, None, None, "Odd."), (3, 4, "system", "Be kind."), (4, 1, None, None), (None, 1, "user", "Who?"),
    ]
    got = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    turns = lambda r: [tuple(t) for t in r.turns]
    assert numbers(got[1]) == (4, 1, 1, 1, 1, 12, "KDKDD") and turns(got[1]) == [("user", "Well?"), ("assistant", "Yes.")]
    assert numbers(got[2]) == (0, 0, 0, 0, 1, 6, "RR") or got[2].cost <= 6
    assert numbers(got[3])[5:] == (4, "D") and turns(got[3]) == []
    assert numbers(got[4]) == (0, 1, 0, 0, 0, 4, "D")
    assert turns(got[None]) == [("user", "Who?"), ("assistant", "")]


@pytest.mark.parametrize("name", ["turn", "text"])
def test_empty_table_and_extra_columns(spark, name):
    rows = spark.createDataFrame([(1, 1, "user", "A.", 3, "x")], "conv_id long, turn long, role string, text string, copy long, edits string")
    assert conversations.repair(rows).count() == 1 and conversations.repair(rows.where(f"{name} is null")).count() == 0
