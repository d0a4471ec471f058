"""Operators on single texts against plain versions of what they compute."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from kiln.llm import decision_list, pii, quality_model, toxicity
from kiln.llm.text_stats import repeated_words, text_stats
from tests.llm.conftest import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


def test_fixed_patterns_match_plain_search(spark):
    rng = random.Random(1)
    # made-up personal data in every neighbourhood that a pattern could trip over
    texts = ["a@b.co_x@y.zz.é a@b", "1.2.3.4.5.6.7.8 999.1.1.1 0.0.0.0255", "4111 1111-1111 1111 1", "é4111111111111111é +49 (170) 1234-567.", ""]
    texts += ["".join(rng.choice("0123456789@.+- ab") for _ in range(300)) for _ in range(300)]
    texts += ["a" * 100_000 + "@", "9" * 100_000, "4111111111111111 " * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = {r.k: r.s for r in df.select("k", pii.listed(pii.base_spans(F.col("text"))).alias("s")).collect()}
    assert got == {k: plain_spans(t) for k, t in enumerate(texts)}


def test_context_finds_and_masks_unseen_identifiers(spark):
    rng = random.Random(2)
    # made-up card numbers after one phrase; the last fails its check digit, so only its context can find it
    cards = []
    while len(cards) < 30:
        number = "".join(rng.choice("0123456789") for _ in range(16))
        cards += [number] if luhn(number) and number not in cards else []
    rows = [(k, f"{prose(rng, 9)} card number {c} {prose(rng, 9)}") for k, c in enumerate(cards)]
    rows += [(100, "please use card number 4111111111111112 today"), (101, f"room 123456 {prose(rng, 5)}"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert found[100].base == [] and [(s.kind, s.value) for s in found[100].spans] == [("card", "4111111111111112")]
    assert found[101].spans == [] and found[102].spans == [] and len(found[0].spans) == 1
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[100] == "please use card number [CARD] today" and masked[102] is None


def test_long_lists_take_time_in_proportion(spark):
    # made-up addresses and numbers
    line = lambda k: f"write to user{k}@mail{k % 7}.example or 10.0.{k % 256}.7\n" if k % 3 else f"user{k}@host.example "
    text = "".join(map(line, range(60_000)))
    docs = spark.createDataFrame([(1, text), (2, "é " * 5000 + "a@b.cc")], "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r.base for r in pii.find_personal_data(docs).collect()}
    places = [m.span() for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+\.[a-z]+|10\.0\.[0-9]+\.7", text)]
    assert [(s.start, s.end) for s in found[1]] == places and [(s.start, s.end) for s in found[2]] == [(10_000, 10_006)]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}[1]
    assert masked == re.sub(r"10\.0\.[0-9]+\.7", "[IP]", re.sub(r"[a-z0-9]+@[a-z0-9]+\.[a-z]+", "[EMAIL]", text))
    assert time.monotonic() - began < 300  # minutes, not the hours of a search whose time grows with the square


def test_repeated_windows_against_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert repeated_words(words) == len(hit)


def test_counts_of_a_text_against_plain_ones():
    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice(["a", "\u00e9", "\u201c", "#", "<", "$", " ", "\t", "\n", "\n", "\r", "ab ", "\u00a0"]) for _ in range(rng.randint(0, 40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = sum(x in lines[:k] for k, x in enumerate(lines))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert text_stats(text.encode())[0][:4] == [len(words), sum(map(len, words)), symbols, repeated]


def test_rules_separate_and_read_as_conditions(spark):
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    bad = (x[:, 0] > 0.8) | ((x[:, 1] < 0.3) & (x[:, 2] > 0.5))
    names = ["a", "b", "c"]
    rules = decision_list.learn_rules(x, bad, names)
    rows = spark.createDataFrame([(tuple(map(float, r)),) for r in x], "s struct<a:double,b:double,c:double>")
    rejected = np.array([r[0] is not None for r in rows.select(decision_list.rules_column(rules, "s")).collect()])
    assert (rejected == bad).mean() > 0.97
    assert decision_list.learn_rules(x, np.zeros(3000, bool), names) == []


def test_quality_learns_from_positives_and_unlabelled():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (20_000, 2)), rng.normal(4, 1, (5000, 2))
    model = quality_model.fit(good[:10_000], np.vstack([good[10_000:], bad[:2500]]), prior=0.8)
    assert (model.score(good[10_000:]) >= 0.7).mean() > 0.95 and (model.score(bad[2500:]) >= 0.7).mean() < 0.05


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_what_is_one_edit_away():
    rng = random.Random(4)
    terms, loose = ["abcab", "abba", "réba", "cabcab"], {"abcab", "cabcab"}
    lexicon = toxicity.LexiconAutomaton(terms, loose)
    words = ["".join(rng.choice("abcéx") for _ in range(rng.randint(1, 8))) for _ in range(5000)] + terms + ["abcabx", "bcab"]
    found, distance = lexicon.match(words)
    for word, k, edit in zip(words, found, distance):
        near = {t for t in terms if t == word or (t in loose and edits(t, word) <= 1)}
        assert (k >= 0) == bool(near) and (k < 0 or (terms[k] in near and edit == edits(terms[k], word)))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["gromblat", "fizzwock", "snorgle"]  # made up for the test
    def text(bad: bool) -> str:
        words = prose(rng, 60).split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(50), rng.choice(insults))
        return " ".join(words)
    rows = [(k, text(k % 3 == 0), int(k % 3 == 0)) for k in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 200)
    more = [(1000, "you gromblatt " + prose(rng, 30) + " fizzwok snorgel"), (1001, None)]
    scored = docs.where("doc_id >= 200").unionByName(spark.createDataFrame(more, docs.schema)).select("doc_id", toxicity.toxicity(model)["score"].alias("score"))
    score = {r.doc_id: r.score for r in scored.collect()}
    assert all((score[k] >= 0.5) == (k % 3 == 0) for k in range(200, 300))
    assert score[1000] >= 0.5 > score[1001]


def test_disguised_terms_and_quotations():
    # made-up insults, disguised and quoted
    lexicon, odds = toxicity.Lexicon(["gromblat", "fizzwock"], {"gromblat", "fizzwock"}), np.ones(2)
    texts = ["you gr0mblat!", "you fizz*ock, (gromblat)", "a gromblat-like thing", '"hello" you gromblat "bye"', 'he said "you gromblat" to me', "grom blat"]
    rows, found = toxicity._features(texts, lexicon, odds)
    plain, quoted = rows[:, toxicity.FEATURES.index("any")], rows[:, toxicity.FEATURES.index("quoted")] > 0
    assert plain.tolist() == [1, 1, 1, 1, 0, 0] and quoted.tolist() == [False] * 4 + [True, False]
    assert found[:2] == [["gromblat"], ["fizzwock", "gromblat"]]


def test_a_large_lexicon_has_several_tables(monkeypatch):
    monkeypatch.setattr(toxicity, "TABLE_TERMS", 2)
    terms = ["abcdef", "bcdefg", "abcdeg", "zz", "abcdefg"]
    found, edits = toxicity.Lexicon(terms, set(terms)).match(["abcdeg", "zz", "abcdefg", "abxdef", "q"])
    assert [terms[k] if k >= 0 else None for k in found] == ["abcdeg", "zz", "abcdefg", "abcdef", None] and edits[:3].tolist() == [0, 0, 0]
