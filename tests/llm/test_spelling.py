"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from texts import SCHEMA

from emberlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences, length, count, ratio):
    n = {w: c for w, c in Counter(w for w in occurrences if w).items() if len(w) >= length and c >= count}
    out, form = {}, {}
    for word in n:
        near = [w for w in n if one_edit(w, word)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
        out[word] = len(near)
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], out[word], n.get(form[word])))
    return sorted(rows)


def made_up_words(rng: random.Random) -> list[str]:
    words = []
    for letters in ("ab", "abcdé"):
        for _ in range(40):
            base = "".join(rng.choice(letters) for _ in range(rng.randrange(5, 10)))
            for k in range(4):
                words += [base] * rng.choice([1, 5, 6, 30, 160])
                at = rng.randrange(len(base))
                base = base[:at] + rng.choice(["", rng.choice(letters), base[at] + rng.choice(letters)]) + base[at + 1:]
    return words


@pytest.mark.parametrize("crowd", [20_000, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    words = made_up_words(random.Random(2)) + [None, ""] * 9
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 6, 5, 5)
    assert sorted(tuple(r) for r in found.collect()) == expected(words, 6, 5, 5)


def test_letter_runs(spark):
    texts = ["Hello WORLD-wide", "École ÉCOLE naïve×x", None, "", "a1b2 abc_def", "Straße\nабв"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [(i, r.translate(upper)) for i, t in enumerate(texts) for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(tuple(r) for r in spelling.letter_runs(docs).collect()) == sorted(runs)
    assert sorted(tuple(r) for r in spelling.letter_runs(docs, 5).collect()) == sorted(r for r in runs if len(r[1]) >= 5)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
