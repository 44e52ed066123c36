"""Removed passages against a direct search over all windows."""

from __future__ import annotations

import random
from hashlib import sha256

from texts import SCHEMA, odd_documents, prose, words

from emberlens.llm import substrings


def check(spark, rows, window):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        own = words(text)
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept_text) == (len(own), len(gone), kept), doc_id
        assert r.kept_sha256 == sha256(kept.encode()).hexdigest()


def documents() -> list[tuple]:
    rng = random.Random(9)
    passages = [prose(rng, n) for n in (49, 50, 51, 70, 200)]
    texts = [f"{prose(rng, rng.randrange(60))} {rng.choice(passages)} {prose(rng, rng.randrange(60))} {rng.choice(passages)}" for _ in range(40)]
    texts += ["x " * 120, "x " * 80, "x y " * 70, "y x " * 50]
    return odd_documents() + [(100 + i, t, "en", "s", 0) for i, t in enumerate(texts)]


def test_removed_words_equal_a_direct_search(spark):
    check(spark, documents(), 50)


def test_crowded_anchors_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 5)
    check(spark, documents(), 20)


def test_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(2)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(1, a, "en", "s", 0), (2, f"{a} {b}", "en", "s", 0), (2, f"{b} {a}", "en", "s", 0), (3, f"{c} {b}", "en", "s", 0)]
    found = substrings.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.kept_text) for r in found) == sorted([(1, a), (2, b), (2, b), (3, c)])


def test_empty_table(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
