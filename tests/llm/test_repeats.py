"""Removed bytes against a direct count of all windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from texts import SCHEMA, odd_documents, prose

from emberlens.llm import repeats


def check(spark, rows, window):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    expected = []
    for (doc_id, *_), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = [(m, m + len(list(run))) for m, run in stretches(gone)]
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((doc_id, len(t), sum(gone), len(spans), sha256(kept).hexdigest(), spans, kept))
    found = repeats.remove_repeated_stretches(spark.createDataFrame(rows, SCHEMA), window=window).collect()
    got = [(*r[:5], [tuple(s) for s in r.spans], bytes(r.kept)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def stretches(gone):
    start = None
    for i, g in enumerate([*gone, 0]):
        if g and start is None:
            start = i
        elif not g and start is not None:
            yield start, range(start, i)
            start = None


def documents() -> list[tuple]:
    rng = random.Random(4)
    passages = [prose(rng, n) for n in (12, 40, 60, 90)]
    texts = [f"{prose(rng, rng.randrange(40))} {rng.choice(passages)} {prose(rng, rng.randrange(40))}" for _ in range(30)]
    texts += ["a" * 450, "b" * 199, "b" * 200, "ab" * 130, "é" * 100, "日本" * 90, "x" * 201, "nul\0" * 60]
    return odd_documents() + [(100 + i, t, "en", "s", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("window", [200, 20])
def test_removed_bytes_equal_a_direct_count(spark, window):
    check(spark, documents(), window)


def test_crowded_anchors_are_counted_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    check(spark, documents(), 100)


def test_crowded_anchors_may_cut_characters(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    rng = random.Random(8)
    # Made-up texts around one common passage: most pieces begin or end inside a character of several bytes.
    passage = "".join(rng.choices("日本語éüж€", k=40))
    texts = ["".join(rng.choices("漢字かなéß", k=60)) + passage + "".join(rng.choices("漢字かなéß", k=60)) for _ in range(12)]
    check(spark, [(i, t, "ja", "s", 0) for i, t in enumerate(texts)], 50)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    text = "one long line that is told twice " * 3
    rows = [(1, text, "en", "s", 0), (1, text, "en", "s", 0), (1, text + "!", "en", "s", 0), (None, text, "en", "s", 0), (None, None, "en", "s", 0)]
    check(spark, rows, 50)


def test_empty_table(spark):
    assert repeats.remove_repeated_stretches(spark.createDataFrame([], SCHEMA)).count() == 0


def test_longest_matches_equal_a_direct_search():
    rng = np.random.default_rng(3)
    for n_letters in (1, 2, 4):
        parts = [rng.integers(0, n_letters, n).astype(np.uint8) for n in (1, 9, 30, 30, 17)]
        parts[3] = parts[2].copy()
        first = np.append(0, np.cumsum([len(p) for p in parts]))
        index = repeats.RunIndex(np.concatenate(parts), first)
        suffixes = [p[i:].tobytes() for p in parts for i in range(len(p))]

        def shared(a: bytes, b: bytes) -> int:
            return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

        longest = [max(shared(a, b) for j, b in enumerate(suffixes) if i != j) for i, a in enumerate(suffixes)]
        assert index.longest_matches().tolist() == longest
        assert index.lengths.sum() == len(suffixes)
