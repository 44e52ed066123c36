"""Quality figures against plain loops over each text."""

from __future__ import annotations

import random
from collections import Counter

from texts import SCHEMA, odd_documents, prose, words

from emberlens.llm.quality import QualityLimits, quality_figures


def expected(text: str | None, least: int) -> dict:
    own = words(text)
    triples = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
    repeat = {i + k for i in range(len(own) - 2) if triples[tuple(own[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    covered, longest = set(), 0
    for size in range(least, len(own)):
        runs = Counter(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
        again = [i for i in range(len(own) - size + 1) if runs[tuple(own[i:i + size])] > 1]
        if not again:
            break
        longest = size
        covered.update(i + k for i in again for k in range(size))
    return {"n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeat),
            "n_covered_words": len(covered), "longest_repeat": longest}


def test_figures_equal_plain_loops(spark):
    rng = random.Random(2)
    passage = prose(rng, 33)
    repeats = [f"{prose(rng, 60)} {passage} {prose(rng, 9)} {passage}\n{passage[:40]}", "a " * 90, "a b " * 60,
               "x\n" * 70 + "<y> #\n\nx", f"{passage}\n" * 3]
    rows = [r for r in odd_documents() if r[0] != 40] + [(100 + i, t, "en", "s", 0) for i, t in enumerate(repeats)]
    limits = QualityLimits(min_repeat=6)
    got = {r.doc_id: r.asDict() for r in quality_figures(spark.createDataFrame(rows, SCHEMA), limits).collect()}
    for doc_id, text, *_ in rows:
        if len(text or "") < 20000:
            figures = expected(text, 6)
            assert {k: got[doc_id][k] for k in figures} == figures, text
            n = figures["n_words"]
            failed = n < 50 or 100 * figures["n_repeat_words"] > 50 * n
            assert got[doc_id]["base_failed"] == failed
            assert got[doc_id]["kept"] == (not failed and figures["n_covered_words"] <= 0.3 * n
                                           and figures["longest_repeat"] <= 100)
    assert len(got) == len(rows)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, n_words long")
    assert quality_figures(docs).first().n_words == 2
    assert quality_figures(docs.where("false")).count() == 0
