"""Mixing against the stated targets and limits."""

from __future__ import annotations

import math

import pytest
from texts import SCHEMA, odd_documents, words

from emberlens.llm.mixing import balanced_multipliers, mix_sources


def targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left, free = sum(sizes.values()) - sum(fixed.values()), [s for s in order if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("half_length", [0, 50])
def test_targets_limits_and_reruns(spark, half_length):
    rows = odd_documents() + [(1000 + i, "a b c " * (i % 40), "en", "tiny" if i % 50 == 0 else "s1", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, half_length=half_length).collect()
    source = {r[0]: r[3] for r in rows}
    sizes: dict = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(words(r[1]))
    wanted = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - wanted[s]) < 1e-6 * max(1, wanted[s])
        assert 0 <= r.copies <= 3
        taken[s] += r.copies * r.size
    assert len(got) == len(rows)
    for s, n in taken.items():
        assert abs(n - wanted[s]) <= max(0.02 * wanted[s], 60), s
    again = mix_sources(docs.repartition(3), half_length=half_length).collect()
    assert sum(r.copies * r.size for r in again) > 0
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in mix_sources(docs, half_length=half_length).collect()}


def test_prior_rates_tilt_the_mix(spark):
    rows = [(i, "a b c d", "en", "s", 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "if(doc_id % 2 = 0, 4.0, 1.0) as wanted")
    copies = [0, 0]
    for r in mix_sources(docs, prior="wanted").collect():
        copies[r.doc_id % 2] += r.copies
    assert abs(sum(copies) - 2000) <= 10 and abs(copies[0] / copies[1] - 4) < 0.4


def test_short_texts_are_repeated_less(spark):
    rows = [(i, "a " * (10 if i % 2 else 1000), "en", "s", 0) for i in range(2000)]
    copies = [0, 0]
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA), half_length=50).collect():
        copies[r.doc_id % 2] += r.copies
    # Prior rates of 6/32 and 31/32, tilted so that the words add up to those of the source.
    assert abs(copies[0] - 1000) <= 15 and abs(copies[1] / copies[0] - 6 / 31) < 0.05


def test_balanced_rates_solve_the_dual(spark):
    masses = [("a", 0.25, 1000), ("a", 1.0, 3000), ("b", 0.5, 500), ("b", 1.0, 100), ("c", 1.0, 800)]
    targets = [("a", 4000, 9000.0), ("b", 600, 1800.0), ("c", 800, 200.0)]
    solved = balanced_multipliers(spark.createDataFrame(masses, "source string, prior double, mass long"),
                                  spark.createDataFrame(targets, "source string, source_size long, target double"), most=3.0)
    found = {r.source: r.multiplier for r in solved.collect()}
    for source, _, target in targets:
        taken = sum(m * min(3.0, p * math.exp(found[source])) for s, p, m in masses if s == source)
        assert taken == pytest.approx(target, rel=1e-6)


def test_empty_table_and_empty_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, "en", None, 0), (2, "", "en", "s", 0)], SCHEMA)
    assert [r.target for r in mix_sources(blank).collect()] == [0.0, 0.0]
