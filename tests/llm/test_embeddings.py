"""Embedding groups against all cosines."""

from __future__ import annotations

import numpy as np

from emberlens.llm import embeddings


def rows(n: int = 600) -> list[tuple]:
    rng = np.random.default_rng(4)
    base = rng.standard_normal((n // 4, 64))
    near = base[rng.integers(0, len(base), n)] + rng.standard_normal((n, 64)) * rng.choice([0.05, 0.2, 0.35], (n, 1))
    vectors = [v.tolist() for v in np.vstack([base, near]).astype(np.float32)]
    vectors += vectors[:5] + [[2 * x for x in vectors[0]], None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63,
                              [float("inf")] + [1.0] * 63, [1.0, 0.0], [1.0, 0.01], [1.0]]
    return list(enumerate(vectors))


def check(spark, data):
    got = {r.vec_id: r for r in embeddings.embedding_groups(
        spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    usable = {i: np.array(v, np.float64) for i, v in data
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i, _ in data}
    for i, a in usable.items():
        for j, b in usable.items():
            if i < j and len(a) == len(b) and a @ b >= 0.95 * np.sqrt((a @ a) * (b @ b)):
                links[i].add(j)
                links[j].add(i)
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    component = {}
    for start in sorted(links):
        waiting = [] if start in component else [start]
        while waiting:
            at = waiting.pop()
            if at not in component:
                component[at] = start
                waiting += links[at]
    assert {i: r.component_id for i, r in got.items()} == component
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_groups_equal_all_cosines(spark):
    check(spark, rows())


def test_crowded_filters_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CROWD", 9)
    check(spark, rows(200))


def test_no_usable_vector(spark):
    data = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert embeddings.embedding_groups(data).collect()[0][:] == (1, 0, 1, True)
    assert embeddings.embedding_groups(data.where("false")).count() == 0
