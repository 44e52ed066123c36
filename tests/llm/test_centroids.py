"""Clusters against a direct computation with all distances."""

from __future__ import annotations

from hashlib import sha256
from math import floor

import numpy as np

from emberlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, k, rounds, size, seed):
    kept = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        return [min(range(len(centres)), key=lambda j: (d[j], j)) for d in far], far

    for _ in range(rounds):
        own, _ = assign()
        for j in range(len(centres)):
            members = [v for (_, v), c in zip(kept, own) if c == j]
            if members:
                centres[j] = [sum(x) // len(members) for x in zip(*members)]
    own, far = assign()
    inertia = [sum(d[j] for d, c in zip(far, own) if c == j) for j in range(len(centres))]
    return sorted((i, c, d[c], inertia[c], sum(inertia), centres[c]) for (i, _), c, d in zip(kept, own, far))


def test_clusters_equal_a_direct_computation(spark):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + rng.normal(size=6) * 0.4).tolist(), None) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(60)]
    rows += [(400, None, 0), (401, [1.0], 0), (402, [float("nan")] * 6, 0), (403, [None] * 6, 0), (404, [float("inf")] * 6, 0), (405, [0.0] * 6, 0)]
    for k, rounds in ((4, 10), (9, 3), (1, 2), (3, 0)):
        found = centroids.centroid_clusters(spark.createDataFrame(rows, SCHEMA), k, rounds, 6, seed="3")
        assert sorted(tuple(r) for r in found.collect()) == expected(rows, k, rounds, 6, "3")


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5], 0) for i in range(3)], SCHEMA)
    assert {(r.cluster, r.distance) for r in centroids.centroid_clusters(same, 8, 2, 2).collect()} == {(0, 0)}
    assert centroids.centroid_clusters(same, 8, 2, 64).count() == 0


def test_the_bound_holds_and_is_tighter_than_the_whole_move():
    rng = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        old = rng.normal(size=(4, 3)) * 5
        new, radius = old + rng.normal(size=(4, 3)), rng.uniform(0, 4, 4)
        most = centroids.shrinkage(old, new, radius)
        way = np.linalg.norm(new - old, axis=1)
        for i in range(4):
            step = rng.normal(size=(200, 3))
            points = old[i] + step / np.linalg.norm(step, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, 200)[:, None]
            others = [j for j in range(4) if j != i]
            nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in others]
            assert np.max(nearer) <= most[i] + 1e-9
            tighter += most[i] < way[others].max() * 0.99
    assert tighter > 300
