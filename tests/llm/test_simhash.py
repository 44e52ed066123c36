"""SimHash groups against a direct computation over all pairs."""

from __future__ import annotations

import random

import xxhash
from texts import SCHEMA, odd_documents, words

from emberlens.llm import simhash
from emberlens.llm.components import connected_components


def groups(values: dict[int, int], bits: int) -> dict[int, int]:
    """The smallest id reachable over pairs within ``bits`` bits."""
    component = {}
    for start in sorted(values):
        if start in component:
            continue
        waiting = [start]
        component[start] = start
        while waiting:
            at = waiting.pop()
            for other in values:
                if other not in component and (values[at] ^ values[other]).bit_count() <= bits:
                    component[other] = start
                    waiting.append(other)
    return component


def fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = words(lower)
    shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == groups(prints, 2)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 12)
    rng = random.Random(1)
    centres = [rng.getrandbits(62) for _ in range(2)]
    prints = set(centres)
    for _ in range(60):
        value = rng.choice(sorted(prints))
        prints.add(value ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    values = {v: v for v in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in prints], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in prints} == groups(values, 2)


def test_more_bits_and_no_rows(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(62) for _ in range(6)]
    near = [v ^ sum(1 << b for b in rng.sample(range(62), 4)) for v in base]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in base + near], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in base + near} == groups({v: v for v in base + near}, 4)
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
