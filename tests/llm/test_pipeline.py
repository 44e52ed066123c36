"""The corpus pipeline stage by stage on small made-up documents, odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from texts import SCHEMA, odd_documents, prose

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def documents() -> list[tuple]:
    rng = random.Random(12)
    good = [prose(rng, 120, 5000) for _ in range(12)]
    return odd_documents() + [(100 + i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good)] + [
        (200, good[0], "en", "s0", 1), (201, good[1], "en", None, 1), (201, good[1], "en", None, 1),
        (300, prose(rng, 90, 5000), "en", "s1", 1), (300, prose(rng, 90, 5000), "en", "s1", 1),
        (None, prose(rng, 90, 5000), "en", "s1", 1), (301, good[5] + " Mail a.b@example.org now", None, "s2", 1)]


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_rows_empty_tables_and_more_columns(spark, name):
    clashing = "doc_id long, text string, lang string, source string, n_chars long, copies int, spans string, kept string, size long, component_id int"
    wide = spark.createDataFrame([(*r, 7, "x", None, 3, 1) for r in documents()], clashing)
    assert STAGES[name](spark, wide, "").count() > 0
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_only_stated_rules_lose_texts(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    good = STAGES["quality_rules"](spark, docs, "")
    kept = Counter(r.text for r in good.collect())
    assert all(kept[t] for i, t, *_ in rows if i is None or i >= 100)
    single = [(r.doc_id, r.text) for r in STAGES["near_duplicates"](spark, good, "").collect()]
    assert len(single) == len(set(single))
    # Of equal texts the smallest id stays; different texts with one id, and rows without one, all stay.
    ids = {i for i, _ in single}
    assert {100, 101, 300, None} <= ids and not {200, 201} & ids
    assert sum(i == 300 for i, _ in single) == 2
    masked = STAGES["personal_data"](spark, good, "").where("doc_id = 301").first()
    assert "[EMAIL]" in masked.text and masked.n_chars == len(masked.text)


def test_all_stages_together(spark, scratch_dir):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert packed and max(filled.values()) <= 1024
