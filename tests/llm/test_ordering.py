"""Training order: a permutation, and records that hold every token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from texts import SCHEMA, odd_documents

from emberlens.llm.ordering import permute, write_training_order
from emberlens.llm.tokens import Encoder, default_tokenizer


def test_slots_are_a_keyed_permutation():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        numbers = np.arange(n)
        slots = permute(numbers, n, 7)
        assert sorted(slots.tolist()) == numbers.tolist()
        assert (permute(slots, n, 7, back=True) == numbers).all()
    assert (permute(np.arange(1000), 1000, 7) != permute(np.arange(1000), 1000, 8)).any()


def test_records_hold_every_token_in_slot_order(spark):
    rows = odd_documents()
    got = write_training_order(spark.createDataFrame(rows + rows[:1], SCHEMA), length=64, per_shard=50).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    ids, offsets = Encoder(default_tokenizer()).encode(pa.array([r[1] for r in rows]))
    files = {}
    for r in got:
        if r.shard not in files:
            store, path = fs.FileSystem.from_uri(r.shard)
            files[r.shard] = np.frombuffer(store.open_input_stream(path).read(), "<u2").reshape(-1, 64)
        record = files[r.shard][r.slot % 50]
        assert r.byte_offset == r.slot % 50 * 128
        own = ids[offsets[r.doc_id]:offsets[r.doc_id + 1]].tolist() + [0]
        part = own[r.start:r.start + 64]
        assert record.tolist() == part + [0] * (64 - len(part)) and r.length == len(part)
    assert sum(len(f) for f in files.values()) == len(got)


def test_the_order_does_not_depend_on_partitions(spark):
    rows = odd_documents()
    rows += rows[:3] * 20
    orders = []
    for layout in (spark.createDataFrame(rows, SCHEMA).coalesce(1), spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)):
        got = write_training_order(layout, length=64, per_shard=50).collect()
        orders.append(sorted((r.slot, r.doc_id, r.start, r.ids_crc32) for r in got))
    assert orders[0] == orders[1]


def test_large_ids_are_written_whole_or_refused(spark):
    docs = spark.createDataFrame([(1, None, "en", "s", 0), (2, "two words", "en", "s", 0)], SCHEMA)
    for r in write_training_order(docs, length=8, end_id=70000, id_bytes=4).collect():
        store, path = fs.FileSystem.from_uri(r.shard)
        records = np.frombuffer(store.open_input_stream(path).read(), "<u4").reshape(-1, 8)
        assert r.byte_offset == 32 * r.slot and records[r.slot][r.length - 1:].tolist() == [70000] * (9 - r.length)
    with pytest.raises(ValueError, match="end_id"):
        write_training_order(docs, end_id=70000)


def test_empty_table(spark):
    assert write_training_order(spark.createDataFrame([], SCHEMA)).count() == 0
