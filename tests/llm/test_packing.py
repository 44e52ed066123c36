"""Packing: ids equal those of the tokenizers library, and windows have no gap or overlap."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from texts import SCHEMA, odd_documents
from tokenizers import Tokenizer

from emberlens.llm.packing import difference, pack_documents
from emberlens.llm.tokens import Encoder, default_tokenizer

ODD = ["a b", " a  b\n\nc \n d", "x  y", "é à  b", "<|endoftext|> x <|endoftext|>y", "it's we'll  \t q", "", "\n", "  ",
       "a\n b", "end. \nA", "1 2 3\r\n4", "日本 語 x　 y  z", None, "< | > <b", " tail ", "tail "]


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library():
    texts = ODD + [r[1] for r in odd_documents()]
    encoder = Encoder(default_tokenizer())
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        own = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert own == [e.ids for e in library().encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_id_lies_in_one_piece_and_windows_are_gapless(spark):
    rows = odd_documents()
    got = pack_documents(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    tokenizer, windows = library(), {}
    for doc_id, text, *_ in rows[1:]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        at = 0
        for r in pieces:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.padded_length))
    for parts in windows.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and all(p[2] == (at if at & (at - 1) == 0 else 1024) for p in parts)
    total = sum(r.length for r in got)
    assert len(windows) <= total // 1024 + 3


def test_differencing_gives_near_equal_sums():
    sizes = np.random.default_rng(0).integers(1, 257, 500)
    sums = np.bincount(difference(sizes, 63), sizes)
    assert len(sums) == 63 and sums.max() - sums.min() <= 4 and sums.sum() == sizes.sum()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
