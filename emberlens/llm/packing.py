"""Packing tokenised documents into training windows of equal length.

Documents are cut into full windows and a few shorter pieces.  The pieces are
spread over bounded groups, and each group is divided into near-equal windows
by multiway differencing: a piece alone is a partial partition; the two most
uneven partial partitions are merged, the fullest window of one with the
emptiest of the other, until one partition is left.  If a window then exceeds
the capacity, the group gets more windows and is divided again.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.storage import saved
from emberlens.llm.tokens import default_tokenizer, encoder
from emberlens.llm.words import slices

# Pieces divided together; a group leaves about half a window of padding.
GROUP = 1000


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Divide items among ``windows`` with near-equal sums; returns each item's window."""
    n = len(sizes)
    if windows == 1 or n <= windows:
        return np.zeros(n, np.int64) if windows == 1 else np.arange(n)
    # A partial partition is the excess of each window over its emptiest, largest first.
    excess: list[np.ndarray | None] = []
    for size in sizes:
        alone = np.zeros(windows, np.int64)
        alone[0] = size
        excess.append(alone)
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        sums = excess[a] + excess[b][::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        excess[a] = excess[b] = None
        excess.append(sums - sums[-1])
        heapq.heappush(heap, (-int(sums[0] - sums[-1]), len(excess) - 1))
    # Undo the merges from the last one: a partition learns which windows its own became.
    place: dict[int, np.ndarray] = {heap[0][1]: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        final = np.empty(windows, np.int64)
        final[order] = place.pop(n + k)
        place[a], place[b] = final, final[::-1]
    return np.array([place[i][0] for i in range(n)])


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item: full items alone, the others by differencing."""
    window = np.full(len(sizes), -1, np.int64)
    full = sizes == capacity
    window[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    if len(rest):
        count = max(1, -(-int(sizes[rest].sum()) // capacity))
        while np.bincount(part := difference(sizes[rest], count), sizes[rest]).max() > capacity:
            count += 1
        window[rest] = full.sum() + part
    return window


def piece_sizes(tokens: int, capacity: int, piece: int) -> list[int]:
    """Full windows, then the rest in equal parts of at most ``piece`` tokens."""
    full, rest = divmod(tokens, capacity)
    parts = -(-rest // piece)
    return [capacity] * full + [rest * (k + 1) // parts - rest * k // parts for k in range(parts)]


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 capacity: int = 1024, piece: int = 256, end_id: int = 0) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  ``ids_crc32`` is taken over the little-endian ids.
    """
    path = tokenizer or default_tokenizer()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, offsets = encoder(path).encode(part.column("text"))
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = np.append(ids[first:last], np.uint32(end_id)).astype("<u4")
                start = 0
                for size in piece_sizes(len(own), capacity, piece):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(size)
                    sums.append(zlib.crc32(own[start:start + size]))
                    totals.append(len(own))
                    start += size
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))], names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with the window that holds each (``sequence_id``) and its place there (``offset``).

    Every length must be from 1 to ``capacity``.  Windows are filled without
    gaps from 0.  ``padded_length`` is what the window takes when stored: its
    own length if that is a power of two, ``capacity`` otherwise.
    """
    numbered = saved(pieces.withColumn("__row", F.monotonically_increasing_id()))
    groups = -(-numbered.count() // GROUP) or 1
    grouped = numbered.select("__row", F.col(length).cast("long").alias("__length"),
                              F.pmod(F.xxhash64("__row"), F.lit(groups)).alias("__group"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("__row").reset_index(drop=True)
        window = pack_group(group["__length"].to_numpy(), capacity)
        sizes = group["__length"].groupby(window)
        total = sizes.transform("sum")
        padded = total.where((total & (total - 1)) == 0, capacity)
        return pd.DataFrame({"__row": group["__row"], "sequence_id": (group["__group"].to_numpy() << 32) + window,
                             "offset": sizes.cumsum() - group["__length"], "padded_length": padded})

    placed = grouped.groupBy("__group").applyInPandas(
        place, "__row long, sequence_id long, offset long, padded_length long")
    return numbered.join(placed, "__row").drop("__row")


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   capacity: int = 1024, piece: int = 256, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece.

    Repeated rows are packed as often as they occur; other columns of ``docs``
    are ignored, and an empty table gives no pieces.
    """
    return pack(token_pieces(docs, doc_id, text, tokenizer, capacity, piece, end_id), capacity)
