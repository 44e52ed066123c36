"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles.  To find all
fingerprints within ``max_bits`` bits of each other, the bits are cut into
``max_bits // 2 + 1`` segments: two such fingerprints then differ by at most
one bit in some segment.  Every fingerprint is indexed once for each bit of
each segment, with that bit left out, so an equality on the index key finds
the pair; the full distance is checked afterwards.

Fingerprints are compared as distinct values, so copies cost nothing.  Where
more than ``CROWD`` distinct fingerprints share a key, the key is extended by
the same rule over the bits it does not hold yet, until every group is small.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.components import connected_components
from emberlens.llm.groups import whole_groups
from emberlens.llm.storage import saved
from emberlens.llm.words import Words, slices
from emberlens.operators.links import local_components

BITS = 64
CROWD = 4096
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, per_row: np.ndarray) -> np.ndarray:
    """For each row, the bits set in over half of its hashes; no hashes give 0."""
    filled = np.flatnonzero(per_row)
    per_row = per_row[filled]
    # Eight counters share a 64-bit value, so at most 255 hashes are added at a time.
    parts = -(-per_row // 255)
    first = np.cumsum(per_row) - per_row
    first_part = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first_part, parts)
    starts = np.repeat(first, parts) + within * 255
    out = np.zeros(len(filled), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        for lane in range(8):
            counts = np.add.reduceat((lanes >> np.uint64(8 * lane)) & np.uint64(255), first_part)
            out |= (2 * counts > per_row.astype(np.uint64)).astype(np.uint64) << np.uint64(8 * lane + bit)
    return filled, out


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text's lower-cased word shingles, joined by one space.

    Only A-Z are lowered.  Shorter texts are one shingle; texts without words
    and nulls have the fingerprint 0.
    """
    words = Words.of(texts)
    if not len(words.starts):
        return np.zeros(words.n_rows, np.uint64)
    # One space behind each word: words are then spans of one clean byte string.
    keep = ~words.blank
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    clean = np.full(int(ends[-1]) + 1, 32, np.uint8)
    place = np.ones(len(clean), bool)
    place[ends] = False
    data = words.data[keep]
    clean[place] = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    starts = ends - lengths
    per_row = np.where(words.per_row > 0, np.maximum(words.per_row - shingle + 1, 1), 0)
    offsets = np.cumsum(per_row) - per_row
    first = np.arange(per_row.sum()) + np.repeat(words.first_word[:-1] - offsets, per_row)
    last = np.minimum(first + shingle, np.repeat(words.first_word[1:], per_row)) - 1
    raw, digest = clean.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[s:e], 42) for s, e in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    out = np.zeros(words.n_rows, np.uint64)
    filled, values = _majority(hashes, per_row)
    out[filled] = values
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = text_fingerprints(part.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _variants(rows: DataFrame, regions: dict[int, tuple[list[int], int]],
              segments: int) -> tuple[DataFrame, dict[int, tuple[list[int], int]]]:
    """Index rows for every bit of every segment of the bits that the keys do not compare yet.

    ``regions`` holds those bits, and the mask of the bits compared already,
    for each kind of key.  The kinds made here are returned the same way.
    """
    masks, deeper = [], {}
    for kind, (free, compared) in regions.items():
        for segment in np.array_split(np.array(free), min(segments, len(free))):
            left = [bit for bit in free if bit not in segment]
            whole = compared | sum(1 << int(bit) for bit in segment)
            for bit in segment.tolist():
                number, mask = kind * (BITS + 1) + bit + 1, whole & ~(1 << bit)
                deeper[number] = (left, mask)
                masks.append((kind, number, mask - 2**BITS if mask >> (BITS - 1) else mask))
    # At most 64 x 32 x 16 masks, whatever the number of rows.
    by_kind: dict[str, list] = {}
    for kind, number, mask in masks:
        by_kind.setdefault(str(kind), []).append({"kind": number, "mask": mask})
    table = F.from_json(F.lit(json.dumps(by_kind)), "map<string,array<struct<kind:int,mask:bigint>>>")
    made = rows.select("fingerprint", F.explode(F.element_at(table, F.col("kind").cast("string"))).alias("made"))
    return made.select(F.col("made.kind").alias("kind"), F.col("fingerprint").bitwiseAND(F.col("made.mask")).alias("key"),
                       "fingerprint"), deeper


def _close_pairs(kind: np.ndarray, key: np.ndarray, prints: np.ndarray, max_bits: int):
    """Positions of fingerprints with an equal key and at most ``max_bits`` different bits."""
    found_a, found_b = [], []
    at, shift = np.arange(len(key)), 1
    while len(at := at[at + shift < len(key)]):
        at = at[(key[at] == key[at + shift]) & (kind[at] == kind[at + shift])]
        close = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= max_bits]
        found_a.append(close)
        found_b.append(close + shift)
        shift += 1
    if not found_a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    Within a key the links form stars, so they connect the same sets as all
    close pairs would, with at most one link for each index row.
    """
    if not 0 <= max_bits < BITS:
        raise ValueError("max_bits must be from 0 to 63")
    segments = max_bits // 2 + 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ("kind", "key")):
            yield from stars(batch)

    def stars(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kind, key, prints = (batch.column(c).to_numpy() for c in ("kind", "key", "fingerprint"))
        a, b = _close_pairs(kind, key, prints, max_bits)
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = local_components(len(nodes), ends[:len(a)], ends[len(a):])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(prints[nodes[linked]]), pa.array(prints[nodes[root[linked]]])],
                                             ["a", "b"])

    # Each row becomes many, so even a small table is worth all partitions.  Spark drops a
    # repartition by the column that distinct has just used, hence the hash.
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prints.select("fingerprint").distinct().repartition(partitions, F.xxhash64("fingerprint")).withColumn("kind", F.lit(0))
    regions = {0: (list(range(BITS)), 0)}
    ready = None
    while True:
        index, regions = _variants(rows, regions, segments)
        regions = {kind: region for kind, region in regions.items() if region[0]}
        crowded = saved(index.groupBy("kind", "key").count().where(F.col("count") > CROWD).select("kind", "key"))
        used = {row.kind for row in crowded.select("kind").distinct().collect()}
        regions = {kind: region for kind, region in regions.items() if kind in used}
        if not regions:
            ready = index if ready is None else ready.union(index)
            break
        few = index.join(crowded, ["kind", "key"], "left_anti").select("kind", "key", "fingerprint")
        ready = few if ready is None else ready.union(few)
        rows = index.join(crowded, ["kind", "key"], "left_semi").select("kind", "fingerprint")
    ordered = ready.repartition("kind", "key").sortWithinPartitions("kind", "key")
    return ordered.mapInArrow(link, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` different bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` reachable over links.  There is one row per input row.
    Texts without words and null texts share the fingerprint 0 and link like
    any other; a null id stays null and never names a group with other ids.
    Other columns are ignored, whatever their names.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    sets = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(sets, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
