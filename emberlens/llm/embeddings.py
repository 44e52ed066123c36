"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds all vectors whose product with it exceeds a
threshold.  Similar vectors share filters.  Directions are put together from
short random codewords, one per block of the dimensions, so the filters of a
vector are found by combining the best codewords of each block instead of
trying every direction.  Vectors are joined on filters and every pair is
checked by its cosine, once, in the first filter that both have.

The number of filters grows with the number of vectors, so that a filter holds
about ``per_filter`` unrelated vectors at any size; ``filters`` is the
expected number of filters per vector and sets the recall.  They come from
``codes`` independent codes, so that hardly any vector has few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.components import connected_components
from emberlens.llm.groups import group_starts, whole_groups
from emberlens.llm.storage import saved
from emberlens.operators.links import local_components

# Vectors compared in one task; fuller filters are compared block by block.
CROWD = 4096
_ROWS = 256


@cache
def _codewords(dims: int, blocks: int, words: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block its dimensions of the rotated space (columns) and its codewords."""
    random = np.random.default_rng([seed, dims, blocks, words])
    turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    parts = [part for part in np.array_split(np.arange(dims), blocks) if len(part)]
    return [(turn[:, part], random.standard_normal((words, len(part))) / np.sqrt(dims)) for part in parts]


def cap_filters(vectors: np.ndarray, blocks: int, words: int, threshold: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit ``vectors`` and the filters that each exceeds."""
    code = _codewords(vectors.shape[1], blocks, words, seed)
    scores = [vectors @ columns @ own.T for columns, own in code]
    best = np.array([s.max(axis=1) for s in scores])
    row = np.arange(len(vectors))
    total, name = np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
    for block, own in enumerate(scores):
        # What the blocks after this one can still add at most decides which codewords go on.
        missing = threshold - total - best[block + 1:, row].sum(axis=0)
        state, word = np.nonzero(own[row] >= missing[:, None])
        total, name = total[state] + own[row[state], word], name[state] * words + word
        row = row[state]
    return row, name


def _pairs(vectors: np.ndarray, side: np.ndarray, earlier: np.ndarray, least: float):
    """Pairs of rows with cosine of at least ``least`` that share no earlier filter."""
    for start in range(0, len(vectors), 512):
        part = slice(start, start + 512)
        near = vectors[part] @ vectors.T >= least
        near &= np.arange(start, start + len(near))[:, None] < np.arange(len(vectors))
        if side.any():
            near &= (side[part, None] != side)
        if near.any():
            near &= (earlier[part] @ earlier.T) == 0
        a, b = np.nonzero(near)
        yield a + start, b


def _earlier(filters: list[np.ndarray], current: int) -> np.ndarray:
    """A row per vector with a mark for each filter before ``current`` that several of them have."""
    lower = [own[own < current] for own in filters]
    names, column, count = np.unique(np.concatenate(lower), return_inverse=True, return_counts=True)
    marks = np.zeros((len(filters), len(names)), np.float32)
    marks[np.repeat(np.arange(len(lower)), [len(x) for x in lower]), column] = 1
    return marks[:, count > 1] if len(names) else np.zeros((len(filters), 1), np.float32)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_links(vectors: DataFrame, least: float = 0.95, filters: int = 32, per_filter: int = 128,
                 codes: int = 8, blocks: int = 2) -> DataFrame:
    """Link the distinct vectors in ``id``, ``vector`` (an array of numbers) and ``copies``.

    Returns, for each vector and task that found links: its id ``a``, an id
    ``b`` of the same connected set, and ``n``, the copies of the vectors it is linked to.
    """
    n = max(vectors.count(), 2)
    share = min(per_filter / n, 0.05)
    words = int(np.ceil((filters / codes / share) ** (1 / blocks)))
    cut = NormalDist().inv_cdf(1 - filters / codes / words**blocks)
    kind = vectors.schema["vector"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                sizes = part.column("dims").to_numpy()
                for dims in np.unique(sizes):
                    same = part.filter(pa.array(sizes == dims))
                    own = _unit(_matrix(same.column("vector"), dims))
                    found = [cap_filters(own, blocks, words, cut / np.sqrt(dims), seed) for seed in range(codes)]
                    row = np.concatenate([r for r, _ in found])
                    name = np.concatenate([f + seed * words**blocks for seed, (_, f) in enumerate(found)])
                    order = np.lexsort((name, row))
                    row, name = row[order], name[order]
                    offsets = np.searchsorted(row, np.arange(len(same) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(name))],
                        [*part.schema.names, "filters"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ("dims", "filter", "low", "high")
        for batch in whole_groups(batches, keys):
            starts = group_starts([batch.column(k).to_numpy() for k in keys])
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if end - start > 1:
                    yield from links(batch.slice(start, end - start))

    def links(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        dims, name, low, high = (group.column(k)[0].as_py() for k in ("dims", "filter", "low", "high"))
        side = group.column("side").to_numpy() - low if low != high else np.zeros(len(group), np.int64)
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        own = [np.asarray(x) for x in group.column("filters").to_pylist()]
        found = list(_pairs(_unit(_matrix(group.column("vector"), dims)), side, _earlier(own, name), least))
        a, b = (np.concatenate(x) for x in zip(*found))
        if len(a):
            count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = local_components(len(ids), a, b)
            linked = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]),
                                              pa.array(count[linked].astype(np.int64))], ["a", "b", "n"])

    rows = saved(vectors.select("id", "vector", "copies", F.size("vector").alias("dims")).mapInArrow(
        decode, f"id long, vector {kind}, copies long, dims int, filters array<long>"))
    # A fuller filter is cut into parts, and each pair of parts is a group of its own.
    crowded = (rows.select("dims", F.explode("filters").alias("filter")).groupBy("dims", "filter").count()
               .where(F.col("count") > CROWD).select("dims", "filter", F.ceil(F.col("count") / CROWD).alias("parts")))
    spread = (rows.withColumn("filter", F.explode("filters")).join(crowded, ["dims", "filter"], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
              .withColumn("side", F.pmod(F.xxhash64("id"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    keys = ["dims", "filter", "low", "high"]
    return (spread.select(*keys, "side", "id", "copies", "vector", "filters").repartition(*keys)
            .sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, n long"))


def embedding_groups(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows with a cosine of at least ``least``,
    equal vectors among them; ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the row with that id.  Vectors that are null,
    empty, zero, or hold nulls or values that are not finite link with nothing;
    so do vectors of different lengths with each other.  Other columns are ignored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.when(usable, F.col(vector)).alias("vector"))
    distinct = saved(rows.where("vector is not null").groupBy("vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    links = saved(cosine_links(distinct, least))
    sets = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = (distinct.join(counts, "id", "left").join(sets, "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    single = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                 F.col("vec_id").alias("component_id"))
    return (rows.where("vector is not null").join(known, "vector").select("vec_id", "n_links", "component_id").union(single)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
