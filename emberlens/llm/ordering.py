"""Training order on disk: every token sequence gets a global slot in a keyed permutation.

The sequences are numbered 0 to n-1 by the hashes of their documents.  A Feistel network permutes the numbers
of the next larger power of four, and a number that lands outside 0..n-1 is
permuted again until it lands inside (cycle-walking).  So the order depends
only on the key and n, needs no table, and can be inverted.  Slots are cut
into ranges; each range is written as one file of equally long records, so a
reader finds slot s at byte (s mod records per file) x record length and can
resume anywhere.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm.groups import group_starts, whole_groups
from emberlens.llm.storage import saved
from emberlens.llm.tokens import default_tokenizer, encoder
from emberlens.llm.words import mix, slices
from emberlens.session import new_run_dir

_ROUNDS = 6


def _feistel(numbers: np.ndarray, half: int, key: int, back: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = numbers >> np.uint64(half), numbers & mask
    for turn in range(_ROUNDS)[::-1] if back else range(_ROUNDS):
        salt = np.uint64((key * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD6E8FEB86659FD93) % 2**64)
        if back:
            left, right = right ^ (mix(left + salt) & mask), left
        else:
            left, right = right, left ^ (mix(right + salt) & mask)
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """The slots of ``numbers`` (0..n-1), or with ``back`` the numbers of slots."""
    half = max(1, -(-(n - 1).bit_length() // 2))
    out = _feistel(numbers.astype(np.uint64), half, key, back)
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = _feistel(out[outside], half, key, back)
    return out.astype(np.int64)


def _pieces(n_ids: np.ndarray | int, length: int) -> np.ndarray | int:
    """How many sequences documents of so many ids fill, each with an end id."""
    return n_ids // length + 1


def sequence_numbers(rows: DataFrame, tokenizer: str, length: int, folder: str) -> int:
    """Number the sequences of ``rows`` by the hashes of their documents, and return how many there are.

    The numbers do not depend on how the rows are spread over partitions.  They are written
    to ``folder`` with a part for each partition of ``rows``: for each ``hash`` and number of
    sequences ``n`` there, its first number and its ``copies``.  Only the total passes through the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId()
        for part in slices(batches, "text"):
            n = _pieces(np.diff(encoder(tokenizer).encode(part.column("text"))[1]), length)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), own)), part.column("hash"), pa.array(n)],
                                             ["own", "hash", "n"])

    # Copies of a document are counted first, so that a very frequent one is a row per partition.
    sizes = saved(rows.mapInArrow(count, "own long, hash long, n long").groupBy("own", "hash", "n")
                  .agg(F.count("*").alias("copies")).withColumn("bucket", F.shiftright("hash", 48)))
    total = F.col("n") * F.col("copies")
    # At most 65,536 buckets, whatever the number of documents.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sizes.groupBy("bucket").agg(F.sum(total).alias("size")).select(
        "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("bucket").orderBy("hash", "n", "own").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("start") + F.coalesce(F.sum(total).over(inside), F.lit(0))
    (sizes.join(buckets, "bucket").select("own", "hash", "n", "copies", first.alias("first"))
     .repartition("own").write.partitionBy("own").parquet(folder))
    return sizes.agg(F.sum(total)).first()[0] or 0


def _numbers_of(folder: str, own: int) -> dict[tuple[int, int], list[int]]:
    """For each hash and number of sequences in partition ``own``, the first number and the one after the last."""
    store, root = fs.FileSystem.from_uri(f"{folder}/own={own}")
    if store.get_file_info(root).type == fs.FileType.NotFound:
        return {}
    table = parquet.read_table(root, filesystem=store, partitioning=None)
    hashes, n, copies, first = (table.column(c).to_pylist() for c in ("hash", "n", "copies", "first"))
    return {(h, k): [f, f + k * c] for h, k, c, f in zip(hashes, n, copies, first)}


def write_training_order(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                         key: int = 1, length: int = 512, end_id: int = 0, per_shard: int = 16384,
                         folder: str | None = None, id_bytes: int = 2) -> DataFrame:
    """Write all documents as token sequences in training order and return where each one is.

    A document is its ids and ``end_id``, cut every ``length`` ids; records
    are little-endian ids of ``id_bytes`` bytes (2 or 4), the last one of a
    document filled up with ``end_id``.  An id that needs more bytes is an error.
    Columns: ``slot``, ``shard`` (file path), ``byte_offset``, ``doc_id``, ``start``, ``length`` (without filling) and ``ids_crc32``, read
    back from the file.  A null or empty text is one ``end_id``; repeated rows
    are written as often as they occur; an empty table writes nothing.  The order depends on
    the documents and ``key`` alone, not on files or partitions.  Files go
    to a new folder below the session's shared one unless ``folder`` names
    another; a repeated task replaces its file by an equal one.  The documents
    are read twice and must not change in between, which is checked.
    """
    if id_bytes not in (2, 4) or not 0 <= end_id < 256**id_bytes:
        raise ValueError("id_bytes must be 2 or 4 and hold end_id")
    spark, width = docs.sparkSession, f"<u{id_bytes}"
    run = new_run_dir(spark, "training_order")
    place, numbers = folder or f"{run}/shards", f"{run}/numbers"
    stride = id_bytes * length
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .withColumn("hash", F.xxhash64("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokenizer = tokenizer or default_tokenizer()
    # Tokenising again costs less than keeping all ids on disk beside their shuffle and the files.
    n = sequence_numbers(rows, tokenizer, length, numbers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = _numbers_of(numbers, TaskContext.get().partitionId())
        for part in slices(batches, "text"):
            ids, offsets = encoder(tokenizer).encode(part.column("text"))
            if len(ids) and int(ids.max()) >= 256**id_bytes:
                raise ValueError(f"token id {ids.max()} needs more than {id_bytes} bytes")
            row, starts, parts, number = [], [], [], []
            hashes = part.column("hash").to_pylist()
            for at, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = np.append(ids[first:last], np.uint32(end_id)).astype(width)
                n_own = int(_pieces(last - first, length))
                free = left.get((hashes[at], n_own), (0, 0))
                if free[0] == free[1]:
                    raise ValueError("the documents changed while they were put in order")
                number.extend(range(free[0], free[0] + n_own))
                free[0] += n_own
                for start in range(0, len(own), length):
                    row.append(at)
                    starts.append(start)
                    parts.append(own[start:start + length].tobytes())
            slot = permute(np.array(number, np.int64), n, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot // per_shard), pa.array(slot), part.column("doc_id").take(pa.array(row, pa.int64())),
                 pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], ["part", "slot", "doc_id", "start", "ids"])
        if any(first != end for first, end in left.values()):
            raise ValueError("the documents changed while they were put in order")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(place)
        store.create_dir(root, recursive=True)
        for batch in whole_groups(batches, ("part",)):
            starts = group_starts([batch.column("part").to_numpy()])
            for first, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                yield shard(store, root, batch.slice(first, end - first))

    def shard(store: fs.FileSystem, root: str, rows: pa.RecordBatch) -> pa.RecordBatch:
        name = f"part-{rows.column('part')[0].as_py():08d}.bin"
        unfinished = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
        filler = np.full(length, end_id, width).tobytes()
        ids = rows.column("ids").to_pylist()
        with store.open_output_stream(unfinished) as out:
            for own in ids:
                out.write(own + filler[len(own):])
        store.move(unfinished, posixpath.join(root, name))
        sizes, sums = [len(own) for own in ids], []
        with store.open_input_stream(posixpath.join(root, name)) as back:
            for size in sizes:
                sums.append(zlib.crc32(back.read(stride)[:size]))
        n_rows = len(rows)
        return pa.RecordBatch.from_arrays(
            [rows.column("slot"), pa.array([f"{place}/{name}"] * n_rows), pa.array(np.arange(n_rows) * stride),
             rows.column("doc_id"), rows.column("start"), pa.array(np.array(sizes, np.int64) // id_bytes),
             pa.array(np.array(sums, np.int64))],
            ["slot", "shard", "byte_offset", "doc_id", "start", "length", "ids_crc32"])

    ordered = (rows.mapInArrow(cut, f"part long, slot long, doc_id {kind}, start long, ids binary")
               .repartition("part").sortWithinPartitions("part", "slot"))
    return saved(ordered.mapInArrow(write, f"slot long, shard string, byte_offset long, doc_id {kind}, start long, "
                                           "length long, ids_crc32 long"))
