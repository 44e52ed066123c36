"""Removing long stretches of bytes that occur more than once in a corpus.

Two equal windows of bytes contain the same smallest hash of a few bytes, so
that hash (the anchor) decides which shard compares them.  Neighbouring windows
with one anchor form a segment; equal segments are counted and compared once.
Each shard sorts the suffixes of its segments and keeps the letters before them
as runs.  Only where a run ends, the length that a suffix shares with its
neighbour is measured.  Inside a run it is one less than at the byte before, so
one pass over the segments gives the longest match of every byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.groups import group_starts, whole_groups
from emberlens.llm.storage import saved
from emberlens.llm.words import byte_sums, slices, stretch_hashes, text_bytes

# Bytes in the runs that anchors are chosen from, and bytes that one index holds (or one larger anchor).
GRAM = 16
INDEX_BYTES = 250_000
# An anchor with more segments has its windows counted one by one, spread over all tasks.
CROWD = 20_000


def _leading(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The next seven bytes from every place in one number, 9 bits each; 0 stands for the end of the segment."""
    n, key = len(data), np.zeros(len(data), np.uint64)
    symbols = np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64))
    left = end - np.arange(n)
    for j in range(7):
        key = key << np.uint64(9) | np.where(left > j, symbols[j:n + j], np.uint64(0))
    return key


class RunIndex:
    """The run-length Burrows-Wheeler transform of segments, with the matches at the ends of its runs.

    ``letters`` and ``lengths`` are the runs.  ``low`` and ``high`` are the places in
    the text where runs begin and end, in text order, each with the number of bytes
    that its suffix shares with the suffix before it or after it in sorted order.
    """

    def __init__(self, data: np.ndarray, first: np.ndarray):
        self.size = len(data)
        sizes = np.diff(first)
        end = np.repeat(first[1:], sizes)
        leading = _leading(data, end)
        order = self._sorted_suffixes(leading, end, np.repeat(np.arange(len(sizes)), sizes))
        before = data[order - 1].astype(np.int16)
        starts = np.zeros(self.size, bool)
        starts[first[:-1]] = True
        before[starts[order]] = -1
        # Nothing stands before the first byte of a segment, so it never continues a run.
        cut = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
        self.letters = before[np.append(0, cut + 1)]
        self.lengths = np.diff(np.concatenate([[0], cut + 1, [self.size]]))
        shared = self._shared(leading, end, order[cut], order[cut + 1])
        self.low = self._in_text_order(np.append(order[cut + 1], order[0]), np.append(shared, 0))
        self.high = self._in_text_order(np.append(order[cut], order[-1]), np.append(shared, 0))

    @staticmethod
    def _in_text_order(place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by = np.argsort(place)
        return place[by], shared[by]

    @staticmethod
    def _sorted_suffixes(leading: np.ndarray, end: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Places in the order of their suffixes; of equal suffixes, that of the earlier segment comes first."""
        n, ends = len(leading), int(segment[-1]) + 1
        order = np.argsort(leading)
        slots, length, rank = np.arange(n), 7, np.empty(n, np.int64)
        at, key = order, leading[order]
        while True:
            new = np.ones(len(at), bool)
            new[1:] = key[1:] != key[:-1]
            rank[at] = ends + slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
            tied = ~new
            tied[:-1] |= ~new[1:]
            slots = slots[tied]
            if not len(slots):
                return order
            at = order[slots]
            after = at + length
            key = rank[at] << 32 | np.where(after < end[at], rank[np.minimum(after, n - 1)], segment[at])
            by = np.argsort(key)
            at, key = at[by], key[by]
            order[slots] = at
            length *= 2

    @staticmethod
    def _shared(leading: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common."""
        most = np.minimum(end[a] - a, end[b] - b)
        out, left, done = most.copy(), np.arange(len(a)), 0
        while len(left):
            differ = leading[a + done] ^ leading[b + done]
            apart = differ != 0
            # Seven bytes of nine bits: the highest bit that differs tells how many are equal.
            equal = 6 - (np.frexp(differ[apart].astype(np.float64))[1] - 1) // 9
            out[left[apart]] = np.minimum(most[apart], done + equal)
            done += 7
            going = ~apart & (most > done)
            left, a, b, most = left[going], a[going], b[going], most[going]
        return out

    def longest_matches(self) -> np.ndarray:
        """For every byte, how many bytes from there on also start at another place of the index."""
        place, out = np.arange(self.size), np.zeros(self.size, np.int64)
        for at, shared in (self.low, self.high):
            last = np.repeat(np.arange(len(at)), np.diff(np.append(at, self.size)))
            np.maximum(out[at[0]:], at[last] + shared[last] - place[at[0]:], out=out[at[0]:])
        return out


def _ranges(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of set flags, cut at ``first``: their starts and stops, and how many each part has."""
    new = np.zeros(len(flags) + 1, bool)
    new[first] = True
    padded = np.concatenate([[False], flags, [False]])
    change = padded[1:] != padded[:-1]
    starts = np.flatnonzero((change | new)[:-1] & flags)
    stops = np.flatnonzero((change | new)[1:] & flags) + 1
    return starts, stops, np.diff(np.searchsorted(starts, first))


def _segments(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first byte in the row, number of windows, anchor, content hash.

    The last array tells whether the anchor occurs again in the same run: only then can its windows repeat each other.
    """
    data, bounds = text_bytes(texts)
    n = len(data) - window + 1
    if n <= 0:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    sums, gram = byte_sums(data), min(GRAM, window)
    grams = stretch_hashes(sums, slice(0, len(data) - gram + 1), slice(gram, None))
    smallest, covered, span = grams, 1, window - gram + 1
    while covered < span:
        step = min(covered, span - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    # A segment also ends with its text, and where windows would reach into the next text.
    new = np.append(True, smallest[1:] != smallest[:-1])
    edges = np.concatenate([bounds[:-1], bounds[1:] - window + 1])
    new[edges[(edges >= 0) & (edges < n)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    row = np.searchsorted(bounds, first, side="right") - 1
    inside = first + window <= bounds[row + 1]
    first, count, row = first[inside], count[inside], row[inside]
    # The anchor leaves the window at its own place; if the run goes on after that, there is another one.
    left = np.append(0, np.cumsum(grams[:n] == smallest))
    again = left[first + count - 1] > left[first]
    return row, first - bounds[row], count, smallest[first], stretch_hashes(sums, first, first + count + window - 1), again


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each row starts."""
    values = pieces.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.append(0, np.cumsum([len(v) for v in values]))


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """``own``, ``body`` and ``ranges``: where windows start that also start elsewhere.

    ``ranges`` lists the first and one past the last such start of every stretch, in no order.
    """
    keys = ["own", "body"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, first, count, anchor, content, again = _segments(part.column("text"), window)
            own = [part.column(k).take(pa.array(row)) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(again)], [*keys, "first", "count", "anchor", "content", "again"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(batch.column("wanted").is_valid()) for batch in batches)
        for part in slices(chosen, "text"):
            data, bounds = text_bytes(part.column("text"))
            raw, wanted = data.tobytes(), part.column("wanted")
            at = np.repeat(bounds[:-1], np.diff(wanted.offsets.to_numpy()))
            rows = wanted.flatten()
            fields = {f: rows.field(f) for f in ("anchor", "content", "copies")}
            start = at + rows.field("first").to_numpy()
            stop = start + rows.field("count").to_numpy() + window - 1
            pieces = pa.array([raw[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*fields.values(), pieces], [*fields, "piece"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, ("anchor",)):
            groups = group_starts([shard.column("anchor").to_numpy()])
            data, first = _bytes(shard.column("piece"))
            at, last = 0, len(groups) - 1
            while at < last:
                stop = int(np.searchsorted(first[groups], first[groups[at]] + INDEX_BYTES, side="right")) - 1
                stop = min(max(stop, at + 1), last)
                a, b = groups[at], groups[stop]
                yield matched(shard.slice(a, b - a), data[first[a]:first[b]], first[a:b + 1] - first[a])
                at = stop

    def matched(shard: pa.RecordBatch, data: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        again = RunIndex(data, first).longest_matches() >= window
        again |= np.repeat(shard.column("copies").to_numpy() > 1, np.diff(first))
        # Windows start everywhere but in the last bytes of a segment.
        again &= np.arange(len(data)) + window <= np.repeat(first[1:], np.diff(first))
        starts, stops, sizes = _ranges(again, first)
        ranges = np.stack([starts, stops], axis=1) - np.repeat(first[:-1], sizes)[:, None]
        return pa.RecordBatch.from_arrays([shard.column("anchor"), shard.column("content"),
                                           _lists(ranges.ravel().astype(np.int32), 2 * sizes)], found.names)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "piece"):
            data, first = _bytes(part.column("piece"))
            count = np.diff(first) - window + 1
            at = np.arange(count.sum()) + np.repeat(first[:-1] - np.append(0, np.cumsum(count)[:-1]), count)
            hashes = stretch_hashes(byte_sums(data), at, at + window).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("anchor", "content", "copies")] + [_lists(hashes, count)],
                                             ["anchor", "content", "copies", "hashes"])

    found = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("ranges", pa.list_(pa.int32()))])
    segments = saved(docs.mapInArrow(cut, "own long, body long, first int, count int, anchor long, content long, again boolean"))
    # Most anchors occur once; leaving them out first keeps later shuffles small.
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("all"), F.bool_or("again").alias("again")).where("all > 1 or again")
    segments = saved(segments.drop("again").join(anchors.select("anchor", (F.col("all") > CROWD).alias("crowded")), "anchor"))
    contents = segments.groupBy("anchor", "content", "crowded").agg(
        F.count("*").alias("copies"), F.min(F.struct(*keys, "first", "count")).alias("at"))
    wanted = contents.select("at.own", "at.body", F.struct("at.first", "at.count", "anchor", "content", "copies", "crowded").alias("segment"))
    # A left join, so that this shuffle of the texts is the one that removing the stretches needs too.
    texts = docs.join(wanted.groupBy(*keys).agg(F.collect_list("segment").alias("all")), keys, "left")

    def pieces(crowded: bool) -> DataFrame:
        chosen = F.filter("all", lambda s: s["crowded"] == crowded)
        return texts.select("doc_id", "text", F.when(F.size(chosen) > 0, chosen).alias("wanted")).mapInArrow(
            fetch, "anchor long, content long, copies long, piece binary")

    shape = "anchor long, content long, ranges array<int>"
    few = pieces(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, shape)
    each = (pieces(True).mapInArrow(windows, "anchor long, content long, copies long, hashes array<long>")
            .select("anchor", "content", "copies", F.posexplode("hashes").alias("start", "hash")))
    again = each.groupBy("anchor", "hash").agg(F.sum("copies").alias("all")).where("all > 1")
    many = each.join(again, ["anchor", "hash"], "left_semi").groupBy("anchor", "content").agg(
        F.flatten(F.collect_list(F.array("start", F.col("start") + 1))).alias("ranges"))
    hits = segments.join(few.union(many).where(F.size("ranges") > 0), ["anchor", "content"])
    moved = F.transform("ranges", lambda place: place + F.col("first"))
    return hits.groupBy(*keys).agg(F.flatten(F.collect_list(moved)).alias("ranges"))


def remove_repeated_stretches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 200,
                              with_kept: bool = True) -> DataFrame:
    """Each document without the bytes of windows that also start anywhere else, in the same text or another.

    Windows are ``window`` consecutive bytes of one text in UTF-8 and are judged on
    the input, so every copy of a repeated stretch goes.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed), ``kept_sha256`` and,
    with ``with_kept``, ``spans`` (first byte and one past the last of each stretch)
    and ``kept``, the bytes left.  A null text is empty.  Ids may be null or repeat;
    every row counts as a document of its own.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), value.alias("text")).withColumn("body", F.xxhash64("text"))
    rows = rows.withColumn("own", F.coalesce("doc_id", "body"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["spans", "kept"] * with_kept

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, bounds = text_bytes(part.column("text"))
            ranges = part.column("ranges")
            if ranges.null_count:
                ranges = ranges.fill_null([])
            places = ranges.flatten().to_numpy() + np.repeat(bounds[:-1], np.diff(ranges.offsets.to_numpy()))
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, places[::2], 1)
            np.add.at(change, places[1::2] + window - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            starts, stops, sizes = _ranges(gone, bounds)
            total = np.append(0, np.cumsum(gone))
            raw, cuts, kept = data.tobytes(), np.append(0, np.cumsum(sizes)), []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = slice(cuts[row], cuts[row + 1])
                kept.append(b"".join([raw[i:j] for i, j in zip([a, *stops[own].tolist()], [*starts[own].tolist(), b])]))
            columns = [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds])), pa.array(sizes),
                       pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            if with_kept:
                spans = np.stack([starts, stops], axis=1) - np.repeat(bounds[:-1], sizes)[:, None]
                pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
                columns += [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pairs), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    marked = rows.join(repeated_stretches(rows, window), ["own", "body"], "left").select("doc_id", "text", "ranges")
    return marked.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", spans array<struct<start:long,end:long>>, kept binary" * with_kept)
