"""Removing long passages that an earlier document already has.

Two equal windows of words contain the same smallest word-run hash, so that
hash (the anchor) decides which shard compares them.  Neighbouring windows with
one anchor form a segment; segments whose anchor occurs in one document only
are dropped, and equal segments are compared once.  Each shard builds a
compressed index of its segments: the words before all suffixes, in suffix
order, in a wavelet matrix.  Segments are streamed backwards through it, and
every matched window yields the smallest document id that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.groups import whole_groups
from emberlens.llm.quality import suffix_order
from emberlens.llm.storage import saved
from emberlens.llm.words import Words, runs, slices

# Words in the runs that anchors are chosen from, and segments indexed together.
GRAM = 8
CROWD = 20_000
# Bytes of each word's hash that travel to the shards: windows are confused only if
# they agree in all words but some whose 40 bits agree by chance.
HASH_BYTES = 5


def packed(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


class WaveletMatrix:
    """Counts how often a symbol occurs before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, packed, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            counts = []
            for at in (start, place):
                low = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                counts.append(before[at >> 6] + np.bitwise_count(low))
            start, place = (np.where(one, zeros + ones, at - ones) for at, ones in zip((start, place), counts))
        return place - start


class SegmentIndex:
    """An FM-index over segments of words, ordered by at least ``window`` words."""

    def __init__(self, words: np.ndarray, first: np.ndarray, doc: np.ndarray, window: int):
        self.window, n = window, len(words)
        _, self.text = np.unique(words, return_inverse=True)
        self.first, sizes = first, np.diff(first)
        end = np.repeat(first[1:], sizes)
        order = suffix_order(self.text.astype(np.uint64), end, window)
        before = np.where(np.isin(order, first[:-1]), 0, self.text[order - 1] + 1)
        self.before = WaveletMatrix(before, int(before.max()).bit_length())
        # Where the suffixes of each word start; the word alone, at the end of a segment, comes first.
        counts = np.bincount(self.text)
        self.starts = np.append(0, np.cumsum(counts))
        self.alone = np.bincount(self.text[first[1:] - 1], minlength=len(counts))
        # Suffixes with the same first words are neighbours: where such a stretch starts and ends.
        self.shorter, full = (self._stretches(runs(words, size), order, end, size) for size in (window - 1, window))
        self.lowest = np.minimum.reduceat(np.repeat(doc, sizes)[order], full[0][np.unique(full[2], return_index=True)[1]])
        self.stretch = full[2]

    @staticmethod
    def _stretches(hashes: np.ndarray, order: np.ndarray, end: np.ndarray, size: int):
        long = order + size <= end[order]
        key = np.where(long, hashes[np.minimum(order, len(hashes) - 1)], np.arange(len(order), dtype=np.uint64))
        new = np.ones(len(order), bool)
        new[1:] = (key[1:] != key[:-1]) | ~long[1:] | ~long[:-1]
        number = np.cumsum(new) - 1
        edges = np.append(np.flatnonzero(new), len(order))
        return edges[number], edges[number + 1], number

    def first_documents(self) -> np.ndarray:
        """For every word that starts a window: the smallest document id with that window."""
        out = np.full(len(self.text), np.iinfo(np.int64).max)
        at, stop = self.first[1:] - 1, self.first[:-1]
        low, high = self.starts[self.text[at]], self.starts[self.text[at] + 1]
        matched = 1
        while len(at := at[more := at > stop]):
            at, stop = at - 1, stop[more]
            word = self.text[at]
            first = self.starts[word] + self.alone[word]
            low, high = (first + self.before.rank(word + 1, edge[more]) for edge in (low, high))
            matched += 1
            if matched == self.window:
                out[at] = self.lowest[self.stretch[low]]
                # Forget the last word of the match, so that the next step matches a whole window again.
                low, high = self.shorter[0][low], self.shorter[1][low]
                matched -= 1
        return out


def _segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first word in the row, number of windows, anchor, content hash."""
    hashes, n = words.hashes(), len(words.starts) - window + 1
    if n <= 0:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    smallest, covered, span = runs(hashes, min(GRAM, window)), 1, window - min(GRAM, window) + 1
    while covered < span:
        step = min(covered, span - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    inside = np.arange(n) + window <= np.repeat(words.first_word[1:], words.per_row)[:n]
    at = np.flatnonzero(inside)
    new = np.ones(len(at), bool)
    new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (at[1:] != at[:-1] + 1) | (words.row[at[1:]] != words.row[at[:-1]])
    first = at[new]
    count = np.diff(np.append(np.flatnonzero(new), len(at)))
    windows = runs(hashes, window)
    # The windows of a segment, taken together, are its content.
    total = np.append(np.uint64(0), np.cumsum(windows * (np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(1))))
    plain = np.append(np.uint64(0), np.cumsum(windows))
    sums = plain[first + count] - plain[first]
    content = total[first + count] - total[first] - np.uint64(2) * first.astype(np.uint64) * sums
    return words.row[first], first - words.first_word[words.row[first]], count, smallest[first], content


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``body`` and ``starts``: the words at which windows start that a smaller id has too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, first, count, anchor, content = _segments(Words.of(part.column("text")), window)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k).take(pa.array(row)) for k in ("doc_id", "body")), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                ["doc_id", "body", "first", "count", "anchor", "content"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(batch.column("wanted").is_valid()) for batch in batches)
        for part in slices(chosen, "text"):
            words = Words.of(part.column("text"))
            hashes, wanted = packed(words.hashes()), part.column("wanted").to_pylist()
            rows, own = [], []
            for row, segments in enumerate(wanted):
                for s in segments:
                    start = words.first_word[row] + s["first"]
                    rows.append((s["anchor"], s["content"], s["count"], s["parts"]))
                    own.append(hashes[start:start + s["count"] + window - 1].tobytes())
            ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(own, pa.binary())],
                                             ["doc_id", "anchor", "content", "count", "parts", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, ("anchor", "low", "high")):
            # Equal anchors of other pairs of parts must not meet in one index.
            keys = np.stack([shard.column(k).to_numpy() for k in ("low", "high")])
            for low, high in np.unique(keys, axis=1).T:
                yield answers(shard.filter(pa.array((keys[0] == low) & (keys[1] == high))))

    def answers(shard: pa.RecordBatch) -> pa.RecordBatch:
        words = unpacked(b"".join(shard.column("words").to_pylist()))
        count = shard.column("count").to_numpy()
        first = np.append(0, np.cumsum(count + window - 1))
        found = SegmentIndex(words, first, shard.column("doc_id").to_numpy(), window).first_documents()
        at = np.arange(count.sum()) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
        offsets = np.append(0, np.cumsum(count)).astype(np.int32)
        return pa.RecordBatch.from_arrays([shard.column("anchor"), shard.column("content"),
                                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[at]))],
                                          ["anchor", "content", "first_docs"])

    segments = saved(docs.where("doc_id is not null").mapInArrow(
        cut, "doc_id long, body long, first int, count int, anchor long, content long"))
    # Most anchors occur in one document only; leaving them out first keeps later shuffles small.
    several = segments.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    segments = segments.join(several, "anchor", "left_semi")
    contents = segments.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "body", "first", "count")).alias("own"))
    parts = contents.groupBy("anchor").agg(F.ceil(F.count("*") / CROWD).alias("parts"))
    wanted = contents.join(parts, "anchor").select("own.doc_id", "own.body", F.struct(
        "anchor", "content", "own.first", "own.count", "parts").alias("segment"))
    # A left join, so that this shuffle of the texts is the one that the cutting of passages needs too.
    texts = docs.join(wanted.groupBy("doc_id", "body").agg(F.collect_list("segment").alias("wanted")), ["doc_id", "body"], "left")
    # An anchor with very many different segments is compared part by part.
    spread = (texts.mapInArrow(fetch, "doc_id long, anchor long, content long, count long, parts long, words binary")
              .withColumn("side", F.pmod("content", "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    keys = ["anchor", "low", "high"]
    found = (spread.select(*keys, "doc_id", "content", "count", "words").repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(search, "anchor long, content long, first_docs array<long>"))
    starts = F.filter(F.transform("first_docs", lambda d, i: F.when(d < F.col("doc_id"), F.col("first") + i)),
                      lambda x: x.isNotNull())
    hits = segments.join(found, ["anchor", "content"]).select("doc_id", "body", starts.alias("starts")).where(F.size("starts") > 0)
    return hits.groupBy("doc_id", "body").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50,
                             with_text: bool = True) -> DataFrame:
    """Each document without the words of windows that a document with a smaller id has too.

    Windows are ``window`` consecutive words and are judged on the input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, with
    ``with_text``, ``kept_text``: the kept words joined by one space.  Null and
    empty texts have no words.  Rows without an id stay whole and give nothing
    to others.  Rows with the same id are documents of their own; none is earlier than the other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Texts are told apart by their hash where an id repeats.
    rows = rows.withColumn("body", F.xxhash64("text"))
    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["kept_text"] * with_text

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words.of(part.column("text"))
            change = np.zeros(len(words.starts) + window + 1, np.int64)
            starts = part.column("starts").fill_null([]) if part.column("starts").null_count else part.column("starts")
            at = starts.flatten().to_numpy() + np.repeat(words.first_word[:-1], np.diff(starts.offsets.to_numpy()))
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[:len(words.starts)] > 0
            removed = np.bincount(words.row[gone], minlength=words.n_rows)
            raw, kept = words.data.tobytes(), []
            for first, last in zip(words.first_word[:-1].tolist(), words.first_word[1:].tolist()):
                own = np.arange(first, last)[~gone[first:last]]
                kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist())]))
            columns = [part.column("doc_id"), pa.array(words.per_row), pa.array(removed),
                       pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary()).cast(pa.string())] * with_text, names)

    marked = rows.join(repeated_windows(rows, window), ["doc_id", "body"], "left").select("doc_id", "text", "starts")
    return marked.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_sha256 string"
                             + ", kept_text string" * with_text)
