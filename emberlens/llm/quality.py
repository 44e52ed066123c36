"""Quality rules for documents, with repetition measured on suffix arrays.

All words of a slice of texts are ordered by the words that follow them
(prefix doubling over word ranks that differ between texts, so only repeats
inside one text tie).  Neighbours in that order share the longest common
prefixes: a common prefix of at least ``min_repeat`` words is a repeated
passage, starting at either neighbour.  The union of all such passages gives
the covered share of a text, and the longest one its longest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.words import Words, mix, powers, repeated, row_sums, runs, slices, span_hashes

_STEP = 0x9E3779B97F4A7C15
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


@dataclass(frozen=True)
class QualityLimits:
    """When a document is rejected.

    ``min_words``: fewer words; ``max_repeat_percent``: more of the words lie
    in three-word windows found twice.  ``min_repeat`` is the shortest passage,
    in words, that counts as a repeat; ``max_covered`` the largest share of the
    words that repeated passages may cover; ``max_longest`` the longest repeat.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 20
    max_covered: float = 0.3
    max_longest: int = 100


def _in_rows(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(keys + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))


def suffix_order(keys: np.ndarray, end: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Positions 0..n-1 ordered by the keys from there to ``end``; a shorter suffix comes first.

    With ``depth`` only that many keys, or a few more, need to be in order.
    """
    n = len(keys)
    order = np.argsort(keys)
    rank = np.empty(n, np.int64)
    slot = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, slot, 0))
    tied = ~new
    tied[:-1] |= ~new[1:]
    slots, length = slot[tied], 1
    while len(slots) and (depth is None or length < depth):
        at = order[slots]
        after = at + length
        follow = np.where(after < end[at], rank[np.minimum(after, n - 1)] + 1, 0)
        key = (rank[at] << 32) | follow
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots, length = slots[tied], 2 * length
    return order


def longest_repeats(hashes: np.ndarray, row: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """For each word, how many words from there on also start elsewhere in its text; 0 if under ``least``."""
    n = len(hashes)
    longest = np.zeros(n, np.int64)
    if n <= least:
        return longest
    # Only words that start a repeated run of `least` words can start a long repeat.
    windows = _in_rows(runs(hashes, least), row[:n - least + 1])
    inside = np.arange(n - least + 1) + least <= end[:n - least + 1]
    starts = np.flatnonzero(inside)[repeated(windows[inside])]
    if not len(starts):
        return longest
    order = suffix_order(_in_rows(hashes, row), end)
    chosen = np.zeros(n, bool)
    chosen[starts] = True
    order = order[chosen[order]]
    first, second = order[:-1], order[1:]
    same = windows[first] == windows[second]
    first, second = first[same], second[same]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_STEP, n), out=sums[1:])
    back = powers(pow(_STEP, -1, 2**64), n)
    size = np.full(len(first), least)
    step = 1 << int(n).bit_length()
    while step:
        more = size + step
        fits = (first + more <= end[first]) & (second + more <= end[second])
        a, b, m = first[fits], second[fits], more[fits]
        equal = (sums[a + m] - sums[a]) * back[a] == (sums[b + m] - sums[b]) * back[b]
        size[np.flatnonzero(fits)[equal]] += step
        step //= 2
    np.maximum.at(longest, first, size)
    np.maximum.at(longest, second, size)
    return longest


def _covered(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(words: Words) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    newline = words.data == 10
    starts = np.unique(np.concatenate([words.bounds[:-1], np.flatnonzero(newline) + 1]))
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(words.n_rows, np.int64)
    line_of_word = np.unique(np.searchsorted(starts, words.starts, side="right") - 1)
    lines = span_hashes(words.data, starts, newline)[line_of_word]
    row = np.searchsorted(words.bounds, starts[line_of_word], side="right") - 1
    _, first = np.unique(_in_rows(lines, row), return_index=True)
    return np.bincount(row, minlength=words.n_rows) - np.bincount(row[first], minlength=words.n_rows)


def measure(texts: pa.Array, limits: QualityLimits) -> dict[str, np.ndarray]:
    """The figures of each text, null texts counting as empty."""
    words = Words.of(texts)
    hashes, first, n = words.hashes(), words.first_word, len(words.starts)
    end = np.repeat(first[1:], words.per_row)
    letters = ~words.blank & ((words.data & 0xC0) != 0x80)
    in_window = np.zeros(n, bool)
    if n >= 3:
        inside = np.flatnonzero(np.arange(n - 2) + 3 <= end[:n - 2])
        twice = inside[repeated(_in_rows(runs(hashes, 3)[inside], words.row[inside]))]
        for k in range(3):
            in_window[twice + k] = True
    longest = longest_repeats(hashes, words.row, end, limits.min_repeat)
    starts = np.flatnonzero(longest)
    top = np.zeros(words.n_rows, np.int64)
    np.maximum.at(top, words.row[starts], longest[starts])
    return {
        "n_words": words.per_row.astype(np.int64),
        "word_chars": row_sums(letters, words.bounds),
        "n_symbols": row_sums(SYMBOLS[words.data], words.bounds),
        "n_dup_lines": _duplicate_lines(words),
        "n_repeat_words": row_sums(in_window, first),
        "n_covered_words": row_sums(_covered(starts, longest[starts], n), first),
        "longest_repeat": top,
    }


_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words",
            "longest_repeat")


def quality_figures(docs: DataFrame, limits: QualityLimits = QualityLimits(), text: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document, its figures and the verdict.

    Figures (bigint): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in three-word windows found twice), ``n_covered_words`` and
    ``longest_repeat`` (repeated passages).  ``base_failed`` tells that a text
    is too short or too repetitive by windows; ``kept`` that no rule rejects it.
    A null or empty text has no words and is rejected.  Rows are judged one by
    one, so repeated rows give equal results and an empty table an empty one.
    """
    carried = text if text in keep else "__text"
    kept = docs.select(*keep) if text in keep else docs.select(*keep, F.col(text).cast("string").alias(carried))
    fields = [f for f in kept.schema.fields if f.name != "__text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + [f"{name} long" for name in _FIGURES])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, carried):
            figures = measure(part.column(carried), limits)
            yield pa.RecordBatch.from_arrays(
                part.columns[:len(fields)] + [pa.array(figures[name]) for name in _FIGURES],
                [f.name for f in fields] + list(_FIGURES))

    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    repeats = ((F.col("n_covered_words") > limits.max_covered * F.col("n_words"))
               | (F.col("longest_repeat") > limits.max_longest))
    return kept.mapInArrow(compute, schema).withColumn("base_failed", failed).withColumn("kept", ~(failed | repeats))
