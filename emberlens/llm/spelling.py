"""Grouping words that differ by one letter with the most frequent spelling.

Two words one edit apart share their first or their last half, so the vocabulary
is dealt out by halves and each share is sorted, forwards or backwards.  A scan of
the sorted list keeps the rows of the edit matrix, of which one edit allows three
cells each, for all words at once.  Neighbours that begin with the same
letters share the rows of those letters, and where a word is more than one edit
away from them, it skips all words that begin with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.groups import group_starts, whole_groups
from emberlens.llm.storage import saved

# Words scanned together; a larger share is compared part by part.
CROWD = 20_000


def letter_runs(docs: DataFrame, least_length: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of some length; A-Z are lower-cased."""
    lower = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(rf"[a-zÀ-ÿ]{{{least_length},}}+"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def one_edit_apart(endings: list[str], groups: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in the list: an ending and an asked ending of the same group that differ by one edit.

    ``endings`` are sorted within each group, and ``groups`` tells where the groups start.
    """
    n, length = len(endings), np.array([len(w) for w in endings])
    letters = np.pad(np.array(endings, dtype=f"<U{max(1, length.max())}").view(np.uint32).reshape(n, -1), ((0, 0), (1, 2)))
    shared = np.zeros(n, np.int64)
    same = letters[1:, 1:] == letters[:-1, 1:]
    shared[1:] = np.minimum(same.argmin(axis=1), np.minimum(length[1:], length[:-1]))
    shared[groups[:-1]] = -1
    # A range of words with the same first letters, an asked ending, and the cells of its row
    # for one letter less, as many, and one letter more of the asked ending.
    group = np.searchsorted(groups, asked, side="right") - 1
    first, after, who = groups[group], groups[group + 1], asked
    row, found, depth = np.tile(np.array([9, 0, 1], np.int8), (len(asked), 1)), [], 0
    while len(who):
        # The word that ends here is the first of its range.
        ends, more = length[first] == depth, length[who] - depth + 1
        hit = np.flatnonzero(ends & (more >= 0) & (more <= 2))
        hit = hit[row[hit, more[hit]] == 1]
        found.append((first[hit], who[hit]))
        first = first + ends
        # The next letter splits each range.
        heads = np.append(np.flatnonzero(shared <= depth), n)
        low, high = np.searchsorted(heads, first), np.searchsorted(heads, after)
        parts = np.maximum(high - low, 0)
        of = np.repeat(np.arange(len(who)), parts)
        at = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts) + low[of]
        first, after, who, row = heads[at], heads[at + 1], who[of], row[of]
        letter, new = letters[first, depth + 1], np.empty_like(row)
        new[:, 0] = np.minimum(row[:, 0] + (letters[who, depth] != letter), row[:, 1] + 1)
        new[:, 1] = np.minimum(np.minimum(row[:, 1] + (letters[who, depth + 1] != letter), row[:, 2] + 1), new[:, 0] + 1)
        new[:, 2] = np.minimum(row[:, 2] + (letters[who, depth + 2] != letter), new[:, 1] + 1)
        # Ranges that are more than one edit away, or hold only the asked ending itself, are skipped.
        near = np.flatnonzero((new.min(axis=1) <= 1) & ~((first == who) & (after == first + 1)))
        first, after, who, row = first[near], after[near], who[near], np.minimum(new[near], 9)
        depth += 1
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def near_words(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """``word``, ``near`` and ``near_n``: both directions of all pairs of words one edit apart.

    ``vocabulary`` has distinct words of at least ``least_length`` letters and their ``n``.
    """
    size = F.length("word")
    # A pair belongs to the length of its shorter word.
    placed = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= least_length)
    half = F.floor(F.col("shorter") / 2).cast("int")
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text"), half.alias("stem")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"), (F.col("shorter") - half).alias("stem")))
    dealt = placed.select("word", "n", "shorter", F.explode(ways).alias("way")).select("word", "n", "shorter", "way.*").select(
        "word", "n", "shorter", "back", F.xxhash64("back", "shorter", F.substr("text", F.lit(1), F.col("stem"))).alias("share"),
        F.substr("text", F.col("stem") + 1).alias("ending"))
    crowded = dealt.groupBy("share").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1")
    side = F.pmod(F.hash("ending"), F.coalesce("parts", F.lit(1)))
    spread = (dealt.join(crowded, "share", "left").withColumn("side", side)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    keys = ["share", "low", "high"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, tuple(keys)):
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            shorter, side, low, high = (batch.column(c).to_numpy() for c in ("shorter", "side", "low", "high"))
            back = batch.column("back").to_numpy(zero_copy_only=False)
            length = np.array([len(w) for w in words])
            a, b = one_edit_apart(batch.column("ending").to_pylist(), group_starts([batch.column(k).to_numpy() for k in keys]),
                                  np.flatnonzero(length == shorter))
            own = (low[a] == high[a]) | (side[a] != side[b])
            a, b = a[own], b[own]
            # Pairs that share the first half are found there, and not again by the last half.
            half = (shorter[a] // 2).tolist()
            first = np.array([words[i][:h] == words[j][:h] for i, j, h in zip(a.tolist(), b.tolist(), half)], bool)
            a, b = a[first != back[a]], b[first != back[a]]
            longer = length[a] > shorter[a]
            a, b = np.append(a, b[longer]), np.append(b, a[longer])
            word = batch.column("word")
            yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])

    columns = [*keys, "side", "shorter", "back", "word", "n", "ending"]
    return (spread.select(*columns).repartition(*keys).sortWithinPartitions(*keys, "ending")
            .mapInArrow(scan, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the spelling that it is probably a variant of.

    ``words`` has one row for each occurrence in column ``word``; nulls do not count.
    Kept are words of at least ``least_length`` letters and ``least_count`` occurrences.  Two
    words are near if one inserted, deleted or replaced letter separates them.  ``form`` is
    the near word with the largest count (of equal ones the first in code-point order),
    if it occurs at least ``ratio`` times as often as the word, else null.  ``root`` follows
    forms to the last one.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms do not lead in a circle")
    counts = saved(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = near_words(counts, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    often = -F.col("best.order") >= ratio * F.col("n")
    rows = saved(counts.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.order")).alias("form_n")))
    # Every form is `ratio` times as frequent, so chains are short; each turn doubles the way followed.
    most = counts.agg(F.max("n")).first()[0] or least_count
    chain = max(1, int(math.log(max(most / least_count, 1), ratio) + 1e-9))
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(chain))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
