"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often the mix repeats it.  Among all rates that
meet the word target of every source, the ones of least relative entropy to
the documents' prior rates are exponentially tilted: prior x exp(multiplier of
the source), up to a ceiling.  The multipliers minimise a convex dual; Newton
steps on it need only sums per source, which Spark computes in parallel.
Rates are then rounded to whole copies so that the words of a source add up.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm.storage import saved

# Documents of a source that are rounded together.
BLOCK = 1000
# Parts into which the documents of each source are dealt to meet its figures.
PARTS = 64
_MAX_STEPS = 50


def word_count(text: str = "text"):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.regexp_count(value, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Word targets of sources from the table (``source``, ``source_size``).

    Sources in code-point order, the empty name last, take ``weights`` in turn and share
    the total size.  A target stops at ``most`` times the source's size; the
    excess is shared again by weight until no target is above its limit.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source") == "", "source")) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    # In the order in which limits are reached, each source sees what is left to share.
    by_limit = every.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("level") * F.col("weight") > most * F.col("source_size")
    shared = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(every)
    return level.select("source", "source_size", F.when(full, most * F.col("source_size")).otherwise(
        shared["level"] * F.col("weight")).cast("double").alias("target"))


def balanced_multipliers(masses: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-7) -> DataFrame:
    """The dual solution: ``source``, ``source_size``, ``target`` and ``multiplier``.

    ``masses`` holds the words (``mass``) of each source and prior rate.
    """
    # Newton steps may overshoot where rates meet the ceiling, so each multiplier
    # stays between the last one that took too little and the last that took too much.
    state = saved(targets.select(
        "*", F.lit(0.0).alias("multiplier"), F.lit(-50.0).alias("low"), F.lit(50.0).alias("high")))
    for _ in range(_MAX_STEPS):
        tilted = F.col("prior") * F.exp("multiplier")
        taken = F.sum(F.col("mass") * F.least(tilted, F.lit(most)))
        slope = F.sum(F.when(tilted < most, F.col("mass") * tilted).otherwise(0.0))
        sums = masses.join(state, "source").groupBy(*state.columns).agg((F.col("target") - taken).alias("gap"), slope.alias("slope"))
        sums = sums.withColumn("low", F.when(F.col("gap") > 0, F.col("multiplier")).otherwise(F.col("low")))
        sums = sums.withColumn("high", F.when(F.col("gap") < 0, F.col("multiplier")).otherwise(F.col("high")))
        newton = F.col("multiplier") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.try_divide("gap", "slope")))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        met = F.abs("gap") <= 1e-9 * F.col("target")
        following = F.when((F.col("slope") == 0) & (F.col("gap") >= 0) | met, F.col("multiplier")).when(
            (F.col("slope") > 0) & inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(sums.select("source", "source_size", "target", following.alias("multiplier"), "low", "high",
                                  F.abs(following - F.col("multiplier")).alias("moved")))
        moved = state.agg(F.max("moved")).first()[0]
        state = state.drop("moved")
        if moved is None or moved < tolerance:
            break
    return state.drop("low", "high")


def _copies(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose words follow the running sum of the rates, long documents first."""
    block = block.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(block["size"].tolist(), block["rate"].tolist()):
        owed += rate * size
        low, high = math.floor(rate + 1e-9), math.ceil(rate - 1e-9)
        n = min(max(round(owed / size) if size else round(rate), low), high)
        owed -= n * size
        copies.append(n)
    return block.assign(copies=copies)[["row", "doc_id", "size", "source_size", "target", "rate", "copies"]]


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, prior: str | None = None,
                half_length: int = 0) -> DataFrame:
    """How many ``copies`` of each document the mix takes, with ``rate``, ``size`` and its source's figures.

    One row per input row, in the columns ``row`` (its number), ``doc_id``,
    ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies``.
    ``prior`` names a column of relative rates, 1 by default; a null or
    negative rate counts as 0.  With ``half_length``, short texts are repeated less: one of so
    many words gets half the prior rate of a very long one.  Null sources form one source; null and empty
    texts have size 0.  Copies never exceed ``most``.  Reruns agree.
    """
    wanted = F.lit(1.0) if prior is None else F.greatest(F.lit(0.0), F.coalesce(F.col(prior).cast("double"), F.lit(0.0)))
    # A name of its own for the null source lets plain equality join it.
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    # In 32 steps, so that a source has few different rates to sum over.
    by_length = F.greatest(F.lit(1.0), F.ceil(32 * F.col("size") / (F.col("size") + half_length))) / 32
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), name.alias("source"),
                             word_count(text).alias("size"), wanted.alias("prior"))
                 .withColumn("prior", F.col("prior") * (by_length if half_length else F.lit(1.0)))
                 .withColumn("row", F.monotonically_increasing_id()))
    masses = saved(rows.groupBy("source", "prior").agg(F.sum("size").alias("mass"), F.count("*").alias("n")))
    sources = masses.groupBy("source").agg(F.sum("mass").alias("source_size"))
    solved = balanced_multipliers(masses, source_targets(sources, weights, most), most)
    blocks = masses.groupBy("source").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    solved = solved.join(blocks, "source")
    order = F.xxhash64("doc_id", "row")
    # Joined on the source alone, a large source would meet in one task.
    solved = solved.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    rated = (rows.withColumn("part", F.pmod(order, F.lit(PARTS).cast("long"))).join(solved, ["source", "part"])
             .withColumn("rate", F.least(F.lit(float(most)), F.col("prior") * F.exp("multiplier")))
             .withColumn("order", order).withColumn("block", F.pmod(order, F.col("blocks"))))
    # Without this, each part would stay in the task that joined it.
    return rated.repartition("source", "block").groupBy("source", "block").applyInPandas(
        _copies, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, size long, source_size long, "
                 "target double, rate double, copies long")
