"""FRP distributions per crop class: descriptions, box plots, intense fires,
ECDF and the Mann-Whitney U test.

Exact order statistics come from :mod:`emberlens.operators.ranking`, which
ranks a value histogram in value ranges instead of sorting a whole class in
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.numeric import erfc, percent
from emberlens.operators.crops import AGRI_CLASSES, agri_class
from emberlens.operators.one_row import with_one_row
from emberlens.operators.ranking import (exact_quantiles, exact_summary, quantiles_from_ranked,
                                         ranked_histogram)

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")
DESCRIBE_COLUMNS = ["frp_count", "frp_mean", "frp_std", "frp_min", "q25", "q50", "q75", "frp_max"]
INTENSE_QUANTILE = 0.95
# Steps of the distribution function made from one row.
STEP_BLOCK = 1_000_000
APPROX_PROBS = (0.25, 0.5, 0.75, 0.95)


def describe_frp(df: DataFrame, group_col: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of non-null FRP.

    One row per group present, even when none of its FRP values is known.
    """
    return exact_summary(df, [group_col], "frp", QUARTILES, QUARTILE_NAMES).select(group_col, *DESCRIBE_COLUMNS)


def describe_by_class(classified: DataFrame) -> DataFrame:
    return describe_frp(classified, "fire_type")


def energy_share(classified: DataFrame) -> DataFrame:
    """The figures of :func:`describe_frp` per agricultural class, FRP sum and share of the total."""
    c = classified.withColumn("agri_class", agri_class("fire_type"))
    d = exact_summary(c, ["agri_class"], "frp", QUARTILES, QUARTILE_NAMES).select("agri_class", *DESCRIBE_COLUMNS, "frp_sum")
    return d.withColumn("share_pct", percent("frp_sum", F.sum("frp_sum").over(Window.partitionBy())))


def box_stats(classified: DataFrame, group_col: str = "fire_type", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outlier count."""
    ranked = ranked_histogram(classified, [group_col], "frp")
    q = quantiles_from_ranked(ranked, [group_col], "frp", QUARTILES, ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(whisker) * iqr
    hi_fence = F.col("q3") + F.lit(whisker) * iqr
    v = F.col("frp")
    # One quartile row per group: the group count bounds this join's size.
    w = ranked.join(q, group_col).groupBy(group_col, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"))
    out = ranked.join(w, group_col).groupBy(group_col).agg(
        F.sum(F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), F.col("n"))
              .otherwise(0)).alias("n_outliers"))
    return w.join(out, group_col).select(group_col, "q1", "median", "q3", "lower_whisker",
                                         "upper_whisker", F.col("n_outliers").cast("long"))


def flag_intense(classified: DataFrame, q: float = INTENSE_QUANTILE) -> DataFrame:
    """Add ``threshold`` (the exact q-quantile of all FRP) and ``intense``."""
    t = exact_quantiles(classified, [], "frp", [q], ["threshold"])
    f = with_one_row(classified, t)
    return f.withColumn("intense", F.coalesce(F.col("frp") > F.col("threshold"), F.lit(False)))


def intense_rate(flagged: DataFrame) -> DataFrame:
    """Intense count and percent per agricultural class; NULL FRP rows count in the base."""
    c = flagged.withColumn("agri_class", agri_class("fire_type"))
    r = c.groupBy("agri_class").agg(F.count_if("intense").alias("intense_count"),
                                    F.count(F.lit(1)).alias("_n"))
    return r.select("agri_class", "intense_count", percent("intense_count", "_n").alias("rate_pct"))


def frp_ecdf(classified: DataFrame) -> DataFrame:
    """One step per fire: the i-th smallest FRP of its class gets i / n.

    Tied values take consecutive steps.  Ranks come from the ranked
    histogram, and each value's run of steps is regenerated in blocks that
    spread over all tasks, so neither a class nor a frequent value has to fit
    into one.
    """
    c = classified.withColumn("agri_class", agri_class("fire_type"))
    ranked = ranked_histogram(c, ["agri_class"], "frp")
    last = F.floor((F.col("n") - 1) / STEP_BLOCK)
    blocks = ranked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    first = F.col("before") + F.col("block") * STEP_BLOCK + 1
    steps = blocks.repartition("agri_class", "frp", "block").select(
        "agri_class", "frp", "n_group",
        F.explode(F.sequence(first, F.least(first + STEP_BLOCK - 1, F.col("before") + F.col("n")))).alias("step"))
    return steps.select("agri_class", F.col("step").cast("long"), "frp",
                        (F.col("step") / F.col("n_group")).alias("ecdf"))


def mann_whitney(values: DataFrame, group_flag: str, value_col: str = "frp") -> DataFrame:
    """Two-sided Mann-Whitney U test of sample 1 (flag true) against sample 2.

    Mid-ranks for ties, tie-corrected variance and continuity correction:
    ``u = R1 - n1(n1+1)/2``,
    ``var = n1 n2 / 12 * (n + 1 - sum(t^3 - t) / (n (n - 1)))``,
    ``z = (|u - n1 n2 / 2| - 0.5) / sqrt(var)``, ``p = min(1, erfc(z / sqrt 2))``.
    The tie term is summed in doubles, which do not overflow.
    """
    flag = F.col(group_flag)
    ranked = ranked_histogram(values, [], value_col,
                              {"n1": F.when(flag, 1).otherwise(0)})
    midrank = F.col("before") + (F.col("n") + 1) / 2.0
    t = F.col("n").cast("double")
    s = ranked.agg(
        F.coalesce(F.sum("n1"), F.lit(0)).cast("long").alias("n_agri"),
        F.coalesce(F.sum(F.col("n") - F.col("n1")), F.lit(0)).cast("long").alias("n_other"),
        F.sum(F.col("n1") * midrank).alias("r1"),
        F.sum(t * t * t - t).alias("ties"))
    n1, n2 = F.col("n_agri").cast("double"), F.col("n_other").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = F.when(ok, (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(var))
    return s.select("n_agri", "n_other", F.when(ok, u).alias("u"), z.alias("z")).withColumn(
        "p_value", F.when(F.col("z").isNotNull(),
                          F.least(F.lit(1.0), erfc(F.col("z") / F.lit(math.sqrt(2.0))))))


def mann_whitney_agri(classified: DataFrame) -> DataFrame:
    """U test of FRP: agricultural fires against other fires, NULL FRP dropped."""
    c = classified.where(F.col("frp").isNotNull()).withColumn(
        "_agri", agri_class("fire_type") == AGRI_CLASSES[0])
    return mann_whitney(c, "_agri")


def agri_comparison(classified: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Mean and exact median per agricultural class with the test's verdict."""
    c = classified.where(F.col("frp").isNotNull()).withColumn("agri_class", agri_class("fire_type"))
    means = c.groupBy("agri_class").agg(F.avg("frp").alias("frp_mean"))
    med = exact_quantiles(c, ["agri_class"], "frp", [0.5], ["frp_median"])
    test = mann_whitney_agri(classified).select("p_value")
    return with_one_row(means.join(med, "agri_class"), test).select(
        "agri_class", "frp_mean", "frp_median", "p_value",
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"))


def approx_frp_quantiles(classified: DataFrame, probs: Sequence[float] = APPROX_PROBS,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per class in one pass of bounded memory.

    ``percentile_approx`` keeps a compact summary per group whose rank error
    is at most ``n / accuracy``; with the default 10000 that is 0.0001 n.
    """
    c = classified.where(F.col("frp").isNotNull())
    r = c.groupBy("fire_type").agg(
        F.percentile_approx("frp", list(probs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n_values"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    e = r.select("fire_type", "n_values", F.posexplode("_v").alias("_i", "value"))
    return e.select("fire_type", F.element_at(probs_arr, F.col("_i") + 1).alias("p"),
                    "value", "n_values")
