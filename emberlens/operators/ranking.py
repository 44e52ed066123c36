"""Exact ranks, quantiles and running counts without a single-task sort.

A global sort or a window over a whole class would put every row of the
class in one task.  Instead values are first reduced to a histogram
(value -> count, with map-side partial aggregation, so repeated values and
hot spots collapse before the shuffle).  The histogram's values are cut
into ranges by a fixed monotone function of the value (logarithmic steps,
``RANGES_PER_OCTAVE`` per doubling), which needs no extra pass over the
data; range totals are prefix-summed on a table of (groups x ranges) rows,
and running counts inside a range use a window partitioned by (group,
range), so each task holds the distinct values of one range only.  Each
row then knows ``before``, the number of rows of its group with a smaller
value, which is all that exact quantiles, mid-ranks and ECDF steps need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_OCTAVE = 16


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    extra_counts: dict[str, Column] | None = None) -> DataFrame:
    """Non-null values counted per group: ``*group_cols, value_col, n``.

    ``extra_counts`` adds further per-value sums, for example the count of
    rows from one sample.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (extra_counts or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(*aggs))


def value_range(v: Column, per_octave: int = RANGES_PER_OCTAVE) -> Column:
    """Monotone range number of a value: larger values never get a smaller range."""
    a = F.floor(F.log2(F.abs(v) + 1) * per_octave)
    return F.when(v >= 0, a).otherwise(-a - 1).cast("long")


def with_rank_offsets(hist: DataFrame, group_cols: Sequence[str], value_col: str,
                      count_col: str = "n", per_octave: int = RANGES_PER_OCTAVE) -> DataFrame:
    """Add ``before`` (rows of the group with a smaller value), ``n_group`` and ``mean_group``."""
    g = list(group_cols)
    # A missing value stands before all others; its count should be 0.
    h = hist.withColumn("_range", F.coalesce(value_range(F.col(value_col), per_octave), F.lit(-2 ** 62)))
    totals = h.groupBy(*g, "_range").agg(F.sum(count_col).alias("_rt"), F.sum(F.col(count_col) * F.col(value_col)).alias("_rs"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy()
    offsets = totals.select(
        *g, "_range",
        F.coalesce(F.sum("_rt").over(by_group.orderBy("_range")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_rt").over(by_group).alias("n_group"),
        F.try_divide(F.sum("_rs").over(by_group), F.sum("_rt").over(by_group)).alias("mean_group"))
    within = Window.partitionBy(*g, "_range").orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = h.join(offsets, g + ["_range"], "inner").withColumn(
        "before", F.col("_off") + F.coalesce(F.sum(count_col).over(within), F.lit(0)))
    return ranked.drop("_range", "_off")


def ranked_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     extra_counts: dict[str, Column] | None = None,
                     per_octave: int = RANGES_PER_OCTAVE) -> DataFrame:
    """Histogram with ``n``, ``before`` and ``n_group`` per (group, value)."""
    return with_rank_offsets(value_histogram(df, group_cols, value_col, extra_counts),
                             group_cols, value_col, "n", per_octave)


def _prob_name(p: float) -> str:
    return f"q{round(p * 1000):03d}"


def quantiles_from_ranked(ranked: DataFrame, group_cols: Sequence[str], value_col: str,
                          probs: Sequence[float],
                          names: Sequence[str] | None = None,
                          more: Sequence[Column] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    The p-quantile of n sorted values sits at 0-based position p * (n - 1);
    between two order statistics it interpolates linearly, so the median of
    an even count is the mean of the two middle values.  ``more`` are named
    aggregates of the ranked histogram that are returned beside them.
    """
    g = list(group_cols)
    names = list(names or [_prob_name(p) for p in probs])
    v = F.col(value_col)
    n = F.col("n_group")

    def covers(k: Column) -> Column:
        return (F.col("before") <= k) & (k < F.col("before") + F.col("n"))

    aggs = list(more)
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (n - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(covers(lo), v)).alias(f"_{name}_lo"),
                 F.max(F.when(covers(hi), v)).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_t")]
    q = ranked.groupBy(*g).agg(*aggs)
    outs = [c for c in q.columns[len(g):len(g) + len(more)]]
    for name in names:
        lo_v, hi_v, t = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")
        outs.append(F.when(t == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * t).alias(name))
    return q.select(*g, *outs)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value_col`` per group over its non-null values."""
    ranked = ranked_histogram(df, group_cols, value_col)
    return quantiles_from_ranked(ranked, group_cols, value_col, probs, names)


def exact_summary(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes, sum and exact quantiles of ``value_col`` per group.

    Columns are ``<value_col>_count``, ``_mean``, ``_std``, ``_min``, ``_max`` and ``_sum``, then the
    quantiles.  Everything comes from one histogram.  Nulls do not count, but a group that has
    nothing else keeps its row.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("n"))
    v, n, mean = F.col(value_col), F.col("n"), F.col("mean_group")
    # The mean is known on every row, so deviations are summed without cancellation.
    spread = F.sqrt(F.try_divide(F.sum(n * (v - mean) * (v - mean)), F.sum("n") - 1))
    figures = {"count": F.sum("n"), "mean": F.max(mean), "std": spread, "min": F.min(v), "max": F.max(v),
               "sum": F.coalesce(F.sum(n * v), F.lit(0.0))}
    return quantiles_from_ranked(with_rank_offsets(hist, group_cols, value_col), group_cols, value_col, probs, names,
                                 [c.alias(f"{value_col}_{name}") for name, c in figures.items()])
