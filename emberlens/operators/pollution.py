"""Daily fire statistics, the fire pollution index and its peak days.

The index is a weighted score of daily fire activity,
``10 * fire_count + 0.5 * total_frp + 2 * max_frp``; no air-quality data is
read.  Days are standardised by the index's mean and population deviation,
computed in one aggregation and attached to every day as a one-row
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.calendar import iso_week
from emberlens.functions.numeric import percent
from emberlens.operators.one_row import with_one_row
from emberlens.operators.temporal import top_k

# Weights of fire count, total FRP and maximum FRP in the pollution index.
POLLUTION_WEIGHTS = (10.0, 0.5, 2.0)
PEAK_Z = 1.5


def daily_fire_stats(fires: DataFrame) -> DataFrame:
    """Per date: count, sum, mean and max of non-null FRP.

    A date whose fires all lack FRP has count 0, total 0 and NULL mean/max.
    """
    return fires.groupBy("acq_date").agg(
        F.count("frp").alias("fire_count"),
        F.coalesce(F.sum("frp"), F.lit(0.0)).alias("total_frp"),
        F.avg("frp").alias("avg_frp"),
        F.max("frp").alias("max_frp"))


def daily_summary(daily: DataFrame) -> DataFrame:
    return daily.agg(F.count(F.lit(1)).alias("n_days"),
                     F.avg("fire_count").alias("mean_daily_count"),
                     F.max("fire_count").alias("max_daily_count"))


def with_pollution_index(daily: DataFrame, weights=POLLUTION_WEIGHTS) -> DataFrame:
    a, b, c = (F.lit(float(w)) for w in weights)
    return daily.withColumn("pollution_index",
                            a * F.col("fire_count") + b * F.col("total_frp") + c * F.col("max_frp"))


def with_zscore(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """Standardise ``col`` by its mean and population deviation.

    A constant column gives 0; a NULL value stays NULL.
    """
    stats = df.agg(F.avg(col).alias("_m"), F.stddev_pop(col).alias("_s"))
    v = F.col(col)
    z = (F.when(v.isNull(), F.lit(None).cast("double"))
         .when(F.col("_s") == 0, F.lit(0.0))
         .otherwise((v - F.col("_m")) / F.col("_s")))
    return with_one_row(df, stats).withColumn(out, z).drop("_m", "_s")


def pollution_days(fires: DataFrame, weights=POLLUTION_WEIGHTS, threshold: float = PEAK_Z) -> DataFrame:
    """Daily statistics with ``pollution_index``, ``z`` and ``is_peak``."""
    d = with_zscore(with_pollution_index(daily_fire_stats(fires), weights), "pollution_index")
    return d.withColumn("is_peak", F.coalesce(F.col("z") > F.lit(float(threshold)), F.lit(False)))


def pollution_zscores(days: DataFrame) -> DataFrame:
    return days.select("acq_date", "pollution_index", "z")


def pollution_peak_days(days: DataFrame, threshold: float = PEAK_Z) -> DataFrame:
    return days.where(F.col("z") > F.lit(float(threshold))).select(
        "acq_date", "fire_count", "total_frp", "pollution_index", "z")


def above_mean_days(days: DataFrame) -> DataFrame:
    """Days whose index exceeds the mean index, with the excess."""
    m = days.agg(F.avg("pollution_index").alias("_m"))
    return (with_one_row(days, m)
            .where(F.col("pollution_index") > F.col("_m"))
            .select("acq_date", "pollution_index",
                    (F.col("pollution_index") - F.col("_m")).alias("excess")))


def weekly_pollution_stats(days: DataFrame) -> DataFrame:
    """Per calendar year and ISO week number: fires, mean index, peak days.

    The key pairs the ISO week with the calendar year, so 2012-12-31 joins
    week 1 of 2012.
    """
    return (days.groupBy(F.year("acq_date").cast("int").alias("year"),
                         iso_week("acq_date").alias("week"))
            .agg(F.sum("fire_count").alias("fire_count"),
                 F.avg("pollution_index").alias("mean_index"),
                 F.count_if(F.col("is_peak")).alias("peak_days")))


def weekly_summary(weekly: DataFrame) -> DataFrame:
    return weekly.agg(F.count(F.lit(1)).alias("n_weeks"),
                      F.avg("fire_count").alias("mean_weekly_fires"),
                      F.avg("peak_days").alias("mean_weekly_peak_days"))


def peak_day_contrast(days: DataFrame) -> DataFrame:
    peak = F.col("is_peak")
    r = days.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(peak).alias("n_peak_days"),
        F.avg(F.when(peak, F.col("fire_count"))).alias("peak_mean_count"),
        F.avg(F.when(~peak, F.col("fire_count"))).alias("other_mean_count"))
    return r.select("n_days", "n_peak_days", percent("n_peak_days", "n_days").alias("peak_percent"),
                    "peak_mean_count", "other_mean_count",
                    F.try_divide("peak_mean_count", "other_mean_count").alias("ratio"))


def top_fire_days(daily: DataFrame, k: int = 10) -> DataFrame:
    return top_k(daily, k, [F.desc("fire_count"), F.asc("acq_date")]).select(
        "rank", "acq_date", "fire_count", "total_frp", "max_frp")


def top_pollution_days(days: DataFrame, k: int = 10) -> DataFrame:
    d = days.where(F.col("pollution_index").isNotNull())
    return top_k(d, k, [F.desc("pollution_index"), F.asc("acq_date")]).select(
        "rank", "acq_date", "pollution_index", "fire_count", "total_frp")
