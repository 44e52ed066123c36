"""Seasons, FRP intensity bands and the peak burning season.

Each operator aggregates fires once by a small key (season, band, month,
flag); fixed category lists (four seasons, four bands, three scopes) are
tiny literal tables joined to the aggregates so absent categories appear
with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.functions.bands import (FAVORABLE_BANDS, FRP_BAND_LABELS, band_column_name,
                                       band_domain, explode_bands, frp_band)
from emberlens.functions.calendar import SEASONS, in_months, season
from emberlens.functions.numeric import percent, round_half_even
from emberlens.operators.one_row import with_one_row
from emberlens.operators.temporal import top_k


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def with_season(fires: DataFrame) -> DataFrame:
    return fires.withColumn("season", season("month"))


def with_peak_season(fires: DataFrame, months=None) -> DataFrame:
    return fires.withColumn("is_peak_season", in_months("month") if months is None
                            else in_months("month", months))


def with_frp_band(fires: DataFrame) -> DataFrame:
    return fires.withColumn("band", frp_band("frp"))


def season_domain(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEASONS, "season string, season_order int")


def season_stats(fires: DataFrame) -> DataFrame:
    """Per season present: FRP count, mean, deviation, max; mean lat/lon; 2 places."""
    s = with_season(fires).groupBy("season").agg(
        F.count("frp").alias("frp_count"), F.avg("frp").alias("frp_mean"),
        F.stddev_samp("frp").alias("frp_std"), F.max("frp").alias("frp_max"),
        F.avg("lat").alias("lat_mean"), F.avg("lon").alias("lon_mean"))
    return s.select("season", "frp_count",
                    *[round_half_even(c).alias(c) for c in
                      ("frp_mean", "frp_std", "frp_max", "lat_mean", "lon_mean")])


def season_summary(fires: DataFrame, rounded: bool = False) -> DataFrame:
    """All four seasons in order with count, share of all rows and mean FRP."""
    agg = with_season(fires).groupBy("season").agg(
        F.count(F.lit(1)).alias("fire_count"), F.avg("frp").alias("mean_frp"))
    s = season_domain(_spark(fires)).join(F.broadcast(agg), "season", "left") \
        .withColumn("fire_count", F.coalesce("fire_count", F.lit(0)).cast("long"))
    pct = percent("fire_count", F.sum("fire_count").over(Window.partitionBy()))
    if rounded:
        pct = round_half_even(pct)
    return s.select("season", "season_order", "fire_count", pct.alias("percentage"),
                    "mean_frp").orderBy("season_order")


def band_distribution(fires: DataFrame) -> DataFrame:
    """Rows per band as a rounded percent of all rows, unbanded rows included."""
    agg = with_frp_band(fires).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    total = agg.agg(F.sum("n").alias("_total"))
    banded = agg.where(F.col("band").isNotNull())
    # At most four band rows: a fixed-size broadcast.
    d = with_one_row(band_domain(_spark(fires)), total).join(F.broadcast(banded), "band", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return d.select("band", "band_order", n.alias("fire_count"),
                    F.coalesce(round_half_even(percent(n, "_total")), F.lit(0.0)).alias("percentage")) \
        .orderBy("band_order")


def month_band_crosstab(fires: DataFrame) -> DataFrame:
    """Per month, the rounded percent of its banded rows in each band."""
    b = with_frp_band(fires).where(F.col("band").isNotNull())
    aggs = [F.count_if(F.col("band") == lab).alias(band_column_name(lab)) for lab in FRP_BAND_LABELS]
    m = b.groupBy("month").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return m.select("month", *[round_half_even(percent(band_column_name(lab), "_n"))
                               .alias(band_column_name(lab)) for lab in FRP_BAND_LABELS])


def peak_season_contrast(fires: DataFrame) -> DataFrame:
    g = with_peak_season(fires).groupBy("is_peak_season").agg(
        F.count(F.lit(1)).alias("fire_count"), F.avg("frp").alias("mean_frp"))
    return g.select("is_peak_season", "fire_count",
                    percent("fire_count", F.sum("fire_count").over(Window.partitionBy()))
                    .alias("percentage"), "mean_frp")


def peak_season_bands(fires: DataFrame) -> DataFrame:
    """Band counts and rounded percents within each peak-season flag, banded rows only."""
    b = with_frp_band(with_peak_season(fires)).where(F.col("band").isNotNull())
    agg = b.groupBy("is_peak_season", "band").agg(F.count(F.lit(1)).alias("n"))
    flags = agg.select("is_peak_season").distinct()
    grid = flags.select("is_peak_season", explode_bands().alias("band")) \
        .join(agg, ["is_peak_season", "band"], "left") \
        .withColumn("band_count", F.coalesce("n", F.lit(0)).cast("long"))
    tot = F.sum("band_count").over(Window.partitionBy("is_peak_season"))
    return grid.select("is_peak_season", "band", "band_count",
                       round_half_even(percent("band_count", tot)).alias("percentage"))


def dekad_band_counts(fires: DataFrame) -> DataFrame:
    """Counts for every (month present, dekad present, band), zeros included."""
    b = with_frp_band(fires).where(F.col("band").isNotNull())
    agg = b.groupBy("month", "ten_day", "band").agg(F.count(F.lit(1)).alias("n"))
    # The months (at most 12) and dekads (at most 3) present, expanded with
    # the bands into the key grid.
    present = agg.agg(F.array_sort(F.collect_set("month")).alias("_m"),
                      F.array_sort(F.collect_set("ten_day")).alias("_d"))
    grid = present.select(F.explode("_m").alias("month"), "_d") \
        .select("month", F.explode("_d").alias("ten_day")) \
        .select("month", "ten_day", explode_bands().alias("band"))
    return grid.join(agg, ["month", "ten_day", "band"], "left").select(
        "month", "ten_day", "band", F.coalesce("n", F.lit(0)).cast("long").alias("fire_count"))


def favorable_share(fires: DataFrame) -> DataFrame:
    """Share of the two strongest bands: overall, in and out of peak season."""
    f = with_frp_band(with_peak_season(fires))
    fav = F.coalesce(F.col("band").isin(list(FAVORABLE_BANDS)), F.lit(False))
    g = f.groupBy("is_peak_season").agg(F.count(F.lit(1)).alias("n"), F.count_if(fav).alias("k"))
    scope = F.when(F.col("is_peak_season"), "peak").otherwise("off_peak")
    per_flag = g.select(scope.alias("scope"), "n", "k")
    overall = g.agg(F.lit("all").alias("scope"), F.sum("n").alias("n"), F.sum("k").alias("k"))
    both = per_flag.unionByName(overall)
    domain = _spark(fires).createDataFrame([("all",), ("peak",), ("off_peak",)], "scope string")
    r = domain.join(F.broadcast(both), "scope", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return r.select("scope", n.alias("n_rows"), percent(F.coalesce("k", F.lit(0)), n).alias("share"))


def top_dekads_with_frp(fires: DataFrame, k: int = 10) -> DataFrame:
    """Month-dekads with the most banded rows and the mean FRP of all their rows."""
    d = with_frp_band(fires).groupBy("month", "ten_day").agg(
        F.count("band").alias("banded_count"), F.avg("frp").alias("mean_frp"))
    return top_k(d, k, [F.desc("banded_count"), F.asc("month"), F.asc("ten_day")]).select(
        "rank", "month", "ten_day", "banded_count", "mean_frp")
