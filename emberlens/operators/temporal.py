"""Calendar roll-ups of clean fires: years, months, dekads, weeks and grid cells.

All operators take the clean fires table and aggregate with partial
(map-side) aggregation, so the shuffle carries one row per key and task.
Shares of a total use a window over the already aggregated rows (at most
a few hundred), never over fire rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.calendar import (PEAK_SEASON_MONTHS, iso_week, iso_year,
                                          weeks_in_iso_year, year_month_label)
from emberlens.functions.numeric import percent, round_half_even
from emberlens.operators.one_row import with_one_row
from emberlens.operators.ranking import exact_quantiles, exact_summary

STUDY_YEARS = tuple(range(2010, 2020))
SPRING_MONTHS = (3, 4, 5)
AUTUMN_MONTHS = (9, 10, 11)


def _total_over_all(col: str) -> F.Column:
    """Sum of ``col`` over all rows of a small aggregated table."""
    return F.sum(col).over(Window.partitionBy())


def top_k(df: DataFrame, k: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own top k); the rank is numbered on those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def filter_years(fires: DataFrame, lo: int = 2010, hi: int = 2019) -> DataFrame:
    """Fires whose year lies in [lo, hi]."""
    return fires.where(F.col("year").between(lo, hi))


def filter_members(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """Rows whose ``col`` is among ``values`` (or not, with ``negate``).

    The complement keeps rows with a missing ``col``.
    """
    member = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return df.where(~member if negate else member)


def dataset_overview(fires: DataFrame) -> DataFrame:
    return fires.agg(F.count(F.lit(1)).alias("fire_count"),
                     F.min("acq_date").alias("first_date"),
                     F.max("acq_date").alias("last_date"))


def yearly_counts(fires: DataFrame) -> DataFrame:
    return fires.groupBy("year").agg(F.count(F.lit(1)).alias("fire_count"))


def monthly_share(fires: DataFrame) -> DataFrame:
    """Rows per month with years pooled and the rounded percent of all rows."""
    m = fires.groupBy("month").agg(F.count(F.lit(1)).alias("fire_count"))
    return m.withColumn("percentage",
                        round_half_even(percent("fire_count", _total_over_all("fire_count"))))


def monthly_profile(fires: DataFrame) -> DataFrame:
    """Per month: row count, rounded share and mean FRP of non-null values."""
    m = fires.groupBy("month").agg(F.count(F.lit(1)).alias("fire_count"),
                                   F.avg("frp").alias("mean_frp"))
    return m.select("month", "fire_count",
                    round_half_even(percent("fire_count", _total_over_all("fire_count")))
                    .alias("percentage"), "mean_frp")


def dekad_counts(fires: DataFrame) -> DataFrame:
    """Rows per (month, dekad), sorted by month, then count descending."""
    return (fires.groupBy("month", "ten_day").agg(F.count(F.lit(1)).alias("fire_count"))
            .orderBy("month", F.desc("fire_count"), "ten_day"))


def dekad_summary(dekads: DataFrame) -> DataFrame:
    return dekads.agg(F.count(F.lit(1)).alias("n_groups"), F.max("fire_count").alias("max_count"))


def yearly_frp_stats(fires: DataFrame) -> DataFrame:
    """Mean, sample deviation, min, max and exact median of FRP per year."""
    return exact_summary(fires, ["year"], "frp", [0.5], ["frp_median"]).select(
        "year", "frp_mean", "frp_std", "frp_min", "frp_max", "frp_median")


def monthly_mean_frp(fires: DataFrame) -> DataFrame:
    return fires.groupBy("month").agg(F.avg("frp").alias("mean_frp"))


def spring_autumn_summary(fires: DataFrame) -> DataFrame:
    """Spring and autumn counts and mean FRP, and their joint share.

    The joint share adds the monthly percentages after each was rounded to
    two places, then rounds the sum.
    """
    m = fires.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("s"),
                                   F.count("frp").alias("c"))
    m = m.withColumn("pct", round_half_even(percent("n", _total_over_all("n"))))
    spring = F.col("month").isin(list(SPRING_MONTHS))
    autumn = F.col("month").isin(list(AUTUMN_MONTHS))
    both = F.col("month").isin(list(PEAK_SEASON_MONTHS))
    return m.agg(
        F.coalesce(F.sum(F.when(spring, F.col("n"))), F.lit(0)).cast("long").alias("spring_count"),
        F.coalesce(F.sum(F.when(autumn, F.col("n"))), F.lit(0)).cast("long").alias("autumn_count"),
        F.try_divide(F.sum(F.when(spring, F.col("s"))), F.sum(F.when(spring, F.col("c"))))
        .alias("spring_mean_frp"),
        F.try_divide(F.sum(F.when(autumn, F.col("s"))), F.sum(F.when(autumn, F.col("c"))))
        .alias("autumn_mean_frp"),
        round_half_even(F.coalesce(F.sum(F.when(both, F.col("pct"))), F.lit(0.0)))
        .alias("joint_percentage"))


def extreme_years(fires: DataFrame) -> DataFrame:
    """Busiest and quietest year; the earliest year wins a tie."""
    y = yearly_counts(fires)
    busiest = F.min(F.struct((-F.col("fire_count")).alias("k"), F.col("year").alias("y")))
    quietest = F.min(F.struct(F.col("fire_count").alias("k"), F.col("year").alias("y")))
    r = y.agg(busiest.alias("hi"), quietest.alias("lo"))
    return r.select(F.col("hi.y").alias("max_year"), (-F.col("hi.k")).cast("long").alias("max_count"),
                    F.col("lo.y").alias("min_year"), F.col("lo.k").cast("long").alias("min_count"))


def frp_overview(fires: DataFrame) -> DataFrame:
    """Overall mean, maximum and exact median of non-null FRP."""
    m = fires.agg(F.avg("frp").alias("frp_mean"), F.max("frp").alias("frp_max"))
    med = exact_quantiles(fires, [], "frp", [0.5], ["frp_median"])
    return with_one_row(m, med).select("frp_mean", "frp_max", "frp_median")


def top_months(fires: DataFrame, k: int = 3) -> DataFrame:
    share = monthly_share(fires)
    return top_k(share, k, [F.desc("fire_count"), F.asc("month")]).select(
        "rank", "month", "fire_count", "percentage")


def top_dekads(fires: DataFrame, k: int = 5) -> DataFrame:
    d = fires.groupBy("month", "ten_day").agg(F.count(F.lit(1)).alias("fire_count"))
    return top_k(d, k, [F.desc("fire_count"), F.asc("month"), F.asc("ten_day")]).select(
        "rank", "month", "ten_day", "fire_count")


def month_year_matrix(fires: DataFrame, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Counts with months as rows and one ``yYYYY`` column per year.

    Empty cells stay NULL.  The year list is given, so the pivot needs no
    extra pass to discover its columns.
    """
    years = list(years)
    p = (fires.where(F.col("year").isin(years))
         .groupBy("month").pivot("year", years).agg(F.count(F.lit(1))))
    return p.select("month", *[F.col(str(y)).cast("long").alias(f"y{y}") for y in years])


def weekly_fire_stats(fires: DataFrame) -> DataFrame:
    """Count and mean FRP per ISO year and ISO week."""
    return (fires.select(iso_year("acq_date").alias("iso_year"),
                         iso_week("acq_date").alias("iso_week"), "frp")
            .groupBy("iso_year", "iso_week")
            .agg(F.count(F.lit(1)).alias("fire_count"), F.avg("frp").alias("mean_frp")))


def dekad_fire_stats(fires: DataFrame) -> DataFrame:
    return fires.groupBy("year", "month", "ten_day").agg(
        F.count(F.lit(1)).alias("fire_count"), F.avg("frp").alias("mean_frp"))


def top_weeks_per_year(weekly: DataFrame, k: int = 3) -> DataFrame:
    """Each ISO year's ``k`` busiest weeks; the earlier week wins a tie."""
    w = Window.partitionBy("iso_year").orderBy(F.desc("fire_count"), F.asc("iso_week"))
    return (weekly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("iso_year", "rank", "iso_week", "fire_count"))


def anomalous_weeks(weekly: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Weeks whose count exceeds the year's mean plus ``sigmas`` sample deviations."""
    y = Window.partitionBy("iso_year")
    t = weekly.withColumn("threshold", F.avg("fire_count").over(y)
                          + F.lit(float(sigmas)) * F.stddev_samp("fire_count").over(y))
    return (t.where(F.col("threshold").isNotNull() & (F.col("fire_count") > F.col("threshold")))
            .select("iso_year", "iso_week", "fire_count", "threshold"))


def seasonal_curve(weekly: DataFrame) -> DataFrame:
    """Zero-filled weekly counts for every ISO year beside the all-year week mean.

    The week spine (years x 52 or 53 weeks) is generated from the year range
    of the data, so it grows with years, not with fires.
    """
    span = weekly.agg(F.min("iso_year").alias("lo"), F.max("iso_year").alias("hi"))
    years = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("iso_year"))
    spine = years.select("iso_year", F.explode(
        F.sequence(F.lit(1), weeks_in_iso_year("iso_year"))).alias("iso_week"))
    filled = spine.join(weekly.select("iso_year", "iso_week", "fire_count"),
                        ["iso_year", "iso_week"], "left") \
        .withColumn("fire_count", F.coalesce("fire_count", F.lit(0)).cast("long"))
    return filled.withColumn("week_mean", F.avg("fire_count").over(Window.partitionBy("iso_week")))


def hotspot_grid(fires: DataFrame, cell: float = 0.25) -> DataFrame:
    """Fires per grid cell divided by the number of distinct years in the data."""
    keyed = fires.select(F.floor(F.col("lon") / cell).cast("int").alias("cell_x"),
                         F.floor(F.col("lat") / cell).cast("int").alias("cell_y"), "year")
    per_year = keyed.groupBy("cell_x", "cell_y", "year").agg(F.count(F.lit(1)).alias("n"))
    n_years = per_year.agg(F.countDistinct("year").alias("n_years"))
    cells = per_year.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("fire_count"))
    return with_one_row(cells, n_years).withColumn(
        "mean_annual", F.try_divide(F.col("fire_count").cast("double"), F.col("n_years")))


def monthly_source_comparison(fires: DataFrame, reports: DataFrame) -> DataFrame:
    """Fire and report counts per (year, month), zero where a source is silent.

    Each source is aggregated before the join, so the join sees one row per
    month on each side.
    """
    f = fires.groupBy(F.year("acq_date").alias("year"), F.month("acq_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("modis_count"))
    s = reports.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("straw_count"))
    j = f.join(s, ["year", "month"], "full")
    return j.select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("modis_count", F.lit(0)).alias("modis_count"),
                    F.coalesce("straw_count", F.lit(0)).alias("straw_count")) \
        .withColumn("total_events", F.col("modis_count") + F.col("straw_count"))


def comparison_slice(comparison: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` months of the comparison in time order, with a label."""
    first = top_k(comparison, n, [F.asc("year"), F.asc("month")], "seq")
    label = year_month_label(F.make_date("year", "month", F.lit(1)))
    return first.select("seq", "year", "month", label.alias("label"),
                        "modis_count", "straw_count", "total_events")


def day_night_split(fires: DataFrame) -> DataFrame:
    """Per (year, month): day and night detections, their mean FRP, night share.

    Needs ``is_night``.  Night detections point at fires that keep burning
    after the daytime overpass.
    """
    night, day = F.col("is_night"), ~F.col("is_night")
    g = fires.groupBy("year", "month").agg(
        F.count_if(day).alias("day_count"), F.count_if(night).alias("night_count"),
        F.avg(F.when(day, F.col("frp"))).alias("day_mean_frp"),
        F.avg(F.when(night, F.col("frp"))).alias("night_mean_frp"))
    return g.select("year", "month", "day_count", "night_count", "day_mean_frp",
                    "night_mean_frp",
                    percent("night_count", F.col("day_count") + F.col("night_count"))
                    .alias("night_share_pct"))


def burn_persistence(fires: DataFrame, cell: float = 0.25) -> DataFrame:
    """Per grid cell: years with fires and the longest run of consecutive years.

    Cells that burn year after year mark habitual burning rather than one-off
    fires.  Rows are first reduced to one per (cell, year), so a hot cell
    costs one row per year; the runs are numbered with a window per cell,
    which holds at most one row per year of data.
    """
    keyed = fires.select(F.floor(F.col("lon") / cell).cast("int").alias("cell_x"),
                         F.floor(F.col("lat") / cell).cast("int").alias("cell_y"), "year")
    per_year = keyed.groupBy("cell_x", "cell_y", "year").agg(F.count(F.lit(1)).alias("n"))
    in_cell = Window.partitionBy("cell_x", "cell_y").orderBy("year")
    # Consecutive years share year - row_number: one value per run.
    runs = per_year.withColumn("_run", F.col("year") - F.row_number().over(in_cell))
    run_len = runs.groupBy("cell_x", "cell_y", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.sum("n").alias("_n"),
        F.min("year").alias("_first"), F.max("year").alias("_last"))
    return run_len.groupBy("cell_x", "cell_y").agg(
        F.sum("_n").alias("fire_count"), F.sum("_len").alias("n_years"),
        F.min("_first").alias("first_year"), F.max("_last").alias("last_year"),
        F.max("_len").alias("longest_run"))


def satellite_agreement(fires: DataFrame, cell: float = 0.25) -> DataFrame:
    """Per day: detections by Terra and by Aqua, and grid cells seen by both.

    Needs ``acq_date``, ``lon``, ``lat``, ``is_terra`` and ``is_aqua``.  The
    two satellites pass over hours apart; a cell burning on both passes is a
    fire that lasted.  Rows are reduced to one per (day, cell) before the
    per-day totals, so a hot cell is one row.
    """
    keyed = fires.select("acq_date", "is_terra", "is_aqua",
                         F.floor(F.col("lon") / cell).cast("int").alias("cell_x"),
                         F.floor(F.col("lat") / cell).cast("int").alias("cell_y"))
    cells = keyed.groupBy("acq_date", "cell_x", "cell_y").agg(
        F.count_if("is_terra").alias("_t"), F.count_if("is_aqua").alias("_a"))
    day = cells.groupBy("acq_date").agg(
        F.sum("_t").alias("terra_count"), F.sum("_a").alias("aqua_count"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if((F.col("_t") > 0) & (F.col("_a") > 0)).alias("cells_both"))
    return day.select("acq_date", "terra_count", "aqua_count", "cells", "cells_both",
                      percent("cells_both", "cells").alias("both_share_pct"))
