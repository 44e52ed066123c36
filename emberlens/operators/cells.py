"""Fires by place: burning through the night, burning again, static heat sources and clusters.

Rows are reduced to one per place and date, or per place, before anything
else, so a place with very many detections costs no more than its dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.calendar import season
from emberlens.operators.one_row import with_one_row

PEAK_MONTHS = (3, 4, 5, 9, 10, 11)


def grid_cell(cell: float = 0.25) -> list[Column]:
    return [F.floor(F.col("lon") / cell).cast("int").alias("cell_x"), F.floor(F.col("lat") / cell).cast("int").alias("cell_y")]


def night_fire_persistence(fires: DataFrame) -> DataFrame:
    """Per grid cell and season: fire days, and those with a day and a night detection."""
    passes = fires.select(*grid_cell(), season("month").alias("season"), "acq_date", "daynight")
    days = passes.groupBy("cell_x", "cell_y", "season", "acq_date").agg(
        F.coalesce(F.bool_or(F.col("daynight") == "D") & F.bool_or(F.col("daynight") == "N"), F.lit(False)).alias("both"))
    counts = days.groupBy("cell_x", "cell_y", "season").agg(
        F.count("*").alias("fire_days"), F.count_if("both").alias("both_pass_days"))
    return counts.withColumn("night_share", F.col("both_pass_days") / F.col("fire_days"))


def reburn_cells(fires: DataFrame, gap_days: int = 7) -> DataFrame:
    """Grid cells with a fire date at least ``gap_days`` after the one before it in the same season.

    December belongs to the next year's winter.
    """
    year = F.year("acq_date") + F.when(F.month("acq_date") == 12, 1).otherwise(0)
    keys = ["cell_x", "cell_y", "season_year", "season"]
    days = fires.select(*grid_cell(), year.cast("int").alias("season_year"), season("month").alias("season"), "acq_date").distinct()
    before = F.lag("acq_date").over(Window.partitionBy(*keys).orderBy("acq_date"))
    gaps = days.withColumn("gap", F.date_diff("acq_date", before))
    return gaps.groupBy(*keys).agg(F.count("*").alias("fire_days"), F.count_if(F.col("gap") >= gap_days).alias("reburns"),
                                   F.max("gap").alias("longest_gap")).where("reburns > 0")


def with_location(fires: DataFrame, per_degree: int = 64) -> DataFrame:
    """``fires`` with the numbers of their location, about one satellite pixel."""
    return fires.withColumn("loc_x", F.floor(F.col("lon") * per_degree).cast("int")).withColumn(
        "loc_y", F.floor(F.col("lat") * per_degree).cast("int"))


def static_locations(fires: DataFrame) -> DataFrame:
    """Each location of ``fires`` with its fires, active months and whether it burns all year.

    A static location has fires in at least half of all months from the first
    fire to the last, and a third of its fires or more outside the peak season.
    """
    month = F.year("acq_date") * 12 + F.month("acq_date")
    months = fires.groupBy("loc_x", "loc_y", month.alias("month")).agg(F.count("*").alias("n"))
    off_peak = F.when(~((F.col("month") - 1) % 12 + 1).isin(*PEAK_MONTHS), F.col("n")).otherwise(0)
    places = months.groupBy("loc_x", "loc_y").agg(F.count("*").alias("active_months"), F.sum("n").alias("fire_count"),
                                                  F.sum(off_peak).alias("off_peak"))
    span = months.agg((F.max("month") - F.min("month") + 1).alias("span"))
    static = (2 * F.col("active_months") >= F.col("span")) & (3 * F.col("off_peak") >= F.col("fire_count"))
    return with_one_row(places, span).select("loc_x", "loc_y", "active_months", "fire_count", static.alias("is_static"))


def with_static_flag(fires: DataFrame, per_degree: int = 64) -> DataFrame:
    """``fires`` with their location, its active months and whether it is static."""
    placed = with_location(fires, per_degree)
    return placed.join(static_locations(placed).drop("fire_count"), ["loc_x", "loc_y"])


def hotspot_significance(fires: DataFrame, least_z: float = 1.96) -> DataFrame:
    """The local Getis-Ord statistic of each grid cell with fires, over its 3 by 3 block of such cells."""
    cells = fires.groupBy(*grid_cell()).agg(F.count("*").alias("fire_count"))
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    shares = (cells.withColumn("dx", F.explode(step)).withColumn("dy", F.explode(step))
              .groupBy((F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"))
              .agg(F.count("*").alias("w"), F.sum("fire_count").alias("t")))
    whole = cells.agg(F.count("*").alias("n"), F.avg("fire_count").alias("m"), F.stddev_pop("fire_count").alias("s"))
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    spread = F.col("s") * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    z = F.try_divide(F.col("t") - F.col("m") * w, spread)
    return with_one_row(cells.join(shares, ["cell_x", "cell_y"]), whole).select(
        "cell_x", "cell_y", "fire_count", z.alias("z"), F.coalesce(z > least_z, F.lit(False)).alias("is_hotspot"))
