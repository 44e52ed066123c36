"""Jobs on where fires burn: persistence, repeated burning, static heat sources, clusters and boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.geo import mercator_x, mercator_y
from emberlens.operators import cells, cropland, crops, temporal
from emberlens.operators.spatial import CountyIndex
from emberlens.plans import inputs
from emberlens.session import new_run_dir
from emberlens.sources.counties import county_boundaries
from emberlens.sources.fires import CLEAN_FIRES_SQL
from emberlens.sources.io import write_table
from emberlens.sources.rasters import raster_catalog, raster_cells
from emberlens.sources.reports import CLEAN_REPORTS_SQL


def night_fire_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and season, the share of fire days seen on the day and the night pass."""
    return cells.night_fire_persistence(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "month", "daynight"]))


def reburn_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells that burn again within a season after at least a week."""
    return cells.reburn_cells(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "month"]))


def screen_static_heat_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the places that burn all year round and the fires elsewhere; return every fire's flag."""
    out = (out_dir or new_run_dir(spark, "screen_static_heat_sources")).rstrip("/")
    flagged = spark.read.parquet(write_table(cells.with_static_flag(inputs.fires(spark, data_dir)), f"{out}/flagged_fires"))
    places = flagged.where("is_static").groupBy("loc_x", "loc_y", "active_months").agg(F.count("*").alias("fire_count"))
    write_table(places, f"{out}/static_locations")
    write_table(flagged.where("not is_static").drop("loc_x", "loc_y", "active_months", "is_static"), f"{out}/vegetation_fires")
    return flagged.select("fire_id", "loc_x", "loc_y", "active_months", "is_static")


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells where vegetation fires cluster more than chance explains."""
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    return cells.hotspot_significance(cells.with_static_flag(fires).where("not is_static"))


def source_comparison_years(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2016, 2017)) -> DataFrame:
    """Monthly fires and straw reports side by side for chosen years, in time order."""
    months = temporal.monthly_source_comparison(inputs.fires(spark, data_dir, ["fire_id", "acq_date"]), inputs.reports(spark, data_dir))
    label = F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM").alias("label")
    return temporal.filter_members(months, "year", sorted(set(years))).select(
        "year", "month", label, "modis_count", "straw_count", "total_events").orderBy("year", "month")


def _both_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires of the study decade with the labels of both classifiers."""
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "year", "doy", "lon", "lat"]).where("year between 2010 and 2019")
    return crops.classify_both(fires, crops.RasterLookup.build(inputs.rasters(spark, data_dir)))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study year, how the maize-first and the wheat-first classifier label the same fires."""
    counts = _both_labels(spark, data_dir).groupBy("year", "fire_type", "burn_type").agg(F.count("*").alias("fire_count"))
    totals = counts.groupBy("year").agg(F.sum("fire_count").alias("total"))
    pairs = (("maize_burn", "maize_burning"), ("wheat_burn", "wheat_burning"), ("other", "non-crop"))
    agree = F.concat_ws("/", "fire_type", "burn_type").isin(*["/".join(p) for p in pairs])
    return counts.join(totals, "year").select("year", "fire_type", "burn_type", "fire_count", agree.alias("agree"),
                                              (F.col("fire_count") / F.col("total") * 100).alias("year_percent"))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both crop-fire classifiers against the crops that field records show to be mature nearby."""
    return cropland.classifier_accuracy(_both_labels(spark, data_dir), inputs.crop_records(spark, data_dir))


def county_crop_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's crop area and ripening day per year, and its crop fires against that area."""
    rasters, index = inputs.rasters(spark, data_dir), CountyIndex.build(inputs.counties(spark, data_dir))
    catalog = raster_catalog(rasters)
    fields = cropland.county_cropland(raster_cells(rasters, catalog), catalog, index)
    fires = crops.classify_wheat_first(inputs.fires(spark, data_dir, ["fire_id", "year", "doy", "lon", "lat"]),
                                       crops.RasterLookup.build(rasters))
    crop = F.when(F.col("burn_type") == "maize_burning", "maize").when(F.col("burn_type") == "wheat_burning", "wheat")
    return cropland.with_crop_fires(fields, fires.select("year", "lon", "lat", crop.alias("crop")), index).select(
        "county_id", "crop", "year", "crop_cells", "crop_km2", "median_doy", "crop_fires", "fire_density")


def reproject_county_boundaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the county boundaries in Web Mercator metres and return them."""
    out = (out_dir or new_run_dir(spark, "reproject_county_boundaries")).rstrip("/")
    degrees = county_boundaries(inputs.counties(spark, data_dir))
    metres = F.transform("geometry", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.array(mercator_x(v[0]), mercator_y(v[1])))))
    moved = degrees.select("county_id", "province", "county", metres.alias("geometry"))
    vertices = F.flatten(F.flatten("geometry"))
    xs, ys = F.transform(vertices, lambda v: v[0]), F.transform(vertices, lambda v: v[1])
    bounds = [F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"), F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")]
    return spark.read.parquet(write_table(moved.select("*", *bounds), f"{out}/boundaries"))


# --- reference SQL (DuckDB) over the raw tables ---------------------------

_F = "WITH " + CLEAN_FIRES_SQL
_CELL = "CAST(floor(lon / 0.25) AS INTEGER) AS cell_x, CAST(floor(lat / 0.25) AS INTEGER) AS cell_y"
_SEASON = """CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
    WHEN month IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season"""
_STATIC = """,
placed AS (SELECT *, CAST(floor(lon * 64) AS INTEGER) AS loc_x, CAST(floor(lat * 64) AS INTEGER) AS loc_y FROM clean_fires),
span AS (SELECT date_diff('month', min(acq_date), max(acq_date)) + 1 AS months FROM clean_fires),
flagged AS (SELECT *, count(DISTINCT year * 12 + month) OVER place AS active_months,
    2 * count(DISTINCT year * 12 + month) OVER place >= (SELECT months FROM span)
    AND 3 * count(*) FILTER (month NOT IN (3, 4, 5, 9, 10, 11)) OVER place >= count(*) OVER place AS is_static
    FROM placed WINDOW place AS (PARTITION BY loc_x, loc_y))"""

NIGHT_FIRE_PERSISTENCE_SQL = _F + f""",
days AS (SELECT {_CELL}, {_SEASON}, acq_date, bool_or(daynight = 'D') AND bool_or(daynight = 'N') AS both_passes
    FROM clean_fires GROUP BY ALL)
SELECT cell_x, cell_y, season, count(*) AS fire_days, count(*) FILTER (both_passes) AS both_pass_days,
    count(*) FILTER (both_passes) / count(*) AS night_share FROM days GROUP BY ALL"""

REBURN_CELLS_SQL = _F + f""",
days AS (SELECT DISTINCT {_CELL}, CAST(year + (month = 12)::INTEGER AS INTEGER) AS season_year, {_SEASON}, acq_date FROM clean_fires),
gaps AS (SELECT *, CAST(acq_date - lag(acq_date) OVER (PARTITION BY cell_x, cell_y, season_year, season ORDER BY acq_date)
    AS INTEGER) AS gap FROM days)
SELECT cell_x, cell_y, season_year, season, count(*) AS fire_days, count(*) FILTER (gap >= 7) AS reburns, max(gap) AS longest_gap
FROM gaps GROUP BY ALL HAVING count(*) FILTER (gap >= 7) > 0"""

SCREEN_STATIC_HEAT_SOURCES_SQL = _F + _STATIC + """
SELECT fire_id, loc_x, loc_y, active_months, is_static FROM flagged"""

HOTSPOT_SIGNIFICANCE_SQL = _F + _STATIC + f""",
grid AS (SELECT {_CELL}, count(*) AS fire_count FROM flagged WHERE NOT is_static GROUP BY ALL),
whole AS (SELECT count(*) AS n, avg(fire_count) AS m, stddev_pop(fire_count) AS s FROM grid),
near AS (SELECT a.cell_x, a.cell_y, a.fire_count, count(*) AS w, sum(b.fire_count) AS t FROM grid a JOIN grid b
    ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL),
scored AS (SELECT *, CASE WHEN n > 1 AND s > 0 AND n > w
    THEN (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z FROM near, whole)
SELECT cell_x, cell_y, fire_count, z, coalesce(z > 1.96, false) AS is_hotspot FROM scored"""

SOURCE_COMPARISON_YEARS_SQL = _F + ",\n" + CLEAN_REPORTS_SQL + """,
f AS (SELECT year(acq_date) AS year, month(acq_date) AS month, count(*) AS n FROM clean_fires GROUP BY ALL),
s AS (SELECT year(obs_date) AS year, month(obs_date) AS month, count(*) AS n FROM clean_reports GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, strftime(make_date(year, month, 1), '%Y-%m') AS label,
    coalesce(f.n, 0) AS modis_count, coalesce(s.n, 0) AS straw_count, coalesce(f.n, 0) + coalesce(s.n, 0) AS total_events
FROM f FULL JOIN s USING (year, month) WHERE year IN (2016, 2017)"""
