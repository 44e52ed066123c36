"""The end-to-end report jobs.

Each report cleans its inputs once, writes that clean table, and computes
every result table from the written copy: the lineage is cut after the
expensive de-duplication shuffle, and every side table reads the same
snapshot.  Side tables are written as Parquet under the report's folder
(CSV with a header where spreadsheet users read them).  The function
returns the report's main table.

``clean_fires`` is the path of a clean fires table that the ingest job has
written; without it, a report cleans the raw fires itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.operators import crops as c
from emberlens.operators import distributions as d
from emberlens.operators import pollution as p
from emberlens.operators import regression as r
from emberlens.operators import seasons as s
from emberlens.operators import spatial as sp
from emberlens.operators import temporal as t
from emberlens.plans import inputs
from emberlens.plans.county_jobs import BURN_COLUMNS, DEFAULT_PROVINCE
from emberlens.session import new_run_dir
from emberlens.sources.fires import CLEAN_FIRE_COLUMNS, write_clean_fires
from emberlens.sources.io import write_table
from emberlens.sources.rasters import raster_catalog, raster_cells
from emberlens.sources.reports import clean_reports, located_reports
from emberlens.sources.tables import read_raw


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


def _clean_fires_snapshot(spark: SparkSession, data_dir: str, out: str, clean_fires: str | None) -> DataFrame:
    if clean_fires:
        return spark.read.parquet(clean_fires).select(*CLEAN_FIRE_COLUMNS)
    return write_clean_fires(read_raw(spark, data_dir, "fire_detections"), out, "fire_quarantine")


def _clean_reports_snapshot(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "straw_reports")
    return spark.read.parquet(write_table(clean_reports(raw), f"{out}/clean_reports"))


def fire_peak_period_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            clean_fires: str | None = None) -> DataFrame:
    """Yearly, monthly and dekad counts with FRP statistics; returns the monthly table."""
    out = _out(spark, out_dir, "fire_peak_period_report")
    fires = _clean_fires_snapshot(spark, data_dir, out, clean_fires)
    write_table(t.yearly_counts(fires), f"{out}/yearly_counts")
    write_table(t.dekad_counts(fires), f"{out}/dekad_counts")
    write_table(t.yearly_frp_stats(fires), f"{out}/yearly_frp_stats")
    write_table(t.month_year_matrix(fires), f"{out}/month_year_matrix")
    write_table(t.top_months(fires, 3), f"{out}/top_months")
    write_table(t.frp_overview(fires), f"{out}/frp_overview")
    monthly = write_table(t.monthly_profile(fires), f"{out}/monthly_share")
    return spark.read.parquet(monthly).select("month", "fire_count", "percentage", "mean_frp")


def pollution_peak_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          clean_fires: str | None = None) -> DataFrame:
    """Daily statistics, pollution index and peaks with their side tables."""
    out = _out(spark, out_dir, "pollution_peak_report")
    fires = _clean_fires_snapshot(spark, data_dir, out, clean_fires)
    reports = _clean_reports_snapshot(spark, data_dir, out)
    days = spark.read.parquet(write_table(p.pollution_days(fires), f"{out}/daily"))
    write_table(t.monthly_source_comparison(fires, reports), f"{out}/monthly_source_comparison")
    write_table(p.weekly_pollution_stats(days), f"{out}/weekly_pollution_stats")
    write_table(r.correlation_matrix(days), f"{out}/correlation_matrix")
    coefs = spark.read.parquet(write_table(r.fit_linear_model(days), f"{out}/model_coefficients"))
    write_table(r.regression_metrics(r.predict_linear(days, coefs)), f"{out}/model_metrics")
    write_table(p.top_pollution_days(days, 10), f"{out}/top_pollution_days")
    write_table(p.peak_day_contrast(days), f"{out}/peak_day_contrast")
    return days.select("acq_date", "fire_count", "total_frp", "avg_frp", "max_frp",
                       "pollution_index", "z", "is_peak")


def season_band_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       clean_fires: str | None = None) -> DataFrame:
    """Season statistics, band distributions and peak-season contrasts; returns seasons."""
    out = _out(spark, out_dir, "season_band_report")
    fires = _clean_fires_snapshot(spark, data_dir, out, clean_fires)
    write_table(s.season_stats(fires), f"{out}/season_stats")
    write_table(s.band_distribution(fires), f"{out}/band_distribution")
    write_table(s.month_band_crosstab(fires), f"{out}/month_band_crosstab")
    write_table(s.peak_season_contrast(fires), f"{out}/peak_season_contrast")
    write_table(s.peak_season_bands(fires), f"{out}/peak_season_bands")
    write_table(s.top_dekads_with_frp(fires, 10), f"{out}/top_dekads_with_frp")
    write_table(s.favorable_share(fires), f"{out}/favorable_share")
    summary = write_table(s.season_summary(fires, rounded=True), f"{out}/season_summary")
    return spark.read.parquet(summary).orderBy("season_order")


def crop_fire_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     clean_fires: str | None = None) -> DataFrame:
    """Maize-first crop classes, intense fires, class statistics and the U test."""
    out = _out(spark, out_dir, "crop_fire_report")
    fires = t.filter_years(_clean_fires_snapshot(spark, data_dir, out, clean_fires))
    rasters = inputs.rasters(spark, data_dir)
    write_table(raster_catalog(rasters), f"{out}/raster_catalog")
    cells = raster_cells(rasters, raster_catalog(rasters))
    write_table(cells, f"{out}/raster_cells", partition_by=["crop", "year"])
    classified = c.classify_maize_first(fires, c.RasterLookup.build(rasters))
    flagged = d.flag_intense(classified).withColumn("agri_class", c.agri_class("fire_type"))
    snap = spark.read.parquet(write_table(flagged, f"{out}/classified_fires"))
    write_table(c.fire_type_counts(snap), f"{out}/fire_type_counts")
    write_table(d.describe_by_class(snap), f"{out}/describe_by_class")
    write_table(d.energy_share(snap), f"{out}/energy_share")
    write_table(snap.select("threshold").limit(1), f"{out}/intense_threshold")
    write_table(d.intense_rate(snap), f"{out}/intense_rate")
    write_table(d.mann_whitney_agri(snap), f"{out}/mann_whitney")
    write_table(c.month_type_matrix(snap), f"{out}/month_type_matrix")
    write_table(c.month_agri_matrix(snap), f"{out}/month_agri_matrix")
    write_table(c.month_intense_matrix(snap), f"{out}/month_intense_matrix")
    return snap.select("fire_id", "fire_type", "agri_class", "intense")


def county_burn_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       province: str = DEFAULT_PROVINCE, clean_fires: str | None = None) -> DataFrame:
    """Wheat-first classes located in counties; counts per county name and class."""
    out = _out(spark, out_dir, "county_burn_report")
    fires = _clean_fires_snapshot(spark, data_dir, out, clean_fires)
    rasters = inputs.rasters(spark, data_dir)
    counties = inputs.counties(spark, data_dir)
    classified = c.classify_wheat_first(fires, c.RasterLookup.build(rasters)).select(
        "fire_id", "lon", "lat", F.regexp_replace("burn_type", "-", "_").alias("burn_type"))
    pairs = sp.fires_county_intersects(classified, sp.CountyIndex.build(counties))
    counts = sp.county_class_counts(pairs, "burn_type", BURN_COLUMNS)
    path = write_table(counts, f"{out}/county_burn_counts")
    write_table(spark.read.parquet(path), f"{out}/county_burn_counts_csv", fmt="csv")
    snap = spark.read.parquet(path)
    write_table(sp.province_county_stats(counties, snap, province, BURN_COLUMNS),
                f"{out}/province_county_stats")
    return snap.select("county", *BURN_COLUMNS)


def straw_province_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Reports strictly inside one province's counties: monthly and per-county counts."""
    out = _out(spark, out_dir, "straw_province_report")
    reports = located_reports(_clean_reports_snapshot(spark, data_dir, out))
    index = sp.CountyIndex.build(inputs.counties(spark, data_dir))
    matches = sp.reports_county_within(reports.select("report_id", "obs_date", "lon", "lat"), index) \
        .where(F.col("province") == province)
    snap = spark.read.parquet(write_table(matches, f"{out}/province_matches"))
    write_table(snap.groupBy("county").agg(F.count(F.lit(1)).alias("report_count")),
                f"{out}/county_counts")
    monthly = snap.groupBy(F.date_format("obs_date", "yyyy-MM").alias("year_month")) \
        .agg(F.count(F.lit(1)).alias("report_count"))
    return spark.read.parquet(write_table(monthly, f"{out}/monthly_trend"))


def province_temporal_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             province: str = DEFAULT_PROVINCE, years: tuple[int, int] = (2010, 2019),
                             clean_fires: str | None = None) -> DataFrame:
    """Weekly and dekad fire counts of one province; returns the weeks with their rank and peak flags."""
    out = _out(spark, out_dir, "province_temporal_report")
    fires = t.filter_years(_clean_fires_snapshot(spark, data_dir, out, clean_fires), *years)
    own = inputs.counties(spark, data_dir).where(F.col("province") == province)
    # One province's boundaries fit every task, so the fires stay where they are; one on a border still counts once.
    index = sp.CountyIndex.build(own)
    inside = sp.CountyIndex(F.broadcast(index.index), index.cell).join(fires, how="left_semi")
    snap = spark.read.parquet(write_table(inside, f"{out}/province_fires"))
    weekly = spark.read.parquet(write_table(t.weekly_fire_stats(snap), f"{out}/weekly_fire_stats"))
    write_table(t.dekad_fire_stats(snap), f"{out}/dekad_fire_stats")
    write_table(t.top_weeks_per_year(weekly, 3), f"{out}/peak_weeks")
    unusual = spark.read.parquet(write_table(t.anomalous_weeks(weekly), f"{out}/anomalous_weeks"))
    week = ["iso_year", "iso_week"]
    by_count = Window.partitionBy("iso_year").orderBy(F.desc("fire_count"), "iso_week")
    ranked = weekly.withColumn("year_rank", F.row_number().over(by_count))
    flags = unusual.select(*week, F.lit(True).alias("is_anomalous"))
    return ranked.join(flags, week, "left").select(
        *week, "fire_count", "mean_frp", "year_rank", (F.col("year_rank") <= 3).alias("is_peak"),
        F.coalesce("is_anomalous", F.lit(False)).alias("is_anomalous"))
