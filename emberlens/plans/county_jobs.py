"""Jobs that place fires and reports in counties and summarise by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import spatial as sp
from emberlens.plans import inputs
from emberlens.plans.crop_jobs import wheat_first
from emberlens.sources.counties import counties_matching_province
from emberlens.sources.reports import located_reports

# Province of the county statistics and its name in the local script.
DEFAULT_PROVINCE = "Heilongjiang"
DEFAULT_PROVINCE_PATTERN = "黑龙江"
# Period covered by the straw-burning report feed.
REPORT_PERIOD = ("2016-08-01", "2017-10-31")
BURN_COLUMNS = ("maize_burning", "wheat_burning", "non_crop")


def index(spark: SparkSession, data_dir: str) -> sp.CountyIndex:
    return sp.CountyIndex.build(inputs.counties(spark, data_dir))


def fires_county_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fire with every county it touches; unmatched fires once."""
    f = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat"])
    return sp.fires_county_intersects(f, index(spark, data_dir)).select(
        "fire_id", "county_id", "county", "province")


def straw_county_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located report with the county strictly containing it."""
    r = located_reports(inputs.reports(spark, data_dir)).select("report_id", "obs_date", "lon", "lat")
    return sp.reports_county_within(r, index(spark, data_dir)).select(
        "report_id", "obs_date", "county_id", "county", "province")


def county_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's busiest ISO week per ISO year, with its share of the year's fires."""
    f = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    return sp.county_peak_week(sp.fires_county_intersects(f, index(spark, data_dir)))


def report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report inside a county, days to the nearest satellite fire in that county.

    A check of the second feed against the first: reports far from any
    detection in their county are worth a look.
    """
    reports = straw_county_within(spark, data_dir)
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    fire_pairs = sp.fires_county_intersects(fires, index(spark, data_dir))
    return sp.nearest_fire_days(reports, fire_pairs).select(
        "report_id", "obs_date", "county_id", "county", "prev_fire_date", "next_fire_date",
        "days_since_fire", "days_to_fire", "lag_days")


def county_trend(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Per county, the trend of its annual fire counts (fires per year per year).

    ``years`` are the first and last year to use, by default those that the
    data cover whole: a few days of a year would bend every slope.
    """
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "year"])
    pairs = sp.fires_county_intersects(fires, index(spark, data_dir))
    return sp.county_trend(pairs, inputs.counties(spark, data_dir), sp.year_range(fires, years))


def province_season_shift(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Per province and year, the day of year by which half of the fires burned.

    ``years`` are the first and last year to report, by default those that the data cover whole.
    """
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "year", "doy"])
    pairs = sp.fires_county_intersects(fires, index(spark, data_dir))
    return sp.province_season_shift(pairs, sp.year_range(fires, years))


def county_burn_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, year and crop: days between maturity and the crop fires."""
    classified = wheat_first(spark, data_dir).select(
        "fire_id", "year", "doy", "lon", "lat", "maize_doy", "wheat_doy", "burn_type")
    return sp.county_burn_lag(sp.fires_county_intersects(classified, index(spark, data_dir)))


def _burn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = wheat_first(spark, data_dir).select("fire_id", "year", "lon", "lat", "burn_type")
    return sp.fires_county_intersects(classified, index(spark, data_dir)) \
        .withColumn("burn_type", F.regexp_replace("burn_type", "-", "_"))


def county_burn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheat-first class counts per county name over matched fire-county pairs."""
    return sp.county_class_counts(_burn_pairs(spark, data_dir), "burn_type", BURN_COLUMNS)


def province_county_stats(spark: SparkSession, data_dir: str,
                          province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Crop-fire counts for every county of one province, zeros included."""
    return sp.province_county_stats(inputs.counties(spark, data_dir),
                                    county_burn_counts(spark, data_dir), province, BURN_COLUMNS)


def crop_fire_county_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheat-first class counts per county and year."""
    m = _burn_pairs(spark, data_dir).where(F.col("county_id").isNotNull())
    return m.groupBy("county_id", "year").agg(
        *[F.count_if(F.col("burn_type") == k).alias(k) for k in BURN_COLUMNS])


def _province_matches(spark: SparkSession, data_dir: str, province: str) -> DataFrame:
    w = straw_county_within(spark, data_dir)
    return w.where(F.col("province") == province)


def straw_county_counts(spark: SparkSession, data_dir: str,
                        province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Reports per county name inside one province."""
    return _province_matches(spark, data_dir, province).groupBy("county") \
        .agg(F.count(F.lit(1)).alias("report_count"))


def straw_monthly_trend(spark: SparkSession, data_dir: str,
                        province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Reports strictly inside the province's counties per month."""
    return _province_matches(spark, data_dir, province).groupBy(
        F.date_format("obs_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("report_count"))


def province_counties(spark: SparkSession, data_dir: str,
                      pattern: str = DEFAULT_PROVINCE_PATTERN) -> DataFrame:
    """Counties whose local province name contains ``pattern``."""
    return counties_matching_province(inputs.counties(spark, data_dir), pattern).select(
        "county_id", "province", "county")


def county_fire_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per year per 1,000 km² for every county."""
    f = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year"])
    pairs = sp.fires_county_intersects(f, index(spark, data_dir))
    return sp.county_fire_density(pairs, inputs.counties(spark, data_dir), f)


def county_monthly_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-county pairs per county, year and month."""
    f = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year", "month"])
    pairs = sp.fires_county_intersects(f, index(spark, data_dir))
    return pairs.where(F.col("county_id").isNotNull()).groupBy("county_id", "year", "month") \
        .agg(F.count(F.lit(1)).alias("fire_count"))


def county_source_comparison(spark: SparkSession, data_dir: str,
                             period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    """Per county, fire pairs against report matches over the report period."""
    lo, hi = (F.lit(p).cast("date") for p in period)
    idx = index(spark, data_dir)
    f = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"]) \
        .where(F.col("acq_date").between(lo, hi))
    fires = sp.fires_county_intersects(f, idx).where(F.col("county_id").isNotNull()) \
        .groupBy("county_id").agg(F.count(F.lit(1)).alias("modis_count"))
    r = located_reports(inputs.reports(spark, data_dir)).where(F.col("obs_date").between(lo, hi))
    reports = sp.reports_county_within(r, idx).where(F.col("county_id").isNotNull()) \
        .groupBy("county_id").agg(F.count(F.lit(1)).alias("straw_count"))
    j = fires.join(reports, "county_id", "full")
    names = inputs.counties(spark, data_dir).select("county_id", "county")
    # Counties are one row each: the boundary table bounds this join.
    return j.join(names, "county_id", "left").select(
        "county_id", "county", F.coalesce("modis_count", F.lit(0)).alias("modis_count"),
        F.coalesce("straw_count", F.lit(0)).alias("straw_count"))



# Reference SQL (DuckDB) over the raw tables.
PROVINCE_COUNTIES_SQL = """
SELECT county_id, province, county FROM counties
WHERE coalesce(regexp_matches(province_local, '黑龙江'), false)"""
