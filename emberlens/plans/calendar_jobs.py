"""Jobs over the calendar: overview, years, months, dekads, weeks, grid cells.

Each job takes a Spark session and the folder holding the raw tables and
returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.geo import mercator_x, mercator_y
from emberlens.operators import temporal as t
from emberlens.plans import inputs
from emberlens.sources.fires import CLEAN_FIRES_SQL
from emberlens.sources.reports import CLEAN_REPORTS_SQL


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of the clean fires."""
    return t.dataset_overview(inputs.fires(spark, data_dir, ["fire_id", "acq_date"]))


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire detections per calendar year."""
    return t.yearly_counts(inputs.fires(spark, data_dir, ["fire_id", "year"]))


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per month, years pooled, with each month's rounded percent."""
    return t.monthly_share(inputs.fires(spark, data_dir, ["fire_id", "month"]))


def dekad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per month and dekad, by month then count descending."""
    return t.dekad_counts(inputs.fires(spark, data_dir, ["fire_id", "month", "ten_day"]))


def dekad_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of month-dekad groups and the largest group."""
    f = inputs.fires(spark, data_dir, ["fire_id", "month", "ten_day"])
    return t.dekad_summary(t.dekad_counts(f))


def yearly_frp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """FRP mean, sample deviation, min, max and exact median per year."""
    return t.yearly_frp_stats(inputs.fires(spark, data_dir, ["fire_id", "year", "frp"]))


def monthly_mean_frp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean FRP per month, years pooled."""
    return t.monthly_mean_frp(inputs.fires(spark, data_dir, ["fire_id", "month", "frp"]))


def spring_autumn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spring and autumn counts and mean FRP with their joint rounded share."""
    return t.spring_autumn_summary(inputs.fires(spark, data_dir, ["fire_id", "month", "frp"]))


def extreme_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest year."""
    return t.extreme_years(inputs.fires(spark, data_dir, ["fire_id", "year"]))


def frp_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean, maximum and exact median FRP."""
    return t.frp_overview(inputs.fires(spark, data_dir, ["fire_id", "frp"]))


def top_months(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest months with their share."""
    return t.top_months(inputs.fires(spark, data_dir, ["fire_id", "month"]), k)


def top_dekads(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest month-dekads."""
    return t.top_dekads(inputs.fires(spark, data_dir, ["fire_id", "month", "ten_day"]), k)


def month_year_matrix(spark: SparkSession, data_dir: str, years=t.STUDY_YEARS) -> DataFrame:
    """Counts with months as rows and study years as columns."""
    return t.month_year_matrix(inputs.fires(spark, data_dir, ["fire_id", "year", "month"]), years)


def weekly_fire_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean FRP per ISO week."""
    return t.weekly_fire_stats(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"]))


def dekad_fire_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean FRP per year, month and dekad."""
    return t.dekad_fire_stats(
        inputs.fires(spark, data_dir, ["fire_id", "year", "month", "ten_day", "frp"]))


def top_weeks_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each ISO year's k busiest weeks."""
    w = t.weekly_fire_stats(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"]))
    return t.top_weeks_per_year(w, k)


def anomalous_weeks(spark: SparkSession, data_dir: str, sigmas: float = 2.0) -> DataFrame:
    """Weeks busier than the year's mean plus two sample deviations."""
    w = t.weekly_fire_stats(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"]))
    return t.anomalous_weeks(w, sigmas)


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled weekly counts per ISO year beside the all-year week mean."""
    w = t.weekly_fire_stats(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"]))
    return t.seasonal_curve(w)


def hotspot_grid(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Detections per grid cell per year of data."""
    return t.hotspot_grid(inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year"]), cell)


def day_night_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and night detections per year and month, with mean FRP and night share."""
    return t.day_night_split(inputs.fires(spark, data_dir, ["fire_id", "year", "month", "frp",
                                                            "is_night"]))


def burn_persistence(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Per grid cell: years with fires and the longest run of consecutive burning years."""
    return t.burn_persistence(inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year"]),
                              cell)


def satellite_agreement(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Per day: Terra and Aqua detections and the share of grid cells seen by both."""
    return t.satellite_agreement(inputs.fires(
        spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "is_terra", "is_aqua"]), cell)


def monthly_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fire and report counts side by side."""
    return t.monthly_source_comparison(inputs.fires(spark, data_dir, ["fire_id", "acq_date"]),
                                       inputs.reports(spark, data_dir))


def comparison_slice(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The first n months of the source comparison."""
    return t.comparison_slice(monthly_source_comparison(spark, data_dir), n)


def fires_in_study_years(spark: SparkSession, data_dir: str, lo: int = 2010,
                         hi: int = 2019) -> DataFrame:
    """Clean fires whose year lies in [lo, hi]."""
    cols = ["fire_id", "acq_date", "lon", "lat", "frp", "year", "month", "doy"]
    return t.filter_years(inputs.fires(spark, data_dir, cols), lo, hi)


def reproject_fire_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fire points in Web Mercator metres (EPSG:3857)."""
    f = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat"])
    return f.select("fire_id", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))



# Reference SQL (DuckDB) over the raw tables, one statement per job above.
_F = "WITH " + CLEAN_FIRES_SQL + "\n"
_FR = "WITH " + CLEAN_FIRES_SQL + ",\n" + CLEAN_REPORTS_SQL + "\n"
_SHARE = "round_even(CAST({n} AS DOUBLE) / {total} * 100 * 100, 0) / 100"

DATASET_OVERVIEW_SQL = _F + """
SELECT count(*) AS fire_count, min(acq_date) AS first_date, max(acq_date) AS last_date
FROM clean_fires"""

YEARLY_COUNTS_SQL = _F + "SELECT year, count(*) AS fire_count FROM clean_fires GROUP BY year"

MONTHLY_SHARE_SQL = _F + f"""
SELECT month, count(*) AS fire_count,
       {_SHARE.format(n='count(*)', total='sum(count(*)) OVER ()')} AS percentage
FROM clean_fires GROUP BY month"""

DEKAD_COUNTS_SQL = _F + """
SELECT month, ten_day, count(*) AS fire_count FROM clean_fires
GROUP BY month, ten_day ORDER BY month, fire_count DESC, ten_day"""

DEKAD_SUMMARY_SQL = _F + """
SELECT count(*) AS n_groups, max(n) AS max_count
FROM (SELECT count(*) AS n FROM clean_fires GROUP BY month, ten_day)"""

YEARLY_FRP_STATS_SQL = _F + """
SELECT year, avg(frp) AS frp_mean, stddev_samp(frp) AS frp_std, min(frp) AS frp_min,
       max(frp) AS frp_max, quantile_cont(frp, 0.5) AS frp_median
FROM clean_fires GROUP BY year"""

MONTHLY_MEAN_FRP_SQL = _F + "SELECT month, avg(frp) AS mean_frp FROM clean_fires GROUP BY month"

SPRING_AUTUMN_SUMMARY_SQL = _F + f""",
m AS (SELECT month, count(*) AS n, sum(frp) AS s, count(frp) AS c FROM clean_fires GROUP BY month),
p AS (SELECT *, {_SHARE.format(n='n', total='sum(n) OVER ()')} AS pct FROM m)
SELECT CAST(coalesce(sum(n) FILTER (WHERE month IN (3, 4, 5)), 0) AS BIGINT) AS spring_count,
       CAST(coalesce(sum(n) FILTER (WHERE month IN (9, 10, 11)), 0) AS BIGINT) AS autumn_count,
       sum(s) FILTER (WHERE month IN (3, 4, 5)) / sum(c) FILTER (WHERE month IN (3, 4, 5))
           AS spring_mean_frp,
       sum(s) FILTER (WHERE month IN (9, 10, 11)) / sum(c) FILTER (WHERE month IN (9, 10, 11))
           AS autumn_mean_frp,
       round_even(coalesce(sum(pct) FILTER (WHERE month IN (3, 4, 5, 9, 10, 11)), 0) * 100, 0)
           / 100 AS joint_percentage
FROM p"""

EXTREME_YEARS_SQL = _F + """,
y AS (SELECT year, count(*) AS n FROM clean_fires GROUP BY year)
SELECT (SELECT year FROM y ORDER BY n DESC, year LIMIT 1) AS max_year,
       (SELECT max(n) FROM y) AS max_count,
       (SELECT year FROM y ORDER BY n, year LIMIT 1) AS min_year,
       (SELECT min(n) FROM y) AS min_count"""

FRP_OVERVIEW_SQL = _F + """
SELECT avg(frp) AS frp_mean, max(frp) AS frp_max, quantile_cont(frp, 0.5) AS frp_median
FROM clean_fires"""

TOP_MONTHS_SQL = _F + f""",
m AS (SELECT month, count(*) AS fire_count,
             {_SHARE.format(n='count(*)', total='sum(count(*)) OVER ()')} AS percentage
      FROM clean_fires GROUP BY month)
SELECT CAST(row_number() OVER (ORDER BY fire_count DESC, month) AS INTEGER) AS rank,
       month, fire_count, percentage
FROM m QUALIFY rank <= 3"""

TOP_DEKADS_SQL = _F + """,
d AS (SELECT month, ten_day, count(*) AS fire_count FROM clean_fires GROUP BY month, ten_day)
SELECT CAST(row_number() OVER (ORDER BY fire_count DESC, month, ten_day) AS INTEGER) AS rank,
       month, ten_day, fire_count
FROM d QUALIFY rank <= 5"""

MONTH_YEAR_MATRIX_SQL = _F + "SELECT month, " + ", ".join(
    f"nullif(count(*) FILTER (WHERE year = {y}), 0) AS y{y}" for y in range(2010, 2020)) + """
FROM clean_fires WHERE year BETWEEN 2010 AND 2019 GROUP BY month"""

_WEEKLY = """weekly AS (
    SELECT CAST(isoyear(acq_date) AS INTEGER) AS iso_year, CAST(week(acq_date) AS INTEGER) AS iso_week,
           count(*) AS fire_count, avg(frp) AS mean_frp
    FROM clean_fires GROUP BY ALL)"""

WEEKLY_FIRE_STATS_SQL = _F + "," + _WEEKLY + "\nSELECT * FROM weekly"

DEKAD_FIRE_STATS_SQL = _F + """
SELECT year, month, ten_day, count(*) AS fire_count, avg(frp) AS mean_frp
FROM clean_fires GROUP BY year, month, ten_day"""

TOP_WEEKS_PER_YEAR_SQL = _F + "," + _WEEKLY + """
SELECT iso_year,
       CAST(row_number() OVER (PARTITION BY iso_year ORDER BY fire_count DESC, iso_week) AS INTEGER)
           AS rank,
       iso_week, fire_count
FROM weekly QUALIFY rank <= 3"""

ANOMALOUS_WEEKS_SQL = _F + "," + _WEEKLY + """,
t AS (SELECT *, avg(fire_count) OVER (PARTITION BY iso_year)
                + 2 * stddev_samp(fire_count) OVER (PARTITION BY iso_year) AS threshold
      FROM weekly)
SELECT iso_year, iso_week, fire_count, threshold FROM t WHERE fire_count > threshold"""

SEASONAL_CURVE_SQL = _F + "," + _WEEKLY + """,
years AS (SELECT CAST(y AS INTEGER) AS iso_year
          FROM (SELECT min(iso_year) AS lo, max(iso_year) AS hi FROM weekly),
               range(lo, hi + 1) r(y)),
spine AS (SELECT iso_year, CAST(w AS INTEGER) AS iso_week FROM years,
          range(1, week(make_date(iso_year, 12, 28)) + 1) r(w)),
filled AS (SELECT s.iso_year, s.iso_week, CAST(coalesce(w.fire_count, 0) AS BIGINT) AS fire_count
           FROM spine s LEFT JOIN weekly w USING (iso_year, iso_week))
SELECT *, avg(fire_count) OVER (PARTITION BY iso_week) AS week_mean FROM filled"""

HOTSPOT_GRID_SQL = _F + """,
c AS (SELECT CAST(floor(lon / 0.25) AS INTEGER) AS cell_x, CAST(floor(lat / 0.25) AS INTEGER) AS cell_y,
             count(*) AS fire_count FROM clean_fires GROUP BY ALL),
y AS (SELECT count(DISTINCT year) AS n_years FROM clean_fires)
SELECT cell_x, cell_y, fire_count, n_years, CAST(fire_count AS DOUBLE) / n_years AS mean_annual
FROM c, y"""

_COMPARISON = """comparison AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
           coalesce(f.n, 0) AS modis_count, coalesce(s.n, 0) AS straw_count,
           coalesce(f.n, 0) + coalesce(s.n, 0) AS total_events
    FROM (SELECT year(acq_date) AS year, month(acq_date) AS month, count(*) AS n
          FROM clean_fires GROUP BY ALL) f
    FULL OUTER JOIN (SELECT year(obs_date) AS year, month(obs_date) AS month, count(*) AS n
                     FROM clean_reports GROUP BY ALL) s USING (year, month))"""

MONTHLY_SOURCE_COMPARISON_SQL = _FR + "," + _COMPARISON + "\nSELECT * FROM comparison"

COMPARISON_SLICE_SQL = _FR + "," + _COMPARISON + """
SELECT CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS seq, year, month,
       strftime(make_date(year, month, 1), '%Y-%m') AS label,
       modis_count, straw_count, total_events
FROM comparison QUALIFY seq <= 15"""

FIRES_IN_STUDY_YEARS_SQL = _F + """
SELECT fire_id, acq_date, lon, lat, frp, year, month, doy FROM clean_fires
WHERE year BETWEEN 2010 AND 2019"""

REPROJECT_FIRE_POINTS_SQL = _F + """
SELECT fire_id, 6378137 * radians(lon) AS x,
       6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM clean_fires"""

DAY_NIGHT_SPLIT_SQL = _F + """,
g AS (SELECT year, month,
             count(*) FILTER (WHERE upper(trim(daynight)) <> 'N') AS day_count,
             count(*) FILTER (WHERE upper(trim(daynight)) = 'N') AS night_count,
             avg(frp) FILTER (WHERE upper(trim(daynight)) <> 'N') AS day_mean_frp,
             avg(frp) FILTER (WHERE upper(trim(daynight)) = 'N') AS night_mean_frp
      FROM clean_fires GROUP BY year, month)
SELECT year, month, day_count, night_count, day_mean_frp, night_mean_frp,
       CAST(night_count AS DOUBLE) / (day_count + night_count) * 100 AS night_share_pct
FROM g"""

BURN_PERSISTENCE_SQL = _F + """,
cy AS (SELECT CAST(floor(lon / 0.25) AS INTEGER) AS cell_x, CAST(floor(lat / 0.25) AS INTEGER) AS cell_y,
              year, count(*) AS n FROM clean_fires GROUP BY ALL),
runs AS (SELECT *, year - row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY year) AS run FROM cy),
r AS (SELECT cell_x, cell_y, run, count(*) AS len, sum(n) AS n, min(year) AS y0, max(year) AS y1
      FROM runs GROUP BY ALL)
SELECT cell_x, cell_y, CAST(sum(n) AS BIGINT) AS fire_count, CAST(sum(len) AS BIGINT) AS n_years,
       min(y0) AS first_year, max(y1) AS last_year, max(len) AS longest_run
FROM r GROUP BY cell_x, cell_y"""

SATELLITE_AGREEMENT_SQL = _F + """,
c AS (SELECT acq_date, CAST(floor(lon / 0.25) AS INTEGER) AS cell_x,
             CAST(floor(lat / 0.25) AS INTEGER) AS cell_y,
             count(*) FILTER (WHERE lower(satellite) = 'terra') AS t,
             count(*) FILTER (WHERE lower(satellite) = 'aqua') AS a
      FROM clean_fires GROUP BY ALL)
SELECT acq_date, CAST(sum(t) AS BIGINT) AS terra_count, CAST(sum(a) AS BIGINT) AS aqua_count,
       count(*) AS cells, count(*) FILTER (WHERE t > 0 AND a > 0) AS cells_both,
       CAST(count(*) FILTER (WHERE t > 0 AND a > 0) AS DOUBLE) / count(*) * 100 AS both_share_pct
FROM c GROUP BY acq_date"""
