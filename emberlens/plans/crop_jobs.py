"""Jobs that classify crop burning from maturity rasters and describe FRP by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators import crops as c
from emberlens.operators import distributions as d
from emberlens.operators.pollution import pollution_days
from emberlens.operators.temporal import filter_years
from emberlens.plans import inputs
from emberlens.sources.fires import CLEAN_FIRES_SQL

_COLUMNS = ["fire_id", "acq_date", "lon", "lat", "frp", "year", "month", "doy"]


def lookup(spark: SparkSession, data_dir: str) -> c.RasterLookup:
    return c.RasterLookup.build(inputs.rasters(spark, data_dir))


def maize_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-decade fires labelled maize-first, with the fire columns kept."""
    f = filter_years(inputs.fires(spark, data_dir, _COLUMNS))
    return c.classify_maize_first(f, lookup(spark, data_dir))


def wheat_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean fires labelled wheat-first, with the fire columns kept."""
    return c.classify_wheat_first(inputs.fires(spark, data_dir, _COLUMNS), lookup(spark, data_dir))


def classify_fires_maize_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maize-first crop classes of the study-decade fires."""
    return maize_first(spark, data_dir).select(
        "fire_id", "year", "doy", "maize_value", "wheat_value", "fire_type")


def classify_fires_wheat_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheat-first crop classes of all fires."""
    return wheat_first(spark, data_dir).select(
        "fire_id", "year", "doy", "maize_doy", "wheat_doy", "burn_type")


def raster_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop and year: fires on the grid, on valid cells, off the grid."""
    f = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year"])
    return c.raster_coverage_check(f, lookup(spark, data_dir))


def fire_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per class, largest first."""
    return c.fire_type_counts(maize_first(spark, data_dir))


def agri_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fires, wheat-first crop fires and their percent."""
    return c.agri_share(wheat_first(spark, data_dir))


def month_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by month and three-way class."""
    return c.month_type_matrix(maize_first(spark, data_dir))


def month_agri_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by month for agricultural and other fires."""
    return c.month_agri_matrix(maize_first(spark, data_dir))


def intense(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.flag_intense(maize_first(spark, data_dir))


def month_intense_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intense fires by month for agricultural and other fires."""
    return c.month_intense_matrix(intense(spark, data_dir))


def points_by_class(spark: SparkSession, data_dir: str, intense_only: bool = False) -> DataFrame:
    """Class and coordinates of each classified fire."""
    return c.points_by_class(intense(spark, data_dir), intense_only)


def peak_day_crop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop-fire share on pollution peak days against other days."""
    days = pollution_days(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"]))
    return c.peak_day_crop_share(maize_first(spark, data_dir), days).select(
        "is_peak", "n_fires", "crop_fires", "crop_pct")


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """FRP count, mean, deviation, min, quartiles and max per class."""
    return d.describe_by_class(maize_first(spark, data_dir))


def energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """FRP statistics and share of total FRP for agricultural and other fires."""
    return d.energy_share(maize_first(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers per class."""
    return d.box_stats(maize_first(spark, data_dir))


def intense_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires above the overall 95th FRP percentile, with the threshold."""
    return intense(spark, data_dir).select("fire_id", "fire_type", "frp", "threshold", "intense")


def intense_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intense count and percent per agricultural class."""
    return d.intense_rate(intense(spark, data_dir))


def frp_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECDF steps of FRP per agricultural class."""
    return d.frp_ecdf(maize_first(spark, data_dir))


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of FRP, agricultural against other fires."""
    return d.mann_whitney_agri(maize_first(spark, data_dir))


def agri_comparison(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mean and median FRP per agricultural class with the test verdict."""
    return d.agri_comparison(maize_first(spark, data_dir), alpha)


def approx_frp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate FRP quantiles per class within a stated rank error."""
    return d.approx_frp_quantiles(maize_first(spark, data_dir))



# Reference SQL (DuckDB) over the raw tables, one statement per job above.
_CATALOG = r"""
named_rasters AS (
    SELECT *, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_(Maize|Wheat)_', 1)) AS crop,
           TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_MA_(\d{4})', 1) AS INTEGER)
               AS year
    FROM maturity_rasters),
catalog AS (
    SELECT crop, year, min(path) AS path FROM named_rasters
    WHERE crop <> '' AND year IS NOT NULL GROUP BY crop, year),
catalog_grid AS (
    SELECT DISTINCT c.crop, c.year, c.path, r.x0, r.y0, r.dx, r.dy, r.width, r.height, r.srid, r.nodata
    FROM catalog c JOIN maturity_rasters r ON r.path = c.path),
pixel_rows AS (SELECT DISTINCT ON (path, px_row) path, px_row, pixels FROM maturity_rasters)"""

_CELLS = """,
fire_cells AS (
    SELECT f.fire_id, c.crop,
           floor((f.lon - c.x0) / c.dx) AS col, floor((f.lat - c.y0) / c.dy) AS row_,
           c.width, c.height, c.path
    FROM fires f JOIN catalog_grid c ON c.year = f.year),
cell_values AS (
    SELECT fc.fire_id, fc.crop,
           fc.col BETWEEN 0 AND fc.width - 1 AND fc.row_ BETWEEN 0 AND fc.height - 1 AS on_grid,
           CASE WHEN fc.col BETWEEN 0 AND fc.width - 1 AND fc.row_ BETWEEN 0 AND fc.height - 1
                THEN p.pixels[CAST(fc.col AS INTEGER) + 1] END AS raw_value
    FROM fire_cells fc LEFT JOIN pixel_rows p ON p.path = fc.path AND p.px_row = fc.row_),
values_ AS (SELECT *, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value
            FROM cell_values),
wide AS (
    SELECT f.*, m.fire_id IS NOT NULL AS has_maize, w.fire_id IS NOT NULL AS has_wheat,
           m.value AS maize_raw, w.value AS wheat_raw
    FROM fires f
    LEFT JOIN values_ m ON m.fire_id = f.fire_id AND m.crop = 'maize'
    LEFT JOIN values_ w ON w.fire_id = f.fire_id AND w.crop = 'wheat')"""

_MAIZE_FIRST = "WITH " + CLEAN_FIRES_SQL + "," + _CATALOG + """,
fires AS (SELECT * FROM clean_fires WHERE year BETWEEN 2010 AND 2019)""" + _CELLS + """,
pair AS (SELECT *, CASE WHEN has_maize AND has_wheat THEN maize_raw END AS maize_value,
                   CASE WHEN has_maize AND has_wheat THEN wheat_raw END AS wheat_value FROM wide),
classified AS (
    SELECT *, CASE WHEN abs(doy - maize_value) <= 30 THEN 'maize_burn'
                   WHEN abs(doy - wheat_value) <= 30 THEN 'wheat_burn' ELSE 'other' END AS fire_type,
           CASE WHEN abs(doy - maize_value) <= 30 OR abs(doy - wheat_value) <= 30
                THEN 'agri_fire' ELSE 'other_fire' END AS agri_class
    FROM pair),
threshold AS (SELECT quantile_cont(frp, 0.95) AS threshold FROM classified),
flagged AS (SELECT c.*, t.threshold, coalesce(c.frp > t.threshold, false) AS intense
            FROM classified c, threshold t)
"""

_WHEAT_FIRST = "WITH " + CLEAN_FIRES_SQL + "," + _CATALOG + """,
fires AS (SELECT * FROM clean_fires)""" + _CELLS + """,
pair AS (SELECT *, CASE WHEN maize_raw > 0 AND maize_raw <= 366 THEN maize_raw END AS maize_doy,
                   CASE WHEN wheat_raw > 0 AND wheat_raw <= 366 THEN wheat_raw END AS wheat_doy
         FROM wide),
classified AS (
    SELECT *, CASE WHEN wheat_doy BETWEEN doy - 30 AND doy + 30 THEN 'wheat_burning'
                   WHEN maize_doy BETWEEN doy - 30 AND doy + 30 THEN 'maize_burning'
                   ELSE 'non-crop' END AS burn_type
    FROM pair)
"""

BUILD_RASTER_CATALOG_SQL = "WITH " + _CATALOG + "\nSELECT crop, year, path, x0, y0, dx, dy, width, height, srid, nodata FROM catalog_grid"

CLASSIFY_FIRES_MAIZE_FIRST_SQL = _MAIZE_FIRST + """
SELECT fire_id, year, doy, maize_value, wheat_value, fire_type FROM classified"""

CLASSIFY_FIRES_WHEAT_FIRST_SQL = _WHEAT_FIRST + """
SELECT fire_id, year, doy, maize_doy, wheat_doy, burn_type FROM classified"""

RASTER_COVERAGE_CHECK_SQL = "WITH " + CLEAN_FIRES_SQL + "," + _CATALOG + """,
fires AS (SELECT * FROM clean_fires)""" + _CELLS + """,
per_year AS (
    SELECT v.crop, f.year, count(*) AS n_fires, count(*) FILTER (WHERE v.on_grid) AS on_grid,
           count(*) FILTER (WHERE v.value > 0 AND v.value <= 366) AS valid
    FROM values_ v JOIN fires f USING (fire_id) GROUP BY ALL)
SELECT c.crop, c.year, CAST(coalesce(n_fires, 0) AS BIGINT) AS n_fires,
       CAST(coalesce(on_grid, 0) AS BIGINT) AS on_grid, CAST(coalesce(valid, 0) AS BIGINT) AS valid,
       CAST(coalesce(n_fires, 0) - coalesce(on_grid, 0) AS BIGINT) AS off_grid
FROM catalog c LEFT JOIN per_year p USING (crop, year)"""

FIRE_TYPE_COUNTS_SQL = _MAIZE_FIRST + """
SELECT fire_type, count(*) AS fire_count FROM classified GROUP BY fire_type
ORDER BY fire_count DESC, fire_type"""

AGRI_SHARE_SQL = _WHEAT_FIRST + """
SELECT count(*) AS total_fires,
       count(*) FILTER (WHERE burn_type IN ('maize_burning', 'wheat_burning')) AS agri_fires,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE burn_type IN ('maize_burning',
            'wheat_burning')) AS DOUBLE) / count(*) * 100 END AS agri_pct
FROM classified"""

MONTH_TYPE_MATRIX_SQL = _MAIZE_FIRST + """
SELECT month, nullif(count(*) FILTER (WHERE fire_type = 'maize_burn'), 0) AS maize_burn,
       nullif(count(*) FILTER (WHERE fire_type = 'wheat_burn'), 0) AS wheat_burn,
       nullif(count(*) FILTER (WHERE fire_type = 'other'), 0) AS other
FROM classified GROUP BY month"""

MONTH_AGRI_MATRIX_SQL = _MAIZE_FIRST + """
SELECT month, count(*) FILTER (WHERE agri_class = 'agri_fire') AS agri_fire,
       count(*) FILTER (WHERE agri_class = 'other_fire') AS other_fire
FROM classified GROUP BY month"""

MONTH_INTENSE_MATRIX_SQL = _MAIZE_FIRST + """
SELECT month, count(*) FILTER (WHERE agri_class = 'agri_fire') AS agri_fire,
       count(*) FILTER (WHERE agri_class = 'other_fire') AS other_fire
FROM flagged WHERE intense GROUP BY month"""

_DESCRIBE = """count(frp) AS frp_count, avg(frp) AS frp_mean, stddev_samp(frp) AS frp_std,
       min(frp) AS frp_min, quantile_cont(frp, 0.25) AS q25, quantile_cont(frp, 0.5) AS q50,
       quantile_cont(frp, 0.75) AS q75, max(frp) AS frp_max"""

DESCRIBE_BY_CLASS_SQL = _MAIZE_FIRST + f"SELECT fire_type, {_DESCRIBE} FROM classified GROUP BY fire_type"

ENERGY_SHARE_SQL = _MAIZE_FIRST + f""", d AS (
    SELECT agri_class, {_DESCRIBE}, coalesce(sum(frp), 0) AS frp_sum FROM classified GROUP BY agri_class)
SELECT *, CASE WHEN sum(frp_sum) OVER () <> 0 THEN 100 * frp_sum / sum(frp_sum) OVER () END AS share_pct
FROM d"""

INTENSE_FIRES_SQL = _MAIZE_FIRST + "SELECT fire_id, fire_type, frp, threshold, intense FROM flagged"

INTENSE_RATE_SQL = _MAIZE_FIRST + """
SELECT agri_class, count(*) FILTER (WHERE intense) AS intense_count,
       CAST(count(*) FILTER (WHERE intense) AS DOUBLE) / count(*) * 100 AS rate_pct
FROM flagged GROUP BY agri_class"""

POINTS_BY_CLASS_SQL = _MAIZE_FIRST + "SELECT fire_id, fire_type, lon, lat FROM flagged"

FRP_ECDF_SQL = _MAIZE_FIRST + """
SELECT agri_class, row_number() OVER (PARTITION BY agri_class ORDER BY frp) AS step, frp,
       row_number() OVER (PARTITION BY agri_class ORDER BY frp)
           / count(*) OVER (PARTITION BY agri_class) AS ecdf
FROM classified WHERE frp IS NOT NULL"""

BOX_STATS_SQL = _MAIZE_FIRST + """,
v AS (SELECT fire_type, frp FROM classified WHERE frp IS NOT NULL),
q AS (SELECT fire_type, quantile_cont(frp, 0.25) AS q1, quantile_cont(frp, 0.5) AS median,
             quantile_cont(frp, 0.75) AS q3 FROM v GROUP BY fire_type),
w AS (SELECT q.*, min(frp) FILTER (WHERE frp >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(frp) FILTER (WHERE frp <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN v USING (fire_type) GROUP BY ALL)
SELECT w.fire_type, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE frp < lower_whisker OR frp > upper_whisker) AS n_outliers
FROM w JOIN v USING (fire_type) GROUP BY ALL"""

PEAK_DAY_CROP_SHARE_SQL = _MAIZE_FIRST + """,
daily AS (SELECT acq_date, count(frp) AS fire_count, coalesce(sum(frp), 0) AS total_frp,
                 max(frp) AS max_frp FROM clean_fires GROUP BY acq_date),
indexed AS (SELECT *, 10 * fire_count + 0.5 * total_frp + 2 * max_frp AS pollution_index FROM daily),
days AS (SELECT acq_date, coalesce(CASE WHEN pollution_index IS NULL THEN NULL WHEN s = 0 THEN 0.0
                                        ELSE (pollution_index - m) / s END > 1.5, false) AS is_peak
         FROM indexed, (SELECT avg(pollution_index) AS m, stddev_pop(pollution_index) AS s
                        FROM indexed))
SELECT is_peak, count(*) AS n_fires,
       count(*) FILTER (WHERE fire_type IN ('maize_burn', 'wheat_burn')) AS crop_fires,
       CAST(count(*) FILTER (WHERE fire_type IN ('maize_burn', 'wheat_burn')) AS DOUBLE)
           / count(*) * 100 AS crop_pct
FROM classified JOIN days USING (acq_date) GROUP BY is_peak"""
