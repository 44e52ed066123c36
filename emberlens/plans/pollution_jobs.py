"""Jobs over daily fire statistics: the pollution index, its peaks and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators import pollution as p
from emberlens.operators import regression as r
from emberlens.plans import inputs
from emberlens.session import shared_dir
from emberlens.sources.fires import CLEAN_FIRES_SQL

_DAILY_COLUMNS = ["fire_id", "acq_date", "frp"]


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.pollution_days(inputs.fires(spark, data_dir, _DAILY_COLUMNS))


def _written_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table, computed once for models that read it several times."""
    shared_dir(spark)
    return _days(spark, data_dir).checkpoint()


def daily_fire_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: count, total, mean and max of FRP."""
    return p.daily_fire_stats(inputs.fires(spark, data_dir, _DAILY_COLUMNS))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with detections, mean and maximum daily count."""
    return p.daily_summary(daily_fire_stats(spark, data_dir))


def pollution_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pollution index and its z-score."""
    return p.pollution_zscores(_days(spark, data_dir))


def pollution_peak_days(spark: SparkSession, data_dir: str, threshold: float = p.PEAK_Z) -> DataFrame:
    """Days whose z-score is strictly above the threshold."""
    return p.pollution_peak_days(_days(spark, data_dir), threshold)


def above_mean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose index exceeds the mean index, with the excess."""
    return p.above_mean_days(_days(spark, data_dir))


def weekly_pollution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year and ISO week: fires, mean index, peak days."""
    return p.weekly_pollution_stats(_days(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of weeks, mean fires and mean peak days per week."""
    return p.weekly_summary(weekly_pollution_stats(spark, data_dir))


def peak_day_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-day count and share, and how much busier peak days are."""
    return p.peak_day_contrast(_days(spark, data_dir))


def top_fire_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k days with the most fires."""
    return p.top_fire_days(daily_fire_stats(spark, data_dir), k)


def top_pollution_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k days with the highest index."""
    return p.top_pollution_days(_days(spark, data_dir), k)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of count, total FRP, mean FRP and index."""
    return r.correlation_matrix(_days(spark, data_dir))


def fit_pollution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the index on count, total FRP and max FRP."""
    return r.fit_linear_model(_written_days(spark, data_dir))


def predict_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted index and residual per day."""
    days = _written_days(spark, data_dir)
    return r.predict_linear(days, r.fit_linear_model(days))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R² and RMSE of the pollution model."""
    return r.regression_metrics(predict_pollution(spark, data_dir))


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the index against the daily count."""
    return r.trend_line(_days(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables, one statement per job above.
_DAYS = "WITH " + CLEAN_FIRES_SQL + """,
daily AS (SELECT acq_date, count(frp) AS fire_count, coalesce(sum(frp), 0) AS total_frp,
                 avg(frp) AS avg_frp, max(frp) AS max_frp
          FROM clean_fires GROUP BY acq_date),
indexed AS (SELECT *, 10 * fire_count + 0.5 * total_frp + 2 * max_frp AS pollution_index FROM daily),
days AS (SELECT *, CASE WHEN pollution_index IS NULL THEN NULL
                        WHEN s = 0 THEN 0.0 ELSE (pollution_index - m) / s END AS z
         FROM indexed, (SELECT avg(pollution_index) AS m, stddev_pop(pollution_index) AS s
                        FROM indexed)),
flagged AS (SELECT *, coalesce(z > 1.5, false) AS is_peak FROM days)
"""

DAILY_FIRE_STATS_SQL = _DAYS + "SELECT acq_date, fire_count, total_frp, avg_frp, max_frp FROM daily"

DAILY_SUMMARY_SQL = _DAYS + """
SELECT count(*) AS n_days, avg(fire_count) AS mean_daily_count, max(fire_count) AS max_daily_count
FROM daily"""

POLLUTION_ZSCORES_SQL = _DAYS + "SELECT acq_date, pollution_index, z FROM flagged"

POLLUTION_PEAK_DAYS_SQL = _DAYS + """
SELECT acq_date, fire_count, total_frp, pollution_index, z FROM flagged WHERE z > 1.5"""

ABOVE_MEAN_DAYS_SQL = _DAYS + """
SELECT acq_date, pollution_index, pollution_index - m AS excess FROM flagged
WHERE pollution_index > m"""

_WEEKLY = """, weekly AS (
    SELECT CAST(year(acq_date) AS INTEGER) AS year, CAST(week(acq_date) AS INTEGER) AS week,
           CAST(sum(fire_count) AS BIGINT) AS fire_count, avg(pollution_index) AS mean_index,
           count(*) FILTER (WHERE is_peak) AS peak_days
    FROM flagged GROUP BY ALL)
"""

WEEKLY_POLLUTION_STATS_SQL = _DAYS + _WEEKLY + "SELECT * FROM weekly"

WEEKLY_SUMMARY_SQL = _DAYS + _WEEKLY + """
SELECT count(*) AS n_weeks, avg(fire_count) AS mean_weekly_fires,
       avg(peak_days) AS mean_weekly_peak_days
FROM weekly"""

PEAK_DAY_CONTRAST_SQL = _DAYS + """, c AS (
    SELECT count(*) AS n_days, count(*) FILTER (WHERE is_peak) AS n_peak_days,
           avg(fire_count) FILTER (WHERE is_peak) AS peak_mean_count,
           avg(fire_count) FILTER (WHERE NOT is_peak) AS other_mean_count
    FROM flagged)
SELECT n_days, n_peak_days, CAST(n_peak_days AS DOUBLE) / n_days * 100 AS peak_percent,
       peak_mean_count, other_mean_count,
       CASE WHEN other_mean_count <> 0 THEN peak_mean_count / other_mean_count END AS ratio
FROM c"""

TOP_FIRE_DAYS_SQL = _DAYS + """
SELECT CAST(row_number() OVER (ORDER BY fire_count DESC, acq_date) AS INTEGER) AS rank,
       acq_date, fire_count, total_frp, max_frp
FROM daily QUALIFY rank <= 10"""

TOP_POLLUTION_DAYS_SQL = _DAYS + """
SELECT CAST(row_number() OVER (ORDER BY pollution_index DESC, acq_date) AS INTEGER) AS rank,
       acq_date, pollution_index, fire_count, total_frp
FROM flagged WHERE pollution_index IS NOT NULL QUALIFY rank <= 10"""

TREND_LINE_SQL = _DAYS + """
SELECT regr_slope(pollution_index, fire_count) AS slope,
       regr_intercept(pollution_index, fire_count) AS intercept,
       regr_count(pollution_index, fire_count) AS n_rows
FROM flagged"""
