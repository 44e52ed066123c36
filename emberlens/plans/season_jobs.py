"""Jobs over seasons, FRP intensity bands and the peak burning season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators import seasons as s
from emberlens.plans import inputs
from emberlens.sources.fires import CLEAN_FIRES_SQL

_COLUMNS = ["fire_id", "frp", "month", "ten_day", "lat", "lon"]


def _fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fires(spark, data_dir, _COLUMNS)


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: FRP count, mean, deviation, max and mean position."""
    return s.season_stats(_fires(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean FRP for the four seasons in order."""
    return s.season_summary(_fires(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per FRP band as a percent of all fires."""
    return s.band_distribution(_fires(spark, data_dir))


def month_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the percent of its banded fires in each band."""
    return s.month_band_crosstab(_fires(spark, data_dir))


def peak_season_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean FRP in and out of the peak season."""
    return s.peak_season_contrast(_fires(spark, data_dir))


def peak_season_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band counts and percents in and out of the peak season."""
    return s.peak_season_bands(_fires(spark, data_dir))


def dekad_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per month, dekad and band with zeros."""
    return s.dekad_band_counts(_fires(spark, data_dir))


def favorable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the two strongest bands overall, in and out of peak season."""
    return s.favorable_share(_fires(spark, data_dir))


def top_dekads_with_frp(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Month-dekads with the most banded fires and their mean FRP."""
    return s.top_dekads_with_frp(_fires(spark, data_dir), k)


# Reference SQL (DuckDB) over the raw tables, one statement per job above.
_BASE = "WITH " + CLEAN_FIRES_SQL + """,
f AS (SELECT *,
        CASE WHEN month BETWEEN 3 AND 5 THEN 'Spring' WHEN month BETWEEN 6 AND 8 THEN 'Summer'
             WHEN month BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season,
        coalesce(month IN (3, 4, 5, 9, 10, 11), false) AS is_peak_season,
        CASE WHEN frp > 0 AND frp <= 5 THEN 'Weakly Favorable'
             WHEN frp > 5 AND frp <= 10 THEN 'Moderately Favorable'
             WHEN frp > 10 AND frp <= 20 THEN 'Favorable'
             WHEN frp > 20 AND frp <= 100 THEN 'Highly Favorable' END AS band
      FROM clean_fires),
bands(band, band_order) AS (VALUES ('Weakly Favorable', 1), ('Moderately Favorable', 2),
                                   ('Favorable', 3), ('Highly Favorable', 4)),
seasons(season, season_order) AS (VALUES ('Spring', 1), ('Summer', 2), ('Autumn', 3), ('Winter', 4))
"""


def _r2(x: str) -> str:
    return f"round_even({x} * 100, 0) / 100"


SEASON_STATS_SQL = _BASE + f"""
SELECT season, count(frp) AS frp_count, {_r2('avg(frp)')} AS frp_mean,
       {_r2('stddev_samp(frp)')} AS frp_std, {_r2('max(frp)')} AS frp_max,
       {_r2('avg(lat)')} AS lat_mean, {_r2('avg(lon)')} AS lon_mean
FROM f GROUP BY season"""

SEASON_SUMMARY_SQL = _BASE + """, a AS (SELECT season, count(*) AS n, avg(frp) AS mean_frp FROM f GROUP BY season)
SELECT season, season_order, CAST(coalesce(n, 0) AS BIGINT) AS fire_count,
       CAST(coalesce(n, 0) AS DOUBLE) / sum(coalesce(n, 0)) OVER () * 100 AS percentage, mean_frp
FROM seasons LEFT JOIN a USING (season) ORDER BY season_order"""

BAND_DISTRIBUTION_SQL = _BASE + f""", a AS (SELECT band, count(*) AS n FROM f GROUP BY band),
t AS (SELECT sum(n) AS total FROM a)
SELECT band, band_order, CAST(coalesce(n, 0) AS BIGINT) AS fire_count,
       coalesce({_r2('CAST(coalesce(n, 0) AS DOUBLE) / total * 100')}, 0) AS percentage
FROM bands LEFT JOIN a USING (band), t ORDER BY band_order"""

MONTH_BAND_CROSSTAB_SQL = _BASE + "SELECT month, " + ", ".join(
    _r2(f"CAST(count(*) FILTER (WHERE band = '{b}') AS DOUBLE) / count(*) * 100") + f" AS {c}"
    for b, c in [("Weakly Favorable", "weakly_favorable"),
                 ("Moderately Favorable", "moderately_favorable"),
                 ("Favorable", "favorable"), ("Highly Favorable", "highly_favorable")]) + """
FROM f WHERE band IS NOT NULL GROUP BY month"""

PEAK_SEASON_CONTRAST_SQL = _BASE + """
SELECT is_peak_season, count(*) AS fire_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS percentage, avg(frp) AS mean_frp
FROM f GROUP BY is_peak_season"""

PEAK_SEASON_BANDS_SQL = _BASE + f""",
a AS (SELECT is_peak_season, band, count(*) AS n FROM f WHERE band IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT is_peak_season FROM a),
grid AS (SELECT g.is_peak_season, bands.band, CAST(coalesce(a.n, 0) AS BIGINT) AS band_count
         FROM g CROSS JOIN bands LEFT JOIN a ON a.is_peak_season = g.is_peak_season
                                            AND a.band = bands.band)
SELECT is_peak_season, band, band_count,
       {_r2('CAST(band_count AS DOUBLE) / sum(band_count) OVER (PARTITION BY is_peak_season) * 100')}
           AS percentage
FROM grid"""

DEKAD_BAND_COUNTS_SQL = _BASE + """,
b AS (SELECT * FROM f WHERE band IS NOT NULL),
a AS (SELECT month, ten_day, band, count(*) AS n FROM b GROUP BY ALL)
SELECT m.month, d.ten_day, bands.band, CAST(coalesce(a.n, 0) AS BIGINT) AS fire_count
FROM (SELECT DISTINCT month FROM b) m CROSS JOIN (SELECT DISTINCT ten_day FROM b) d
     CROSS JOIN bands
     LEFT JOIN a ON a.month = m.month AND a.ten_day = d.ten_day AND a.band = bands.band"""

FAVORABLE_SHARE_SQL = _BASE + """,
s(scope) AS (VALUES ('all'), ('peak'), ('off_peak')),
x AS (SELECT 'all' AS scope, * FROM f UNION ALL
      SELECT CASE WHEN is_peak_season THEN 'peak' ELSE 'off_peak' END, * FROM f),
a AS (SELECT scope, count(*) AS n,
             count(*) FILTER (WHERE band IN ('Favorable', 'Highly Favorable')) AS k
      FROM x GROUP BY scope)
SELECT scope, CAST(coalesce(n, 0) AS BIGINT) AS n_rows,
       CASE WHEN n > 0 THEN CAST(k AS DOUBLE) / n * 100 END AS share
FROM s LEFT JOIN a USING (scope)"""

TOP_DEKADS_WITH_FRP_SQL = _BASE + """,
d AS (SELECT month, ten_day, count(band) AS banded_count, avg(frp) AS mean_frp FROM f GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY banded_count DESC, month, ten_day) AS INTEGER) AS rank,
       month, ten_day, banded_count, mean_frp
FROM d QUALIFY rank <= 10"""
