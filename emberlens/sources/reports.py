"""Cleaning of straw-burning reports from the second monitoring feed.

Report ids repeat only through exact re-delivery, so copies collapse with a
plain ``dropDuplicates`` on the id.  Times arrive in four layouts and are
read as wall-clock time without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.dates import REPORT_TIME_LAYOUTS, parse_timestamp, strip_ws

CLEAN_REPORT_COLUMNS = [
    "report_id", "obs_time", "obs_date", "lon", "lat", "has_point", "admin_text",
    "pixel_count", "burn_area_ha",
]


def parsed_reports(raw: DataFrame) -> DataFrame:
    """Raw reports with ``_time`` parsed and ``reject_reason`` set."""
    t = parse_timestamp("obs_time", REPORT_TIME_LAYOUTS)
    reason = (F.when(F.col("obs_time").isNull(), "missing_time")
              .when(F.col("_time").isNull(), "unreadable_time"))
    return raw.withColumn("_time", t).withColumn("reject_reason", reason)


def shape_clean_reports(parsed: DataFrame) -> DataFrame:
    lon, lat = F.col("center_lon"), F.col("center_lat")
    return parsed.where(F.col("reject_reason").isNull()).select(
        "report_id",
        F.col("_time").alias("obs_time"),
        F.to_date("_time").alias("obs_date"),
        lon.alias("lon"),
        lat.alias("lat"),
        (lon.isNotNull() & lat.isNotNull()).alias("has_point"),
        strip_ws("admin_text").alias("admin_text"),
        "pixel_count",
        "burn_area_ha",
    )


def clean_reports(raw: DataFrame) -> DataFrame:
    """One row per report id with a readable time; coordinates may be NULL."""
    return shape_clean_reports(parsed_reports(raw.dropDuplicates(["report_id"])))


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Reports whose time is missing or unreadable, with the reason."""
    p = parsed_reports(raw.dropDuplicates(["report_id"]))
    return p.where(F.col("reject_reason").isNotNull()).drop("_time")


def located_reports(reports: DataFrame) -> DataFrame:
    """Clean reports that carry both coordinates (spatial jobs need a point)."""
    return reports.where(F.col("has_point"))


# Reference SQL (DuckDB) of the clean reports table over the raw
# ``straw_reports`` view.
CLEAN_REPORTS_SQL = r"""
timed_reports AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}')
            THEN try_strptime(t, '%Y/%m/%d %H:%M')
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}年\d{1,2}月\d{1,2}日 \d{1,2}:\d{2}')
            THEN try_strptime(t, '%Y年%m月%d日 %H:%M')
    END AS ts
    FROM (SELECT DISTINCT ON (report_id) *, regexp_replace(obs_time, '^\s+|\s+$', '', 'g') AS t
          FROM straw_reports)
),
clean_reports AS (
    SELECT report_id, ts AS obs_time, CAST(ts AS DATE) AS obs_date,
           center_lon AS lon, center_lat AS lat,
           center_lon IS NOT NULL AND center_lat IS NOT NULL AS has_point,
           regexp_replace(admin_text, '^\s+|\s+$', '', 'g') AS admin_text,
           pixel_count, burn_area_ha
    FROM timed_reports WHERE ts IS NOT NULL
)"""
