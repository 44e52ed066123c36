"""Loading the clean inputs every job starts from.

Each job reads the raw tables of one folder and cleans them in-plan, so a
job's plan starts at the raw Parquet scans and Catalyst prunes columns and
pushes filters into them.  Production pipelines that run many jobs should
run the ingest jobs once and point the others at the written clean tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.sources.fires import clean_fires
from emberlens.sources.reports import clean_reports
from emberlens.sources.tables import read_raw

# Clean fire columns most analytical jobs need.
ANALYSIS_COLUMNS = ["fire_id", "acq_date", "lon", "lat", "frp", "year", "month", "doy", "ten_day"]


def fires(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return clean_fires(read_raw(spark, data_dir, "fire_detections"), columns or ANALYSIS_COLUMNS)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(read_raw(spark, data_dir, "straw_reports"))


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "counties")


def rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "maturity_rasters")


def crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "crop_records")
