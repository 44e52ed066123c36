"""Jobs that load raw exports, clean them and write the tables other jobs read.

Each job writes below ``out_dir`` (by default a fresh folder under the
session's shared ``spark.checkpoint.dir``) and returns the written table
read back, so the result is exactly what later jobs will see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.session import new_run_dir
from emberlens.sources.counties import county_boundaries, rejected_rings
from emberlens.sources.fire_store import FireStore, rejected
from emberlens.sources.fires import write_clean_fires
from emberlens.sources.io import write_table
from emberlens.sources.rasters import raster_catalog, raster_cells
from emberlens.sources.reports import CLEAN_REPORT_COLUMNS, clean_reports, quarantined_reports
from emberlens.sources.tables import read_raw

# Default cutoff of the two-step load: earlier deliveries form the initial
# table, later ones are merged into it.
DEFAULT_CUTOFF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


def ingest_fire_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean fires table and the quarantine of rejected deliveries."""
    out = _out(spark, out_dir, "ingest_fire_detections")
    return write_clean_fires(read_raw(spark, data_dir, "fire_detections"), out)


def ingest_straw_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean reports table and the quarantine of unreadable reports."""
    out = _out(spark, out_dir, "ingest_straw_reports")
    raw = read_raw(spark, data_dir, "straw_reports")
    write_table(quarantined_reports(raw), f"{out}/quarantine")
    path = write_table(clean_reports(raw), f"{out}/clean_reports")
    return spark.read.parquet(path).select(*CLEAN_REPORT_COLUMNS)


def load_county_boundaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated boundary table and the rejected rings."""
    out = _out(spark, out_dir, "load_county_boundaries")
    counties = read_raw(spark, data_dir, "counties")
    write_table(rejected_rings(counties), f"{out}/rejected_rings")
    path = write_table(county_boundaries(counties), f"{out}/boundaries")
    return spark.read.parquet(path)


def build_raster_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raster catalog: one file per crop and year with its grid."""
    out = _out(spark, out_dir, "build_raster_catalog")
    path = write_table(raster_catalog(read_raw(spark, data_dir, "maturity_rasters")), f"{out}/catalog")
    return spark.read.parquet(path)


def expand_raster_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per raster cell, partitioned by crop and year."""
    out = _out(spark, out_dir, "expand_raster_cells")
    rasters = read_raw(spark, data_dir, "maturity_rasters")
    path = write_table(raster_cells(rasters, raster_catalog(rasters)), f"{out}/cells",
                       partition_by=["crop", "year"])
    return spark.read.parquet(path).select("crop", "year", "px_row", "px_col", "value", "valid")


def fire_revision_upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Initial load before ``cutoff``, then merge of later deliveries by fire id.

    Rejected deliveries of the batch are written
    to its quarantine.
    """
    out = _out(spark, out_dir, "fire_revision_upsert")
    raw = read_raw(spark, data_dir, "fire_detections")
    t = F.lit(cutoff).cast("timestamp")
    store = FireStore(spark, f"{out}/store")
    store.merge(raw.where(F.col("ingested_at") < t), "initial")
    batch = raw.where(F.col("ingested_at") >= t)
    incoming = store.merge(batch, "after_cutoff")
    write_table(rejected(incoming), f"{out}/quarantine/batch=after_cutoff")
    cols = ["fire_id", "acq_date", "lon", "lat", "frp", "confidence", "year", "month", "doy",
            "ten_day", "ingested_at"]
    return store.clean(cols)
