"""Streaming jobs run over a folder of raw tables until it is exhausted.

The raw table file is read as a file stream; its state and outputs live in
a fresh folder under the session's shared ``spark.checkpoint.dir``.  The
job returns the maintained table once every available file is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.session import new_run_dir
from emberlens.sources.tables import table_path
from emberlens.streaming.fire_daily import FireDailyStream
from emberlens.streaming.straw_monthly import StrawMonthlyStream


def file_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file stream sources need a glob or folder)."""
    return f"{path[:-1]}[{path[-1]}]"


def fire_stream_daily_stats(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily fire statistics kept current from the detection stream."""
    job = FireDailyStream(spark, state_dir or new_run_dir(spark, "fire_stream_daily_stats"))
    job.run(file_glob(table_path(data_dir, "fire_detections")))
    return job.result()


def straw_stream_monthly_counts(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Monthly report counts kept current from the report stream."""
    job = StrawMonthlyStream(spark, state_dir or new_run_dir(spark, "straw_stream_monthly_counts"))
    job.run(file_glob(table_path(data_dir, "straw_reports")))
    return job.result()
