"""Daily fire statistics maintained continuously as detections arrive.

Detections are read with Structured Streaming from a folder (or glob) of
Parquet files.  Each micro-batch is added to the store of deliveries
(:mod:`emberlens.sources.fire_store`): a revision replaces its fire id's
earlier row, exact repeats collapse, and a late row counts whatever its
lateness.  The batch then writes the rows of the dates that it touched: those of
its own deliveries, and those where earlier deliveries of the same fires stood.
A date whose last fire moved away gets a row without figures.

Restarts are safe: the stream's checkpoint records which files were
processed, and a batch writes only folders named by its id.  A batch replayed
after a stop replaces them by equal ones; readers take the newest row of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.dates import parse_date
from emberlens.operators.pollution import daily_fire_stats
from emberlens.sources.fire_store import FireStore, rejected
from emberlens.sources.io import write_table
from emberlens.sources.tables import FIRE_DETECTIONS_SCHEMA

DAILY_COLUMNS = ["acq_date", "fire_count", "total_frp", "avg_frp", "max_frp"]
DAILY_SCHEMA = "acq_date date, fire_count long, total_frp double, avg_frp double, max_frp double, batch long"


class FireDailyStream:
    """State and output folders of one continuously maintained daily table."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.store = FireStore(spark, f"{self.state_dir}/store")
        self.daily_path = f"{self.state_dir}/daily"
        self.quarantine_path = f"{self.state_dir}/quarantine"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_table(rejected(self.store.merge(batch, batch_id)), f"{self.quarantine_path}/batch={batch_id}")
        deliveries = self.store.deliveries()
        own = self.spark.read.schema("fire_id long").parquet(self.store.batch_path(batch_id))
        touched = deliveries.join(own, "fire_id", "left_semi").select(parse_date("acq_date").alias("acq_date")).where("acq_date is not null").distinct()
        fires = self.store.clean(["fire_id", "acq_date", "frp"]).join(touched, "acq_date", "left_semi")
        write_table(touched.join(daily_fire_stats(fires), "acq_date", "left"), f"{self.daily_path}/batch={batch_id}")

    def run(self, source: str, max_files_per_trigger: int | None = None,
            available_now: bool = True):
        """Process every file under ``source`` not yet processed, then stop."""
        reader = self.spark.readStream.schema(FIRE_DETECTIONS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source).writeStream
                  .foreachBatch(self.process_batch)
                  .outputMode("update")
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        written = self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path)
        newest = written.groupBy("acq_date").agg(F.max("batch").alias("batch"))
        return written.join(newest, ["acq_date", "batch"], "left_semi").where("fire_count is not null").select(*DAILY_COLUMNS)
