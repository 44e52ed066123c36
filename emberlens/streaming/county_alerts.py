"""Early warning: counties with a busier week than any of their previous year, as detections arrive.

Each micro-batch is added to the store of deliveries.  Of the fires that it
delivers, the place and date that counted before are taken out of their county
week, and those that count now are added.  The batch then works out the alerts of
the counties it touched, and writes changes and alerts to folders named by its id.

Restarts are safe: the stream's checkpoint records which files were processed,
and a batch that runs again replaces its own folders by equal ones and reads only
those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.calendar import with_iso_week
from emberlens.operators.spatial import CountyIndex
from emberlens.sources.fire_store import FireStore
from emberlens.sources.fires import clean_fires
from emberlens.sources.io import write_table
from emberlens.sources.tables import FIRE_DETECTIONS_SCHEMA

WEEKS = "county_id long, iso_year int, iso_week int, change long, batch long"
ALERTS = "county_id long, iso_year int, iso_week int, fire_count long, previous_max long, batch long"


def busy_weeks(weeks: DataFrame, first_year: int = 2011) -> DataFrame:
    """County weeks with more fires than every week of the county's previous ISO year."""
    before = weeks.groupBy("county_id", (F.col("iso_year") + 1).alias("iso_year")).agg(F.max("fire_count").alias("previous_max"))
    return (weeks.join(before, ["county_id", "iso_year"], "left").withColumn("previous_max", F.coalesce("previous_max", F.lit(0)).cast("long"))
            .where((F.col("fire_count") > F.col("previous_max")) & (F.col("iso_year") >= first_year))
            .select("county_id", "iso_year", "iso_week", "fire_count", "previous_max"))


class CountyAlertStream:
    """State and output folders of one alert stream."""

    def __init__(self, spark: SparkSession, counties: DataFrame, state_dir: str):
        self.spark = spark
        self.index = CountyIndex.build(counties)
        self.state_dir = state_dir.rstrip("/")
        self.store = FireStore(spark, f"{self.state_dir}/store")
        self.weeks_path = f"{self.state_dir}/week_changes"
        self.alerts_path = f"{self.state_dir}/alerts"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def moves(self, batch_id: int) -> DataFrame:
        """Places and dates where fires of this batch stop (-1) or start (1) to count."""
        rows = self.store.deliveries_by_batch().where(F.col("batch") <= batch_id)
        rows = rows.join(rows.where(F.col("batch") == batch_id).select("fire_id"), "fire_id", "left_semi")

        def counted(deliveries: DataFrame, change: int) -> DataFrame:
            return clean_fires(deliveries, ["fire_id", "acq_date", "lon", "lat"]).select("acq_date", "lon", "lat", F.lit(change).alias("change"))

        return counted(rows, 1).union(counted(rows.where(F.col("batch") < batch_id), -1))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch, batch_id)
        places = self.moves(batch_id).groupBy("acq_date", "lon", "lat").agg(F.sum("change").alias("change")).where("change != 0")
        pairs = with_iso_week(self.index.join(places, how="inner"))
        moved = pairs.groupBy("county_id", "iso_year", "iso_week").agg(F.sum("change").alias("change")).where("change != 0")
        write_table(moved, f"{self.weeks_path}/batch={batch_id}")
        changed = self.spark.read.schema(WEEKS).parquet(self.weeks_path).where(F.col("batch") <= batch_id)
        touched = changed.where(F.col("batch") == batch_id).select("county_id").distinct()
        weeks = changed.join(touched, "county_id", "left_semi").groupBy("county_id", "iso_year", "iso_week").agg(F.sum("change").alias("fire_count"))
        # A county without alerts keeps a row without a week, which withdraws its earlier ones.
        alerts = touched.join(busy_weeks(weeks.where("fire_count > 0")), "county_id", "left")
        write_table(alerts, f"{self.alerts_path}/batch={batch_id}")

    def run(self, source: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Process every file under ``source`` not yet processed, then stop; or go on every minute."""
        reader = self.spark.readStream.schema(FIRE_DETECTIONS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source).writeStream.foreachBatch(self.process_batch).outputMode("update")
                  .option("checkpointLocation", self.checkpoint))
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
        if available_now:
            query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        """The alerts that stand: those of the newest batch that touched each county."""
        written = self.spark.read.schema(ALERTS).parquet(self.alerts_path)
        newest = written.groupBy("county_id").agg(F.max("batch").alias("batch"))
        return written.join(newest, ["county_id", "batch"], "left_semi").where("iso_week is not null").drop("batch")
