"""A table of fire deliveries that only grows, read as the latest delivery per fire id.

Every merged batch writes one folder of its own, ``batch=<id>``, and nothing
else.  Repeating a batch replaces that folder by equal rows, and a failed write
cannot harm the others.  Readers keep the latest ``ingested_at`` per fire id
over all batches, so the order of merges does not matter.  Invalid latest
deliveries stay in the table, so that an older valid one arriving later cannot
bring the fire back; the clean view filters them out.

Reading costs one pass over all batches.  :meth:`FireStore.compact` writes the
latest deliveries as a new store; switch to it once it is complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emberlens.sources.fires import clean_fires, latest_delivery, validate_latest
from emberlens.sources.io import write_table
from emberlens.sources.tables import FIRE_DETECTIONS_SCHEMA

STORE_COLUMNS = [f.name for f in FIRE_DETECTIONS_SCHEMA.fields]


class FireStore:
    """Deliveries under ``path``, one folder per merged batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def deliveries(self) -> DataFrame:
        """The rows of all batches; none while nothing was merged.  Any other read error is raised."""
        try:
            return self.spark.read.schema(FIRE_DETECTIONS_SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], FIRE_DETECTIONS_SCHEMA)

    def deliveries_by_batch(self) -> DataFrame:
        """The rows of all batches with the number of their ``batch``; batch ids must be numbers."""
        return self.spark.read.schema(StructType([*FIRE_DETECTIONS_SCHEMA, StructField("batch", LongType())])).parquet(self.path)

    def batch_path(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"

    def merge(self, batch: DataFrame, batch_id: int | str) -> DataFrame:
        """Add ``batch``, or replace it if it was added before; returns its latest deliveries."""
        latest = latest_delivery(batch.select(*STORE_COLUMNS), STORE_COLUMNS)
        path = write_table(latest, self.batch_path(batch_id))
        return self.spark.read.schema(FIRE_DETECTIONS_SCHEMA).parquet(path)

    def clean(self, columns: list[str] | None = None) -> DataFrame:
        """The clean fires view of the table."""
        return clean_fires(self.deliveries(), columns)

    def compact(self, path: str) -> FireStore:
        """Write the latest delivery per fire id as a new store at ``path`` and return it."""
        new = FireStore(self.spark, path)
        new.merge(self.deliveries(), "compacted")
        return new


def rejected(latest: DataFrame) -> DataFrame:
    """Deliveries among ``latest`` that fail validation, with the reason."""
    return validate_latest(latest).where(F.col("reject_reason").isNotNull()).drop("_date")
