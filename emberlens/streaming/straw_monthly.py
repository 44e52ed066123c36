"""Monthly straw-burning report counts maintained continuously.

The report feed is read with Structured Streaming.  Readable reports are
de-duplicated on ``report_id`` by the streaming state store (copies may
arrive in different batches, so the key is remembered for the life of the
stream; a RocksDB state store keeps that state off-heap at scale) and
counted per ``yyyy-MM``.  Each trigger overwrites the month table with the
complete counts.  Unreadable reports are appended to a quarantine by a
second query over the same source.  Both queries checkpoint their progress
and state, so a restart resumes without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.calendar import year_month_label
from emberlens.sources.io import write_table
from emberlens.sources.reports import parsed_reports, shape_clean_reports
from emberlens.sources.tables import STRAW_REPORTS_SCHEMA


class StrawMonthlyStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.counts_path = f"{self.state_dir}/monthly_counts"
        self.quarantine_path = f"{self.state_dir}/quarantine"

    def _write_counts(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, self.counts_path)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file under ``source`` not yet processed, then stop."""
        reader = self.spark.readStream.schema(STRAW_REPORTS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parsed = parsed_reports(reader.parquet(source))
        counts = (shape_clean_reports(parsed).dropDuplicates(["report_id"])
                  .groupBy(year_month_label("obs_date").alias("year_month"))
                  .agg(F.count(F.lit(1)).alias("report_count")))
        q1 = (counts.writeStream.outputMode("complete").foreachBatch(self._write_counts)
              .option("checkpointLocation", f"{self.state_dir}/_checkpoint_counts")
              .trigger(availableNow=True).start())
        bad = parsed.where(F.col("reject_reason").isNotNull()).drop("_time")
        q2 = (bad.writeStream.outputMode("append").format("parquet")
              .option("path", self.quarantine_path)
              .option("checkpointLocation", f"{self.state_dir}/_checkpoint_quarantine")
              .trigger(availableNow=True).start())
        q1.awaitTermination()
        q2.awaitTermination()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.counts_path).select("year_month", "report_count")
