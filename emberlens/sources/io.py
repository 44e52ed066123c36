"""Writing result tables.

Executors write their partitions in parallel; nothing passes through the
driver.  Parquet is the default; CSV is written with a header row, UTF-8,
for spreadsheet users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None, mode: str = "overwrite",
                dynamic: bool = False) -> str:
    """Write ``df`` to ``path`` and return the path.

    ``dynamic=True`` overwrites only the partitions present in ``df``.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).option("encoding", "UTF-8").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: str | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
