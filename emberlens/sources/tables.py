"""Raw table schemas and readers.

Raw inputs are read with an explicit schema, never by inference, so a
malformed export fails loudly instead of silently changing column types.
Tables live in one folder as ``<name>.parquet``; CSV exports with a header
(UTF-8, with or without a byte-order mark) are accepted through ``fmt="csv"``;
their columns are taken by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIRE_DETECTIONS_SCHEMA = T.StructType([
    T.StructField("fire_id", T.LongType()),
    T.StructField("acq_date", T.StringType()),
    T.StructField("acq_time", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("daynight", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("ten_day", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STRAW_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("admin_text", T.StringType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("pixel_count", T.IntegerType()),
    T.StructField("burn_area_ha", T.DoubleType()),
    T.StructField("land_cover", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

COUNTIES_SCHEMA = T.StructType([
    T.StructField("county_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("province_local", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("county_local", T.StringType()),
    T.StructField("geometry", GEOMETRY_TYPE),
])

MATURITY_RASTERS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("nodata", T.DoubleType()),
    T.StructField("px_row", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])

CROP_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("crop", T.StringType()),
    T.StructField("maturity_date", T.DateType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "fire_detections": FIRE_DETECTIONS_SCHEMA,
    "straw_reports": STRAW_REPORTS_SCHEMA,
    "counties": COUNTIES_SCHEMA,
    "maturity_rasters": MATURITY_RASTERS_SCHEMA,
    "crop_records": CROP_RECORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export whose header may order the columns differently or have more."""
    def reader():
        return spark.read.option("header", True).option("encoding", "UTF-8")

    header = [name.lstrip("\ufeff").strip().strip('"') for name in reader().csv(path).columns]
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    kinds = {field.name: field.dataType for field in schema}
    ordered = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in header])
    return reader().schema(ordered).csv(path).select(*schema.names)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        if name in ("counties", "maturity_rasters"):
            raise ValueError(f"{name} has nested columns; store it as parquet")
        return _read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from a folder of ``<name>.parquet`` files."""
    return read_table(spark, table_path(data_dir, name), name)
