"""Crop-maturity rasters stored as pixel rows.

Each raster file contributes one row per pixel row: grid metadata plus
``pixels``, the band-1 values of that row (the crop's maturity day of
year).  Crop and year appear only in the file name.  The catalog keeps one
file per (crop, year); the cells view explodes the kept files into one row
per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.numeric import nan_to_null

GRID_COLUMNS = ["x0", "y0", "dx", "dy", "width", "height", "srid", "nodata"]
CATALOG_COLUMNS = ["crop", "year", "path"] + GRID_COLUMNS

# Valid maturity days lie in (0, 366]; 0, 65535, -9999 and NaN mark no crop
# or no data.
MATURITY_MIN_EXCLUSIVE = 0.0
MATURITY_MAX = 366.0


def crop_from_path(path) -> F.Column:
    """'maize' or 'wheat' from '_Maize_' / '_Wheat_' in the file name."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"_(Maize|Wheat)_", 1))


def year_from_path(path) -> F.Column:
    """The four digits after '_MA_' in the file name."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"_MA_(\d{4})", 1).cast("int")


def raster_catalog(rasters: DataFrame) -> DataFrame:
    """One row per (crop, year): the smallest path in code-point order.

    Reads only the path and grid columns; the aggregation is partial per
    task, so the shuffle carries one row per file and task at most.
    """
    p = F.col("path")
    named = rasters.select(p, *GRID_COLUMNS).withColumns(
        {"crop": crop_from_path(p), "year": year_from_path(p)}) \
        .where((F.col("crop") != "") & F.col("year").isNotNull())
    best = F.min(F.struct(p.alias("path"), *[F.col(c) for c in GRID_COLUMNS])).alias("_k")
    return named.groupBy("crop", "year").agg(best).select("crop", "year", "_k.*")


def catalog_pixel_rows(rasters: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pixel rows of catalogued files only, one per (path, px_row).

    Repeated deliveries of a pixel row collapse.
    """
    kept = catalog.select("path", "crop", "year")
    rows = rasters.select("path", "px_row", "pixels").join(kept, "path", "inner")
    return rows.dropDuplicates(["path", "px_row"])


def valid_maturity(value) -> F.Column:
    """True when a cell holds a maturity day in (0, 366]."""
    return F.coalesce((value > MATURITY_MIN_EXCLUSIVE) & (value <= MATURITY_MAX), F.lit(False))


def raster_cells(rasters: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per cell of each catalogued raster with its raw value.

    NaN becomes NULL; 0, 65535, -9999 and other values stay as stored.
    """
    rows = catalog_pixel_rows(rasters, catalog)
    cells = rows.select("crop", "year", "px_row",
                        F.posexplode("pixels").alias("px_col", "value"))
    value = nan_to_null("value")
    return cells.select("crop", "year", "px_row", F.col("px_col").cast("int"),
                        value.alias("value"), valid_maturity(value).alias("valid"))
