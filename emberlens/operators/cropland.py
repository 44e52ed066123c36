"""Cropland of counties from maturity rasters, and field records as a check of crop-fire labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.numeric import nan_to_null
from emberlens.operators.cells import grid_cell
from emberlens.operators.crops import CROPS, MATCH_WINDOW_DAYS
from emberlens.operators.spatial import CountyIndex

EARTH_RADIUS_KM = 6378.137


def county_cropland(cells: DataFrame, catalog: DataFrame, index: CountyIndex) -> DataFrame:
    """Per county, crop and year: ``crop_cells``, ``crop_km2`` and ``median_doy`` of its valid raster cells.

    A cell belongs to every county that its centre touches.  Rasters mostly share one
    grid, so each centre is looked up once, not once per crop and year.
    """
    grid = catalog.select("crop", "year", "x0", "y0", "dx", "dy")
    north = F.radians(F.col("y0") + F.col("px_row") * F.col("dy"))
    south = F.radians(F.col("y0") + (F.col("px_row") + 1) * F.col("dy"))
    area = EARTH_RADIUS_KM**2 * F.abs(F.radians("dx")) * F.abs(F.sin(north) - F.sin(south))
    placed = cells.where("valid").join(grid, ["crop", "year"]).select(
        "crop", "year", "value", area.alias("km2"),
        F.round(F.col("x0") + (F.col("px_col") + 0.5) * F.col("dx"), 6).alias("lon"),
        F.round(F.col("y0") + (F.col("px_row") + 0.5) * F.col("dy"), 6).alias("lat"))
    centres = index.join(placed.select("lon", "lat").distinct(), how="inner").select("lon", "lat", "county_id")
    keys = ["county_id", "crop", "year"]
    # A county has few different days, so the median needs no sort of its cells.
    days = placed.join(centres, ["lon", "lat"]).groupBy(*keys, "value").agg(F.count("*").alias("n"), F.sum("km2").alias("km2"))
    return days.groupBy(*keys).agg(F.sum("n").alias("crop_cells"), F.sum("km2").alias("crop_km2"),
                                   F.percentile("value", F.lit(0.5), F.col("n")).alias("median_doy"))


def with_crop_fires(cropland: DataFrame, fires: DataFrame, index: CountyIndex) -> DataFrame:
    """Add ``crop_fires`` and ``fire_density`` per 1,000 km2, from ``fires`` with ``crop`` and ``year``."""
    keys = ["county_id", "crop", "year"]
    counts = index.join(fires.where("crop is not null"), how="inner").groupBy(*keys).agg(F.count("*").alias("crop_fires"))
    filled = cropland.join(counts, keys, "left").withColumn("crop_fires", F.coalesce("crop_fires", F.lit(0)))
    return filled.withColumn("fire_density", F.try_divide("crop_fires", F.col("crop_km2") / 1000))


def field_days(records: DataFrame) -> DataFrame:
    """Per grid cell and year, the days on which each crop was found mature: ``maize_days`` and ``wheat_days``."""
    crop = F.lower(F.trim("crop"))
    usable = records.select(crop.alias("crop"), "maturity_date", nan_to_null("lon").alias("lon"), nan_to_null("lat").alias("lat")) \
        .where(F.col("crop").isin(*CROPS) & F.col("maturity_date").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    # Sets of days, so at most a year's worth however many records a cell has.
    return usable.groupBy(*grid_cell(), F.year("maturity_date").alias("year")).agg(
        *[F.collect_set(F.when(F.col("crop") == c, F.col("maturity_date"))).alias(f"{c}_days") for c in CROPS])


def expected_crop(window: int = MATCH_WINDOW_DAYS) -> Column:
    """The crop found mature nearest to ``acq_date``, 'other' beyond ``window`` days, null if both are equally near."""
    maize, wheat = (F.array_min(F.transform(f"{c}_days", lambda day: F.abs(F.date_diff("acq_date", day)))) for c in CROPS)
    nearest = F.least(maize, wheat)
    return F.when(nearest > window, "other").when(maize.eqNullSafe(wheat), None).when(nearest == maize, "maize").otherwise("wheat")


def classifier_accuracy(classified: DataFrame, records: DataFrame) -> DataFrame:
    """Fires per classifier, crop expected from field records and crop assigned, and their share of the expected.

    ``classified`` has ``acq_date``, ``year``, ``lon``, ``lat`` and both labels,
    ``fire_type`` and ``burn_type``.  Fires without a record in their cell and year are left out.
    """
    def crop(label: str) -> Column:
        found = F.regexp_extract(label, "^(maize|wheat)_", 1)
        return F.when(found == "", "other").otherwise(found)

    fires = classified.groupBy(*grid_cell(), "year", "acq_date", crop("fire_type").alias("maize_first"),
                               crop("burn_type").alias("wheat_first")).agg(F.count("*").alias("n"))
    judged = fires.join(field_days(records), ["cell_x", "cell_y", "year"]).withColumn("expected", expected_crop())
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("classifier"), F.col(c).alias("assigned")) for c in ("maize_first", "wheat_first")]))
    counts = judged.where("expected is not null").select("expected", "n", each.alias("e")).groupBy(
        "e.classifier", "expected", "e.assigned").agg(F.sum("n").alias("fire_count"))
    totals = counts.groupBy("classifier", "expected").agg(F.sum("fire_count").alias("total"))
    return counts.join(totals, ["classifier", "expected"]).select(
        "classifier", "expected", "assigned", "fire_count", (F.col("fire_count") / F.col("total")).alias("share"))
