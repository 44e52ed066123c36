"""Crop-burning classification from maturity rasters.

A fire is a crop fire when it burns within 30 days of the crop's maturity
day found under it in that year's raster.  The cell under a fire is
``px_col = floor((lon - x0) / dx)``, ``px_row = floor((lat - y0) / dy)``
(``dy`` is negative, row 0 is the north edge); off the grid there is no
value.

Lookup plan.  Fires are attached to the catalog row of their year with a
broadcast join (the catalog has one row per crop and year).  They are then
joined with the pixel rows of the catalogued rasters on (path, px_row).  Spark
picks the join from the sizes it measures and splits the partition of a hot
row; fires off the grid get keys of their own, so they do not pile up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.numeric import nan_to_null, percent
from emberlens.sources.rasters import catalog_pixel_rows, raster_catalog, valid_maturity

CROPS = ("maize", "wheat")
MATCH_WINDOW_DAYS = 30

# Class labels of the maize-first classifier and of the wheat-first classifier.
MAIZE_FIRST_LABELS = ("maize_burn", "wheat_burn", "other")
WHEAT_FIRST_LABELS = ("wheat_burning", "maize_burning", "non-crop")
AGRI_CLASSES = ("agri_fire", "other_fire")


@dataclass
class RasterLookup:
    """The catalog of maturity rasters and their pixel rows."""

    catalog: DataFrame
    pixel_rows: DataFrame

    @classmethod
    def build(cls, rasters: DataFrame) -> RasterLookup:
        catalog = raster_catalog(rasters)
        return cls(catalog, catalog_pixel_rows(rasters, catalog))

    def attach(self, points: DataFrame, crop: str, prefix: str | None = None) -> DataFrame:
        """Add ``<prefix>_has_raster``, ``<prefix>_on_grid`` and ``<prefix>_value``.

        ``points`` needs ``year``, ``lon`` and ``lat``.  The value is the raw
        cell value with NaN as NULL.
        """
        p = prefix or crop
        path, row, col = f"_{p}_path", f"_{p}_row", f"_{p}_col"
        # At most one catalog row per year for one crop: bounded by the years.
        cat = self.catalog.where(F.col("crop") == crop).select(
            "year", F.col("path").alias(path), F.col("x0").alias("_x0"), F.col("y0").alias("_y0"),
            F.col("dx").alias("_dx"), F.col("dy").alias("_dy"),
            F.col("width").alias("_w"), F.col("height").alias("_h"))
        pts = points.join(F.broadcast(cat), "year", "left")
        c = F.floor((F.col("lon") - F.col("_x0")) / F.col("_dx"))
        r = F.floor((F.col("lat") - F.col("_y0")) / F.col("_dy"))
        on_grid = F.coalesce(c.between(0, F.col("_w") - 1) & r.between(0, F.col("_h") - 1),
                             F.lit(False))
        pts = pts.withColumns({
            f"{p}_has_raster": F.col(path).isNotNull(),
            path: F.coalesce(path, F.lit("")),
            f"{p}_on_grid": on_grid,
            # Rows of rasters count from 0: negative ones match nothing.
            row: F.when(on_grid, r.cast("int")).otherwise(-1 - F.pmod(F.hash("lon", "lat"), F.lit(1 << 20))),
            col: F.when(on_grid, c.cast("int")),
        }).drop("_x0", "_y0", "_dx", "_dy", "_w", "_h")
        rows = self.pixel_rows.where(F.col("crop") == crop).select(
            F.col("path").alias(path), F.col("px_row").alias(row), "pixels")
        j = pts.join(rows, [path, row], "left")
        j = j.withColumn(f"{p}_value", nan_to_null(F.element_at("pixels", F.col(col) + 1))).drop("pixels")
        return j.drop(path, row, col)


def _within(doy: Column, value: Column, window: int) -> Column:
    return F.coalesce((value >= doy - window) & (value <= doy + window), F.lit(False))


_LOOKED_UP = ("maize_has_raster", "wheat_has_raster", "maize_on_grid", "wheat_on_grid")


def _with_maize_first(f: DataFrame, window: int) -> DataFrame:
    """Add ``fire_type`` to fires with both crops attached; values become NULL when either raster is missing."""
    both = F.col("maize_has_raster") & F.col("wheat_has_raster")
    f = f.withColumns({"maize_value": F.when(both, F.col("maize_value")),
                       "wheat_value": F.when(both, F.col("wheat_value"))})
    doy = F.col("doy")
    label = (F.when(_within(doy, F.col("maize_value"), window), MAIZE_FIRST_LABELS[0])
             .when(_within(doy, F.col("wheat_value"), window), MAIZE_FIRST_LABELS[1])
             .otherwise(MAIZE_FIRST_LABELS[2]))
    return f.withColumn("fire_type", label)


def _with_wheat_first(f: DataFrame, window: int) -> DataFrame:
    """Add ``maize_doy``, ``wheat_doy`` and ``burn_type`` to fires with both crops attached."""
    f = f.withColumns({
        "maize_doy": F.when(valid_maturity(F.col("maize_value")), F.col("maize_value")),
        "wheat_doy": F.when(valid_maturity(F.col("wheat_value")), F.col("wheat_value")),
    })
    doy = F.col("doy")
    label = (F.when(_within(doy, F.col("wheat_doy"), window), WHEAT_FIRST_LABELS[0])
             .when(_within(doy, F.col("maize_doy"), window), WHEAT_FIRST_LABELS[1])
             .otherwise(WHEAT_FIRST_LABELS[2]))
    return f.withColumn("burn_type", label)


def classify_maize_first(fires: DataFrame, lookup: RasterLookup,
                         window: int = MATCH_WINDOW_DAYS) -> DataFrame:
    """Raw maize and wheat values under each fire; maize wins when both match.

    Raw values are used as stored (0 matches days 1-30); when either crop
    lacks a raster for the year, both values are NULL.  Adds
    ``maize_value``, ``wheat_value`` and ``fire_type``.
    """
    f = lookup.attach(lookup.attach(fires, "maize"), "wheat")
    return _with_maize_first(f, window).drop(*_LOOKED_UP)


def classify_wheat_first(fires: DataFrame, lookup: RasterLookup,
                         window: int = MATCH_WINDOW_DAYS) -> DataFrame:
    """Valid maturity days under each fire; wheat wins when both match.

    Cells outside (0, 366] count as no crop, and a missing raster affects
    only its own crop.  Adds ``maize_doy``, ``wheat_doy`` and ``burn_type``.
    """
    f = lookup.attach(lookup.attach(fires, "maize"), "wheat")
    return _with_wheat_first(f, window).drop(*_LOOKED_UP, "maize_value", "wheat_value")


def classify_both(fires: DataFrame, lookup: RasterLookup, window: int = MATCH_WINDOW_DAYS) -> DataFrame:
    """``fire_type`` and ``burn_type`` of both classifiers, from one look at each crop's rasters."""
    f = lookup.attach(lookup.attach(fires, "maize"), "wheat")
    # Maize first blanks values that wheat first still needs, so it comes last.
    return _with_maize_first(_with_wheat_first(f, window), window).select(*fires.columns, "fire_type", "burn_type")


def raster_coverage_check(fires: DataFrame, lookup: RasterLookup) -> DataFrame:
    """Per catalogued (crop, year): fires of the year, on the grid, on valid cells."""
    f = lookup.attach(lookup.attach(fires.select("year", "lon", "lat"), "maize"), "wheat")
    per_crop = F.explode(F.array(*[
        F.struct(F.lit(c).alias("crop"), F.col(f"{c}_has_raster").alias("has"),
                 F.col(f"{c}_on_grid").alias("on_grid"),
                 valid_maturity(F.col(f"{c}_value")).alias("valid")) for c in CROPS]))
    long = f.select("year", per_crop.alias("e")).select("year", "e.*").where(F.col("has"))
    agg = long.groupBy("crop", "year").agg(
        F.count(F.lit(1)).alias("n_fires"), F.count_if("on_grid").alias("on_grid"),
        F.count_if("valid").alias("valid"))
    r = lookup.catalog.select("crop", "year").join(agg, ["crop", "year"], "left")
    n = F.coalesce("n_fires", F.lit(0)).cast("long")
    g = F.coalesce("on_grid", F.lit(0)).cast("long")
    return r.select("crop", "year", n.alias("n_fires"), g.alias("on_grid"),
                    F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
                    (n - g).alias("off_grid"))


def agri_class(fire_type: Column | str = "fire_type") -> Column:
    """'agri_fire' for maize or wheat burning, else 'other_fire'."""
    t = F.col(fire_type) if isinstance(fire_type, str) else fire_type
    return F.when(F.coalesce(t.isin(list(MAIZE_FIRST_LABELS[:2])), F.lit(False)), AGRI_CLASSES[0]) \
        .otherwise(AGRI_CLASSES[1])


def with_agri_class(classified: DataFrame) -> DataFrame:
    return classified.withColumn("agri_class", agri_class("fire_type"))


def fire_type_counts(classified: DataFrame) -> DataFrame:
    return (classified.groupBy("fire_type").agg(F.count(F.lit(1)).alias("fire_count"))
            .orderBy(F.desc("fire_count"), F.asc("fire_type")))


def agri_share(classified_wheat_first: DataFrame) -> DataFrame:
    crop = F.col("burn_type").isin(list(WHEAT_FIRST_LABELS[:2]))
    r = classified_wheat_first.agg(F.count(F.lit(1)).alias("total_fires"),
                                   F.count_if(crop).alias("agri_fires"))
    return r.select("total_fires", "agri_fires", percent("agri_fires", "total_fires").alias("agri_pct"))


def month_type_matrix(classified: DataFrame) -> DataFrame:
    """Counts by month and three-way class; empty cells stay NULL."""
    labels = list(MAIZE_FIRST_LABELS)
    p = classified.groupBy("month").pivot("fire_type", labels).agg(F.count(F.lit(1)))
    return p.select("month", *[F.col(c).cast("long").alias(c) for c in labels])


def month_agri_matrix(classified: DataFrame) -> DataFrame:
    """Counts by month for agricultural and other fires, zero-filled."""
    c = agri_class("fire_type")
    return classified.groupBy("month").agg(
        *[F.count_if(c == lab).alias(lab) for lab in AGRI_CLASSES])


def month_intense_matrix(flagged: DataFrame) -> DataFrame:
    """As :func:`month_agri_matrix` over intense fires; months without any have no row."""
    return month_agri_matrix(flagged.where(F.col("intense")))


def points_by_class(flagged: DataFrame, intense_only: bool = False) -> DataFrame:
    f = flagged.where(F.col("intense")) if intense_only else flagged
    return f.select("fire_id", "fire_type", "lon", "lat")


def peak_day_crop_share(classified: DataFrame, days: DataFrame) -> DataFrame:
    """Crop-fire share on pollution peak days against other days.

    ``days`` is one row per date (a few thousand per decade); it is joined
    by date without a broadcast hint, so adaptive execution picks the plan.
    """
    j = classified.select("acq_date", "fire_type").join(
        days.select("acq_date", "is_peak"), "acq_date", "inner")
    crop = F.col("fire_type").isin(list(MAIZE_FIRST_LABELS[:2]))
    r = j.groupBy("is_peak").agg(F.count(F.lit(1)).alias("n_fires"),
                                 F.count_if(crop).alias("crop_fires"))
    return r.withColumn("crop_pct", percent("crop_fires", "n_fires"))
