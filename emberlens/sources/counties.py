"""County boundary polygons: ring validation and bounding boxes.

Rings that do not close are closed by repeating the first vertex.  A ring
with fewer than four vertices after closing cannot bound an area; it is
removed from the geometry and reported in the ring quarantine.  When a
part loses its outer ring the whole part is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.geo import close_ring

MIN_RING_VERTICES = 4

BOUNDARY_COLUMNS = [
    "county_id", "province", "county", "geometry", "min_lon", "min_lat", "max_lon",
    "max_lat", "n_parts", "n_holes",
]


def _closed_geometry(df: DataFrame) -> DataFrame:
    return df.withColumn("geometry", F.transform(
        F.coalesce("geometry", F.array().cast("array<array<array<array<double>>>>")),
        lambda part: F.transform(part, close_ring)))


def _ring_ok(ring):
    return F.size(ring) >= MIN_RING_VERTICES


def county_boundaries(counties: DataFrame) -> DataFrame:
    """One row per county id with validated rings, bounding box and counts."""
    ok = _ring_ok
    g = _closed_geometry(counties).withColumn(
        "geometry",
        F.filter(F.transform("geometry", lambda part: F.when(ok(F.get(part, F.lit(0))), F.filter(part, ok))
                             .otherwise(F.array().cast("array<array<array<double>>>"))),
                 lambda part: F.size(part) > 0))
    vertices = F.flatten(F.flatten(F.col("geometry")))
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    return g.select(
        "county_id", "province", "county", "geometry",
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
        F.size("geometry").cast("int").alias("n_parts"),
        F.aggregate("geometry", F.lit(0), lambda n, part: n + F.size(part) - 1).alias("n_holes"),
    )


def rejected_rings(counties: DataFrame) -> DataFrame:
    """Rings with too few vertices: county, part and ring index, vertex count; a part without rings has no ring index."""
    rings = (_closed_geometry(counties)
             .select("county_id", F.posexplode("geometry").alias("part", "rings"))
             .select("county_id", "part", F.posexplode_outer("rings").alias("ring", "vertices"))
             .withColumn("n_vertices", F.coalesce(F.array_size("vertices"), F.lit(0))))
    return rings.where(F.col("n_vertices") < MIN_RING_VERTICES).select(
        "county_id", "part", "ring", "n_vertices",
        F.lit("too_few_vertices").alias("reason"))


def counties_matching_province(counties: DataFrame, pattern: str,
                               column: str = "province_local") -> DataFrame:
    """Counties whose province name contains the regular expression ``pattern``.

    A missing province name never matches.
    """
    return counties.where(F.coalesce(F.col(column).rlike(pattern), F.lit(False)))
