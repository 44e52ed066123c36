"""Geometry as column expressions.

Polygons are stored as ``array<array<array<array<double>>>>``: parts, rings
(the first ring of a part is its outer boundary, later rings are holes),
vertices, ``[lon, lat]``.  Everything here is a built-in Spark expression
(higher-order functions over arrays), so it runs inside the JVM with no
Python on the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis in metres: the sphere radius of Web Mercator and of
# the spherical area formula.
EARTH_RADIUS_M = 6378137.0
EARTH_RADIUS_KM = 6378.137


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- projections ---------------------------------------------------------

def mercator_x(lon: Column | str) -> Column:
    """EPSG:4326 longitude (degrees) to EPSG:3857 x (metres)."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_c(lon))


def mercator_y(lat: Column | str) -> Column:
    """EPSG:4326 latitude (degrees) to EPSG:3857 y (metres)."""
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))


def mercator_lon(x: Column | str) -> Column:
    """EPSG:3857 x back to longitude in degrees."""
    return F.degrees(_c(x) / F.lit(EARTH_RADIUS_M))


def mercator_lat(y: Column | str) -> Column:
    """EPSG:3857 y back to latitude in degrees."""
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_c(y) / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))


# --- rings -----------------------------------------------------------------

def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last differs from it."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when(F.size(ring) == 0, ring) \
        .when((first[0] == last[0]) & (first[1] == last[1]), ring) \
        .otherwise(F.concat(ring, F.array(first)))


def ring_area_km2(ring: Column) -> Column:
    """Unsigned spherical area of a closed ring in km².

    ``|sum over edges (lon2 - lon1) * (2 + sin lat1 + sin lat2)| * R² / 2``
    with longitudes and latitudes in radians.
    """
    acc = F.aggregate(
        F.sequence(F.lit(1), F.size(ring) - 1),
        F.lit(0.0),
        lambda s, i: s + (F.radians(ring[i][0]) - F.radians(ring[i - 1][0]))
        * (F.lit(2.0) + F.sin(F.radians(ring[i - 1][1])) + F.sin(F.radians(ring[i][1]))),
    )
    return F.when(F.size(ring) < 2, F.lit(0.0)).otherwise(
        F.abs(acc) * F.lit(EARTH_RADIUS_KM ** 2 / 2.0))


def polygon_area_km2(geometry: Column | str) -> Column:
    """Area of a multipolygon: outer rings add, holes subtract, parts add."""
    g = _c(geometry)
    return F.aggregate(
        g, F.lit(0.0),
        lambda s, part: s + F.aggregate(
            F.sequence(F.lit(0), F.size(part) - 1), F.lit(0.0),
            lambda t, k: t + F.when(k == 0, ring_area_km2(part[k])).otherwise(-ring_area_km2(part[k]))),
    )


# --- point in polygon ----------------------------------------------------
#
# Each polygon part is reduced to an array of edges struct<ax, ay, bx, by>
# (all rings of the part together).  A horizontal ray from the point towards
# +x crosses edge (a, b) when the edge straddles the point's latitude,
# ``(ay > y) != (by > y)``, and the point lies left of it, which is
# ``(cross > 0) == (by > ay)`` with
# ``cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)``.  An odd number of
# crossings over the part's rings means inside its outer ring and outside
# its holes.  The point is on an edge when ``cross == 0`` inside the edge's
# bounding box.  No division is involved, so vertices shared by neighbouring
# polygons compare exactly.

def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])


def on_edges(parts: Column | str, x: Column | str, y: Column | str) -> Column:
    """True when the point lies on any edge of any part."""
    px, py = _c(x), _c(y)
    return F.exists(_c(parts), lambda edges: F.exists(edges, lambda e: (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))))


def inside_parts(parts: Column | str, x: Column | str, y: Column | str) -> Column:
    """True when the point is inside some part by the even-odd rule on its rings."""
    px, py = _c(x), _c(y)

    def crossing(e: Column) -> Column:
        return ((e["ay"] > py) != (e["by"] > py)) & ((_cross(e, px, py) > 0) == (e["by"] > e["ay"]))

    return F.exists(_c(parts), lambda edges: F.aggregate(
        edges, F.lit(0), lambda n, e: n + F.when(crossing(e), 1).otherwise(0)) % 2 == 1)
