"""The nearest fires to each report, found tile by tile.

Each date is cut into square tiles that also hold the fires just outside them.  Within a
tile a report first looks at the nine small cells around it.  Every fire outside them
is at least one cell away, so if enough fires are nearer than that, no other can displace
them; otherwise it looks again in cells twice as wide.  A report so finds its fires among a
few candidates, however dense they lie, and only the answers leave the task.  Reports whose
answer might lie beyond their tile are compared with all tiles of their date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.geo import EARTH_RADIUS_M
from emberlens.session import new_run_dir, shared_dir
from emberlens.sources.io import write_table

# Width of a tile in degrees, which divides 360, and of the strip around it whose fires it holds too.
TILE, STRIP = 2.0, 0.25
# Pairs of a place and a fire that a task compares at once.
PAIRS = 1 << 20
NEAR = "array<struct<distance_m: long, fire_id: long, day_gap: int>>"


def great_circle_m(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Distance on a sphere, in metres."""
    lon1, lat1, lon2, lat2 = (np.radians(c) for c in (lon1, lat1, lon2, lat2))
    half = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _beyond(lat: np.ndarray, east: np.ndarray | float, north: np.ndarray | float) -> np.ndarray:
    """A distance below which no point is that far apart in longitude (under 90 degrees) or latitude."""
    return EARTH_RADIUS_M * np.minimum(np.arcsin(np.cos(np.radians(lat)) * np.sin(np.radians(east))), np.radians(north)) - 1


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of places with about ``PAIRS`` candidates together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield slice(start, end)


def _best(places: tuple, fires: tuple, row: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` nearest fires to each place ``row`` among the ranges ``low`` to ``high`` of fires: place, fire, distance, rank."""
    (lon, lat), (fire_lon, fire_lat, fire_id) = places, fires
    for part in _blocks((high - low).sum(axis=1)):
        sizes = (high[part] - low[part]).ravel()
        ends = np.cumsum(sizes)
        fire = np.arange(sizes.sum()) + np.repeat(low[part].ravel() - ends + sizes, sizes)
        place = np.repeat(np.repeat(row[part], low.shape[1]), sizes)
        distance = np.floor(great_circle_m(lon[place], lat[place], fire_lon[fire], fire_lat[fire]) + 0.5).astype(np.int64)
        order = np.lexsort((fire_id[fire], distance, place))
        place, fire, distance = place[order], fire[order], distance[order]
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place))))
        yield tuple(c[rank < k] for c in (place, fire, distance, rank))


def nearest_points(places: tuple, fires: tuple, k: int, middle: float | None) -> tuple[np.ndarray, ...]:
    """Place, fire and distance of the ``k`` nearest of ``fires`` to each of ``places``, sorted by place and distance.

    Places are longitudes and latitudes, fires also have ids, which decide ties.  ``middle`` is
    the longitude that all of them surround; without it each place is compared with every fire.
    """
    lon, lat = places
    left, found = np.arange(len(lon)), []
    if middle is not None and len(left) and len(fires[0]) > k:
        x, fire_x = ((c - middle + 180) % 360 - 180 for c in (lon, fires[0]))
        west, south = min(x.min(), fire_x.min()), min(lat.min(), fires[1].min())
        span = max(x.max() - west, fire_x.max() - west, lat.max() - south, fires[1].max() - south)
        width = max(span / np.sqrt(len(fire_x)) / 4, 1e-4)
        while len(left) and width < min(span, 45):
            across = int(span / width) + 3
            cell = ((fires[1] - south) // width + 1) * across + (fire_x - west) // width + 1
            order = np.argsort(cell, kind="stable")
            own = ((lat[left] - south) // width + 1) * across + (x[left] - west) // width + 1
            rows = own[:, None] + np.array([-across, 0, across])
            low, high = np.searchsorted(cell[order], rows - 1, "left"), np.searchsorted(cell[order], rows + 1, "right")
            enough = (high - low).sum(axis=1) >= k
            sure = np.zeros(len(lon), bool)
            for place, fire, distance, rank in _best(places, tuple(c[order] for c in fires), left[enough], low[enough], high[enough], k):
                sure[place[(rank == k - 1) & (distance < _beyond(lat[place], width, width))]] = True
                found.append(tuple(c[sure[place]] for c in (place, order[fire], distance)))
            left = left[~sure[left]]
            width *= 2
    everything = np.zeros((len(left), 1), np.int64)
    found += [b[:3] for b in _best(places, fires, left, everything, everything + len(fires[0]), k)]
    place, fire, distance = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(place, kind="stable")
    return place[order], fire[order], distance[order]


def _answers(k: int, within: bool):
    """For the places and fires of one tile and date: each place's nearest fires, and whether no fire elsewhere can be nearer."""
    def answer(key: tuple, places: pa.Table, fires: pa.Table) -> pa.Table:
        _, tile_x, tile_y = (v.as_py() for v in key)
        lon, lat = (places[c].to_numpy() for c in ("lon", "lat"))
        points = tuple(fires[c].to_numpy() for c in ("fire_lon", "fire_lat", "fire_id"))
        middle = (tile_x + 0.5) * TILE
        place, fire, distance = nearest_points((lon, lat), points, k, middle if within else None)
        ends = np.searchsorted(place, np.arange(len(lon) + 1))
        sure = np.zeros(len(lon), bool)
        if within:
            reach = TILE / 2 + STRIP
            edge = _beyond(lat, reach - abs((lon - middle + 180) % 360 - 180), reach - abs(lat - (tile_y + 0.5) * TILE))
            full = np.flatnonzero(np.diff(ends) == k)
            sure[full] = distance[ends[full + 1] - 1] < edge[full]
        gap = fires["acq_date"].cast(pa.int32()).to_numpy()[fire] - places["obs_date"].cast(pa.int32()).to_numpy()[place]
        near = pa.StructArray.from_arrays([pa.array(distance), pa.array(points[2][fire]), pa.array(gap.astype(np.int32))], ["distance_m", "fire_id", "day_gap"])
        return pa.table({"obs_date": places["obs_date"], "lon": places["lon"], "lat": places["lat"],
                         "near": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), near), "sure": pa.array(sure)})
    return answer


def _tiles(lon: str, lat: str, strip: float = 0.0) -> tuple[Column, Column]:
    """The columns and the rows of tiles that hold a point, or come within ``strip`` of it."""
    sides = (-strip, strip)
    return (F.array_distinct(F.array(*[F.pmod(F.floor((F.col(lon) + s) / TILE), F.lit(int(360 / TILE))).cast("int") for s in sides])),
            F.array_distinct(F.array(*[F.floor((F.col(lat) + s) / TILE).cast("int") for s in sides])))


def _tiled(rows: DataFrame, tiles: tuple[Column, Column]) -> DataFrame:
    return rows.withColumn("tile_x", F.explode(tiles[0])).withColumn("tile_y", F.explode(tiles[1]))


def _search(places: DataFrame, fires: DataFrame, k: int, within: bool) -> DataFrame:
    schema = f"obs_date date, lon double, lat double, near {NEAR}, sure boolean"
    return places.groupBy("obs_date", "tile_x", "tile_y").cogroup(fires.groupBy("day", "tile_x", "tile_y")).applyInArrow(_answers(k, within), schema)


def nearest_fires(reports: DataFrame, fires: DataFrame, k: int = 3, days: int = 1) -> DataFrame:
    """``report_id``, ``rank``, ``fire_id``, ``distance_m`` and ``day_gap`` of the ``k`` nearest fires to each report.

    Candidates are the fires at most ``days`` before or after the report's date, at any
    distance.  Distances are whole metres; ties go to the smaller fire id.  Reports
    of one date and place are answered once, and of many fires at one point and date
    only the ``k`` smallest ids can matter, so a place with very many rows stays small.
    """
    spark = reports.sparkSession
    shared_dir(spark)

    def around(day: str) -> Column:
        return F.explode(F.sequence(F.date_sub(day, days), F.date_add(day, days)))

    point = Window.partitionBy("acq_date", "lon", "lat").orderBy("fire_id")
    dates = reports.select("obs_date").distinct().select(around("obs_date").alias("acq_date")).distinct()
    points = (fires.select("fire_id", "acq_date", "lon", "lat").join(F.broadcast(dates), "acq_date", "left_semi")
              .withColumn("_n", F.row_number().over(point)).where(F.col("_n") <= k)
              .select("fire_id", "acq_date", F.col("lon").alias("fire_lon"), F.col("lat").alias("fire_lat")).checkpoint()
              .withColumn("day", around("acq_date")))
    places = reports.select("obs_date", "lon", "lat").distinct()
    found = _search(_tiled(places, _tiles("lon", "lat")), _tiled(points, _tiles("fire_lon", "fire_lat", STRIP)), k, within=True)
    found = spark.read.parquet(write_table(found, new_run_dir(spark, "nearest_in_tile")))
    # What is left has few fires around it on its dates.
    placed = _tiled(points, _tiles("fire_lon", "fire_lat"))
    left = found.where("not sure").select("obs_date", "lon", "lat")
    left = left.join(placed.select(F.col("day").alias("obs_date"), *[F.col(c).alias(c) for c in ("tile_x", "tile_y")]).distinct(), "obs_date")
    far = _search(left, placed, k, within=False).groupBy("obs_date", "lon", "lat").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    answers = found.where("sure").select("obs_date", "lon", "lat", "near").union(far)
    return reports.join(answers, ["obs_date", "lon", "lat"]).select("report_id", F.posexplode("near").alias("rank", "fire")).select(
        "report_id", (F.col("rank") + 1).alias("rank"), "fire.fire_id", "fire.distance_m", "fire.day_gap")
