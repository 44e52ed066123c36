"""Fire density by distance, and the number of burned places from mergeable daily summaries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.operators.one_row import with_one_row

EARTH_RADIUS_KM = 6378.137
# Registers of a place sketch, as a power of two: a standard error of about 0.7 percent.
SKETCH_SIZE = 14
# Fires whose weights are summed together, side of the blocks of cells that hold the sums, and weights worked out at once.
POINTS, BLOCK, AT_ONCE = 200_000, 256, 500_000


def _group_bounds(*keys: np.ndarray) -> list[int]:
    """Where each group of equal neighbouring keys starts, and the number of rows at the end."""
    new = np.logical_or.reduce([np.diff(k) != 0 for k in keys])
    return [0, *(np.flatnonzero(new) + 1).tolist(), len(keys[0])] if len(keys[0]) else [0]


def _spread(lon: np.ndarray, lat: np.ndarray, cell: float, reach_km: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Cell numbers and summed weights of points, each of which has a weight of 1."""
    high = int(math.degrees(reach_km / EARTH_RADIUS_KM) / cell) + 1
    # Degrees of longitude that the reach spans at each latitude; all of them around a pole.
    turn = np.arcsin(np.minimum(1.0, math.sin(reach_km / EARTH_RADIUS_KM) / np.cos(np.radians(lat))))
    wide = np.abs((np.degrees(turn) / cell).astype(np.int64) + 1)
    x0, y0 = np.floor(lon / cell).astype(np.int64), np.floor(lat / cell).astype(np.int64)
    order = np.lexsort((y0 // BLOCK, x0 // BLOCK, wide))
    lon, lat, wide, x0, y0 = (v[order] for v in (lon, lat, wide, x0, y0))
    for first, stop in pairwise(_group_bounds(wide, x0 // BLOCK, y0 // BLOCK)):
        reach = int(wide[first])
        dy, dx = np.arange(-high, high + 1), np.arange(-reach, reach + 1)
        left, low = int(x0[first:stop].min()) - reach, int(y0[first:stop].min()) - high
        width, height = int(x0[first:stop].max()) + reach - left + 1, int(y0[first:stop].max()) + high - low + 1
        total, step = np.zeros(width * height), max(1, AT_ONCE // (len(dx) * len(dy)))
        for at in range(first, stop, step):
            own = slice(at, min(at + step, stop))
            x, y = x0[own, None] + dx, y0[own, None] + dy
            north, south = np.radians(lat[own, None]), np.radians((y + 0.5) * cell)
            tall = np.sin((south - north) / 2) ** 2
            across = np.sin(np.radians((x + 0.5) * cell - lon[own, None]) / 2) ** 2
            half = tall[:, :, None] + (np.cos(north) * np.cos(south))[:, :, None] * across[:, None, :]
            weight = np.maximum(1 - (2 * EARTH_RADIUS_KM / reach_km * np.arcsin(np.sqrt(np.minimum(half, 1)))) ** 2, 0)
            weight /= weight.sum(axis=(1, 2), keepdims=True)
            place = ((y - low) * width)[:, :, None] + (x - left)[:, None, :]
            total += np.bincount(place.ravel(), weight.ravel(), len(total))
        reached = np.flatnonzero(total)
        yield reached % width + left, reached // width + low, total[reached]


def density_surface(fires: DataFrame, cell: float = 0.05, reach_km: float = 20.0) -> DataFrame:
    """``cell_x``, ``cell_y``, ``fires`` and ``mean_annual``: every fire spread over the cells around it.

    A fire gives a weight of 1 to all cells whose centre is nearer than ``reach_km``, in
    proportion to 1 - (distance / reach)².  Each task sums the weights of many fires by
    cell before the shuffle, so that carries cells and not fires.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> Iterator[pa.RecordBatch]:
            points = np.concatenate(held, axis=1)
            points = points[:, np.isfinite(points).all(axis=0)]
            for x, y, weight in _spread(*points, cell, reach_km):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)), pa.array(y.astype(np.int32)), pa.array(weight)],
                                                 ["cell_x", "cell_y", "weight"])

        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("lon", "lat")]))
            if sum(h.shape[1] for h in held) >= POINTS:
                yield from summed()
                held.clear()
        if held:
            yield from summed()

    years = fires.agg(F.countDistinct("year").alias("n_years"))
    shares = fires.select("lon", "lat").mapInArrow(spread, "cell_x int, cell_y int, weight double")
    surface = shares.groupBy("cell_x", "cell_y").agg(F.sum("weight").alias("fires"))
    return with_one_row(surface, years).select("cell_x", "cell_y", "fires", F.try_divide("fires", "n_years").alias("mean_annual"))


def daily_place_sketches(fires: DataFrame, per_degree: int = 64) -> DataFrame:
    """``acq_date`` and ``places``: a sketch of the different places that burned on each date."""
    place = F.concat_ws(",", *[F.floor(F.col(c) * per_degree).cast("long") for c in ("lon", "lat")])
    return fires.groupBy("acq_date").agg(F.hll_sketch_agg(place, SKETCH_SIZE).alias("places"))


def burned_places(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row with the estimated number of different places that burned from one day to another, both included."""
    chosen = sketches.where(F.col("acq_date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("places")), F.lit(0)).cast("double").alias("burned_places"))


def burned_places_by_range(sketches: DataFrame, first_year: int = 2010, last_year: int = 2019) -> DataFrame:
    """``burned_places`` for every pair of months ``first_month`` <= ``last_month``, 0 where nothing burned."""
    spark, months = sketches.sparkSession, 12 * (last_year - first_year + 1)
    number = (F.year("acq_date") - first_year) * 12 + F.month("acq_date") - 1
    monthly = sketches.groupBy(number.cast("long").alias("last")).agg(F.hll_union_agg("places").alias("places"))
    ranges = spark.range(months).select(F.col("id").alias("first")).withColumn("last", F.explode(F.sequence("first", F.lit(months - 1))))
    # From each first month on, a range is the one before it and one more month.
    growing = Window.partitionBy("first").orderBy("last").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.join(monthly, "last", "left").withColumn("places", F.hll_union_agg("places").over(growing))

    def label(month: str):
        return F.date_format(F.add_months(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.col(month).cast("int")), "yyyy-MM")

    return merged.select(label("first").alias("first_month"), label("last").alias("last_month"),
                         F.coalesce(F.hll_sketch_estimate("places"), F.lit(0)).cast("double").alias("burned_places"))
