"""Fire events: detections connected by links that are short in space and time.

Places are put together in square tiles, each with the neighbouring row and column of
places on one side, so that two neighbouring places always share a tile.  The fires of
a tile are reduced to one row per place and date, and a task finds what hangs together
among them: first spells, runs of dates at one place without a long gap, then the
spells of neighbouring places that come within the gap of each other.  Only spells
that lie in several tiles are left to connect across the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.operators.links import connected_sets, local_components
from emberlens.session import new_run_dir, shared_dir
from emberlens.sources.io import write_table

# Places along each side of a tile.
TILE = 32
NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def local_events(x: np.ndarray, y: np.ndarray, day: np.ndarray, fire_id: np.ndarray, gap_days: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest fire id of its spell, and of all that these rows connect with it."""
    order = np.lexsort((day, y, x))
    x, y, day = (c[order].astype(np.int64) for c in (x, y, day))
    # One number per place that leaves room for neighbours, and one per place and date in the same order.
    high, long = y.max() - y.min() + 3, day.max() - day.min() + 1
    place = (x - x.min() + 1) * high + y - y.min() + 1
    day -= day.min()
    starts = np.ones(len(x), bool)
    starts[1:] = (place[1:] != place[:-1]) | (day[1:] - day[:-1] >= gap_days)
    first = np.flatnonzero(starts)
    last_day = day[np.append(first[1:], len(x)) - 1]
    at, first_day = place[first], day[first]
    spell = np.minimum.reduceat(fire_id[order], first)
    a, b = [], []
    for dx, dy in NEIGHBOURS:
        # Of the spells at the other place, only the last that began by then can be near in time without being seen from there.
        other = at + dx * high + dy
        found = np.searchsorted(at * long + first_day, other * long + first_day, side="right") - 1
        near = (found >= 0) & (at[found] == other) & (first_day - last_day[found] < gap_days)
        a.append(np.flatnonzero(near))
        b.append(found[near])
    part = local_components(len(first), np.concatenate(a), np.concatenate(b))
    smallest = spell.copy()
    np.minimum.at(smallest, part, spell)
    row_spell = np.empty(len(x), np.int64)
    row_spell[order] = np.cumsum(starts) - 1
    return spell[row_spell], smallest[part][row_spell]


def _tiles(place: str) -> Column:
    """The tile of a place and, for the last place of a tile, the next one too."""
    return F.array_distinct(F.array(*[F.floor((F.col(place) + step) / TILE).cast("int") for step in (0, 1)]))


def event_days(fires: DataFrame, gap_days: int = 7) -> DataFrame:
    """One row per place and date with its figures and ``event_id``.

    ``fires`` need ``fire_id``, ``loc_x``, ``loc_y``, ``acq_date`` and ``frp``.  Two fires are
    linked when both place numbers differ by at most 1 and the dates by less than
    ``gap_days``; an event is everything that a chain of links connects, however long.
    Its id is its smallest fire id.
    """
    shared_dir(fires.sparkSession)

    def connect(tile: pa.Table) -> pa.Table:
        columns = [tile[c].to_numpy() for c in ("loc_x", "loc_y")] + [tile["acq_date"].cast(pa.int32()).to_numpy(), tile["fire_id"].to_numpy()]
        spell, part = local_events(*columns, gap_days)
        return tile.drop_columns(["fire_id"]).append_column("spell", pa.array(spell)).append_column("part", pa.array(part))

    place = ["tile_x", "tile_y", "loc_x", "loc_y", "acq_date"]
    # The tiles also bring the fires of a place together, so both groupings below need no shuffle of their own.
    tiled = fires.withColumn("tile_x", F.explode(_tiles("loc_x"))).withColumn("tile_y", F.explode(_tiles("loc_y"))).repartition("tile_x", "tile_y")
    days = tiled.groupBy(*place).agg(
        F.min("fire_id").alias("fire_id"), F.count("*").alias("fire_count"), F.sum("frp").alias("total_frp"), F.max("frp").alias("max_frp"))
    schema = "tile_x int, tile_y int, loc_x int, loc_y int, acq_date date, fire_count long, total_frp double, max_frp double, spell long, part long"
    parts = days.groupBy("tile_x", "tile_y").applyInArrow(connect, schema).checkpoint()
    shared = (F.size(_tiles("loc_x")) > 1) | (F.size(_tiles("loc_y")) > 1)
    events = connected_sets(parts.where(shared).select("spell", "part").distinct())
    # Read back from a table, whose size tells Spark whether it can be broadcast.
    events = fires.sparkSession.read.parquet(write_table(events, new_run_dir(fires.sparkSession, "connected_events")))
    own = (F.floor(F.col("loc_x") / TILE) == F.col("tile_x")) & (F.floor(F.col("loc_y") / TILE) == F.col("tile_y"))
    return parts.where(own).join(events, F.col("part") == F.col("id"), "left").select(
        "loc_x", "loc_y", "acq_date", "fire_count", "total_frp", "max_frp", F.coalesce("smallest", "part").alias("event_id"))


def fire_events(days: DataFrame) -> DataFrame:
    """One row per event: fires, first and last date, summed and largest FRP."""
    return days.groupBy("event_id").agg(
        F.sum("fire_count").alias("fire_count"), F.min("acq_date").alias("first_date"), F.max("acq_date").alias("last_date"),
        F.coalesce(F.sum("total_frp"), F.lit(0.0)).alias("total_frp"), F.max("max_frp").alias("max_frp"))
