"""Each year's most unusual outbreak: a block of neighbouring cells and weeks with far more fires than usual.

Fires are first counted per cell and week, so the search depends on the size
of the burned area and not on the number of fires.  Chance is measured by
shuffling the weeks among a year's fires many times; a shuffle keeps the fires
of each cell and of each week, so only those totals travel to the tasks that
share the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.calendar import iso_week, iso_year
from emberlens.operators.cells import grid_cell

WEEKS = 53
BLOCK = ("iso_year int, min_cell_x int, min_cell_y int, width int, first_week int, weeks int, "
         "fire_count long, expected double, score double")


def scan_score(count: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log-likelihood ratio of ``count`` fires where ``expected`` were due; 0 where there are not more."""
    rest = total - count
    with np.errstate(divide="ignore", invalid="ignore"):
        score = count * np.log(count / expected) + np.where(rest > 0, rest * np.log(rest / (total - expected)), 0.0)
    return np.where(count > expected, score, 0.0)


class Area:
    """The burned cells of a year on a grid without its wide empty stretches.

    Empty lines between two burned ones are cut to what keeps them out of each
    other's blocks.  ``xs`` and ``ys`` are the true coordinates of the grid's lines.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, widest: int, longest: int):
        self.widest, self.longest = widest, longest
        column, self.xs = self._lines(x)
        row, self.ys = self._lines(y)
        self.place = column * len(self.ys) + row

    def _lines(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        burned = np.unique(values)
        at = self.widest - 1 + np.append(0, np.cumsum(np.minimum(np.diff(burned), self.widest)))
        line = np.arange(at[-1] + self.widest)
        following = np.minimum(np.searchsorted(at, line), len(at) - 1)
        return at[np.searchsorted(burned, values)], burned[following] - at[following] + line

    def blocks(self, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Width, weeks, fires by first line and first week, and the cells' fires in all weeks, for all blocks.

        ``counts`` has a row per cell and a column per week.
        """
        shape = len(self.xs), len(self.ys)
        sums = np.zeros((shape[0] + 1, shape[1] + 1, WEEKS + 1), np.int32)
        inner = np.zeros((shape[0] * shape[1], WEEKS), np.int32)
        inner[self.place] = counts
        sums[1:, 1:, 1:] = inner.reshape(*shape, WEEKS)
        for axis in range(3):
            np.cumsum(sums, axis=axis, out=sums)
        for width in range(1, self.widest + 1):
            strips = sums[width:] - sums[:-width]
            squares = strips[:, width:] - strips[:, :-width]
            for weeks in range(1, self.longest + 1):
                yield width, weeks, squares[:, :, weeks:] - squares[:, :, :-weeks], squares[:, :, -1]


def span_totals(by_week: np.ndarray, weeks: int) -> np.ndarray:
    """Fires in every run of so many weeks."""
    sums = np.append(0, np.cumsum(by_week))
    return sums[weeks:] - sums[:-weeks]


def best_block(area: Area, counts: np.ndarray) -> tuple | None:
    """The block with the highest score, as in ``BLOCK`` from ``min_cell_x`` on.

    Ties go to the smaller width, fewer weeks, the earlier week, then the smaller coordinates.
    """
    total, by_week = int(counts.sum()), counts.sum(axis=0)
    best, top = None, 0.0
    for width, weeks, fires, everywhen in area.blocks(counts):
        week, column, row = np.nonzero(fires.transpose(2, 0, 1))
        count = fires[column, row, week].astype(np.int64)
        expected = everywhen[column, row] * span_totals(by_week, weeks)[week] / total
        score = scan_score(count, expected, total)
        i = int(np.argmax(score))
        if score[i] > top:
            top = float(score[i])
            best = (int(area.xs[column[i]]), int(area.ys[row[i]]), width, int(week[i]) + 1, weeks,
                    int(count[i]), float(expected[i]), top)
    return best


def highest_expected(score: float, total: int, enough: float) -> np.ndarray:
    """For 1, 2, ... fires, the highest expectation at which they still reach ``score``, up to one of ``enough``."""
    size = 64
    while True:
        count = np.arange(1, min(size, total) + 1)
        low, high = np.zeros(len(count)), count.astype(np.float64)
        for _ in range(60):
            middle = (low + high) / 2
            # Equal scores count as reached, whatever their last digits.
            reached = scan_score(count, middle, total) >= score * (1 - 1e-12)
            low, high = np.where(reached, middle, low), np.where(reached, high, middle)
        if low[-1] >= enough or size >= total:
            return low
        size *= 2


def needed_counts(area: Area, counts: np.ndarray, score: float) -> list[np.ndarray]:
    """How many fires each block needs for ``score``, in the order of ``Area.blocks``.

    This holds for all shuffles of ``counts``, since they share the totals of cells and weeks.
    """
    total, by_week = int(counts.sum()), counts.sum(axis=0)
    *_, (_, weeks, _, everywhen) = area.blocks(counts)
    limits = highest_expected(score, total, everywhen.max() * span_totals(by_week, weeks).max() / total)
    return [(np.searchsorted(limits, everywhen[:, :, None] * span_totals(by_week, weeks) / total) + 1).astype(np.int32)
            for _, weeks, _, everywhen in area.blocks(counts)]


def shuffled(random: np.random.Generator, by_cell: np.ndarray, by_week: np.ndarray) -> np.ndarray:
    """Fires per cell and week after shuffling the weeks among all fires."""
    if by_cell.sum() <= len(by_cell) * WEEKS:
        week = random.permutation(np.repeat(np.arange(WEEKS), by_week))
        cell = np.repeat(np.arange(len(by_cell)), by_cell)
        return np.bincount(cell * WEEKS + week, minlength=len(by_cell) * WEEKS).reshape(-1, WEEKS)
    # With more fires than places to put them, draw the counts of each week instead of moving every fire.
    left, counts = by_cell.copy(), np.zeros((len(by_cell), WEEKS), np.int64)
    for week, fires in enumerate(by_week.tolist()):
        counts[:, week] = random.multivariate_hypergeometric(left, fires, method="marginals")
        left -= counts[:, week]
    return counts


def reaches(area: Area, counts: np.ndarray, needed: list[np.ndarray]) -> bool:
    """Whether any block has as many fires as it needs."""
    return any((fires >= least).any() for (_, _, fires, _), least in zip(area.blocks(counts), needed))


def burning_outbreaks(fires: DataFrame, widest: int = 5, longest: int = 4, replicas: int = 999, seed: int = 1) -> DataFrame:
    """The highest-scoring block of each ISO year and how often chance does as well.

    A block is a square of up to ``widest`` cells a side over up to ``longest``
    consecutive weeks.  ``expected`` is what the block's cells and weeks explain
    on their own.  ``p_value`` is the share of years with a block at least as
    high, among ``replicas`` shuffled ones and the true one.  Years in which no
    block has more fires than expected give no row.  A year may have up to 10^9
    fires; a task needs about 100 bytes for each cell of the grid and week.
    """
    counts = fires.groupBy(iso_year("acq_date").alias("iso_year"), *grid_cell(), iso_week("acq_date").alias("week")).count()
    years = counts.groupBy("iso_year").agg(F.sort_array(F.collect_list(F.struct("cell_x", "cell_y", "week", "count"))).alias("counts"))
    # Shuffles of one year that a task makes in a row.
    share = 64

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, rows in zip(batch["iso_year"], batch["counts"]):
                x, y, week, n = np.array([tuple(r.values()) for r in rows], np.int64).T
                cells, cell = np.unique(np.stack([x, y]), axis=1, return_inverse=True)
                table = np.zeros((cells.shape[1], WEEKS), np.int64)
                table[cell.ravel(), week - 1] = n
                best = best_block(Area(*cells, widest, longest), table)
                if best:
                    yield pd.DataFrame([(year, *best, *cells.tolist(), table.sum(axis=1).tolist(), table.sum(axis=0).tolist())])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                area = Area(np.asarray(row.x), np.asarray(row.y), widest, longest)
                by_cell, by_week = np.asarray(row.by_cell), np.asarray(row.by_week)
                random = np.random.default_rng([seed, row.iso_year, row.part])
                needed = needed_counts(area, shuffled(random, by_cell, by_week), row.score)
                high = sum(reaches(area, shuffled(random, by_cell, by_week), needed) for _ in range(row.part, replicas, parts))
                yield pd.DataFrame([(*row[:9], high)])

    parts = -(-replicas // share)
    found = years.mapInPandas(search, BLOCK + ", x array<long>, y array<long>, by_cell array<long>, by_week array<long>")
    tasks = int(fires.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, "iso_year", "part")
    block = [name.split()[0] for name in BLOCK.split(", ")]
    return (spread.mapInPandas(compare, BLOCK + ", high long").groupBy(*block)
            .agg(((F.sum("high") + 1) / (replicas + 1)).alias("p_value")))
