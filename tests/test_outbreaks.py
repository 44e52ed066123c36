"""Outbreaks against a direct search over all blocks."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from emberlens.operators import outbreaks
from emberlens.plans import outlook_jobs

FIRES = "acq_date date, lon double, lat double"


def direct(cells: list[tuple[int, int, int]], widest: int = 5, longest: int = 4) -> tuple | None:
    """The best block of a year's fires, each given as cell and week, by trying every block that holds a fire."""
    total, best = len(cells), None
    by_cell, by_week = Counter(c[:2] for c in cells), Counter(c[2] for c in cells)
    seen = set()
    for x, y, week in set(cells):
        for width in range(1, widest + 1):
            for weeks in range(1, longest + 1):
                for left in range(x - width + 1, x + 1):
                    for low in range(y - width + 1, y + 1):
                        for first in range(max(1, week - weeks + 1), min(week, 54 - weeks) + 1):
                            seen.add((width, weeks, first, left, low))
    for width, weeks, first, left, low in sorted(seen):
        inside = [c for c in by_cell if left <= c[0] < left + width and low <= c[1] < low + width]
        c = sum(1 for x, y, week in cells if (x, y) in inside and first <= week < first + weeks)
        e = sum(by_cell[i] for i in inside) * sum(by_week[w] for w in range(first, first + weeks)) / total
        if c > e:
            score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0)
            if best is None or score > best[-1] + 1e-9:
                best = (left, low, width, first, weeks, c, e, score)
    return best


def rows(cells, year):
    return [(dt.date.fromisocalendar(year, week, 1 + i % 7), x / 4 + 0.1, y / 4 + 0.1) for i, (x, y, week) in enumerate(cells)]


def test_blocks_equal_a_direct_search_and_reruns_agree(spark):
    rng = random.Random(4)
    years = {}
    for year in (2011, 2012, 2013):
        # Cells far apart and on both sides of zero, so that empty stretches are cut.
        places = [(rng.choice([-40, 0, 3, 90]) + rng.randrange(4), rng.choice([-7, 0, 6, 200]) + rng.randrange(3)) for _ in range(9)]
        years[year] = [(*rng.choice(places), rng.choice([1, 2, 3, 14, 15, 50, 52])) for _ in range(25)]
    # One fire, or fires in one week only, are never more than expected.
    years |= {2014: [(5, 5, 9)], 2015: [(1, 1, 7), (2, 1, 7), (9, 9, 7)]}
    fires = spark.createDataFrame([r for year, cells in years.items() for r in rows(cells, year)], FIRES)
    found = {r.iso_year: r for r in outbreaks.burning_outbreaks(fires, replicas=40).collect()}
    expected = {year: best for year, cells in years.items() if (best := direct(cells))}
    assert set(found) == set(expected) == {2011, 2012, 2013}
    for year, best in expected.items():
        assert tuple(found[year])[1:7] == best[:5] + best[5:6]
        assert tuple(found[year])[7:9] == pytest.approx(best[6:])
    again = outbreaks.burning_outbreaks(fires.repartition(3), replicas=40).collect()
    assert {r.iso_year: r for r in again} == found


def test_a_planted_outbreak_stands_out_from_chance(spark):
    rng = random.Random(8)
    usual = [(rng.randrange(20), rng.randrange(20), rng.randrange(1, 53)) for _ in range(600)]
    planted = [(7 + i % 2, 11 + i // 2 % 2, 30 + i // 4 % 2) for i in range(40)]
    fires = spark.createDataFrame(rows(usual, 2016) + rows(usual + planted, 2017), FIRES)
    chance, outbreak = outbreaks.burning_outbreaks(fires, replicas=199).orderBy("iso_year").collect()
    assert tuple(outbreak)[:6] == (2017, 7, 11, 2, 30, 2) and outbreak.fire_count >= 40 and outbreak.p_value == 1 / 200
    assert chance.p_value > 0.01


def test_shuffles_keep_totals_and_needed_counts_are_exact():
    random_ = np.random.default_rng(3)
    for scale in (1, 400):
        by_cell = random_.integers(1, 5, 30) * scale
        by_week = np.bincount(random_.integers(0, 52, by_cell.sum()), minlength=outbreaks.WEEKS)
        area = outbreaks.Area(np.arange(30) % 6, np.arange(30) // 6 * 9, 5, 4)
        for _ in range(20):
            counts = outbreaks.shuffled(random_, by_cell, by_week)
            assert (counts.sum(axis=1) == by_cell).all() and (counts.sum(axis=0) == by_week).all()
            top = outbreaks.best_block(area, counts)[-1]
            for score, reached in ((top, True), (top * 1.0001, False)):
                needed = outbreaks.needed_counts(area, outbreaks.shuffled(random_, by_cell, by_week), score)
                assert outbreaks.reaches(area, counts, needed) == reached


def test_no_fires_give_no_outbreaks(spark):
    assert outbreaks.burning_outbreaks(spark.createDataFrame([], FIRES)).count() == 0


def test_job_gives_one_outbreak_a_year(spark, sf0001):
    found = outlook_jobs.burning_outbreaks(spark, sf0001).collect()
    assert len({r.iso_year for r in found}) == len(found) >= 10
    assert all(0 < r.p_value <= 1 and r.fire_count > r.expected for r in found)
