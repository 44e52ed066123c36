"""Nearest fires, lasting level changes, density and burned places against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.operators import nearest, shifts, surface
from emberlens.plans import inputs, outlook_jobs
from emberlens.sources.reports import located_reports

RADIUS_M = 6378137.0


def metres(lon1, lat1, lon2, lat2):
    a, b, c, d = map(math.radians, (lat1, lat2, lat2 - lat1, lon2 - lon1))
    return 2 * RADIUS_M * math.asin(math.sqrt(math.sin(c / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(d / 2) ** 2))


def direct(reports, fires, k, days):
    rows = []
    for report, day, lon, lat in reports:
        near = sorted((round(metres(lon, lat, x, y)), f, (d - day).days) for f, d, x, y in fires if abs((d - day).days) <= days)
        rows += [(report, i + 1, f, m, gap) for i, (m, f, gap) in enumerate(near[:k])]
    return sorted(rows)


def check_nearest(spark, reports, fires, k=3, days=1):
    found = nearest.nearest_fires(spark.createDataFrame(reports, "report_id long, obs_date date, lon double, lat double"),
                                  spark.createDataFrame(fires, "fire_id long, acq_date date, lon double, lat double"), k, days)
    got, expected = sorted(tuple(r) for r in found.collect()), direct(reports, fires, k, days)
    assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in expected]
    assert all(abs(a[3] - b[3]) <= 1 for a, b in zip(got, expected))


def test_nearest_fires_equal_a_direct_search(spark):
    rng, start = random.Random(3), dt.date(2016, 9, 1)

    def place(scale):
        return 179.9 + rng.uniform(-scale, scale / 20) if rng.random() < 0.3 else 126 + rng.uniform(-scale, scale), 46 + rng.uniform(-scale, scale)

    fires = [(i, start + dt.timedelta(rng.randrange(8)), *place(rng.choice([0.1, 2, 30]))) for i in range(300)]
    fires += [(1000 - i, start + dt.timedelta(i % 2), 126.5, 46.5) for i in range(40)] + [(2000, start + dt.timedelta(12), -179.99, 46.0)]
    reports = [(i, start + dt.timedelta(rng.randrange(14)), *place(rng.choice([0.1, 3, 25]))) for i in range(60)]
    reports += [(100, start, 126.5, 46.5), (101, start, 126.5, 46.5), (102, start + dt.timedelta(12), 179.99, 46.0), (103, start + dt.timedelta(60), 1.0, 1.0), (104, start, 20.0, 89.9)]
    check_nearest(spark, reports, fires)
    check_nearest(spark, reports, fires[:4], k=5, days=3)


def test_candidates_do_not_grow_with_the_density_of_fires(monkeypatch):
    rng, compared, distance = np.random.default_rng(4), [], nearest.great_circle_m
    monkeypatch.setattr(nearest, "great_circle_m", lambda *points: compared.append(len(points[0])) or distance(*points))
    for n in (2000, 40000):
        # Half of the fires and places crowd into a corner of the tile.
        lon, lat = (np.append(rng.uniform(a, a + 2, c), rng.uniform(a, a + 0.1, c)) for a, c in ((126, n // 2), (46, n // 2)))
        places, fires = (lon[::n // 400], lat[::n // 400]), (lon + 0.0003, lat, rng.permutation(n))
        compared.clear()
        place, fire, metres_apart = nearest.nearest_points(places, fires, 3, 127.0)
        assert sum(compared) < 100 * len(places[0])
        for i in range(0, len(places[0]), 20):
            whole = np.floor(distance(places[0][i], places[1][i], *fires[:2]) + 0.5)
            expected = np.lexsort((fires[2], whole))[:3]
            assert fire[place == i].tolist() == expected.tolist() and metres_apart[place == i].tolist() == whole[expected].tolist()


def test_reports_without_fires_are_written_apart(spark, sf0001, scratch_dir):
    found = outlook_jobs.straw_nearest_fires(spark, sf0001, scratch_dir)
    rest = spark.read.parquet(f"{scratch_dir}/unconfirmed_reports")
    assert found.select("report_id").distinct().count() + rest.count() == located_reports(inputs.reports(spark, sf0001)).count()
    assert found.groupBy("report_id").agg(F.max("rank").alias("k")).where("k > 3").count() == 0


def full_search(x, least, penalty):
    def cost(starts):
        parts = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1), 9)

    options = [[0, *inner] for r in range(len(x) // least) for inner in itertools.combinations(range(least, len(x) - least + 1), r)
               if all(b - a >= least for a, b in zip([0, *inner], inner))]
    return min(options, key=lambda s: (cost(s), len(s), s))


def test_segments_equal_a_full_search():
    rng = np.random.default_rng(2)
    for n in (6, 9, 13):
        for _ in range(30):
            x = rng.integers(0, 4, n).astype(float) + np.where(np.arange(n) > n // 2, rng.integers(0, 6), 0)
            assert shifts.best_segments(x, 3, 2.0) == full_search(x, 3, 2.0)
    assert shifts.best_segments(np.zeros(12), 3, 0.0) == [0]


def test_planted_shifts_are_found(spark):
    # Made-up counts: a season every spring, and burning that stops in one county and never was in another.
    rows = [(1, y, m, (30 if m == 4 else 8) // (1 if (y, m) < (2014, 7) else 8)) for y in range(2010, 2020) for m in range(1, 13)]
    rows += [(1, 2009, 5, 99), (1, 2020, 1, 99)]
    ids = spark.createDataFrame([(1,), (2,)], "county_id long")
    found = shifts.level_shifts(spark.createDataFrame(rows, "county_id long, year int, month int, n long"), ids)
    got = {(r.county_id, r.first_month): r for r in found.collect()}
    assert list(sorted(got)) == [(1, "2010-01"), (1, "2014-07"), (2, "2010-01")]
    assert got[1, "2010-01"].level > 1.5 > 0.5 > got[1, "2014-07"].level and got[1, "2014-07"].last_month == "2019-12"
    assert (got[2, "2010-01"].fire_count, got[2, "2010-01"].level) == (0, None)


def test_density_equals_a_direct_sum(spark):
    fires = [(126.31, 46.02, 2014), (126.31, 46.02, 2014), (126.31, 46.02, 2015), (126.5, 46.2, 2017), (100.0, 0.0, 2014)]
    expected = {}
    for lon, lat, _ in fires:
        near = {}
        for x in range(int(lon / 0.05) - 12, int(lon / 0.05) + 13):
            for y in range(int(lat / 0.05) - 6, int(lat / 0.05) + 7):
                share = 1 - (metres(lon, lat, (x + 0.5) * 0.05, (y + 0.5) * 0.05) / 20000) ** 2
                if share > 0:
                    near[x, y] = share
        for cell, share in near.items():
            expected[cell] = expected.get(cell, 0) + share / sum(near.values())
    found = surface.density_surface(spark.createDataFrame(fires, "lon double, lat double, year int")).collect()
    assert {(r.cell_x, r.cell_y): r.fires for r in found} == pytest.approx(expected)
    assert sum(r.fires for r in found) == pytest.approx(5) and found[0].mean_annual == pytest.approx(found[0].fires / 3)


def test_density_sums_cells_before_they_are_shuffled(spark):
    rng = random.Random(5)
    fires = [(rng.uniform(-170, 170), rng.uniform(-80, 80), 2014) for _ in range(500)] + [(126.3, 46.0, 2015)] * 500
    found = surface.density_surface(spark.createDataFrame(fires, "lon double, lat double, year int"))
    assert sum(r.fires for r in found.collect()) == pytest.approx(1000)
    # No row per fire and cell is made, whose number would be over a hundred times that of the fires.
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_burned_places_stay_within_the_error(spark, sf001, scratch_dir):
    found = {(r.first_month, r.last_month): r.burned_places for r in outlook_jobs.burned_places_by_range(spark, sf001, scratch_dir).collect()}
    assert len(found) == 7260
    fires = inputs.fires(spark, sf001, ["fire_id", "acq_date", "lon", "lat"]).toPandas()
    month = fires["acq_date"].map(lambda d: d.strftime("%Y-%m"))
    places = list(zip(month, np.floor(fires["lon"] * 64), np.floor(fires["lat"] * 64)))
    for first, last in [("2010-01", "2019-12"), ("2012-03", "2012-05"), ("2015-10", "2017-02"), ("2014-04", "2014-04"), ("2013-01", "2018-12")]:
        exact = len({p[1:] for p in places if first <= p[0] <= last})
        assert abs(found[first, last] - exact) <= 0.05 * exact
    daily = spark.read.parquet(f"{scratch_dir}/daily_places")
    exact = len({p[1:] for p, d in zip(places, fires["acq_date"]) if dt.date(2014, 3, 9) <= d <= dt.date(2014, 5, 2)})
    assert abs(surface.burned_places(daily, "2014-03-09", "2014-05-02").first()[0] - exact) <= 0.05 * exact
    assert surface.burned_places(daily, "2001-01-01", "2001-05-02").first()[0] == 0
