"""Fire risk by cell and week, county cropland and label accuracy against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.ml import PipelineModel

from emberlens.operators import cropland, risk
from emberlens.operators.spatial import CountyIndex
from emberlens.plans import outlook_jobs
from emberlens.sources.tables import COUNTIES_SCHEMA

FIRES = "acq_date date, lon double, lat double"
START, FORECAST = dt.date(2010, 1, 4), dt.date(2013, 12, 30)


def made_up_fires(seed: int = 4) -> list[tuple]:
    """Made-up fires: some cells burn each spring, others at any time."""
    rng, rows = random.Random(seed), []
    for cell in range(30):
        for year in range(2010, 2015):
            for _ in range(rng.randrange(1, 6)):
                day = rng.randrange(90, 125) if cell % 2 else rng.randrange(365)
                rows.append((dt.date(year, 1, 1) + dt.timedelta(day), 120.1 + cell * 0.25, 45.1))
    return rows


def test_features_look_back_only(spark):
    fires = made_up_fires()
    burned = {(math.floor(lon / 0.25), (day - START).days // 7) for day, lon, _ in fires if day >= START}
    known = (FORECAST - START).days // 7
    cells = {c for c, w in burned if w < known}
    rows = risk.burning_weeks(spark.createDataFrame(fires, FIRES), str(START), str(FORECAST), 52).collect()
    assert {(r.cell_x, r.week) for r in rows} == {(c, w) for c in cells for w in range(known + 52)} and len(rows) == len(cells) * (known + 52)

    def slot(week: int) -> int:
        return min((START + dt.timedelta(7 * week)).isocalendar()[1], 52)

    for r in rows:
        own = [(r.cell_x, w) in burned for w in range(known + 52)]
        assert r.burned == own[r.week] and r.so_far == sum(own[:r.week]) and r.burned_known == sum(own[:known])
        for name, n in (("last_week", 1), ("last_month", 4), ("last_quarter", 13)):
            before = own[max(0, r.week - n):r.week]
            assert r[name] == pytest.approx(sum(before) / len(before) if before else 0)
        near = [statistics.mean(own[max(0, w - 2):w + 3]) for w in range(r.week - 49) if slot(w) == slot(r.week)]
        assert r.season == pytest.approx(math.log((statistics.mean(near) if near else 0) + 0.02))


def test_risk_ignores_the_present_and_the_future(spark):
    fires, turn = made_up_fires(), FORECAST + dt.timedelta(7 * 20)
    # Made-up changes: from one Monday on, all fires are replaced by others.
    changed = [f for f in fires if f[0] < turn] + [(turn + dt.timedelta(i % 9), 120.1 + i * 0.25, 45.1) for i in range(30)]
    found = []
    for rows in (fires, changed):
        history = risk.burning_weeks(spark.createDataFrame(rows, FIRES), str(START), str(FORECAST), 52).cache()
        found.append({(r.cell_x, r.iso_week): r.risk for r in risk.cell_risk(history, risk.fit_risk(history)).collect()})
    assert all(0 < p < 1 for p in found[0].values())
    assert all(p == pytest.approx(found[1][k], rel=1e-6) for k, p in found[0].items() if k[1] <= 21)
    assert any(p != pytest.approx(found[1][k], rel=1e-3) for k, p in found[0].items() if k[1] == 22)


def test_risk_beats_the_cells_own_rate(spark, sf0001, scratch_dir):
    found = outlook_jobs.cell_fire_risk(spark, sf0001, scratch_dir)
    assert found.count() == 52 * found.select("cell_x", "cell_y").distinct().count() > 0
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert errors.forecast_error < errors.baseline_error
    assert len(PipelineModel.load(f"{scratch_dir}/model").stages[-1].coefficients) == len(risk.FEATURES)


def test_risk_without_fires(spark):
    history = risk.burning_weeks(spark.createDataFrame([], FIRES), str(START), str(FORECAST), 52)
    assert risk.cell_risk(history, risk.fit_risk(history)).count() == 0


def square(x0: float, x1: float) -> list:
    return [[[[x0, 0.0], [x1, 0.0], [x1, 2.0], [x0, 2.0], [x0, 0.0]]]]


def test_cropland_of_counties(spark):
    # Two made-up counties that share a name; the centres of one raster column lie on their border.
    index = CountyIndex.build(spark.createDataFrame(
        [(1, "P", "P", "same", "same", square(0.0, 1.25)), (2, "P", "P", "same", "same", square(1.25, 3.0))], COUNTIES_SCHEMA))
    rng = random.Random(2)
    cells = [(crop, year, row, col, float(rng.randrange(200, 204)), rng.random() < 0.8)
             for crop in ("maize", "wheat") for year in (2011, 2012) for row in range(4) for col in range(6)]
    catalog = [(crop, year, 0.0, 2.0, 0.5, -0.5) for crop in ("maize", "wheat") for year in (2011, 2012)]
    fields = cropland.county_cropland(
        spark.createDataFrame(cells, "crop string, year int, px_row int, px_col int, value double, valid boolean"),
        spark.createDataFrame(catalog, "crop string, year int, x0 double, y0 double, dx double, dy double"), index)
    fires = [("maize", 2011, 1.25, 1.0), ("maize", 2011, 0.5, 0.5), (None, 2011, 0.5, 0.5), ("wheat", 2012, 2.0, 1.0), ("wheat", 2015, 2.0, 1.0)]
    found = cropland.with_crop_fires(fields, spark.createDataFrame(fires, "crop string, year int, lon double, lat double"), index)
    expected = {}
    for crop, year, row, col, value, valid in cells:
        for county, low, high in ((1, 0.0, 1.25), (2, 1.25, 3.0)):
            if valid and low <= (col + 0.5) * 0.5 <= high:
                expected.setdefault((county, crop, year), []).append((row, value))
    rows = {(r.county_id, r.crop, r.year): r for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, own in expected.items():
        r = rows[key]
        km2 = sum(6378.137**2 * math.radians(0.5) * (math.sin(math.radians(2 - row / 2)) - math.sin(math.radians(1.5 - row / 2))) for row, _ in own)
        assert r.crop_cells == len(own) and r.crop_km2 == pytest.approx(km2) and r.median_doy == statistics.median(v for _, v in own)
        assert r.crop_fires == {(1, "maize", 2011): 2, (2, "maize", 2011): 1, (2, "wheat", 2012): 1}.get(key, 0)
        assert r.fire_density == pytest.approx(r.crop_fires / km2 * 1000)


def test_labels_against_field_records(spark):
    day = dt.date(2015, 6, 15)

    def after(n: int) -> dt.date:
        return day + dt.timedelta(n)

    # Made-up records: one cell per case, and some that cannot be used.
    records = [(1, " Maize", after(3), 100.1, 40.1, None), (2, "WHEAT ", after(-4), 100.1, 40.1, None),
               (3, "wheat", after(30), 101.1, 40.1, None), (4, "maize", after(-31), 102.1, 40.1, None),
               (5, "maize", after(5), 103.1, 40.1, None), (6, "wheat", after(-5), 103.1, 40.1, None),
               (7, "soybean", day, 101.1, 40.1, None), (8, "maize", None, 101.1, 40.1, None), (9, "maize", day, None, 40.1, None),
               (10, None, day, 101.1, 40.1, None), (11, "maize", after(365), 104.1, 40.1, None)]
    fires = [(day, 2015, lon, 40.2, a, b) for lon, a, b in (
        (100.2, "maize_burn", "wheat_burning"), (100.2, "other", "maize_burning"), (101.2, "wheat_burn", "wheat_burning"),
        (102.2, "other", "non-crop"), (103.2, "maize_burn", "maize_burning"), (104.2, "maize_burn", "maize_burning"))]
    found = cropland.classifier_accuracy(
        spark.createDataFrame(fires, "acq_date date, year int, lon double, lat double, fire_type string, burn_type string"),
        spark.createDataFrame(records, "record_id int, crop string, maturity_date date, lon double, lat double, note string"))
    assert sorted(map(tuple, found.collect())) == [
        ("maize_first", "maize", "maize", 1, 0.5), ("maize_first", "maize", "other", 1, 0.5), ("maize_first", "other", "other", 1, 1.0),
        ("maize_first", "wheat", "wheat", 1, 1.0), ("wheat_first", "maize", "maize", 1, 0.5), ("wheat_first", "maize", "wheat", 1, 0.5),
        ("wheat_first", "other", "other", 1, 1.0), ("wheat_first", "wheat", "wheat", 1, 1.0)]
