"""Point-in-polygon joins and raster classification on hand-built layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberlens.functions.geo import mercator_lat, mercator_lon, mercator_x, mercator_y
from emberlens.operators import crops as c
from emberlens.operators import spatial as sp
from emberlens.sources.counties import county_boundaries, counties_matching_province
from emberlens.sources.tables import COUNTIES_SCHEMA, MATURITY_RASTERS_SCHEMA


def _square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


@pytest.fixture(scope="module")
def counties(spark):
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]   # clockwise hole
    rows = [
        (1, "P", "省A", "Alpha", "甲", [[_square(0.0, 0.0, 3.0), hole]]),          # square with hole
        (2, "P", "省A", "Beta", "乙", [[_square(3.0, 0.0, 3.0)]]),                 # shares x = 3 edge
        (3, "Q", "省B", "Alpha", "丙", [[_square(1.0, 1.0, 1.0)], [_square(10.0, 10.0, 1.0)]]),
        (4, None, None, "Gamma", "丁", [[[[20.0, 20.0], [21.0, 20.0], [21.0, 21.0], [20.0, 21.0]]]]),
    ]
    return spark.createDataFrame(rows, COUNTIES_SCHEMA)


@pytest.fixture(scope="module")
def index(counties):
    return sp.CountyIndex.build(counties)


def _points(spark, pts):
    return spark.createDataFrame(pts, "pid long, lon double, lat double")


def test_boundaries_close_rings_and_count_holes(counties):
    b = {r["county_id"]: r for r in county_boundaries(counties).collect()}
    assert b[4]["geometry"][0][0][-1] == [20.0, 20.0]          # closed by the loader
    assert (b[1]["n_parts"], b[1]["n_holes"]) == (1, 1)
    assert (b[3]["n_parts"], b[3]["min_lon"], b[3]["max_lon"]) == (2, 1.0, 11.0)


def test_intersects_borders_holes_and_parts(spark, index):
    pts = _points(spark, [
        (1, 0.5, 0.5),    # inside Alpha only
        (2, 3.0, 0.5),    # on the Alpha / Beta border
        (3, 1.5, 1.5),    # in Alpha's hole, inside county 3's first part
        (4, 10.5, 10.5),  # second part of county 3
        (5, 50.0, 50.0),  # nowhere
        (6, 1.0, 1.5),    # on the hole's edge: touches Alpha and county 3
        (7, 3.0, 3.0),    # shared corner of Alpha and Beta
    ])
    got = sorted((r["pid"], r["county_id"]) for r in index.join(pts, mode="intersects").collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 3), (4, 3), (5, None), (6, 1), (6, 3), (7, 1), (7, 2)]


def test_within_excludes_boundaries(spark, index):
    pts = _points(spark, [(1, 0.5, 0.5), (2, 3.0, 0.5), (3, 1.5, 1.5), (6, 1.0, 1.5), (7, 3.0, 3.0)])
    got = sorted((r["pid"], r["county_id"]) for r in index.join(pts, mode="within").collect())
    assert got == [(1, 1), (2, None), (3, 3), (6, None), (7, None)]


def test_within_is_subset_of_intersects(spark, index):
    import random
    rnd = random.Random(3)
    pts = _points(spark, [(i, rnd.choice([0.0, 1.0, 1.5, 3.0, 4.25]) + rnd.random() * rnd.choice([0, 1]),
                           rnd.choice([0.0, 1.0, 1.5, 3.0, 2.5]) + rnd.random() * rnd.choice([0, 1]))
                          for i in range(300)])
    inter = {(r["pid"], r["county_id"]) for r in index.join(pts, mode="intersects").collect()
             if r["county_id"] is not None}
    within = {(r["pid"], r["county_id"]) for r in index.join(pts, mode="within").collect()
              if r["county_id"] is not None}
    assert within <= inter


def test_county_names_pool_and_province_stats(spark, counties, index):
    pts = _points(spark, [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 4.0, 1.0)]).withColumn(
        "burn_type", F.lit("non_crop"))
    counts = sp.county_class_counts(index.join(pts), "burn_type", ["maize_burning", "non_crop"])
    got = {r["county"]: r["non_crop"] for r in counts.collect()}
    assert got == {"Alpha": 2, "Beta": 1}                     # counties 1 and 3 share a name
    stats = sp.province_county_stats(counties, counts, "P", ("maize_burning", "non_crop"))
    assert sorted((r["county_id"], r["non_crop"], r["total"]) for r in stats.collect()) == \
        [(1, 2, 2), (2, 1, 1)]


def test_province_pattern_skips_missing_names(counties):
    got = sorted(r["county_id"] for r in counties_matching_province(counties, "省A").collect())
    assert got == [1, 2]


def test_area_of_square_with_hole(counties):
    areas = {r["county_id"]: r["area_km2"] for r in sp.county_areas(counties).collect()}
    assert areas[1] < areas[2]
    assert areas[1] == pytest.approx(areas[2] * 8 / 9, rel=2e-3)


def test_mercator_round_trip(spark):
    df = spark.createDataFrame([(127.4183, 46.6021), (-10.0, -60.0)], "lon double, lat double")
    back = df.select(mercator_lon(mercator_x("lon")).alias("lon2"),
                     mercator_lat(mercator_y("lat")).alias("lat2"), "lon", "lat").collect()
    for r in back:
        assert r["lon2"] == pytest.approx(r["lon"], rel=1e-9)
        assert r["lat2"] == pytest.approx(r["lat"], rel=1e-9)


def _raster_rows(crop, year, values, path_suffix=""):
    # Made-up 2 x 3 maturity grid west edge 100, north edge 50, 1-degree cells.
    path = f"rasters/Test_{crop}_MA_{year}{path_suffix}.tif"
    return [(path, 100.0, 50.0, 1.0, -1.0, 3, 2, 4326, 0.0, r, values[r]) for r in range(2)]


@pytest.fixture(scope="module")
def lookup(spark):
    rows = (_raster_rows("Maize", 2012, [[250.0, 0.0, float("nan")], [65535.0, 240.0, 100.0]])
            + _raster_rows("Wheat", 2012, [[230.0, 0.0, 200.0], [-9999.0, 230.0, 300.0]])
            + _raster_rows("Maize", 2013, [[250.0, 250.0, 250.0], [250.0, 250.0, 250.0]])
            + _raster_rows("Maize", 2012, [[1.0, 1.0, 1.0], [1.0, 1.0, 1.0]], "_v2"))
    return c.RasterLookup.build(spark.createDataFrame(rows, MATURITY_RASTERS_SCHEMA))


def _fire_rows(spark, rows):
    return spark.createDataFrame(rows, "fire_id long, year int, doy int, lon double, lat double")


def test_catalog_keeps_smallest_path(lookup):
    cat = {(r["crop"], r["year"]): r["path"] for r in lookup.catalog.collect()}
    assert cat[("maize", 2012)].endswith("MA_2012.tif")
    assert ("wheat", 2013) not in cat


def test_classifiers_disagree_as_specified(spark, lookup):
    fires = _fire_rows(spark, [
        (1, 2012, 240, 100.5, 49.5),   # maize 250, wheat 230: both match
        (2, 2012, 15, 101.5, 49.5),    # both cells 0
        (3, 2012, 219, 100.5, 49.5),   # 31 days before maize, 11 before wheat
        (4, 2012, 250, 103.0, 49.5),   # east edge: off the grid
        (5, 2013, 250, 100.5, 49.5),   # no wheat raster in 2013
        (6, 2012, 250, 102.5, 49.5),   # maize NaN, wheat 200
        (7, 2012, 250, 100.0, 49.5),   # west edge: column 0
    ])
    mf = {r["fire_id"]: r for r in c.classify_maize_first(fires, lookup).collect()}
    wf = {r["fire_id"]: r for r in c.classify_wheat_first(fires, lookup).collect()}
    assert (mf[1]["fire_type"], wf[1]["burn_type"]) == ("maize_burn", "wheat_burning")
    assert (mf[2]["fire_type"], wf[2]["burn_type"]) == ("maize_burn", "non-crop")
    assert (mf[3]["fire_type"], wf[3]["burn_type"]) == ("wheat_burn", "wheat_burning")
    assert mf[4]["maize_value"] is None and mf[4]["fire_type"] == "other"
    assert (mf[5]["maize_value"], mf[5]["fire_type"]) == (None, "other")
    assert (wf[5]["maize_doy"], wf[5]["burn_type"]) == (250.0, "maize_burning")
    assert mf[6]["maize_value"] is None and mf[6]["wheat_value"] == 200.0
    assert mf[7]["maize_value"] == 250.0


def test_window_is_inclusive(spark, lookup):
    fires = _fire_rows(spark, [(i, 2013, doy, 100.5, 49.5) for i, doy in
                               enumerate([219, 220, 280, 281])])
    got = [r["burn_type"] for r in c.classify_wheat_first(fires, lookup).orderBy("fire_id").collect()]
    assert got == ["non-crop", "maize_burning", "maize_burning", "non-crop"]


def test_many_fires_in_one_cell_and_off_the_grid(spark, lookup):
    places = [(100.5, 49.5, 250.0), (10.0, 10.0, None), (101.5, 48.5, 240.0)]
    fires = _fire_rows(spark, [(i, 2012, 240, *places[i % 3][:2]) for i in range(3000)])
    got = c.classify_maize_first(fires, lookup).select("fire_id", "maize_value").collect()
    assert sorted(map(tuple, got)) == [(i, places[i % 3][2]) for i in range(3000)]


def test_coverage_counts(spark, lookup):
    fires = _fire_rows(spark, [(1, 2012, 1, 100.5, 49.5), (2, 2012, 1, 105.0, 49.5),
                               (3, 2013, 1, 100.5, 48.5)])
    got = {(r["crop"], r["year"]): (r["n_fires"], r["on_grid"], r["valid"], r["off_grid"])
           for r in c.raster_coverage_check(fires, lookup).collect()}
    assert got == {("maize", 2012): (2, 1, 1, 1), ("wheat", 2012): (2, 1, 1, 1),
                   ("maize", 2013): (1, 1, 1, 0)}
