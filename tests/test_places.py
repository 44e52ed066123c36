"""Classifier agreement and reprojected boundaries, which have no reference SQL."""

from __future__ import annotations

import math

from emberlens.plans import crop_jobs, ingest_jobs, place_jobs


def test_classifier_pairs_add_up(spark, sf0001):
    pairs = place_jobs.classifier_agreement(spark, sf0001).collect()
    by_type: dict[str, int] = {}
    share: dict[int, float] = {}
    same = {("maize_burn", "maize_burning"), ("wheat_burn", "wheat_burning"), ("other", "non-crop")}
    for r in pairs:
        by_type[r.fire_type] = by_type.get(r.fire_type, 0) + r.fire_count
        share[r.year] = share.get(r.year, 0) + r.year_percent
        assert r.agree == ((r.fire_type, r.burn_type) in same)
    assert by_type == {r.fire_type: r.fire_count for r in crop_jobs.fire_type_counts(spark, sf0001).collect()}
    assert all(math.isclose(s, 100) for s in share.values())


def test_both_classifiers_share_one_look_at_the_rasters(spark, sf0001):
    plan = place_jobs._both_labels(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # For each crop, one join with the catalog and one with the pixel rows.
    assert plan.count("Join LeftOuter") == 4


def test_boundaries_go_to_metres_and_back(spark, sf0001):
    degrees = {r.county_id: r for r in ingest_jobs.load_county_boundaries(spark, sf0001).collect()}
    metres = place_jobs.reproject_county_boundaries(spark, sf0001).collect()
    assert len(metres) == len(degrees)
    for r in metres:
        own = degrees[r.county_id].geometry
        assert [[len(ring) for ring in part] for part in r.geometry] == [[len(ring) for ring in part] for part in own]
        points = [v for part in r.geometry for ring in part for v in ring]
        assert (r.min_x, r.max_y) == (min(p[0] for p in points), max(p[1] for p in points))
        for (x, y), (lon, lat) in zip(points, (v for part in own for ring in part for v in ring)):
            assert math.isclose(math.degrees(x / 6378137.0), lon, rel_tol=1e-9)
            assert math.isclose(math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2), lat, rel_tol=1e-9)
