"""County counts, raster cells and the written report tables, worked out again in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from test_jobs_brute_force import _close_rows, _locate, clean_fires, counties, duck  # the last three are fixtures

from emberlens.plans import county_jobs, crop_jobs, ingest_jobs, reports, season_jobs
from emberlens.sources.reports import CLEAN_REPORTS_SQL

__all__ = ["clean_fires", "counties", "duck"]
PROVINCE = "Heilongjiang"


@pytest.fixture(scope="module")
def fire_hits(clean_fires, counties):
    return _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(), "intersects")


@pytest.fixture(scope="module")
def report_places(duck, counties):
    """Day and county of every report strictly inside a county."""
    rep = duck.sql("WITH " + CLEAN_REPORTS_SQL + " SELECT * FROM clean_reports "
                   "WHERE lon IS NOT NULL AND lat IS NOT NULL").df()
    hits = _locate(counties, rep["lon"].to_numpy(), rep["lat"].to_numpy(), "within")
    by_id = {c["county_id"]: c for c in counties}
    return [(pd.Timestamp(rep["obs_date"].iat[i]).date(), by_id[cid]) for i, ids in hits.items() for cid in ids]


def test_fires_per_county_month_and_class(spark, sf0001, clean_fires, fire_hits):
    kinds = {r.fire_id: r.burn_type.replace("-", "_")
             for r in crop_jobs.classify_fires_wheat_first(spark, sf0001).collect()}
    months, classes = Counter(), Counter()
    for i, ids in fire_hits.items():
        fire = clean_fires.iloc[i]
        for cid in ids:
            months[cid, fire["year"], fire["month"]] += 1
            classes[cid, fire["year"], kinds[fire["fire_id"]]] += 1
    got = county_jobs.county_monthly_fire_counts(spark, sf0001).collect()
    assert {(r.county_id, r.year, r.month): r.fire_count for r in got} == months
    got = county_jobs.crop_fire_county_year(spark, sf0001).collect()
    assert {(r.county_id, r.year) for r in got} == {key[:2] for key in classes}
    for r in got:
        for kind in ("maize_burning", "wheat_burning", "non_crop"):
            assert r[kind] == classes[r.county_id, r.year, kind]


def test_both_sources_per_county(spark, sf0001, clean_fires, fire_hits, report_places):
    first, last = dt.date(2016, 8, 1), dt.date(2017, 10, 31)
    days = pd.to_datetime(clean_fires["acq_date"]).dt.date
    fires = Counter(cid for i, ids in fire_hits.items() if first <= days.iat[i] <= last for cid in ids)
    straw = Counter(c["county_id"] for day, c in report_places if first <= day <= last)
    got = county_jobs.county_source_comparison(spark, sf0001).collect()
    assert {r.county_id: (r.modis_count, r.straw_count) for r in got} == {
        cid: (fires[cid], straw[cid]) for cid in fires.keys() | straw.keys()}


def test_reports_of_one_province(spark, sf0001, report_places, scratch_dir):
    inside = [(day, c) for day, c in report_places if c["province"] == PROVINCE]
    names = Counter(c["county"] for _, c in inside)
    assert names
    assert dict(county_jobs.straw_county_counts(spark, sf0001).collect()) == names
    monthly = reports.straw_province_report(spark, sf0001, scratch_dir)
    assert dict(monthly.collect()) == Counter(day.strftime("%Y-%m") for day, _ in inside)
    assert dict(spark.read.parquet(f"{scratch_dir}/county_counts").collect()) == names


def test_agricultural_fires_compared(spark, sf0001, clean_fires):
    labels = crop_jobs.classify_fires_maize_first(spark, sf0001).select("fire_id", "fire_type").toPandas()
    known = labels.merge(clean_fires[["fire_id", "frp"]], on="fire_id").dropna(subset=["frp"])
    agri = known["fire_type"].isin(["maize_burn", "wheat_burn"])
    got = {(r.frp_mean, r.frp_median) for r in crop_jobs.agri_comparison(spark, sf0001).collect()}
    want = {(part.mean(), part.median()) for _, part in known["frp"].groupby(agri)}
    assert len(got) == 2
    assert all(math.isclose(a, b, rel_tol=1e-9) for g, w in zip(sorted(got), sorted(want)) for a, b in zip(g, w))
    p = crop_jobs.mann_whitney_test(spark, sf0001).first().p_value
    assert {(r.p_value, r.significant) for r in crop_jobs.agri_comparison(spark, sf0001).collect()} == {(p, p < 0.05)}


def test_raster_cells_keep_every_pixel(spark, sf0001):
    paths = {r.path: (r.crop, r.year) for r in ingest_jobs.build_raster_catalog(spark, sf0001).collect()}
    want = {}
    for r in pq.read_table(f"{sf0001}/maturity_rasters.parquet", columns=["path", "px_row", "pixels"]).to_pylist():
        if r["path"] in paths:
            for x, value in enumerate(r["pixels"] or []):
                missing = value is None or math.isnan(value)
                want[(*paths[r["path"]], r["px_row"], x)] = None if missing else value
    cells = ingest_jobs.expand_raster_cells(spark, sf0001).toPandas()
    assert len(cells) == len(want)
    for crop, year, row, col, value, valid in cells.itertuples(index=False):
        expected = want[crop, year, row, col]
        assert (pd.isna(value) and expected is None) or value == expected
        assert valid == (expected is not None and 0 < expected <= 366)


def test_reports_agree_on_raw_and_clean_fires(spark, sf0001, scratch_dir):
    ingest_jobs.ingest_fire_detections(spark, sf0001, f"{scratch_dir}/ingest")
    clean = f"{scratch_dir}/ingest/clean_fires"
    raw = reports.season_band_report(spark, sf0001, f"{scratch_dir}/raw")
    again = reports.season_band_report(spark, sf0001, f"{scratch_dir}/clean", clean_fires=clean)
    assert _close_rows(raw.collect(), again.collect())
    for name in ("band_distribution", "peak_season_contrast", "season_stats"):
        want = getattr(season_jobs, name)(spark, sf0001)
        assert _close_rows(spark.read.parquet(f"{scratch_dir}/clean/{name}").select(*want.columns).collect(), want.collect())

    labels = reports.crop_fire_report(spark, sf0001, f"{scratch_dir}/crops", clean_fires=clean)
    want = crop_jobs.classify_fires_maize_first(spark, sf0001)
    assert dict(labels.select("fire_id", "fire_type").collect()) == dict(want.select("fire_id", "fire_type").collect())
    for name in ("describe_by_class", "energy_share"):
        want = getattr(crop_jobs, name)(spark, sf0001)
        assert _close_rows(spark.read.parquet(f"{scratch_dir}/crops/{name}").select(*want.columns).collect(), want.collect())

    burned = reports.county_burn_report(spark, sf0001, f"{scratch_dir}/burned", clean_fires=clean)
    want = county_jobs.county_burn_counts(spark, sf0001).select(*burned.columns)
    assert sorted(map(repr, burned.collect())) == sorted(map(repr, want.collect()))


def test_weeks_of_one_province(spark, sf0001, clean_fires, counties, fire_hits, scratch_dir):
    own = {c["county_id"] for c in counties if c["province"] == PROVINCE}
    chosen = [i for i, ids in fire_hits.items() if own & set(ids)]
    fires = clean_fires.iloc[chosen]
    fires = fires[fires["year"].between(2010, 2019)]
    iso = pd.to_datetime(fires["acq_date"]).dt.isocalendar()
    weeks: dict[int, Counter] = {}
    for year, week in zip(iso["year"], iso["week"]):
        weeks.setdefault(year, Counter())[week] += 1
    want = {}
    for year, counts in weeks.items():
        limit = pd.Series(counts).mean() + 2 * pd.Series(counts).std()
        for rank, (week, n) in enumerate(sorted(counts.items(), key=lambda w: (-w[1], w[0])), 1):
            want[year, week] = (n, rank, rank <= 3, bool(n > limit))
    got = reports.province_temporal_report(spark, sf0001, scratch_dir).collect()
    assert {(r.iso_year, r.iso_week): (r.fire_count, r.year_rank, r.is_peak, r.is_anomalous) for r in got} == want
    dekads = spark.read.parquet(f"{scratch_dir}/dekad_fire_stats").collect()
    assert {(r.year, r.month, r.ten_day): r.fire_count for r in dekads} == Counter(
        zip(fires["year"], fires["month"], fires["ten_day"]))


def test_province_fires_are_not_compared_with_each_other(spark, sf0001, scratch_dir, monkeypatch):
    plans, write = {}, reports.write_table

    def noted(df, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(reports, "write_table", noted)
    reports.province_temporal_report(spark, sf0001, scratch_dir)
    assert "Aggregate [fire_id" not in plans["province_fires"]
    found = spark.read.parquet(f"{scratch_dir}/province_fires")
    assert found.count() == found.select("fire_id").distinct().count() > 0
