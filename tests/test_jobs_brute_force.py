"""Jobs without a SQL statement, checked against brute-force computations.

The inputs are the small sample tables; the expected results are computed
here in plain Python and NumPy (every point against every ring, every pair
of variables), independent of the Spark plans under test.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from emberlens.plans import county_jobs, crop_jobs, pollution_jobs, reports
from emberlens.sources.fires import CLEAN_FIRES_SQL
from emberlens.sources.reports import CLEAN_REPORTS_SQL

EARTH_RADIUS_KM = 6378.137


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    for t in ("fire_detections", "straw_reports", "counties"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture(scope="module")
def clean_fires(duck) -> pd.DataFrame:
    return duck.sql("WITH " + CLEAN_FIRES_SQL + " SELECT * FROM clean_fires").df()


@pytest.fixture(scope="module")
def counties(duck) -> list[dict]:
    rows = duck.sql("SELECT county_id, county, province, geometry FROM counties").fetchall()
    out = []
    for cid, name, prov, geom in rows:
        parts = []
        for part in geom or []:
            rings = [np.array(r, dtype=float) for r in part if r and len(r) >= 3]
            rings = [r if (r[0] == r[-1]).all() else np.vstack([r, r[:1]]) for r in rings]
            if rings:
                parts.append(rings)
        out.append({"county_id": cid, "county": name, "province": prov, "parts": parts})
    return out


def _on_ring(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    on = np.zeros(x.shape, dtype=bool)
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        inside_box = ((x >= min(ax, bx)) & (x <= max(ax, bx))
                      & (y >= min(ay, by)) & (y <= max(ay, by)))
        on |= (cross == 0) & inside_box
    return on


def _in_ring(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Crossing-number parity (only meaningful for points off the ring)."""
    odd = np.zeros(x.shape, dtype=bool)
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if ay == by:
            continue
        spans = (ay > y) != (by > y)
        xcross = ax + (y - ay) * (bx - ax) / (by - ay)
        odd ^= spans & (x < xcross)
    return odd


def _locate(counties, x: np.ndarray, y: np.ndarray, mode: str) -> dict[int, list[int]]:
    """Point index -> county ids, by testing every point against every ring."""
    hits: dict[int, list[int]] = {i: [] for i in range(len(x))}
    for c in counties:
        on_any = np.zeros(x.shape, dtype=bool)
        interior = np.zeros(x.shape, dtype=bool)
        for rings in c["parts"]:
            outer, holes = rings[0], rings[1:]
            inside = _in_ring(outer, x, y)
            for h in holes:
                inside &= ~_in_ring(h, x, y)
            interior |= inside
            for r in rings:
                on_any |= _on_ring(r, x, y)
        match = (interior | on_any) if mode == "intersects" else (interior & ~on_any)
        for i in np.flatnonzero(match):
            hits[i].append(c["county_id"])
    return hits


def _close_rows(got, want) -> bool:
    """Same rows in key order, doubles equal up to summation order."""
    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b
    g, w = sorted(got, key=lambda r: r[0]), sorted(want, key=lambda r: r[0])
    return len(g) == len(w) and all(len(x) == len(y) and all(map(same, x, y))
                                    for x, y in zip(g, w))


def _pairs(ids, hits) -> list[tuple]:
    out = []
    for i, pid in enumerate(ids):
        for cid in hits[i] or [None]:
            out.append((int(pid), cid))
    return sorted(out, key=repr)


def test_fires_county_intersects_brute_force(spark, sf0001, clean_fires, counties):
    hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                   "intersects")
    want = _pairs(clean_fires["fire_id"], hits)
    df = county_jobs.fires_county_intersects(spark, sf0001)
    assert df.columns == ["fire_id", "county_id", "county", "province"]
    got = sorted(((r.fire_id, r.county_id) for r in df.collect()), key=repr)
    assert got == want


def test_straw_county_within_brute_force(spark, sf0001, duck, counties):
    rep = duck.sql("WITH " + CLEAN_REPORTS_SQL + " SELECT * FROM clean_reports "
                   "WHERE lon IS NOT NULL AND lat IS NOT NULL").df()
    hits = _locate(counties, rep["lon"].to_numpy(), rep["lat"].to_numpy(), "within")
    want = _pairs(rep["report_id"], hits)
    df = county_jobs.straw_county_within(spark, sf0001)
    assert df.columns == ["report_id", "obs_date", "county_id", "county", "province"]
    got = sorted(((r.report_id, r.county_id) for r in df.collect()), key=repr)
    assert got == want


def _ring_area_km2(ring: np.ndarray) -> float:
    lon, lat = np.radians(ring[:, 0]), np.radians(ring[:, 1])
    s = np.sum((lon[1:] - lon[:-1]) * (2 + np.sin(lat[:-1]) + np.sin(lat[1:])))
    return abs(s) * EARTH_RADIUS_KM ** 2 / 2


def test_county_fire_density_brute_force(spark, sf0001, clean_fires, counties):
    hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                   "intersects")
    per_county: dict[int, int] = {}
    for ids in hits.values():
        for cid in ids:
            per_county[cid] = per_county.get(cid, 0) + 1
    n_years = clean_fires["year"].nunique()
    got = {r.county_id: r for r in county_jobs.county_fire_density(spark, sf0001).collect()}
    assert len(got) == len(counties)
    for c in counties:
        area = sum(_ring_area_km2(rings[0]) - sum(_ring_area_km2(h) for h in rings[1:])
                   for rings in c["parts"])
        n = per_county.get(c["county_id"], 0)
        row = got[c["county_id"]]
        assert row.fire_count == n and row.n_years == n_years
        assert math.isclose(row.area_km2, area, rel_tol=1e-9)
        if area > 0:
            assert math.isclose(row.density, n / n_years / (area / 1000), rel_tol=1e-9)


def test_correlation_matrix_pairwise(spark, sf0001, duck):
    days = duck.sql(pollution_jobs._DAYS + " SELECT fire_count, total_frp, avg_frp, pollution_index "
                    "FROM flagged").df().astype(float)
    got = {(r.var_x, r.var_y): r.r for r in pollution_jobs.correlation_matrix(spark, sf0001).collect()}
    assert len(got) == 16
    for x in days.columns:
        for y in days.columns:
            both = days[[x, y]].dropna().to_numpy() if x != y else \
                np.repeat(days[[x]].dropna().to_numpy(), 2, axis=1)
            if len(both) < 2 or len(np.unique(both[:, 0])) < 2 or len(np.unique(both[:, 1])) < 2:
                assert got[(x, y)] is None
            else:
                want = float(np.corrcoef(both[:, 0], both[:, 1])[0, 1])
                assert math.isclose(got[(x, y)], want, rel_tol=1e-9, abs_tol=1e-12), (x, y)


def test_approx_quantiles_within_rank_error(spark, sf0001, clean_fires):
    labels = crop_jobs.classify_fires_maize_first(spark, sf0001).select(
        "fire_id", "fire_type").toPandas()
    classified = labels.merge(clean_fires[["fire_id", "frp"]], on="fire_id")
    approx = crop_jobs.approx_frp_quantiles(spark, sf0001).collect()
    classes = classified.dropna(subset=["frp"]).groupby("fire_type")["frp"]
    assert len(approx) == 4 * classes.ngroups
    for row in approx:
        values = np.sort(classes.get_group(row.fire_type).to_numpy())
        n = len(values)
        assert row.n_values == n
        ranks = np.flatnonzero(values == row.value) + 1
        assert len(ranks) > 0
        assert (np.abs(ranks - row.p * n) <= 0.001 * n + 1).any()


def test_reports_return_their_headline_table(spark, sf0001, scratch_dir):
    from emberlens.plans import calendar_jobs, season_jobs
    monthly = reports.fire_peak_period_report(spark, sf0001, f"{scratch_dir}/peak_period")
    share = calendar_jobs.monthly_share(spark, sf0001)
    mean = calendar_jobs.monthly_mean_frp(spark, sf0001)
    want = share.join(mean, "month").select(*monthly.columns)
    assert _close_rows(monthly.collect(), want.collect())

    seasons = reports.season_band_report(spark, sf0001, f"{scratch_dir}/season_band")
    want = season_jobs.season_summary(spark, sf0001)
    assert seasons.columns == want.columns
    # The report rounds the percentage to two places; the job does not.
    rounded = [r.asDict() | {"percentage": round(r.percentage, 2)} for r in want.collect()]
    assert _close_rows([tuple(r) for r in seasons.collect()],
                       [tuple(r.values()) for r in rounded])


def test_pollution_report_days_agree_with_the_daily_jobs(spark, sf0001, scratch_dir):
    got = reports.pollution_peak_report(spark, sf0001, f"{scratch_dir}/pollution")
    daily = pollution_jobs.daily_fire_stats(spark, sf0001)
    assert _close_rows(got.select(*daily.columns).collect(), daily.collect())
    peaks = pollution_jobs.pollution_peak_days(spark, sf0001)
    flagged = got.where("is_peak").select(*peaks.columns)
    assert _close_rows(flagged.collect(), peaks.collect())


def test_mann_whitney_job_against_pandas_ranks(spark, sf0001, clean_fires):
    labels = crop_jobs.classify_fires_maize_first(spark, sf0001).select(
        "fire_id", "fire_type").toPandas()
    c = labels.merge(clean_fires[["fire_id", "frp"]], on="fire_id").dropna(subset=["frp"])
    agri = c["fire_type"].isin(["maize_burn", "wheat_burn"]).to_numpy()
    ranks = c["frp"].rank(method="average").to_numpy()
    n1, n2 = int(agri.sum()), int((~agri).sum())
    n = n1 + n2
    ties = c["frp"].value_counts().to_numpy().astype(float)
    row = crop_jobs.mann_whitney_test(spark, sf0001).collect()[0]
    assert (row.n_agri, row.n_other) == (n1, n2)
    var = n1 * n2 / 12 * (n + 1 - (ties ** 3 - ties).sum() / (n * (n - 1))) if n > 1 else 0
    if n1 == 0 or n2 == 0 or var == 0:
        assert row.u is None and row.z is None and row.p_value is None
        return
    u = ranks[agri].sum() - n1 * (n1 + 1) / 2
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert math.isclose(row.u, u, rel_tol=1e-12)
    assert math.isclose(row.z, z, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(row.p_value, min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-6,
                        abs_tol=1e-15)


def test_pollution_model_recovers_the_index_weights(spark, sf0001, duck):
    days = duck.sql(pollution_jobs._DAYS + " SELECT fire_count, total_frp, max_frp, pollution_index "
                    "FROM flagged").df().astype(float).dropna()
    fit = pollution_jobs.fit_pollution_model(spark, sf0001).collect()[0]
    assert fit.n_rows == len(days)
    x = np.column_stack([np.ones(len(days)), days[["fire_count", "total_frp", "max_frp"]]])
    beta = np.linalg.lstsq(x, days["pollution_index"].to_numpy(), rcond=None)[0]
    assert abs(fit.intercept - beta[0]) < 1e-6
    for got, want in zip((fit.coef_fire_count, fit.coef_total_frp, fit.coef_max_frp),
                         (10.0, 0.5, 2.0)):
        assert math.isclose(got, want, rel_tol=1e-6)
    pred = pollution_jobs.predict_pollution(spark, sf0001)
    assert pred.count() == len(days)
    worst = pred.selectExpr("max(abs(residual))").collect()[0][0]
    assert worst < 1e-6 * days["pollution_index"].abs().mean()
    metrics = pollution_jobs.regression_metrics(spark, sf0001).collect()[0]
    assert metrics.n == len(days)
    assert math.isclose(metrics.r2, 1.0, abs_tol=1e-9)
    assert metrics.rmse < 1e-6 * days["pollution_index"].mean()


def test_county_peak_week_brute_force(spark, sf0001, clean_fires, counties):
    hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                   "intersects")
    iso = pd.to_datetime(clean_fires["acq_date"]).dt.isocalendar()
    rows = [(cid, int(iso["year"].iat[i]), int(iso["week"].iat[i]))
            for i, ids in hits.items() for cid in ids]
    weekly = pd.DataFrame(rows, columns=["county_id", "iso_year", "iso_week"]) \
        .value_counts().rename("week_count").reset_index()
    want = {}
    for (cid, year), g in weekly.groupby(["county_id", "iso_year"]):
        best = g.sort_values(["week_count", "iso_week"], ascending=[False, True]).iloc[0]
        want[(cid, year)] = (int(best.iso_week), int(best.week_count), int(g.week_count.sum()))
    got = county_jobs.county_peak_week(spark, sf0001).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.iso_week, r.week_count, r.year_count) == want[(r.county_id, r.iso_year)]
        assert math.isclose(r.share_pct, 100.0 * r.week_count / r.year_count, rel_tol=1e-12)


def test_report_lag_brute_force(spark, sf0001, duck, clean_fires, counties):
    rep = duck.sql("WITH " + CLEAN_REPORTS_SQL + " SELECT * FROM clean_reports "
                   "WHERE lon IS NOT NULL AND lat IS NOT NULL").df()
    rep_hits = _locate(counties, rep["lon"].to_numpy(), rep["lat"].to_numpy(), "within")
    fire_hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                        "intersects")
    fire_days: dict[int, set] = {}
    for i, ids in fire_hits.items():
        for cid in ids:
            fire_days.setdefault(cid, set()).add(pd.Timestamp(clean_fires["acq_date"].iat[i]).date())
    want = {}
    for i, ids in rep_hits.items():
        obs = pd.Timestamp(rep["obs_date"].iat[i]).date()
        for cid in ids:
            days = fire_days.get(cid, set())
            before = [(obs - d).days for d in days if d <= obs]
            after = [(d - obs).days for d in days if d >= obs]
            since = min(before) if before else None
            to = min(after) if after else None
            lag = min(x for x in (since, to) if x is not None) if days else None
            want[(int(rep["report_id"].iat[i]), cid)] = (since, to, lag)
    got = {(r.report_id, r.county_id): (r.days_since_fire, r.days_to_fire, r.lag_days)
           for r in county_jobs.report_lag(spark, sf0001).collect()}
    assert got == want


def _whole_years(clean_fires):
    dates = pd.to_datetime(clean_fires["acq_date"])
    return [y for y in range(dates.min().year, dates.max().year + 1)
            if dates.min() <= pd.Timestamp(y, 1, 1) and pd.Timestamp(y, 12, 31) <= dates.max()]


def test_county_trend_brute_force(spark, sf0001, clean_fires, counties):
    hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                   "intersects")
    years = _whole_years(clean_fires)
    assert 2 <= len(years) < clean_fires["year"].nunique()
    per = {}
    for i, ids in hits.items():
        for cid in ids:
            key = (cid, int(clean_fires["year"].iat[i]))
            per[key] = per.get(key, 0) + 1
    got = {r.county_id: r for r in county_jobs.county_trend(spark, sf0001).collect()}
    assert len(got) == len(counties)
    x = np.array(years, dtype=float)
    for c in counties:
        y = np.array([per.get((c["county_id"], int(yr)), 0) for yr in years], dtype=float)
        row = got[c["county_id"]]
        assert row.n_years == len(years) and row.fire_count == int(y.sum())
        if len(years) < 2:
            assert row.slope is None
        else:
            want = float(np.polyfit(x, y, 1)[0])
            assert math.isclose(row.slope, want, rel_tol=1e-9, abs_tol=1e-9)


def test_province_season_shift_brute_force(spark, sf0001, clean_fires, counties):
    hits = _locate(counties, clean_fires["lon"].to_numpy(), clean_fires["lat"].to_numpy(),
                   "intersects")
    province = {c["county_id"]: c["province"] for c in counties}
    per: dict[tuple, list[int]] = {}
    for i, ids in hits.items():
        for prov in {province[cid] for cid in ids if province[cid] is not None}:
            key = (prov, int(clean_fires["year"].iat[i]))
            per.setdefault(key, []).append(int(clean_fires["doy"].iat[i]))
    got = {(r.province, r.year): r for r in county_jobs.province_season_shift(spark, sf0001).collect()}
    years = _whole_years(clean_fires)
    assert set(got) == {key for key in per if key[1] in years}
    early = county_jobs.province_season_shift(spark, sf0001, years=(2011, 2012)).collect()
    assert {(r.province, r.year) for r in early} == {key for key in per if key[1] in (2011, 2012)}
    for key in got:
        doys = per[key]
        doys.sort()
        half = next(d for k, d in enumerate(doys, 1) if 2 * k >= len(doys)
                    and (k == len(doys) or doys[k] != d))
        r = got[key]
        assert (r.fire_count, r.half_doy, r.first_doy, r.last_doy) == \
            (len(doys), half, doys[0], doys[-1])


def test_county_burn_lag_brute_force(spark, sf0001, clean_fires, counties):
    labels = crop_jobs.classify_fires_wheat_first(spark, sf0001).toPandas()
    f = labels.merge(clean_fires[["fire_id", "lon", "lat"]], on="fire_id")
    hits = _locate(counties, f["lon"].to_numpy(), f["lat"].to_numpy(), "intersects")
    lags: dict[tuple, list[float]] = {}
    for i, ids in hits.items():
        kind = f["burn_type"].iat[i]
        crop = {"wheat_burning": "wheat_doy", "maize_burning": "maize_doy"}.get(kind)
        if crop is None or pd.isna(f[crop].iat[i]):
            continue
        lag = float(f["doy"].iat[i]) - float(f[crop].iat[i])
        for cid in ids:
            lags.setdefault((cid, int(f["year"].iat[i]), kind), []).append(lag)
    got = {(r.county_id, r.year, r.burn_type): r
           for r in county_jobs.county_burn_lag(spark, sf0001).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        r = got[key]
        assert r.fire_count == len(values)
        assert math.isclose(r.mean_lag_days, float(np.mean(values)), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.median_lag_days, float(np.median(values)), rel_tol=1e-12)
