"""Operator semantics on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.functions.bands import frp_band
from emberlens.functions.calendar import dekad, iso_week, iso_year
from emberlens.functions.dates import parse_date
from emberlens.functions.numeric import round_half_even
from emberlens.operators import distributions as d
from emberlens.operators import pollution as p
from emberlens.operators import regression as r
from emberlens.operators import seasons as s
from emberlens.operators import temporal as t
from emberlens.sources.fires import clean_fires
from emberlens.sources.tables import FIRE_DETECTIONS_SCHEMA

D = dt.date


def _raw_fire(fire_id, acq_date, lon=127.0, lat=46.0, frp=10.0, ingested=None):
    ts = ingested or dt.datetime(2015, 1, 1, 12, 0)
    return (fire_id, acq_date, "0100", lon, lat, frp, 320.0, 50, " terra ", "D", None, None, None,
            "export.csv", ts)


def test_clean_fires_latest_delivery_and_validation(spark):
    rows = [
        _raw_fire(1, "2016-04-01", frp=5.0, ingested=dt.datetime(2016, 4, 1, 5)),
        _raw_fire(1, "2016-04-01", frp=7.5, ingested=dt.datetime(2016, 4, 3, 5)),   # later revision
        _raw_fire(2, " 2016/4/2 ", frp=float("nan")),                                 # padded, NaN
        _raw_fire(2, " 2016/4/2 ", frp=float("nan")),                                 # exact repeat
        _raw_fire(3, "2016-04-03 10:11:12"),
        _raw_fire(4, "03.04.2016"),                                                   # unreadable
        _raw_fire(5, "N/A"),
        _raw_fire(6, None),
        _raw_fire(7, "2016-04-03", lon=0.0, lat=0.0),                                 # junk point
        _raw_fire(8, "2016-04-03", lon=None, lat=None),
        _raw_fire(9, "2016-04-03", ingested=dt.datetime(2016, 4, 3)),
        _raw_fire(9, "N/A", ingested=dt.datetime(2016, 4, 9)),                        # invalid latest
        _raw_fire(10, "2015-02-30"),                                                  # no such day
    ]
    raw = spark.createDataFrame(rows, FIRE_DETECTIONS_SCHEMA)
    got = {r["fire_id"]: r for r in clean_fires(raw).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["frp"] == 7.5
    assert got[2]["frp"] is None and got[2]["acq_date"] == D(2016, 4, 2)
    assert got[3]["acq_date"] == D(2016, 4, 3) and got[3]["ten_day"] == 1
    assert got[2]["satellite"] == "Terra"


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (0.135,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    # 2.675 * 100 is exactly 267.5 in binary, so it rounds to the even 268.
    assert got == [0.12, 1.01, 2.68, 0.14]


def test_bands_are_right_closed(spark):
    vals = [0.0, 5.0, 5.25, 10.0, 20.0, 100.0, 100.25, None]
    df = spark.createDataFrame([(v,) for v in vals], "frp double")
    got = [r[0] for r in df.select(frp_band("frp")).collect()]
    assert got == [None, "Weakly Favorable", "Moderately Favorable", "Moderately Favorable",
                   "Favorable", "Highly Favorable", None, None]


def test_week_keys_and_dekads(spark):
    df = spark.createDataFrame([(D(2012, 1, 2),), (D(2012, 12, 31),), (D(2012, 1, 31),)], "d date")
    got = df.select(iso_year("d"), iso_week("d"), dekad("d")).collect()
    assert [tuple(r) for r in got] == [(2012, 1, 1), (2013, 1, 3), (2012, 5, 3)]


def test_dekad_boundaries(spark):
    df = spark.createDataFrame([(D(2016, 1, x),) for x in (10, 11, 20, 21, 31)], "d date")
    assert [r[0] for r in df.select(dekad("d")).collect()] == [1, 2, 2, 3, 3]


def test_parse_date_layouts(spark):
    texts = ["2016-04-01", "2016/4/1", "2016-04-01 23:59:59", "01.04.2016", "N/A", None, " 2016-04-01 "]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [D(2016, 4, 1)] * 3 + [None, None, None, D(2016, 4, 1)]


def _fires(spark, rows):
    return spark.createDataFrame(rows, "fire_id long, acq_date date, frp double, lon double, "
                                       "lat double, year int, month int, ten_day int")


def test_daily_stats_null_frp_day_and_zscore(spark):
    rows = [(1, D(2016, 1, 1), None, 127.0, 46.0, 2016, 1, 1),
            (2, D(2016, 1, 2), 1.0, 127.0, 46.0, 2016, 1, 1),
            (3, D(2016, 1, 3), 3.0, 127.0, 46.0, 2016, 1, 1)]
    days = {r["acq_date"]: r for r in p.pollution_days(_fires(spark, rows)).collect()}
    empty = days[D(2016, 1, 1)]
    assert (empty["fire_count"], empty["total_frp"], empty["max_frp"]) == (0, 0.0, None)
    assert empty["pollution_index"] is None and empty["z"] is None and empty["is_peak"] is False
    assert days[D(2016, 1, 2)]["z"] == pytest.approx(-1.0)
    assert days[D(2016, 1, 3)]["z"] == pytest.approx(1.0)


def test_constant_index_gives_zero_z_and_null_correlation(spark):
    rows = [(i, D(2016, 1, i), 2.0, 127.0, 46.0, 2016, 1, 1) for i in (1, 2, 3)]
    days = p.pollution_days(_fires(spark, rows))
    assert {r["z"] for r in days.collect()} == {0.0}
    corr = {(r["var_x"], r["var_y"]): r["r"] for r in r_matrix(days)}
    assert corr[("fire_count", "total_frp")] is None
    contrast = p.peak_day_contrast(days).collect()[0]
    assert contrast["n_peak_days"] == 0 and contrast["ratio"] is None


def r_matrix(days):
    return r.correlation_matrix(days).collect()


def test_trend_line_small_case(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 2.0), (2, 1.0)], "fire_count long, pollution_index double")
    row = r.trend_line(df).collect()[0]
    assert row["slope"] == pytest.approx(0.5) and row["intercept"] == pytest.approx(0.5)


def test_linear_model_recovers_non_circular_coefficients(spark):
    rows = []
    for i, (a, b, c) in enumerate(itertools.product(range(1, 5), (1.5, 4.0, 9.0), (2.0, 7.0))):
        rows.append((D(2016, 1, 1) + dt.timedelta(days=i), a, b, c, 3.0 - 2 * a + 0.25 * b + 4 * c))
    df = spark.createDataFrame(rows, "acq_date date, fire_count long, total_frp double, "
                                     "max_frp double, pollution_index double")
    coef = r.fit_linear_model(df).collect()[0]
    assert coef["intercept"] == pytest.approx(3.0, abs=1e-9)
    assert coef["coef_fire_count"] == pytest.approx(-2.0)
    assert coef["coef_total_frp"] == pytest.approx(0.25)
    assert coef["coef_max_frp"] == pytest.approx(4.0)
    metrics = r.regression_metrics(r.predict_linear(df, r.fit_linear_model(df))).collect()[0]
    assert metrics["r2"] == pytest.approx(1.0) and metrics["rmse"] < 1e-9


def test_favorable_share_and_bands(spark):
    rows = [(i, D(2016, 4, 1), f, 127.0, 46.0, 2016, 4, 1) for i, f in enumerate([1.0, 15.0, 50.0, 200.0])]
    share = {r["scope"]: r for r in s.favorable_share(_fires(spark, rows)).collect()}
    assert share["all"]["share"] == pytest.approx(50.0)
    assert share["off_peak"]["n_rows"] == 0 and share["off_peak"]["share"] is None
    dist = {r["band"]: r for r in s.band_distribution(_fires(spark, rows)).collect()}
    assert dist["Favorable"]["percentage"] == 25.0 and dist["Weakly Favorable"]["fire_count"] == 1


def test_season_summary_has_all_four_seasons(spark):
    rows = [(1, D(2016, 4, 1), 1.0, 127.0, 46.0, 2016, 4, 1)]
    got = [(r["season"], r["fire_count"]) for r in s.season_summary(_fires(spark, rows)).collect()]
    assert got == [("Spring", 1), ("Summer", 0), ("Autumn", 0), ("Winter", 0)]


def test_extreme_years_tie_goes_to_earliest(spark):
    rows = [(1, D(2011, 1, 1), 1.0, 0.0, 0.0, 2011, 1, 1), (2, D(2012, 1, 1), 1.0, 0.0, 0.0, 2012, 1, 1)]
    row = t.extreme_years(_fires(spark, rows)).collect()[0]
    assert (row["max_year"], row["min_year"]) == (2011, 2011)


def test_exact_quantiles_and_ecdf_ties(spark):
    rows = [(i, D(2016, 1, 1), f, 0.0, 0.0, 2016, 1, 1) for i, f in enumerate([1.0, 2.0, 2.0, 3.0])]
    df = _fires(spark, rows).withColumn("fire_type", F.lit("other"))
    desc = d.describe_by_class(df).collect()[0]
    assert (desc["q25"], desc["q50"], desc["q75"]) == (1.75, 2.0, 2.25)
    assert desc["frp_std"] == pytest.approx(math.sqrt(2 / 3))
    steps = sorted((r["step"], r["ecdf"]) for r in d.frp_ecdf(df).collect())
    assert steps == [(1, 0.25), (2, 0.5), (3, 0.75), (4, 1.0)]


def test_median_of_even_count_is_mean_of_middle(spark):
    rows = [(i, D(2016, 1, 1), f, 0.0, 0.0, 2016, 1, 1) for i, f in enumerate([1.0, 3.0, None, 10.0, 4.0])]
    row = t.frp_overview(_fires(spark, rows)).collect()[0]
    assert row["frp_median"] == 3.5 and row["frp_max"] == 10.0


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    rows = [(i, D(2016, 1, 1), f, 0.0, 0.0, 2016, 1, 1) for i, f in enumerate(vals)]
    df = _fires(spark, rows).withColumn("fire_type", F.lit("other"))
    b = d.box_stats(df).collect()[0]
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 4.0, 1)


def _u_by_pairs(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def test_mann_whitney_matches_pair_counting(spark):
    a, b = [1.0, 2.0, 2.0], [2.0, 3.0, 4.0]
    rows = [(x, True) for x in a] + [(x, False) for x in b]
    df = spark.createDataFrame(rows, "frp double, g boolean")
    res = d.mann_whitney(df, "g").collect()[0]
    assert res["u"] == _u_by_pairs(a, b) == 1.0
    n1, n2, n = 3, 3, 6
    var = n1 * n2 / 12 * (n + 1 - (3 ** 3 - 3) / (n * (n - 1)))
    assert var == pytest.approx(4.65)
    z = (abs(1.0 - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert res["z"] == pytest.approx(z)
    assert res["p_value"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))))


def test_mann_whitney_larger_random_sample(spark):
    import random
    rnd = random.Random(7)
    a = [round(rnd.uniform(0, 50), 1) for _ in range(300)]
    b = [round(rnd.uniform(5, 60), 1) for _ in range(200)]
    df = spark.createDataFrame([(x, True) for x in a] + [(x, False) for x in b], "frp double, g boolean")
    res = d.mann_whitney(df, "g").collect()[0]
    assert res["u"] == pytest.approx(_u_by_pairs(a, b))
    assert res["n_agri"] == 300 and res["n_other"] == 200


def test_mann_whitney_empty_group(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True)], "frp double, g boolean")
    res = d.mann_whitney(df, "g").collect()[0]
    assert res["n_other"] == 0 and res["u"] is None and res["p_value"] is None


def test_sizing_conf_scales_with_input():
    from emberlens.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = sizing_conf(1024 ** 4, cores=1000)
    assert mid["spark.sql.shuffle.partitions"] == "4000"
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "32000"


def test_ecdf_steps_of_a_frequent_value_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(d, "STEP_BLOCK", 7)
    values = [1.0] * 3 + [2.0] * 50 + [3.0]
    df = spark.createDataFrame([("other", v) for v in values], "fire_type string, frp double")
    steps = sorted((r["step"], r["frp"], r["ecdf"]) for r in d.frp_ecdf(df).collect())
    assert steps == [(i + 1, v, (i + 1) / len(values)) for i, v in enumerate(values)]


def test_model_keeps_its_coefficients_at_half_a_billion_fires_a_day(spark):
    rng = np.random.default_rng(3)
    count = rng.integers(4e8, 6e8, 400).astype(float)
    total, largest = count * rng.uniform(15, 25, 400), rng.uniform(100, 3000, 400)
    rows = [(float(c), float(t), float(m), float(10 * c + 0.5 * t + 2 * m)) for c, t, m in zip(count, total, largest)]
    days = spark.createDataFrame(rows, "fire_count double, total_frp double, max_frp double, pollution_index double")
    fit = r.fit_linear_model(days).first()
    assert np.allclose([fit.coef_fire_count, fit.coef_total_frp, fit.coef_max_frp], [10, 0.5, 2], rtol=1e-4)
