"""Written tables, the keyed upsert and the streaming jobs against batch results."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from emberlens.operators.pollution import daily_fire_stats
from emberlens.plans import ingest_jobs
from emberlens.sources.fire_store import FireStore
from emberlens.sources.fires import clean_fires
from emberlens.sources.reports import clean_reports
from emberlens.sources.tables import FIRE_DETECTIONS_SCHEMA, STRAW_REPORTS_SCHEMA, read_raw, read_table
from emberlens.streaming.fire_daily import FireDailyStream
from emberlens.streaming.straw_monthly import StrawMonthlyStream


def _set(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_ingest_rerun_gives_same_table(spark, sf0001, scratch_dir):
    a = ingest_jobs.ingest_fire_detections(spark, sf0001, f"{scratch_dir}/a")
    b = ingest_jobs.ingest_fire_detections(spark, sf0001, f"{scratch_dir}/b")
    assert _set(a) == _set(b)
    q = spark.read.parquet(f"{scratch_dir}/a/quarantine")
    assert q.where(F.col("reject_reason").isNull()).count() == 0
    raw = read_raw(spark, sf0001, "fire_detections")
    assert a.count() + q.count() == raw.select("fire_id").distinct().count()


def test_reports_in_all_time_layouts_and_their_quarantine(spark, scratch_dir):
    """Made-up reports: every layout, copies, and times that cannot be read."""
    times = ["2016-10-03 05:07:09", "2016/10/3 5:07", " 2016-10-03 ", "2016年10月3日 05:07", None, "03.10.2016", "2016-13-03", "soon"]
    rows = [(i, t, 126.5 if i % 2 else None, 46.0, " 黑龙江 ", "FY", 3, None, None, None) for i, t in enumerate(times)]
    data = f"{scratch_dir}/data"
    spark.createDataFrame(rows + rows[:5], STRAW_REPORTS_SCHEMA).write.parquet(f"{data}/straw_reports.parquet")
    clean = {r.report_id: r for r in ingest_jobs.ingest_straw_reports(spark, data, scratch_dir).collect()}
    day = dt.date(2016, 10, 3)
    assert {i: (r.obs_date, r.obs_time.hour, r.obs_time.minute, r.has_point, r.admin_text) for i, r in clean.items()} == {
        0: (day, 5, 7, False, "黑龙江"), 1: (day, 5, 7, True, "黑龙江"), 2: (day, 0, 0, False, "黑龙江"), 3: (day, 5, 7, True, "黑龙江")}
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert {r.report_id: r.reject_reason for r in rejected} == {4: "missing_time"} | dict.fromkeys((5, 6, 7), "unreadable_time")
    assert len(rejected) == 4


def test_upsert_equals_full_ingest_for_several_cutoffs(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "fire_detections")
    expected = _set(clean_fires(raw), ["fire_id", "acq_date", "frp", "ingested_at"])
    for i, cutoff in enumerate([dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc),
                                dt.datetime(2050, 1, 1, tzinfo=dt.timezone.utc),
                                dt.datetime(2012, 6, 1, tzinfo=dt.timezone.utc),
                                dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)]):
        got = ingest_jobs.fire_revision_upsert(spark, sf0001, cutoff, f"{scratch_dir}/u{i}")
        assert _set(got, ["fire_id", "acq_date", "frp", "ingested_at"]) == expected


def test_merge_is_idempotent_and_order_free(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "fire_detections")
    late = raw.where(F.col("ingested_at") >= F.lit("2016-01-01").cast("timestamp"))
    early = raw.where(F.col("ingested_at") < F.lit("2016-01-01").cast("timestamp"))
    store = FireStore(spark, f"{scratch_dir}/store")
    store.merge(late, 0)          # later deliveries first
    store.merge(early, 1)         # older ones must not win
    first = _set(store.clean(["fire_id", "frp", "ingested_at"]))
    store.merge(early, 1)         # replay of a batch
    assert _set(store.clean(["fire_id", "frp", "ingested_at"])) == first
    assert first == _set(clean_fires(raw, ["fire_id", "frp", "ingested_at"]))
    compacted = store.compact(f"{scratch_dir}/compacted")
    assert _set(compacted.clean(["fire_id", "frp", "ingested_at"])) == first


def test_a_damaged_file_is_an_error_and_changes_nothing(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "fire_detections")
    store = FireStore(spark, f"{scratch_dir}/store")
    store.merge(raw.limit(0), "empty")
    assert store.clean().count() == 0
    store.merge(raw.limit(50), "first")
    damaged = next(pathlib.Path(f"{scratch_dir}/store/batch=first").glob("part-*.parquet"))
    whole = damaged.read_bytes()
    # Deliberately corrupted for the test; Spark's checksum file would hide what a reader sees.
    damaged.write_bytes(b"not parquet")
    with pytest.raises(Exception):
        store.clean().collect()
    store.merge(raw.limit(20), "second")
    damaged.write_bytes(whole)
    assert store.deliveries().count() >= 50


def _detection(spark, fire_id, date, hour, frp=5.0):
    row = {"fire_id": fire_id, "acq_date": date, "lon": 126.0, "lat": 46.0, "frp": frp,
           "ingested_at": dt.datetime(2015, 1, 1, hour), "satellite": "Terra", "daynight": "D"}
    return spark.createDataFrame([tuple(row.get(c) for c in FIRE_DETECTIONS_SCHEMA.names)], FIRE_DETECTIONS_SCHEMA)


def test_daily_table_follows_revisions_and_replays(spark, scratch_dir):
    """Made-up detections: a revision moves the only fire of a month, a batch is replayed, and one is all bad."""
    job = FireDailyStream(spark, f"{scratch_dir}/state")
    job.process_batch(_detection(spark, 1, "2014-03-01", 1), 0)
    job.process_batch(_detection(spark, 1, "2014-05-02", 2), 1)
    moved = [(dt.date(2014, 5, 2), 1, 5.0, 5.0, 5.0)]
    assert _set(job.result()) == moved
    # A stop after the store was written but not the daily table: the batch runs again.
    again = FireDailyStream(spark, f"{scratch_dir}/state")
    again.store.merge(_detection(spark, 2, "2014-06-01", 3), 2)
    again.process_batch(_detection(spark, 2, "2014-06-01", 3), 2)
    again.process_batch(_detection(spark, 3, "N/A", 4), 3)
    assert _set(again.result()) == moved + [(dt.date(2014, 6, 1), 1, 5.0, 5.0, 5.0)]
    again.process_batch(_detection(spark, 1, "N/A", 5).union(_detection(spark, 2, "N/A", 5)), 4)
    assert again.result().count() == 0


def test_csv_columns_are_taken_by_name(spark, scratch_dir):
    names = ["lat", "lon", "extra"] + [c for c in FIRE_DETECTIONS_SCHEMA.names if c not in ("lat", "lon")]
    values = {"lat": "46.5", "lon": "126.25", "fire_id": "7", "acq_date": "2014-03-01"}
    path = pathlib.Path(scratch_dir) / "fires.csv"
    for mark in ("", "\ufeff"):
        path.write_text(mark + ",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n", encoding="utf-8")
        row = read_table(spark, str(path), "fire_detections", "csv").first()
        assert (row.lat, row.lon, row.fire_id, row.acq_date) == (46.5, 126.25, 7, "2014-03-01")
    path.write_text("lon,lat\n1,2\n")
    with pytest.raises(ValueError, match="fire_id"):
        read_table(spark, str(path), "fire_detections", "csv")


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_fire_stream_survives_restart_with_late_rows_and_repeats(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "fire_detections")
    t1, t2 = F.lit("2013-01-01").cast("timestamp"), F.lit("2016-01-01").cast("timestamp")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    _land(raw.where(F.col("ingested_at") < t1), f"{landing}/batch_1")
    _land(raw.where((F.col("ingested_at") >= t1) & (F.col("ingested_at") < t2)), f"{landing}/batch_2")
    FireDailyStream(spark, state).run(f"{landing}/batch_*/*.parquet", max_files_per_trigger=1)
    # After a stop: the rest arrives, together with a re-delivery of the first batch.
    _land(raw.where(F.col("ingested_at") >= t2), f"{landing}/batch_3")
    _land(raw.where(F.col("ingested_at") < t1), f"{landing}/batch_4")
    job = FireDailyStream(spark, state)
    job.run(f"{landing}/batch_*/*.parquet", max_files_per_trigger=1)
    expected = _set(daily_fire_stats(clean_fires(raw, ["fire_id", "acq_date", "frp"])))
    got = _set(job.result())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2] and abs(g[2] - e[2]) < 1e-6 and g[4] == e[4]


def test_straw_stream_counts_each_report_once_across_restarts(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "straw_reports")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    _land(raw.where(F.col("report_id") % 2 == 0), f"{landing}/batch_1")
    StrawMonthlyStream(spark, state).run(f"{landing}/batch_*/*.parquet")
    _land(raw.where(F.col("report_id") % 2 == 1), f"{landing}/batch_2")
    _land(raw.where(F.col("report_id") % 3 == 0), f"{landing}/batch_3")   # copies, later batch
    job = StrawMonthlyStream(spark, state)
    job.run(f"{landing}/batch_*/*.parquet")
    expected = (clean_reports(raw).groupBy(F.date_format("obs_date", "yyyy-MM").alias("year_month"))
                .agg(F.count(F.lit(1)).alias("report_count")))
    assert _set(job.result()) == _set(expected)
