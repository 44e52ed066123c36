"""Fire events, alerts and forecasts against direct computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberlens.operators import events, forecast
from emberlens.operators.links import connected_sets
from emberlens.operators.spatial import CountyIndex
from emberlens.plans import inputs, outlook_jobs
from emberlens.sources.fires import clean_fires
from emberlens.sources.tables import read_raw
from emberlens.streaming.county_alerts import CountyAlertStream

FIRES = "fire_id long, loc_x int, loc_y int, acq_date date, frp double"


def linked_groups(fires: list[tuple]) -> dict[int, int]:
    """Each fire's event by a search over all links."""
    places = defaultdict(list)
    for fire in fires:
        places[fire[1:3]].append(fire)
    event = {}
    for start in sorted(fires):
        if start[0] in event:
            continue
        waiting = [start]
        event[start[0]] = start[0]
        while waiting:
            _, x, y, day, _ = waiting.pop()
            for near in (f for dx in (-1, 0, 1) for dy in (-1, 0, 1) for f in places[x + dx, y + dy]):
                if near[0] not in event and abs((near[3] - day).days) < 7:
                    event[near[0]] = start[0]
                    waiting.append(near)
    return event


def check_events(spark, fires):
    expected, by_id = defaultdict(list), {f[0]: f for f in fires}
    for fire_id, event_id in linked_groups(fires).items():
        expected[event_id].append(by_id[fire_id])
    found = events.fire_events(events.event_days(spark.createDataFrame(fires, FIRES))).collect()
    assert len(found) == len(expected)
    for r in found:
        members = expected[r.event_id]
        frp = [f[4] for f in members if f[4] is not None]
        assert (r.fire_count, r.first_date, r.last_date) == (len(members), min(f[3] for f in members), max(f[3] for f in members))
        assert r.total_frp == pytest.approx(sum(frp)) and r.max_frp == max(frp, default=None)


def test_events_equal_a_direct_search(spark):
    rng, start = random.Random(6), dt.date(2015, 3, 1)
    crowd = [(i, rng.randrange(12), rng.randrange(12), start + dt.timedelta(rng.randrange(200)), rng.choice([None, 5.0, 7.5])) for i in range(400)]
    # A chain far longer than any single link, with ids in no order, and one fire exactly seven days after it.
    ids = rng.sample(range(1000, 1200), 200)
    chain = [(n, 100 + i, 100 - i % 2, start + dt.timedelta(6 * i), 1.0) for i, n in enumerate(ids)]
    apart = [(2000, 299, 99, chain[-1][3] + dt.timedelta(7), None)]
    check_events(spark, crowd + chain + apart)
    assert events.fire_events(events.event_days(spark.createDataFrame([], FIRES))).count() == 0


def test_only_fires_near_tile_edges_are_linked_across_the_cluster(spark, monkeypatch):
    start, links = dt.date(2015, 3, 1), []
    monkeypatch.setattr(events, "connected_sets", lambda pairs: links.append(pairs.count()) or connected_sets(pairs))
    # A block inside one tile that burns again and again, and two neighbours on either side of a tile's corner.
    block = [(100 + 400 * t + 20 * x + y, 5 + x, 5 + y, start + dt.timedelta(20 * t), 1.0) for t in range(5) for x in range(20) for y in range(20)]
    corner = [(1, 63, 64, start, 2.0), (2, 64, 63, start + dt.timedelta(6), None), (3, -1, 0, start, 1.0), (4, 0, -1, start, 1.0)]
    check_events(spark, block + corner)
    assert links and max(links) <= 2 * len(corner)


def test_connected_sets(spark):
    links = [(5, 3), (3, 9), (9, 9), (7, 8), (8, 7), (1, 2), (2, 4), (4, 6), (6, None), (40, 41)] + [(100, i) for i in range(101, 160)]
    found = {r.id: r.smallest for r in connected_sets(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, 1: 1, 2: 1, 4: 1, 6: 1, 40: 40, 41: 40} | {i: 100 for i in range(100, 160)}


def test_every_fire_belongs_to_one_event(spark, sf0001, scratch_dir):
    found = outlook_jobs.fire_events(spark, sf0001, scratch_dir)
    members = spark.read.parquet(f"{scratch_dir}/event_fires")
    fires = spark.read.parquet(f"{scratch_dir}/vegetation_fires")
    assert members.count() == fires.count() == found.agg(F.sum("fire_count")).first()[0]
    rows = [(r.fire_id, r.loc_x, r.loc_y, r.acq_date, r.frp) for r in fires.collect()]
    assert {r.fire_id: r.event_id for r in members.collect()} == linked_groups(rows)


def expected_alerts(spark, raw, counties):
    pairs = CountyIndex.build(counties).join(clean_fires(raw, ["fire_id", "acq_date", "lon", "lat"]), how="inner").toPandas()
    week = pd.to_datetime(pairs["acq_date"]).dt.isocalendar()
    counts = pairs.groupby([pairs["county_id"], week["year"], week["week"]]).size()
    most = counts.groupby(level=[0, 1]).max()
    rows = [(c, y, w, n, int(most.get((c, y - 1), 0))) for (c, y, w), n in counts.items() if y >= 2011]
    return sorted(r for r in rows if r[3] > r[4])


def test_alerts_follow_the_stream_and_survive_a_restart(spark, sf0001, scratch_dir):
    raw, counties = read_raw(spark, sf0001, "fire_detections"), inputs.counties(spark, sf0001)
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"

    def land(rows, name):
        rows.coalesce(1).write.parquet(f"{landing}/{name}")

    early = F.col("ingested_at") < F.lit("2014-01-01").cast("timestamp")
    land(raw.where(early), "batch_1")
    first = CountyAlertStream(spark, counties, state)
    first.run(f"{landing}/batch_*/*.parquet")
    assert sorted(tuple(r) for r in first.result().collect()) == expected_alerts(spark, raw.where(early), counties)
    # After a stop: the rest, the first part again, and made-up revisions that move fires and spoil dates.
    land(raw.where(~early), "batch_2")
    land(raw.where(early), "batch_3")
    later = F.col("ingested_at") + F.expr("interval 20 years")
    revised = raw.where("fire_id % 9 = 0").withColumn("ingested_at", later).withColumn(
        "acq_date", F.when(F.col("fire_id") % 2 == 0, "N/A").otherwise("2013-05-06"))
    land(revised, "batch_4")
    again = CountyAlertStream(spark, counties, state)
    again.run(f"{landing}/batch_*/*.parquet", max_files_per_trigger=1)
    expected = expected_alerts(spark, raw.union(revised), counties)
    assert sorted(tuple(r) for r in again.result().collect()) == expected
    assert expected
    # A made-up batch adds many fires in one place; running it again changes nothing.
    place = raw.where("lon between 125 and 127 and lat between 45 and 48").limit(1)
    added = place.withColumn("acq_date", F.lit("2019-06-05")).withColumn("fire_id", F.explode(F.expr("sequence(1L, 500L)")))
    results = []
    for _ in range(2):
        again.process_batch(added, 1000)
        results.append(sorted(tuple(r) for r in again.result().collect()))
    assert results[0] == results[1] != expected


def test_forecasts_beat_yesterday_and_ignore_later_fires(spark, sf001, scratch_dir):
    found = outlook_jobs.pollution_risk_forecast(spark, sf001, scratch_dir)
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert found.count() == 730 and found.where("predicted_index is null or actual_index is null").count() == 0
    assert errors.forecast_error < errors.baseline_error
    assert spark.read.parquet(f"{scratch_dir}/model").first().n_rows > 1000
    # Made-up days: the index of the last ones changes, the forecasts up to the first of them do not.
    rng, start = random.Random(1), dt.date(2015, 1, 1)
    days = [(start + dt.timedelta(i), rng.random() * 100) for i in range(1300) if i % 7]
    changed = [(day, value if day < dt.date(2018, 3, 5) else value * 50) for day, value in days if day != dt.date(2018, 3, 9)]

    def predicted(rows):
        history = forecast.index_history(spark.createDataFrame(rows, "acq_date date, pollution_index double"), "2018-12-31")
        done = forecast.forecast(history, forecast.fit_forecast(history, "2018-01-01"))
        return {r.acq_date: r.predicted_index for r in done.collect()}

    before, after = predicted(days), predicted(changed)
    assert all(before[d] == pytest.approx(after[d]) for d in before if d <= dt.date(2018, 3, 5))
    assert before[dt.date(2018, 3, 6)] != pytest.approx(after[dt.date(2018, 3, 6)])


def test_forecast_without_earlier_fires_repeats_yesterday(spark):
    history = forecast.index_history(spark.createDataFrame([(dt.date(2018, 2, 1), 30.0)], "acq_date date, pollution_index double"), "2018-02-03")
    found = forecast.forecast(history, forecast.fit_forecast(history, "2018-01-01"))
    assert [(r.actual_index, r.predicted_index) for r in found.orderBy("acq_date").collect()] == [(30.0, 0.0), (0.0, 30.0), (0.0, 0.0)]
