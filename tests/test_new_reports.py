"""Spells, forecasts, reconciliation, repeated observations and table copies
against plain Python over the same rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nimbusline.operators.keyed import last_write_wins
from nimbusline.plans import acquire, audit, forecast, ingest, reports, store
from nimbusline.schema import FLAT_COLUMNS


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _report_rows(spark, folder):
    log = spark.read.parquet(os.path.join(folder, "weather_readings.parquet"))
    return reports.keyed_rows(log, cols=["id", "dt", "seq", "pos", "weather_main", "temp_celsius"]).collect()


def test_rain_spells(spark, folder):
    stations, want = defaultdict(list), set()
    for r in _report_rows(spark, folder):
        stations[r.id].append((r.event_time, r.weather_main == "Rain"))
    for station, rows in stations.items():
        run = []
        for t, rainy in [*sorted(rows), (None, False)]:
            if rainy:
                run.append(t)
            elif run:
                want.add((station, run[0], run[-1], len(run), int((run[-1] - run[0]).total_seconds())))
                run = []
    got = reports.rain_spells_job(spark, folder).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_forecast_beats_the_station_mean_and_ignores_the_future(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "weather_readings.parquet"))
    split = datetime(2026, 8, 1)
    points = [r for r in _report_rows(spark, sf001) if r.temp_celsius is not None]
    past = defaultdict(list)
    for r in points:
        if r.event_time < split:
            past[r.id].append(r.temp_celsius)
    everything = [t for ts in past.values() for t in ts]
    rows = forecast.temperature_forecast(log).collect()
    assert len(rows) == sum(r.event_time >= split for r in points)
    plain = [abs(r.temp_celsius - sum(ts) / len(ts)) for r in rows for ts in [past.get(r.id) or everything]]
    assert sum(abs(r.temp_celsius - r.predicted_celsius) for r in rows) < 0.7 * sum(plain)
    warmer = log.withColumn("temp_celsius", F.when(F.col("dt") < "2026-08-01", F.col("temp_celsius")).otherwise(F.lit(40.0).cast("float")))
    again = {(r.id, r.event_time): r.predicted_celsius for r in forecast.temperature_forecast(warmer).collect()}
    assert all(again[r.id, r.event_time] == pytest.approx(r.predicted_celsius) for r in rows)
    assert forecast.temperature_forecast(log, "2020-01-01 00:00:00").count() == forecast.temperature_forecast(log, "2030-01-01 00:00:00").count() == 0


def test_reconciliation(spark, folder):
    sides = []
    for rows in (ingest.ingest_messages_batch_job(spark, folder), last_write_wins(spark.read.parquet(os.path.join(folder, "weather_readings.parquet")))):
        sides.append({(r.id, r.dt): r for r in rows.collect()})
    topic, table = sides
    same = lambda a, b: a == b or a != a and b != b
    want = {}
    for key in topic.keys() | table.keys():
        if key not in table or key not in topic:
            want[key] = ("missing_in_table" if key in topic else "missing_in_topic", None)
        elif changed := [c for c in sorted(FLAT_COLUMNS) if c not in ("id", "dt") and not same(topic[key][c], table[key][c])]:
            want[key] = ("differs", changed)
    got = audit.reconcile_topic_and_table_job(spark, folder).collect()
    assert len(got) == len(want) and {(r.id, r.dt): (r.status, r.changed) for r in got} == want


def test_repeated_observations(spark, folder):
    responses = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()}
    replies = defaultdict(list)
    for poll in acquire.fetch_with_retry_job(spark, folder).where("response_id is not null").collect():
        r, dt = responses[poll.response_id], json.loads(poll.body).get("dt")
        if type(dt) is int:
            replies[r["location_id"]].append((dt, r["requested_at"].replace(tzinfo=timezone.utc).timestamp() - dt))
    got = {r.location_id: r for r in acquire.repeated_observations_job(spark, folder).collect()}
    assert set(got) == set(replies)
    for location, seen in replies.items():
        r, different = got[location], len({dt for dt, _ in seen})
        assert (r.n_replies, r.n_observations) == (len(seen), different)
        assert r.repeated_share == pytest.approx(1 - different / len(seen))
        assert r.mean_age_seconds == pytest.approx(sum(age for _, age in seen) / len(seen), abs=1e-4)


def test_copies_to_a_named_table(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "weather_readings.parquet"))
    want = sorted(map(str, last_write_wins(log).select(*store.COLUMNS).collect()))
    half = log.where("seq % 2 = 0")
    for rows in (half, log, log):
        copied = store.copy_to_table(rows, "copy_test", "readings", location=str(tmp_path / "copy_test"))
    assert copied.columns == store.COLUMNS and len(copied.columns) == 30
    assert sorted(map(str, copied.collect())) == want
    store.write_to_connector(half, "parquet", {"path": str(tmp_path / "files")})
    assert store.read_from_connector(spark, "parquet", {"path": str(tmp_path / "files")}).count() == half.count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read_from_connector(spark, "parquet", {"path": str(tmp_path / "none")})
