"""What payloads lose at ingest, and the nearest station of every location."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime
from math import asin, cos, isfinite, radians, sin, sqrt

from nimbusline.plans.drift import schema_drift
from nimbusline.plans.nearest import current_weather_everywhere
from nimbusline.session import prepare


def test_lost_fields_and_values(spark):
    """Made-up payloads, one with each kind of loss."""
    prepare(spark)
    payloads = {
        1: '{"id": 5, "dt": 7, "main": {"temp": 1e2, "humidity": 50, "Temp": 1}, "rain": {"1h": 2}, "temp_celsius": 1}',
        2: '{"id": 5.0, "main": {"humidity": 2.5, "pressure": 5000000000, "temp": "x"}, "rain": 1, "name": null}',
        3: '{"weather": [{"id": 1, "new": 2}, {"id": "1", "new": 3}, null, 4], "wind": 3, "clouds": []}',
        4: '{"weather": {"id": 1}, "cod": 1e2, "timezone": true, "base": {"a": 1}}',
        5: '{"rain": 1} x',
        6: None,
    }
    rows = [(seq, datetime(2026, 3, seq), None if p is None else bytearray(p.encode())) for seq, p in payloads.items()]
    got = schema_drift(spark.createDataFrame(rows + rows[:2], "seq long, msg_time timestamp, value binary")).collect()
    assert {(r.path, r.problem): r.n_messages for r in got} == {
        ("main.Temp", "unknown_field"): 1, ("rain", "unknown_field"): 2, ("id", "unfit_value"): 1, ("main.humidity", "unfit_value"): 1,
        ("main.pressure", "unfit_value"): 1, ("main.temp", "unfit_value"): 1, ("weather[].new", "unknown_field"): 1, ("weather[].id", "unfit_value"): 1,
        ("weather[]", "unfit_value"): 1, ("wind", "unfit_value"): 1, ("clouds", "unfit_value"): 1, ("weather", "unfit_value"): 1,
        ("cod", "unfit_value"): 1, ("timezone", "unfit_value"): 1,
    }
    rain = next(r for r in got if r.path == "rain")
    assert (rain.first_time.day, rain.last_time.day) == (1, 2)


def test_members_are_read_once(spark):
    """However often a member's value is looked at."""
    prepare(spark)
    topic = spark.range(5).selectExpr("id as seq", "timestamp_seconds(id) as msg_time", "cast(cast(id as string) as binary) as value")
    plan = schema_drift(topic)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.humidity") == 1


def km(a, b):
    """Great-circle distance by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = [[radians(x) for x in p] for p in (a, b)]
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(h)))


def test_nearest_against_all_pairs(spark):
    prepare(spark)
    rng = random.Random(2)
    dense = lambda: (48 + rng.random(), 8 + rng.random())
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    stations = {i: dense() if i % 3 else anywhere() for i in range(60)}
    stations[100] = stations[7]
    log = [(i, f"2026-08-27 12:00:{i % 60:02}", i, 0, 10.0 + i, "Clear", *p) for i, p in stations.items()]
    log += [(200, "2026-08-20 00:00:00", 900, 0, 1.0, "Old", 10.0, 10.0), (201, "2026-08-27 00:00:00", 901, 0, None, "None", 11.0, 11.0)]
    log += [(None, "2026-08-27 00:00:00", 902, 0, 1.0, "Null", 12.0, 12.0), (202, "2026-08-27 00:00:00", 903, 0, 1.0, "Inf", float("inf"), 1.0)]
    places = {i: dense() if i % 2 else anywhere() for i in range(1000, 1120)} | {200: (10.0, 10.0), 5: (0.0, 0.0), 1: (None, None), 300: (None, 1.0), 301: (float("nan"), 1.0), 302: (90.0, 0.0)}
    schema = "id int, dt string, seq long, pos int, temp_celsius float, weather_main string, coord_lat double, coord_lon double"
    got = current_weather_everywhere(
        spark.createDataFrame([(i, *p) for i, p in places.items()], "location_id long, lat double, lon double"), spark.createDataFrame(log, schema)
    ).collect()
    assert len(got) == len(places)
    for r in got:
        place = places[r.location_id]
        if r.location_id in stations:
            assert (r.station_id, r.distance_km) == (r.location_id, 0)
        elif None in place or not all(map(isfinite, place)):
            assert tuple(r)[1:] == (None,) * 5
        else:
            distance, station = min((round(km(place, p), 6), i) for i, p in stations.items())
            assert r.station_id == station and abs(r.distance_km - distance) < 1e-4


def test_every_payload_of_the_topic(spark, odd):
    """Paths with unknown members agree with a plain walk over the top level."""
    prepare(spark)
    messages = spark.read.parquet(os.path.join(odd, "weather_messages.parquet"))
    known = {"coord", "weather", "base", "main", "visibility", "wind", "clouds", "dt", "sys", "timezone", "id", "name", "cod", "temp_celsius"}
    want = {}
    for seq, value in {(r.seq, bytes(r.value)) for r in messages.where("value is not null").collect()}:
        try:
            found = json.loads(value.decode())
        except ValueError:
            continue
        for name in set(found) - known if isinstance(found, dict) else ():
            want.setdefault(name, set()).add(seq)
    got = {r.path: r.n_messages for r in schema_drift(messages).where("problem = 'unknown_field' and path not like '%.%' and path not like '%[]%'").collect()}
    assert got == {name: len(seqs) for name, seqs in want.items()} and got
