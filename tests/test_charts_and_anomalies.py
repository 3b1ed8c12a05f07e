"""Chart points against a plain selection, anomalies on made-up sensors, and
copies that break off."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from math import pi, sin

import pytest
from pyspark.sql import functions as F

from nimbusline.plans.anomalies import station_anomalies
from nimbusline.plans.forecast import temperature_forecast
from nimbusline.plans.reports import chart_points, temperature_series
from nimbusline.plans.store import copy_to_table
from nimbusline.session import prepare

START = datetime(2026, 3, 1)
LOG = "id long, dt string, seq long, pos int, temp_celsius float, coord_lat float, coord_lon float"


@pytest.mark.parametrize("slots", [1, 7, 200])
def test_chart_points(spark, odd, slots):
    prepare(spark)
    log = spark.read.parquet(os.path.join(odd, "weather_readings.parquet"))
    series = defaultdict(list)
    for r in temperature_series(log).where("temp_celsius is not null").collect():
        series[r.id].append((r.event_time, r.temp_celsius))
    want = set()
    for station, points in series.items():
        points.sort()
        first, whole = points[0][0], (points[-1][0] - points[0][0]).total_seconds()
        cut = defaultdict(list)
        for t, c in points:
            cut[min(slots - 1, int((t - first).total_seconds() * slots // whole)) if whole else 0].append((t, c))
        for slot, own in cut.items():
            kept = [own[0], own[-1], min(own, key=lambda p: (p[1], p[0])), min(own, key=lambda p: (-p[1], p[0]))]
            want |= {(station, *point, slot) for point in kept}
    got = [tuple(r) for r in chart_points(log, slots).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def sensors(spark, wrong=None):
    """Made-up readings of three sound stations over 60 days: daily waves round a
    level, hardly any change, and none at all.  ``wrong`` replaces single values."""
    rng, rows = random.Random(1), []
    for hour in range(0, 24 * 60, 3):
        t = START + timedelta(hours=hour)
        values = {1: 15 + 9 * sin(2 * pi * hour / 24) + rng.gauss(0, 0.5), 2: 4 + rng.random(), None: 7.0}
        for station, value in values.items():
            rows.append((station, f"{t:%Y-%m-%d %H:%M:%S}", len(rows), 0, (wrong or {}).get((station, hour), value), 10.0, 0.0))
    return spark.createDataFrame(rows, LOG)


def test_broken_readings_are_found_and_sound_stations_have_none(spark):
    prepare(spark)
    assert station_anomalies(sensors(spark)).collect() == []
    wrong = {(1, 300): 80.0, (1, 303): -40.0, (2, 600): 60.0, (None, 30): -60.0, (None, 33): float("nan")}
    found = station_anomalies(sensors(spark, wrong)).collect()
    assert {(r.id, (r.event_time - START).total_seconds() / 3600, r.temp_celsius) for r in found} == {(*k, v) for k, v in wrong.items() if v == v}
    assert max(r.typical_deviation for r in found if r.id == 1) < 4  # the waves are expected
    assert station_anomalies(sensors(spark).limit(0)).collect() == []


def test_impossible_coordinates_count_as_missing(spark):
    prepare(spark)
    log = sensors(spark).withColumn("coord_lon", F.when(F.col("seq") % 50 == 3, F.lit(float("inf"))).otherwise(F.col("coord_lon")).cast("float"))
    rows = temperature_forecast(log, "2026-04-01 00:00:00").collect()
    assert rows and all(abs(r.predicted_celsius) < 100 for r in rows)


def test_a_copy_that_breaks_off_leaves_the_table_whole(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "weather_readings.parquet"))
    table = copy_to_table(log, "weather_test", location=str(tmp_path / "space"))
    before = table.count()

    def fail(_):
        raise RuntimeError("made-up crash")

    broken = log.withColumn("name", F.udf(fail, "string")("name"))
    with pytest.raises(Exception, match="made-up crash"):
        copy_to_table(broken, "weather_test")
    assert spark.table("weather_test.weather_info").count() == before
    new = log.limit(1).withColumn("dt", F.lit("2031-01-01 00:00:00"))
    assert copy_to_table(new, "weather_test").count() == before + 1
