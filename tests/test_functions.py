"""Rounding, time parsing, display text and request addresses."""

from __future__ import annotations

import datetime as dt
import os
import urllib.parse

import pytest
from pyspark.sql import functions as F

from nimbusline.functions.convert import event_time, hour_minute, hundredths, round2
from nimbusline.functions.display import average_label, fixed2_from_cents, short_decimal_from_cents
from nimbusline.plans.acquire import SERVICE_URL, request_url
from nimbusline.plans.reports import current_conditions, unit_labels


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (-0.001,), (float("nan"),), (None,), (26.999994,), (2.675,)], "x double")
    got = [r.r for r in df.select(round2("x").alias("r")).collect()]
    assert got[:3] == [0.12, 0.38, 0.0]
    assert str(got[2]) == "0.0"
    assert got[3] is None and got[4] is None
    assert got[5] == 27.0


def test_event_time_exact_form_only(spark):
    values = ["2026-03-01 09:30:00", "2026-03-01T09:30:00Z", "1773305059", " 2026-03-01 09:30:00", "2026-02-30 00:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "dt string")
    got = [r.t for r in df.select(event_time("dt").alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 9, 30, 0)
    assert got[1:] == [None] * 5


def test_decimal_text(spark):
    df = spark.createDataFrame([(2700,), (804,), (-350,), (5,), (-5,), (0,), (None,)], "c long")
    short = [r.s for r in df.select(short_decimal_from_cents("c").alias("s")).collect()]
    fixed = [r.s for r in df.select(fixed2_from_cents("c").alias("s")).collect()]
    assert short == ["27.0", "8.04", "-3.5", "0.05", "-0.05", "0.0", None]
    assert fixed == ["27.00", "8.04", "-3.50", "0.05", "-0.05", "0.00", None]


def test_average_label(spark):
    df = spark.createDataFrame([(12.565769,), (8.0,), (-0.5,), (None,)], "m double")
    assert [r.l for r in df.select(average_label("m").alias("l")).collect()] == [
        "Avg Temp: 12.57°C",
        "Avg Temp: 8.00°C",
        "Avg Temp: -0.50°C",
        None,
    ]


def test_sun_times(spark):
    df = spark.createDataFrame([(1704096000,), (None,)], "s int")
    out = df.select(hour_minute("s").alias("utc"), hour_minute("s", "Asia/Tokyo").alias("tokyo")).collect()
    assert (out[0].utc, out[0].tokyo) == ("08:00", "17:00")
    assert out[1].utc is None


def test_labels_of_a_row(spark):
    # Made-up readings for the test.
    df = spark.createDataFrame(
        [(1, 0, 1, 26.999994, 55, 1012, 3.456, 180, 40, 10000, "u", 1704096000, 1704139200, None)],
        "seq long, pos int, id int, temp_celsius float, humidity int, pressure int, wind_speed float, wind_deg int,"
        " clouds_all int, visibility int, weather_icon string, sys_sunrise int, sys_sunset int, x int",
    )
    labels = unit_labels(df).first()
    assert labels.temp_label == "27.0°C"
    assert (labels.humidity_label, labels.pressure_label) == ("55 %", "1012 hPa")
    assert (labels.wind_label, labels.wind_deg_label) == ("3.46 m/s", "180°")
    assert (labels.clouds_label, labels.visibility_label) == ("40 %", "10000 meters")
    cc = current_conditions(df.withColumn("temp_celsius", round2("temp_celsius"))).first()
    assert (cc.temp_label, cc.sunrise, cc.sunset, cc.icon_url) == ("27.0°C", "08:00", "20:00", "u")


def test_hundredths_of_narrowed_celsius(spark):
    df = spark.createDataFrame([(300.15,)], "t float")
    c = df.select(hundredths((F.col("t").cast("double") - 273.15).cast("float")).alias("c")).first().c
    assert c == 2700


def test_request_url_matches_percent_encoding(spark, odd):
    locations = spark.read.parquet(os.path.join(odd, "locations.parquet"))
    got = {r.location_id: r.url for r in locations.select("location_id", request_url(F.col("city")).alias("url")).collect()}
    cities = {r.location_id: r.city for r in locations.select("location_id", "city").collect()}
    for lid, city in cities.items():
        if city is None:
            assert got[lid] is None
        else:
            q = urllib.parse.quote(city, safe="-._").replace("~", "%7E")
            assert got[lid] == f"{SERVICE_URL}?q={q}"


@pytest.mark.parametrize("city", ["a b", "a+b", "x*y~z", "Ünïcödé", "  pad  ", "a/b?c=d&e"])
def test_request_url_special_characters(spark, city):
    got = spark.createDataFrame([(city,)], "c string").select(request_url(F.col("c")).alias("u")).first().u
    assert got == SERVICE_URL + "?q=" + urllib.parse.quote(city, safe="-._").replace("~", "%7E")
