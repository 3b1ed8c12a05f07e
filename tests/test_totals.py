"""Kept day totals equal a full recount, also after corrections of old days."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nimbusline.operators.keyed import upsert
from nimbusline.operators.messages import flat_rows, with_celsius
from nimbusline.plans.reports import serve_station_summary
from nimbusline.plans.totals import build_totals, refresh_dashboard
from nimbusline.schema import FLAT_WITH_ORDER
from nimbusline.session import prepare


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_equals_recount_at_once_and_in_portions(spark, odd, tmp_path):
    prepare(spark)
    # one month keeps the test short
    some = ~F.col("dt").startswith("2026-0") | F.col("dt").startswith("2026-03")
    stored = spark.read.parquet(os.path.join(odd, "weather_readings.parquet")).where(some)
    new = with_celsius(flat_rows(spark.read.parquet(os.path.join(odd, "weather_messages.parquet")))).where(some)
    want = serve_station_summary(upsert(stored, new, FLAT_WITH_ORDER))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    build_totals(stored, whole)
    got = refresh_dashboard(new, whole)
    assert rows_of(got.drop("n_renewed_days")) == rows_of(want)
    again = refresh_dashboard(new, whole)
    assert rows_of(again) == rows_of(got)

    build_totals(stored, parts)
    middle = new.approxQuantile("seq", [0.5], 0.0)[0]
    refresh_dashboard(new.where(F.col("seq") <= middle), parts)
    assert rows_of(refresh_dashboard(new.where(F.col("seq") > middle), parts).drop("n_renewed_days")) == rows_of(want)


def test_a_correction_renews_one_day(spark, sf0001, tmp_path):
    prepare(spark)
    stored = spark.read.parquet(os.path.join(sf0001, "weather_readings.parquet"))
    old = stored.where("dt like '2026-03-1% __:__:__' and id is not null").orderBy("dt", "seq").limit(1)
    build_totals(stored, str(tmp_path))
    fixed = old.withColumn("temp_celsius", F.lit(55.5).cast("float")).withColumn("seq", F.lit(10**12))
    got = refresh_dashboard(fixed, str(tmp_path))
    assert [r.n_renewed_days for r in got.where("n_renewed_days > 0").collect()] == [1]
    assert rows_of(got.drop("n_renewed_days")) == rows_of(serve_station_summary(upsert(stored, fixed, FLAT_WITH_ORDER)))
