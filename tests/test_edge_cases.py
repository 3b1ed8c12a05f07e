"""Hand-built logs for the report rules: nulls in the newest row, late
arrivals, shared seconds and unparseable times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbusline.plans.reports import (
    dt_key_collisions,
    late_readings,
    latest_observation,
    newest_row,
    single_series_summary,
    serve_station_summary,
    summary_for_date_range,
    temperature_trend,
    untimed_bucket,
)
from nimbusline.schema import STORED_COLUMNS

TYPES = {
    "seq": "long",
    "pos": "int",
    "id": "int",
    "coord_lon": "float",
    "coord_lat": "float",
    "weather_id": "int",
    "temp": "float",
    "feels_like": "float",
    "temp_min": "float",
    "temp_max": "float",
    "pressure": "int",
    "humidity": "int",
    "sea_level": "int",
    "grnd_level": "int",
    "visibility": "int",
    "wind_speed": "float",
    "wind_deg": "int",
    "clouds_all": "int",
    "sys_type": "int",
    "sys_id": "int",
    "sys_sunrise": "int",
    "sys_sunset": "int",
    "timezone": "int",
    "cod": "int",
    "temp_celsius": "float",
}
SCHEMA = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in STORED_COLUMNS)


def _log(spark, rows):
    """Stored rows from (seq, id, dt, temp_celsius, humidity) tuples; the
    other readings are made up for the test."""
    full = []
    for seq, station, dt, celsius, humidity in rows:
        r = dict.fromkeys(STORED_COLUMNS)
        r.update(seq=seq, pos=0, id=station, dt=dt, temp_celsius=celsius, humidity=humidity, pressure=1000)
        full.append(tuple(r[c] for c in STORED_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


def test_null_in_newest_row_stays_null(spark):
    log = _log(spark, [(1, 7, "2026-03-01 10:00:00", 10.0, 50), (2, 7, "2026-03-01 11:00:00", 12.0, None)])
    row = latest_observation(log).first()
    assert row.humidity is None and row.temp_celsius == 12.0


def test_old_row_arriving_last(spark):
    rows = [(1, 7, "2026-03-01 10:00:00", 10.0, 1), (2, 7, "2026-03-01 11:00:00", 12.0, 1)]
    before = serve_station_summary(_log(spark, rows)).first()
    after = serve_station_summary(_log(spark, rows + [(3, 7, "2026-03-01 09:00:00", 20.0, 1)])).first()
    assert after.latest_temp_celsius == before.latest_temp_celsius == 12.0
    assert (before.avg_temp_celsius, after.avg_temp_celsius) == (pytest.approx(11.0), pytest.approx(14.0))
    assert after.n_obs == 3
    late = late_readings(_log(spark, rows + [(3, 7, "2026-03-01 09:00:00", 20.0, 1)])).collect()
    assert [(r.seq, r.behind_seconds) for r in late] == [(3, 7200)]


def test_shared_second_and_dt_key(spark):
    rows = [(1, 7, "2026-03-01 10:00:00", 10.0, 1), (2, 8, "2026-03-01 10:00:00", 30.0, 1)]
    log = _log(spark, rows)
    assert serve_station_summary(log).count() == 2
    series = single_series_summary(log).first()
    assert series.n_obs == 1 and series.latest_id == 8 and series.latest_temp_celsius == 30.0
    collisions = dt_key_collisions(log).first()
    assert (collisions.n_stations, list(collisions.stations)) == (2, [7, 8])


def test_unparseable_times_and_null_temperatures(spark):
    rows = [
        (1, 7, "1773305059", 5.0, 1),
        (2, 7, "2026-03-01T10:00:00Z", 6.0, 1),
        (3, 7, "2026-03-01 10:00:00", None, 1),
        (4, None, "2026-03-01 10:00:00", 4.0, 1),
    ]
    summary = {r.id: r for r in serve_station_summary(_log(spark, rows)).collect()}
    assert set(summary) == {7, None}
    assert summary[7].n_obs == 1 and summary[7].avg_temp_celsius is None and summary[7].latest_temp_celsius is None
    trend = temperature_trend(_log(spark, rows)).collect()
    assert sorted((r.id is None, r.temp_celsius) for r in trend) == [(False, None), (True, 4.0)]


def test_impossible_readings_do_not_fail_a_report(spark):
    rows = [(i, 7, f"2026-03-01 1{i}:00:00", t, 1) for i, t in enumerate((10.0, 1e30, float("inf"), float("nan"), 20.0))]
    summary = serve_station_summary(_log(spark, rows)).first()
    assert (summary.n_obs, summary.avg_temp_celsius, summary.latest_temp_celsius) == (5, 15.0, 20.0)
    assert latest_observation(_log(spark, rows[:3])).first().temp_celsius is None


def test_date_range_takes_any_iso_day_and_prunes_day_folders(spark, tmp_path):
    rows = [(d, 7, f"2026-04-{d:02} 10:00:00", 1.0 * d, 1) for d in range(1, 11)]
    log = _log(spark, rows).withColumn("obs_date", F.to_date(F.substring("dt", 1, 10)))
    log.write.partitionBy("obs_date").parquet(str(tmp_path / "log"))
    kept = summary_for_date_range(spark.read.parquet(str(tmp_path / "log")), "20260403", "2026-04-05")
    assert kept.first().n_obs == 2
    assert "PartitionFilters: [isnotnull(obs_date" in kept._jdf.queryExecution().executedPlan().toString()


def test_the_first_condition_of_the_latest_write_is_the_newest_row(spark):
    log = _log(spark, [(1, 7, "2026-03-01 10:00:00", 1.0, 1), (2, 7, "2026-03-01 10:00:00", 2.0, 2)])
    log = log.union(log.withColumn("pos", F.lit(1)).withColumn("humidity", F.lit(99)).select(*log.columns))
    assert (latest_observation(log).first().humidity, newest_row(log).first().humidity) == (2, 2)


def test_untimed_texts_split_into_few_buckets_in_order(spark):
    texts = sorted([str(1_773_300_000 + 60 * i) for i in range(2000)] + [f"2026-03-01T{i // 60:02}:{i % 60:02}:00Z" for i in range(600)] + ["", "x", "20"])
    buckets = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "dt string").coalesce(1).select(untimed_bucket(F.col("dt"))).collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) < 30
