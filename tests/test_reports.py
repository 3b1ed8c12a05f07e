"""Reports over the stored log compared with their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from nimbusline.plans import reports as R
from nimbusline.sources import tables

CASES = {
    "table_scan": (tables.table_scan_job, R.TABLE_SCAN_SQL),
    "parse_event_time": (R.parse_event_time_job, R.PARSE_EVENT_TIME_SQL),
    "last_write_wins": (R.last_write_wins_job, R.LAST_WRITE_WINS_SQL),
    "first_seen_wins": (R.first_seen_wins_job, R.FIRST_SEEN_WINS_SQL),
    "ordered_history": (R.ordered_history_job, R.ORDERED_HISTORY_SQL),
    "newest_row": (R.newest_row_job, R.NEWEST_ROW_SQL),
    "temperature_series": (R.temperature_series_job, R.TEMPERATURE_SERIES_SQL),
    "temperature_trend": (R.temperature_trend_job, R.TEMPERATURE_TREND_SQL),
    "empty_input": (R.empty_input_job, R.EMPTY_INPUT_SQL),
    "round_readings": (R.round_readings_job, R.ROUND_READINGS_SQL),
    "average_temperature": (R.average_temperature_job, R.AVERAGE_TEMPERATURE_SQL),
    "time_extent": (R.time_extent_job, R.TIME_EXTENT_SQL),
    "latest_observation": (R.latest_observation_job, R.LATEST_OBSERVATION_SQL),
    "sun_times": (R.sun_times_job, R.SUN_TIMES_SQL),
    "average_label": (R.average_label_job, R.AVERAGE_LABEL_SQL),
    "serve_station_summary": (R.serve_station_summary_job, R.STATION_SUMMARY_SQL),
    "serve_reference_series": (R.single_series_summary_job, R.SINGLE_SERIES_SQL),
    "daily_station_averages": (R.daily_station_averages_job, R.DAILY_STATION_AVERAGES_SQL),
    "summary_for_date_range": (R.summary_for_date_range_job, R.SUMMARY_FOR_DATE_RANGE_SQL),
    "station_trend_for_city": (R.station_trend_for_city_job, R.STATION_TREND_FOR_CITY_SQL),
    "corrections_audit": (R.corrections_audit_job, R.CORRECTIONS_AUDIT_SQL),
    "late_readings": (R.late_readings_job, R.LATE_READINGS_SQL),
    "dt_key_collisions": (R.dt_key_collisions_job, R.DT_KEY_COLLISIONS_SQL),
    "hourly_station_averages": (R.hourly_station_averages_job, R.HOURLY_STATION_AVERAGES_SQL),
    "station_freshness": (R.station_freshness_job, R.STATION_FRESHNESS_SQL),
    "station_gaps": (R.station_gaps_job, R.STATION_GAPS_SQL),
    "daily_condition_mix": (R.daily_condition_mix_job, R.DAILY_CONDITION_MIX_SQL),
    "condition_changes": (R.condition_changes_job, R.CONDITION_CHANGES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(request):
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in ("weather_readings", "weather_messages", "api_responses", "locations"):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name + '.parquet')}'")
            cons[folder] = con
        return cons[folder]

    yield connect
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, duck, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = _rows(df.collect())
    cur = duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert df.columns == cols
    assert got == want


def test_station_summary_empty_input(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "weather_readings.parquet")).limit(0)
    out = R.serve_station_summary(log)
    assert out.count() == 0
    assert out.columns == ["id", "n_obs", "avg_temp_celsius", "latest_temp_celsius", "first_time", "last_time"]
    assert R.single_series_summary(log).count() == 0
    assert R.newest_row(log).count() == 0


def test_date_range_reaches_the_scan(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "weather_readings.parquet"))
    plan = R.summary_for_date_range(log)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(dt,2026-04-01)" in plan


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "weather_readings.parquet"))
    a = _rows(R.serve_station_summary(log).collect())
    b = _rows(R.serve_station_summary(log.repartition(3)).collect())
    c = _rows(R.ordered_history(log.repartition(5, "seq")).collect())
    assert a == b
    assert c == _rows(R.ordered_history(log).collect())
