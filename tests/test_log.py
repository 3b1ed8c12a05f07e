"""Logs written trigger by trigger: compaction, replays, readers, leftovers."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import types as T
from nimbusline.streaming.log import MERGED, TriggerLog, batch_path, compact_log

SCHEMA = "id int, dt string, obs_date date"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def log(spark, tmp_path):
    """Three triggers; rows of both days, a day of its own for null, a repeated row."""
    log = TriggerLog(spark, str(tmp_path / "log"), T._parse_datatype_string(SCHEMA), grace=0.0)
    for n in range(3):
        rows = [(i, f"2026-03-0{d} 0{n}:00:00", f"2026-03-0{d}") for i in range(5) for d in (1, 2)] + [(None, "odd", None), (1, "twice", None)]
        log.write(spark.createDataFrame(rows, "id int, dt string, day string").selectExpr("id", "dt", "cast(day as date) obs_date"), n)
    return log


def test_readers_see_each_row_once_whatever_is_merged(spark, log):
    want = rows_of(log.read())
    earlier = log.read()
    report = {r.obs_date and r.obs_date.day: tuple(r)[1:] for r in compact_log(log).collect()}
    assert {day: (n, stations, after) for day, (n, stations, _, after) in report.items()} == {1: (15, 5, 1), 2: (15, 5, 1), None: (6, 2, 1)}
    assert all(before >= 3 for _, _, before, _ in report.values())
    assert rows_of(log.read()) == want == rows_of(earlier)
    log.write(spark.createDataFrame([(9, "new", None)], SCHEMA), 3)
    assert rows_of(log.read()) == sorted([*want, (9, "new", None)], key=repr)
    assert rows_of(log.read(before=3)) == want
    log.compact()
    log.compact()
    assert log.read().count() == len(want) + 1


def test_a_merge_moves_the_rows_once(spark, log, monkeypatch):
    """Also where the log is too large for Spark to see that its list of days is short."""
    dealt = []
    deal = log._deal
    monkeypatch.setattr(log, "_deal", lambda rows: dealt.append(deal(rows)) or dealt[-1])
    want = rows_of(log.read())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log.compact()
        plan = dealt[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows_of(log.read()) == want


def test_replaced_folders_of_this_run_go_and_others_stay(spark, log):
    want = rows_of(log.read())
    os.makedirs(os.path.join(log.path, MERGED, "upto=7-broken"))  # a merge that was interrupted
    other = TriggerLog(spark, log.path, log.schema, grace=0.0)
    other.compact()
    assert other.remove_replaced() == [] and os.path.isdir(batch_path(log.path, 0))
    log.write(spark.createDataFrame([(9, "new", None)], SCHEMA), 3)
    log.compact()
    assert set(log.remove_replaced()) == {batch_path(log.path, 3)}  # the others had been replaced before
    assert rows_of(log.read()) == sorted([*want, (9, "new", None)], key=repr)


def test_one_station_skips_row_groups_by_bloom_filters(spark, tmp_path):
    log = TriggerLog(spark, str(tmp_path / "log"), T._parse_datatype_string(SCHEMA))
    log.write(spark.range(1000).selectExpr("cast(id * 2 as int) id", "'x' dt", "date'2026-03-01' obs_date"), 0)
    log.compact()
    assert log.read().where("id = 10").count() == 1
    absent = log.read().where("id = 11")  # within the range of ids, but in no file
    assert absent.count() == 0
    files = [os.path.join(d, f) for d, _, names in os.walk(os.path.join(log.path, MERGED)) for f in names if f.endswith(".parquet")]
    found = duckdb.sql(f"SELECT path_in_schema, bloom_filter_offset FROM parquet_metadata({files})").fetchall()
    assert {column for column, offset in found if offset} == {"id"}
