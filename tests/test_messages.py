"""Topic records to flat rows, checked against a plain-Python parse."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import flat_rows as brute_flat_rows
from brute import reject_reason as brute_reason
from nimbusline.operators.messages import (
    celsius_rows,
    decode_messages,
    explode_conditions,
    flat_rows,
    flatten_observation,
    parse_observations,
    quarantine,
)
from nimbusline.plans.ingest import encode_observations, reject_summary
from nimbusline.schema import FLAT_COLUMNS
from nimbusline.session import prepare

COLS = [*FLAT_COLUMNS, "seq", "pos"]


def _records(folder):
    t = pq.read_table(os.path.join(folder, "weather_messages.parquet"), columns=["seq", "value"])
    return list(zip(t.column("seq").to_pylist(), t.column("value").to_pylist()))


def _key(row):
    return tuple(row[c] for c in COLS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flat_rows_match_plain_python(spark, which, request):
    folder = request.getfixturevalue(which)
    messages = spark.read.parquet(os.path.join(folder, "weather_messages.parquet"))
    got = Counter(_key(r.asDict()) for r in celsius_rows(messages).select(*COLS).collect())
    want = Counter(_key(r) for seq, value in _records(folder) for r in brute_flat_rows(seq, value))
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_reasons_match_plain_python(spark, which, request):
    folder = request.getfixturevalue(which)
    messages = spark.read.parquet(os.path.join(folder, "weather_messages.parquet"))
    got = Counter((r.seq, r.reason) for r in quarantine(messages).collect())
    want = Counter((seq, brute_reason(v)) for seq, v in _records(folder) if brute_reason(v) is not None)
    assert got == want
    summary = {r.reason: (r.n, r.share) for r in reject_summary(messages).collect()}
    total = len(_records(folder))
    reasons = Counter(brute_reason(v) for _, v in _records(folder))
    assert summary == {k: (n, n / total) for k, n in reasons.items() if k is not None}


# Made-up payloads for the test, each exercising one rule.
EDGE_PAYLOADS = [
    None,
    "",
    "not json",
    '{"weather": [{"id": 1, "icon": "01d"}], "main": {"te',
    '[{"weather": [{"id": 1}]}]',
    "null",
    '{"weather": {"id": 1, "icon": "x"}}',
    '{"weather": []}',
    '{"cod": "404", "message": "city not found"}',
    '{"weather": [null], "id": 7, "dt": "2026-03-01 00:00:00"}',
    '{"weather": [{"id": 1, "icon": "a"}, {"id": 2, "icon": "b"}], "id": 8, "rain": {"1h": 1}}',
    '{"weather": [{"id": 1}], "main": {"humidity": 2.5, "temp": 300.15, "temp_celsius": 99}, "cod": "404",'
    ' "sys": {"sunrise": 2147483648}, "dt": 1700000000, "id": 9}',
]


def test_flatten_and_explode_counts(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "weather_messages.parquet"))
    flat = flatten_observation(decode_messages(messages))
    assert flat.count() == messages.count()
    assert flat.columns[:4] == ["seq", "coord_lon", "coord_lat", "weather"]
    assert len(flat.columns) == 28
    exploded = explode_conditions(flat)
    assert exploded.columns[:3] == ["seq", "pos", "condition"]
    assert exploded.count() == flat_rows(messages).count()


def test_encode_round_trip(spark, odd):
    messages = spark.read.parquet(os.path.join(odd, "weather_messages.parquet"))
    parsed = parse_observations(decode_messages(messages))
    encoded = encode_observations(parsed)
    again = parse_observations(decode_messages(encoded))
    a = parsed.where(F.col("data").isNotNull()).select("seq", F.to_json("data").alias("j"))
    b = again.select("seq", F.to_json("data").alias("j"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert encoded.count() == parsed.where(F.col("data").isNotNull()).count()
    sample = encoded.first()
    assert isinstance(json.loads(bytes(sample.value).decode("utf-8")), dict)


def test_single_parse_in_ingest_plan(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "weather_messages.parquet"))
    plan = celsius_rows(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(coord") == 1
    assert "Python" not in plan


GOOD = '{"id":1,"dt":"2026-03-01 00:00:00","weather":[{"id":5,"main":"Rain"}]}'

# Made-up payloads, each with what ingest makes of it: the conditions' names,
# or the reason why there is no row.
PAYLOADS = {
    GOOD: ["Rain"],
    f"  {GOOD}\n": ["Rain"],
    GOOD.replace("1,", "1,\"id\":2,", 1): ["Rain"],
    GOOD.replace("5", '"five"'): ["Rain"],
    GOOD.replace("}]", '},"junk",null,7]'): ["Rain", None, None, None],
    GOOD.replace("}]", '}],"humidity":NaN'): "not_an_object",
    GOOD.replace('"', "'"): "not_an_object",
    GOOD + " junk": "not_an_object",
    GOOD + GOOD: "not_an_object",
    GOOD + "," + GOOD: "not_an_object",
    GOOD + "],[" + GOOD: "not_an_object",
    f"[{GOOD}]": "not_an_object",
    GOOD[:-1]: "not_an_object",
    "null": "not_an_object",
    "": "not_an_object",
    None: "null_value",
    "{}": "no_conditions",
    '{"weather":{"id":5}}': "no_conditions",
    '{"weather":[]}': "no_conditions",
}


def test_every_payload_is_either_stored_or_set_aside(spark):
    prepare(spark)
    rows = [(i, 0, i, None if p is None else bytearray(p.encode())) for i, p in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(rows, "seq long, msg_partition int, msg_offset long, value binary")
    stored, aside = {}, {r.seq: r.reason for r in quarantine(messages).collect()}
    for r in celsius_rows(messages).orderBy("seq", "pos").collect():
        stored.setdefault(r.seq, []).append(r.weather_main)
    assert not set(stored) & set(aside)
    assert {**stored, **aside} == dict(enumerate(PAYLOADS.values()))
