"""Reply validation, retries and producer records against plain Python."""

from __future__ import annotations

import json
import os
import sys
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from nimbusline.operators.fetch import fetch_observations
from nimbusline.plans.acquire import (
    ICON_URL_PREFIX,
    ICON_URL_SUFFIX,
    REQUIRED_PATHS,
    acquire_observations,
    fetch_with_retry,
    icon_urls,
    stamp_ingest_time,
    valid_observations,
)
from nimbusline.session import prepare


def _responses(folder):
    return pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()


def _brute_reason(body):
    if body is None:
        return "no_body"
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for path in REQUIRED_PATHS:
        if path == "weather[0].icon":
            w = obj.get("weather")
            v = w[0].get("icon") if isinstance(w, list) and w and isinstance(w[0], dict) else None
        else:
            v = obj
            for p in path.split("."):
                v = v.get(p) if isinstance(v, dict) else None
        if v is None:
            return "missing:" + path
    return None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_and_retry(spark, request, which):
    folder = request.getfixturevalue(which)
    df = spark.read.parquet(os.path.join(folder, "api_responses.parquet"))
    rows = _responses(folder)
    got = {r.response_id: (r.valid, r.reason) for r in valid_observations(df).collect()}
    want = {r["response_id"]: (_brute_reason(r["body"]) is None, _brute_reason(r["body"])) for r in rows}
    assert got == want

    polls = defaultdict(list)
    for r in rows:
        polls[r["poll_id"]].append(r)
    expected = {}
    for pid, attempts in polls.items():
        tried = sorted((a for a in attempts if a["attempt"] <= 3), key=lambda a: a["attempt"])
        win = next((a for a in tried if _brute_reason(a["body"]) is None), None)
        if win:
            expected[pid] = (win["attempt"], win["response_id"], win["body"], False)
        else:
            expected[pid] = (len(tried), None, None, True)
    got = {r.poll_id: (r.attempts, r.response_id, r.body, r.error is not None) for r in fetch_with_retry(df).collect()}
    assert got == expected


def test_producer_records(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    stamps = {r.response_id: r.dt for r in stamp_ingest_time(df).collect()}
    polls = {r.poll_id: r for r in fetch_with_retry(df).collect() if r.response_id is not None}
    records = acquire_observations(df).collect()
    assert len(records) == len(polls)
    for rec in records:
        poll = polls[rec.poll_id]
        body = json.loads(poll.body)
        value = json.loads(bytes(rec.value).decode("utf-8"))
        assert rec.msg_key is None
        assert value["dt"] == stamps[poll.response_id]
        assert value["weather"][0]["icon"] == ICON_URL_PREFIX + body["weather"][0]["icon"] + ICON_URL_SUFFIX
        assert value["weather"][1:] == body["weather"][1:]
        for k in body:
            if k not in ("dt", "weather"):
                assert value[k] == body[k]
        assert set(value) == set(body) | {"dt"}
        assert "temp_celsius" not in value or "temp_celsius" in body


def test_icon_urls(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    got = {(r.response_id, r.pos): r.icon for r in icon_urls(df).collect()}
    want = {}
    for r in _responses(sf001):
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            obj = json.loads(r["body"])
        except ValueError:
            continue
        w = obj.get("weather") if isinstance(obj, dict) else None
        if not isinstance(w, list):
            continue
        for i, c in enumerate(w):
            code = c.get("icon") if isinstance(c, dict) else None
            want[(r["response_id"], i)] = None if code is None else (ICON_URL_PREFIX + code + ICON_URL_SUFFIX if i == 0 else code)
    assert got == want


def test_stamp_truncates_fraction(spark):
    df = spark.createDataFrame(
        [(1, 200, "2026-03-01 10:00:59.999"), (2, 500, "2026-03-01 10:00:00")], "response_id long, http_status int, t string"
    ).select("response_id", "http_status", F.to_timestamp("t").alias("requested_at"))
    assert [tuple(r) for r in stamp_ingest_time(df).collect()] == [(1, "2026-03-01 10:00:59")]


# The stub fetchers below travel to the executors with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _always(api_key, city):
    return {"name": city}


_counts: dict = {}


def _flaky(api_key, city):
    _counts[city] = _counts.get(city, 0) + 1
    if city.startswith("down"):
        raise ConnectionError("refused")
    if city.startswith("slow") and _counts[city] < 3:
        raise TimeoutError("timed out")
    return json.dumps({"name": city})


def test_fetch_with_stub_fetchers(spark):
    # Made-up locations for the test.
    locations = spark.createDataFrame(
        [(1, "up"), (2, "slow town"), (3, "down town"), (4, None)], "location_id long, city string"
    )
    got = {r.location_id: r for r in fetch_observations(locations, _flaky, delay=0.0, concurrency=2).collect()}
    assert json.loads(got[1].value) == {"name": "up"} and got[1].attempts == 1 and got[1].error is None
    assert got[2].value is not None and got[2].attempts == 3
    assert got[3].value is None and got[3].attempts == 3 and "refused" in got[3].error
    assert got[4].value is None and got[4].error == "no city"
    again = fetch_observations(locations, _always, delay=0.0).where(F.col("city").isNotNull())
    assert {json.loads(r.value)["name"] for r in again.collect()} == {"up", "slow town", "down town"}
    with pytest.raises(ValueError):
        fetch_observations(locations, None)


def test_poll_outcomes(spark, sf001):
    from nimbusline.plans.acquire import poll_outcomes

    df = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    polls = fetch_with_retry(df).collect()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for p in polls:
        w = want[p.location_id]
        w[0] += 1
        if p.response_id is None:
            w[3] += 1
        elif p.attempts == 1:
            w[1] += 1
        else:
            w[2] += 1
    got = {r.location_id: [r.n_polls, r.n_first_try, r.n_retried, r.n_failed] for r in poll_outcomes(df).collect()}
    assert got == dict(want)
    for r in poll_outcomes(df).collect():
        assert r.failed_share == pytest.approx(r.n_failed / r.n_polls)


def test_icon_urls_odd_elements(spark):
    # Made-up replies for the test.
    bodies = [
        (1, 200, '{"weather": [{"icon": "10d"}, "junk", null, {"id": 1}, {"icon": "01n"}]}'),
        (2, 200, '{"weather": {"icon": "10d"}}'),
        (3, 200, '{"weather": []}'),
        (4, 500, '{"weather": [{"icon": "10d"}]}'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, http_status int, body string")
    got = sorted((r.response_id, r.pos, r.icon) for r in icon_urls(df).collect())
    assert got == [(1, 0, ICON_URL_PREFIX + "10d" + ICON_URL_SUFFIX), (1, 1, None), (1, 2, None), (1, 3, None), (1, 4, "01n")]


def replies(spark, *rows):
    """Attempts of one poll each: (poll_id, attempt, body)."""
    full = [(i, p, 7, a, datetime(2026, 3, 1, 0, 0, i), 200, None, body) for i, (p, a, body) in enumerate(rows)]
    return spark.createDataFrame(
        full, "response_id long, poll_id long, location_id long, attempt int, requested_at timestamp, http_status int, error string, body string"
    )


# A made-up complete reply.
REPLY = (
    '{"weather":[{"icon":"10d"}],"main":{"temp":1,"humidity":2,"pressure":3},'
    '"wind":{"speed":1,"deg":2},"clouds":{"all":0},"visibility":9,"id":1,"id":2}'
)


def test_polls_without_an_attempt_in_the_budget_fail_but_stay(spark):
    prepare(spark)
    rows = {r.poll_id: r for r in fetch_with_retry(replies(spark, (1, 4, REPLY), (2, 2, REPLY), (3, 1, None), (3, 5, REPLY))).collect()}
    assert (rows[1].attempts, rows[1].body) == (0, None) and rows[1].error
    assert (rows[2].attempts, rows[2].body, rows[2].error) == (2, REPLY, None)
    assert (rows[3].attempts, rows[3].body) == (1, None) and rows[3].error


def test_odd_later_conditions_and_repeated_keys_do_not_spoil_a_reply(spark):
    prepare(spark)
    odd = replies(spark, (1, 1, REPLY.replace("}]", '},"junk"]')), (2, 1, REPLY), (3, 1, REPLY.replace('"10d"', "null")))
    assert [r.reason for r in valid_observations(odd).orderBy("response_id").collect()] == [None, None, "missing:weather[0].icon"]
    values = [json.loads(r.value) for r in acquire_observations(odd).collect()]
    assert [v["id"] for v in values] == [2, 2]
