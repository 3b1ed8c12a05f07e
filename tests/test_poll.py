"""Polling with made-up replies, and the way from replies to the dashboard."""

from __future__ import annotations

import json
import os
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle


from nimbusline.operators.keyed import last_write_wins
from nimbusline.operators.messages import celsius_rows
from nimbusline.operators.poll import Reply, is_complete, poll_locations, publish_polls
from nimbusline.plans.acquire import valid_observations
from nimbusline.plans.reports import station_dashboard
from nimbusline.session import prepare_stream
from nimbusline.streaming.dashboard import replies_to_dashboard, topic_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY = {"weather": [{"icon": "10d"}], "main": {"temp": 1, "humidity": 2, "pressure": 3}, "wind": {"speed": 1, "deg": 2}, "clouds": {"all": 0}, "visibility": 9}


def flaky(location, attempt):
    """Fails outright, then answers without visibility, then answers in full;
    for the second location it never gets that far."""
    if attempt == 1:
        raise ConnectionError("made-up failure")
    body = dict(REPLY, visibility=None if attempt == 2 or location["location_id"] == 2 else 9)
    return Reply(json.dumps(body), datetime(2026, 3, 1, 12, 0, attempt), 40 + attempt)


def test_incomplete_replies_cost_a_try_and_complete_ones_are_published(spark, tmp_path):
    locations = spark.createDataFrame([(1, "Oslo"), (2, None)], "location_id long, city string")
    folder = str(tmp_path / "topic")
    rows = {r.location_id: r for r in publish_polls(poll_locations(locations, flaky, delay=0.0), folder).collect()}
    assert (rows[1].attempts, rows[1].response_id, rows[1].dt) == (3, 43, "2026-03-01 12:00:03")
    assert tuple(rows[2])[1:] == (3, None, None, None)
    assert [(r.value, r.msg_key) for r in spark.read.parquet(folder).collect()] == [(rows[1].value, None)]
    with pytest.raises(ValueError):
        poll_locations(locations, None)


def test_python_and_spark_agree_on_complete_replies(spark, odd):
    responses = spark.read.parquet(os.path.join(odd, "api_responses.parquet"))
    bodies = {r.response_id: r.body for r in responses.collect()}
    for r in valid_observations(responses).collect():
        assert r.valid == is_complete(bodies[r.response_id]), bodies[r.response_id]


def test_replies_reach_the_dashboard(spark, sf0001, tmp_path):
    prepare_stream(spark)
    responses = spark.read.parquet(os.path.join(sf0001, "api_responses.parquet"))
    kept = last_write_wins(celsius_rows(topic_records(responses)))
    want = sorted(map(str, station_dashboard(kept).collect()))
    assert len(want) > 5
    for _ in range(2):
        # the second run publishes and ingests the same records once more
        assert sorted(map(str, replies_to_dashboard(responses, str(tmp_path / "run")).collect())) == want
