"""Many requests at once, the shared rate, and the log of requests."""

from __future__ import annotations

import json
import sys
import time
from datetime import datetime, timedelta

import pytest
from pyspark import cloudpickle

from nimbusline.operators.fetch import fetch_observations
from nimbusline.operators.poll import Reply, poll_locations, request_log, send_requests
from nimbusline.operators.requests import request_all
from nimbusline.session import prepare

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up reply with all fields that are published.
REPLY = {"weather": [{"icon": "10d"}], "main": {"temp": 1, "humidity": 2, "pressure": 3}, "wind": {"speed": 1, "deg": 2}, "clouds": {"all": 0}, "visibility": 9}


def slow(location, attempt):
    """Takes 0.1 s.  Every tenth location is dead, every tenth other one answers
    the second time only."""
    time.sleep(0.1)
    kind = location["location_id"] % 10
    if kind == 0:
        raise ConnectionError("made-up failure")
    body = dict(REPLY, visibility=None) if kind == 1 and attempt == 1 else REPLY
    return Reply(json.dumps(body), datetime(2026, 3, 1), attempt)


def most_in_a_second(times):
    times, most, start = sorted(times), 0, 0
    for end, t in enumerate(times):
        while t - times[start] >= timedelta(seconds=1):
            start += 1
        most = max(most, end - start + 1)
    return most


def test_rate_is_shared_and_slow_locations_hold_nobody_up(spark):
    prepare(spark)
    locations = spark.range(1000).withColumnRenamed("id", "location_id")
    begun = time.time()
    rows = request_log(send_requests(locations, slow, delay=0.0, max_per_second=400)).collect()
    assert time.time() - begun < 30  # one after the other they would take 130 s
    assert most_in_a_second([r.started_at for r in rows]) <= 400
    tries = {}
    for r in sorted(rows):
        tries.setdefault(r.location_id, []).append(r)
    assert len(tries) == 1000
    for i, found in tries.items():
        errors = {0: ["no_reply"] * 3, 1: ["missing:visibility", None]}.get(i % 10, [None])
        assert [(r.attempt, r.error) for r in found] == list(enumerate(errors, 1))
        assert all(b.started_at - a.started_at >= timedelta(seconds=0.1) for a, b in zip(found, found[1:]))


def test_a_pause_after_a_failure_lets_others_go_on():
    order = []

    def ask(row, attempt):
        order.append((row["n"], attempt))
        if row["n"] == 0 and attempt == 1:
            raise TimeoutError
        return row["n"]

    found = list(request_all(iter([{"n": n} for n in range(6)]), ask, lambda _: True, 3, 0.3, at_once=1))
    assert order == [(0, 1), *((n, 1) for n in range(1, 6)), (0, 2)]
    assert [(o.row["n"], o.attempt) for o in found if o.last] == [(n, 1) for n in range(1, 6)] + [(0, 2)]
    assert [o.error for o in found if not o.last] == ["TimeoutError: "]


def test_empty_tables_and_missing_functions(spark):
    none = spark.createDataFrame([], "location_id long, city string")
    assert send_requests(none, slow, max_per_second=5).collect() == []
    assert poll_locations(none, slow).collect() == []
    assert fetch_observations(none, lambda key, city: city, max_per_second=1).collect() == []
    with pytest.raises(ValueError):
        send_requests(none, None)
