"""Fetching current weather for a table of locations.

Each task takes a slice of the locations and calls a fetch function per
city, many at once, retrying a failed call a few times with a pause in between.
A location that still fails gets an error text instead of a reply, so one bad
location never fails the task.

Spark may run a task twice, and a fetch has side effects (it costs a
request and its answer changes over time): write fetched rows out once
before reusing them.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame

from nimbusline.operators.requests import request_all, share_limits
from nimbusline.plans.acquire import RETRY_ATTEMPTS, SERVICE_URL
from nimbusline.session import ship_package

# Pause after a failed call, in seconds.
RETRY_DELAY = 5.0

FETCHED_SCHEMA = "location_id long, city string, value string, attempts int, error string"

Fetcher = Callable[[str, str], object]


def city_query(city: str) -> str:
    """Percent-encode city text: letters, digits, '-', '.' and '_' stay."""
    return urllib.parse.quote(city, safe="-._").replace("~", "%7E")


def http_fetcher(timeout: float = 10.0) -> Fetcher:
    """A fetch function calling the weather service over HTTP."""

    def fetch(api_key: str, city: str) -> str:
        url = f"{SERVICE_URL}?q={city_query(city)}&appid={urllib.parse.quote(api_key, safe='')}"
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.read().decode("utf-8")

    return fetch


def _as_text(reply: object) -> str:
    if isinstance(reply, bytes):
        return reply.decode("utf-8")
    if isinstance(reply, str):
        return reply
    return json.dumps(reply, ensure_ascii=False)


def fetch_observations(
    locations: DataFrame,
    fetcher: Fetcher | None,
    api_key: str = "",
    attempts: int = RETRY_ATTEMPTS,
    delay: float = RETRY_DELAY,
    concurrency: int | None = None,
    city_column: str = "city",
    max_per_second: int | None = None,
) -> DataFrame:
    """Current weather for each location as JSON text, fetched on the executors.

    ``fetcher(api_key, city)`` returns the reply (text, bytes or a parsed
    dict) or raises.  It must be picklable; a caller may pass any such
    function, for example a stub in tests.  The whole job has at most
    ``concurrency`` requests under way at once, and begins at most ``max_per_second``
    within a second.  A location without a city gets no request.
    """
    if fetcher is None:
        raise ValueError("a fetch function must be provided")
    ship_package(locations.sparkSession)
    rows = locations.select("location_id", locations[city_column].alias("city"))
    rows, per_second, at_once = share_limits(rows, max_per_second, concurrency)

    def fetch(row: Mapping[str, object], attempt: int) -> str:
        return _as_text(fetcher(api_key, row["city"]))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            named = pdf["city"].notna()
            ended = (o for o in request_all(iter(pdf[named].to_dict("records")), fetch, lambda _: True, attempts, delay, per_second, at_once) if o.last)
            out = [(o.row["location_id"], o.row["city"], o.reply, o.attempt, o.error) for o in ended]
            out += [(location_id, None, None, 0, "no city") for location_id in pdf["location_id"][~named]]
            yield pd.DataFrame(out, columns=["location_id", "city", "value", "attempts", "error"]).astype({"attempts": "int32"})

    return rows.mapInPandas(fetch_partition, FETCHED_SCHEMA)
