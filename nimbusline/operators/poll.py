"""Poll every location once and publish what the service answers.

Each location gets a few tries.  A reply that lacks a field that is published
counts as a failed try, like no reply at all; a location that fails them all is
skipped and never fails the job.  Every request is logged with its outcome.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbusline.functions.convert import clock_text
from nimbusline.operators.fetch import RETRY_DELAY, http_fetcher
from nimbusline.operators.requests import Outcome, request_all, share_limits
from nimbusline.plans.acquire import RETRY_ATTEMPTS, producer_record, with_reply_check
from nimbusline.schema import REQUIRED_PATHS
from nimbusline.session import run_dir, ship_package
from nimbusline.sources.topic import publish

#: One row for each request.  ``last`` marks the one that settled its location, and
#: ``failure`` is the error that a request ended with instead of a reply.
REQUESTS = (
    "location_id long, attempt int, response_id long, requested_at timestamp, body string, "
    "complete boolean, last boolean, failure string, started_at timestamp"
)

#: Rows that a task hands on at once.
ROWS_AT_ONCE = 1000

NO_REPLY = "no_reply"


class Reply(NamedTuple):
    """A reply's text, when it was asked for (UTC), and its number if it has one."""

    body: str | None
    requested_at: datetime
    response_id: int | None = None


#: Called with a location's columns and the number of the try, from 1.
Poller = Callable[[Mapping[str, object], int], Reply]


def service_poller(api_key: str, timeout: float = 10.0) -> Poller:
    """Polls the weather service over HTTP."""
    fetch = http_fetcher(timeout)

    def poll(location: Mapping[str, object], attempt: int) -> Reply:
        asked = datetime.now(timezone.utc).replace(tzinfo=None)
        return Reply(fetch(api_key, str(location["city"])), asked)

    return poll


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def is_complete(body: str | None) -> bool:
    """Whether a reply is one JSON object with every field that is published."""
    try:
        reply = json.loads(body or "", parse_constant=_refuse)
        for path in REQUIRED_PATHS:
            found = reply
            for part in path.replace("[0]", ".0").split("."):
                found = found[0] if part == "0" and isinstance(found, list) else found[part]
            if found is None:
                return False
    except (ValueError, TypeError, LookupError):
        return False
    return isinstance(reply, dict)


def send_requests(
    locations: DataFrame, poller: Poller | None, attempts: int = RETRY_ATTEMPTS, delay: float = RETRY_DELAY, max_per_second: int | None = None
) -> DataFrame:
    """Poll all locations and return every request made (see ``REQUESTS``).

    ``poller`` must be picklable.  The whole job begins at most ``max_per_second``
    requests within a second.  Each location is polled once: what comes back
    is written to the shared folder, and the result reads it from there.  Only the
    locations of a lost executor's unfinished tasks are asked for again.
    """
    if poller is None:
        raise ValueError("a function to poll with must be provided")
    spark = locations.sparkSession
    ship_package(spark)
    dealt, per_second, _ = share_limits(locations, max_per_second)

    def as_row(o: Outcome) -> tuple:
        reply = o.reply or Reply(None, None)
        return o.row["location_id"], o.attempt, reply.response_id, reply.requested_at, reply.body, o.accepted, o.last, o.error, o.started_at

    def poll_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        outcomes = request_all(rows, poller, lambda reply: is_complete(reply.body), attempts, delay, per_second)
        while some := list(islice(outcomes, ROWS_AT_ONCE)):
            out = pd.DataFrame(map(as_row, some), columns=[c.split()[0] for c in REQUESTS.split(", ")])
            yield out.astype({"response_id": "Int64", "requested_at": "datetime64[us]", "started_at": "datetime64[us]"})

    folder = run_dir(spark, "requests")
    dealt.mapInPandas(poll_all, REQUESTS).write.parquet(folder)
    return spark.read.schema(REQUESTS).parquet(folder)


def request_log(requests: DataFrame) -> DataFrame:
    """Each request with its outcome: null for a complete reply, ``no_reply``, or
    what the reply lacks."""
    checked = with_reply_check(requests)
    error = F.when(F.col("failure").isNotNull(), F.lit(NO_REPLY)).otherwise(F.col("reason"))
    return checked.select("location_id", "attempt", "response_id", error.alias("error"), "started_at")


def poll_locations(
    locations: DataFrame, poller: Poller | None, attempts: int = RETRY_ATTEMPTS, delay: float = RETRY_DELAY, max_per_second: int | None = None
) -> DataFrame:
    """One row for each location: the tries made, and the first complete reply
    with its number and time, null where there was none (see ``send_requests``)."""
    settled = send_requests(locations, poller, attempts, delay, max_per_second).where("last")
    reply = [F.when(F.col("complete"), F.col(c)).alias(c) for c in ("response_id", "requested_at", "body")]
    return settled.select("location_id", F.col("attempt").alias("attempts"), *reply)


def publish_polls(polled: DataFrame, folder: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the record of every complete reply, unkeyed; returns all polls
    with the ``dt`` and the ``value`` that were published."""
    dt = clock_text("requested_at")
    records = polled.select("location_id", "attempts", "response_id", dt.alias("dt"), F.encode(producer_record(F.col("body"), dt), "UTF-8").alias("value"))
    sent = records.where(F.col("value").isNotNull()).select("value", F.lit(None).cast("binary").alias("msg_key"))
    publish(sent, folder, bootstrap_servers)
    return records
