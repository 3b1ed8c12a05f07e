"""Many requests at once in each task, under a rate that all tasks share.

A task sends a request while others still wait for their replies, so one dead
address holds nobody up.  The allowed rate is divided among the tasks in
advance: however many of them run at a time, together they never exceed it, and they need not
talk to each other.
"""

from __future__ import annotations

import heapq
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from datetime import datetime, timezone
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

#: Requests that a task has under way at most.
AT_ONCE = 64


class Outcome(NamedTuple):
    """One request: what it was for, which try it was (from 1), when it began
    (UTC), the reply or the error it ended with, and if it was the last try."""

    row: Mapping[str, object]
    attempt: int
    started_at: datetime
    reply: object
    error: str | None
    accepted: bool
    last: bool


class Pacer:
    """Lets requests begin one by one, never more than ``per_second`` within a second."""

    def __init__(self, per_second: int | None):
        # a little more than needed, as times are kept in whole microseconds
        self.gap = 1.0005 / per_second if per_second else 0.0
        self.lock, self.next = threading.Lock(), 0.0

    def begin(self) -> datetime:
        """Wait for the next turn; returns the clock at that moment."""
        with self.lock:
            while (now := time.time()) < self.next:
                time.sleep(self.next - now)
            self.next = now + self.gap
        return datetime.fromtimestamp(now, timezone.utc).replace(tzinfo=None)


def request_all(
    rows: Iterator[Mapping[str, object]],
    ask: Callable[[Mapping[str, object], int], object],
    accept: Callable[[object], bool],
    attempts: int,
    delay: float,
    per_second: int | None = None,
    at_once: int = AT_ONCE,
) -> Iterator[Outcome]:
    """Ask for every row until a reply is accepted, ``attempts`` times at most
    and ``delay`` seconds after a failed try; outcomes come as they are known.

    Whatever ``ask`` raises is a failed try.  While a row waits for its next try,
    others are asked for.
    """
    pacer, order = Pacer(per_second), count()
    later: list[tuple[float, int, Mapping[str, object], int]] = []
    running: set[Future] = set()

    def one(row: Mapping[str, object], attempt: int) -> Outcome:
        started = pacer.begin()
        try:
            reply = ask(row, attempt)
            accepted, error = accept(reply), None
        except Exception as exc:
            reply, accepted, error = None, False, f"{type(exc).__name__}: {exc}"
        return Outcome(row, attempt, started, reply, error, accepted, accepted or attempt >= attempts)

    with ThreadPoolExecutor(at_once) as pool:
        while True:
            while len(running) < at_once:
                if later and later[0][0] <= time.monotonic():
                    _, _, row, attempt = heapq.heappop(later)
                elif (row := next(rows, None)) is not None:
                    attempt = 1
                else:
                    break
                running.add(pool.submit(one, row, attempt))
            if not running and not later:
                return
            pause = max(0.0, later[0][0] - time.monotonic()) if later else None
            if not running:
                time.sleep(pause)
                continue
            done, running = wait(running, timeout=pause if len(running) < at_once else None, return_when=FIRST_COMPLETED)
            for outcome in (f.result() for f in done):
                if not outcome.last:
                    heapq.heappush(later, (time.monotonic() + delay, next(order), outcome.row, outcome.attempt + 1))
                yield outcome


def share_limits(rows: DataFrame, per_second: int | None, at_once: int | None = None) -> tuple[DataFrame, int | None, int]:
    """Deal rows evenly to tasks, as many as can run at once, and give what each
    may use of the rate and of the requests under way."""
    if not per_second and not at_once:
        return rows, None, AT_ONCE
    tasks = max(1, min(n for n in (rows.sparkSession.sparkContext.defaultParallelism, per_second, at_once) if n))
    return rows.repartition(tasks), per_second and per_second // tasks, at_once // tasks if at_once else AT_ONCE
