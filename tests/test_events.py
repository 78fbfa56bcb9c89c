"""Sessions, purchases, delays and alerts against plain Python, on odd rows and restarted streams."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from tallyhouse.session import new_work_dir
from tallyhouse.streaming.delivery import delivery_delays
from tallyhouse.streaming.layers import LayerPaths, append_available

START = dt.datetime(2024, 1, 1)
MINUTE = dt.timedelta(minutes=1)
EVENT = "event_id long, ts timestamp, user_id long, event_type string, value double"


def expected_sessions(events: list[tuple]) -> list[tuple]:
    by_user = defaultdict(list)
    for _, ts, user, kind, _ in events:
        if ts is not None and user is not None:
            by_user[user].append((ts, kind == "purchase"))
    found = []
    for user, own in by_user.items():
        own.sort()
        cuts = [0, *(i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > 30 * MINUTE), len(own)]
        found += [(user, own[i][0], own[j - 1][0], j - i, sum(p for _, p in own[i:j])) for i, j in zip(cuts, cuts[1:], strict=False)]
    return found


def closed(sessions: list[tuple], latest: dt.datetime) -> list[tuple]:
    return [s for s in sessions if s[2] + 30 * MINUTE <= latest - 10 * MINUTE]


def odd_events(data_root: str) -> list[tuple]:
    rows = pq.read_table(f"{data_root}/odd/events.parquet").to_pylist()
    return [(r["event_id"], r["ts"] and r["ts"].replace(tzinfo=None), r["user_id"], r["event_type"], r["value"]) for r in rows]


def expected_purchases(events: list[tuple]) -> list[tuple]:
    by_user = defaultdict(list)
    for event_id, ts, user, kind, _ in events:
        if ts is not None and user is not None:
            by_user[user].append((ts, event_id, kind is not None, kind or ""))
    found = []
    for event_id, ts, user, kind, value in events:
        if kind == "purchase":
            before = [e for e in by_user[user] if e[0] < ts] if ts is not None and user is not None else []
            last = max(before, default=None)
            found.append((event_id, user, ts, value, *((last[1], last[0], last[3] if last[2] else None) if last else (None, None, None))))
    return found


def test_delays_over_restarts(spark):
    message, arrival = "topic string, partition int, offset long, timestamp timestamp", "topic string, partition int, offset long, arrived timestamp"
    at = lambda minutes: START + minutes * MINUTE
    # offset 3 takes over an hour, 4 arrives before its creation, 5 never arrives
    messages = [("t", 0, 1, at(0)), ("t", 0, 2, at(10)), ("t", 0, 3, at(20)), ("t", 0, 4, at(90)), ("t", 0, 5, at(95)), ("t", 0, 6, at(200))]
    arrivals = [("t", 0, 1, at(60)), ("t", 0, 2, at(10)), ("t", 0, 3, at(81)), ("t", 0, 4, at(89)), ("t", 0, 6, at(230)), ("t", 0, 7, at(231))]
    for order in (("messages", "arrivals"), ("arrivals", "messages")):
        folder = new_work_dir(spark, "delay-test")
        rows = {"messages": (messages, message), "arrivals": (arrivals, arrival)}
        for name, (_, schema) in rows.items():
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
        for name in order:
            spark.createDataFrame(*rows[name]).write.mode("append").parquet(f"{folder}/{name}")
            streams = [spark.readStream.schema(schema).parquet(f"{folder}/{name}") for name, (_, schema) in rows.items()]
            got = append_available(delivery_delays(*streams), LayerPaths(f"{folder}/delays", f"{folder}/checkpoint"))
        assert Counter((r.offset, r.delay_seconds) for r in got.collect()) == Counter({(1, 3600.0): 1, (2, 0.0): 1, (6, 1800.0): 1})
