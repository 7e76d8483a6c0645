"""Employee histories kept by a stream, against the full scan."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import T0, event, events_df
from lurescope.functions.text import employee_key, outcome
from lurescope.operators.history import FLAG_COLUMNS, history_features, next_history
from lurescope.sources.events import current_events
from lurescope.streaming import history


def by_full_scan(rows):
    """The history of one more event per employee, added to the table after all others."""
    keyed = rows.select("event_id", "sent_at", employee_key("employee_id").alias("employee_key"), outcome("event_type").alias("outcome"))
    probes = keyed.where("employee_key is not null").select("employee_key").distinct().select(
        F.xxhash64("employee_key").alias("event_id"), F.lit("2100-01-01 00:00:00").cast("timestamp_ntz").alias("sent_at"), "employee_key", F.lit(0).alias("outcome"))
    scanned = history_features(keyed.unionByName(probes)).join(probes, "event_id")
    return {r.employee_key: (r.past_events, *[r[c] for c in FLAG_COLUMNS]) for r in scanned.collect()}


def check(states, rows):
    found, expected = {r.employee_key: r for r in states.collect()}, by_full_scan(rows)
    assert set(found) == set(expected)
    for key, (n, *averages) in expected.items():
        assert found[key].past_events == n and [found[key][c] for c in FLAG_COLUMNS] == pytest.approx(averages, abs=1e-12)
    last = {}
    for r in rows.collect():
        last[r.employee_id] = max(last.get(r.employee_id, (T0.min, 0)), (r.sent_at, r.event_id))
    assert {k: (r.last_sent_at, r.last_event_id) for k, r in found.items()} == {k: v for k, v in last.items() if k}


def test_stream_equals_the_full_scan_after_every_stop(spark):
    ws = tempfile.mkdtemp(prefix="history-")
    rng = random.Random(8)
    types = ["Clicked", "Reported", "No Action", "Bounced", " "]
    # made-up deliveries: later events, late ones, corrections of outcome, time and employee, and rows that turn invalid
    delivered = []
    for step in range(4):
        rows = []
        for _ in range(70):
            i = rng.randrange(60 * (step + 1))
            sent = T0 + dt.timedelta(hours=rng.randrange(50) + (40 * step if rng.random() < 0.8 else 0))
            who = rng.choice(["a", "a", "b", "c", f"s{step}", None])
            rows.append(event(i, employee_id=who, event_type=rng.choice(types), sent_at=sent, loaded_at=T0 + dt.timedelta(seconds=1000 * step + len(rows))))
        delivered += rows
        events_df(spark, rows[:40]).coalesce(1).write.parquet(f"{ws}/src/{step}-0")
        events_df(spark, rows[40:]).coalesce(1).write.parquet(f"{ws}/src/{step}-1")
        history.live_history(spark, f"{ws}/src", f"{ws}/out", f"{ws}/ck", max_files_per_trigger=1).awaitTermination()
        check(history.history_states(spark, f"{ws}/out"), current_events(events_df(spark, delivered)))


def test_long_history_in_two_parts(spark):
    rng = random.Random(9)
    rows = [("k" if i % 3 else "m", i, T0 + dt.timedelta(minutes=i), rng.choice([0, 1, 2, -1])) for i in range(900)]
    table = spark.createDataFrame(rows, "employee_key string, event_id long, sent_at timestamp_ntz, outcome int")
    whole = {r.employee_key: r for r in next_history(table).collect()}
    parts = {r.employee_key: r for r in next_history(table.where("event_id >= 400"), next_history(table.where("event_id < 400"))).collect()}
    for key in "km":
        average = None
        for _, _, _, o in [r for r in rows if r[0] == key]:
            average = float(o == 1) if average is None else (average + (o == 1)) / 2
        assert whole[key].past_click_ema == pytest.approx(average, abs=1e-15) == parts[key].past_click_ema
        assert whole[key].past_events == parts[key].past_events
