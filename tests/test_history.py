"""The segmented history scan against a brute-force per-employee loop."""

import datetime as dt
import random

import pytest

from builders import T0, event, events_df
from lurescope.functions.text import employee_key, outcome
from lurescope.operators.history import history_features


def brute_force(rows, span=3):
    a = 2.0 / (span + 1)
    by = {}
    for r in rows:
        k = r["key"]
        if k is not None:
            by.setdefault(k, []).append(r)
    out = {}
    for k, evs in by.items():
        evs.sort(key=lambda r: (r["sent_at"], r["event_id"]))
        e = [0.0, 0.0, 0.0]
        for i, r in enumerate(evs):
            if i == 1:
                e = list(evs[0]["flags"])
            elif i > 1:
                e = [a * f + (1 - a) * x for f, x in zip(evs[i - 1]["flags"], e)]
            out[r["event_id"]] = (*e, i)
    for r in rows:
        out.setdefault(r["event_id"], (0.0, 0.0, 0.0, 0))
    return out


def test_flag_example(spark):
    types = ["Clicked", "No Action", "No Action", "Clicked", "No Action"]
    rows = [event(i, employee_id="e1", event_type=t, sent_at=T0 + dt.timedelta(days=i)) for i, t in enumerate(types)]
    df = events_df(spark, rows).withColumns({"employee_key": employee_key("employee_id"), "outcome": outcome("event_type")})
    got = [r["past_click_ema"] for r in history_features(df, partitions=3).orderBy("event_id").collect()]
    assert got == [0.0, 1.0, 0.5, 0.25, 0.625]


@pytest.mark.parametrize("partitions,batch", [(1, 10000), (5, 7), (23, 3)])
def test_matches_brute_force_with_hot_key(spark, partitions, batch):
    rng = random.Random(partitions)
    rows, flat = [], []
    types = ["Clicked", "Reported", "No Action", "Bounced"]
    for i in range(600):
        # a hot key with a large share of rows, tied send times, and rows without a key
        k = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"e{rng.randint(0, 30)}")
        t = types[rng.randint(0, 3)]
        sent = T0 + dt.timedelta(hours=rng.randint(0, 50))
        rows.append(event(i, employee_id=k, event_type=t, sent_at=sent))
        o = {"Clicked": 1, "Reported": 2, "No Action": 0}.get(t, -1)
        flat.append({"event_id": i, "key": k, "sent_at": sent, "flags": (float(o == 1), float(o == 2), float(o == 0))})
    df = events_df(spark, rows).withColumns({"employee_key": employee_key("employee_id"), "outcome": outcome("event_type")})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = {r["event_id"]: r for r in history_features(df, partitions=partitions).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(flat)
    assert len(got) == len(want) == 600
    for eid, (c, rp, n, past) in want.items():
        g = got[eid]
        assert g["past_events"] == past
        assert abs(g["past_click_ema"] - c) < 1e-12 and abs(g["past_report_ema"] - rp) < 1e-12
        assert abs(g["past_no_action_ema"] - n) < 1e-12


def test_later_events_do_not_change_earlier_values(spark):
    rows = [event(i, employee_id="e1", event_type="Clicked", sent_at=T0 + dt.timedelta(days=i)) for i in range(4)]
    more = rows + [event(9, employee_id="e1", event_type="Reported", sent_at=T0 + dt.timedelta(days=9))]
    def run(rs):
        df = events_df(spark, rs).withColumns({"employee_key": employee_key("employee_id"), "outcome": outcome("event_type")})
        return {r["event_id"]: tuple(r) for r in history_features(df, partitions=2).collect()}
    a, b = run(rows), run(more)
    assert all(a[k] == b[k] for k in a)
