"""Small event tables built inside tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from lurescope.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA

T0 = dt.datetime(2026, 1, 10, 9, 0, 0)


def event(event_id: int, **values) -> dict:
    row = {c: None for c in EVENT_COLUMNS}
    row.update({"event_id": event_id, "campaign": "Drill_January2026", "event_type": "No Action", "sent_at": T0,
                "loaded_at": T0})
    row.update(values)
    return row


def events_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)
