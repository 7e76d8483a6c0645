"""Shared inputs of the jobs: current events with derived keys, and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.text import employee_key, outcome
from lurescope.sources.events import current_whole_events, load_current_events
from lurescope.sources.stored_events import FOLDER, stored_events, stored_versions
from lurescope.sources.tables import EVENT_COLUMNS, read_raw_events, read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events (latest valid version per event id).

    They come from the stored events table where the folder has one, and from
    the raw deliveries otherwise.
    """
    stored = stored_events(spark, f"{data_dir}/{FOLDER}")
    return load_current_events(spark, data_dir) if stored is None else stored


def whole_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``events`` for jobs that need most columns of all events."""
    stored = stored_events(spark, f"{data_dir}/{FOLDER}")
    return current_whole_events(read_raw_events(spark, data_dir).select(*EVENT_COLUMNS)) if stored is None else stored


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events with ``outcome`` and the normalised ``employee_key``."""
    return events(spark, data_dir).withColumns(
        {"outcome": outcome("event_type").cast("int"), "employee_key": employee_key("employee_id")}
    )


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A superset of the current events' texts, readable without deduplication."""
    stored = stored_versions(spark, f"{data_dir}/{FOLDER}")
    return read_raw_events(spark, data_dir) if stored is None else stored


def lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


PROFILE_INPUT_COLUMNS = ("event_id", "employee_key", "outcome", "sent_at", "department", "city", "template",
                         "subject", "campaign")
