"""Feature jobs: ingest, schema conformance and per-event attribute features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import attributes as A
from lurescope.operators.encoders import LEXICAL, Encoder
from lurescope.operators.features import feature_table
from lurescope.operators.history import FLAG_COLUMNS, history_features, latest_per_key
from lurescope.plans.common import events, keyed_events, lookup, raw_deliveries, whole_events
from lurescope.session import work_dir
from lurescope.sources.stored_events import merge_deliveries, stored_events
from lurescope.sources.tables import EVENT_COLUMNS, read_raw_events


def ingest_events_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the delivery table into the events table under ``root`` (by default a new one) and return the current events.

    With ``<folder>/stored_events`` as root, jobs on that folder read the merged table.
    """
    root = root or work_dir(spark, "events")
    merge_deliveries(spark, read_raw_events(spark, data_dir), root)
    return stored_events(spark, root).select(*EVENT_COLUMNS)


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row projected onto the standard typed layout (hire date parsed)."""
    return A.conform_schema(spark.read.parquet(f"{data_dir}/drill_events.parquet"))


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_normalized_text(events(spark, data_dir)).select("event_id", "city_norm", "department_norm", "email_text")


def fold_unknowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_folded_unknowns(events(spark, data_dir)).select("event_id", "city", "department", "grade", "org_area")


def label_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_outcome_label(events(spark, data_dir)).select("event_id", "outcome", "outcome_label")


def tenure_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_tenure(events(spark, data_dir)).select("event_id", "tenure_years")


def send_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_send_time(events(spark, data_dir)).select(
        "event_id", "sent_hour", "sent_day", "sent_month", "sent_weekday", "is_weekend", "is_business_hour"
    )


def calendar_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_calendar(events(spark, data_dir)).select("event_id", "sent_year", "sent_month", "month_abbr", "period")


def encode_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_codes(events(spark, data_dir)).select("event_id", "grade_code", "monitored_code")


def org_area_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_org_groups(events(spark, data_dir), lookup(spark, data_dir, "org_area_lookup")).select(
        "event_id", "org_group", "org_code"
    )


def city_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_city_zones(events(spark, data_dir), lookup(spark, data_dir, "zone_lookup")).select(
        "event_id", "city_zone", "zone_code"
    )


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    zoned = A.with_city_zones(events(spark, data_dir), lookup(spark, data_dir, "zone_lookup"))
    out = A.one_hot(zoned, "city_zone", A.ZONES, "zone_", A.OTHER_ZONE)
    return out.select("event_id", *[f"zone_{z}" for z in A.ZONES])


def feature_table_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    return feature_table(
        whole_events(spark, data_dir), lookup(spark, data_dir, "zone_lookup"), lookup(spark, data_dir, "org_area_lookup"),
        lookup(spark, data_dir, "text_categories"), lookup(spark, data_dir, "theme_keywords"),
        text_source=raw_deliveries(spark, data_dir), encoder=encoder,
    )


def history_ema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_features(keyed_events(spark, data_dir)).select("event_id", *FLAG_COLUMNS)


def history_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_features(keyed_events(spark, data_dir)).select("event_id", "past_events")


def latest_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(keyed_events(spark, data_dir), "employee_key", ["event_id", "sent_at", "event_type"])

