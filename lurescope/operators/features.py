"""The per-event feature table that the risk model and the analytics read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions import features as FX
from lurescope.functions.text import employee_key, outcome
from lurescope.operators.attributes import with_city_zones, with_codes, with_org_groups
from lurescope.operators.encoders import LEXICAL, Encoder
from lurescope.operators.history import FLAG_COLUMNS, keyed_history
from lurescope.operators.themes import (
    BUSINESS_FUNCTION_SET, BUSINESS_TEXT_COLUMNS, EMAIL_THEME_SET, business_text,
    category_names, load_categories, with_text_similarities,
    with_text_similarities_and_theme,
)

TIME_COLUMNS = ("sent_hour", "sent_day", "sent_month", "sent_weekday", "is_weekend", "is_business_hour")


def theme_names(categories: DataFrame) -> list[str]:
    return category_names(categories, EMAIL_THEME_SET)


def function_names(categories: DataFrame) -> list[str]:
    return category_names(categories, BUSINESS_FUNCTION_SET)


def with_lookup_features(events: DataFrame, zone_lookup: DataFrame, org_lookup: DataFrame, categories: DataFrame,
                         keywords: DataFrame, text_source: DataFrame | None = None, encoder: Encoder = LEXICAL) -> DataFrame:
    """The codes of an event's attributes, its text similarities and its theme: what needs lookups, and grades and flags."""
    themes = load_categories(categories, EMAIL_THEME_SET, encoder)
    functions = load_categories(categories, BUSINESS_FUNCTION_SET, encoder)
    df = with_org_groups(with_codes(events), org_lookup)
    df = with_city_zones(df, zone_lookup)
    df = with_text_similarities_and_theme(df, themes, keywords, text_source, encoder)
    return with_text_similarities(df, BUSINESS_TEXT_COLUMNS, business_text, functions, text_source, encoder=encoder)


def with_own_features(events: DataFrame) -> DataFrame:
    """The employee, the outcome and the features of the event's times."""
    return events.withColumns(
        {
            "employee_key": employee_key("employee_id"),
            "outcome": outcome("event_type").cast("int"),
            "tenure_years": FX.tenure_years(FX.parse_datetime_text("hire_date"), "sent_at"),
            **FX.send_time_columns("sent_at"),
            "period": FX.period("sent_at"),
        }
    )


def feature_columns(categories: DataFrame) -> list[str]:
    return [
        "event_id", "employee_key", "outcome", "tenure_years", *TIME_COLUMNS, "period", "grade_code",
        "monitored_code", "org_code", "zone_code",
        *[f"{t}_similarity" for t in theme_names(categories)],
        *[f"{t}_similarity" for t in function_names(categories)],
        "theme", *FLAG_COLUMNS, "past_events",
    ]


def feature_table(events: DataFrame, zone_lookup: DataFrame, org_lookup: DataFrame, categories: DataFrame,
                  keywords: DataFrame, with_history: bool = True, extra_columns: tuple[str, ...] = (),
                  text_source: DataFrame | None = None, encoder: Encoder = LEXICAL) -> DataFrame:
    """One row per event with all features; history from the skew-safe scan, joined on event_id.

    The join lies between the two groups of features: all in one step would be
    more code than the JVM compiles, and several times slower.  The narrow history
    is what the join keeps in memory, so the wide rows need no sort.

    ``text_source`` may be a table holding a superset of the events' texts
    (the raw deliveries), from which distinct texts are scored once.
    """
    base = with_lookup_features(events, zone_lookup, org_lookup, categories, keywords, text_source, encoder)
    if with_history:
        # the history needs no text or lookup join, so it starts from the events
        keyed = events.select("event_id", employee_key("employee_id").alias("employee_key"), "sent_at", outcome("event_type").alias("outcome"))
        no_key = F.col("employee_key").isNull()
        out = with_own_features(base.join(keyed_history(keyed).hint("shuffle_hash"), "event_id", "left")).withColumns(
            {c: F.when(no_key, F.lit(0)).otherwise(F.col(c)) for c in (*FLAG_COLUMNS, "past_events")})
    else:
        out = with_own_features(base).withColumns({**{c: F.lit(0.0) for c in FLAG_COLUMNS}, "past_events": F.lit(0).cast("long")})
    return out.select(*feature_columns(categories), *extra_columns)
