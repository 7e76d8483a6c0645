"""Per-event attribute transforms: normalised text, outcome, dates, codes and lookups.

Each function takes a DataFrame of events and returns it with columns added
(or, for ``conform_schema``, projected).  Lookups are joined plainly, so Spark
broadcasts them by their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurescope.functions import features as FX
from lurescope.functions.text import fold_normalized, fold_unknown, norm, norm_join, outcome, outcome_label
from lurescope.sources.tables import EVENT_SCHEMA

ZONES = (
    "India", "UK", "US", "Europe", "APAC", "Canada", "LATAM", "Africa",
    "Philippines", "Middle_East", "Remote", "Other",
)
REMOTE_ZONE, REMOTE_CODE = "Remote", 10
OTHER_ZONE, OTHER_CODE = "Other", 11
OTHER_ORG_GROUP, OTHER_ORG_CODE = "other", 4
REMOTE_MARKER = "working from home"


def conform_schema(raw: DataFrame, aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Project a source table onto the standard event layout in one ``select``.

    A standard column is read from the source column of its own name or else
    from the first of its ``aliases`` there, ignoring case.
    Strings pass through unchanged; ``hire_date`` is parsed to a timestamp
    (yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, anything else null).  Absent standard
    columns become typed nulls.  Every input row gives one output row.
    """
    present = {c.lower(): c for c in reversed(raw.columns)}
    out = []
    for field in EVENT_SCHEMA.fields:
        wanted = [field.name, *(aliases or {}).get(field.name, ())]
        src = next((present[n.lower()] for n in wanted if n.lower() in present), None)
        if src is None:
            target = T.TimestampNTZType() if field.name == "hire_date" else field.dataType
            out.append(F.lit(None).cast(target).alias(field.name))
        elif field.name == "hire_date":
            out.append(FX.parse_datetime_text(F.col(f"`{src}`").cast("string")).alias(field.name))
        elif raw.schema[src].dataType == field.dataType:
            out.append(F.col(f"`{src}`").alias(field.name))
        else:
            out.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def with_normalized_text(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "city_norm": norm("city"),
            "department_norm": norm("department"),
            "email_text": norm_join("template", "subject"),
        }
    )


def with_folded_unknowns(events: DataFrame, columns=("city", "department", "grade", "org_area")) -> DataFrame:
    return events.withColumns({c: fold_unknown(c) for c in columns})


def with_outcome(events: DataFrame) -> DataFrame:
    return events.withColumn("outcome", outcome("event_type").cast("int"))


def with_outcome_label(events: DataFrame) -> DataFrame:
    return with_outcome(events).withColumn("outcome_label", outcome_label("outcome"))


def with_tenure(events: DataFrame) -> DataFrame:
    return events.withColumn("tenure_years", FX.tenure_years(FX.parse_datetime_text("hire_date"), "sent_at"))


def with_send_time(events: DataFrame) -> DataFrame:
    return events.withColumns(FX.send_time_columns("sent_at"))


def with_calendar(events: DataFrame) -> DataFrame:
    return events.withColumns(FX.calendar_columns("sent_at"))


def with_codes(events: DataFrame) -> DataFrame:
    return events.withColumns({"grade_code": FX.grade_code("grade"), "monitored_code": FX.monitored_code("is_monitored")})


def with_org_groups(events: DataFrame, org_lookup: DataFrame) -> DataFrame:
    """org_group and org_code of the folded org area; unmatched areas are 'other', 4."""
    lk = org_lookup.select(F.col("org_area").alias("_org_key"), F.col("org_group").alias("_org_group"),
                          F.col("org_code").alias("_org_code"))
    joined = events.withColumn("_org_key", norm("org_area")).withColumn("_org_key", fold_normalized("_org_key")).join(lk, "_org_key", "left")
    return joined.withColumns(
        {
            "org_group": F.coalesce("_org_group", F.lit(OTHER_ORG_GROUP)),
            "org_code": F.coalesce("_org_code", F.lit(OTHER_ORG_CODE)).cast("int"),
        }
    ).drop("_org_key", "_org_group", "_org_code")


def with_city_zones(events: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """city_zone and zone_code: Remote for working-from-home text, else the lookup, else Other."""
    lk = zone_lookup.select(F.col("city").alias("_zone_key"), F.col("zone").alias("_zone"),
                           F.col("zone_code").alias("_zone_code"))
    joined = events.withColumn("_zone_key", norm("city")).join(lk, "_zone_key", "left")
    remote = F.col("_zone_key").contains(REMOTE_MARKER)
    return joined.withColumns(
        {
            "city_zone": F.when(remote, F.lit(REMOTE_ZONE)).otherwise(F.coalesce("_zone", F.lit(OTHER_ZONE))),
            "zone_code": F.when(remote, F.lit(REMOTE_CODE)).otherwise(F.coalesce("_zone_code", F.lit(OTHER_CODE))).cast("int"),
        }
    ).drop("_zone_key", "_zone", "_zone_code")


def one_hot(df: DataFrame, column: str, categories: tuple[str, ...], prefix: str, default: str) -> DataFrame:
    """One 0/1 column per expected category (fixed list); null counts as ``default``."""
    v = F.coalesce(F.col(column), F.lit(default))
    return df.withColumns({f"{prefix}{c}": (v == F.lit(c)).cast("int") for c in categories})
