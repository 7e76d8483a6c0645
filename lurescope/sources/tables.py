"""Reading the drill tables with explicit schemas.

Paths are always arguments: ``data_dir`` is a folder holding one Parquet
dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _L),
        T.StructField("employee_id", _S),
        T.StructField("alt_employee_id", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("email", _S),
        T.StructField("city", _S),
        T.StructField("country", _S),
        T.StructField("org_area", _S),
        T.StructField("grade", _S),
        T.StructField("department", _S),
        T.StructField("business_area_1", _S),
        T.StructField("business_area_2", _S),
        T.StructField("business_area_3", _S),
        T.StructField("business_area_4", _S),
        T.StructField("business_area_5", _S),
        T.StructField("campaign", _S),
        T.StructField("template", _S),
        T.StructField("subject", _S),
        T.StructField("event_type", _S),
        T.StructField("sent_at", _TS),
        T.StructField("event_at", _TS),
        T.StructField("loaded_at", _TS),
        T.StructField("hire_date", _S),
        T.StructField("is_monitored", _S),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# The recommended fields of a what-if scenario, in their report order.
SCENARIO_FIELDS = (
    "city", "org_area", "grade", "department",
    "business_area_1", "business_area_2", "business_area_3", "business_area_4", "business_area_5",
    "campaign", "template", "subject", "event_type", "sent_at", "hire_date", "is_monitored",
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", _L),
        T.StructField("submitted_at", _TS),
        T.StructField("requested_by", _S),
        *[T.StructField(f, _S) for f in SCENARIO_FIELDS],
    ]
)

QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", _L),
        T.StructField("session_id", _L),
        T.StructField("turn", _I),
        T.StructField("asked_at", _TS),
        T.StructField("user_role", _S),
        T.StructField("text", _S),
    ]
)

LOOKUP_SCHEMAS = {
    "zone_lookup": T.StructType([T.StructField("city", _S), T.StructField("zone", _S), T.StructField("zone_code", _I)]),
    "org_area_lookup": T.StructType(
        [T.StructField("org_area", _S), T.StructField("org_group", _S), T.StructField("org_code", _I)]
    ),
    "text_categories": T.StructType(
        [
            T.StructField("category", _S),
            T.StructField("category_set", _S),
            T.StructField("position", _I),
            T.StructField("description", _S),
        ]
    ),
    "theme_keywords": T.StructType(
        [T.StructField("keyword", _S), T.StructField("theme", _S), T.StructField("check_order", _I)]
    ),
    "guidance_library": T.StructType(
        [
            T.StructField("kind", _S),
            T.StructField("topic", _S),
            T.StructField("position", _I),
            T.StructField("text", _S),
        ]
    ),
    "router_labels": T.StructType(
        [
            T.StructField("label", _S),
            T.StructField("position", _I),
            T.StructField("description", _S),
            T.StructField("examples", T.ArrayType(_S)),
            T.StructField("keywords", T.ArrayType(_S)),
        ]
    ),
    "router_rules": T.StructType(
        [T.StructField("priority", _I), T.StructField("label", _S), T.StructField("phrase", _S)]
    ),
}

WATCHLIST_SCHEMA = T.StructType(
    [T.StructField("entry_id", _L), T.StructField("employee_id", _S), T.StructField("added_at", _TS), T.StructField("reason", _S)]
)

REPORTING_SCHEMA = T.StructType(
    [T.StructField("line_id", _L), T.StructField("employee_id", _S), T.StructField("manager_id", _S), T.StructField("valid_from", _TS)]
)

TABLE_SCHEMAS = {
    "reporting_lines": REPORTING_SCHEMA,
    "employee_watchlist": WATCHLIST_SCHEMA,
    "drill_events": EVENT_SCHEMA,
    "drill_scenarios": SCENARIO_SCHEMA,
    "analyst_questions": QUESTION_SCHEMA,
    **LOOKUP_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no schema inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drill_events")


def read_events_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
                     upper_bound: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read the event table from a SQL database in parallel range slices.

    ``partition_column`` should be a numeric, roughly uniform key such as the
    event id; Spark issues one query per slice, so no single connection
    reads the whole table.  The result still has the source's column names;
    pass it through ``conform_schema`` to get the standard layout.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
