"""Publishing jobs: the validated feature and profile snapshot, and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators.features import feature_table
from lurescope.operators.profiles import employee_profiles as _profiles
from lurescope.operators.profiles import employee_top_clicked
from lurescope.operators.themes import themed_counts
from lurescope.functions.text import employee_key, outcome
from lurescope.plans.analytics import clean_non_finite, dataset_validation
from lurescope.plans.common import events, lookup, whole_events
from lurescope.sources import store
from lurescope.session import work_dir


class SnapshotInvalid(RuntimeError):
    pass


def publish_snapshot(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Build features and profiles from one read of current events, validate, then publish.

    The current events are written once to the new version's folder and both
    tables are built from that copy, so the raw deliveries are read and
    deduplicated once.  Both tables are checked before the version's marker
    is created; a failed check raises and leaves the previous version the
    one readers see.  A read error raises too, instead of publishing empty
    tables.
    """
    version = store.new_version()
    base = store.version_path(root, version)
    current = whole_events(spark, data_dir).withColumns(
        {"outcome": outcome("event_type").cast("int"), "employee_key": employee_key("employee_id")}
    )
    current.write.mode("errorifexists").parquet(f"{base}/events")
    current = spark.read.schema(current.schema).parquet(f"{base}/events")

    zones, orgs = lookup(spark, data_dir, "zone_lookup"), lookup(spark, data_dir, "org_area_lookup")
    cats, kws = lookup(spark, data_dir, "text_categories"), lookup(spark, data_dir, "theme_keywords")
    features = feature_table(current.drop("outcome", "employee_key"), zones, orgs, cats, kws)
    features.write.mode("errorifexists").partitionBy("period").parquet(f"{base}/features")
    features_schema = features.schema

    clicked = current.where((F.col("outcome") == 1) & F.col("employee_key").isNotNull())
    top = employee_top_clicked(themed_counts(clicked, cats, kws, keys=("employee_key",)), weight_col="n")
    profiles_df = _profiles(current, top)
    profiles_df.write.mode("errorifexists").parquet(f"{base}/profiles")

    feats = spark.read.schema(features_schema).parquet(f"{base}/features")
    profiles = spark.read.schema(profiles_df.schema).parquet(f"{base}/profiles")
    check = dataset_validation(current, profiles).first()
    n_features = feats.count()
    if not (check["events_valid"] and check["profiles_valid"]) or n_features != check["events_rows"]:
        raise SnapshotInvalid(f"snapshot {version} failed validation: {check.asDict()}, features={n_features}")
    store.publish_marker(spark, root, version)
    return spark.createDataFrame(
        [("features", n_features, version), ("profiles", check["profile_rows"], version)],
        "table_name string, row_count bigint, version string",
    )


def publish_report(spark: SparkSession, report: dict[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Write all tables of a report as one version under ``root`` and return them read back."""
    root = root or work_dir(spark, "reports")
    version = store.publish(spark, root, report)
    return {name: store.read_published(spark, root, name, version) for name in report}


def publish_snapshot_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return publish_snapshot(spark, data_dir, root or work_dir(spark, "snapshots"))


EXPORT_COLUMNS = ("event_id", "employee_id", "city", "event_type", "sent_at", "hire_date")


def to_json_lines(df: DataFrame, columns=EXPORT_COLUMNS, key: str = "event_id") -> DataFrame:
    """One compact JSON object per row: every key present (null when missing), text timestamps."""
    clean = clean_non_finite(df.select(*columns))
    fields = [
        F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c)
        if dict(clean.dtypes)[c].startswith("timestamp") else F.col(c)
        for c in columns
    ]
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return clean.select(F.col(key), obj.alias("json"))


def export_json(df: DataFrame, path: str, columns=EXPORT_COLUMNS) -> None:
    """Write the JSON objects as a folder of JSON-lines text files."""
    to_json_lines(df, columns).select("json").write.mode("errorifexists").text(path)


def export_json_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export current events as JSON lines and return (event_id, json) read back from the files."""
    path = output_dir or work_dir(spark, "export-json")
    export_json(events(spark, data_dir), path)
    back = spark.read.text(path).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$.event_id").cast("long").alias("event_id"), "json")
