"""Structured Streaming jobs over drill event deliveries.

Deliveries arrive as Parquet files in a source folder, in ``loaded_at``
order but with re-deliveries, corrections and late rows.  Two jobs:

``stream_ingest``
    Appends every micro-batch of deliveries to a delivery log, one folder per
    batch id.  A batch that is replayed after a restart may be appended twice,
    which changes nothing for readers.  ``merge_ingested`` folds the log into
    the stored events table with its quarantine, by the rule of the batch load.

``live_metrics``
    Keeps the drill metric block per group (a city, or an employee key)
    current.  Each micro-batch is compared with the event versions known
    before (see ``versions``): a newer version takes away the old contribution
    and adds the new one, an older or equal one changes nothing.  The
    differences are summed up by group and written to a folder named by batch
    id; the current summary is their sum.

Both keep their progress in a checkpoint folder and can be stopped and restarted at
any point without losing or double-counting an event.  Late rows always count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.metrics import METRIC_COLUMNS, with_rates
from lurescope.functions.text import employee_key, outcome
from lurescope.sources import store
from lurescope.sources.events import current_events, quarantine_reason, quarantined_events
from lurescope.sources.stored_events import merge_deliveries, stored_versions
from lurescope.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from lurescope.streaming.versions import changed_versions

DELTA_COLUMNS = ("d_total", "d_clicked", "d_reported", "d_no_action")


def read_deliveries(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery files of a folder as a stream, with the declared event schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_batch(path: str):
    """Append a micro-batch under its batch id; nothing is ever deleted.

    A batch replayed after a restart appends the same rows again.  Readers are
    idempotent to that: delivery copies collapse in the latest-version rule,
    and a group's differences are the same values from either attempt.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")

    return sink


def stream_ingest(spark: SparkSession, source_dir: str, out_root: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the running query."""
    stream = read_deliveries(spark, source_dir, max_files_per_trigger).select(*EVENT_COLUMNS)
    return start_stream(stream, _write_batch(f"{out_root}/deliveries"), checkpoint_dir, available_now)


def _log(spark: SparkSession, out_root: str) -> DataFrame:
    """The delivery log with its ``batch`` partition column."""
    return spark.read.parquet(f"{out_root}/deliveries")


def _merged_through(spark: SparkSession, events_root: str) -> int:
    """The last log batch that the events table holds, or -1."""
    if store.latest_version(spark, events_root) is None:
        return -1
    return store.read_published(spark, events_root, "merged_through").first()["batch"]


def finished_batch(spark: SparkSession, checkpoint_dir: str) -> int:
    """The last micro-batch that a stream's checkpoint lists as finished, or -1."""
    return max((int(name) for name in store.file_names(spark, f"{checkpoint_dir}/commits") if name.isdigit()), default=-1)


def ingested_deliveries(spark: SparkSession, out_root: str, events_root: str | None = None) -> DataFrame:
    """Deliveries that make up the current events: the events table's versions plus the log batches after it."""
    log, stored = _log(spark, out_root), stored_versions(spark, events_root) if events_root else None
    if stored is None:
        return log.select(*EVENT_COLUMNS)
    newer = log.where(F.col("batch") > F.lit(_merged_through(spark, events_root)))
    return stored.select(*EVENT_COLUMNS).unionByName(newer.select(*EVENT_COLUMNS))


def ingested_current_events(spark: SparkSession, out_root: str, events_root: str | None = None) -> DataFrame:
    """The current events table: latest valid version per event id over the delivery log."""
    return current_events(ingested_deliveries(spark, out_root, events_root))


def ingested_quarantine(spark: SparkSession, out_root: str, events_root: str | None = None) -> DataFrame:
    return quarantined_events(ingested_deliveries(spark, out_root, events_root))


def merge_ingested(spark: SparkSession, out_root: str, events_root: str, checkpoint_dir: str) -> str | None:
    """Merge the log's new batches into the stored events table, by the same rule as the batch load.

    Only batches that the stream's checkpoint lists as finished are merged, as
    a batch that was cut short is written again after a restart.  The table's
    version says which batch it holds last, and readers add only the batches
    after that one.  Nothing in the log is deleted.  Returns the new version,
    or None when there is nothing to merge.
    """
    prior, through = _merged_through(spark, events_root), finished_batch(spark, checkpoint_dir)
    if through <= prior:
        return None
    batches = _log(spark, out_root).where((F.col("batch") > F.lit(prior)) & (F.col("batch") <= F.lit(through)))
    return merge_deliveries(spark, batches, events_root, merged_through=spark.createDataFrame([(through,)], "batch long"))


def start_stream(stream: DataFrame, write_batch, checkpoint_dir: str, available_now: bool):
    """Hand every micro-batch to ``write_batch``: all that is there now, or for ever once a minute."""
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def metric_differences(changed: DataFrame) -> DataFrame:
    """By group, how a batch's changed versions alter the counts."""
    def part(version: str, sign: int) -> Column:
        o = F.col(f"{version}.outcome")
        counts = [F.lit(sign), *[F.when(o == code, sign).otherwise(0) for code in (1, 2, 0)]]
        return F.when(F.col(f"{version}.valid"), F.struct(F.col(f"{version}.grp").alias("grp"), *[c.alias(n) for c, n in zip(counts, DELTA_COLUMNS)]))

    parts = changed.select(F.explode(F.array_compact(F.array(part("new", 1), part("old", -1)))).alias("p")).select("p.*")
    return parts.groupBy("grp").agg(*[F.sum(c).alias(c) for c in DELTA_COLUMNS])


def live_metrics(spark: SparkSession, source_dir: str, out_root: str, checkpoint_dir: str, group: str = "city",
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the live metric stream for ``group`` ('city' or 'employee_key'); returns the running query."""
    grp: Column = employee_key("employee_id") if group == "employee_key" else F.col(group)
    valid = quarantine_reason().isNull() & (grp.isNotNull() if group == "employee_key" else F.lit(True))
    stream = read_deliveries(spark, source_dir, max_files_per_trigger).select(
        "event_id", "loaded_at", grp.alias("grp"), outcome("event_type").cast("int").alias("outcome"), valid.alias("valid"))
    write = _write_batch(f"{out_root}/updates")

    def update(batch: DataFrame, batch_id: int) -> None:
        write(metric_differences(changed_versions(batch, batch_id, f"{out_root}/versions")), batch_id)

    return start_stream(stream, update, checkpoint_dir, available_now)


def live_summary(spark: SparkSession, out_root: str, group: str = "city") -> DataFrame:
    """The current metric block per group: the sum of all batches' differences, empty groups left out."""
    updates = spark.read.parquet(f"{out_root}/updates").dropDuplicates(["batch", "grp"])
    names = ("total_events", "clicked_count", "reported_count", "no_action_count")
    counts = updates.groupBy(F.col("grp").alias(group)).agg(*[F.sum(c).alias(n) for c, n in zip(DELTA_COLUMNS, names)])
    return with_rates(counts.where(F.col("total_events") > 0)).select(group, *METRIC_COLUMNS)
