"""Every employee's drill history as a small state that new deliveries extend.

The state is what one more event of the employee would get as its history (see
``next_history``).  Later events extend it.  If a delivery is late, corrects an
earlier event or takes one away, the states of the employees concerned are computed
again from the log of event versions; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import employee_key, outcome
from lurescope.operators.history import FLAG_COLUMNS, next_history
from lurescope.session import write_and_read
from lurescope.sources.events import latest_versions, quarantine_reason
from lurescope.sources.store import path_exists
from lurescope.streaming.live import read_deliveries, start_stream
from lurescope.streaming.versions import changed_versions, read_versions

STATE_COLUMNS = ("employee_key", "past_events", *FLAG_COLUMNS, "last_event_id", "last_sent_at")
STATE_SCHEMA = ("employee_key string, past_events long, past_click_ema double, past_report_ema double, past_no_action_ema double, "
                "last_event_id long, last_sent_at timestamp_ntz, batch long")


def _states(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Every employee's state after the batches before ``before``, or after all."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA).drop("batch")
    rows = spark.read.schema(STATE_SCHEMA).parquet(path)
    rows = rows if before is None else rows.where(F.col("batch") < before)
    return rows.groupBy("employee_key").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch").alias("s")).select("employee_key", "s.*")


def update_states(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Write the new states of all employees whose events a batch changes."""
    spark, log = batch.sparkSession, f"{out_root}/versions"
    changed = changed_versions(batch, batch_id, log)
    counts = "{0} is not null and {0}.valid and {0}.employee_key is not null"
    added = changed.where(counts.format("new")).select("event_id", "new.*")
    removed = changed.where(counts.format("old")).select(F.col("old.employee_key").alias("employee_key"))
    earliest = added.groupBy("employee_key").agg(F.min(F.struct("sent_at", "event_id")).alias("earliest"))
    prior = _states(spark, f"{out_root}/states", batch_id)
    late = earliest.join(prior, "employee_key").where("earliest <= struct(last_sent_at, last_event_id)").select("employee_key")
    again = write_and_read(removed.unionAll(late).distinct(), "employees-again")

    extended = next_history(added.join(again, "employee_key", "left_anti"), prior.where("past_events > 0"))
    versions = read_versions(batch, log, batch_id + 1)
    ids = versions.join(again, "employee_key", "left_semi").select("event_id").distinct()
    current = latest_versions(versions.join(ids, "event_id", "left_semi")).where("valid").join(again, "employee_key", "left_semi")
    computed = again.join(next_history(current), "employee_key", "left").fillna(0, ["past_events"])
    extended.unionByName(computed).write.mode("append").parquet(f"{out_root}/states/batch={batch_id}")


def live_history(spark: SparkSession, source_dir: str, out_root: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps all employees' states; returns the running query."""
    stream = read_deliveries(spark, source_dir, max_files_per_trigger).select(
        "event_id", "loaded_at", "sent_at", employee_key("employee_id").alias("employee_key"),
        outcome("event_type").cast("int").alias("outcome"), quarantine_reason().isNull().alias("valid"))
    return start_stream(stream, lambda batch, batch_id: update_states(batch, batch_id, out_root), checkpoint_dir, available_now)


def history_states(spark: SparkSession, out_root: str) -> DataFrame:
    """The current state of every employee with events."""
    return _states(spark, f"{out_root}/states").where("past_events > 0")
