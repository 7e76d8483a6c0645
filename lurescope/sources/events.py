"""Current events: one valid, latest version per event id.

Deliveries of the drill export repeat rows (re-deliveries) and correct them
(same ``event_id``, later ``loaded_at``).  The current version of an event is
its row with the greatest ``loaded_at``; rows tied there are identical.  A
current row is analysable when it has a non-blank event type and a send
time; other current rows are set aside in a quarantine with a reason.

The dedupe is one shuffle on ``event_id``.  Event ids are near-unique, so the
shuffle cannot be skewed, and dropping copies before it would save next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurescope.session import write_and_read
from lurescope.sources.tables import EVENT_COLUMNS, read_raw_events

REASON_NO_EVENT_TYPE = "missing event_type"
REASON_NO_SENT_AT = "missing sent_at"
#: Up to so many ids of events delivered more than once are sent to every executor.
BROADCAST_IDS = 5_000_000


def latest_versions(deliveries: DataFrame, key: str = "event_id", version: str = "loaded_at") -> DataFrame:
    """Keep the row with the greatest version per key (either of tied copies).

    That is the row with none before it.  For a limit on ``row_number`` Spark would also sort all
    rows before the shuffle, and whole events don't fit the memory for that.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return deliveries.withColumn("_later", F.lag(F.lit(1)).over(w)).where(F.col("_later").isNull()).drop("_later")


def quarantine_reason() -> Column:
    """Why a current row cannot be analysed, or null when it can."""
    blank_type = F.col("event_type").isNull() | ~F.col("event_type").rlike(r"(?U)\S")
    return F.when(blank_type, F.lit(REASON_NO_EVENT_TYPE)).when(F.col("sent_at").isNull(), F.lit(REASON_NO_SENT_AT))


def classify_current(deliveries: DataFrame) -> DataFrame:
    """Latest version of every event with a ``quarantine_reason`` column."""
    return latest_versions(deliveries).withColumn("quarantine_reason", quarantine_reason())


def current_events(deliveries: DataFrame) -> DataFrame:
    """The valid current events, every input column unchanged."""
    cols = [c for c in deliveries.columns]
    return classify_current(deliveries).where(F.col("quarantine_reason").isNull()).select(*cols)


def current_whole_events(deliveries: DataFrame) -> DataFrame:
    """``current_events`` for jobs that need most columns: only events delivered more than once are shuffled whole.

    Those events are found by their ids and written once.  All others are read
    where they lie.  Where too many events come again, all are deduplicated together.
    """
    parts = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = deliveries.select("event_id").where("event_id is not null").repartition(parts, "event_id")
    repeated = write_and_read(ids.groupBy("event_id").count().where("count > 1").select("event_id"), "repeated-events")
    if repeated.count() > BROADCAST_IDS:
        return current_events(deliveries)
    marked = deliveries.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), "event_id", "left")
    again = marked.where(F.col("_repeated") | F.col("event_id").isNull()).select(*deliveries.columns)
    once = marked.where(F.col("_repeated").isNull() & F.col("event_id").isNotNull() & quarantine_reason().isNull())
    return once.select(*deliveries.columns).unionByName(write_and_read(current_events(again), "repeated-current"))


def quarantined_events(deliveries: DataFrame) -> DataFrame:
    """Current rows that cannot be analysed, with their reason."""
    return classify_current(deliveries).where(F.col("quarantine_reason").isNotNull())


def load_current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events of the raw delivery table in ``data_dir``."""
    return current_events(read_raw_events(spark, data_dir).select(*EVENT_COLUMNS))
