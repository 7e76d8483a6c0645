"""Which events a micro-batch changes, and what they were before.

A summary of events stays current if every batch adds what is new and takes away
what it replaces.  For that each batch is compared with a log of the versions that
earlier batches brought.  The log holds only the columns that the summary needs,
sorted by event id, so a batch reads little more than the ids it has itself.

A batch that is written again after a restart finds the same earlier batches, so it
logs the same rows, and readers count such copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurescope.sources.events import latest_versions
from lurescope.sources.store import path_exists


def read_versions(batch: DataFrame, path: str, before: int) -> DataFrame:
    """All logged versions from batches before ``before``, with the columns of ``batch``."""
    spark = batch.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], batch.schema)
    values = T.StructType([f for f in batch.schema.fields if f.name != "event_id"])
    schema = T.StructType([batch.schema["event_id"], T.StructField("new", values), T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < before).select("event_id", "new.*").select(*batch.columns)


def changed_versions(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """``(event_id, new, old)`` for every event that the batch adds or replaces; logs them under ``path``.

    ``batch`` has ``event_id``, ``loaded_at`` and the columns that matter.  A
    version replaces the known one only if it was loaded later; ``old`` is null for a new event.
    """
    values = [c for c in batch.columns if c != "event_id"]
    newest = latest_versions(batch)
    first, last = newest.agg(F.min("event_id"), F.max("event_id")).first()
    known = read_versions(batch, path, batch_id).where(F.col("event_id").between(first, last))
    known = latest_versions(known.join(newest.select("event_id"), "event_id", "left_semi"))
    changed = newest.select("event_id", F.struct(*values).alias("new")).join(
        known.select("event_id", F.struct(*values).alias("old")), "event_id", "left")
    changed = changed.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
    folder = f"{path}/batch={batch_id}"
    changed.sortWithinPartitions("event_id").write.mode("append").parquet(folder)
    return batch.sparkSession.read.schema(changed.schema).parquet(folder).dropDuplicates(["event_id"])
