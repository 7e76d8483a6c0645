"""The stored events table: deliveries merged by event id, read by every job.

``merge_deliveries`` folds new deliveries into the table under a root folder.
A row with a later ``loaded_at`` replaces the stored version of its event, an
earlier or equal one changes nothing, so merging the same deliveries again is
harmless.  Rows that can't be analysed stay in the table with their reason
and are left out of the current events.

Rows lie in folders by reason and month of sending, so a job on one month reads
that month's files only.  A merge first finds the latest version of every event
from ids, load times and folders alone, and then writes only the folders that
gain or lose a row.  An event with one version is written from where it is read;
whole rows are shuffled only for events with several, and for folders that would
otherwise break up into small files.  A version of the table (see ``store``) is the
list of its folders, most of which it shares with earlier versions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurescope.session import write_and_read
from lurescope.sources import store
from lurescope.sources.events import BROADCAST_IDS, quarantine_reason
from lurescope.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA

#: The published list of a version's folders.
PLACES = "places"
#: Folder of the table beside the other tables, where jobs look for it.
FOLDER = "stored_events"
#: Month of sending as yyyy-MM; filters on month and year use it where events have it.
MONTH = "stored_month"
REASON = "quarantine_reason"
_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(REASON, T.StringType()), T.StructField(MONTH, T.StringType())])
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PLACE = (REASON, MONTH)
#: About as many rows go into one file.
FILE_ROWS = 250_000
#: Merges of fewer rows are shuffled whole: that costs little, and keeps files from getting ever smaller.
IN_PLACE_FROM = 1_000_000
#: A folder's rows are gathered by a shuffle if they would lie in more than so many times the files they need.
MOST_FILES = 4
#: A task keeps up to so many files open; for more it sorts its rows first, which may not fit its memory.
OPEN_FILES = 50


def _read(spark: SparkSession, root: str, places: list[Row]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], _SCHEMA)
    data = f"{root.rstrip('/')}/data"
    folders = [f"{data}/merge={p['merge']}/{REASON}={p[REASON] or _NO_VALUE}/{MONTH}={p[MONTH] or _NO_VALUE}" for p in places]
    return spark.read.schema(_SCHEMA).option("basePath", data).parquet(*folders).select(*_SCHEMA.names)


def _places(spark: SparkSession, root: str) -> list[Row] | None:
    """The folders of the newest version: one for each reason and month, with the merge that wrote it."""
    version = store.latest_version(spark, root)
    return None if version is None else store.read_published(spark, root, PLACES, version).collect()


def stored_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest version of every event with its quarantine reason, or None before the first merge."""
    places = _places(spark, root)
    return None if places is None else _read(spark, root, places)


def stored_events(spark: SparkSession, root: str) -> DataFrame | None:
    """The current events with their month of sending, or None before the first merge."""
    rows = stored_versions(spark, root)
    return None if rows is None else rows.where(F.col(REASON).isNull()).drop(REASON)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Events whose latest version can't be analysed, with the reason."""
    rows = stored_versions(spark, root)
    return None if rows is None else rows.where(F.col(REASON).isNotNull()).drop(MONTH)


def _changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every version but the stored ones that stay: is it the latest, and does the latest lie in another folder?

    The latest version has the greatest ``loaded_at``; a stored one wins a tie.
    """
    columns = ("event_id", "loaded_at", "is_stored", *_PLACE)
    latest_first = Window.partitionBy("event_id").orderBy(F.col("loaded_at").desc_nulls_last(), F.col("is_stored").desc())
    ranked = stored.select(*columns).unionByName(new.select(*columns)).select(
        "event_id", "is_stored", *_PLACE, F.lag(F.lit(1)).over(latest_first).isNull().alias("is_latest"),
        (F.struct(*_PLACE) != F.first(F.struct(*_PLACE)).over(latest_first)).alias("is_elsewhere"))
    return write_and_read(ranked.where(~(F.col("is_stored") & F.col("is_latest"))), "changed-versions")


def _latest_by_file(rows: DataFrame, changes: DataFrame, touched: set[tuple]) -> DataFrame:
    """The latest version of every event in the ``touched`` folders, with the rows of a file in one task."""
    spark = rows.sparkSession
    several = changes.where(~F.col("is_latest")).select(F.col("event_id").alias("several_id"), F.lit(True).alias("has_several"))
    several = write_and_read(several.distinct(), "events-with-several-versions")
    few = several.count() <= BROADCAST_IDS
    by_task = rows.select(*_PLACE, F.spark_partition_id().alias("task")).groupBy(*_PLACE, "task").count()
    sizes, found = [], by_task.groupBy(*_PLACE).agg(F.sum("count"), F.count("task")).collect()
    few = few and sum(place[2] for place in found) >= IN_PLACE_FROM
    for reason, month, count, tasks in found:
        files = math.ceil(count / FILE_ROWS)
        if (reason, month) in touched:
            sizes.append((reason, month, files, few and tasks <= MOST_FILES * files))
    files = spark.createDataFrame(sizes, "reason string, month string, files int, stays boolean")
    rows = rows.join(F.broadcast(files), F.col(REASON).eqNullSafe(F.col("reason")) & F.col(MONTH).eqNullSafe(F.col("month")))
    # A task sorts its rows, so there are enough tasks for few to get several files.
    parts = max(1, 2 * sum(size[2] for size in sizes))
    outdated = changes.where("is_elsewhere").select("event_id", *_PLACE)
    if not few:
        return _latest_gathered(rows, outdated, files, parts)
    rows = rows.join(F.broadcast(several), F.col("event_id").eqNullSafe(F.col("several_id")), "left")
    in_place = F.col("stays") & F.col("has_several").isNull()
    return rows.where(in_place).select(*_SCHEMA.names).unionByName(_latest_gathered(rows.where(~in_place), outdated, files, parts))


def _latest_gathered(rows: DataFrame, outdated: DataFrame, files: DataFrame, parts: int) -> DataFrame:
    """The latest versions among ``rows``, shuffled to their files; ``outdated`` lists events by folders that don't hold theirs."""
    outdated = outdated.join(F.broadcast(files), F.col(REASON).eqNullSafe(F.col("reason")) & F.col(MONTH).eqNullSafe(F.col("month")))
    rows = rows.withColumn("is_outdated", F.lit(False)).unionByName(outdated.withColumn("is_outdated", F.lit(True)), allowMissingColumns=True)
    file = [*_PLACE, "file"]
    latest_first = Window.partitionBy(*file, "event_id").orderBy(
        F.col("is_outdated").desc(), F.col("loaded_at").desc_nulls_last(), F.col("is_stored").desc())
    rows = rows.withColumn("file", F.pmod(F.xxhash64("event_id"), F.col("files"))).repartition(parts, *file)
    first = rows.withColumn("is_first", F.lag(F.lit(1)).over(latest_first).isNull())
    return first.where(F.col("is_first") & ~F.col("is_outdated")).select(*_SCHEMA.names)


def _write_by_place(rows: DataFrame, path: str) -> None:
    """Write the rows to their folders without sorting them by folder first."""
    conf, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_FILES))
    try:
        rows.write.mode("errorifexists").partitionBy(*_PLACE).parquet(path)
    finally:
        conf.set(key, before)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, **beside: DataFrame) -> str:
    """Merge deliveries into the table under ``root`` and return its new version; ``beside`` are tables published with it."""
    new = deliveries.select(*EVENT_COLUMNS, quarantine_reason().alias(REASON), F.date_format("sent_at", "yyyy-MM").alias(MONTH),
                            F.lit(False).alias("is_stored"))
    places = _places(spark, root) or []
    changes = _changes(_read(spark, root, places).withColumn("is_stored", F.lit(True)), new)
    touched = {tuple(r) for r in changes.where("is_latest or is_stored").select(*_PLACE).distinct().collect()}
    rewritten = [p for p in places if (p[REASON], p[MONTH]) in touched]
    rows = _read(spark, root, rewritten).withColumn("is_stored", F.lit(True)).unionByName(new)
    rows = _latest_by_file(rows, changes, touched)
    places = [p for p in places if p not in rewritten]

    merge = store.new_version()
    path = f"{root.rstrip('/')}/data/merge={merge}"
    _write_by_place(rows, path)
    written = spark.read.schema(_SCHEMA).parquet(path).select(*_PLACE).distinct().withColumn("merge", F.lit(merge)).collect()
    schema = f"{REASON} string, {MONTH} string, merge string"
    return store.publish(spark, root, {**beside, PLACES: spark.createDataFrame([tuple(p) for p in (*places, *written)], schema)})
