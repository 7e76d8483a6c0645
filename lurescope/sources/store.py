"""Versioned publication of tables in a folder, with an atomic flip.

A publication writes every table of a version into ``<root>/v=<version>/``,
then makes it visible by creating one small marker file named after the
version.  Readers take the newest marker, so they see either the previous
version or the complete new one, never a partial write.  Writers never
delete or rewrite earlier versions.  File operations go through Hadoop's
FileSystem API, so the root may be on any file system Spark can write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER_PREFIX = "_PUBLISHED-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version() -> str:
    """Sortable and unique: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def publish_marker(spark: SparkSession, root: str, version: str) -> None:
    """Create the marker of a fully written version (a create-new, never an overwrite)."""
    fs, _, jvm = _fs(spark, root)
    marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{MARKER_PREFIX}{version}")
    out = fs.create(marker, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], partitions: dict[str, list[str]] | None = None) -> str:
    """Write all tables as one new version, then make it the one that readers see; returns the version."""
    version = new_version()
    for name, table in tables.items():
        table.write.mode("errorifexists").partitionBy(*(partitions or {}).get(name, [])).parquet(f"{version_path(root, version)}/{name}")
    publish_marker(spark, root, version)
    return version


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    fs, path, _ = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []


def published_versions(spark: SparkSession, root: str) -> list[str]:
    return sorted(n[len(MARKER_PREFIX):] for n in file_names(spark, root) if n.startswith(MARKER_PREFIX))


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    v = version or latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{version_path(root, v)}/{table}")
