"""Stored tables that are replaced without readers ever seeing a partial copy.

A stored table is a folder of versions, ``<table>/v=<stamp>-<token>``. A
replace writes a complete new version beside the old ones; Spark's output
committer writes the ``_SUCCESS`` marker only after every file of the job is
in place, and readers resolve the newest version that has the marker. A job
that stops midway leaves a version without the marker, which no reader
picks, so a rerun simply writes another version. Old versions are left for
the operator's retention policy; nothing is deleted in place.

File listing goes through Hadoop's FileSystem API, so the same code works on
a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete versions of a stored table, oldest first."""
    fs, jpath, jvm = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                found.append(name)
    return [f"{table.rstrip('/')}/{name}" for name in sorted(found)]


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = complete_versions(spark, table)
    return versions[-1] if versions else None


def new_version_path(table: str) -> str:
    stamp = f"{time.time_ns():020d}"
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def replace(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table``; returns its path."""
    path = new_version_path(table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The newest complete version of a stored table."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {table}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append(df: DataFrame, table: str) -> str:
    """Append rows to a table kept as a folder of immutable parts: each call
    adds one new part folder and never rewrites an earlier one."""
    path = f"{table.rstrip('/')}/part={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """All complete parts of an append-only table."""
    fs, jpath, jvm = _fs(spark, table)
    parts = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if status.isDirectory() and name.startswith("part=") and fs.exists(marker):
                parts.append(f"{table.rstrip('/')}/{name}")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(parts))


def committed_folders(spark: SparkSession, table: str, prefix: str) -> list[str]:
    """Sub-folders of ``table`` starting with ``prefix`` whose write
    committed (they hold a ``_SUCCESS`` marker), in name order."""
    fs, jpath, jvm = _fs(spark, table)
    found = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if status.isDirectory() and name.startswith(prefix) and fs.exists(marker):
                found.append(f"{table.rstrip('/')}/{name}")
    return sorted(found)


def uri(spark: SparkSession, path: str) -> str:
    """The path as Spark's ``_metadata.file_path`` spells it."""
    return _fs(spark, path)[1].toUri().toString()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(size, modification time) of every file under ``path``, to tell
    whether an input changed since it was last read."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return ()
    found = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(found))

