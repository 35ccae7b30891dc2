"""Readers for the input tables, always under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "incidents"), schemas.INCIDENTS)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "incident_revisions"), schemas.REVISIONS)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "boundaries"), schemas.BOUNDARIES)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "runs"), schemas.RUNS)


def read_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "run_history"), schemas.RUN_HISTORY)
