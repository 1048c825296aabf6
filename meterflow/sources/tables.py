"""Readers for the stored Parquet tables.

Each table lives as ``<name>.parquet`` in a tables folder. Readers select and type
the documented columns, so Catalyst prunes every other column at the scan and pushes
filters written later in a plan down into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed message log: seq, topic, arrived_at, value."""
    return _typed(read_table(spark, tables_dir, "meter_messages"), schemas.MESSAGES)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line of the raw meter exports, with its file name."""
    return _typed(read_table(spark, tables_dir, "meter_exports"), schemas.EXPORTS)


def read_household_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household dimension, id kept as text."""
    return _typed(read_table(spark, tables_dir, "household_info"), schemas.HOUSEHOLD_INFO)


def read_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the result files written by earlier runs of the jobs."""
    return _typed(read_table(spark, tables_dir, "result_lines"), schemas.FILE_LINES)


def read_latency_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the publish latency logs."""
    return _typed(read_table(spark, tables_dir, "latency_logs"), schemas.FILE_LINES)


def read_sd_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the meter devices' SD-card files."""
    return _typed(read_table(spark, tables_dir, "sd_lines"), schemas.DEVICE_LINES)
