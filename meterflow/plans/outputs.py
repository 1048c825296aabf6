"""Jobs that write the named queries' results where the data team keeps them.

Each writer replaces what an earlier run of the same job wrote (or merges into a
keyed table), so a rerun over the same input leaves the output unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans import devices, exports, lateness, prepare, results
from meterflow.schemas import MERGED_COLUMNS
from meterflow.sinks.feeds import FileTransport
from meterflow.sources.files import read_raw_exports
from meterflow.sources.tables import read_sd_lines
from meterflow.sinks.files import (merge_keyed, write_household_csv, write_lines,
                                   write_partitioned_table)


def write_day_extract(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The one-day extract as one CSV folder per household (header line, ts_ms
    order), and the rows set aside for a bad date in ``<out>/_quarantine``."""
    write_household_csv(prepare.day_extract(spark, tables_dir), f"{out}/day")
    exports.export_quarantine(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/_quarantine")


def run_prepare_chain(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The whole preparation: day, merged and 20-minute folders; the 20-minute files
    sit in one folder per household label, each with one header line. Rows set aside for a
    bad date go to ``<out>/_quarantine``."""
    write_day_extract(spark, tables_dir, out)
    write_household_csv(prepare.household_merge(spark, tables_dir), f"{out}/merged")
    chain = prepare.prepare_chain(spark, tables_dir).where(F.col("label").isNotNull())
    write_household_csv(chain.select("label", *MERGED_COLUMNS), f"{out}/twenty_minutes",
                        key="label", folder_key="label_dir")


def write_folder_preparation(spark: SparkSession, folder: str, out: str) -> None:
    """Prepare a folder of CSV exports: one merged CSV folder per household, and the rows
    set aside for a bad date in ``<out>/quarantine``. A rerun replaces both."""
    write_household_csv(prepare.prepare_export_folder(spark, folder), f"{out}/merged")
    exports.with_bad_date(read_raw_exports(spark, folder)).write.mode("overwrite").parquet(f"{out}/quarantine")


def write_export_ingest(spark: SparkSession, tables_dir: str, out: str, quarantine: str | None = None) -> None:
    """Typed readings of every export day in a table partitioned by day; days present
    in the input replace their earlier partitions. The rows set aside for a bad date go to
    ``quarantine``, by default ``_quarantine`` inside the table's folder."""
    write_partitioned_table(exports.export_ingest(spark, tables_dir), out, "day")
    exports.export_quarantine(spark, tables_dir).write.mode("overwrite").parquet(quarantine or f"{out}/_quarantine")


def publish_replay(spark: SparkSession, tables_dir: str, feeds: str) -> None:
    """Publishes the replay messages, one feed per household label, in time order."""
    FileTransport(feeds).publish(prepare.replay_publish(spark, tables_dir))


def publish_device_lines(spark: SparkSession, tables_dir: str, feeds: str, report: str) -> None:
    """The devices' upload: lines that fit one packet go to the device's feed in line
    order; oversize lines are written to a report instead."""
    gated = devices.device_publish(spark, tables_dir)
    lines = read_sd_lines(spark, tables_dir)
    joined = lines.join(gated, ["device_id", "file_name", "line_no"])
    sent = joined.where("sent").select(F.col("device_id").alias("topic"),
                                       F.struct("file_name", "line_no").alias("_order"),
                                       F.col("line").alias("value"))
    FileTransport(feeds).publish(sent, "_order")
    joined.where(~F.col("sent")).select("device_id", "file_name", "line_no", "bytes") \
        .write.mode("overwrite").parquet(report)


def write_late_rows(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The late messages as their own table."""
    lateness.late_row_capture(spark, tables_dir).write.mode("overwrite").parquet(out)


def merge_late_corrections(spark: SparkSession, tables_dir: str, results_table: DataFrame) -> DataFrame:
    """The live average results (household_key, window_start_ms, avg_power, ...) with
    the complete average of every window that lost late rows."""
    fixes = lateness.late_window_corrections(spark, tables_dir).select(
        "household_key", "window_start_ms", F.col("batch_avg_power").alias("_fixed"))
    merged = results_table.join(fixes, ["household_key", "window_start_ms"], "left")
    return merged.withColumn("avg_power", F.coalesce("_fixed", "avg_power")).drop("_fixed")


def upsert_results(spark: SparkSession, tables_dir: str, table: DataFrame | None) -> DataFrame:
    """Merges the stored result files into a keyed results table (kind, user_id,
    window_start_ms): later lines replace earlier ones and applying the same files
    again changes nothing."""
    parsed = results.read_window_results(spark, tables_dir)
    updates = results.upsert_window_results(parsed)
    keys = ["kind", "user_id", "window_start_ms"]
    return merge_keyed(table, updates, keys, order_cols=[])


def write_lines_file(df: DataFrame, out: str, column: str = "line") -> None:
    """Result lines as headerless text files, one line per row."""
    write_lines(df, out, column)
