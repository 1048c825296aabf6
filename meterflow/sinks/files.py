"""File outputs of the batch jobs: per-household CSV folders, result lines and
tables partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_household_csv(df: DataFrame, folder: str, key: str = "user_id",
                        order_col: str = "ts_ms", mode: str = "overwrite",
                        folder_key: str = "household") -> None:
    """CSV files per household, each with one header line and its rows in
    ``order_col`` order.

    Each household gets its own folder ``<folder_key>=<id>`` inside ``folder``; a
    household without rows gets no folder. Rows are range-partitioned on (household,
    ``order_col``), so a household holding a large share of the rows is written by
    several tasks as several files, each covering one time range. The id column stays
    in the files (the folder name carries a copy). The default mode replaces earlier
    output.
    """
    out = df.withColumn(folder_key, F.col(key))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (out.repartitionByRange(parts, folder_key, order_col)
     .sortWithinPartitions(folder_key, order_col)
     .write.mode(mode).partitionBy(folder_key)
     .option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSS")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))


def write_lines(lines: DataFrame, folder: str, column: str = "line", mode: str = "overwrite") -> None:
    """Headerless text files holding one value per line, newline-terminated."""
    lines.select(F.col(column).alias("value")).write.mode(mode).text(folder)


def write_partitioned_table(df: DataFrame, folder: str, partition: str = "day") -> None:
    """A Parquet table partitioned by ``partition``; partitions present in ``df``
    replace their earlier contents, so a rerun over the same input changes nothing."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(folder))


def merge_keyed(existing: DataFrame | None, updates: DataFrame, keys: list[str],
                order_cols: list[str]) -> DataFrame:
    """Upsert: the union of ``existing`` and ``updates`` keeping, per key, the row
    that is last in ``order_cols`` order (updates win ties)."""
    tagged = updates.withColumn("_src", F.lit(1))
    if existing is not None:
        tagged = existing.withColumn("_src", F.lit(0)).unionByName(tagged)
    order = F.struct(*[F.col(c) for c in order_cols], F.col("_src"))
    cols = [c for c in updates.columns if c not in keys]
    merged = tagged.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
