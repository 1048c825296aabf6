"""Readers for files as the jobs receive them: raw CSV exports, prepared household
CSV folders, the dimension CSV, device line files, result files and latency logs.

Every reader takes an explicit schema, so no pass over the data infers types, and
files are picked by name with ``pathGlobFilter`` (only ``*.csv`` exports are read).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schemas
from meterflow.functions.keys import DIMENSION_FILE

CSV_GLOB = "*.csv"


# Text comes back as written: quoted commas, quotes (doubled), line breaks and outer blanks stay.
WHOLE_TEXT = {"header": "true", "enforceSchema": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_name() -> F.Column:
    """Name of the file that a row comes from, with blanks, plus signs and other letters as they
    are in the folder (Spark gives them URL-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export CSV files: each file's first line is skipped, whatever it says, and 8
    positional columns are typed as in the export layout; ``file_name`` names the source
    file. An empty text is null. A line with another column count fails the read."""
    df = (spark.read.schema(schemas.RAW_EXPORT_CSV).options(**WHOLE_TEXT)
          .option("pathGlobFilter", CSV_GLOB).csv(folder))
    named = df.withColumn("file_name", file_name()).where(F.col("file_name") != DIMENSION_FILE)
    return _empty_as_null(named.select("file_name", *schemas.RAW_EXPORT_CSV.fieldNames()))


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
                       for f in df.schema])


def read_household_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Prepared per-household CSV files with a header line, typed by ``schema``."""
    return (spark.read.schema(schema).options(**WHOLE_TEXT)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSS]")
            .option("pathGlobFilter", CSV_GLOB).csv(folder))


def read_household_info_csv(spark: SparkSession, path: str) -> DataFrame:
    """The household dimension CSV: the first line is skipped and the columns are read by
    position, the id as text. An empty text is null."""
    return _empty_as_null(spark.read.schema(schemas.HOUSEHOLD_INFO).options(**WHOLE_TEXT).csv(path))


def _after_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every file. A file's start is read by one task, in order."""
    last = None
    for batch in batches:
        paths = batch.column(0).to_pylist()
        starts = np.array([p != before for before, p in zip([last, *paths], paths)], dtype=bool)
        last = paths[-1] if paths else last
        at_start = batch.column(1).to_numpy(zero_copy_only=False) == 0
        yield batch.filter(pa.array(~(starts & at_start))).select(["file_name", "line"])


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Every line of the ``.csv`` files in ``folder`` except each file's first, unparsed,
    with its file name. Blank lines, blanks and carriage returns stay. As a stream, new
    files are picked up as they land."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.option("lineSep", "\n").option("pathGlobFilter", CSV_GLOB).format("text").load(folder)
    # a split that starts inside a file has no first line to drop
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        file_name().alias("file_name"), F.col("value").alias("line")).mapInArrow(
        _after_first_lines, "file_name string, line string")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, line), numbered from 1 in each file."""
    from meterflow.operators.ordered import number_rows

    raw = spark.read.text(path).select(
        file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    numbered = number_rows(raw, ["_block", "_id"], out="line_no", by=["file_name"])
    return numbered.select("file_name", "line_no", "line")
