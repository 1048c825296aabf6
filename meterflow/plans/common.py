"""Shared inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_readings
from meterflow.operators.ordered import BUCKET, with_range_bucket
from meterflow.session import apply_settings
from meterflow.sources.tables import read_messages


def prepare(spark: SparkSession) -> None:
    """Pin the session settings the jobs assume (UTC clocks, adaptive execution)."""
    apply_settings(spark)


def parsed_messages(spark: SparkSession, tables_dir: str, with_home_type: bool = True,
                    keep: tuple[str, ...] = ("seq", "topic"), seq_buckets: bool = False) -> DataFrame:
    """The message log parsed into readings, with the ``keep`` columns in front.

    ``seq_buckets`` adds the range bucket of seq (see
    :func:`meterflow.operators.ordered.with_range_bucket`) before parsing, so the
    pass that cuts the buckets reads only the seq column.
    """
    prepare(spark)
    messages = read_messages(spark, tables_dir)
    if seq_buckets:
        messages = with_range_bucket(messages, "seq")
        keep = (*keep, BUCKET)
    return parse_readings(messages, "value", with_home_type, list(keep))


def id_and_power_parsed() -> F.Column:
    """Rows whose user id and power parsed: failed_at null or at least 8."""
    return F.col("failed_at").isNull() | (F.col("failed_at") >= 8)


def timestamp_parsed() -> F.Column:
    """Rows whose timestamp parsed: failed_at null or at least 2."""
    return F.col("failed_at").isNull() | (F.col("failed_at") >= 2)


def normalised_home_type(col: str = "home_type") -> F.Column:
    """Home type trimmed and lower-cased; the text 'nan' (a missing value) is 'unknown'."""
    t = F.lower(F.trim(F.col(col)))
    return F.when(t == "nan", F.lit("unknown")).otherwise(t)


# Reference SQL (DuckDB dialect) of the positional parse, over a view named
# meter_messages; the queries' own reference SQL builds on it.
PARSED_MESSAGES_SQL = r"""
WITH split AS (
  SELECT seq, topic, arrived_at, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM meter_messages
), fields AS (
  SELECT seq, topic, arrived_at, value, len(f) AS n, f[1] AS p0,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS p1,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS p2,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS p3,
         f[8] AS p7,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS p8,
         CASE WHEN regexp_full_match(f[11], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
              THEN TRY_CAST(trim(f[11], chr(32) || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS p10,
         f[12] AS p11
  FROM split
), checked AS (
  SELECT *, CASE WHEN n < 1 THEN 0 WHEN p1 IS NULL THEN 1 WHEN p2 IS NULL THEN 2
                 WHEN p3 IS NULL THEN 3 WHEN p7 IS NULL THEN 7 WHEN p8 IS NULL THEN 8
                 WHEN p10 IS NULL THEN 10 WHEN p11 IS NULL THEN 11 END AS failed_at
  FROM fields
)
SELECT seq, topic, arrived_at, value,
       CASE WHEN coalesce(failed_at, 99) > 0 THEN p0 END AS date,
       CASE WHEN coalesce(failed_at, 99) > 1 THEN p1 ELSE 0 END AS ts_ms,
       CASE WHEN coalesce(failed_at, 99) > 2 THEN p2 ELSE 0 END AS energy,
       CASE WHEN coalesce(failed_at, 99) > 3 THEN p3 ELSE 0 END AS power,
       CASE WHEN coalesce(failed_at, 99) > 7 THEN p7 END AS user_id,
       CASE WHEN coalesce(failed_at, 99) > 8 THEN p8 ELSE 0 END::BIGINT AS number_of_people,
       CASE WHEN coalesce(failed_at, 99) > 10 THEN p10 ELSE 0.0 END AS square_meters,
       CASE WHEN coalesce(failed_at, 99) > 11 THEN p11 END AS home_type,
       failed_at::INTEGER AS failed_at
FROM checked
"""
