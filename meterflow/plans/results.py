"""Stored outputs of earlier runs: result files and publish latency logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.keys import WINDOW_MS, millis_to_timestamp, window_start_ms
from meterflow.operators.ordered import number_rows
from meterflow.operators.quantiles import lower_quantiles
from meterflow.plans.common import prepare
from meterflow.sources.tables import read_latency_logs, read_result_lines

# A result field holding an integer: optional sign and digits.
INTEGER_FIELD = r"\A[+-]?[0-9]+\z"
# A latency: a decimal number with optional sign, fraction and exponent, or 'nan'.
LATENCY_TEXT = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))\z"


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Result-file lines as typed rows: ``kind`` is 'average' for the 4-field layout
    ``date,user_id,ts_ms,avg_power`` and 'peak' for the 6-field layout
    ``date,user_id,ts_ms,power, start, end``; lines fitting neither get nulls."""
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.transform(F.split(text, ",", -1), lambda x: F.trim(x))
    staged = lines.select("file_name", "line_no", F.inline(F.array(F.struct(fields.alias("_f")))))
    n = F.size("_f")

    def field(i: int) -> F.Column:
        return F.get(F.col("_f"), i)

    def integer(i: int) -> F.Column:
        return field(i).rlike(INTEGER_FIELD) & field(i).try_cast("long").isNotNull()

    avg_ok = (n == 4) & integer(2) & integer(3)
    peak_ok = (n == 6) & integer(2) & integer(3) & integer(4) & integer(5)
    kind = F.when(avg_ok, F.lit("average")).when(peak_ok, F.lit("peak"))
    typed = staged.select("file_name", "line_no", "_f", kind.alias("kind"))
    ok = F.col("kind").isNotNull()
    is_peak = F.col("kind") == "peak"
    user = field(1)
    return typed.select(
        "file_name", "line_no", "kind",
        F.when(ok, field(0)).alias("date"),
        F.when(ok & (user != "null"), user).alias("user_id"),
        F.when(ok, field(2).try_cast("long")).alias("ts_ms"),
        F.when(ok, field(3).try_cast("long")).alias("value"),
        F.when(is_peak, field(4).try_cast("long")).alias("window_start_ms"),
        F.when(is_peak, field(5).try_cast("long")).alias("window_end_ms"))


def read_window_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of earlier average and peak result files as typed rows."""
    prepare(spark)
    return parse_result_lines(read_result_lines(spark, tables_dir))


def average_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-household average chart's data: each average result with its household
    label (by first appearance in time, ties by id) and its time."""
    rows = read_window_results(spark, tables_dir).where(
        (F.col("kind") == "average") & F.col("user_id").isNotNull())
    first = rows.groupBy("user_id").agg(F.min("ts_ms").alias("_first"))
    labels = number_rows(first, ["_first", "user_id"], out="_n").select(
        "user_id", F.concat(F.lit("household"), F.col("_n").cast("string")).alias("label"))
    return rows.join(labels, "user_id").select(
        "label", "user_id", millis_to_timestamp("ts_ms").alias("time"),
        F.col("value").alias("avg_power"))


def upsert_window_results(parsed: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Keyed results: per (kind, user_id, window_start_ms) the row applied last, in
    (file_name, line_no) order. Applying the same lines again changes nothing."""
    rows = parsed.where(F.col("kind").isNotNull() & F.col("user_id").isNotNull())
    start = F.when(F.col("kind") == "peak", F.col("window_start_ms")).otherwise(
        window_start_ms("ts_ms", size_ms))
    keyed = rows.withColumn("_start", start)
    last = F.max_by(F.struct("date", "ts_ms", "value"), F.struct("file_name", "line_no"))
    g = keyed.groupBy("kind", "user_id", F.col("_start").alias("window_start_ms")).agg(last.alias("_l"))
    return g.select("kind", "user_id", "window_start_ms", F.col("_l.date").alias("date"),
                    F.col("_l.ts_ms").alias("ts_ms"), F.col("_l.value").alias("value"))


def window_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All earlier result files merged into one keyed results table."""
    return upsert_window_results(read_window_results(spark, tables_dir))


def average_peak_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household windows with both an average and a peak: is the average <= the peak?"""
    def value(kind: str) -> F.Column:
        return F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(f"{'avg' if kind == 'average' else kind}_power")

    pairs = window_results_upsert(spark, tables_dir).groupBy("user_id", "window_start_ms").agg(value("average"), value("peak"))
    both = pairs.where(F.col("avg_power").isNotNull() & F.col("peak_power").isNotNull())
    return both.withColumn("consistent", F.col("avg_power") <= F.col("peak_power"))


def parse_latency_lines(lines: DataFrame) -> DataFrame:
    """Latency log lines as numbered latencies: blanks and carriage returns trimmed,
    lines that are not a number (or 'nan') skipped, kept lines numbered from 1 per
    file in line order."""
    text = F.regexp_replace("line", r"\A[ \r]+|[ \r]+\z", "")
    kept = lines.select("file_name", "line_no", text.alias("_t")).where(F.col("_t").rlike(LATENCY_TEXT))
    values = kept.select("file_name", "line_no", F.col("_t").try_cast("double").alias("latency_ms"))
    numbered = number_rows(values, ["line_no"], out="message_number", by=["file_name"])
    return numbered.select("file_name", "message_number", "latency_ms")


def latency_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish latencies of each log, numbered in line order."""
    prepare(spark)
    return parse_latency_lines(read_latency_logs(spark, tables_dir))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per latency log: count, minimum, maximum, mean, median and 95th percentile."""
    series = latency_chart_series(spark, tables_dir).where(~F.isnan("latency_ms"))
    stats = series.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("messages"), F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("mean_ms"))
    q = lower_quantiles(series, ["file_name"], "latency_ms", {"p50_ms": 50, "p95_ms": 95})
    return stats.join(q.select("file_name", "p50_ms", "p95_ms"), "file_name").select(
        "file_name", "messages", "min_ms", "max_ms", "mean_ms", "p50_ms", "p95_ms")


# Reference SQL (DuckDB) of the result-file and latency queries.
READ_WINDOW_RESULTS_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x, ' ')) AS f
  FROM result_lines),
k AS (
  SELECT *, CASE
    WHEN len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL THEN 'average'
    WHEN len(f) = 6 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL THEN 'peak' END AS kind
  FROM s)
SELECT file_name, line_no, kind,
       CASE WHEN kind IS NOT NULL THEN f[1] END AS date,
       CASE WHEN kind IS NOT NULL AND f[2] <> 'null' THEN f[2] END AS user_id,
       CASE WHEN kind IS NOT NULL THEN TRY_CAST(f[3] AS BIGINT) END AS ts_ms,
       CASE WHEN kind IS NOT NULL THEN TRY_CAST(f[4] AS BIGINT) END AS value,
       CASE WHEN kind = 'peak' THEN TRY_CAST(f[5] AS BIGINT) END AS window_start_ms,
       CASE WHEN kind = 'peak' THEN TRY_CAST(f[6] AS BIGINT) END AS window_end_ms
FROM k"""

WINDOW_RESULTS_UPSERT_SQL = f"""WITH r AS ({READ_WINDOW_RESULTS_SQL}), k AS (
  SELECT *, CASE WHEN kind = 'peak' THEN window_start_ms
                 ELSE ts_ms - ((ts_ms % 240000) + 240000) % 240000 END AS ws
  FROM r WHERE kind IS NOT NULL AND user_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY kind, user_id, ws ORDER BY file_name DESC, line_no DESC) AS rn FROM k)
SELECT kind, user_id, ws AS window_start_ms, date, ts_ms, value FROM o WHERE rn = 1"""

AVERAGE_PEAK_CONSISTENCY_SQL = f"""WITH u AS ({WINDOW_RESULTS_UPSERT_SQL})
SELECT a.user_id, a.window_start_ms, a.value AS avg_power, p.value AS peak_power, a.value <= p.value AS consistent
FROM u a JOIN u p ON a.user_id = p.user_id AND a.window_start_ms = p.window_start_ms
WHERE a.kind = 'average' AND p.kind = 'peak'"""

AVERAGE_CHART_SERIES_SQL = f"""WITH r AS ({READ_WINDOW_RESULTS_SQL}), a AS (
  SELECT * FROM r WHERE kind = 'average' AND user_id IS NOT NULL),
l AS (SELECT user_id, 'household' || row_number() OVER (ORDER BY min(ts_ms), user_id) AS label
      FROM a GROUP BY user_id)
SELECT label, a.user_id, make_timestamp(ts_ms * 1000) AS time, value AS avg_power FROM a JOIN l USING (user_id)"""

LATENCY_CHART_SERIES_SQL = r"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS v FROM latency_logs),
k AS (SELECT * FROM t WHERE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         OR lower(v) = 'nan')
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS message_number,
       CAST(v AS DOUBLE) AS latency_ms FROM k"""

LATENCY_SUMMARY_SQL = f"""WITH s AS ({LATENCY_CHART_SERIES_SQL}), v AS (
  SELECT file_name, latency_ms, row_number() OVER (PARTITION BY file_name ORDER BY latency_ms) AS rn,
         count(*) OVER (PARTITION BY file_name) AS c FROM s WHERE NOT isnan(latency_ms))
SELECT file_name, count(*) AS messages, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       avg(latency_ms) AS mean_ms, min(CASE WHEN rn * 100 >= c * 50 THEN latency_ms END) AS p50_ms,
       min(CASE WHEN rn * 100 >= c * 95 THEN latency_ms END) AS p95_ms
FROM v GROUP BY file_name"""


def read_window_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Result files (text, one result per line) read and parsed as typed rows."""
    from meterflow.sources.files import read_text_lines

    return parse_result_lines(read_text_lines(spark, path))


def read_latency_files(spark: SparkSession, path: str) -> DataFrame:
    """Latency log files (text, one latency per line) as numbered latencies."""
    from meterflow.sources.files import read_text_lines

    return parse_latency_lines(read_text_lines(spark, path))
