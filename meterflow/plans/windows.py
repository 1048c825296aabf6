"""Window results of the live jobs, computed in batch over the whole message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.formatting import (format_average_line, format_debug_text,
                                            format_peak_line)
from meterflow.functions.keys import millis_to_timestamp, window_end_ms, window_start_ms
from meterflow.operators import windows as W
from meterflow.operators.ordered import number_rows, stored
from meterflow.operators.quantiles import lower_quantiles
from meterflow.plans.common import PARSED_MESSAGES_SQL, parsed_messages


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message line as a typed reading, with the failing position of bad lines."""
    return parsed_messages(spark, tables_dir)


def window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's event time and the 4-minute tumbling window holding it; null for
    times that no timestamp can stand for."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=("seq",))
    start = window_start_ms("ts_ms")
    return r.select("seq", millis_to_timestamp("ts_ms").alias("event_time"),
                    millis_to_timestamp(start).alias("window_start"),
                    millis_to_timestamp(window_end_ms(start)).alias("window_end"))


def window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average job in batch: every household window, last windows included."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=("seq",))
    return W.window_average(r)


def window_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak job in batch: every household window's highest-power reading."""
    return W.window_peak(parsed_messages(spark, tables_dir, keep=("seq",)))


def window_power_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household window: count, truncated mean, peak, minimum, first and last time."""
    return W.window_power_summary(parsed_messages(spark, tables_dir, with_home_type=False,
                                                  keep=("seq",)))


def average_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the average job writes: ``date,user_id,ts_ms,avg_power``."""
    return window_average(spark, tables_dir).select(
        "household_key", "window_start_ms", format_average_line().alias("line"))


def peak_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the peak job writes: ``date,user_id,ts_ms,power, start, end``."""
    return window_peak(spark, tables_dir).select(
        "household_key", "window_start_ms", format_peak_line().alias("line"))


def console_debug_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The debug print of each average result: last reading's fields and the average."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=("seq",))
    keyed = W.with_window_keys(r)
    last = F.max_by(F.struct("date", "ts_ms", "energy", "power", "number_of_people",
                             "square_meters", "user_id"), "seq")
    agg = keyed.groupBy("household_key", "window_start_ms").agg(
        last.alias("l"), F.expr("sum(power) div count(1)").alias("avg_power"))
    text = format_debug_text(date="l.date", ts_ms="l.ts_ms", avg_power="avg_power",
                             energy="l.energy", power="l.power",
                             number_of_people="l.number_of_people",
                             square_meters="l.square_meters", user_id="l.user_id")
    return agg.select("household_key", "window_start_ms", text.alias("text"))


def unknown_household_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings grouped under a placeholder key (null or empty id), per window and
    failing position."""
    r = parsed_messages(spark, tables_dir, with_home_type=True, keep=("seq",))
    placeholder = r.where(F.col("user_id").isNull() | (F.col("user_id") == ""))
    keyed = W.with_window_keys(placeholder)
    return keyed.groupBy("household_key", "window_start_ms", "failed_at").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("power").alias("total_power"))


def grid_load_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all household window averages per window, with the households behind it."""
    avg = window_average(spark, tables_dir)
    return avg.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("avg_power").cast("long").alias("total_avg_power"),
        F.max("avg_power").alias("max_avg_power"))


def sorted_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window averages in timestamp order with an explicit position."""
    avg = window_average(spark, tables_dir).select(
        "household_key", "window_start_ms", "ts_ms", "avg_power")
    numbered = number_rows(avg, ["ts_ms", "household_key", "window_start_ms"])
    return numbered.select("position", "household_key", "window_start_ms", "ts_ms", "avg_power")


def top_peak_windows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest household-window peaks (a top-k report)."""
    peaks = window_peak(spark, tables_dir)
    top = peaks.orderBy(F.col("power").desc(), "household_key", "window_start_ms").limit(k)
    order = Window.orderBy(F.col("power").desc(), "household_key", "window_start_ms")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "household_key", "window_start_ms", "power", "ts_ms")


def power_spike_windows(spark: SparkSession, tables_dir: str, factor: int = 3,
                        min_windows: int = 5) -> DataFrame:
    """Household windows whose peak is at least ``factor`` times the household's
    typical (lower median) window average."""
    summary = stored(window_power_summary(spark, tables_dir).select(
        "household_key", "window_start_ms", "avg_power", "peak_power"))
    levels = lower_quantiles(summary, ["household_key"], "avg_power", {"level": 50})
    levels = levels.where((F.col("_count") >= min_windows) & (F.col("level") > 0))
    return (summary.join(levels.select("household_key", "level"), "household_key")
            .where(F.col("peak_power") >= F.col("level") * factor)
            .select("household_key", "window_start_ms", "peak_power", "level"))


# Reference SQL (DuckDB) of the batch window queries, over the parse above.
_PARSED = f"parsed AS ({PARSED_MESSAGES_SQL})"
_KEYED = ("keyed AS (SELECT *, coalesce(user_id, 'unknown') AS household_key, "
          "ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS window_start_ms FROM parsed)")

PARSE_READINGS_SQL = f"""WITH {_PARSED}
SELECT seq, topic, date, ts_ms, energy, power, user_id, number_of_people, square_meters,
       home_type, failed_at FROM parsed"""

WINDOW_AVERAGE_SQL = f"""WITH {_PARSED}, {_KEYED}, g AS (
  SELECT household_key, window_start_ms,
         max_by({{'date': date, 'user_id': user_id, 'ts_ms': ts_ms}}, seq) AS last,
         count(*) AS readings, CAST(sum(power) // count(*) AS BIGINT) AS avg_power
  FROM keyed GROUP BY 1, 2)
SELECT household_key, window_start_ms, last.date AS date, last.user_id AS user_id,
       last.ts_ms AS ts_ms, readings, avg_power FROM g"""

WINDOW_PEAK_SQL = f"""WITH {_PARSED}, {_KEYED}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY household_key, window_start_ms
                               ORDER BY power DESC, seq) AS rn FROM keyed)
SELECT household_key, window_start_ms, window_start_ms + 240000 AS window_end_ms,
       date, user_id, ts_ms, power FROM ranked WHERE rn = 1"""

WINDOW_POWER_SUMMARY_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT household_key, window_start_ms, count(*) AS readings,
       CAST(sum(power) // count(*) AS BIGINT) AS avg_power, max(power) AS peak_power,
       min(power) AS min_power, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM keyed GROUP BY 1, 2"""

AVERAGE_RESULT_LINES_SQL = f"""WITH a AS ({WINDOW_AVERAGE_SQL})
SELECT household_key, window_start_ms,
       coalesce(date, 'null') || ',' || coalesce(user_id, 'null') || ',' || ts_ms || ',' || avg_power AS line
FROM a"""

PEAK_RESULT_LINES_SQL = f"""WITH p AS ({WINDOW_PEAK_SQL})
SELECT household_key, window_start_ms,
       coalesce(date, 'null') || ',' || coalesce(user_id, 'null') || ',' || ts_ms || ',' || power
       || ', ' || window_start_ms || ', ' || window_end_ms AS line
FROM p"""

UNKNOWN_HOUSEHOLD_WINDOWS_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT household_key, window_start_ms, failed_at, count(*) AS readings, sum(power)::BIGINT AS total_power
FROM keyed WHERE user_id IS NULL OR user_id = '' GROUP BY 1, 2, 3"""

GRID_LOAD_PER_WINDOW_SQL = f"""WITH a AS ({WINDOW_AVERAGE_SQL})
SELECT window_start_ms, count(*) AS households, sum(avg_power)::BIGINT AS total_avg_power,
       max(avg_power) AS max_avg_power FROM a GROUP BY 1"""

SORTED_RESULTS_SQL = f"""WITH a AS ({WINDOW_AVERAGE_SQL})
SELECT row_number() OVER (ORDER BY ts_ms, household_key, window_start_ms) AS position,
       household_key, window_start_ms, ts_ms, avg_power FROM a"""

TOP_PEAK_WINDOWS_SQL = f"""WITH p AS ({WINDOW_PEAK_SQL})
SELECT CAST(row_number() OVER (ORDER BY power DESC, household_key, window_start_ms) AS INTEGER) AS rank,
       household_key, window_start_ms, power, ts_ms
FROM p ORDER BY power DESC, household_key, window_start_ms LIMIT 10"""

WINDOW_ASSIGN_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT seq, make_timestamp(ts_ms * 1000) AS event_time,
       make_timestamp(window_start_ms * 1000) AS window_start,
       make_timestamp((window_start_ms + 240000) * 1000) AS window_end FROM keyed"""

POWER_SPIKE_WINDOWS_SQL = f"""WITH s AS ({WINDOW_POWER_SUMMARY_SQL}), r AS (
  SELECT household_key, avg_power, row_number() OVER (PARTITION BY household_key ORDER BY avg_power) AS rn,
         count(*) OVER (PARTITION BY household_key) AS c FROM s),
lv AS (SELECT household_key, min(CASE WHEN rn * 2 >= c THEN avg_power END) AS level, max(c) AS c
       FROM r GROUP BY 1)
SELECT s.household_key, window_start_ms, peak_power, level FROM s JOIN lv USING (household_key)
WHERE lv.c >= 5 AND level > 0 AND peak_power >= 3 * level"""

CONSOLE_DEBUG_LINES_SQL = f"""WITH {_PARSED}, {_KEYED}, g AS (
  SELECT household_key, window_start_ms,
         max_by({{'date': date, 'ts_ms': ts_ms, 'energy': energy, 'power': power,
                  'people': number_of_people, 'sqm': square_meters, 'user_id': user_id}}, seq) AS l,
         CAST(sum(power) // count(*) AS BIGINT) AS avg_power
  FROM keyed GROUP BY 1, 2)
SELECT household_key, window_start_ms,
       'date=' || coalesce(l.date, 'null') || ', timestamp=' || l.ts_ms || ', avg_power=' || avg_power
       || ', energy=' || l.energy || ', power=' || l.power || ', numberOfPeople=' || l.people
       || ', squareMeters=' || CASE WHEN isnan(l.sqm) THEN 'NaN' ELSE CAST(l.sqm AS VARCHAR) END
       || ', userId=' || coalesce(l.user_id, 'null') || ', homeType=null' AS text
FROM g"""
