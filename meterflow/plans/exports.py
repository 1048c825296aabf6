"""Queries over the raw per-household meter exports.

An export file is named after its household (``<id>.csv``). Only names ending in
``.csv`` (case-sensitive) are read; copies such as ``<id>.CSV`` or ``<id>.csv.bak``
and the household dimension file are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.keys import (WINDOW_MS, accepted_export, parse_iso_datetime,
                                      user_id_from_file, utc_day, utc_hour, window_start_ms)
from meterflow.operators.ordered import prefix_max, stored, with_range_bucket
from meterflow.operators.quantiles import lower_quantiles
from meterflow.plans.common import prepare
from meterflow.schemas import EXPORTS
from meterflow.sources.tables import read_exports, read_household_info

EXPORT_COLUMNS = [f.name for f in EXPORTS.fields]


def accepted_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of accepted export files, with ``user_id`` from the file name."""
    prepare(spark)
    e = read_exports(spark, tables_dir)
    return e.where(accepted_export("file_name")).withColumn("user_id", user_id_from_file("file_name"))


def distinct_accepted_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted export rows with exact repeats (all columns, nulls equal) removed."""
    prepare(spark)
    e = read_exports(spark, tables_dir).where(accepted_export("file_name")).distinct()
    return e.withColumn("user_id", user_id_from_file("file_name"))


def user_id_from_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household id of each export file and whether the file is read at all."""
    prepare(spark)
    names = read_exports(spark, tables_dir).select("file_name").distinct()
    return names.select("file_name", accepted_export("file_name").alias("accepted"),
                        user_id_from_file("file_name").alias("user_id"))


def export_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw exports with exact repeated rows removed (null equals null)."""
    prepare(spark)
    return read_exports(spark, tables_dir).distinct()


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per export file.

    Repeats are collapsed first (one group per distinct row, with its count), so the
    per-file totals read one row per distinct row and a file that holds a large share
    of all rows is pre-combined inside each task.
    """
    prepare(spark)
    e = read_exports(spark, tables_dir)
    groups = e.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    bad_date = F.col("date").isNotNull() & parse_iso_datetime("date").isNull()
    g = groups.groupBy("file_name").agg(
        F.sum(n).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("date").isNull(), n).otherwise(0)).cast("long").alias("null_date_rows"),
        F.sum(F.when(bad_date, n).otherwise(0)).cast("long").alias("bad_date_rows"),
        F.sum(F.when(F.col("ts_ms").isNull(), n).otherwise(0)).cast("long").alias("null_ts_rows"),
        F.sum(F.when(F.col("power").isNull(), n).otherwise(0)).cast("long").alias("null_power_rows"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"))
    return g.select("file_name", "rows", "distinct_rows", "null_date_rows", "bad_date_rows",
                    "null_ts_rows", "null_power_rows", accepted_export("file_name").alias("accepted"),
                    "min_ts_ms", "max_ts_ms")


def export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the accepted exports as typed, de-duplicated readings; rows with a
    null or malformed date are quarantined (see :func:`export_quarantine`)."""
    e = distinct_accepted_exports(spark, tables_dir)
    typed = e.withColumn("_date", parse_iso_datetime("date")).where(F.col("_date").isNotNull())
    return typed.select(
        "user_id", utc_day(F.unix_millis("_date")).alias("day"), F.col("_date").alias("date"),
        "ts_ms", "energy", "power", "power1", "power2", "power3", "unknown")


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of accepted exports whose date is null or not an ISO 8601 date-time."""
    prepare(spark)
    return with_bad_date(read_exports(spark, tables_dir))


def with_bad_date(exports: DataFrame) -> DataFrame:
    """The raw export rows of accepted files whose date cannot be read, with ``user_id``."""
    bad = exports.where(accepted_export("file_name") & parse_iso_datetime("date").isNull())
    return bad.withColumn("user_id", user_id_from_file("file_name"))


def export_window_average(spark: SparkSession, tables_dir: str,
                          size_ms: int = WINDOW_MS) -> DataFrame:
    """The 4-minute truncated mean power over the raw exports, per household."""
    e = accepted_exports(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("power").isNotNull())
    g = e.groupBy("user_id", window_start_ms("ts_ms", size_ms).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("power").alias("_sum"),
        F.max("ts_ms").alias("last_ts_ms"))
    return g.select("user_id", "window_start_ms", "readings",
                    F.expr("_sum div readings").alias("avg_power"), "last_ts_ms")


def daily_household_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and UTC day: readings, mean, maximum and minimum power, and the
    span of the energy counter."""
    e = distinct_accepted_exports(spark, tables_dir).where(F.col("ts_ms").isNotNull())
    return e.groupBy("user_id", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"), F.min("power").alias("min_power"),
        (F.max("energy") - F.min("energy")).alias("energy_span"))


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's mean power per UTC hour of day over the whole export span."""
    e = distinct_accepted_exports(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("power").isNotNull())
    return e.groupBy("user_id", utc_hour("ts_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power").alias("mean_power"))


def _time_buckets(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """Time-range buckets on ts_ms, cut from the stored ts_ms column alone."""
    return with_range_bucket(df, "ts_ms", cuts_from=read_exports(spark, tables_dir).select("ts_ms"))


def _with_previous(spark: SparkSession, tables_dir: str, per_ts: DataFrame, value: str) -> DataFrame:
    """Add ``_previous``: time and ``value`` of the household's latest earlier row. The largest
    earlier (time, value) pair is just that, so no join is needed."""
    pairs = per_ts.withColumn("_pair", F.struct("ts_ms", value))
    return prefix_max(_time_buckets(spark, tables_dir, pairs), "_pair", "ts_ms", ["user_id"], out="_previous")


def energy_counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where a household's cumulative energy counter goes down.

    In (ts_ms, energy) order a row can only fall below its predecessor when that
    predecessor has an earlier timestamp, so the scan works on one row per
    (household, timestamp) - the lowest and highest energy there - and compares each
    timestamp's lowest energy with the previous timestamp's highest.
    """
    e = distinct_accepted_exports(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("energy").isNotNull())
    per_ts = e.groupBy("user_id", "ts_ms").agg(F.min("energy").alias("energy"),
                                               F.max("energy").alias("_top"))
    steps = _with_previous(spark, tables_dir, per_ts, "_top")
    return steps.where(F.col("energy") < F.col("_previous._top")).select(
        "user_id", "ts_ms", "energy", F.col("_previous.ts_ms").alias("prev_ts_ms"),
        F.col("_previous._top").alias("prev_energy"))


def daily_energy_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy used per household and UTC day, from the cumulative energy counter.

    Readings (accepted, de-duplicated, with ts_ms and energy) are taken in (ts_ms,
    energy) order per household; each step's increase counts towards the day of the
    later reading. A drop is a counter reset (meter replaced): it counts as a reset
    and adds nothing, since the use across the replacement is unknown. Like
    :func:`energy_counter_resets`, the scan runs on one row per (household,
    timestamp) with range-bucketed previous values, so a household holding many
    readings is spread over many tasks.
    """
    e = distinct_accepted_exports(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("energy").isNotNull())
    per_ts = e.groupBy("user_id", "ts_ms").agg(
        F.min("energy").alias("_lo"), F.max("energy").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    steps = _with_previous(spark, tables_dir, per_ts, "_hi").withColumn("_prev_hi", F.col("_previous._hi"))
    rise = F.when(F.col("_lo") >= F.col("_prev_hi"), F.col("_lo") - F.col("_prev_hi")).otherwise(0)
    used = F.coalesce(rise, F.lit(0)) + (F.col("_hi") - F.col("_lo"))
    return steps.groupBy("user_id", utc_day("ts_ms").alias("day")).agg(
        F.sum("_n").cast("long").alias("readings"),
        F.sum(used).cast("long").alias("energy_used"),
        F.count(F.when(F.col("_lo") < F.col("_prev_hi"), 1)).alias("resets"))


def meter_plausibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters that contradict themselves.

    Per household: the rise of its energy counter and the energy that its power readings add up
    to, over all neighbouring readings between which the counter does not fall. ``fleet_ratio``
    compares their quotient with the median household's, so neither unit matters: far from 1, the
    counter or the power is wrong. ``phase_gap`` is the mean difference between the total power
    and the sum of the three phases.
    """
    e = distinct_accepted_exports(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("energy").isNotNull() & F.col("power").isNotNull())
    gap = F.abs(F.col("power") - F.col("power1") - F.col("power2") - F.col("power3"))
    # equal readings are neighbours that add nothing
    readings = e.groupBy("user_id", "ts_ms", "energy", "power").agg(
        F.count(F.lit(1)).alias("_n"), F.count(gap).alias("_gaps"), F.sum(gap).alias("_gap"))
    ordered = _time_buckets(spark, tables_dir, readings.withColumn("_row", F.struct("ts_ms", "energy", "power")))
    steps = prefix_max(ordered, "_row", "_row", ["user_id"], out="_previous")
    rise = F.col("energy") - F.col("_previous.energy")
    drawn = F.greatest("power", F.lit(0)) + F.greatest(F.col("_previous.power"), F.lit(0))
    hours = (F.col("ts_ms") - F.col("_previous.ts_ms")) / F.lit(3_600_000)
    meters = stored(steps.groupBy("user_id").agg(
        F.sum("_n").alias("readings"),
        F.coalesce(F.sum(F.when(rise >= 0, rise)), F.lit(0)).alias("counter_use"),
        F.coalesce(F.sum(F.when(rise >= 0, drawn / 2 * hours)), F.lit(0.0)).alias("power_use"),
        (F.sum("_gap") / F.nullif(F.sum("_gaps"), F.lit(0))).alias("phase_gap"))
        .withColumn("_quotient", F.col("counter_use") / F.nullif("power_use", F.lit(0.0))))
    median = lower_quantiles(meters.withColumn("_all", F.lit(1)), ["_all"], "_quotient", {"_median": 50})
    return meters.join(F.broadcast(median), F.lit(True), "left").select(  # a single row
        "user_id", "readings", "counter_use", "power_use",
        (F.col("_quotient") / F.nullif("_median", F.lit(0.0))).alias("fleet_ratio"), "phase_gap")


def export_clock_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, the typical offset in minutes between its wall-clock date text
    and its epoch timestamp (files kept in local time show a whole-hour offset)."""
    e = accepted_exports(spark, tables_dir).withColumn("_date", parse_iso_datetime("date"))
    e = e.where(F.col("_date").isNotNull() & F.col("ts_ms").isNotNull())
    diffs = e.select("file_name", "user_id",
                     (F.unix_millis("_date") - F.col("ts_ms")).alias("diff"))
    med = lower_quantiles(diffs, ["file_name", "user_id"], "diff", {"median": 50})
    minutes = F.round(F.col("median").cast("decimal(38,0)") / F.lit(60000), 0).cast("long")
    return med.select("file_name", "user_id", F.col("_count").alias("rows_compared"),
                      minutes.alias("offset_minutes"))


def unmatched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export households with no row in the household dimension, with their rows."""
    e = accepted_exports(spark, tables_dir)
    info = read_household_info(spark, tables_dir).select("user_id")
    missing = e.join(info, "user_id", "left_anti")
    return missing.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))


def household_info_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household ids on more than one dimension row, and whether those rows disagree."""
    prepare(spark)
    info = read_household_info(spark, tables_dir)
    groups = info.groupBy(*info.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = groups.groupBy("user_id").agg(F.sum("_n").cast("long").alias("rows"),
                                      F.count(F.lit(1)).alias("distinct_rows"))
    return g.where(F.col("rows") > 1).select(
        "user_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"))


# Reference SQL (DuckDB) of the export queries.
_ACCEPTED = ("accepted AS (SELECT *, left(file_name, length(file_name) - 4) AS user_id "
             "FROM meter_exports WHERE suffix(file_name, '.csv') AND file_name <> 'household-information.csv')")
_DISTINCT = ("dist AS (SELECT DISTINCT * FROM meter_exports WHERE suffix(file_name, '.csv') "
             "AND file_name <> 'household-information.csv'), "
             "acc AS (SELECT *, left(file_name, length(file_name) - 4) AS user_id FROM dist)")
ISO_DATE_SQL = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') "
                "THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END")

USER_ID_FROM_FILE_SQL = """
SELECT file_name, suffix(file_name, '.csv') AND file_name <> 'household-information.csv' AS accepted,
       CASE WHEN suffix(file_name, '.csv') AND file_name <> 'household-information.csv'
            THEN left(file_name, length(file_name) - 4) END AS user_id
FROM (SELECT DISTINCT file_name FROM meter_exports)"""

EXPORT_DEDUP_SQL = "SELECT DISTINCT * FROM meter_exports"

EXPORT_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_exports e2 WHERE e2.file_name = e.file_name)) AS distinct_rows,
       count(*) FILTER (WHERE date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE date IS NOT NULL AND ({ISO_DATE_SQL}) IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE ts_ms IS NULL) AS null_ts_rows,
       count(*) FILTER (WHERE power IS NULL) AS null_power_rows,
       suffix(file_name, '.csv') AND file_name <> 'household-information.csv' AS accepted,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM meter_exports e GROUP BY file_name"""

EXPORT_INGEST_SQL = f"""WITH {_DISTINCT}, typed AS (SELECT *, {ISO_DATE_SQL} AS d FROM acc)
SELECT user_id, CAST(d AS DATE) AS day, d AS date, ts_ms, energy, power, power1, power2, power3, unknown
FROM typed WHERE d IS NOT NULL"""

EXPORT_WINDOW_AVERAGE_SQL = f"""WITH {_ACCEPTED}
SELECT user_id, ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS window_start_ms, count(*) AS readings,
       CAST(sum(power) // count(*) AS BIGINT) AS avg_power, max(ts_ms) AS last_ts_ms
FROM accepted WHERE ts_ms IS NOT NULL AND power IS NOT NULL GROUP BY 1, 2"""

DAILY_HOUSEHOLD_SUMMARY_SQL = f"""WITH {_DISTINCT}
SELECT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS readings,
       avg(power) AS avg_power, max(power) AS max_power, min(power) AS min_power,
       max(energy) - min(energy) AS energy_span
FROM acc WHERE ts_ms IS NOT NULL GROUP BY 1, 2"""

HOURLY_LOAD_PROFILE_SQL = f"""WITH {_DISTINCT}
SELECT user_id, CAST(hour(make_timestamp(ts_ms * 1000)) AS INTEGER) AS hour, count(*) AS readings,
       avg(power) AS mean_power
FROM acc WHERE ts_ms IS NOT NULL AND power IS NOT NULL GROUP BY 1, 2"""

ENERGY_COUNTER_RESETS_SQL = f"""WITH {_DISTINCT}, o AS (
  SELECT user_id, ts_ms, energy,
         lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, energy) AS prev_ts_ms,
         lag(energy) OVER (PARTITION BY user_id ORDER BY ts_ms, energy) AS prev_energy
  FROM acc WHERE ts_ms IS NOT NULL AND energy IS NOT NULL)
SELECT DISTINCT user_id, ts_ms, energy, prev_ts_ms, prev_energy FROM o WHERE energy < prev_energy"""

METER_PLAUSIBILITY_SQL = f"""WITH {_DISTINCT}, o AS (
  SELECT *, lag(ts_ms) OVER w AS before_ms, lag(energy) OVER w AS energy_before, lag(power) OVER w AS power_before
  FROM acc WHERE ts_ms IS NOT NULL AND energy IS NOT NULL AND power IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, energy, power)),
m AS (
  SELECT user_id, count(*) AS readings,
         CAST(coalesce(sum(energy - energy_before) FILTER (WHERE energy >= energy_before), 0) AS BIGINT) AS counter_use,
         coalesce(sum((greatest(power, 0) + greatest(power_before, 0)) / 2.0 * (ts_ms - before_ms) / 3600000.0)
                  FILTER (WHERE energy >= energy_before), 0)::DOUBLE AS power_use,
         avg(abs(power - power1 - power2 - power3)) AS phase_gap
  FROM o GROUP BY user_id)
SELECT user_id, readings, counter_use, power_use,
       counter_use / nullif(power_use, 0) / nullif((SELECT quantile_disc(counter_use / nullif(power_use, 0), 0.5) FROM m), 0)
         AS fleet_ratio, phase_gap
FROM m"""

EXPORT_CLOCK_OFFSET_SQL = f"""WITH {_ACCEPTED}, d AS (
  SELECT file_name, user_id, epoch_us({ISO_DATE_SQL}) // 1000 - ts_ms AS diff FROM accepted
  WHERE ({ISO_DATE_SQL}) IS NOT NULL AND ts_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY diff) AS rn,
             count(*) OVER (PARTITION BY file_name) AS c FROM d)
SELECT file_name, user_id, max(c) AS rows_compared,
       CAST(round(CAST(min(CASE WHEN rn * 2 >= c THEN diff END) AS DECIMAL(38, 0)) / 60000) AS BIGINT) AS offset_minutes
FROM r GROUP BY 1, 2"""

UNMATCHED_READINGS_SQL = f"""WITH {_ACCEPTED}
SELECT user_id, count(*) AS rows FROM accepted
WHERE user_id NOT IN (SELECT user_id FROM household_info WHERE user_id IS NOT NULL) GROUP BY 1"""

HOUSEHOLD_INFO_CONFLICTS_SQL = """
SELECT user_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM household_info h2 WHERE h2.user_id = h.user_id)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM household_info h2 WHERE h2.user_id = h.user_id)) > 1 AS conflicting
FROM household_info h GROUP BY user_id HAVING count(*) > 1"""

EXPORT_QUARANTINE_SQL = f"""WITH {_ACCEPTED}
SELECT file_name, date, ts_ms, energy, power, power1, power2, power3, unknown, user_id
FROM accepted WHERE ({ISO_DATE_SQL}) IS NULL"""
