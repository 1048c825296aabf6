"""Reports over the feed message log: feeds, households, parse quality, clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.keys import household_key, utc_day, window_start_ms
from meterflow.operators.ordered import number_rows, prefix_max, previous_value, stored, with_range_bucket
from meterflow.operators.quantiles import lower_quantiles
from meterflow.plans.common import (PARSED_MESSAGES_SQL, id_and_power_parsed, normalised_home_type,
                                    parsed_messages, prepare, timestamp_parsed)
from meterflow.plans.devices import MAX_PACKET_BYTES
from meterflow.sources.tables import read_messages

# Accuracy of the percentile sketch: a returned value's rank is off by at most
# 1/10,000 of its group's rows.
PERCENTILE_ACCURACY = 10_000


def parse_error_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message whose line fails positional parsing, value unchanged."""
    r = parsed_messages(spark, tables_dir, keep=("seq", "topic", "value"))
    return r.where(F.col("failed_at").isNotNull()).select("seq", "topic", "value", "failed_at")


def parse_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and failing position (null: parsed fully), messages and lowest seq."""
    r = parsed_messages(spark, tables_dir)
    return r.groupBy("topic", "failed_at").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"))


def payload_size_gate(spark: SparkSession, tables_dir: str,
                      max_bytes: int = MAX_PACKET_BYTES) -> DataFrame:
    """Messages longer than one device packet, with their UTF-8 byte length."""
    prepare(spark)
    m = read_messages(spark, tables_dir).select(
        "seq", "topic", F.octet_length("value").alias("bytes"))
    return m.where(F.col("bytes") > max_bytes)


def topic_household_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which households reach which feed: messages, first and last seq."""
    r = parsed_messages(spark, tables_dir, with_home_type=False)
    return r.groupBy("topic", household_key("user_id").alias("household_key")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))


def cross_topic_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that reached two or more feeds."""
    prepare(spark)
    m = read_messages(spark, tables_dir)
    g = m.groupBy("value").agg(
        F.array_sort(F.collect_set("topic")).alias("topics"),
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
    return g.where(F.size("topics") >= 2)


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated within one feed: copies, first and last seq, arrival span."""
    prepare(spark)
    m = read_messages(spark, tables_dir).withColumn("_at", F.unix_millis("arrived_at"))
    g = m.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.min_by("_at", "seq").alias("_first_at"),
        F.max_by("_at", "seq").alias("_last_at"))
    return g.where(F.col("copies") > 1).select(
        "topic", "value", "copies", "first_seq", "last_seq",
        (F.col("_last_at") - F.col("_first_at")).alias("span_ms"))


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per feed and minute of arrival."""
    prepare(spark)
    m = read_messages(spark, tables_dir)
    return m.groupBy("topic", F.date_trunc("minute", "arrived_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).cast("long").alias("bytes"))


def clock_anomalies(spark: SparkSession, tables_dir: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Messages whose meter clock is more than an hour away from their arrival time."""
    r = parsed_messages(spark, tables_dir, with_home_type=False,
                        keep=("seq", "topic", "arrived_at"))
    r = r.where(timestamp_parsed()).withColumn(
        "skew_ms", F.col("ts_ms") - F.unix_millis("arrived_at"))
    return r.where(F.abs("skew_ms") > limit_ms).select(
        "seq", "topic", household_key("user_id").alias("household_key"), "ts_ms",
        "arrived_at", "skew_ms")


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, approximate 50th, 95th and 99th percentile of arrival delay."""
    r = parsed_messages(spark, tables_dir, with_home_type=False,
                        keep=("seq", "topic", "arrived_at"))
    d = r.where(timestamp_parsed()).withColumn(
        "delay_ms", F.unix_millis("arrived_at") - F.col("ts_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    g = d.groupBy("topic").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return g.select("topic", "readings", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p95_ms"),
                    F.col("q")[2].cast("double").alias("p99_ms"))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of reading power per window."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=("seq",))
    r = r.where(id_and_power_parsed()).withColumn("window_start_ms", window_start_ms("ts_ms"))
    q = F.percentile_approx("power", [0.5, 0.95], PERCENTILE_ACCURACY)
    g = r.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return g.select("window_start_ms", "readings", F.col("q")[0].alias("p50_power"),
                    F.col("q")[1].alias("p95_power"))


def approx_distinct_households(spark: SparkSession, tables_dir: str,
                               lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct households per feed and window (HyperLogLog sketches,
    exact for small counts, mergeable across windows and feeds)."""
    r = parsed_messages(spark, tables_dir, with_home_type=False)
    r = r.select("topic", household_key("user_id").alias("household_key"),
                 window_start_ms("ts_ms").alias("window_start_ms"))
    return r.groupBy("topic", "window_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        # the sketch skips empty strings, so every key is prefixed to count the empty id
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "household_key"), lg_config_k))
        .alias("households"))


def frequent_households(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Households sending at least ``share`` of a feed's messages.

    Counts per (feed, household) are pre-combined in each task before the shuffle,
    so the result is exact at the cost of one small aggregate.
    """
    r = parsed_messages(spark, tables_dir, with_home_type=False)
    pairs = stored(r.groupBy("topic", household_key("user_id").alias("household_key")).agg(
        F.count(F.lit(1)).alias("messages")))
    totals = pairs.groupBy("topic").agg(F.sum("messages").alias("_total"))
    return (pairs.join(totals, "topic")
            .where(F.col("messages") >= F.col("_total") * share)
            .select("topic", "household_key", "messages"))


def households_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households in order of their first message."""
    r = parsed_messages(spark, tables_dir, with_home_type=False)
    first = r.groupBy(household_key("user_id").alias("household_key")).agg(
        F.min("seq").alias("first_seq"), F.min_by("ts_ms", "seq").alias("first_ts_ms"))
    return number_rows(first, ["first_seq"]).select(
        "household_key", "first_seq", "first_ts_ms", "position")


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (user_id, ts_ms, power) reading, first arrival kept."""
    r = parsed_messages(spark, tables_dir).where(F.col("failed_at").isNull())
    g = r.groupBy("user_id", "ts_ms", "power").agg(
        F.min_by(F.struct("seq", "topic"), "seq").alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return g.select("user_id", "ts_ms", "power", F.col("_first.seq").alias("seq"),
                    F.col("_first.topic").alias("topic"), "copies")


def home_type_window_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean power per normalised home type and window, with households and readings."""
    r = parsed_messages(spark, tables_dir).where(F.col("failed_at").isNull())
    r = r.select(normalised_home_type().alias("home_type"),
                 window_start_ms("ts_ms").alias("window_start_ms"), "user_id", "power")
    return r.groupBy("home_type", "window_start_ms").agg(
        F.count_distinct("user_id").alias("households"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("power").alias("mean_power"))


def household_rank_in_home_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households ranked by mean power within their home type (ties share a rank).

    A rank is 1 + the number of households of the type with a higher mean: the
    position of the first household with that mean in descending order. Positions
    come from the range-partitioned numbering, so a home type holding most
    households is still spread over many tasks.
    """
    r = parsed_messages(spark, tables_dir).where(F.col("failed_at").isNull())
    means = r.groupBy(normalised_home_type().alias("home_type"), "user_id").agg(
        F.avg("power").alias("mean_power"))
    numbered = number_rows(means.withColumn("_neg", -F.col("mean_power")), ["_neg"],
                           out="_pos", by=["home_type"])
    firsts = numbered.groupBy("home_type", "_neg").agg(F.min("_pos").alias("rank"))
    sizes = means.groupBy("home_type").agg(F.count(F.lit(1)).alias("households"))
    return (numbered.join(firsts, ["home_type", "_neg"]).join(sizes, "home_type")
            .select("home_type", "user_id", "mean_power", F.col("rank").cast("long").alias("rank"),
                    "households"))


def power_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean power per household and attributes, per resident and per square metre."""
    r = parsed_messages(spark, tables_dir).where(F.col("failed_at").isNull())
    g = r.groupBy("user_id", "number_of_people", "square_meters").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power").alias("mean_power"))
    people = F.col("number_of_people")
    sqm = F.col("square_meters")
    sqm_ok = ~F.isnan(sqm) & (sqm > 0) & (sqm != float("inf"))
    return g.select(
        "user_id", "number_of_people", "square_meters", "readings", "mean_power",
        F.when(people > 0, F.col("mean_power") / people).alias("power_per_person"),
        F.when(sqm_ok, F.col("mean_power") / sqm).alias("power_per_m2"))


def daily_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and UTC day of the feed: readings, mean and peak power, and the
    load factor, mean over peak (null unless the peak is positive): how evenly a
    household draws power. Rows whose id and power parsed count; repeats included."""
    r = parsed_messages(spark, tables_dir, with_home_type=False).where(id_and_power_parsed())
    g = r.groupBy(household_key("user_id").alias("household_key"), utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power").alias("mean_power"),
        F.max("power").alias("peak_power"))
    return g.withColumn("load_factor", F.when(F.col("peak_power") > 0,
                                              F.col("mean_power") / F.col("peak_power")))


def _distinct_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user_id, ts_ms) of readings with id and power parsed and a non-empty
    id, with the number of rows at each time, and time-range buckets cut from the
    stored arrival times (close to the event times, and read without parsing)."""
    r = parsed_messages(spark, tables_dir, with_home_type=False)
    r = r.where(id_and_power_parsed() & (F.col("user_id") != ""))
    times = r.groupBy("user_id", "ts_ms").agg(F.count(F.lit(1)).alias("_rows"))
    arrivals = read_messages(spark, tables_dir).select(F.unix_millis("arrived_at").alias("t"))
    return with_range_bucket(times, "ts_ms", cuts_from=arrivals)


def meter_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 300_000) -> DataFrame:
    """Reporting periods of each meter: runs with no gap longer than ``gap_ms``.

    A run starts where the gap to the previous distinct time exceeds ``gap_ms``; each
    time's session start is the latest start at or before it. Both scans share one
    set of time-range buckets.
    """
    times = previous_value(_distinct_times(spark, tables_dir), "ts_ms", ["user_id"], out="_prev")
    starts = times.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev") > gap_ms),
                         F.col("ts_ms")))
    tagged = prefix_max(starts, "_start", "ts_ms", ["user_id"], inclusive=True,
                        out="session_start_ms")
    return tagged.groupBy("user_id", "session_start_ms").agg(
        F.max("ts_ms").alias("session_end_ms"), F.sum("_rows").cast("long").alias("readings"))


def reading_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings per meter and the median and largest gap between them."""
    times = _distinct_times(spark, tables_dir).drop("_rows")
    times = previous_value(times, "ts_ms", ["user_id"], out="_prev")
    # every figure comes from how often each gap occurs, so the gaps are found once
    gaps = stored(times.groupBy("user_id", (F.col("ts_ms") - F.col("_prev")).alias("gap_ms")).agg(
        F.count(F.lit(1)).alias("_times")))
    counts = gaps.groupBy("user_id").agg(F.sum("_times").alias("readings"), F.max("gap_ms").alias("max_gap_ms"))
    medians = lower_quantiles(gaps, ["user_id"], "gap_ms", {"median_gap_ms": 50}, count_col="_times")
    return (counts.join(medians.select("user_id", "median_gap_ms"), "user_id", "left")
            .select("user_id", "readings", "median_gap_ms", "max_gap_ms"))


# Reference SQL (DuckDB) of the exact reports above, over the positional parse.
_PARSED = f"parsed AS ({PARSED_MESSAGES_SQL})"
_KEYED = ("keyed AS (SELECT *, coalesce(user_id, 'unknown') AS household_key, "
          "ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS window_start_ms FROM parsed)")

PARSE_ERROR_QUARANTINE_SQL = f"""WITH {_PARSED}
SELECT seq, topic, value, failed_at FROM parsed WHERE failed_at IS NOT NULL"""

PARSE_FAILURE_SUMMARY_SQL = f"""WITH {_PARSED}
SELECT topic, failed_at, count(*) AS messages, min(seq) AS first_seq FROM parsed GROUP BY 1, 2"""

PAYLOAD_SIZE_GATE_SQL = """
SELECT seq, topic, CAST(strlen(value) AS INTEGER) AS bytes FROM meter_messages WHERE strlen(value) > 1024"""

TOPIC_HOUSEHOLD_MAP_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT topic, household_key, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM keyed GROUP BY 1, 2"""

CROSS_TOPIC_DUPLICATES_SQL = """
SELECT value, list_sort(list(DISTINCT topic)) AS topics, count(*) AS copies, min(seq) AS first_seq
FROM meter_messages GROUP BY value HAVING count(DISTINCT topic) >= 2"""

RESENT_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       max_by(epoch_us(arrived_at) // 1000, seq) - min_by(epoch_us(arrived_at) // 1000, seq) AS span_ms
FROM meter_messages GROUP BY 1, 2 HAVING count(*) > 1"""

TOPIC_THROUGHPUT_SQL = """
SELECT topic, date_trunc('minute', timezone('UTC', arrived_at)) AS minute, count(*) AS messages,
       sum(strlen(value))::BIGINT AS bytes
FROM meter_messages GROUP BY 1, 2"""

CLOCK_ANOMALIES_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT seq, topic, household_key, ts_ms, timezone('UTC', arrived_at) AS arrived_at,
       ts_ms - epoch_us(arrived_at) // 1000 AS skew_ms
FROM keyed WHERE (failed_at IS NULL OR failed_at >= 2)
  AND abs(ts_ms - epoch_us(arrived_at) // 1000) > 3600000"""

FREQUENT_HOUSEHOLDS_SQL = f"""WITH {_PARSED}, {_KEYED}, pairs AS (
  SELECT topic, household_key, count(*) AS messages FROM keyed GROUP BY 1, 2),
totals AS (SELECT topic, count(*) AS total FROM keyed GROUP BY 1)
SELECT p.topic, household_key, messages FROM pairs p JOIN totals t USING (topic)
WHERE messages >= t.total * 0.05"""

HOUSEHOLDS_FIRST_SEEN_SQL = f"""WITH {_PARSED}, {_KEYED}, firsts AS (
  SELECT household_key, min(seq) AS first_seq, arg_min(ts_ms, seq) AS first_ts_ms FROM keyed GROUP BY 1)
SELECT household_key, first_seq, first_ts_ms, row_number() OVER (ORDER BY first_seq) AS position FROM firsts"""

READING_DEDUP_SQL = f"""WITH {_PARSED}
SELECT user_id, ts_ms, power, min(seq) AS seq, arg_min(topic, seq) AS topic, count(*) AS copies
FROM parsed WHERE failed_at IS NULL GROUP BY 1, 2, 3"""

_NORMAL_HOME = ("CASE WHEN lower(trim(home_type, ' ')) = 'nan' THEN 'unknown' "
                "ELSE lower(trim(home_type, ' ')) END")

HOME_TYPE_WINDOW_POWER_SQL = f"""WITH {_PARSED}, {_KEYED}
SELECT {_NORMAL_HOME} AS home_type, window_start_ms, count(DISTINCT user_id) AS households,
       count(*) AS readings, avg(power) AS mean_power
FROM keyed WHERE failed_at IS NULL GROUP BY 1, 2"""

HOUSEHOLD_RANK_IN_HOME_TYPE_SQL = f"""WITH {_PARSED}, means AS (
  SELECT {_NORMAL_HOME} AS home_type, user_id, avg(power) AS mean_power
  FROM parsed WHERE failed_at IS NULL GROUP BY 1, 2)
SELECT home_type, user_id, mean_power,
       rank() OVER (PARTITION BY home_type ORDER BY mean_power DESC) AS rank,
       count(*) OVER (PARTITION BY home_type) AS households FROM means"""

POWER_PER_PERSON_SQL = f"""WITH {_PARSED}, g AS (
  SELECT user_id, number_of_people, square_meters, count(*) AS readings, avg(power) AS mean_power
  FROM parsed WHERE failed_at IS NULL GROUP BY 1, 2, 3)
SELECT user_id, number_of_people, square_meters, readings, mean_power,
       CASE WHEN number_of_people > 0 THEN mean_power / number_of_people END AS power_per_person,
       CASE WHEN NOT isnan(square_meters) AND square_meters > 0 AND NOT isinf(square_meters)
            THEN mean_power / square_meters END AS power_per_m2
FROM g"""

_TIMES = ("times AS (SELECT user_id, ts_ms, count(*) AS n FROM parsed "
          "WHERE (failed_at IS NULL OR failed_at >= 8) AND user_id <> '' GROUP BY 1, 2), "
          "gaps AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap FROM times)")

METER_SESSIONS_SQL = f"""WITH {_PARSED}, {_TIMES}, s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 300000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts_ms) AS sid FROM gaps)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, sum(n)::BIGINT AS readings
FROM s GROUP BY user_id, sid"""

READING_CADENCE_SQL = f"""WITH {_PARSED}, {_TIMES}, ranked AS (
  SELECT user_id, gap, row_number() OVER (PARTITION BY user_id ORDER BY gap) AS r,
         count(*) OVER (PARTITION BY user_id) AS c FROM gaps WHERE gap IS NOT NULL)
SELECT t.user_id, t.readings, m.median_gap_ms, m.max_gap_ms
FROM (SELECT user_id, count(*) AS readings FROM times GROUP BY 1) t
LEFT JOIN (SELECT user_id, min(CASE WHEN r * 2 >= c THEN gap END) AS median_gap_ms, max(gap) AS max_gap_ms
           FROM ranked GROUP BY 1) m USING (user_id)"""

DAILY_LOAD_FACTOR_SQL = f"""WITH {_PARSED}, g AS (
  SELECT coalesce(user_id, 'unknown') AS household_key, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day,
         count(*) AS readings, avg(power) AS mean_power, max(power) AS peak_power
  FROM parsed WHERE failed_at IS NULL OR failed_at >= 8 GROUP BY 1, 2)
SELECT *, CASE WHEN peak_power > 0 THEN mean_power / peak_power END AS load_factor FROM g"""
