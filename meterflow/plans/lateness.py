"""Late data: which readings a zero-delay event-time watermark drops.

The live jobs keep one watermark, the highest event time seen so far. A reading is
late when its window has already closed: when the window's end is at or below the
highest timestamp among readings that arrived before it. Arrival order is the log
position ``seq``, so the watermark of each row is a running maximum in seq order,
computed with the range-bucketed scan of :mod:`meterflow.operators.ordered` rather
than a single-task window over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.keys import WINDOW_MS, household_key, window_end_ms, window_start_ms
from meterflow.operators.ordered import BUCKET, prefix_max, prefix_max_many, stored
from meterflow.operators.quantiles import lower_quantiles
from meterflow.plans.common import PARSED_MESSAGES_SQL, parsed_messages

#: Watermark delays to choose from: none, and 1, 2, 5 and 10 minutes.
DELAYS_MS = (0, 60_000, 120_000, 300_000, 600_000)


def mark_late(readings: DataFrame, by: list[str] | None = None, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``watermark_ms`` (highest ts_ms of earlier rows of the same ``by`` group, in
    seq order; null for the first) and ``late`` (the row's window closed before it)."""
    keyed = readings.withColumns({
        "household_key": household_key("user_id"),
        "window_start_ms": window_start_ms("ts_ms", size_ms),
    })
    marked = prefix_max(keyed, "ts_ms", "seq", by, inclusive=False, out="watermark_ms")
    late = F.coalesce(window_end_ms("window_start_ms", size_ms) <= F.col("watermark_ms"), F.lit(False))
    return marked.withColumn("late", late).drop(BUCKET)


def watermark_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as on time, out of order or late against the highest event time
    seen earlier on its feed."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, seq_buckets=True)
    m = mark_late(r.select("seq", "topic", "ts_ms", "user_id", BUCKET), by=["topic"])
    prev = F.col("watermark_ms")
    status = (F.when(prev.isNull() | (F.col("ts_ms") >= prev), F.lit("on_time"))
              .when(F.col("late"), F.lit("late"))
              .otherwise(F.lit("out_of_order")))
    return m.select("seq", "topic", "ts_ms", prev.alias("prev_max_ts_ms"), status.alias("status"))


def _late_marked(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=keep, seq_buckets=True)
    return mark_late(r.select(*keep, "ts_ms", "power", "user_id", BUCKET))


def late_row_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that arrives after its window closed, kept instead of dropped."""
    m = _late_marked(spark, tables_dir, ("seq", "topic", "value"))
    return m.where("late").select("seq", "topic", "household_key", "ts_ms", "window_start_ms",
                                  "watermark_ms", "value")


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household window with late rows: late and counted rows, first late seq."""
    m = _late_marked(spark, tables_dir)
    g = m.groupBy("household_key", "window_start_ms").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.count(F.when(~F.col("late"), 1)).alias("counted_rows"),
        F.min(F.when(F.col("late"), F.col("seq"))).alias("first_late_seq"))
    return g.where(F.col("late_rows") > 0)


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household windows whose live average (late rows dropped) differs from the
    complete one: both averages side by side."""
    m = _late_marked(spark, tables_dir)
    kept = ~F.col("late")
    g = m.groupBy("household_key", "window_start_ms").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.sum(F.when(kept, F.col("power"))).alias("_ksum"),
        F.count(F.when(kept, 1)).alias("_kcnt"),
        F.sum("power").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    return g.where(F.col("late_rows") > 0).select(
        "household_key", "window_start_ms", "late_rows",
        F.when(F.col("_kcnt") > 0, F.expr("_ksum div _kcnt")).alias("stream_avg_power"),
        F.expr("_sum div _cnt").alias("batch_avg_power"))


def compare_delays(marked: DataFrame, delays_ms: tuple[int, ...] = DELAYS_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """What each watermark delay costs and gains over the rows of :func:`mark_late` (with
    ``arrived_at`` and ``power``).

    One row per delay: ``dropped_rows``; ``wrong_windows``, the household windows whose average is
    missing or differs without the dropped rows; and ``wait_ms``, the lower median time from a
    window's end to the arrival of the reading that closes it (null when none closes). A reading
    can close windows only if it raises the watermark past a window's end, so about one row per
    window and delay takes part in the search for the closing reading.
    """
    marked = stored(marked)
    end = window_end_ms("window_start_ms", size_ms)
    kept = [F.coalesce(F.try_add(end, F.lit(d).cast("long")) > F.col("watermark_ms"), F.lit(True)) for d in delays_ms]
    per_window = stored(marked.groupBy("household_key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("power").alias("_sum"),
        *[F.count(F.when(k, 1)).alias(f"_n{i}") for i, k in enumerate(kept)],
        *[F.sum(F.when(k, F.col("power"))).alias(f"_sum{i}") for i, k in enumerate(kept)]))
    costs = per_window.select(F.inline(F.array(*[F.struct(
        F.lit(d).cast("long").alias("delay_ms"), (F.col("_n") - F.col(f"_n{i}")).alias("_dropped"),
        F.coalesce(F.expr(f"_sum{i} div nullif(_n{i}, 0) <> _sum div _n"), F.lit(True)).alias("_wrong"))
        for i, d in enumerate(delays_ms)]))).groupBy("delay_ms").agg(
        F.sum("_dropped").alias("dropped_rows"), F.count(F.when(F.col("_wrong"), 1)).alias("wrong_windows"))

    # windows and closing readings in one falling order of time, counted in windows
    delay = F.explode(F.array(*[F.lit(d).cast("long") for d in delays_ms])).alias("delay_ms")
    passed = {c: window_start_ms(F.try_subtract(F.col(c), F.col("delay_ms")), size_ms) for c in ("ts_ms", "watermark_ms")}
    raising = marked.where(F.col("watermark_ms").isNull() | (F.col("ts_ms") > F.col("watermark_ms")))
    raising = raising.select("ts_ms", "watermark_ms", "arrived_at", delay).select(
        "delay_ms", passed["ts_ms"].alias("_to"), passed["watermark_ms"].alias("_from"), "arrived_at")
    raising = raising.where(F.col("_to").isNotNull() & (F.col("_from").isNull() | (F.col("_to") > F.col("_from"))))
    order = F.expr(f"-2 * (_to div {size_ms})")
    closing = raising.select("delay_ms", order.alias("_order"), F.lit(None).cast("long").alias("_end"),
                             F.struct(order.alias("at"), F.unix_millis("arrived_at").alias("arrived")).alias("_closing"))
    ends = per_window.select(end.alias("_end")).where(F.col("_end").isNotNull()).distinct().select("_end", delay)
    ends = ends.select("delay_ms", F.expr(f"1 - 2 * (_end div {size_ms})").alias("_order"), "_end",
                       F.lit(None).cast("struct<at: bigint, arrived: bigint>").alias("_closing"))
    closed = prefix_max(closing.unionByName(ends), "_closing", "_order", ["delay_ms"], inclusive=True, out="_by")
    waits = closed.where(F.col("_end").isNotNull()).select("delay_ms", (F.col("_by.arrived") - F.col("_end")).alias("_wait"))
    medians = lower_quantiles(waits, ["delay_ms"], "_wait", {"wait_ms": 50})

    every = marked.sparkSession.range(1).select(delay)
    return every.join(costs, "delay_ms", "left").join(medians, "delay_ms", "left").select(
        "delay_ms", F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows"),
        F.coalesce("wrong_windows", F.lit(0)).alias("wrong_windows"), "wait_ms")


def watermark_delay_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dropped, averages made wrong and time to a result, for each watermark delay."""
    marked = _late_marked(spark, tables_dir, ("seq", "arrived_at"))
    return compare_delays(marked.select("household_key", "window_start_ms", "ts_ms", "watermark_ms", "power", "arrived_at"))


def subtask_watermarks(readings: DataFrame, parallelism: int = 8,
                       size_ms: int = WINDOW_MS) -> DataFrame:
    """Marks rows the parallel live job drops as late when each reader thread keeps
    its own watermark.

    Model: feed ``householdN`` is read by reader ``(N - 1) mod parallelism``; rows
    reach the window operator in seq order; each reader's watermark is the highest
    ts_ms it has passed on before the row; the operator's watermark is the lowest
    watermark among readers that have passed on anything (a reader that has seen no
    data yet holds nothing back). A row is dropped when its window's end is at or
    below that watermark. Adds ``reader``, ``watermark_ms`` and ``late``.
    """
    feed_no = F.regexp_extract("topic", r"(\d+)\z", 1).try_cast("int")
    reader = F.pmod(F.coalesce(feed_no, F.lit(1)) - 1, F.lit(parallelism)).cast("int")
    keyed = readings.withColumns({
        "reader": reader,
        "household_key": household_key("user_id"),
        "window_start_ms": window_start_ms("ts_ms", size_ms),
    })
    per_reader = keyed.withColumns({
        f"_ts{r}": F.when(F.col("reader") == r, F.col("ts_ms")) for r in range(parallelism)})
    marked = prefix_max_many(per_reader, {f"_wm{r}": f"_ts{r}" for r in range(parallelism)},
                             "seq", inclusive=False)
    watermark = F.array_min(F.filter(F.array(*[F.col(f"_wm{r}") for r in range(parallelism)]),
                                     lambda x: x.isNotNull()))
    marked = marked.withColumn("watermark_ms", watermark)
    late = F.coalesce(window_end_ms("window_start_ms", size_ms) <= F.col("watermark_ms"), F.lit(False))
    return marked.withColumn("late", late).drop(
        BUCKET, *[f"_ts{r}" for r in range(parallelism)], *[f"_wm{r}" for r in range(parallelism)])


def subtask_watermark_drops(spark: SparkSession, tables_dir: str, parallelism: int = 8) -> DataFrame:
    """Readings the parallel live job drops as late with one watermark per reader
    thread (see :func:`subtask_watermarks` for the model)."""
    r = parsed_messages(spark, tables_dir, with_home_type=False, keep=("seq", "topic"),
                        seq_buckets=True)
    m = subtask_watermarks(r, parallelism)
    return m.where("late").select("seq", "topic", "reader", "household_key", "ts_ms",
                                  "window_start_ms", "watermark_ms")


# Reference SQL (DuckDB): running maxima as plain window functions over the log.
_PARSED = f"parsed AS ({PARSED_MESSAGES_SQL})"
_MARKED = ("marked AS (SELECT *, coalesce(user_id, 'unknown') AS household_key, "
           "ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS window_start_ms, "
           "max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms "
           "FROM parsed), late AS (SELECT *, coalesce(window_start_ms + 240000 <= watermark_ms, false) "
           "AS is_late FROM marked)")

WATERMARK_AUDIT_SQL = f"""WITH {_PARSED}, a AS (
  SELECT seq, topic, ts_ms, max(ts_ms) OVER (PARTITION BY topic ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts_ms FROM parsed)
SELECT seq, topic, ts_ms, prev_max_ts_ms,
       CASE WHEN prev_max_ts_ms IS NULL OR ts_ms >= prev_max_ts_ms THEN 'on_time'
            WHEN ts_ms - ((ts_ms % 240000) + 240000) % 240000 + 240000 <= prev_max_ts_ms THEN 'late'
            ELSE 'out_of_order' END AS status FROM a"""

LATE_ROW_CAPTURE_SQL = f"""WITH {_PARSED}, {_MARKED}
SELECT seq, topic, household_key, ts_ms, window_start_ms, watermark_ms, value FROM late WHERE is_late"""

LATE_READING_REPORT_SQL = f"""WITH {_PARSED}, {_MARKED}
SELECT household_key, window_start_ms, count(*) FILTER (WHERE is_late) AS late_rows,
       count(*) FILTER (WHERE NOT is_late) AS counted_rows, min(seq) FILTER (WHERE is_late) AS first_late_seq
FROM late GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_late) > 0"""

LATE_WINDOW_CORRECTIONS_SQL = f"""WITH {_PARSED}, {_MARKED}
SELECT household_key, window_start_ms, count(*) FILTER (WHERE is_late) AS late_rows,
       CAST(sum(power) FILTER (WHERE NOT is_late) // count(*) FILTER (WHERE NOT is_late) AS BIGINT) AS stream_avg_power,
       CAST(sum(power) // count(*) AS BIGINT) AS batch_avg_power
FROM late GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_late) > 0"""

WATERMARK_DELAY_TRADEOFF_SQL = f"""WITH {_PARSED}, {_MARKED}, delays AS (
  SELECT CAST(unnest([{", ".join(map(str, DELAYS_MS))}]) AS BIGINT) AS delay_ms),
flagged AS (SELECT *, coalesce(window_start_ms + 240000 + delay_ms <= watermark_ms, false) AS dropped FROM marked, delays),
per_window AS (
  SELECT delay_ms, household_key, window_start_ms, count(*) FILTER (WHERE dropped) AS lost,
         sum(power) // count(*) AS whole, sum(power) FILTER (WHERE NOT dropped) // count(*) FILTER (WHERE NOT dropped) AS part
  FROM flagged GROUP BY ALL),
costs AS (SELECT delay_ms, sum(lost) AS dropped_rows, count(*) FILTER (WHERE part IS DISTINCT FROM whole) AS wrong_windows
          FROM per_window GROUP BY 1),
ends AS (SELECT DISTINCT window_start_ms + 240000 AS window_end FROM marked),
closed AS (SELECT delay_ms, window_end, arg_min(arrived_at, seq) AS closed_at
           FROM ends, delays, marked WHERE ts_ms >= window_end + delay_ms GROUP BY 1, 2),
waits AS (SELECT delay_ms, quantile_disc(epoch_ms(closed_at) - window_end, 0.5) AS wait_ms FROM closed GROUP BY 1)
SELECT delay_ms, CAST(coalesce(dropped_rows, 0) AS BIGINT) AS dropped_rows, coalesce(wrong_windows, 0) AS wrong_windows, wait_ms
FROM delays LEFT JOIN costs USING (delay_ms) LEFT JOIN waits USING (delay_ms)"""


def _subtask_sql(parallelism: int = 8) -> str:
    readers = ", ".join(
        f"max(CASE WHEN reader = {r} THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
        f"AND 1 PRECEDING)" for r in range(parallelism))
    return f"""WITH {_PARSED}, r AS (
  SELECT *, CAST((coalesce(TRY_CAST(regexp_extract(topic, '([0-9]+)$', 1) AS INTEGER), 1) - 1
                  + {parallelism}) % {parallelism} AS INTEGER) AS reader,
         coalesce(user_id, 'unknown') AS household_key,
         ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS window_start_ms FROM parsed),
w AS (SELECT *, list_min(list_filter([{readers}], lambda x: x IS NOT NULL)) AS watermark_ms FROM r)
SELECT seq, topic, reader, household_key, ts_ms, window_start_ms, watermark_ms FROM w
WHERE window_start_ms + 240000 <= watermark_ms"""


SUBTASK_WATERMARK_DROPS_SQL = _subtask_sql()
