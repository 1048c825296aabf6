"""Per-household event-time window aggregates.

The live jobs group readings by household key and 4-minute tumbling window. Results
depend on arrival order, which Spark does not keep after a shuffle, so the order is
an explicit column (``seq``, the position in the message log): the average rides on
the window's last-arrived reading, and the peak keeps the first-arrived of equal
maxima. ``max_by`` over an ordering column makes both exact and lets each aggregate
run as a partial aggregate before the shuffle and a final one after it, so one
household that sends a large share of all readings is pre-combined per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.keys import WINDOW_MS, household_key, window_end_ms, window_start_ms


def with_window_keys(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``household_key`` and ``window_start_ms`` to parsed readings."""
    return readings.withColumns({
        "household_key": household_key("user_id"),
        "window_start_ms": window_start_ms("ts_ms", size_ms),
    })


def window_average(readings: DataFrame, size_ms: int = WINDOW_MS, order_col: str = "seq",
                   with_readings: bool = True) -> DataFrame:
    """Average job, batch form: per household key and window, the truncated mean power
    carried on the last-arrived reading's date, user_id and ts_ms."""
    keyed = with_window_keys(readings, size_ms)
    last = F.max_by(F.struct("date", "user_id", "ts_ms"), order_col)
    agg = keyed.groupBy("household_key", "window_start_ms").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("power").alias("_sum"),
    )
    cols = [
        "household_key", "window_start_ms",
        F.col("_last.date").alias("date"),
        F.col("_last.user_id").alias("user_id"),
        F.col("_last.ts_ms").alias("ts_ms"),
    ]
    if with_readings:
        cols.append("readings")
    cols.append(F.expr("_sum div readings").alias("avg_power"))
    return agg.select(*cols)


def window_peak(readings: DataFrame, size_ms: int = WINDOW_MS, order_col: str = "seq") -> DataFrame:
    """Peak job, batch form: per household key and window, the reading with the highest
    power (the lowest ``order_col`` among equal powers), with the window bounds."""
    keyed = with_window_keys(readings, size_ms)
    peak = F.max_by(F.struct("date", "user_id", "ts_ms", "power"),
                    F.struct(F.col("power"), -F.col(order_col)))
    agg = keyed.groupBy("household_key", "window_start_ms").agg(peak.alias("_p"))
    return agg.select(
        "household_key", "window_start_ms",
        window_end_ms("window_start_ms", size_ms).alias("window_end_ms"),
        F.col("_p.date").alias("date"),
        F.col("_p.user_id").alias("user_id"),
        F.col("_p.ts_ms").alias("ts_ms"),
        F.col("_p.power").alias("power"),
    )


def window_power_summary(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per household key and window: count, truncated mean, peak and minimum power,
    first and last event time. All fixed-width buffers, so a hash aggregate."""
    keyed = with_window_keys(readings, size_ms)
    agg = keyed.groupBy("household_key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("power").alias("_sum"),
        F.max("power").alias("peak_power"),
        F.min("power").alias("min_power"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return agg.select(
        "household_key", "window_start_ms", "readings",
        F.expr("_sum div readings").alias("avg_power"),
        "peak_power", "min_power", "first_ts_ms", "last_ts_ms")


def sliding_windows(readings: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = 60_000) -> DataFrame:
    """Each reading once per sliding window holding it: ``size_ms / slide_ms`` copies,
    with the window's start in ``window_start_ms``."""
    copies = size_ms // slide_ms
    last_start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slide_ms).cast("long"))
    offsets = F.sequence(F.lit(0), F.lit(copies - 1))
    return (readings
            .withColumn("_k", F.explode(offsets))
            .withColumn("window_start_ms", last_start - F.col("_k").cast("long") * slide_ms)
            .drop("_k"))
