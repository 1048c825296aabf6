"""Comparing and completing: live feeds against exports, stored results against both, and clean,
gapless versions of the household dimension and the power series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.keys import WINDOW_MS, window_start_ms
from meterflow.plans import exports, results
from meterflow.plans.common import PARSED_MESSAGES_SQL, id_and_power_parsed, parsed_messages, prepare
from meterflow.sources.tables import read_household_info

DAY_MS = 86_400_000


def live_export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and window, how the readings that the feeds received compare with those in the
    meters' exports: both counts, how many are the same, and both averages.

    Both sides are reduced to distinct readings and meet in one aggregation by reading, so no two
    large tables are joined and a household with very many readings is spread over many tasks."""
    live = parsed_messages(spark, tables_dir, with_home_type=False, keep=()).where(id_and_power_parsed())
    stored = exports.accepted_exports(spark, tables_dir)
    sides = (live.select("user_id", "ts_ms", "power", F.lit(1).alias("live"), F.lit(0).alias("stored"))
             .unionByName(stored.select("user_id", "ts_ms", "power", F.lit(0).alias("live"), F.lit(1).alias("stored"))))
    sides = sides.where((F.col("user_id") != "") & F.col("ts_ms").isNotNull() & F.col("power").isNotNull())
    readings = sides.groupBy("user_id", "ts_ms", "power").agg(F.max("live").alias("live"), F.max("stored").alias("stored"))
    windows = readings.groupBy("user_id", window_start_ms().alias("window_start_ms")).agg(
        F.sum("live").alias("live_readings"), F.sum("stored").alias("export_readings"),
        F.sum(F.col("live") * F.col("stored")).alias("in_both"),
        F.sum(F.col("live") * F.col("power")).alias("_live"), F.sum(F.col("stored") * F.col("power")).alias("_stored"))
    compared = live.where(F.col("user_id") != "").select(window_start_ms().alias("window_start_ms")).distinct()
    return windows.join(compared, "window_start_ms", "left_semi").select(
        "user_id", "window_start_ms", "live_readings", "export_readings", "in_both",
        F.expr("_live div nullif(live_readings, 0)").alias("live_avg_power"),
        F.expr("_stored div nullif(export_readings, 0)").alias("export_avg_power"))


def fill_windows(windows: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """An evenly spaced series per household from its window averages (user_id, window_start_ms,
    readings, avg_power): every window of each UTC day that has one. ``filled_power`` carries the
    latest known average forward, also from earlier days.

    Each known window stands for itself and the gap behind it; a day's first one also for the gap
    before it. A household has at most one row per window here, so no task holds much."""
    own = Window.partitionBy("user_id").orderBy("window_start_ms")
    start, size = F.col("window_start_ms"), F.lit(size_ms).cast("long")
    day_start = start - F.pmod(start, F.lit(DAY_MS))
    known = windows.withColumns({
        "_power_before": F.lag("avg_power").over(own), "_before": F.lag("window_start_ms").over(own),
        "_next": F.lead("window_start_ms").over(own), "_day": day_start})
    first = F.when(F.coalesce(F.col("_before") >= F.col("_day"), F.lit(False)), start).otherwise(F.col("_day"))
    end = F.least(F.coalesce("_next", F.col("_day") + DAY_MS), F.col("_day") + DAY_MS)
    series = known.withColumn("_at", F.explode(F.sequence(first, end - size, size)))
    itself = F.col("_at") == start
    return series.select(
        "user_id", F.when(itself, F.col("readings")).otherwise(F.lit(0)).alias("readings"),
        F.when(itself, F.col("avg_power")).alias("avg_power"),
        F.when(F.col("_at") < start, F.col("_power_before")).otherwise(F.col("avg_power")).alias("filled_power"),
        F.col("_at").alias("window_start_ms")).select(
        "user_id", "window_start_ms", "readings", "avg_power", "filled_power")


def gapless_window_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's 4-minute power series from the exports, gaps marked and filled."""
    return fill_windows(exports.export_window_average(spark, tables_dir).drop("last_ts_ms"))


def clean_household_info(info: DataFrame) -> DataFrame:
    """One row per household: ids and home types without surrounding spaces and in lower case, each
    attribute with the value on which the household's rows agree (missing ones aside), and the
    names of the attributes on which they don't."""
    def text(column: str) -> F.Column:
        return F.when(F.trim(column) != "", F.col(column))

    values = {"home_type": F.lower(F.trim(text("home_type"))), "info_extra": text("info_extra"),
              "number_of_people": F.col("number_of_people"), "square_meters": F.nanvl("square_meters", F.lit(None))}
    rows = info.select(F.lower(F.trim("user_id")).alias("user_id"), *[v.alias(c) for c, v in values.items()])
    found = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), *[
        f(c).alias(f"_{f.__name__}_{c}") for c in values for f in (F.min, F.max)])
    same = {c: F.col(f"_min_{c}") == F.col(f"_max_{c}") for c in values}
    return found.select(
        "user_id", *[F.when(same[c], F.col(f"_min_{c}")).alias(c)
                     for c in ("number_of_people", "info_extra", "square_meters", "home_type")], "rows",
        F.array_compact(F.array(*[F.when(~same[c], F.lit(c)) for c in sorted(values)])).alias("conflicts"))


def household_info_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household dimension with one row per household."""
    prepare(spark)
    return clean_household_info(read_household_info(spark, tables_dir))


def complete_results(stored: DataFrame, readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Stored window results (kind, user_id, window_start_ms, ts_ms, value), completed with those that
    ``readings`` (user_id, ts_ms, power) give for windows they lack. Stored results win."""
    keys = ["kind", "user_id", "window_start_ms"]
    windows = readings.groupBy("user_id", window_start_ms("ts_ms", size_ms).alias("window_start_ms")).agg(
        F.sum("power").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max("ts_ms").alias("_last"),
        F.max(F.struct("power", (-F.col("ts_ms")).alias("t"))).alias("_peak"))
    recomputed = windows.select(F.col("user_id"), F.col("window_start_ms"), F.inline(F.array(
        F.struct(F.lit("average").alias("kind"), F.col("_last").alias("ts_ms"), F.expr("_sum div _n").alias("value")),
        F.struct(F.lit("peak").alias("kind"), (-F.col("_peak.t")).alias("ts_ms"), F.col("_peak.power").alias("value")))))
    # one aggregation by key instead of a join: the stored row is the larger one
    both = stored.select(*keys, F.struct(F.lit(1).alias("stored"), "ts_ms", "value").alias("_row")).unionByName(
        recomputed.select(*keys, F.struct(F.lit(0).alias("stored"), "ts_ms", "value").alias("_row")))
    best = both.groupBy(*keys).agg(F.max("_row").alias("_row"))
    return best.select(*keys, "_row.ts_ms", "_row.value",
                       F.when(F.col("_row.stored") == 1, "stored").otherwise("recomputed").alias("source"))


def results_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored window results, completed from the meters' exports after an outage."""
    readings = exports.accepted_exports(spark, tables_dir).where(F.col("ts_ms").isNotNull() & F.col("power").isNotNull())
    return complete_results(results.window_results_upsert(spark, tables_dir), readings)


# Reference SQL (DuckDB).
LIVE_EXPORT_RECONCILIATION_SQL = f"""WITH l AS (
  SELECT DISTINCT user_id, ts_ms, power FROM ({PARSED_MESSAGES_SQL}) WHERE coalesce(failed_at, 99) >= 8 AND user_id <> ''),
e AS (SELECT DISTINCT left(file_name, length(file_name) - 4) AS user_id, ts_ms, power FROM meter_exports
      WHERE suffix(file_name, '.csv') AND file_name NOT IN ('household-information.csv', '.csv')
        AND ts_ms IS NOT NULL AND power IS NOT NULL),
b AS (SELECT coalesce(l.user_id, e.user_id) AS user_id, coalesce(l.ts_ms, e.ts_ms) AS t, l.power AS lp, e.power AS ep
      FROM l FULL JOIN e ON l.user_id = e.user_id AND l.ts_ms = e.ts_ms AND l.power = e.power)
SELECT user_id, t - ((t % 240000) + 240000) % 240000 AS window_start_ms, count(lp) AS live_readings, count(ep) AS export_readings,
       count(lp + ep) AS in_both, CAST(sum(lp) // nullif(count(lp), 0) AS BIGINT) AS live_avg_power,
       CAST(sum(ep) // nullif(count(ep), 0) AS BIGINT) AS export_avg_power
FROM b GROUP BY 1, 2
HAVING window_start_ms IN (SELECT ts_ms - ((ts_ms % 240000) + 240000) % 240000 FROM l)"""

GAPLESS_WINDOW_SERIES_SQL = f"""WITH w AS ({exports.EXPORT_WINDOW_AVERAGE_SQL}),
s AS (SELECT DISTINCT user_id, window_start_ms - ((window_start_ms % 86400000) + 86400000) % 86400000 + k * 240000 AS window_start_ms
      FROM w, range(360) AS r(k))
SELECT s.user_id, s.window_start_ms, coalesce(readings, 0) AS readings, avg_power,
       last_value(avg_power IGNORE NULLS) OVER (PARTITION BY s.user_id ORDER BY s.window_start_ms) AS filled_power
FROM s LEFT JOIN w ON w.user_id = s.user_id AND w.window_start_ms = s.window_start_ms"""

HOUSEHOLD_INFO_CLEAN_SQL = """WITH c AS (
  SELECT lower(trim(user_id, ' ')) AS user_id, number_of_people AS p, nullif(lower(trim(home_type, ' ')), '') AS h,
         CASE WHEN trim(info_extra, ' ') <> '' THEN info_extra END AS i, CASE WHEN NOT isnan(square_meters) THEN square_meters END AS s
  FROM household_info),
g AS (SELECT user_id, count(*) AS rows, list(DISTINCT p) FILTER (p IS NOT NULL) AS p, list(DISTINCT h) FILTER (h IS NOT NULL) AS h,
             list(DISTINCT i) FILTER (i IS NOT NULL) AS i, list(DISTINCT s) FILTER (s IS NOT NULL) AS s FROM c GROUP BY 1)
SELECT user_id, CASE WHEN len(p) = 1 THEN p[1] END AS number_of_people, CASE WHEN len(i) = 1 THEN i[1] END AS info_extra,
       CASE WHEN len(s) = 1 THEN s[1] END AS square_meters, CASE WHEN len(h) = 1 THEN h[1] END AS home_type, rows,
       list_filter([CASE WHEN len(h) > 1 THEN 'home_type' END, CASE WHEN len(i) > 1 THEN 'info_extra' END,
                    CASE WHEN len(p) > 1 THEN 'number_of_people' END, CASE WHEN len(s) > 1 THEN 'square_meters' END],
                   lambda x: x IS NOT NULL) AS conflicts
FROM g"""

RESULTS_BACKFILL_SQL = f"""WITH s AS ({results.WINDOW_RESULTS_UPSERT_SQL}),
e AS (SELECT left(file_name, length(file_name) - 4) AS user_id, ts_ms, power, ts_ms - ((ts_ms % 240000) + 240000) % 240000 AS w
      FROM meter_exports WHERE suffix(file_name, '.csv') AND file_name <> 'household-information.csv'
        AND ts_ms IS NOT NULL AND power IS NOT NULL),
r AS (SELECT 'average' AS kind, user_id, w AS window_start_ms, max(ts_ms) AS ts_ms, CAST(sum(power) // count(*) AS BIGINT) AS value
      FROM e GROUP BY ALL
      UNION ALL SELECT 'peak', user_id, w, max_by(ts_ms, [power, -ts_ms]), max(power) FROM e GROUP BY user_id, w)
SELECT kind, user_id, window_start_ms, ts_ms, value, 'stored' AS source FROM s
UNION ALL
SELECT kind, user_id, window_start_ms, ts_ms, value, 'recomputed' FROM r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.kind = r.kind AND s.user_id = r.user_id AND s.window_start_ms = r.window_start_ms)"""
