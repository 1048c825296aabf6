"""Skew-safe scans in a global or per-key order.

Several reports need, for each row, something about all rows before it: the highest
event time seen earlier (watermarks), the previous value of a key, or a row's
position in a total order. A ``Window`` ordered over a whole table, or over a key
that holds a large share of all rows, runs in a single task. These operators split
the order into ranges instead:

1. range buckets are cut from approximate quantiles of the order column, so every
   bucket holds about the same number of rows whatever the key skew;
2. one small aggregate per (key, bucket) gives the bucket's total, and a window over
   that small table gives what precedes each bucket;
3. a window partitioned by (key, bucket) finishes the scan inside each bucket.

Only the bucket boundaries reach the Spark driver, and their number is a parameter.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def default_buckets(df: DataFrame) -> int:
    """The shuffle partition count, at least 16."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, for plans that read
    it more than once: an expensive scan or parse below it then runs once."""
    from meterflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_range_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                      cuts_from: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: a range bucket of ``order_col`` that never decreases with it.

    Boundaries are approximate quantiles (one small Spark job); equal order values
    always share a bucket, so ties are never split between buckets. Any boundaries
    give correct scans; they only decide how evenly rows spread. ``cuts_from`` (a
    one-column DataFrame on the same scale, for example a stored column close to the
    order column) supplies them without evaluating ``df``'s own plan.
    """
    n = buckets or default_buckets(df)
    probs = [i / n for i in range(1, n)]
    source = (cuts_from.select(F.col(cuts_from.columns[0]).cast("double").alias("_o"))
              if cuts_from is not None else df.select(F.col(order_col).cast("double").alias("_o")))
    cuts = source.where(F.col("_o").isNotNull()).approxQuantile("_o", probs, 1.0 / (4 * n))
    splits = [float("-inf")] + sorted(set(cuts) or {0.0}) + [float("inf")]
    staged = df.withColumn("_o", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_o", outputCol=BUCKET, handleInvalid="keep")
    return bucketizer.transform(staged).withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_o")


def with_value_bucket(df: DataFrame, value_col: str, sub_buckets: int = 64) -> DataFrame:
    """Add ``_bucket``: a data-independent range bucket of a numeric column that never
    decreases with it, cut at the powers of two and ``sub_buckets`` steps inside each.

    No pass over the data is needed. An integer range of width w holds at most about
    w / ``sub_buckets`` + 1 distinct values per bucket, so one group with very many
    distinct values is spread over many buckets. NaN sorts last, as in Spark.
    """
    v = F.col(value_col).cast("double")
    a = F.abs(v)
    e = F.least(F.greatest(F.floor(F.log2(a)), F.lit(-1100)), F.lit(1100))
    m = F.least(F.greatest(F.floor((a / F.pow(F.lit(2.0), e) - 1) * sub_buckets), F.lit(0)),
                F.lit(sub_buckets - 1))
    k = (e + 1101) * sub_buckets + m + 1
    bucket = (F.when(F.isnan(v), F.lit(10**9))
              .when(v > 0, k).when(v < 0, -k).otherwise(F.lit(0)))
    return df.withColumn(BUCKET, bucket.cast("long"))


def prefix_max(df: DataFrame, value_col: str, order_col: str, by: list[str] | None = None,
               inclusive: bool = False, out: str = "prefix_max",
               buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows of the same ``by`` key that
    come earlier in ``order_col`` order (``inclusive`` also counts the row itself).

    Null when there is no such row. ``order_col`` should be unique within a key
    (as ``seq`` is), or rows with equal order values see each other in any order.
    """
    return prefix_max_many(df, {out: value_col}, order_col, by, inclusive, buckets)


def prefix_max_many(df: DataFrame, outputs: dict[str, str], order_col: str,
                    by: list[str] | None = None, inclusive: bool = False,
                    buckets: int | None = None) -> DataFrame:
    """:func:`prefix_max` for several value columns in one pass: ``outputs`` maps each
    output column to the value column it scans."""
    return prefix_scan(df, {o: ("max", c) for o, c in outputs.items()}, order_col, by,
                       inclusive, buckets)


def prefix_sum(df: DataFrame, value_col: str, order_col: str, by: list[str] | None = None,
               inclusive: bool = True, out: str = "prefix_sum",
               buckets: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value_col`` in ``order_col`` order within each
    ``by`` key (``inclusive`` counts the row itself); null before the first row."""
    return prefix_scan(df, {out: ("sum", value_col)}, order_col, by, inclusive, buckets)


def prefix_scan(df: DataFrame, outputs: dict[str, tuple[str, str]], order_col: str,
                by: list[str] | None = None, inclusive: bool = False,
                buckets: int | None = None, is_stored: bool = False) -> DataFrame:
    """Running maxima or sums over the rows before each row (``inclusive``: up to and
    including it) in ``order_col`` order within each ``by`` key. ``outputs`` maps an
    output column to ``("max" | "sum", value column)``.

    When ``df`` already has a ``_bucket`` column from :func:`with_range_bucket` on the
    same order (for example cut on a raw column before an expensive parse), it is used
    as is and kept. The rows are read twice, for the bucket totals and for the scan, so
    they are :func:`stored` first; ``is_stored`` says that they already are.
    """
    by = list(by or [])
    keep_bucket = BUCKET in df.columns
    b = df if keep_bucket else with_range_bucket(df, order_col, buckets)
    b = b if is_stored else stored(b)
    names = list(outputs)
    agg = {"max": F.max, "sum": F.sum}
    per_bucket = b.groupBy(*by, BUCKET).agg(
        *[agg[outputs[o][0]](outputs[o][1]).alias(f"_btot{i}") for i, o in enumerate(names)])
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *by, BUCKET,
        *[agg[outputs[o][0]](f"_btot{i}").over(before).alias(f"_carry{i}") for i, o in enumerate(names)])
    joined = b.join(carried, on=[*by, BUCKET], how="left")
    end = 0 if inclusive else -1
    inside = (Window.partitionBy(*by, BUCKET).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, end))

    def combine(i: int, kind: str, col: str) -> F.Column:
        within = agg[kind](col).over(inside)
        carry = F.col(f"_carry{i}")
        if kind == "max":
            return F.greatest(carry, within)
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))

    result = joined.withColumns({o: combine(i, *outputs[o]) for i, o in enumerate(names)})
    result = result.drop(*[f"_carry{i}" for i in range(len(names))])
    return result if keep_bucket else result.drop(BUCKET)


def previous_value(df: DataFrame, order_col: str, by: list[str] | None = None,
                   out: str = "previous", buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``order_col`` value of the same key that is smaller than
    the row's own (the previous value when values are distinct within a key)."""
    return prefix_max_many(df, {out: order_col}, order_col, by, inclusive=False, buckets=buckets)


def number_rows(df: DataFrame, order_cols: list[str], out: str = "position",
                by: list[str] | None = None, partitions: int | None = None,
                return_counts: bool = False) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Add ``out``: 1, 2, 3, ... in ``order_cols`` order, over the whole table or
    within each ``by`` key.

    The rows are range-partitioned on ``by`` and the order and sorted inside each
    partition; a reliable checkpoint (to ``spark.checkpoint.dir``) pins that layout.
    Rows of one key are then contiguous inside a partition, so each row's index
    within its key and partition is its index in the partition minus the key's first
    index there. Counts per (partition, key) give the rows of the same key in earlier
    partitions. A key holding a large share of all rows spans many partitions and
    no task holds more than one range. Rows equal in every column of ``by`` and the
    order are numbered in any order among themselves.

    ``return_counts`` also returns how many rows each ``by`` key has, as ``rows``. The counts are
    stored, so neither the numbering nor they read the rows again to count them.
    """
    by = list(by or [])
    n = partitions or default_buckets(df)
    ranged = (df.repartitionByRange(n, *by, *order_cols)
              .sortWithinPartitions(*by, *order_cols)
              .withColumn("_nr_mid", F.monotonically_increasing_id()))
    pinned = stored(ranged)
    pid = F.shiftright(F.col("_nr_mid"), 33)
    local = pinned.withColumns({"_nr_pid": pid, "_nr_idx": F.col("_nr_mid") - F.shiftleft(pid, 33)})
    counts = local.groupBy("_nr_pid", *by).agg(F.count(F.lit(1)).alias("_nr_rows"),
                                            F.min("_nr_idx").alias("_nr_first"))
    if return_counts:
        counts = stored(counts)
    before = Window.partitionBy(*by).orderBy("_nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_nr_pid", *by, "_nr_first",
                            F.coalesce(F.sum("_nr_rows").over(before), F.lit(0)).alias("_nr_off"))
    if not by:
        offsets = F.broadcast(offsets)  # one row per range partition: at most n rows
    numbered = local.join(offsets, ["_nr_pid", *by])
    position = F.col("_nr_off") + F.col("_nr_idx") - F.col("_nr_first") + 1
    numbered = numbered.withColumn(out, position).drop("_nr_mid", "_nr_pid", "_nr_idx", "_nr_first", "_nr_off")
    if not return_counts:
        return numbered
    for key in by:  # rows without a key are not numbered either
        counts = counts.where(F.col(key).isNotNull())
    return numbered, counts.groupBy(*by).agg(F.sum("_nr_rows").alias("rows"))
