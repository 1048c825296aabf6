"""Reproducible global shuffle of a corpus into shards of equal row counts.

Every row gets a number, and a keyed permutation of all numbers (a Feistel network over
the next larger power of four, walked until it lands on an existing number) gives the row's
place in the shuffled order. Places are dealt to the shards in turn, so shard and slot can
be computed for any row, and the row for any shard and slot, without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import pinned
from meterflow.llm.hashing import mix

ROUNDS = 6
ORDER_BUCKETS = 4096


def _network(x: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    mask, width = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> width, x & mask
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 64)) * np.uint64(ROUNDS))
    for key in keys[::-1] if inverse else keys:
        if inverse:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return (left << width) | right


def permute(numbers: np.ndarray, size: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Where each of ``numbers`` (0 to size - 1) goes in the shuffled order; ``inverse``
    goes back. No two numbers share a place."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    out = np.asarray(numbers, dtype=np.uint64)
    if len(out) and int(out.max()) >= size:
        raise ValueError("a row number lies outside the table")
    out = _network(out, half, seed, inverse)
    while len(outside := np.flatnonzero(out >= size)):
        out[outside] = _network(out[outside], half, seed, inverse)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, size: int, shards: int, seed: int = 0) -> int:
    """The row number that holds a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def number_by_hash(df: DataFrame, key: list[str], out: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 in the order of a hash of ``key``, and give their count.

    The numbers depend on the rows alone, not on files or partitions. Rows equal in the
    whole key get numbers in any order among themselves. The order is split at the hash's
    leading bits into ``ORDER_BUCKETS`` ranges, so no task sorts more than a small part.
    """
    shift = 64 - (ORDER_BUCKETS.bit_length() - 1)
    rows = pinned(df.withColumn("_hash", F.xxhash64(*key))
                  .withColumn("_range", F.shiftright("_hash", shift).cast("int")))
    sizes = sorted(rows.groupBy("_range").count().collect())  # at most ORDER_BUCKETS rows
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = df.sparkSession.createDataFrame(
        [(r, s) for (r, _), s in zip(sizes, starts)], "_range int, _start long")
    inside = Window.partitionBy("_range").orderBy("_hash", *key)
    numbered = rows.join(F.broadcast(offsets), "_range").withColumn(
        out, F.col("_start") + F.row_number().over(inside) - 1)
    return numbered.drop("_hash", "_range", "_start"), starts[-1]


def shard_rows(df: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps).

    Shard sizes differ by at most one row. Rows with null keys are dealt out like others;
    an empty table stays empty. Columns of these three names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, size = number_by_hash(df.drop("row_number", "shard", "slot"), key)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")}).drop("_place"))
