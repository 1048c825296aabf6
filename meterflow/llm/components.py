"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import fresh_key, pinned


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``low``: the smallest of ``a`` and all ``b`` that occur with it."""
    lows = pairs.groupBy("a").agg(F.min("b").alias("low"))
    lows = lows.select(fresh_key("a").alias("a"), F.least("a", "low").alias("low"))
    return pairs.join(lows, "a")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component`` (the smallest
    node that can be reached, itself included).

    Each round links larger neighbours of a node to its smallest neighbour, then does the
    same among smaller ones, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the component size. Edges with a null
    end and edges from a node to itself are left out; repeated edges and either direction
    are fine. No edges give no rows.
    """
    found = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    found = pinned(found.where("a != b").distinct())
    state = None
    while True:
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_to_smallest(both).where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = _to_smallest(larger)
        found = pinned(smaller.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
    roots = found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
