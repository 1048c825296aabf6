"""Mixes sources to target weights: how much of every document a training mix takes.

Each source's documents are put into a reproducible random order, running totals of their sizes
are taken over ranges of that order, and the source is cut exactly at its budget. A budget above
the source's own size takes all of it once or more before the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import pinned
from meterflow.operators.ordered import number_rows

RANGE_ROWS = 10_000
SOURCE = ["_unnamed", "source"]


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _with_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target``: the sources' common level times their weight, or ``max_repeats`` times
    their size where that is less. The level rises until the targets use up all sizes."""
    cycle = F.array(*[F.lit(w) for w in weights])
    known = pinned(number_rows(sources, SOURCE, out="_place").withColumn(
        "_weight", F.element_at(cycle, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))))
    limit, level, full = F.col("source_size") * max_repeats, 0.0, None
    while True:
        at_limit = limit <= F.col("_weight") * F.lit(level)
        now = known.agg(F.count(F.when(at_limit, 1)).alias("full"), F.sum("source_size").alias("all"),
                        F.sum(F.when(~at_limit, F.col("_weight"))).alias("open"),
                        F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)).alias("spent")).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, (now.all - now.spent) / now.open
    return known.withColumn("target", F.when(at_limit, limit.cast("double")).otherwise(
        F.col("_weight") * F.lit(level))).drop("_place", "_weight")


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """What a mix takes of documents (``doc_id``, ``source``, ``text``) of the given sizes.

    Sources in code-point order, null last, have the ``weights`` in turn and share the sum of all
    sizes by them. No source gives more than ``max_repeats`` times its size; the others share what
    that leaves over. One row per document: doc_id, size, source_size, target (of its source),
    taken (repeats counted) and source. A source's ``taken`` adds up to its target, rounded; the
    one document at the cut may be taken in part. The same rows always give the same result.

    Null ids and texts are ordinary values, and repeated rows count each time. Documents of size 0,
    such as empty ones, are taken 0 times their size. Texts may have any length, other columns are
    not read, and no documents give no rows.
    """
    sized = pinned(docs.select("doc_id", F.col("source").isNull().alias("_unnamed"),
                               F.coalesce("source", F.lit("")).alias("source"), size.cast("long").alias("size"),
                               F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("_key")))
    ranges = sized.count() // RANGE_ROWS + 1
    sized = sized.withColumn("_range", F.shiftright(F.shiftright("_key", 32) * F.lit(ranges), 31))
    totals = pinned(sized.groupBy(*SOURCE, "_range").agg(F.sum("size").alias("_total")))
    sources = _with_targets(totals.groupBy(*SOURCE).agg(F.sum("_total").alias("source_size")), weights, max_repeats)
    sources = sources.withColumn("_budget", F.round("target").cast("long")).withColumn(
        "_whole", F.coalesce(F.expr("_budget div nullif(source_size, 0)"), F.lit(0))).withColumn(
        "_rest", F.col("_budget") - F.col("_whole") * F.col("source_size"))
    earlier = Window.partitionBy(*SOURCE).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total").join(
        sources, SOURCE)
    inside = Window.partitionBy(*SOURCE, "_range").orderBy("_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    left = F.col("_rest") - F.col("_before") - F.sum("size").over(inside) + F.col("size")
    taken = F.col("size") * F.col("_whole") + F.greatest(F.lit(0), F.least("size", left))
    return sized.join(cuts, [*SOURCE, "_range"]).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.when(~F.col("_unnamed"), F.col("source")).alias("source"))
