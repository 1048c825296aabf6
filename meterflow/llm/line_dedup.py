"""Removal of passages that repeat earlier ones, by winnowing over line hashes.

From every line a window runs over the lines that follow until it holds ``min_words`` words,
and the smallest line hash in it is a fingerprint. Two copies of a passage of that many words
contain the same window and so share a fingerprint; windows whose fingerprint occurs at one
position only are dismissed. The others are matched by their content. Windows that end at each
line are treated alike, so a match reaches to both ends of the passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import fresh_key, pinned

BLANK_RUN_WORDS = r"[^\x20\x09-\x0D]+"


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest window of at least ``min_words`` words that starts at each line, and the
    one that ends there: doc_id, key, first_line, last_line, fingerprint, spot (of the
    fingerprint) and the window's content as two hashes."""
    by_doc = Window.partitionBy("key")
    placed = lines.withColumn("end", F.sum("words").over(by_doc.orderBy("line").rowsBetween(
        Window.unboundedPreceding, 0))).withColumn("start", F.col("end") - F.col("words"))

    def over(frame) -> F.Column:
        return F.struct(F.min("line").over(frame).alias("first_line"), F.max("line").over(frame).alias("last_line"),
                        F.min(F.struct("hash", "line")).over(frame).alias("least"),
                        F.collect_list("hash").over(frame).alias("content"),
                        F.sum("words").over(frame).alias("words"))

    after = placed.select("doc_id", "key", over(by_doc.orderBy("start").rangeBetween(0, min_words - 1)).alias("w"))
    before = placed.select("doc_id", "key", over(by_doc.orderBy("end").rangeBetween(1 - min_words, 0)).alias("w"))
    # a long line is a window of its own either way
    both = after.unionByName(before.where("w.first_line < w.last_line")).where(F.col("w.words") >= min_words)
    return both.select("doc_id", "key", "w.first_line", "w.last_line", F.col("w.least.hash").alias("fingerprint"),
                       F.xxhash64("key", "w.least.line").alias("spot"), F.xxhash64("w.content").alias("content1"),
                       F.xxhash64(F.lit(1), "w.content").alias("content2"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of whole lines, ``min_words`` words or longer, that occurs earlier in
    the corpus (order: doc_id, then position), in the same text or another.

    Returns all columns, with ``text`` shortened and ``lines_dropped`` (int) added. The first copy
    of a passage stays whole, also where a later one overlaps it. Shorter repeats, blank, empty and
    null texts are left as they are. Rows equal in doc_id and text count as one document and are
    shortened alike; null ids come first. Columns of any name pass through. The work grows in
    proportion to a text's length. An empty table stays empty.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    lines = keyed.select("row.doc_id", "key", F.posexplode(F.split("row.text", "\n")).alias("line", "content"))
    lines = lines.select("doc_id", "key", "line", F.xxhash64("content").alias("hash"),
                         F.regexp_count("content", F.lit(BLANK_RUN_WORDS)).cast("long").alias("words"))
    lines = pinned(lines.where("words > 0").repartition("key").dropDuplicates(["key", "line"]))
    windows = _windows(lines, min_words)

    repeated = windows.groupBy("fingerprint").agg(F.min("spot").alias("s1"), F.max("spot").alias("s2"))
    repeated = repeated.where("s1 < s2").select(fresh_key("fingerprint").alias("fingerprint"))
    matched = pinned(windows.join(repeated, "fingerprint", "left_semi")
                     .withColumn("at", F.struct("doc_id", "key", "first_line"))
                     .select("content1", "content2", "at", "last_line"))
    first = matched.groupBy("content1", "content2").agg(
        F.min(F.struct("at", "last_line")).alias("first"), F.max("at").alias("last"))
    first = first.where("first.at < last").select(fresh_key("content1").alias("content1"),
                                                  fresh_key("content2").alias("content2"), "first")
    later = matched.join(first, ["content1", "content2"]).where("at > first.at")
    # a copy that overlaps the first one starts behind it
    begin = F.when(F.col("at.key") == F.col("first.at.key"), F.greatest("at.first_line", F.col("first.last_line") + 1)).otherwise(
        F.col("at.first_line"))
    later = later.withColumn("begin", begin).where("begin <= last_line")
    drops = later.select(F.col("at.key").alias("key"), F.explode(F.sequence("begin", "last_line")).alias("l"))
    drops = drops.groupBy("key").agg(F.sort_array(F.collect_set("l")).alias("drop"))
    drops = drops.select(fresh_key("key").alias("key"), "drop")

    # what stays lies between the dropped lines
    kept = F.expr("""array_join(flatten(zip_with(
        concat(array(0), transform(drop, d -> d + 1)), concat(drop, array(size(lines))),
        (a, b) -> slice(lines, a + 1, b - a))), '\\n')""")
    cut = keyed.join(drops, "key", "left").withColumn("lines", F.when(F.col("drop").isNotNull(), F.split("row.text", "\n")))
    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(kept)
    return cut.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_dropped"],
                      F.coalesce(F.array_size("drop"), F.lit(0)).alias("lines_dropped"))
