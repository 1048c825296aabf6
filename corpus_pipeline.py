"""From raw documents to packed training sequences.

The stages run in order, each over all that the one before has kept:

1. quality: documents that the quality classifier rejects go;
2. repeated passages: passages of 50 words or more stay where they occur first;
3. near duplicates: one document of each group stays;
4. benchmark items: documents that contain a benchmark item go;
5. packing: the rest becomes pieces of 4,096-token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, line_dedup, near_dedup, packing, quality
from meterflow.llm.common import pinned, prepare_session, read_corpus_table
from meterflow.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, judged like the labelled ones."""
    prepare_session(spark)
    model = quality.fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"), F.lit(True))
    return quality.drop_bad_text(docs, model)


def keep_first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents left without any text go."""
    prepare_session(spark)
    cut = line_dedup.drop_repeated_passages(docs)
    emptied = (F.col("lines_dropped") > 0) & ~F.col("text").rlike(line_dedup.BLANK_RUN_WORDS)
    return cut.where(~emptied).withColumn(
        "n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates of documents with a smaller id. Of rows that share an id one stays;
    rows without id all stay."""
    prepare_session(spark)
    found = near_dedup.near_duplicates(docs).where(F.col("doc_id").isNotNull())
    found = pinned(found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 or not kept"))
    left = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("kept").select("doc_id")
    if repeated.isEmpty():
        return left
    same = docs.select(F.struct(*docs.columns).alias("row")).join(repeated, F.col("row.doc_id") == F.col("doc_id"), "left_semi")
    # the least text, so that a repeated run keeps the same row
    return left.unionByName(same.groupBy("row.doc_id").agg(F.min_by("row", "row.text").alias("row")).select("row.*"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    # ids may be null, and a join never matches these
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = decontamination.contaminated(keyed.select(F.col("_row").alias("doc_id"), "text"),
                                         read_corpus_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    prepare_session(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("repeated_passages", keep_first_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_items", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written to the cluster's
    shared folder and read again, so that lost executors repeat one stage at most."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
