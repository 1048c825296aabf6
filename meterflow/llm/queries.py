"""Queries that run the corpus operators over whole stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (decontamination, embedding_dedup, line_dedup, lm_scoring, mixing, near_dedup, packing, pii,
                           quality, ranked_search, sharding, toxicity, vector_codes)
from meterflow.llm.common import id_hash, pinned, read_corpus_table

SHARDS = 24


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by at most one, in a
    reproducible shuffled order."""
    text = F.col("text").cast("binary")
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = sharding.shard_rows(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-token training sequences."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles share 85 % of their union."""
    return near_dedup.near_duplicates(read_corpus_table(spark, tables_dir, "documents"), percent=85)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that repeat earlier ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs)


def _judged(scored: DataFrame, held_out: F.Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two thirds of the
    labelled ones; ``held_out`` marks the third that the model has not seen."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = id_hash() % 3 == 1
    model = quality.fit_quality(docs, read_corpus_table(spark, tables_dir, "labels"), ~held_out)
    return _judged(quality.score_quality(docs, model), held_out)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labelled
    ones; ``held_out`` marks the fifth that the model has not seen."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = id_hash() % 5 == 0
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, tables_dir, "labels"), ~held_out)
    return _judged(toxicity.score_toxicity(docs, model), held_out)


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item's question and answer, with the item."""
    return decontamination.contaminated(read_corpus_table(spark, tables_dir, "documents"),
                                        read_corpus_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine reaches 0.9, whatever their labels."""
    return embedding_dedup.near_duplicate_vectors(read_corpus_table(spark, tables_dir, "embeddings"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find_personal_data(read_corpus_table(spark, tables_dir, "documents"))


def score_text_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a language model of nine tenths of them;
    ``held_out`` marks the others."""
    return lm_scoring.score_texts(read_corpus_table(spark, tables_dir, "documents"), id_hash() % 10 == 0,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes of every document, with sources weighing 1, 2 and 3 in turn and
    none read more than three times."""
    return mixing.mix_sources(read_corpus_table(spark, tables_dir, "documents"), mixing.word_count())


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-byte code for every embedding, with its error, the error of all embeddings with
    its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = pinned(codes.withColumns({"_known": F.col("label").isNotNull(), "label": F.coalesce("label", F.lit(0))}))
    # the totals' side is tiny or, with very many labels, splits evenly
    totals = codes.groupBy("_known", "label").agg(F.sum("error").alias("label_error"))
    return codes.join(totals, ["_known", "label"]).select("vec_id", "code", "error", "label_error",
                                                          F.lit(digest).alias("codebooks_sha256"))


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(read_corpus_table(spark, tables_dir, "documents"),
                                          read_corpus_table(spark, tables_dir, "benchmark"))
