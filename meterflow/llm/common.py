"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import apply_settings, checkpoint_root
from meterflow.sources.tables import read_table

# Texts can be long, so a batch sent to Python is bounded by rows and by bytes.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings the operators assume: UTC, adaptive execution, small batches."""
    apply_settings(spark)
    checkpoint_root(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, with the session prepared for text batches."""
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder, so that
    later steps neither repeat the work nor see other rows after an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_key(column: str) -> F.Column:
    """A join key that Spark does not take for one the data is already dealt by. Both
    sides of the join are then shuffled, which lets adaptive execution split hot keys."""
    return F.col(column) + F.lit(0)


def id_hash(column: str = "doc_id") -> F.Column:
    """CRC-32 of an id's decimal text: decides which rows a model may learn from. A null
    id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: F.Column,
                    per_class: int, max_bytes: int = 50_000) -> DataFrame:
    """A bounded sample for fitting a classifier: ``text`` and ``label`` of at most
    ``per_class`` documents of each label (0, 1), the first by a hash of their id, among those
    that ``learn_from`` allows and whose text has 1 to ``max_bytes`` bytes."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(learn_from).withColumn("_order", F.xxhash64("doc_id"))
    # a few more than needed, as some may have no text or one that is too long
    chosen = [known.where(F.col("label") == c).orderBy("_order", "doc_id").limit(per_class * 2) for c in (0, 1)]
    rows = docs.where(F.octet_length("text").between(1, max_bytes)).select("doc_id", "text")
    found = rows.join(chosen[0].unionByName(chosen[1]), "doc_id")
    return found.where("label = 0").orderBy("_order", "doc_id").limit(per_class).unionByName(
        found.where("label = 1").orderBy("_order", "doc_id").limit(per_class)).select("doc_id", "text", "label")


def label_share(labels: DataFrame, label: str, learn_from: F.Column) -> float:
    """Share of label 1 among all labels (0, 1) that ``learn_from`` allows, never 0 or 1."""
    return labels.where(learn_from & F.col(label).isin(0, 1)).agg(
        (F.coalesce(F.sum(label), F.lit(0)) + 0.5) / (F.count(F.lit(1)) + 1)).first()[0]
