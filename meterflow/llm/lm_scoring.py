"""Probability of texts under a language model of subwords.

A causal self-attention model predicts every subword of a text, whether it ends its word, and the
text's end, from the subwords before it. It learns from all training texts: every task takes steps
on its own texts, and the changes are averaged. Counts over the whole corpus give each subword's
share without context, from which the model starts. A plain word-count score is returned beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.attention import Attention, windows
from meterflow.llm.common import fresh_key, pinned
from meterflow.llm.packing import word_ids

#: Commonest words, whose counts every task holds.
COMMON_WORDS = 1 << 16
#: Bytes of words that a task gathers before it counts them.
COUNTED_BYTES = 16 << 20
#: Windows that are learned from in one step or scored at once, and those that are gathered and
#: shuffled before.
BATCH, GATHERED = 512, 1 << 16
#: Steps that a task takes at least; with few texts it goes over them again.
LEAST_STEPS = 200
#: The texts are dealt to so many rounds; each starts from the average of the one before.
ROUNDS = 2
#: Texts that one task learns from in a round. It does not depend on the cluster, so neither does
#: the model, and the loss of an executor repeats little work.
TASK_TEXTS = 5000
#: Numbers in one row of a task's changes. Few subwords make up most texts, so most changes lie close
#: together; small pieces deal them to many tasks to be added up.
PIECE = 1 << 12
SMOOTHING = 0.1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII blanks of all texts in order, with A-Z lower-cased, and the text that
    each stands in. Null texts have none."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.greater(pc.binary_length(words), 0)  # blanks at either end leave an empty word
    return words.filter(real), owner[real.to_numpy(zero_copy_only=False)]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the texts. Every task adds up many texts
    at a time first, so common words cause few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            seen = pa.concat_arrays(waiting).value_counts()
            return pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], names=["word", "n"])
        waiting: list[pa.Array] = []
        for batch in batches:
            waiting.append(split_words(batch.column(0))[0])
            if sum(words.nbytes for words in waiting) > COUNTED_BYTES:
                yield rows()
                waiting.clear()
        if waiting:
            yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame) -> pd.DataFrame:
    """The ``COMMON_WORDS`` words that occur most. Counts per step of frequency give a bound
    first, so that only words near the top are sorted."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect()
    least, words = 0, 0
    for row in sorted(steps, reverse=True):
        if words < COMMON_WORDS:
            least, words = row["least"], words + row["words"]
    return counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()


def encode_texts(docs: DataFrame, tokenizer: str, known: dict[bytes, float]) -> DataFrame:
    """Split every text once, for all that follows. Beside the other columns of ``docs`` (``text``
    is the last), returns its number of words, the sum of ``known`` over them, Spark's hashes of
    those that are not known, and its subwords: their ids, and a bit for each that ends a word."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    added = {"n_words": "long", "known_sum": "double", "hash": "array<long>", "ids": "binary", "ends": "binary"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids = shared.value, word_ids(tokenizer)
        # a word of characters that the tokenizer leaves out still is one
        unknown = np.uint32(ids.tokenizer.get_vocab_size()).tobytes()
        kind = _id_type(tokenizer)
        for batch in batches:
            words, owner = split_words(batch.column(batch.num_columns - 1))
            coded = words.dictionary_encode()
            which, distinct = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary()).to_pylist()
            packed = [ids[word] or unknown for word in distinct]
            lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            sizes = lengths[which]
            ends = np.cumsum(sizes)
            # where each subword of the texts stands among those of the distinct words
            at = np.repeat((np.cumsum(lengths) - lengths)[which] - (ends - sizes), sizes)
            at += np.arange(len(at))
            found = np.frombuffer(b"".join(packed), "<u4").astype(kind)[at]
            last = np.zeros(len(found), dtype=bool)
            last[ends - 1] = True
            n_words = np.bincount(owner, minlength=len(batch))
            cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_words)])].tolist()
            logs = np.array([known.get(word, np.nan) for word in distinct], dtype=float)
            rare = np.isnan(logs)
            hashes = np.zeros(len(distinct), dtype=np.uint64)
            hashes[rare] = [xxhash.xxh64_intdigest(distinct[i], 42) for i in np.flatnonzero(rare)]
            others = rare[which]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[others], minlength=len(batch)))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_words, pa.int64()),
                 pa.array(np.bincount(owner, np.where(rare, 0, logs)[which], len(batch)), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)[which[others]])),
                 pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([np.packbits(last[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=[*batch.schema.names[:-1], *added])

    kept = [f"{name} {kind}" for name, kind in docs.dtypes[:-1]]
    return docs.mapInArrow(run, ", ".join(kept + [f"{name} {kind}" for name, kind in added.items()]))


def _id_type(tokenizer: str) -> type:
    """The smallest kind of number that holds the tokenizer's ids and the one for unknown words."""
    return np.uint16 if word_ids(tokenizer).tokenizer.get_vocab_size() < 1 << 16 else np.uint32


def _symbols(ids: pa.Scalar, ends: pa.Scalar, kind: type) -> np.ndarray:
    """A text's subwords as symbols that also say whether the word ends there."""
    found = np.frombuffer(ids.as_buffer(), kind).astype(np.uint32) * 2
    found += np.unpackbits(np.frombuffer(ends.as_buffer(), np.uint8), count=len(found))
    return found


def count_subwords(encoded: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword occurs within a word and at its end (two numbers each). The vocabulary
    bounds the result. The last two pairs are for unknown words and ends of texts."""
    size = 2 * (word_ids(tokenizer).tokenizer.get_vocab_size() + 2)
    kind = _id_type(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            if len(batch):
                seen += np.bincount(np.concatenate([_symbols(i, e, kind) for i, e in zip(*batch.columns)]), minlength=size)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["place", "n"])

    found = encoded.select("ids", "ends").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    counts = np.zeros(size)
    counts[[p for p, _ in found]] = [n for _, n in found]
    return counts


class Subwords:
    """Numbers the symbols of texts (see :func:`_symbols`) from the commonest to the rarest."""

    def __init__(self, tokenizer: str, counts: np.ndarray, texts: int):
        self.kind = _id_type(tokenizer)
        total = counts + SMOOTHING
        total[-1] += texts
        order = np.argsort(-total, kind="stable")
        self.counts, self.number = total[order], np.argsort(order).astype(np.uint32)

    def of(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """The symbols of each text (``ids``, ``ends``) between two ends of texts."""
        end = self.number[-1:]
        for ids, ends in zip(batch.column("ids"), batch.column("ends")):
            yield np.concatenate([end, self.number[_symbols(ids, ends, self.kind)], end])


def _learn(model: Attention, texts: Iterator[np.ndarray]) -> np.ndarray:
    """Let the model take steps on all texts. Returns how often it has seen each subword."""
    rng, seen, steps = np.random.default_rng(3), np.zeros(len(model.embedding)), 0
    waiting, held = [], 0

    def learn() -> None:
        nonlocal steps
        x, y, counted = (np.concatenate(p) for p in zip(*waiting))
        seen[:] += np.bincount(y[counted], minlength=len(seen))
        again = True
        while again:
            order = rng.permutation(len(x))
            for at in range(0, len(x), BATCH):
                rows = order[at:at + BATCH]
                model.step(x[rows], y[rows], counted[rows])
                steps += 1
            again = steps < LEAST_STEPS

    model.begin()
    for text in texts:
        waiting.append(windows(text))
        held += len(waiting[-1][0])
        if held >= GATHERED:
            learn()
            waiting, held = [], 0
    if waiting:
        learn()
    return seen


def _add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one piece of the changes (``at``, ``sums``) of all tasks. It holds one batch at a time,
    however many tasks there are."""
    total = 0
    for batch in rows:
        for piece in batch.column("sums"):
            total = total + np.frombuffer(piece.as_buffer(), np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([batch.column("at")[:1], pa.array([total.astype(np.float32).tobytes()], pa.binary())],
                                     names=["at", "sums"])


def fit_attention(training: DataFrame, subwords: Subwords) -> Attention:
    """The attention model, learned from every encoded text, dealt by ``order``. An embedding's
    changes weigh as often as the task has seen the subword, all others as much as the task has read."""
    spark = training.sparkSession
    tasks = training.count() // (ROUNDS * TASK_TEXTS) + 1
    model = Attention(subwords.counts)
    for part in range(ROUNDS):
        shared = spark.sparkContext.broadcast((subwords, model))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            subwords, before = shared.value
            after = before.copy()
            seen = _learn(after, (text for batch in batches for text in subwords.of(batch)))
            if seen.any():
                changes = after.parameters() - before.parameters()
                weights = np.full(len(changes), seen.sum())
                weights[:before.embedding.size] = np.repeat(seen, before.embedding.shape[1])
                sums = np.concatenate([changes * weights, seen, [seen.sum()]]).astype(np.float32)
                for at in range(0, len(sums), PIECE):
                    if not sums[at:at + PIECE].any():  # subwords that no text here holds
                        continue
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array(
                        [sums[at:at + PIECE].tobytes()], pa.binary())], names=["at", "sums"])

        own = training.select("ids", "ends", "order").where(F.pmod("order", F.lit(ROUNDS)) == part).repartition(tasks, F.col("order"))
        changes = own.sortWithinPartitions("order").select("ids", "ends").mapInArrow(run, "at long, sums binary")
        found = changes.groupBy("at").applyInArrow(_add, "at long, sums binary").collect()
        if found:
            size = len(model.embedding)
            sums = np.zeros(len(model.parameters()) + size + 1, dtype=np.float32)
            for at, piece in found:
                sums[at:at + PIECE] = np.frombuffer(piece, np.float32)
            weights = np.full(len(sums) - size - 1, sums[-1])
            weights[:model.embedding.size] = np.repeat(sums[-size - 1:-1], model.embedding.shape[1])
            model.change(sums[:-size - 1] / np.maximum(weights, 1))
    return model


def score_symbols(model: Attention, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each text, given as subwords between two ends of texts."""
    totals, waiting, held, first = np.zeros(len(texts)), [], 0, 0
    for i, text in enumerate(texts):
        waiting.append(windows(text))
        held += len(waiting[-1][0])
        if held >= BATCH or i == len(texts) - 1:
            x, y, counted = (np.concatenate(p) for p in zip(*waiting))
            logs = np.concatenate([model.log_likelihood(x[a:a + BATCH], y[a:a + BATCH], counted[a:a + BATCH])
                                   for a in range(0, len(x), BATCH)])
            starts = np.cumsum([0] + [len(t) - 1 for t in texts[first:i]])
            totals[first:i + 1] = np.add.reduceat(logs, starts, dtype=float) / np.log(10)
            waiting, held, first = [], 0, i + 1
    return totals


def score_texts(docs: DataFrame, held_out: F.Column, tokenizer: str) -> DataFrame:
    """Score every text (``doc_id``, ``text``) with models of those that are not ``held_out``.

    Tokens are the text's words and its end. Returns doc_id, held_out, n_tokens, n_known (tokens
    that occur in the training texts), train_tokens (all of those), base_score (log10 probability
    from word counts with 0.1 added to each) and score (log10 probability under the subword
    model). Null and empty texts have their end alone. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    training = docs.where(~held_out)
    counts = pinned(count_words(training))
    texts = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = words + texts
    scale = total + SMOOTHING * (distinct + (texts > 0) + 1)
    common = commonest(counts)
    known = dict(zip([w.encode() for w in common["word"]], np.log10((common["n"] + SMOOTHING) / scale).tolist()))
    others = counts
    if len(common):
        least, last = int(common["n"].iloc[-1]), common["word"].iloc[-1]
        others = counts.where((F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > last)))
    rows = docs.select("doc_id", held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("order"), "text")
    encoded = pinned(encode_texts(rows, tokenizer, known).withColumn("row", F.monotonically_increasing_id()))
    training = encoded.where(~F.col("held_out"))
    subwords = Subwords(tokenizer, count_subwords(training, tokenizer), texts)
    shared = spark.sparkContext.broadcast((subwords, fit_attention(training, subwords)))
    end = float(np.log10((texts + SMOOTHING) / scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, model = shared.value
        for batch in batches:
            scores = pa.array(score_symbols(model, list(subwords.of(batch))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], scores], names=[*batch.schema.names[:-2], "score"])

    scored = pinned(encoded.select(
        "row", "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (F.col("known_sum") + end).alias("common_base"),
        "ids", "ends").mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, common_base double, score double"))
    # Spark's own hash of a word is the one that the tasks took
    seen = others.select(F.xxhash64("word").alias("hash"), F.col("n"))
    n = F.coalesce("n", F.lit(0))
    rare = encoded.select("row", F.explode("hash").alias("hash")).join(seen, "hash", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10((n + SMOOTHING) / F.lit(float(scale)))).alias("rare_base"),
        F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("unknown"))
    return scored.join(rare.select(fresh_key("row").alias("row"), "rare_base", "unknown"),
                       "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - F.lit(int(texts == 0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("common_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score")
