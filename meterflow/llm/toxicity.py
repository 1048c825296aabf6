"""Toxicity from character n-grams, by a linear classifier on naive Bayes features.

Features are the n-grams of a text's distinct words, blanks at both ends included, hashed into
slots. Each is scaled by the logarithm of how much more often it occurs in toxic than in other
labelled texts, and logistic regression learns the weights on top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import label_share, labelled_sample, pinned
from meterflow.llm.logistic import sigmoid

#: Labelled documents of each class to learn from at most.
PER_CLASS = 3000
ORDERS = (3, 4, 5, 6)
SLOT_BITS = 19
CACHED_WORDS = 500_000


def distinct_words(text: str | None) -> set[bytes]:
    """The words of a text between ASCII blanks, A-Z lower-cased."""
    return set((text or "").encode("utf-8", "surrogatepass").lower().split())


def ngram_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all n-grams of the words, and the index of each one's word."""
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    blank = raw == 32
    word = np.cumsum(blank) - 1
    slots, owners = [], []
    for n in ORDERS:
        count = len(raw) - n + 1
        if count <= 0:
            continue
        value = np.full(count, n, dtype=np.uint32)
        inside = np.ones(count, dtype=bool)
        for i in range(n):
            value = (value ^ raw[i:i + count]) * np.uint32(16777619)
            if 0 < i < n - 1:
                inside &= ~blank[i:i + count]
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        at = np.flatnonzero(inside)
        slots.append(value[at] >> np.uint32(32 - SLOT_BITS))
        owners.append(word[at + 1] if n > 1 else word[at])
    if not slots or not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return np.concatenate(slots), np.concatenate(owners)


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Per slot, the naive Bayes logarithm of its share in toxic over that in other texts; 0
    if it is too rare or too common to tell."""
    size = len(toxic)
    ratio = np.log((toxic + 1) / (toxic.sum() + size)) - np.log((clean + 1) / (clean.sum() + size))
    ratio[(toxic + clean < 5) | (abs(ratio) < 0.5)] = 0
    return ratio


class ToxicityModel:
    """Probability that a text is toxic; ``fit`` learns it from labelled texts."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant
        self._known: dict[bytes, float] = {}

    @classmethod
    def fit(cls, features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray,
            toxic_share: float | None = None, rounds: int = 60, penalty: float = 0.3) -> ToxicityModel:
        """``features``: the slots of each text whose ``ratio`` is not 0; ``toxic_share``: how common label 1 is where
        the model will be used, if the sample shows it more often. With one class the score is
        constant."""
        labels = np.asarray(labels, dtype=float)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        constant = float(np.log(share / (1 - share)))
        size = 1 << SLOT_BITS
        if not 0 < labels.sum() < len(labels):
            return cls(np.zeros(size, dtype=np.float32), constant)
        slots = np.concatenate(features)
        text = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])
        value = ratio[slots]
        weights, speed = np.zeros(size), np.zeros(size)
        second = np.full(size, 1e-8)
        for step in range(1, rounds + 1):
            margin = np.bincount(text, value * weights[slots], len(labels)) + constant
            error = (sigmoid(margin) - labels) / len(labels)
            slope = np.bincount(slots, value * error[text], size) + penalty * weights / len(labels)
            speed = 0.9 * speed + 0.1 * slope
            second = 0.99 * second + 0.01 * slope ** 2
            weights -= 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
            constant -= 0.5 * error.sum()
        if toxic_share:
            constant += np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
        return cls((weights * ratio).astype(np.float32), constant)

    def _learn_words(self, words: list[bytes]) -> None:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        slots, owners = ngram_slots(words)
        self._known.update(zip(words, np.bincount(owners, self.weights[slots], len(words)).tolist()))

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        """One probability per text; texts without words get that of the constant."""
        out = []
        for text in texts:
            words = distinct_words(text)
            if new := [w for w in words if w not in self._known]:
                self._learn_words(new)
                if len(self._known) < len(words):  # the memory has just been cleared
                    self._learn_words(list(words))
            out.append(sum(map(self._known.__getitem__, words)) + self.constant)
        return sigmoid(np.array(out, dtype=float))

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: F.Column) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of the documents that ``learn_from`` allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [ngram_slots(sorted(distinct_words(t.as_py())))[0].view(np.int32) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(slots, pa.list_(pa.int32()))],
                names=["doc_id", "label", "slots"])

    sample = pinned(labelled_sample(docs, labels, "toxic", learn_from, PER_CLASS).mapInArrow(
        run, "doc_id long, label int, slots array<int>"))
    counts = sample.select("label", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toArrow()
    toxic, clean = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    toxic[counts["slot"].to_numpy()] = counts["toxic"].to_numpy()
    clean[counts["slot"].to_numpy()] = counts["clean"].to_numpy()
    ratio = log_count_ratios(toxic, clean)
    telling = ratio != 0

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [s[telling[s]] for s in (np.asarray(t.values, dtype=np.int32) for t in batch["slots"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(slots, pa.list_(pa.int32()))],
                names=["doc_id", "label", "slots"])

    # only the slots that tell classes apart reach the driver
    chosen = sample.mapInArrow(choose, sample.schema).toArrow().sort_by("doc_id")
    features = [np.asarray(s.values, dtype=np.int32) for s in chosen["slots"]]
    return ToxicityModel.fit(features, chosen["label"].to_numpy(), ratio, label_share(labels, "toxic", learn_from))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every document, null
    and empty texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
