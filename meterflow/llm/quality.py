"""Text quality from compression: good text compresses better with a dictionary of good text.

Two zstandard dictionaries are built from labelled good and bad texts. A text is compressed in
small blocks with each, and the normalised difference of the two sizes is its signal. Logistic
regression on other labelled texts turns the signal into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import label_share, labelled_sample
from meterflow.llm.logistic import fit_logistic, sigmoid

#: Labelled documents of each class to learn from at most; one half makes the dictionaries.
PER_CLASS = 1500
DICTIONARY_BYTES = 64 << 10
BLOCK = 500


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what the texts have in common; too few texts serve as they are."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[:DICTIONARY_BYTES]


class CompressionSignal:
    """How a text's compressed sizes under the dictionaries of good and bad text compare."""

    def __init__(self, good: bytes, bad: bytes):
        self.compress = [zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False,
            write_dict_id=False).compress for d in (good, bad)]

    def __call__(self, text: str | None) -> list[float]:
        """Size differences as a share of the text and of the compressed sizes, each also over
        the worst quarter of the blocks; the worst block; the compressed share of the text."""
        blocks = _blocks(text or "")
        if not blocks:
            return [0.0] * 6
        good, bad = (np.array([len(c(b)) for b in blocks]) for c in self.compress)
        size = np.array([len(b) for b in blocks])
        by_text, by_both = np.sort((bad - good) / size), np.sort((bad - good) / (bad + good))
        worst = (len(blocks) + 3) // 4
        return [(bad - good).sum() / size.sum(), by_both.mean(), by_text[:worst].mean(), by_both[:worst].mean(),
                by_text[0], good.sum() / size.sum()]


class QualityModel:
    """Probability that a text is good; ``fit`` learns it from labelled texts."""

    def __init__(self, good: bytes, bad: bytes, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray):
        self.good, self.bad, self.centre, self.spread, self.weights = good, bad, centre, spread, weights

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], good_share: float | None = None) -> QualityModel:
        """``good_share``: how common label 1 is where the model will be used, if not as common
        as in the sample."""
        of = {c: [t for t, x in zip(texts, labels) if x == c] for c in (0, 1)}
        good, bad = (build_dictionary(of[c][::2]) for c in (1, 0))
        signal = CompressionSignal(good, bad)
        rest = [(signal(t), c) for c in (0, 1) for t in of[c][1::2]]
        signals = np.array([f for f, _ in rest], dtype=float).reshape(-1, 6)
        centre, spread = (signals.mean(axis=0), signals.std(axis=0) + 1e-6) if rest else (np.zeros(6), np.ones(6))
        weights = fit_logistic((signals - centre) / spread, np.array([c for _, c in rest]))
        if good_share:
            share = (sum(c for _, c in rest) + 0.5) / (len(rest) + 1)
            weights[-1] += np.log(good_share / (1 - good_share)) - np.log(share / (1 - share))
        return cls(good, bad, centre, spread, weights)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        """One probability per text; texts without bytes get that of the constant alone."""
        signal = CompressionSignal(self.good, self.bad)
        signals = np.array([signal(t) if t else self.centre for t in texts], dtype=float).reshape(-1, 6)
        return sigmoid((signals - self.centre) / self.spread @ self.weights[:-1] + self.weights[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: F.Column) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) of the documents that ``learn_from`` allows."""
    sample = labelled_sample(docs, labels, "quality", learn_from, PER_CLASS).toPandas()
    sample = sample.sort_values("doc_id")
    return QualityModel.fit(sample["text"].tolist(), sample["label"].tolist(),
                            label_share(labels, "quality", learn_from))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document, null and empty
    texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_bad_text(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``least``, with all their columns. A document without
    text is judged like an average one."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(t.as_py() for t in batch.column(text)) >= least))

    return docs.mapInArrow(run, docs.schema)
