"""Finding benchmark items inside training documents.

Benchmark items form an inverted index with BM25 weights, scaled so that an item's whole text
scores 1. Every passage of every document is a query, and all items above a threshold are
retrieved. As in block-max WAND, the largest weight of each term, over the index and over
blocks of items, bounds what a passage can reach, so most passages and blocks need no scoring.
Retrieved items count when both their question and their answer (the last sentence) occur.
Items are indexed by length, so that passages are as long as the items sought in them, and a
term's rarity is that among all items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import pinned
from meterflow.llm.hashing import shingle_hashes
# punctuation of the text around may stick to an item's words, so terms are compared without it
from meterflow.llm.ranked_search import term_hashes

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 4
BOUNDS = 1 << 19
#: An index holds at most so many items and bytes of text; more items make more indexes, and
#: each is sent to the workers on its own.
INDEX_ITEMS, INDEX_BYTES = 20_000, 8 << 20


class Rarity:
    """How many items there are, their mean length, and in how many each term occurs."""

    def __init__(self, items: int, mean: float, terms: np.ndarray, holders: np.ndarray):
        order = np.argsort(terms)
        self.items, self.mean, self.terms, self.holders = items, mean, terms[order], holders[order]

    def of(self, terms: np.ndarray) -> np.ndarray:
        holders = self.holders[np.searchsorted(self.terms, terms)]
        return np.log1p((self.items - holders + 0.5) / (holders + 0.5))


def by_length(items: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
    """Items grouped so that the longest of a group has at most twice the words of the shortest."""
    groups: dict[int, list] = {}
    for item, text in items:
        if words := len(term_hashes(text)):
            groups.setdefault(words.bit_length(), []).append((item, text))
    return list(groups.values())


class ItemIndex:
    """Inverted index over items; each posting is a term's share of its item's full score."""

    def __init__(self, items: list[tuple[int, str]], rarity: Rarity):
        texts = [(i, text, term_hashes(text)) for i, text in items]
        texts = sorted(((i, t, w) for i, t, w in texts if len(w)), key=lambda x: (len(x[2]), str(x[0])))
        self.ids = [i for i, _, _ in texts]
        self.parts = [self._parts(t) for _, t, _ in texts]
        self.reach = max((len(w) for _, _, w in texts), default=0)
        found = [np.unique(w, return_counts=True) for _, _, w in texts]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t, _ in found])
        terms = np.concatenate([t for t, _ in found]) if found else np.empty(0, np.uint64)
        self.terms, term = np.unique(terms, return_inverse=True)
        if not found:
            return
        count = np.concatenate([c for _, c in found])
        length = np.array([len(w) for _, _, w in texts])
        weight = rarity.of(self.terms)[term] * count * (K1 + 1) / (
            count + K1 * (1 - B + B * length[owner] / rarity.mean))
        weight = weight / np.bincount(owner, weight)[owner]
        order = np.lexsort((owner, term))
        self.owner, self.weight, term = owner[order], weight[order], term[order]
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.largest = np.maximum.reduceat(self.weight, self.start[:-1])
        # block maxima: one entry per term and block that has it
        block = self.owner // ITEMS_PER_BLOCK
        first = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)])
        self.block, self.block_largest = block[first], np.maximum.reduceat(self.weight, first)
        self.block_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.terms >> np.uint64(42)] = True

    @staticmethod
    def _parts(text: str) -> list[np.ndarray]:
        """The words of the question and of the answer (the last sentence); a single sentence is
        both."""
        words = term_hashes(text)
        last = len(term_hashes(re.split(r"(?<=[.!?])\s+", text.strip())[-1])) or len(words)
        return [words[:-last] if last < len(words) else words, words[-last:]]

    @staticmethod
    def _entries(start: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of the terms, and how many each term has."""
        sizes = start[terms + 1] - start[terms]
        before = np.cumsum(sizes) - sizes
        return np.repeat(start[terms] - before, sizes) + np.arange(sizes.sum()), sizes

    def retrieve(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, np.ndarray]]:
        """(item, score, passage) for every passage and item with at least that score.

        Passages are twice as long as the longest item and overlap by half, so every item's
        text lies whole in one of them."""
        at = np.flatnonzero(self.seen[words >> np.uint64(42)]) if self.ids else []
        if not len(at):
            return
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        known = self.terms[term] == words[at]
        halves = np.unique(at[known] // self.reach * len(self.terms) + term[known])
        half, term = np.divmod(halves, len(self.terms))
        blocks = -(-len(self.ids) // ITEMS_PER_BLOCK)
        count = int(half[-1]) + 1 if len(half) else 0
        span = max(1, min(count, BOUNDS // blocks))  # halves whose bounds are held at a time
        for first in range(0, count, span):
            start, end = np.searchsorted(half, (first, first + span + 1))
            entries, sizes = self._entries(self.block_start, term[start:end])
            bound = np.bincount(np.repeat((half[start:end] - first) * blocks, sizes) + self.block[entries],
                                self.block_largest[entries], (span + 2) * blocks).reshape(-1, blocks)
            reachable = bound[:span] + bound[1:span + 1] >= least
            for h in np.flatnonzero(reachable.any(axis=1)):
                start, end = np.searchsorted(half, (first + h, first + h + 2))
                query = np.unique(term[start:end])
                entries, _ = self._entries(self.start, query)
                entries = entries[reachable[h][self.owner[entries] // ITEMS_PER_BLOCK]]
                scores = np.bincount(self.owner[entries], self.weight[entries])
                for item in np.flatnonzero(scores >= least):
                    at = (first + h) * self.reach
                    yield int(item), float(scores[item]), words[at:at + 2 * self.reach]


def overlap(part: np.ndarray, passage: np.ndarray, width: int = 5, loose: bool = False) -> float:
    """Share of a part's word shingles that occur in the passage; ``loose``: or of its words,
    where that is more, as one changed word would break most shingles of a short answer."""
    width = min(width, len(part))
    if not width or len(passage) < width:
        return 0.0
    shingles = np.isin(np.unique(shingle_hashes(part, width)), shingle_hashes(passage, width)).mean()
    return float(max(shingles, np.isin(np.unique(part), passage).mean() if loose else 0))


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.6,
                 least_overlap: float = 0.8) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain items (``item_id``, ``text``).

    One row per document and item found: doc_id, item_id, score, question_overlap and
    answer_overlap (shares of five-word shingles, or for answers of words, each at least
    ``least_overlap``). Documents without any item give no row, nor do null and empty texts on
    either side, nor empty tables. Repeated documents and items count each. Texts are read whole,
    however long; other columns are not read.
    """
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).select("item_id", "text")
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-count // (INDEX_ITEMS // 2)), -(-size // (INDEX_BYTES // 2)))
    terms = pinned(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int")).mapInArrow(
        _item_terms, "part int, words long, term long"))
    lengths = terms.where("term IS NULL").agg(F.count(F.lit(1)), F.avg("words")).first()
    holders = terms.where("term IS NOT NULL").groupBy("term").agg(
        F.count(F.lit(1)).alias("holders"), F.collect_set("part").alias("parts"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        known = holders.where(F.array_contains("parts", part)).select("term", "holders").collect()
        rarity = Rarity(lengths[0], lengths[1], np.array([t for t, _ in known], np.int64).view(np.uint64),
                        np.array([n for _, n in known], np.int64))
        groups = by_length(sorted(map(tuple, own.collect()), key=str))
        indexes = spark.sparkContext.broadcast([ItemIndex(group, rarity) for group in groups])
        rows = docs.select("doc_id", "text").mapInArrow(
            _search(indexes, least_score, least_overlap),
            "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = rows if found is None else found.unionByName(rows)
    return found


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct terms, and one row without a term that has its number of words."""
    for batch in batches:
        for text, part in zip(batch.column(1), batch.column(2)):
            words = term_hashes(text.as_py())
            if len(words):
                terms = [None, *np.unique(words).view(np.int64).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(terms), pa.int32()), pa.array([len(words)] * len(terms), pa.int64()),
                     pa.array(terms, pa.int64())], names=["part", "words", "term"])


def _search(indexes, least_score: float, least_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = term_hashes(text.as_py())
                for own in indexes.value:
                    best = {}
                    for item, score, passage in own.retrieve(words, least_score):
                        question, answer = (overlap(p, passage, loose=i == 1) for i, p in enumerate(own.parts[item]))
                        if min(question, answer) >= least_overlap:
                            best[item] = max(best.get(item, (0, 0, 0)), (score, question, answer))
                    rows += [(doc_id, own.ids[i], *x) for i, x in best.items()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run
