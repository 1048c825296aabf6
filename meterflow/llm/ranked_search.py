"""Ranked search: the documents that best match each query, by rarity-weighted term counts (BM25)
in whole numbers.

Documents are indexed in blocks, each with a list of documents per term. A query first adds up its
short lists term by term. Their sums then act as one more list, with a known highest score, while
the long lists are walked document by document: lists that cannot lift a document into the result
on their own are only looked into for documents that other lists propose.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import pinned
from meterflow.llm.hashing import word_hashes

BLOCK_DOCS = 8192
BLOCK_POSTINGS = 1 << 21
#: A list is short if it holds at most this share of a block's documents.
SHORT = 1 / 16
#: Documents that are walked through before the score to beat is raised.
STRIDE = 2048
#: Queries are searched in groups of about this many bytes of text, so that a group fits in memory.
GROUP_BYTES = 1 << 22

#: Bytes that end a term become blanks: all ASCII characters but digits and letters.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def term_hashes(text: str | None) -> np.ndarray:
    """One hash per term of the text, in order, with A-Z lower-cased."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    return word_hashes(data.decode("utf-8", "surrogatepass"))


def _block(ids: list, sizes: list, found: list) -> dict:
    terms = np.concatenate([t for t, _ in found])
    counts = np.concatenate([c for _, c in found])
    docs = np.repeat(np.arange(len(ids)), [len(t) for t, _ in found])
    order = np.argsort(terms, kind="stable")
    terms, starts = np.unique(terms[order], return_index=True)
    return {"ids": ids, "docs": len(ids), "size": sum(sizes), "sizes": np.array(sizes).tobytes(), "terms": terms.tobytes(),
            "starts": starts.tobytes(), "posted": docs[order].astype(np.int32).tobytes(),
            "counts": counts[order].astype(np.int32).tobytes()}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents that hold at least one term."""
    schema = None

    def batch(*held) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_block(*held)], schema=schema)

    ids, sizes, found, postings = [], [], [], 0
    for rows in batches:
        schema = schema or pa.schema([("ids", pa.list_(rows.schema.field(0).type)), ("docs", pa.int64()), ("size", pa.int64())]
                                     + [(n, pa.binary()) for n in ("sizes", "terms", "starts", "posted", "counts")])
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            hashes = term_hashes(text.as_py())
            if not len(hashes):
                continue
            ids.append(doc_id)
            sizes.append(len(hashes))
            found.append(np.unique(hashes, return_counts=True))
            postings += len(found[-1][0])
            if len(ids) >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
                yield batch(ids, sizes, found)
                ids, sizes, found, postings = [], [], [], 0
    if ids:
        yield batch(ids, sizes, found)


def _array(value: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _holders(vocabulary: np.ndarray):
    """Per task: how many documents hold each term of the (sorted) vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for terms, starts, posted in zip(*batch.columns):
                terms = _array(terms, np.uint64)
                lengths = np.diff(np.append(_array(starts, np.int64), len(posted.as_buffer()) // 4))
                _, ours, theirs = np.intersect1d(vocabulary, terms, assume_unique=True, return_indices=True)
                held[ours] += lengths[theirs]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])
    return run


@dataclass
class Corpus:
    """Number of documents with a term, all their terms, and how much a term's rarity counts."""

    docs: int
    size: int

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders + 1)))

    def length_factor(self, size: int) -> int:
        return 25 + 75 * size * self.docs // self.size


class Best:
    """The highest-scoring documents of one query so far; equal scores by ascending id, null last."""

    def __init__(self, k: int):
        self.k, self.rows, self.to_beat = k, [], 1

    def add(self, scores: np.ndarray, docs: np.ndarray, ids: list) -> None:
        good = np.flatnonzero(scores >= self.to_beat)
        if len(good) > self.k:
            good = good[scores[good] >= np.partition(scores[good], -self.k)[-self.k]]
        if not len(good):
            return
        rows = self.rows + [(-s, ids[d] is None, ids[d]) for s, d in zip(scores[good].tolist(), docs[good].tolist())]
        self.rows = sorted(rows, key=lambda r: r[:2] if r[1] else r)[:self.k]
        if len(self.rows) == self.k:
            self.to_beat = -self.rows[-1][0]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, ids: list, best: Best) -> None:
    """Add a block's documents to a query's ``best``. ``lists`` holds, per query term, the
    ascending documents with it and what it adds to their scores."""
    sums = np.zeros(docs, dtype=np.int64)
    walked = []
    for posted, scores in lists:
        if len(posted) <= docs * SHORT:
            sums[posted] += scores
        else:
            walked.append((int(scores.max()), posted, scores))
    summed = np.flatnonzero(sums)
    if len(summed):
        walked.append((int(sums.max()), summed, sums[summed]))
    walked.sort(key=lambda w: w[0])
    reach = np.cumsum([0] + [w[0] for w in walked])  # the most that the first lists add together
    for start in range(0, docs, STRIDE):
        # documents found only in the first lists cannot enter the result
        first = int(np.searchsorted(reach[1:], best.to_beat))
        scores = np.zeros(min(STRIDE, docs - start), dtype=np.int64)
        for _, posted, added in walked[first:]:
            a, b = np.searchsorted(posted, (start, start + STRIDE))
            scores[posted[a:b] - start] += added[a:b]
        found = np.flatnonzero(scores)
        for i in range(first - 1, -1, -1):
            found = found[scores[found] + reach[i + 1] >= best.to_beat]
            if not len(found):
                break
            _, posted, added = walked[i]
            at = np.minimum(np.searchsorted(posted, found + start), len(posted) - 1)
            hit = posted[at] == found + start
            scores[found[hit]] += added[at[hit]]
        best.add(scores[found], found + start, ids)


def _search(queries: list[tuple[np.ndarray, np.ndarray]], corpus: Corpus, k: int, id_type: pa.DataType):
    """Per task: the ``k`` best documents of every query, given as its terms and their weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for ids, sizes, terms, starts, posted, counts in (row for b in batches for row in zip(*b.columns)):
            ids, terms = ids.as_py(), _array(terms, np.uint64)
            posted, counts = _array(posted, np.int32), _array(counts, np.int32).astype(np.int64)
            ends = np.append(_array(starts, np.int64), len(posted))
            factor = np.array([corpus.length_factor(n) for n in _array(sizes, np.int64).tolist()])
            parts = 1_000_000_000 * counts // (1000 * counts + 8 * factor[posted])
            for (wanted, weights), top in zip(queries, best):
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                lists = [(posted[ends[i]:ends[i + 1]], w * parts[ends[i]:ends[i + 1]])
                         for i, w, here in zip(at.tolist(), weights.tolist(), terms[at] == wanted) if here and w]
                search_block(lists, len(ids), ids, top)
        rows = [(q, doc_id, -score) for q, top in enumerate(best) for score, _, doc_id in top.rows]
        query, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id, id_type), pa.array(score, pa.int64())],
                                         names=["query", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each query (``item_id``,
    ``text``): item_id, rank (from 1), doc_id and score, which is above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters. Equal scores rank by
    ascending doc_id, null last. Rarity and mean length are those of all documents, however the
    queries are grouped. Repeated documents each rank; repeated queries each get their rows. Texts
    that are null or empty have no terms and match nothing. Texts are read whole, however long;
    other columns are not read. No documents or no queries give no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = docs.schema["doc_id"].dataType
    columns = "docs long, size long, sizes binary, terms binary, starts binary, posted binary, counts binary"
    index = pinned(docs.select("doc_id", "text").mapInArrow(_index, f"ids array<{id_type.simpleString()}>, {columns}"))
    corpus = Corpus(*index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first())
    items = queries.select("item_id", "text")
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    item_type = queries.schema["item_id"].dataType
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id {id_type.simpleString()}, score long")
    for group in range(groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        terms = [np.unique(term_hashes(r.text), return_counts=True) for r in chosen]
        vocabulary = np.unique(np.concatenate([t for t, _ in terms] or [np.empty(0, np.uint64)]))
        if not len(vocabulary) or not corpus.docs:
            continue
        held = index.select("terms", "starts", "posted").mapInArrow(_holders(vocabulary), "term long, held long")
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, holders in held.groupBy("term").agg(F.sum("held")).collect():  # at most the group's terms
            weights[term] = corpus.weight(holders)
        asked = [(t, repeats * weights[np.searchsorted(vocabulary, t)]) for t, repeats in terms]
        best = index.select("ids", "sizes", "terms", "starts", "posted", "counts").mapInArrow(
            _search(asked, corpus, k, to_arrow_type(id_type)), f"query int, doc_id {id_type.simpleString()}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(chosen)],
                                      f"query int, item_id {item_type.simpleString()}")
        found = found.unionByName(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                                  .join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
