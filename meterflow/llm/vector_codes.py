"""Compresses vectors to short codes: each of a vector's parts is replaced by the number of the
nearest entry in that part's codebook, all in whole numbers.

The distinct parts of a block of vectors form a lexicographic trie. One depth-first walk adds up
the squared distances to all codebook entries, so parts that begin alike share that work; at the
leaves the nearest entry is taken and the parts are summed, weighted by how often they occur.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import pinned

PARTS = 8
ENTRIES = 16
BLOCK = 8192
CHUNK = 4096
#: Components are clipped to this size after scaling, so that no distance overflows.
LARGEST = 1 << 29


class PartTrie:
    """The distinct rows of an integer matrix, sorted, as a trie: a node at some depth is the run
    of rows that share their first components. ``starts`` has the first row of every node."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ranked = parts[order]
        new = np.ones(parts.shape, dtype=bool)
        np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1, out=new[1:])
        leaf = np.cumsum(new[:, -1]) - 1
        self.parts = ranked[new[:, -1]].astype(np.int32)
        self.starts = [leaf[new[:, depth]].astype(np.int32) for depth in range(parts.shape[1])]
        self.leaf = np.empty(len(parts), dtype=np.int32)
        self.leaf[order] = leaf

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every distinct part, the nearest entry (the first among equals) and its squared
        distance."""
        best = np.empty(len(self.parts), dtype=np.int64)
        error = np.empty(len(self.parts), dtype=np.int64)
        ends = [np.append(s, len(self.parts)) for s in self.starts]
        below = [np.searchsorted(ends[d + 1], ends[d]) for d in range(len(ends) - 1)]
        # nodes first to last at a depth, with the distances that their parents have added up
        waiting = [(0, 0, len(self.starts[0]), np.zeros((1, len(entries)), dtype=np.int64))]
        while waiting:
            depth, first, last, distance = waiting.pop()
            rows = self.starts[depth][first:last]
            distance = distance + (self.parts[rows, depth].astype(np.int64)[:, None] - entries[:, depth]) ** 2
            if depth == len(self.starts) - 1:
                best[first:last] = distance.argmin(axis=1)
                error[first:last] = distance.min(axis=1)
                continue
            children = below[depth][first:last + 1]
            cuts = np.unique(np.searchsorted(children, np.arange(children[0], children[-1], CHUNK), side="right") - 1)
            for a, b in zip(cuts, [*cuts[1:], last - first]):
                waiting.append((depth + 1, children[a], children[b],
                                np.repeat(distance[a:b], np.diff(children[a:b + 1]), axis=0)))
        return best, error


def _scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _plant(width: int, scale: int):
    """Gather vectors into blocks and build the tries of each block."""
    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        parts = _scaled(rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width), scale)
        tries = pickle.dumps([PartTrie(p) for p in np.split(parts, PARTS, axis=1)])
        lists = [pa.ListArray.from_arrays([0, len(rows)], rows.column(i)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*lists, pa.array([tries], pa.binary())], names=["ids", "labels", "tries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield block(held)
                held = []
        if held:
            yield block(held)
    return run


def _sum_up(codebooks: np.ndarray):
    """Per task and codebook entry: the sum and number of the parts nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, width + 1, entries), dtype=np.int64)
        for tries in (t for batch in batches for t in batch.column(0)):
            for part, trie in enumerate(pickle.loads(tries.as_py())):
                best, _ = trie.nearest(codebooks[part])
                weight = np.bincount(trie.leaf)
                for i in range(width):  # exact, as a block's sums stay far below 2**53
                    total[part, i] += np.bincount(best, weight * trie.parts[:, i], entries).astype(np.int64)
                total[part, width] += np.bincount(best, weight, entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])
    return run


def _encode(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, tries in zip(*batch.columns):
                codes, errors = [], 0
                for trie, entries in zip(pickle.loads(tries.as_py()), codebooks):
                    best, error = trie.nearest(entries)
                    codes.append(best[trie.leaf].astype(np.uint8))
                    errors = errors + error[trie.leaf]
                codes = np.stack(codes, axis=1).tobytes().hex()
                step = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([codes[i:i + step] for i in range(0, len(codes), step)], pa.string()),
                     pa.array(errors)], names=["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, scale: int = 4096, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (``vec_id``, ``embedding``, ``label``), and the codebooks they refer to.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the parts of the
    vectors with the smallest ids and move to the mean of the parts nearest to them, ``rounds`` times.
    One row per vector: vec_id, label, code (two hex digits per part) and error (squared distance
    between the scaled vector and what its code stands for). The codebooks are an array of parts,
    entries and components, with fewer entries if there are fewer vectors.

    Vectors that are null or empty, or hold a null or non-finite component, are left out, and so are
    those of another length than the first. The length must be a multiple of the number of parts.
    Scaled components beyond 2**29 count as that. Repeated rows and equal vectors each count, null
    ids come last, other columns are not read, and no vectors give no rows.
    """
    number = F.col("embedding")
    kept = vectors.where(number.isNotNull() & (F.size(number) > 0) & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select("vec_id", "label", "embedding")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    width = len(first[0].embedding) if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    start = _scaled(np.array([r.embedding for r in first if len(r.embedding) == width]).reshape(-1, width), scale)
    codebooks = np.stack(np.split(start, PARTS, axis=1))
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    blocks = pinned(kept.where(F.size("embedding") == width).mapInArrow(
        _plant(width, scale), f"ids array<{types['vec_id']}>, labels array<{types['label']}>, tries binary"))
    for _ in range(rounds if first else 0):
        cells = blocks.select("tries").mapInArrow(_sum_up(codebooks), "cell long, total long")
        total = np.zeros((PARTS, width // PARTS + 1, codebooks.shape[1]), dtype=np.int64)
        for cell, value in cells.groupBy("cell").agg(F.sum("total")).collect():  # one row per codebook component
            total.flat[cell] = value
        sums, count = total[:, :-1].transpose(0, 2, 1), total[:, -1, :, None]
        codebooks = np.where(count > 0, sums // np.maximum(count, 1), codebooks)
    codes = blocks.mapInArrow(_encode(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    return codes, codebooks
