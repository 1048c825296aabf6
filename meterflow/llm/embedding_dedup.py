"""Near-duplicate embeddings: all pairs above a cosine, by traversing two cover trees at once.

Distinct vectors are dealt into blocks of bounded size, and each block gets a cover tree: nested
levels of nodes whose radii halve. Two blocks are compared level by level. A pair of nodes is
dropped when its centres lie further apart than both covering radii and the threshold allow, and
counted as a whole when every pair of its points must lie within the threshold. The first level,
where nearly all pairs are dropped, is compared by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import fresh_key, pinned
from meterflow.llm.components import connected_components

BLOCK = 8192
#: Tight enough that a node holds near copies only; chance neighbours would widen nodes until all are near each other.
RADII = (0.5, 0.25, 0.125)
CHUNK = 1 << 17
ROWS = 1024
MARGIN = 1e-7
#: Rounding error of a product in single precision, with room to spare.
SINGLE_MARGIN = 1e-4


class CoverTree:
    """Unit vectors ordered so that every node, on every level, is a run of neighbours whose
    first point is its centre. ``starts`` and ``radii`` hold one array per level; the last
    level has the points themselves."""

    def __init__(self, points: np.ndarray):
        order, starts = np.arange(len(points)), np.array([0])
        levels = [starts]
        for radius in RADII:
            runs, begins, at = [], [], 0
            for a, b in zip(starts, [*starts[1:], len(points)]):
                members = order[a:b]
                near = np.empty((len(members), len(members)), dtype=bool)
                for i in range(0, len(members), ROWS):
                    near[i:i + ROWS] = points[members[i:i + ROWS]] @ points[members].T >= 1 - radius ** 2 / 2
                np.fill_diagonal(near, True)
                left = np.ones(len(members), dtype=bool)
                centre = 0
                while left[centre]:
                    own = near[centre] & left
                    left &= ~own
                    own[centre] = False
                    runs += [members[centre:centre + 1], members[own]]
                    begins.append(at)
                    at += 1 + int(own.sum())
                    centre = int(left.argmax())
            order, starts = np.concatenate(runs), np.array(begins)
            levels.append(starts)
        self.order = order
        self._measure(points[order], levels)

    @classmethod
    def stored(cls, points: np.ndarray, levels: list[np.ndarray]) -> CoverTree:
        """The tree of points that are already in order, with the starts of its levels."""
        tree = cls.__new__(cls)
        tree._measure(points, levels)
        return tree

    def _measure(self, points: np.ndarray, levels: list[np.ndarray]) -> None:
        self.points, self.levels = points, levels
        self.starts = [*levels, np.arange(len(points))]
        self.radii = []
        for starts in self.starts:
            owner = np.repeat(starts, np.diff([*starts, len(points)]))
            cosine = np.einsum("ij,ij->i", self.points, self.points[owner])
            self.radii.append(np.sqrt(np.maximum.reduceat(np.maximum(2 - 2 * cosine, 0), starts)) + MARGIN)

    def size(self, level: int) -> np.ndarray:
        return np.diff([*self.starts[level], len(self.points)])

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child and number of children of the nodes."""
        begin = np.searchsorted(self.starts[level + 1], self.starts[level])
        return begin[nodes], np.diff([*begin, len(self.starts[level + 1])])[nodes]


def _open_pairs(a: CoverTree, b: CoverTree, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of first-level nodes that may hold points within ``reach`` of each other.

    Centres u and v with radii r and s are too far apart if |u - v| > t + s, where t = reach + r.
    As both have length 1, that is u.v + t * s + t**2 / 2 + s**2 / 2 < 1: a product of longer vectors."""
    def side(tree: CoverTree) -> tuple[np.ndarray, np.ndarray]:
        return tree.points[tree.starts[1]], tree.radii[1][:, None]

    (u, r), (v, s) = side(a), side(b)
    t, one = r + reach, np.ones(1)
    left = np.hstack([u, t, t ** 2 / 2, np.broadcast_to(one, t.shape)]).astype(np.float32)
    right = np.hstack([v, s, np.broadcast_to(one, s.shape), s ** 2 / 2]).astype(np.float32).T
    for start in range(0, len(left), ROWS):
        x, y = np.nonzero(left[start:start + ROWS] @ right >= 1 - SINGLE_MARGIN)
        yield x + start, y


def linked_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Node pairs all of whose points are linked: (level, nodes of a, nodes of b). Together they
    hold every pair of points with at least that cosine once, and no other."""
    reach = np.sqrt(2 - 2 * cosine)
    waiting = [(1, x, y) for x, y in _open_pairs(a, b, reach)]
    while waiting:
        level, x, y = waiting.pop()
        if len(x) > CHUNK:
            half = len(x) // 2
            waiting += [(level, x[:half], y[:half]), (level, x[half:], y[half:])]
            continue
        dots = np.einsum("ij,ij->i", a.points[a.starts[level][x]], b.points[b.starts[level][y]])
        if level == len(RADII) + 1:
            linked = dots >= cosine
            yield level, x[linked], y[linked]
            continue
        distance = np.sqrt(np.maximum(2 - 2 * dots, 0))
        radii = a.radii[level][x] + b.radii[level][y]
        whole = distance + radii <= reach - MARGIN
        yield level, x[whole], y[whole]
        open_ = ~whole & (distance - radii <= reach + MARGIN)
        x, y = x[open_], y[open_]
        (first_x, many_x), (first_y, many_y) = a.children(level, x), b.children(level, y)
        for start in range(0, len(x), 1024):  # the children of a few pairs at a time
            own = slice(start, start + 1024)
            counts = many_x[own] * many_y[own]
            pair = np.repeat(np.arange(len(counts)), counts)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            width = many_y[own][pair]
            waiting.append((level + 1, first_x[own][pair] + nth // width, first_y[own][pair] + nth % width))


def _plant(block: pd.DataFrame) -> pd.DataFrame:
    points = np.array(block["embedding"].tolist(), dtype=np.float64)
    tree = CoverTree(points / np.linalg.norm(points, axis=1)[:, None])
    return pd.DataFrame({"block": block["block"].iloc[:1], "ids": [block["id"].to_numpy()[tree.order].tobytes()],
                         "copies": [block["copies"].to_numpy()[tree.order].tobytes()],
                         "points": [tree.points.tobytes()], "levels": [[x.tobytes() for x in tree.levels]]})


def _compare(cosine: float):
    """Per pair of blocks: each linked vector with its number of links there and the smallest
    id that links between the two blocks lead to."""
    def read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, CoverTree]:
        ids, copies = (np.frombuffer(row[n + side], np.int64) for n in ("ids", "copies"))
        return ids, copies, CoverTree.stored(
            np.frombuffer(row["points" + side], np.float64).reshape(len(ids), -1),
            [np.frombuffer(x, np.int64) for x in row["levels" + side]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            (ids_a, copies_a, a), (ids_b, copies_b, b) = read(row, "_a"), read(row, "_b")
            same = row["block_a"] == row["block_b"]
            ids = np.concatenate([ids_a, ids_b])
            links, near = np.zeros(len(ids), dtype=np.int64), []
            for level, x, y in linked_pairs(a, b, cosine):
                for nodes, others, tree, other, copies, shift, back in (
                        (x, y, a, b, copies_b, 0, len(ids_a)), (y, x, b, a, copies_a, len(ids_a), 0)):
                    weight = np.add.reduceat(copies, other.starts[level])[others]
                    total = np.bincount(nodes, weight, len(tree.starts[level])).astype(np.int64)
                    links[shift:shift + len(tree.points)] += np.repeat(total, tree.size(level))
                    # every point of the node is linked to the other node's centre
                    size = tree.size(level)[nodes]
                    first = np.repeat(tree.starts[level][nodes] - (np.cumsum(size) - size), size)
                    near.append((first + np.arange(size.sum()) + shift,
                                 np.repeat(other.starts[level][others], size) + back))
            low = ids.copy()
            u, v = (np.concatenate(n) for n in zip(*near))
            while len(u):
                before = low.copy()
                np.minimum.at(low, u, low[v])
                np.minimum.at(low, v, low[u])
                if (before == low).all():
                    break
            if same:  # each link was seen from both sides
                links, low, ids = links[:len(ids_a)], low[:len(ids_a)], ids_a
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (ids, links, low)],
                                             names=["id", "links", "low"])
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of vectors (``vec_id``, ``embedding``) linked by a cosine of at least ``cosine``.

    One row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id that links reach, itself included) and kept (vec_id = component_id). Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with nothing. All others
    must have one length. Equal vectors are compared once and counted in full.
    """
    number = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & number.isNotNull() & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = pinned(rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    blocks = max(1, -(-classes.count() // BLOCK))
    trees = pinned(classes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                   .groupBy("block").applyInPandas(_plant, "block int, ids binary, copies binary, points binary, levels array<binary>"))

    def side(s: str) -> DataFrame:
        return trees.select(*[F.col(c).alias(f"{c}_{s}") for c in trees.columns])

    pairs = (side("a").withColumn("block_b", F.explode(F.sequence("block_a", F.lit(blocks - 1))))
             .join(side("b"), "block_b").repartition(max(1, blocks * (blocks + 1) // 2), "block_a", "block_b"))
    found = pinned(pairs.mapInArrow(_compare(cosine), "id long, links long, low long"))
    groups = connected_components(found, "id", "low")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # a vector and its own copies are linked, and so is it with itself
    by_class = classes.join(links, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.slice("embedding", 1, 1 << 30).alias("embedding"), (F.col("links") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id"))
    return rows.join(by_class, "embedding", "left").select(
        "vec_id", F.when(F.col("usable"), F.col("links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
