"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. For each of 144 permutations only the low
byte of the smallest value is kept, so a document's signature takes 144 bytes. Documents that
agree on six bytes in a row meet in a bucket, and counting equal bytes, corrected for equality
by chance, estimates how similar two of them are. Likely pairs are confirmed on full sets.

Only the groups are wanted, so a bucket's members are first compared with its smallest id
alone. Members that this leaves in different groups are then compared with each other, in
blocks of bounded size; copies that have found their group cause no further pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import fresh_key, pinned
from meterflow.llm.components import connected_components
from meterflow.llm.hashing import shingle_set

BANDS, BAND_BYTES = 24, 6
BLOCK = 256
#: An estimate lies this far below the true similarity once in over a million pairs.
SLACK = 0.15
_random = np.random.default_rng(11)
_MULTIPLIERS = _random.integers(0, 1 << 31, BANDS * BAND_BYTES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, BANDS * BAND_BYTES, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The low byte of each permutation's minimum, one row per (non-empty) set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_MASKS)), dtype=np.uint8)
    for i, (mask, multiplier) in enumerate(zip(_MASKS, _MULTIPLIERS)):
        out[:, i] = np.minimum.reduceat((values ^ mask) * multiplier, starts) >> np.uint32(8) & np.uint32(255)
    return out


def estimated_similarity(equal_bytes: np.ndarray) -> np.ndarray:
    """Similarity from the number of equal signature bytes, without the chance matches."""
    return (equal_bytes / len(_MASKS) - 1 / 256) / (1 - 1 / 256)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            full = [s for s in sets if len(s)]
            signed = iter(signatures(full)) if full else iter(())
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "key1", "key2", "n_shingles", "signature"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column(1)],
                                           pa.binary())], names=["id", "shingles"])
    return run


def _confirm(percent: int):
    """Keep pairs whose sets share at least ``percent`` % of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                shared, union = _shared_part(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64))
                keep.append(100 * shared >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _shared_part(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """Sizes of two sorted sets' intersection and union."""
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return shared, len(x) + len(y) - shared


def _links_in_cell(cell: pa.Table, percent: int) -> pa.RecordBatch:
    """Links that join the groups within a cell: confirmed pairs of members that neither
    their groups nor earlier pairs of the cell connect. A cell holds two blocks of a
    bucket's members at most, so there are fewer links than ``2 * BLOCK``."""
    ids, block = cell["id"].to_numpy(), cell["block"].to_numpy()
    low, high, band = (cell[n][0].as_py() for n in ("low", "high", "band"))
    signed = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint8).reshape(len(ids), BANDS, BAND_BYTES)
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in cell["shingles"]]
    group = np.unique(cell["component"].to_numpy(), return_inverse=True)[1]
    links = []
    right = np.flatnonzero(block == high)
    for i in np.flatnonzero(block == low):
        other = right[(group[right] != group[i]) & ((ids[right] > ids[i]) | (low != high))]
        same = signed[other] == signed[i]
        likely = estimated_similarity(same.sum(axis=(1, 2))) >= percent / 100 - SLACK
        likely &= ~same[:, :band].all(axis=2).any(axis=1)  # else an earlier band has compared them
        for j in other[likely]:
            if group[i] != group[j]:
                shared, union = _shared_part(sets[i], sets[j])
                if 100 * shared >= percent * union:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _links_between_groups(percent: int):
    """Apply :func:`_links_in_cell` to rows sorted by cell, one cell in memory at a time."""
    names = ("bucket", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(n).to_numpy() for n in names])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if held and any(held[0].column(n)[0] != part.column(n)[0] for n in names):
                    yield _links_in_cell(pa.Table.from_batches(held), percent)
                    held = []
                held.append(part)
        if held:
            yield _links_in_cell(pa.Table.from_batches(held), percent)
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of near-duplicate documents (``doc_id``, ``text``).

    Two documents are linked when their sets of ``width``-word shingles share at least
    ``percent`` % of their union; a group is all that links reach. Returns one row per
    document: doc_id, n_shingles, component_id (the group's smallest id) and kept (true for
    that document alone). Texts without words (empty, blank or null) are linked with nothing;
    texts with fewer words than a shingle are one shingle. Rows that share an id share a
    group; rows with a null id can be linked with nothing and are kept.
    """
    described = pinned(docs.select("doc_id", "text").mapInArrow(
        _describe(width), "doc_id long, key1 long, key2 long, n_shingles long, signature binary"))
    named = described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    distinct = pinned(named.groupBy("key1", "key2").agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "key1", "key2", F.col("first.doc_id").alias("id"), "first.signature"))

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * BAND_BYTES, BAND_BYTES))
                      for i in range(BANDS)])
    in_bucket = distinct.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    shared = shared.where("hub < last").select(fresh_key("bucket").alias("bucket"), "hub")
    members = pinned(in_bucket.join(shared, "bucket"))

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = pinned(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _sets(width), "id long, shingles binary"))

    spokes = members.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"))
    links = pinned(spokes.join(a, "a").join(b, "b").mapInArrow(_confirm(percent), "a long, b long"))
    groups = connected_components(links, "a", "b")

    grouped = members.drop("hub").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2"),
                                          F.count(F.lit(1)).alias("n")).where("c1 < c2")
    mixed = mixed.select(fresh_key("bucket").alias("bucket"),
                         F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (grouped.join(mixed, "bucket").join(distinct.select("id", "signature"), "id").join(sets, "id")
             .withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))
    more = pinned(cells.select("bucket", "low", "high", "band", "block", "id", "component", "signature", "shingles")
                  .mapInArrow(_links_between_groups(percent), "a long, b long").distinct())
    if not more.isEmpty():
        groups = connected_components(
            more.select("a", "b").unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))),
            "a", "b")

    by_set = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        fresh_key("key1").alias("key1"), fresh_key("key2").alias("key2"),
        F.coalesce("component", "id").alias("component"))
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    component = F.when(linked, F.col("component")).otherwise(F.col("doc_id"))
    return described.join(by_set, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
