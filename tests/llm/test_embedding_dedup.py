"""Near-duplicate vectors against comparing every pair."""

import math

import numpy as np
import pytest

from meterflow.llm import embedding_dedup


def plain_groups(rows, cosine):
    usable = {i: v / np.linalg.norm(v) for i, v in rows if v is not None and np.isfinite(v).all() and np.any(v)}
    ids = sorted(usable)
    points = np.array([usable[i] for i in ids])
    links = points @ points.T >= cosine
    np.fill_diagonal(links, False)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(links, low, np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            break
        low = new
    found = {i: (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), low)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("block", [8192, 60])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    dice = np.random.default_rng(9)
    points = dice.normal(size=(250, 12))
    # copies, near copies at all distances, chains and one loose cluster
    points = np.vstack([points, points[:30], points[:120] + dice.normal(size=(120, 12)) * np.linspace(0, 1, 120)[:, None],
                        np.cumsum(dice.normal(size=(40, 12)) * 0.15, axis=0) + 1, dice.normal(size=(60, 12)) * 0.3 + 2])
    rows = [(int(i), v.astype(np.float32).astype(float)) for i, v in zip(dice.permutation(len(points)), points)]
    rows += [(900, None), (901, np.zeros(12)), (902, np.array([math.nan] * 12)), (903, np.array([math.inf] * 12))]
    vectors = spark.createDataFrame([(i, None if v is None else v.tolist(), 1, 2) for i, v in rows],
                                    "vec_id long, embedding array<float>, id int, links int")
    found = embedding_dedup.near_duplicate_vectors(vectors, 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_groups(rows, 0.9)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(empty).collect() == []
