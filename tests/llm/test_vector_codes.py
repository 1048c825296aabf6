"""Vector codes against plain Python."""

import math
import random

import numpy as np
import pytest

from meterflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up_vectors() -> list:
    dice = random.Random(3)
    rows = [(i, [round(dice.gauss(0, 1), 1) for _ in range(16)], dice.choice([0, 1, None]), "x") for i in range(120, 0, -1)]
    rows += [(i, rows[0][1], 1, "x") for i in range(200, 260)]  # copies
    return rows + [(3, None, 1, "x"), (0, [None] * 16, 1, "x"), (-1, [math.nan] * 16, 1, "x"), (-2, [math.inf] * 16, 1, "x"),
                   (-3, [], 1, "x"), (300, [0.0] * 16, 2, "x"), (300, [0.0] * 16, 2, "x"), (None, [1.0] * 16, 2, "x")]


def plain_codes(rows: list) -> tuple[list, list]:
    """Ids with codes and errors, and the codebooks, one part after the other."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, _, _ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    out = [(i, "", 0) for i, _ in kept]
    books = []
    for at in range(0, 16, 2):
        parts = [v[at:at + 2] for _, v in kept]
        book = parts[:16]

        def nearest(p, book):
            return min((sum((x - y) ** 2 for x, y in zip(p, e)), k) for k, e in enumerate(book))

        for _ in range(6):
            near = [nearest(p, book)[1] for p in parts]
            for k in set(near):
                own = [p for p, n in zip(parts, near) if n == k]
                book = [*book[:k], [sum(c) // len(own) for c in zip(*own)], *book[k + 1:]]
        books.append(book)
        last = [nearest(p, book) for p in parts]
        out = [(i, code + f"{k:02x}", error + e) for (i, code, error), (e, k) in zip(out, last)]
    return out, books


@pytest.mark.parametrize("block,chunk", [(8192, 4096), (50, 3)])
def test_codes_equal_plain_python(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    monkeypatch.setattr(vector_codes, "CHUNK", chunk)
    rows = made_up_vectors()
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    assert sorted((r.vec_id or -9, r.code, r.error) for r in codes.collect()) == sorted((i or -9, c, e) for i, c, e in want)


def test_fewer_vectors_than_entries(spark):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 8, None, ""), (2, [0.25] * 8, 1, "")], SCHEMA))
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(1, "00" * 8, 0), (2, "01" * 8, 0)}
    assert books.shape == (8, 2, 1)


def test_no_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))[0].collect() == []


def test_walk_finds_the_nearest_entry():
    dice = np.random.default_rng(5)
    parts, entries = dice.integers(-3, 4, (500, 4)), dice.integers(-3, 4, (16, 4))
    trie = vector_codes.PartTrie(parts)
    best, error = trie.nearest(entries)
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (best[trie.leaf] == distance.argmin(axis=1)).all() and (error[trie.leaf] == distance.min(axis=1)).all()
