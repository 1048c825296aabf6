"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from meterflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, queries, k=10):
    found = [(i, Counter(terms_of(t))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n, size = len(found), sum(c.total() for _, c in found)
    held = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for i, c in found:
            m = 25 + 75 * c.total() * n // size
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms_of(text) if c[t])
            if s > 0:
                scored.append((-s, i is None, i or 0))
        rows += [(item, r, None if null else i, -s) for r, (s, null, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


def made_up_texts():
    dice = random.Random(11)
    words = [a + b for a in "abcdefgh" for b in ("o", "É", "é", "7", "x_y", "-")]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(dice.choices(words, weights, k=dice.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1].upper()) for i in range(40)]  # copies, equal in score
    docs += [(500, None), (501, ""), (502, " --- "), (None, "ao bo co"), (7, "ao bo"), (7, "ao bo"), (503, "go " * 50000)]
    queries = [(i, " ".join(dice.choices(words, k=12))) for i in range(25)]
    return docs, queries + [(90, None), (91, "?"), (92, "nowhere"), (93, "ao " * 30), (None, "bo, go"), (94, docs[3][1])]


@pytest.mark.parametrize("block,stride,group", [(8192, 2048, 1 << 22), (64, 16, 300)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block, stride, group):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "STRIDE", stride)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", group)
    docs, queries = made_up_texts()
    found = ranked_search.search_documents(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, score int"),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, query int"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_ranks(docs, queries)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).collect() == []
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []
