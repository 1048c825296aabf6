"""How much a mix takes of every document, against a plain water level over the sources."""

import re
from collections import defaultdict
from fractions import Fraction

import pytest

from meterflow.llm import mixing

ROWS = ([(i, "word " * (i % 7), "big") for i in range(300)]
        + [(1000 + i, "a b\x0bc d e", "small") for i in range(5)]
        + [(2000, "one", None), (2001, None, None), (None, "no id here", "small"), (None, None, "void"),
           (5, "again", "tiny"), (5, "again", "tiny"), (7, " \t\n", "void"), (8, "long " * 20000, "Zone")])


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    limit, open_, left = {}, set(order), Fraction(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if 3 * sizes[s] <= share * weight[s]}
        if not over:
            return {**limit, **{s: share * weight[s] for s in open_}}
        limit |= {s: Fraction(3 * sizes[s]) for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return limit


@pytest.mark.parametrize("range_rows", [10_000, 20])
def test_sources_meet_their_targets(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame([(*r, 0, "x", 1) for r in ROWS],
                                 "doc_id long, text string, source string, size int, _key string, taken int")
    found = mixing.mix_sources(docs, mixing.word_count()).collect()
    assert len(found) == len(ROWS)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    words = defaultdict(int)
    for _, text, source in ROWS:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sizes == words and all(r.source_size == words[r.source] for r in found)
    for source, target in plain_targets(words).items():
        assert targets[source] == pytest.approx(float(target))
        assert abs(taken[source] - target) <= Fraction(1, 2)
    again = mixing.mix_sources(docs.repartition(3), mixing.word_count()).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty, mixing.word_count()).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.target, r.taken) for r in mixing.mix_sources(blank, mixing.word_count()).collect()} == {
        (1, 0.0, 0), (2, 0.0, 0)}
