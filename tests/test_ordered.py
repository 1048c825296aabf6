"""The range-bucketed ordered operators against brute force, with one hot key that
holds most rows and few buckets so that every scan crosses bucket boundaries."""

import random

import pandas as pd
import pytest

from meterflow.operators.ordered import (number_rows, prefix_max, prefix_sum, previous_value,
                                         with_value_bucket)
from meterflow.operators.quantiles import lower_quantiles


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    data, seq = [], 0
    for key, n in [("hot", 600), ("a", 40), ("b", 3), ("", 1)]:
        for _ in range(n):
            seq += rng.randint(1, 5)
            data.append((key, seq, rng.choice([None, rng.randint(-50, 50), rng.randint(0, 9)])))
    rng.shuffle(data)
    return data


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, v long")


def _brute_prefix(rows, by_key, inclusive, agg):
    out = {}
    ordered = sorted(rows, key=lambda r: r[1])
    acc = {}
    for k, seq, v in ordered:
        group = k if by_key else None
        before = acc.get(group)
        if inclusive and v is not None:
            before = v if before is None else agg(before, v)
        out[seq] = before
        if v is not None:
            acc[group] = v if acc.get(group) is None else agg(acc[group], v)
    return out


@pytest.mark.parametrize("by_key", [True, False])
@pytest.mark.parametrize("inclusive", [True, False])
def test_prefix_max_matches_brute_force(spark, rows, by_key, inclusive):
    df = prefix_max(_df(spark, rows), "v", "seq", ["k"] if by_key else None, inclusive=inclusive,
                    out="m", buckets=3)
    got = {r["seq"]: r["m"] for r in df.collect()}
    assert got == _brute_prefix(rows, by_key, inclusive, max)


def test_prefix_sum_matches_brute_force(spark, rows):
    df = prefix_sum(_df(spark, rows), "v", "seq", ["k"], inclusive=True, out="s", buckets=4)
    got = {r["seq"]: r["s"] for r in df.collect()}
    assert got == _brute_prefix(rows, True, True, lambda a, b: a + b)


def test_previous_value_and_numbering(spark, rows):
    df = _df(spark, rows)
    prev = {r["seq"]: r["p"] for r in previous_value(df, "seq", ["k"], out="p", buckets=3).collect()}
    numbered = {r["seq"]: r["n"] for r in number_rows(df, ["seq"], out="n", by=["k"], partitions=5).collect()}
    overall = {r["seq"]: r["n"] for r in number_rows(df, ["seq"], out="n", partitions=5).collect()}
    by_key = {}
    for k, seq, _ in rows:
        by_key.setdefault(k, []).append(seq)
    for k, seqs in by_key.items():
        seqs.sort()
        for i, s in enumerate(seqs):
            assert prev[s] == (seqs[i - 1] if i else None)
            assert numbered[s] == i + 1
    assert [overall[s] for s in sorted(overall)] == list(range(1, len(rows) + 1))


def test_lower_quantiles_match_brute_force(spark, rows):
    df = _df(spark, rows)
    got = {r["k"]: (r["q50"], r["q95"], r["_count"]) for r in
           lower_quantiles(df, ["k"], "v", {"q50": 50, "q95": 95}).collect()}
    frame = pd.DataFrame(rows, columns=["k", "seq", "v"]).dropna()
    for k, g in frame.groupby("k"):
        values = sorted(int(v) for v in g["v"])
        n = len(values)
        q50 = next(v for i, v in enumerate(values, 1) if i * 100 >= n * 50)
        q95 = next(v for i, v in enumerate(values, 1) if i * 100 >= n * 95)
        assert got[k] == (q50, q95, n)
    assert with_value_bucket(df, "v").where("_bucket IS NULL AND v IS NOT NULL").count() == 0


def test_counts_come_with_the_numbering(spark):
    rows = [("a", 3), ("a", 1), ("a", 1), ("b", None), ("", 2), (None, 5)]
    df = spark.createDataFrame(rows, "k string, at long")
    numbered, counts = number_rows(df, ["at"], out="n", by=["k"], partitions=4, return_counts=True)
    assert sorted(numbered.select("k", "n").collect()) == [("", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert sorted(counts.collect()) == [("", 1), ("a", 3), ("b", 1)]
    # the rows are not numbered or read again for the counts
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "_nr_mid" not in plan


def test_lower_quantiles_of_counted_values(spark):
    rows = [("a", 5), ("a", 5), ("a", 9), ("a", None), ("b", None), (None, 1), ("", -3), ("", 4)]
    df = spark.createDataFrame(rows, "k string, v long")
    counted = df.groupBy("k", "v").count()
    got, want = (sorted(map(tuple, q.select("k", "q50", "q95", "_count").collect())) for q in (
        lower_quantiles(counted, ["k"], "v", {"q50": 50, "q95": 95}, count_col="count"),
        lower_quantiles(df, ["k"], "v", {"q50": 50, "q95": 95})))
    assert got == want == [("", -3, 4, 2), ("a", 5, 9, 3)]
