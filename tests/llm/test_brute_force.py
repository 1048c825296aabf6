"""Corpus operators and pipeline stages against plain Python, on texts made up for the tests."""

import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import near_dedup, quality, toxicity

GOOD = "the river carries cold water past quiet farms where people mend their boats before winter comes".split()
BAD = "click win free cash now best deal cheap pills order today bonus $$$ !!! offer".split()
RUDE = ["zorkhead", "flumpface", "grubwit"]  # stand for insults


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts, percent):
    """Smallest id that each text reaches over links, by comparing all pairs."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= percent * len(sets[i] | sets[j]) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.fixture(scope="module")
def copies():
    """Texts with exact and altered copies, chains of these, and texts without words."""
    dice, texts = random.Random(5), {}
    for family in range(12):
        words = [f"w{dice.randrange(400)}" for _ in range(dice.choice([3, 5, 60, 150]))]
        for _ in range(dice.choice([1, 2, 8])):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            words[dice.randrange(len(words))] = f"new{len(texts)}"
            if dice.random() < 0.3:
                texts[len(texts)] = " ".join(words).upper()
    return texts | {len(texts): None, len(texts) + 1: "", len(texts) + 2: " \n"}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, copies, percent):
    docs = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, percent).collect()}
    want = groups(copies, percent)
    assert found == {i: (len(shingles(t)), want[i], want[i] == i) for i, t in copies.items()}


def test_one_of_each_group_stays(spark, copies):
    rows = [(i, t, i) for i, t in copies.items()]
    rows += [rows[0]] * 2 + [(900, "b", 1), (900, "a", 2), (None, copies[0], 3), (None, copies[0], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()), key=repr)
    want = groups(copies, 80)
    assert found == sorted([r for r in rows[:len(copies)] if want[r[0]] == r[0]] + [(900, "a", 2)] + rows[-2:], key=repr)


def labelled(spark, tmp_path, column, plain, marked):
    """Texts of plain words with ``marked`` ones in every second, and their labels."""
    dice, rows = random.Random(9), []
    for i in range(400):
        words = dice.choices(plain, k=40)
        rows.append((i, " ".join(marked(dice, words) if i % 2 else words), i % 2))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {column} int")
    docs.select("doc_id", column).write.parquet(str(tmp_path / "labels.parquet"))
    return docs.drop(column), spark.read.parquet(str(tmp_path / "labels.parquet"))


def right(scores):
    rows = scores.where("doc_id >= 300").collect()
    return sum((r.score >= 0.5) == r.doc_id % 2 for r in rows) / len(rows)


def test_toxic_texts_are_told_apart(spark, tmp_path):
    docs, labels = labelled(spark, tmp_path, "toxic", GOOD, lambda dice, words: [*words[:20], dice.choice(RUDE) + "s", *words[20:]])
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 300)
    assert right(toxicity.score_toxicity(docs, model)) >= 0.95
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in toxicity.score_toxicity(odd, model).collect()}) == 1
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_bad_texts_go(spark, tmp_path):
    docs, labels = labelled(spark, tmp_path, "quality", BAD, lambda dice, words: dice.choices(GOOD, k=40))
    assert right(quality.score_quality(docs, quality.fit_quality(docs, labels, F.col("doc_id") < 300))) >= 0.95
    kept = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and sum(i % 2 for i in ids) >= 0.95 * max(len(ids), 200)


def test_first_passages_stay(spark):
    passage = "\n".join(" ".join(f"w{i}_{j}" for j in range(20)) for i in range(3))
    rows = [(1, "top\n" + passage, 0, "a"), (2, passage, 0, "b"), (3, "x\n" + passage + "\nyz", 0, "c"), (4, None, 7, None), (5, "", 8, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, lines_ string")
    kept = corpus_pipeline.keep_first_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (3, "x\nyz", 4, "c"), *rows[3:]]
    assert corpus_pipeline.keep_first_passages(spark, docs.limit(0), "").collect() == []


def test_packed_pieces_hold_every_id(spark):
    dice, big = random.Random(2), 2 ** 60 + 1
    texts = {i: " ".join(dice.choices(GOOD, k=dice.choice([3, 700, 5000]))) for i in range(30)}
    texts |= {big: "one two", big + 1: "", None: "Three, four"}
    docs = spark.createDataFrame(list(texts.items()) + [(98, None), (98, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.pop(98) == [(0, 1, zlib.crc32(struct.pack("<I", 2)), 1)] * 2
    assert pieces.keys() == texts.keys()
    for doc_id, found in pieces.items():
        ids, at = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [2], 0
        for start, length, crc, total in sorted(found):
            assert (start, total) == (at, len(ids))
            assert crc == zlib.crc32(struct.pack(f"<{length}I", *ids[at:at + length]))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").collect() == []
