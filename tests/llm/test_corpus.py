"""Corpus operators on small rows that the tests make up, compared with plain Python."""

import os
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import decontamination, embedding_dedup, line_dedup, lm_scoring, near_dedup, packing, pii, quality, sharding

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LONG = " ".join(f"word{i}" for i in range(60))
ODD = [(1, None), (2, ""), (3, "  \n "), (4, "one two"), (5, LONG), (6, LONG), (None, LONG), (7, "one two"), (7, "one two")]
#: Made-up words that always follow each other in this order.
ORDERED = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "pe", "ri")
           for b in ("ton", "lar", "vis", "mek", "dor", "nul", "pan", "sig")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_permutation_goes_back():
    for size in (1, 2, 17, 1000):
        places = sharding.permute(np.arange(size), size, seed=5)
        assert sorted(places) == list(range(size))
        assert list(sharding.permute(places, size, seed=5, inverse=True)) == list(range(size))


def test_shards_are_even_and_gapless(odd):
    rows = sharding.shard_rows(odd, 4, ["doc_id", "text"]).collect()
    assert len(rows) == len(ODD)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_later_passage_goes(odd):
    found = {(r.doc_id, r.text) for r in line_dedup.drop_repeated_passages(odd).collect()}
    assert (None, LONG) in found and (5, "") in found and (6, "") in found and (4, "one two") in found


def test_near_duplicates(odd):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(odd).collect()}
    assert found[6].component_id == 5 and not found[6].kept and found[5].kept
    assert found[7].component_id == 4 and found[1].component_id == 1 and found[None].kept


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_packing_keeps_every_token(odd):
    rows = packing.pack(odd, TOKENIZER, capacity=64).collect()
    of = [r for r in rows if r.doc_id == 5]
    assert sum(r.length for r in of) == of[0].doc_tokens
    assert max(r.offset + r.length for r in rows) <= 64


def test_benchmark_item_in_document(spark, odd):
    items = spark.createDataFrame([(9, " ".join(LONG.split()[10:40])), (8, "some other words here"), (7, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(odd, items).collect()}
    assert found == {(5, 9), (6, 9), (None, 9)}


def test_benchmark_documents_without_id_go(spark, tmp_path):
    spark.createDataFrame([(9, " ".join(LONG.split()[10:40]))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, LONG), (None, "one two"), (5, LONG), (6, "one two"), (None, None)],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in left} == {(None, "one two"), (6, "one two"), (None, None)}


def test_linked_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0]), (5, None), (6, [0.0, 0.0]),
            (7, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


def test_personal_data():
    text = "write a.b@c.de or +1 (234) 555-6789 4111111111111111 from 10.0.0.1"  # made up for the test
    plain = pii.plain_spans(text)
    assert [(pii.KINDS[k], text[s:e]) for s, k, e in plain] == [("email", "a.b@c.de"), ("ip", "10.0.0.1")]
    assert {text[s:e] for s, _, e in pii.added_spans(text, plain)} >= {"4111111111111111"}


@pytest.mark.parametrize("after", ["", " and a dot there"])
def test_written_out_addresses(after):
    def found(text):
        return {text[s:e] for s, _, e in pii.added_spans(text, pii.plain_spans(text))}

    # made up for the test
    assert found("mail anna at example.com" + after) == {"anna at example.com"}
    assert found("contact anna @ example.com" + after) == {"anna @ example.com"}
    assert found("then look at example.com" + after) == set()


def test_dictionary_holds_what_comes_late_in_a_text():
    # made-up junk at the end of long texts
    texts = [" ".join(f"{i * 7919 % 10007}" for i in range(k, k + 3000)) + " buy cheap pills now" * 100 for k in range(0, 90000, 3000)]
    assert b"cheap pills" in quality.build_dictionary(texts)


def gain_in_order(spark, training):
    """By how much the model scores a word in its usual place above its share in the counts."""
    rows = [(0, " ".join(ORDERED * 3)), *((i, text) for i, text in enumerate(training, 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.score_texts(docs, F.col("doc_id") == 0, TOKENIZER).where("held_out").first()
    return (found.score - found.base_score) / found.n_tokens


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_every_word_is_foreseen_from_those_before(spark):
    assert gain_in_order(spark, [" ".join(ORDERED * 3)] * 40) > 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_long_texts_are_learned_from(spark):
    assert gain_in_order(spark, [" ".join(ORDERED * 150)]) > 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_texts_are_split_once_for_counts_and_model(spark):
    # made-up texts with blanks at the ends, capitals, accents and a word the tokenizer leaves out
    texts = ["  The cat,\tthe Éclair\r\n", None, "", "straße \x1f the unbelievably", "the"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lm_scoring.encode_texts(rows, TOKENIZER, {b"the": -1.5}).orderBy("doc_id").collect()
    whole = packing.word_ids(TOKENIZER).tokenizer
    for text, row in zip(texts, found, strict=True):
        words = [word.decode() for word in (text or "").encode().lower().split()]
        ids = [whole.encode(word, add_special_tokens=False).ids or [whole.get_vocab_size()] for word in words]
        assert np.frombuffer(row.ids, np.uint16).tolist() == sum(ids, [])
        ends = [i == len(word) - 1 for word in ids for i in range(len(word))]
        assert np.unpackbits(np.frombuffer(row.ends, np.uint8), count=len(ends)).tolist() == ends
        assert (row.n_words, row.known_sum) == (len(words), -1.5 * words.count("the"))
        assert row.hash == [spark.range(1).select(F.xxhash64(F.lit(w))).first()[0] for w in words if w != "the"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_latin_words_have_the_ids_of_the_tokenizer():
    ids = packing.word_ids(TOKENIZER)
    for word in ("unbelievably", "Éclair", "straße", "ÿª", "ñandú", "œuvre", "İz", "don't", "µm", "x²"):
        assert np.frombuffer(ids[word.encode()], "<u4").tolist() == ids.tokenizer.encode(word, add_special_tokens=False).ids


def test_changes_are_added_up_a_batch_at_a_time():
    held = []

    def batches():
        for n in range(1, 5):
            batch = pa.RecordBatch.from_pydict({"at": [7, 7], "sums": [np.full(3, n, np.float32).tobytes()] * 2})
            held.append(weakref.ref(batch))
            yield batch
            del batch
            assert sum(b() is not None for b in held) <= 1

    (found,) = lm_scoring._add(batches())
    assert found["at"].to_pylist() == [7]
    assert np.frombuffer(found["sums"][0].as_py(), np.float32).tolist() == [20, 20, 20]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
def test_common_subwords_changes_are_dealt_to_many_tasks(spark, monkeypatch):
    # made-up texts, among them repeated, empty and missing ones
    texts = [" ".join(ORDERED), " ".join(ORDERED), "", None, "the cat and the dog"] * 3
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("order"), "text")
    encoded = lm_scoring.encode_texts(rows, TOKENIZER, {}).cache()
    subwords = lm_scoring.Subwords(TOKENIZER, lm_scoring.count_subwords(encoded, TOKENIZER), len(texts))
    model = lm_scoring.fit_attention(encoded, subwords)
    assert lm_scoring.PIECE * 20 < model.embedding.size
    monkeypatch.setattr(lm_scoring, "PIECE", 1 << 24)
    assert np.allclose(model.parameters(), lm_scoring.fit_attention(encoded, subwords).parameters(), atol=1e-6)
