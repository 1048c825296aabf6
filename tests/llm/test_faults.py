"""Cases that are easy to get wrong, on rows made up for the tests."""

import os
import random
import struct

import pytest

from meterflow.llm import decontamination, line_dedup, packing, pii

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def lines(*names, words=25):
    return "\n".join(" ".join(f"{n}{i}" for i in range(words)) for n in names)


@pytest.mark.parametrize("names,left", [("aaaa", "aa"), ("abab", "ab"), ("abcabcabc", "abc"), ("xabyab", "xaby"), ("abcd", "abcd")])
def test_first_copy_stays_whole(spark, names, left):
    docs = spark.createDataFrame([(1, lines(*names), "k", [1])], "doc_id long, text string, _key string, _drop array<int>")
    row = line_dedup.drop_repeated_passages(docs).first()
    assert (row.text, row.lines_dropped, row._key, row._drop) == (lines(*left), len(names) - len(left), "k", [1])


def test_later_copies_go_in_long_texts(spark):
    names = [f"n{i}x" for i in range(4000)]
    docs = spark.createDataFrame([(1, lines(*names[:2000])), (2, lines(*names))], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert found == {1: lines(*names[:2000]), 2: lines(*names[2000:])}


QUESTION = "Which river flows through the old town of Lindenau and turns its three mills?"


def found_in(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id) for r in rows}


def test_question_without_its_answer_does_not_count(spark):
    texts = [f"Said she: {QUESTION} Nobody knew.", f'Then "{QUESTION} Ammer", and so on.', f"{QUESTION} The Ammer."]
    assert found_in(spark, texts, [(7, f"{QUESTION} Ammer.")]) == {(1, 7), (2, 7)}


def test_other_items_do_not_change_what_is_found(spark, monkeypatch):
    dice = random.Random(4)
    item = (7, f"{QUESTION} Ammer.")
    words = item[1].split()
    scattered = " ".join(" ".join([w, *(f"filler{dice.randrange(10**6)}" for _ in range(40))]) for w in words)
    texts = [f"before {item[1]} after", scattered]
    assert found_in(spark, texts, [item]) == {(0, 7)}
    others = [(i, " ".join(f"o{dice.randrange(5000)}" for _ in range(20))) for i in range(100, 400)]
    others.append((99, " ".join(f"l{i}" for i in range(3000))))
    assert found_in(spark, texts, [item, *others]) == {(0, 7)}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 60)  # many parts
    assert found_in(spark, texts, [item, *others]) == {(0, 7)}


def test_added_addresses_are_right_among_plain_sentences():
    dice = random.Random(8)
    words = [a + b for a in ("hen", "an", "the", "on", "er") for b in ("d", "heea", "thou", "on", "at")] + ["at", "at"]
    planted, right, added = 0, 0, 0
    for i in range(400):
        sentences = [" ".join(dice.choices(words, k=9)).capitalize() for _ in range(4)]
        text = ". ".join(sentences) + ". Hend at anheea. Ththouon."
        address = None
        if i % 4 == 0:
            address = dice.choice(["anna (at) mailbox (dot) org", "info[at]example[dot]com", "k7 at corp dot net"])
            text, planted = f"{text} Mail {address}", planted + 1
        for start, kind, end in pii.added_spans(text, pii.plain_spans(text)):
            added += 1
            right += text[start:end] == address
    assert right >= 0.95 * added and right >= 0.9 * planted


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the public tokenizer files")
@pytest.mark.parametrize("text", ["J\u030c and T\u0308, then J\u030cx", "Caf\u00c9 CAFE\u0301 A\u030a", "Plain TEXT, it's 12.5%\n\tok", ""])
def test_ids_are_those_of_the_tokenizer(text):
    ids = packing.word_ids(TOKENIZER)
    want = ids.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids.ids(text) == struct.pack(f"<{len(want)}I", *want)
