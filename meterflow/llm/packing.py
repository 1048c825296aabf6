"""Packing of tokenised documents into training sequences of a fixed capacity.

A piece whose length lies between capacity/(k+1) and capacity/k belongs to class k, and a
sequence of class k holds exactly k pieces, so workers can fill sequences without knowing
of each other. Documents are cut so that k pieces fill a sequence almost fully.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import fresh_key, pinned

CACHED_WORDS = 600_000
PUNCTUATION = ".,;:!?*$&%#|()"
WASTE = 0.02
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "class int, worker int, nth long")


class WordIds(dict):
    """Token ids of blank-separated pieces of text, as little-endian 32-bit bytes.

    The vocabularies used here never join characters across ASCII blanks, nor a letter or
    digit to the punctuation behind it, so a text's ids are those of its parts in order.
    Each distinct part is tokenised once; of the remembered parts, those not met again while
    ``CACHED_WORDS`` new ones came are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        # Latin letters as the merges know them
        prepare, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {i: "".join(part for part, _ in split(prepare(chr(i)))) for i in range(256) if chr(i).isalpha()}
        self.earlier: dict[bytes, bytes] = {}

    def __missing__(self, part: bytes) -> bytes:
        packed = self.earlier.get(part)
        if packed is None:
            text = part.decode()
            stem = text.rstrip(PUNCTUATION)
            if stem and len(stem) < len(text) and stem.lower()[-1].isalnum():
                packed = self[stem.encode()] + self[text[len(stem):].encode()]
            elif text.isalpha() and max(text) <= "\xff":
                # single letters that nothing joins or splits: the merges alone make the ids
                found = self.merges.tokenize(text.translate(self.letters))
                packed = struct.pack(f"<{len(found)}I", *[token.id for token in found])
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[part] = packed
        return packed

    def ids(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # letters may be lower-cased first, except in the names of special tokens and before
        # combining accents (bytes CC and CD), which join some small letters but not their capitals
        data = data if any(mark in data for mark in (b"<|", b"\xcc", b"\xcd")) else data.lower()
        return b"".join(map(self.__getitem__, data.split()))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The vocabulary of a tokenizer file, loaded once per Python process."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def cut(length: int, capacity: int) -> list[int]:
    """Piece lengths for a document: each piece is such that as many as fit of its own
    length leave at most ``WASTE`` of a sequence empty."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if capacity - k * rest <= WASTE * capacity:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise each text, add the end id and cut the ids into pieces, numbered per class
    and worker. Null texts have the end id alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = word_ids(tokenizer), struct.pack("<I", end_id)
        seen, worker = {}, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.ids(text.as_py()) + end
                total, start = len(ids) // 4, 0
                for length in cut(total, capacity):
                    k = capacity // length
                    nth = seen[k] = seen.get(k, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 total, k, worker, nth))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "worker", "nth"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _fill_rest(capacity: int):
    """First-fit decreasing over the few pieces that do not fill a sequence of their class."""

    def run(rest: pa.Table) -> pa.Table:
        rest = rest.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                             ("ids_crc32", "ascending")])
        room: list[int] = []
        first = {}  # per length, the first sequence that may still have room for it
        chosen = []
        for length in rest["length"].to_pylist():
            at = first.get(length, 0)
            while at < len(room) and room[at] < length:
                at += 1
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            first[length] = at
            chosen.append(at)
        return rest.append_column("sequence_id", pa.array(chosen, pa.int64()))

    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Every id lies in exactly one piece. Full sequences of a class waste at most 2 % of their
    room. Each class leaves less than one sequence of pieces over; these leftovers, fewer
    than capacity * (1 + ln capacity) pieces however large the corpus, are packed together.
    Null ids and repeated rows are packed like others; an empty table gives no rows.
    """
    pieces = pinned(tokenised_pieces(docs, tokenizer, end_id, capacity))
    counts = pieces.groupBy("class", "worker").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("class")
    before = by_class.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(fresh_key("class").alias("class"), fresh_key("worker").alias("worker"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.sum("n").over(by_class).alias("total"))
    placed = pieces.join(starts, ["class", "worker"]).withColumn("nth", F.col("nth") + F.col("before"))
    full = F.col("nth") < F.col("total") - F.col("total") % F.col("class")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "nth"]
    whole = placed.where(full).select(*columns, (
        F.shiftleft(F.col("class").cast("long"), 44) + F.floor(F.col("nth") / F.col("class"))).alias("sequence_id"))
    rest = placed.where(~full).select(*columns).groupBy().applyInArrow(
        _fill_rest(capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "class int, nth long, sequence_id long")
    earlier = (Window.partitionBy("sequence_id").orderBy("class", "nth")
               .rowsBetween(Window.unboundedPreceding, -1))
    return whole.unionByName(rest).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
