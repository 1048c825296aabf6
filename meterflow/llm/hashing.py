"""Vectorised 64-bit hashes of words and word shingles.

Words are runs of bytes other than ASCII blanks, with A-Z lower-cased. A word's hash is
a polynomial over a random byte table modulo 2**64, taken from running sums over the
whole text, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _hash_piece(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8)
    edge = np.diff(np.concatenate(([True], _BLANK[raw], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power_table(_BASE, len(raw))[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; a null text has no words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= PIECE:
        return _hash_piece(data)
    pieces, at = [], 0
    while at < len(data):  # cut long texts at blanks, so memory stays small
        end = at + PIECE
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        pieces.append(_hash_piece(data[at:end]))
        at = end
    return np.concatenate(pieces)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """One hash per run of ``width`` words, in order. Fewer words make one shingle of all
    of them; no words make none."""
    if not len(words):
        return words
    short = len(words) < width
    steps = len(words) if short else width
    out = np.zeros(len(words) - steps + 1, dtype=np.uint64)
    for i in range(steps):
        out = out * _SHINGLE_BASE + words[i:len(words) - steps + 1 + i]
    return mix(out + np.uint64(steps if short else 0))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The text's distinct word shingles as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(text), width))
