"""Hashed word features of whole texts, for linear models and clustering."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scripts written without spaces between words, as ranges of code points: Thai and Lao, Myanmar, Khmer, Tai, kana, Han.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x30FF),
            (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9DF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF),
            (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))
#: Lengths of the character sequences that stand for words in these scripts.
GRAMS = (2, 3)
#: Characters hashed at once; a longer text is cut at white space.
PIECE = 1 << 20

_BASE, _MIX = 0x100000001B3, np.uint64(0x9E3779B97F4A7C15)


@cache
def _kinds() -> np.ndarray:
    """By code point: 0 between words, 1 in a word (letters, marks and digits), 2 in a word of an unspaced script."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def _pieces(text: str):
    at = 0
    while len(text) - at > PIECE:
        end = text.find(" ", at + PIECE)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def _hashes(text: str) -> list[np.ndarray]:
    """Hashes of all words, and of the character sequences in unspaced scripts."""
    letters = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    kinds = _kinds()[letters]
    edges = np.flatnonzero(np.diff(kinds > 0)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return []
    # a word's hash is a polynomial of its letters: each one times a power of _BASE by its place in the word
    inside = letters[kinds > 0].astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), _BASE, np.uint64))
    found = [np.add.reduceat(inside * powers[np.arange(len(inside)) - np.repeat(first, sizes)], first)]
    unspaced = kinds == 2
    for size in GRAMS if unspaced.any() else ():
        at = np.flatnonzero(np.logical_and.reduce([unspaced[k:len(unspaced) - size + 1 + k] for k in range(size)]))
        found.append(sum(letters[at + k].astype(np.uint64) * powers[k] for k in range(size)) if len(at) else at.astype(np.uint64))
    return found


def word_places(text: bytes, bits: int) -> np.ndarray:
    """Which of 2**bits places the text's words are hashed to, each place once, ascending. Case doesn't matter.

    Every word counts whole. In scripts without spaces, all sequences of GRAMS characters count as words too.
    """
    found = [h for piece in _pieces(text.decode(errors="replace").lower()) for h in _hashes(piece)]
    codes = np.concatenate([*found, np.empty(0, np.uint64)])
    codes = (codes ^ codes >> np.uint64(32)) * _MIX
    return np.unique(codes >> np.uint64(64 - bits)).astype(np.int64)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Up to ``limit`` rows, the same ones on every run: those whose key has the smallest hashes."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)
