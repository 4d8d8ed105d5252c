"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes.

A word is a run of characters other than space and the five ASCII control
spaces (tab to carriage return).  Texts are cut into words and hashed for a
whole batch at once; no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text handled at once; the arrays made for them take about 30 times as much.
PIECE = 1 << 21
_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins and ends; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def find_words(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the number of words before it (and in all)."""
    inside = np.zeros(len(raw) + 1, bool)
    np.logical_not(SPACES[raw], out=inside[:-1])
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(raw))]  # a word never runs over the edge of a row
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, rows)


def hash_words(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over random byte values, then mixed."""
    global _powers
    out = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + PIECE, "right")))
        begin, sizes = first[at], last[at:to] - first[at:to]
        if sizes.max() > len(_powers):
            _powers = np.full(2 * sizes.max() + 1, _BASE, np.uint64)
            _powers[0] = 1
            np.cumprod(_powers, out=_powers)
        span = raw[begin : last[to - 1]]
        place = np.ones(len(span), np.int64)  # of each byte in its word
        starts = first[at:to] - begin
        place[starts[1:]] = 1 - np.diff(starts)
        place[0] = 0
        values = _BYTE_VALUES[span] * _powers.take(np.cumsum(place), mode="clip")
        values[SPACES[span]] = 0
        out[at:to] = np.add.reduceat(values, starts) + sizes.astype(np.uint64)
        at = to
    return mix(out)
