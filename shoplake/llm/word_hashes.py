"""Vectorised hashing of the words of an Arrow batch of texts.

A word is a run of letters, digits or non-ASCII characters; white space and
ASCII punctuation separate words.  Each word becomes one 64-bit hash, computed
from the batch's UTF-8 buffer without making a Python object per word.  The
buffer is walked in pieces, so memory follows the piece length and the number
of words, not the length of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[128:] = False
for _c in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789":
    _SEPARATOR[_c] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


_UP = _powers(_BASE, PIECE_BYTES + 1)
_DOWN = _powers(_INVERSE, PIECE_BYTES + 1)


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every ``data[start:end]`` from one running sum."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= PIECE_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word (length rows + 1).

    NULL and empty texts have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    lo, end = int(offsets[0]), int(offsets[-1])
    hashes, places = [], []
    while lo < end:
        hi = min(lo + PIECE_BYTES, end)
        while hi < end and not _SEPARATOR[raw[hi]]:
            hi += 1
        data = raw[lo:hi]
        inside = ~_SEPARATOR[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        rows = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        before[rows] = False  # a text's first word starts with the text
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[rows[rows > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        hashes.append(_hash_piece(data, starts, ends))
        places.append(starts + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mix(out + words[k : len(words) - size + 1 + k])
    return out


def rows_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each row."""
    hashes, first = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield hashes[a:b]
