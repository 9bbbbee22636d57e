"""Word-aligned packing of integers: Simple-8b.

Each 64-bit word starts with a 4-bit selector that says how many values share
the other 60 bits and how wide they are, from 60 values of one bit to one of
60.  Selector 0 is an escape for a value of 2**60 or more: the word then holds
the value's place in a separate list.

Values are packed in blocks of a fixed number of values, and the first word of
each block is recorded.  Packing runs over all blocks in step, one word of each
at a time, and any block can be unpacked alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
TOGETHER = 256  # blocks that are packed or unpacked in step; bounds the memory

WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
_LIMITS = np.uint64(1) << WIDTHS.astype(np.uint64)
_ESCAPE = len(WIDTHS)
_TAKES = np.append(COUNTS, 1)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each value, the packing that takes the most values from there on, by block."""
    blocks = -(-len(values) // BLOCK)
    need = np.full((blocks, BLOCK + 64), 255, dtype=np.uint8)  # nothing fits beyond the end
    flat = np.full(blocks * BLOCK, 255, dtype=np.uint8)
    flat[: len(values)] = np.searchsorted(_LIMITS, values, side="right")
    need[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest = {1: need}
    for n in (1, 2, 4, 8, 16):
        w = widest[n].copy()
        np.maximum(w[:, :-n], widest[n][:, n:], out=w[:, :-n])
        widest[2 * n] = w
    best = np.full((blocks, BLOCK), _ESCAPE, dtype=np.uint8)
    for s in range(len(WIDTHS) - 1, -1, -1):
        n = int(COUNTS[s])
        half = 1 << (n.bit_length() - 1)
        top = np.maximum(widest[half][:, :BLOCK], widest[half][:, n - half : n - half + BLOCK])
        best[top <= s] = s
    return best


def _pack_some(values: np.ndarray, escaped: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    best = _selectors(values)
    blocks = len(best)
    ends = np.minimum(BLOCK, len(values) - np.arange(blocks) * BLOCK)
    at, index = np.zeros(blocks, dtype=np.int64), np.arange(blocks)
    places, owners = [], []
    while len(index):
        places.append(index * BLOCK + at[index])
        owners.append(index)
        at[index] += _TAKES[best[index, at[index]]]
        index = index[at[index] < ends[index]]
    owner, place = np.concatenate(owners), np.concatenate(places)
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order]
    chosen = best.reshape(-1)[place]
    words = np.zeros(len(place), dtype=np.uint64)
    for s, (n, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        rows = np.flatnonzero(chosen == s)
        for k in range(int(n)):
            words[rows] |= values[place[rows] + k] << np.uint64(k * int(width))
        words[rows] |= np.uint64(s + 1) << np.uint64(60)
    wide = np.flatnonzero(chosen == _ESCAPE)
    words[wide] = np.arange(escaped, escaped + len(wide), dtype=np.uint64)
    return words, np.searchsorted(owner, np.arange(blocks)), values[place[wide]]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the first word of each block, and the escaped values."""
    words, firsts, wide = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lo in range(0, len(values), BLOCK * TOGETHER):
        w, f, e = _pack_some(values[lo : lo + BLOCK * TOGETHER].astype(np.uint64), sum(map(len, wide)))
        firsts.append(f + sum(map(len, words)))
        words.append(w)
        wide.append(e)
    return np.concatenate(words), np.concatenate(firsts), np.concatenate(wide)


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64) - 1
    selector[selector < 0] = _ESCAPE
    ends = np.cumsum(_TAKES[selector])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s, (n, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        rows = np.flatnonzero(selector == s)
        first, mask = ends[rows] - n, np.uint64((1 << int(width)) - 1)
        for k in range(int(n)):
            out[first + k] = (words[rows] >> np.uint64(k * int(width))) & mask
    rows = np.flatnonzero(selector == _ESCAPE)
    out[ends[rows] - 1] = escaped[words[rows].astype(np.int64)]
    return out


def unpack_blocks(words: np.ndarray, firsts: np.ndarray, escaped: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """The values of blocks ``lo`` to ``hi`` (excluded), a bounded number of blocks at a time."""
    bounds = np.append(firsts, len(words))
    parts = [
        unpack(words[bounds[b] : bounds[min(b + TOGETHER, hi)]], escaped) for b in range(lo, hi, TOGETHER)
    ]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
