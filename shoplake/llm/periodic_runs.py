"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are
identical, and no neighbouring word continues it.  Runs are found from a text's
suffixes, united in descending order of their longest common prefix (LCP):

* Suffixes that share a prefix of ``c`` words form a class, held as an ordered
  set of their positions.  Kruskal's algorithm on the links between neighbours
  in the suffix order unites two classes at the length that they share.
* Where two positions become neighbours in such a set and are at most ``c``
  words apart, their distance is the smallest period of a run that ends ``c``
  words after the later one.  It starts at the earlier one unless the word
  before continues it; then another pair of positions gives the whole run.

Only words whose next few words occur again in the same text can start a run
that is long enough, so the others are left out before suffixes are sorted.
Texts are independent of one another and never cut; a task holds one slice of
an Arrow batch at a time, so its memory follows the longest text.

Results for odd rows: a NULL or blank text has no words and no runs; repeated
rows are handled each on its own; an empty table gives an empty result.  Other
columns than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.word_hashes import mix

SLICE = 256  # texts looked at together
MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbers(dict):
    """Numbers things in the order in which they are first looked up."""

    def __missing__(self, key: object) -> int:
        self[key] = n = len(self)
        return n


def _repeated(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each place on occur elsewhere in the same text."""
    found = np.zeros(len(words), dtype=bool)
    n = len(words) - size + 1
    if n < 2:
        return found
    key = mix(text[:n].astype(np.uint64))
    for k in range(size):
        key = mix(key + words[k : n + k].astype(np.uint64))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    found[:n] &= text[:n] == text[size - 1 :]
    return found


def _suffix_links(words: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of the suffixes at ``starts``, with the words that they share."""
    n = len(words)
    ranks = []  # of the first 1, 2, 4, ... words of each suffix; 0 stands behind the last word
    key = text * (int(words.max()) + 1) + words
    while True:
        values, rank = np.unique(key, return_inverse=True)
        ranks.append(np.append(rank + 1, 0))
        if len(values) == n:
            break
        after = np.minimum(np.arange(n) + (1 << (len(ranks) - 1)), n)
        key = ranks[-1][:-1] * (n + 1) + ranks[-1][after]
    order = np.argsort(ranks[-1][starts])
    a, b = starts[order[:-1]], starts[order[1:]]
    shared = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(ranks))):
        rank = ranks[level]
        shared += (rank[a + shared] == rank[b + shared]).astype(np.int64) << level
    return order[:-1], order[1:], shared


def find_runs(
    words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of the runs in numbered words, in order of start and period.

    ``text`` numbers the text that each word belongs to; no run leaves its text.
    A run has ``min_words`` words and ``min_repeats`` (2 or more) periods at least.
    """
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    begins = _repeated(words, text, least)
    if not begins.any():
        return []
    # The first word that two suffixes do not share lies at most ``least`` words behind such a place.
    needed = begins.copy()
    for k in range(1, least + 1):
        needed[k:] |= begins[:-k]
    where = np.flatnonzero(needed)
    starts = np.flatnonzero(begins[where])
    first, second, shared = _suffix_links(words[where], text[where], starts)
    place = where[starts].tolist()
    order = np.argsort(-shared, kind="stable")
    order = order[shared[order] >= least]
    held = [[i] for i in range(len(place))]  # the ordered set that each position is in
    found = []
    for a, b, common in zip(first[order].tolist(), second[order].tolist(), shared[order].tolist(), strict=True):
        big, small = held[a], held[b]
        if len(big) < len(small):
            big, small = small, big
        gaps = [bisect_left(big, i) for i in small]
        for k, (i, gap) in enumerate(zip(small, gaps, strict=True)):
            if gap and (k == 0 or gaps[k - 1] != gap):
                found.append((place[big[gap - 1]], place[i], common))
            if gap < len(big) and (k + 1 == len(gaps) or gaps[k + 1] != gap):
                found.append((place[i], place[big[gap]], common))
        if len(small) < 32:
            for i, gap in zip(reversed(small), reversed(gaps), strict=True):
                big.insert(gap, i)
        else:
            big.extend(small)
            big.sort()
        for i in small:
            held[i] = big
    if not found:
        return []
    start, other, common = np.array(found, dtype=np.int64).T
    period = other - start
    continued = (start > 0) & (words[start - 1] == words[other - 1]) & (text[start - 1] == text[start])
    runs = (common >= (min_repeats - 1) * period) & (common + period >= min_words) & ~continued
    return sorted(zip(start[runs].tolist(), (common + period)[runs].tolist(), period[runs].tolist(), strict=True))


def _described(texts: list[bytes | None], min_words: int, min_repeats: int) -> tuple[list, list, list]:
    """The number of words, the runs and the text without repeats of each text."""
    split = [(t or b"").split() for t in texts]  # bytes split at ASCII white space only
    first = np.cumsum([0] + [len(w) for w in split])
    words = np.fromiter(map(_Numbers().__getitem__, (w for t in split for w in t)), np.int64, int(first[-1]))
    text = np.repeat(np.arange(len(split)), np.diff(first))
    runs: list[list] = [[] for _ in split]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in find_runs(words, text, min_words, min_repeats):
        at = int(text[start])
        runs[at].append({"start": start - int(first[at]), "length": length, "period": period})
        steps[start + period] += 1
        steps[start + length] -= 1
    again = np.cumsum(steps[:-1]) > 0
    left = []
    for i, (own, found) in enumerate(zip(split, runs, strict=True)):
        if found:
            own = [own[k] for k in np.flatnonzero(~again[first[i] : first[i + 1]])]
        left.append(b" ".join(own))
    return [len(w) for w in split], runs, left


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of each document.

    ``runs`` are sorted by start and period and count words from 0.
    ``collapsed`` is the text with single blanks and without the words that any
    run holds after its first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE):
                part = batch.slice(lo, SLICE)
                n, runs, left = _described(part.column(1).to_pylist(), min_words, min_repeats)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(runs, _RUNS), pa.array(left, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("t"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run, with digests of all its runs and of its collapsed text.

    Of equally long runs the first counts, then the one with the shortest
    period.  ``exponent_milli`` is a thousand times the number of its periods.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("top"))
    length = -F.col("top.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        F.col("top.period").alias("period"),
        F.floor(1000 * length / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
