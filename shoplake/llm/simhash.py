"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit set where more than half of the hashes of the text's
3-word shingles do.  Documents are linked if their fingerprints differ in two
bits or fewer, and make one component if links lead from one to the other.

Pairs are found at anchor points.  The anchors are the words of a covering
code: the perfect Hamming code on bits 1 to 63, with bit 0 left free.  Its
covering radius is one, so every fingerprint is one bit away from an anchor or
is one itself.  Two linked fingerprints have a point midway, at most one bit
from either, and that point is within the covering radius of an anchor.  Each
fingerprint is therefore copied to every anchor within the radius plus its half
of the threshold, 33 at most, and is compared with the others there.

At most 2081 different fingerprints can meet at one anchor, whatever the
corpus holds, and an anchor yields links that span its groups, never all pairs.
Equal fingerprints are folded into one before the search.

Results for odd rows: a NULL text and one without words have fingerprint zero,
which is linked like any other; repeated rows get equal results; an empty table
gives an empty result.  Other columns than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2  # the anchors' reach fits this threshold
PIECE = 1 << 16  # shingles looked at together, so that a long text needs little memory


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; words are what ASCII white space separates."""
    words = (text or b"").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(size, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, len(first), PIECE):
        spans = zip(first[lo : lo + PIECE], last[lo : lo + PIECE], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``f``, the fingerprint's 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "f"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("t"))
    return rows.mapInArrow(run, "doc_id long, f long")


def _syndrome(f: str) -> Column:
    """The bit (1 to 63) to flip to reach the nearest anchor; 0 at an anchor.

    It is the exclusive or of the numbers of all set bits, one binary digit
    at a time: the parity of the bits whose number has that digit.
    """
    total = F.lit(0)
    for digit in range(6):
        mask = sum(1 << bit for bit in range(1, 64) if bit >> digit & 1)
        signed = mask - (1 << 64) if mask >> 63 else mask
        odd = F.bit_count(F.col(f).bitwiseAND(F.lit(signed))) % 2
        total = total + odd * (1 << digit)
    return total.cast("int")


def _at_anchors(distinct: DataFrame) -> DataFrame:
    """Each fingerprint ``f`` with every ``anchor`` that its neighbours, one bit away, have."""
    rows = distinct.select("f", _syndrome("f").alias("s"))
    nearest = F.expr("f ^ if(s = 0, 0L, shiftleft(1L, s))")
    # Flipping bit i moves the nearest anchor to where bits i and i ^ s differ.
    others = F.expr("transform(filter(sequence(1, 63), i -> i < (i ^ s)), i -> f ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ s))")
    rows = rows.select("f", nearest.alias("home"), others.alias("others"))
    anchors = F.concat(F.array(F.col("home"), F.col("home").bitwiseXOR(F.lit(1))), "others")
    return rows.select("f", F.explode(anchors).alias("anchor"))


def spanning_links(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links between members at most ``max_bits`` apart, just enough to keep what they connect."""
    bits, links = members.view(np.uint64), []
    left = np.arange(len(members))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = np.bitwise_count(bits[left] ^ bits[i]) <= max_bits
            links += [(int(members[i]), int(members[j])) for j in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints ``f`` that connect all linked ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            ends = np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))
            values = groups.flatten().to_numpy()
            links = [x for g in np.split(values, ends[:-1]) for x in spanning_links(g)]
            a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = _at_anchors(distinct).groupBy("anchor").agg(F.collect_list("f").alias("members")).filter(F.size("members") > 1)
    return met.select("members").mapInArrow(run, "a long, b long").distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``f`` and ``component_id``, the least ``doc_id`` that links lead to, of each document."""
    rows = materialize(fingerprints(docs), "fingerprints")
    least = materialize(rows.groupBy("f").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(least.select("f"))).withColumnRenamed("node", "f")
    joined = least.join(parts, "f", "left").select("f", "least", F.coalesce("component", "f").alias("component"))
    ids = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(joined.join(ids, "component").select("f", "component_id"), "f").select("doc_id", "f", "component_id")


def fingerprint_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint, as 16 hexadecimal digits, and the component of every document of the corpus."""
    found = simhash_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
