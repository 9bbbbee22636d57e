"""Near-duplicate review texts with MinHash locality-sensitive hashing.

A text's shingles are its consecutive lower-cased word triples (or its words
when it has fewer than three).  Reviews with identical shingle sets are
grouped first, so a spam text copied thousands of times is hashed once.
Each distinct set gets a MinHash signature of ``BANDS * ROWS`` hashes; sets
that agree on all rows of any band become candidates, and every candidate
pair gets its exact Jaccard index.  With 16 bands of 4 rows a pair of
similarity 0.9 is a candidate with probability above 0.9999, and 0.7 with
0.98.  All hashing is built-in column functions, so signatures are computed
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize

BANDS = 16
ROWS = 4
MIN_SIMILARITY = 0.7
_SEP = "\u0001"


def shingles(text: Column) -> Column:
    """The set of word triples of a text (its words if fewer than three).

    Triples are built by zipping three shifted slices of the word list, so
    the word list is computed a fixed number of times per text rather than
    once per word.
    """
    words = F.array_remove(F.split(F.lower(text), r"(?U)\s+"), "")
    n = F.size(words)
    m = F.greatest(n - 2, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, m), F.slice(words, 2, m), lambda a, b: F.concat_ws(_SEP, a, b))
    triples = F.zip_with(pairs, F.slice(words, 3, m), lambda ab, c: F.concat_ws(_SEP, ab, c))
    return F.array_sort(F.array_distinct(F.when(n < 3, words).otherwise(triples)))


# MinHash family: h_k(x) = (A_k * x + B_k) mod P over a 31-bit hash x of the
# shingle, with P the Mersenne prime 2**31 - 1 and A_k, B_k drawn from a
# fixed seed, so signatures are the same in every run.
PRIME = (1 << 31) - 1
_rng = __import__("random").Random(20240101)
COEFFICIENTS = [(_rng.randrange(1, PRIME), _rng.randrange(0, PRIME)) for _ in range(BANDS * ROWS)]


def signatures(sets: DataFrame) -> DataFrame:
    """MinHash signature of each shingle set: ``set_id`` and ``m0 .. m63``.

    One row per shingle carries a 31-bit hash; the 64 minima are plain
    ``min`` aggregates of integer arithmetic, so they run in generated code
    and combine on the map side.
    """
    x = sets.select("set_id", F.explode("sh").alias("s")).select(
        "set_id", F.pmod(F.xxhash64("s"), F.lit(PRIME)).alias("x")
    )
    mins = [F.min(F.pmod(F.col("x") * a + b, F.lit(PRIME))).alias(f"m{k}") for k, (a, b) in enumerate(COEFFICIENTS)]
    return x.groupBy("set_id").agg(*mins)


def band_keys(sig: DataFrame) -> DataFrame:
    """One row per set and band: the hash of the band's rows of the signature."""
    bands = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.xxhash64(*[F.col(f"m{i * ROWS + r}") for r in range(ROWS)]).alias("bucket"))
            for i in range(BANDS)
        ]
    )
    return sig.select("set_id", F.explode(bands).alias("k")).select("set_id", "k.band", "k.bucket")


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_reviews(fact_reviews: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs ``review_id_a < review_id_b`` whose texts have Jaccard similarity >= ``min_similarity``.

    Shingles and signatures are stored, since they cost much more to compute than to read again.
    """
    texts = fact_reviews.filter(F.col("review_text").rlike(r"(?U)\S")).select(
        "review_id", shingles(F.col("review_text")).alias("sh")
    )
    texts = materialize(texts.withColumn("set_id", F.md5(F.to_json(F.col("sh")))), "review-shingles")
    sets = materialize(texts.groupBy("set_id").agg(F.first("sh").alias("sh")), "shingle-sets")
    banded = materialize(band_keys(signatures(sets)), "shingle-bands")
    a = banded.select(F.col("set_id").alias("a"), "band", "bucket")
    b = banded.select(F.col("set_id").alias("b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    sh_a = sets.select(F.col("set_id").alias("a"), F.col("sh").alias("sa"))
    sh_b = sets.select(F.col("set_id").alias("b"), F.col("sh").alias("sb"))
    scored = cand.join(sh_a, "a").join(sh_b, "b").select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
    close = scored.filter(F.col("similarity") >= min_similarity)
    # Reviews of two close sets pair up, and reviews sharing one set are identical (similarity 1).
    ra = texts.select(F.col("set_id").alias("a"), F.col("review_id").alias("ra"))
    rb = texts.select(F.col("set_id").alias("b"), F.col("review_id").alias("rb"))
    across = close.join(ra, "a").join(rb, "b").select("ra", "rb", "similarity")
    same = ra.join(rb.withColumnRenamed("b", "a"), "a").filter(F.col("ra") < F.col("rb")).select(
        "ra", "rb", F.lit(1.0).alias("similarity")
    )
    pairs = across.unionByName(same)
    return pairs.select(
        F.least("ra", "rb").alias("review_id_a"), F.greatest("ra", "rb").alias("review_id_b"), "similarity"
    )
