"""SimHash fingerprints against Spark's own hash function, components against all pairs.

All texts are made up for the tests.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.simhash import _at_anchors, fingerprint_links, fingerprints, simhash_components


def test_fingerprints_equal_a_count_of_bits_in_sql(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("Aa bB Ä été \n".split(" ")) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("doc_id", F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), "").alias("w")).filter("size(w) > 0")
    runs = F.expr("if(size(w) < 3, array(array_join(w, ' ')), transform(sequence(1, greatest(1, size(w) - 2)), i -> array_join(slice(w, i, 3), ' ')))")
    hashes = words.select("doc_id", F.explode(runs).alias("s")).select("doc_id", F.xxhash64("s").alias("h"))
    bits = hashes.groupBy("doc_id").agg(F.count("*").alias("n"), *[F.sum(F.expr(f"shiftright(h, {i}) & 1")).alias(f"b{i}") for i in range(64)])
    expected = {r.doc_id: sum(1 << i for i in range(64) if 2 * r[f"b{i}"] > r.n) for r in bits.collect()}
    got = {r.doc_id: r.f % (1 << 64) for r in fingerprints(docs).collect()}
    assert got == {i: expected.get(i, 0) for i in range(60)}


def test_any_two_close_fingerprints_meet_at_an_anchor(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        f = rng.getrandbits(64) if i % 3 else 0
        near = f
        for bit in rng.sample(range(64), rng.randrange(1, 3)):
            near ^= 1 << bit
        rows += [(i, int(np.uint64(x).view(np.int64))) for x in (f, near)]
    pairs = spark.createDataFrame(rows, "pair int, f long")
    at = _at_anchors(pairs.select("f").distinct())
    assert at.groupBy("f").count().agg(F.max("count")).first()[0] <= 33
    met = pairs.join(at, "f").groupBy("pair", "anchor").agg(F.count_distinct("f").alias("n")).filter("n = 2")
    assert met.select("pair").distinct().count() == 300


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    found = [0, (1 << 64) - 1]
    for _ in range(6):  # dense groups, of which some touch
        seed = rng.choice(found)
        for _ in range(150):
            f = seed
            for bit in rng.sample(range(64), rng.randrange(4)):
                f ^= 1 << bit
            found.append(f)
    values = np.unique(np.array(found, np.uint64))
    group = list(range(len(values)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2):
            a, b = root(i), root(int(j))
            group[max(a, b)] = min(a, b)
    own = {int(v): root(i) for i, v in enumerate(values.view(np.int64))}
    links = fingerprint_links(spark.createDataFrame([(f,) for f in own], "f long")).collect()
    assert all(bin((a ^ b) % (1 << 64)).count("1") <= 2 for a, b in links)
    group = list(range(len(values)))
    index = {int(v): i for i, v in enumerate(values.view(np.int64))}
    for a, b in links:
        a, b = root(index[a]), root(index[b])
        group[max(a, b)] = min(a, b)
    assert {f: root(i) for f, i in index.items()} == own


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(7, text, 1), (3, text + " more", 1), (9, None, 1), (8, "", 1), (5, "other words", 1), (5, "other words", 1), (6, "x " * 200000, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, f int")
    got = sorted((r.doc_id, r.component_id) for r in simhash_components(docs).collect())
    assert got == [(3, 3), (5, 5), (5, 5), (6, 6), (7, 3), (8, 8), (9, 8)]
    assert simhash_components(docs.limit(0)).count() == 0
