"""Graph and similarity jobs against brute-force versions on rows built here.

Review texts are made up for the tests.
"""

import itertools
import random

from pyspark.sql import functions as F

from shoplake.plans import graph, similarity


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"u{rng.randrange(60):02d}", f"p{rng.randrange(40):02d}") for _ in range(70)]
    edges += [("u_hot", f"p{i:02d}") for i in range(0, 40, 9)]
    df = spark.createDataFrame(edges, "user_id string, product_id string")
    got = {r.user_id: (r.component, r.component_users, r.component_products)
           for r in graph.user_product_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, p in edges:
        parent[find(("u", u))] = find(("p", p))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        users = sorted(n[1] for n in members if n[0] == "u")
        prods = [n for n in members if n[0] == "p"]
        for u in users:
            assert got[u] == (users[0], len(users), len(prods))


def test_pagerank_sums_to_one_and_orders_hubs(spark):
    sessions = spark.createDataFrame(
        [(["/a", "/b", "/c"],), (["/a", "/c"],), (["/b", "/c", "/c", None],), (["/d"],)], "pages_visited array<string>"
    )
    nodes, edges = graph.page_transitions(sessions)
    ranks = {r.page: r.rank for r in graph.pagerank(nodes, edges).collect()}
    assert set(ranks) == {"/a", "/b", "/c", "/d"}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert ranks["/c"] > ranks["/b"] > ranks["/a"]


def _counting(spark, given):
    """The rows of ``given`` and the number of them that queries have read so far."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return given.mapInArrow(counted, given.schema), read


def test_pagerank_reads_the_sessions_once_for_pages_and_once_for_moves(spark):
    given = spark.createDataFrame([(["/a", "/b", "/c"],), (["/c", "/b"],), (["/b", "/c", "/d"],)], "pages_visited array<string>")
    sessions, read = _counting(spark, given)
    nodes, edges = graph.page_transitions(sessions)
    assert graph.pagerank(nodes, edges).count() == 4
    assert read.value == 2 * given.count()


def test_near_duplicates_read_the_reviews_once(spark):
    texts = ["the quick brown fox jumps over the lazy dog today", "something else is written here for once", "good"]
    given = spark.createDataFrame([(f"r{i}", texts[i % 3]) for i in range(5)], "review_id string, review_text string")
    reviews, read = _counting(spark, given)
    pairs = {(r.review_id_a, r.review_id_b, r.similarity) for r in similarity.near_duplicate_reviews(reviews).collect()}
    assert pairs == {("r0", "r3", 1.0), ("r1", "r4", 1.0)}
    assert read.value == given.count()


def _shingles(text):
    w = text.lower().split()
    return set(w) if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_recall_and_precision(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(40):
        base = [rng.choice(vocab) for _ in range(40)]
        texts.append((f"r{i:03d}a", " ".join(base)))
        near = list(base)
        near[rng.randrange(40)] = "changed"
        texts.append((f"r{i:03d}b", " ".join(near)))
    texts += [("r900", "Same words here"), ("r901", "same   WORDS here"), ("r902", "   "), ("r903", None)]
    df = spark.createDataFrame(texts, "review_id string, review_text string")
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in similarity.near_duplicate_reviews(df).collect()}
    valid = [(i, _shingles(t)) for i, t in texts if t and t.strip()]
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(valid, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            truth[tuple(sorted((a, b)))] = j
    high = [k for k, v in truth.items() if v >= 0.9]
    assert high and sum(k in got for k in high) >= 0.9 * len(high)
    assert all(v >= 0.7 for v in got.values())
    assert all(abs(truth[k] - v) < 1e-12 for k, v in got.items())
    assert df.filter(F.col("review_id") == "r902").count() == 1
