"""Periodic runs against a search that tries every period at every place.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest

from shoplake.llm.periodic_runs import find_runs, periodic_runs, run_digests


def runs_by_trial(words, min_words=6, min_repeats=4):
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[k] == words[k + r] for k in range(i, i + length - r)) for r in range(1, q))
            if j > i and length >= max(min_words, min_repeats * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def some_words(rng):
    n, letters = rng.randrange(60), rng.choice([1, 2, 3, 5])
    words = [rng.randrange(letters) for _ in range(n)]
    if n and rng.random() < 0.5:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 3))
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("limits", [(6, 4), (4, 2), (2, 2), (6, 3)])
def test_runs_equal_those_found_by_trial(limits):
    rng = random.Random(3)
    for _ in range(400):
        texts = [some_words(rng) for _ in range(rng.randint(1, 4))]
        sizes = [len(t) for t in texts]
        first = np.cumsum([0, *sizes])
        got = find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), sizes), *limits)
        assert got == sorted((int(first[i]) + s, n, q) for i, t in enumerate(texts) for s, n, q in runs_by_trial(t, *limits))


def test_documents_keep_one_period_of_each_run(spark):
    rows = [
        (1, "so it  goes on and\non and on and on and on END", "x"),
        (2, None, "x"),
        (3, " \t ", "x"),
        (4, "no no no no no", "x"),  # five words are no run
        (5, "No no no no no no no", "x"),  # case counts
        (5, "No no no no no no no", "x"),
        (6, "tick\u00a0tock " * 50000, "x"),  # a no-break space does not separate words
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [
        (1, 13, [(3, 9, 2)], "so it goes on and END"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 5, [], "no no no no no"),
        (5, 7, [(1, 6, 1)], "No no"),
        (5, 7, [(1, 6, 1)], "No no"),
        (6, 50000, [(0, 50000, 1)], "tick\u00a0tock"),
    ]


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b c b c b c b c b"), (2, None)], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 7, 9, 2, 4500)
    assert second[:6] == (2, 0, None, None, None, None)
    # SHA-256 of nothing.
    assert second.runs_sha256 == second.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_digests(docs.limit(0)).count() == 0
