"""Hard negatives against the sorted scores of all rows.

All vectors and labels are made up for the tests.
"""

import math
import random

from pyspark.sql import functions as F

from shoplake.llm import hard_negatives
from shoplake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int"


def by_sorting(rows, every):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for anchor in [i for i in rows if i % every == 0]:
        label, v = rows[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, (other, w) in rows.items() if i != anchor)
        for top, positive, _ in [r for r in ranked if r[2]][:5]:
            inside = [r for r in ranked if not r[2] and 50 * -top <= 100 * -r[0] <= 95 * -top][:3]
            out += [(anchor, positive, k + 1, i, -top, -score) for k, (score, i, _) in enumerate(inside)]
    return sorted(out)


def test_equal_to_sorting_all_rows_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    # Coarse components give many equal scores; half of the rows have one label.
    rows = []
    for i in range(500):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        rows.append((i, [round(4 * (c + rng.gauss(0, 0.2))) / 4 for c in centres[label]], label))
    expected = by_sorting(rows, 10)
    nan, inf = float("nan"), float("inf")
    odd = [(None, rows[0][1], 0), (1000, None, 0), (1010, rows[0][1], None), (1020, [nan] * 12, 0), (1030, [inf] * 12, 0), (1040, [None] * 12, 0)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:50]], SCHEMA)
    assert sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == expected
    assert len(expected) > 200


def test_short_vectors_and_tables_without_anchors(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.75, 0.0, 5.0], 2), (3, [], 2)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(df, F.col("vec_id") == 9).count() == 0
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
