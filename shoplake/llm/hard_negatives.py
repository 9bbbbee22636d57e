"""Hard negatives for contrastive training, by a vertical scan of the dimensions.

For each anchor vector, its positives are the rows of the same label with the
highest scores.  The hard negatives of a positive are the best rows of other
labels whose scores are within a window below the positive's.  A score is the
exact inner product of vectors of whole numbers.

Rows are stored by column: one array for each dimension.  For an anchor, the
dimensions are read in descending order of its own components' magnitudes.  What
the unread dimensions can still add lies between bounds that follow from their
least and greatest values, so after each step rows that can no longer count
leave the bitmap of candidates.  The scan ends with the exact scores of what is
left; nothing is approximate.

Anchors and rows are dealt by the hash of their ids into blocks of bounded size,
and every block of anchors meets every block of rows in a task of its own: first
for the positives, then for the windows that these define.  A frequent label has
no task of its own.  Each block returns a few rows for each anchor at most.

Results for odd rows: rows with a NULL id, label or vector, or with a NULL or
non-finite component take no part; of rows with the same id one takes part; a
shorter vector counts as if zeros followed; ties go to the smaller id; without
anchors or positives the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)  # percent of the positive's score
ANCHOR_BLOCK = 512
ROW_BLOCK = 8192
STEP = 8  # dimensions read between two looks at the bounds


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``v``, the components times ``scale`` rounded down, of the rows that take part."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(finite)
    found = found.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
    return found.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each dimension; vectors that end early are continued by zeros."""
    sizes = np.array([len(v) for v in vectors])
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = pa.chunked_array(vectors.chunks, vectors.type).combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def vertical_scan(
    anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, may_count: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that are left after all dimensions, with their exact scores.

    ``may_count`` gets the least and the greatest score that each row can still
    have and says which rows stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.stack([weights * columns[order].min(axis=1), weights * columns[order].max(axis=1)])
    unread = np.zeros((2, len(order) + 1), dtype=np.int64)
    unread[0, :-1] = np.cumsum(ends.min(axis=0)[::-1])[::-1]
    unread[1, :-1] = np.cumsum(ends.max(axis=0)[::-1])[::-1]
    scores = np.zeros(len(rows), dtype=np.int64)
    for lo in range(0, len(order), STEP):
        if not len(rows):
            break
        for d, weight in zip(order[lo : lo + STEP], weights[lo : lo + STEP], strict=True):
            scores += weight * columns[d, rows]
        at = min(lo + STEP, len(order))
        candidates = may_count(scores + unread[0, at], scores + unread[1, at])
        rows, scores = rows[candidates], scores[candidates]
    return rows, scores


def _highest(values: np.ndarray, k: int) -> int | None:
    """The k-th highest value; None if there are fewer."""
    return None if len(values) < k else int(np.partition(values, len(values) - k)[len(values) - k])


def best_rows(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Ids and scores of the ``k`` rows with the highest scores."""

    def may_count(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        bar = _highest(low, k)
        return np.ones(len(low), dtype=bool) if bar is None else high >= bar

    rows, scores = vertical_scan(anchor, columns, rows, may_count)
    top = np.lexsort((ids[rows], -scores))[:k]
    return list(zip(ids[rows[top]].tolist(), scores[top].tolist(), strict=True))


def best_in_windows(
    anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, ids: np.ndarray, tops: list[int], window: tuple[int, int], k: int
) -> list[tuple[int, int, int]]:
    """For each score in ``tops``, the ``k`` best rows within the window below it: top, id and score."""
    least, most = window

    def may_count(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        out = np.zeros(len(low), dtype=bool)
        for top in tops:
            surely = (100 * low >= least * top) & (100 * high <= most * top)
            possible = (100 * high >= least * top) & (100 * low <= most * top)
            bar = _highest(low[surely], k)
            out |= possible if bar is None else possible & (high >= bar)
        return out

    rows, scores = vertical_scan(anchor, columns, rows, may_count)
    found = []
    for top in tops:
        inside = np.flatnonzero((100 * scores >= least * top) & (100 * scores <= most * top))
        best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
        found += [(top, int(ids[rows[i]]), int(scores[i])) for i in best]
    return found


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Number the block ``own`` of each row and repeat the row for every block of the ``other`` side."""
    numbered = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _blocks_meet(anchors: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """The rows of numbers that ``task`` returns for every block of anchors with every block of rows."""
    names = [c.split()[0] for c in schema.split(", ")]
    a, r = max(1, -(-anchors.count() // ANCHOR_BLOCK)), max(1, -(-rows.count() // ROW_BLOCK))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = task(left, right) if left.num_rows and right.num_rows else []
        return pa.table(dict(zip(names, np.array(found, dtype=np.int64).reshape(-1, len(names)).T, strict=True)))

    groups = _dealt(anchors, "_a", a, "_r", r).groupBy("_a", "_r")
    return groups.cogroup(_dealt(rows, "_r", r, "_a", a).groupBy("_a", "_r")).applyInArrow(run, schema)


def _opened(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' vectors, and the rows' columns, ids and labels."""
    width = max(max(len(v) for v in t["v"]) for t in (left, right))
    ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
    return _matrix(left["v"], width).T, _matrix(right["v"], width), ids, labels


def _positives(k: int) -> Callable[[pa.Table, pa.Table], list[tuple]]:
    def task(left: pa.Table, right: pa.Table) -> list[tuple]:
        vectors, columns, ids, labels = _opened(left, right)
        found = []
        for anchor, label, vector in zip(left["id"].to_pylist(), left["label"].to_pylist(), vectors, strict=True):
            rows = np.flatnonzero((labels == label) & (ids != anchor))
            found += [(anchor, *best) for best in best_rows(vector, columns, rows, ids, k)]
        return found

    return task


def _negatives(k: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], list[tuple]]:
    def task(left: pa.Table, right: pa.Table) -> list[tuple]:
        vectors, columns, ids, labels = _opened(left, right)
        found = []
        for anchor, label, tops, vector in zip(*(left[c].to_pylist() for c in ("id", "label", "tops")), vectors, strict=True):
            rows = np.flatnonzero(labels != label)
            found += [(anchor, *best) for best in best_in_windows(vector, columns, rows, ids, tops, window, k)]
        return found

    return task


def _ranked(rows: DataFrame, by: list[str], score: str, id_: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(id_))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """Hard negatives of each anchor and positive among rows of ``vec_id``, ``embedding`` and ``label``.

    ``is_anchor`` is a condition on ``vec_id``.  Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Scores are 64-bit numbers.
    """
    chosen = rows.select("vec_id", "embedding", "label", is_anchor.alias("_anchor"))
    ids = chosen.filter("_anchor").select(F.col("vec_id").cast("long").alias("id")).distinct()
    vectors = materialize(whole_vectors(chosen), "vectors")
    anchors = materialize(vectors.join(ids, "id", "left_semi"), "anchors")
    near = _blocks_meet(anchors, vectors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = materialize(_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    tops = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    hard = _blocks_meet(anchors.join(tops, "id"), vectors, _negatives(negatives, window), schema)
    hard = _ranked(hard, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
