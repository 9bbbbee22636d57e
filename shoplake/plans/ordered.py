"""Ordered computations within a group that stay split when one group is huge.

A window over ``partitionBy(user_id)`` sends all of a user's rows to one task,
and one account may hold a large share of all sessions.  These helpers split
each group into day buckets: the window runs per ``(group, day)``, and what a
bucket needs from earlier or later buckets comes from a per-bucket summary
(one row per group and day, bounded by the calendar), ordered in a second,
small window.  Results equal a single window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _with_bucket(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(F.col(ts_col)))


def previous_and_next(
    df: DataFrame, group: Sequence[str], ts_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_ts`` and ``next_ts``: ``ts_col`` of the neighbouring rows of the group.

    Rows are ordered by ``ts_col`` then ``tiebreak``; the first row has NULL
    ``prev_ts`` and the last NULL ``next_ts``.  Rows with NULL ``ts_col`` are
    not ordered and get NULL neighbours.
    """
    g = list(group)
    order = [F.col(ts_col), *[F.col(c) for c in tiebreak]]
    dated = _with_bucket(df.filter(F.col(ts_col).isNotNull()), ts_col)
    w = Window.partitionBy(*g, BUCKET).orderBy(*order)
    inner = dated.withColumn("_p", F.lag(ts_col).over(w)).withColumn("_n", F.lead(ts_col).over(w))
    summary = dated.groupBy(*g, BUCKET).agg(F.min(ts_col).alias("_min"), F.max(ts_col).alias("_max"))
    ws = Window.partitionBy(*g).orderBy(BUCKET)
    summary = summary.select(
        *g,
        BUCKET,
        F.lag("_max").over(ws).alias("_bp"),
        F.lead("_min").over(ws).alias("_bn"),
    )
    out = inner.join(summary, [*g, BUCKET], "left")
    out = out.withColumn("prev_ts", F.coalesce("_p", "_bp")).withColumn("next_ts", F.coalesce("_n", "_bn"))
    out = out.drop("_p", "_n", "_bp", "_bn", BUCKET)
    nulls = df.filter(F.col(ts_col).isNull()).withColumn("prev_ts", F.lit(None).cast("timestamp"))
    nulls = nulls.withColumn("next_ts", F.lit(None).cast("timestamp"))
    return out.unionByName(nulls)


def count_before(
    df: DataFrame,
    group: Sequence[str],
    ts_col: str,
    order: Sequence[str],
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: rows of the same group strictly before each row in ``order``.

    ``order`` starts with ``ts_col``; the day bucket of ``ts_col`` keeps the
    order consistent across buckets.  Equivalent to ``row_number() - 1`` over
    the whole group.
    """
    g = list(group)
    dated = _with_bucket(df, ts_col)
    w = Window.partitionBy(*g, BUCKET).orderBy(*[F.col(c) for c in order])
    inner = dated.withColumn("_r", F.row_number().over(w) - 1)
    summary = dated.groupBy(*g, BUCKET).agg(F.count(F.lit(1)).alias("_c"))
    ws = Window.partitionBy(*g).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_c").over(ws), F.lit(0))).drop("_c")
    out = inner.join(summary, [*g, BUCKET], "left")
    return out.withColumn(out_col, (F.col("_r") + F.col("_off")).cast("long")).drop("_r", "_off", BUCKET)


def count_at_or_before(
    points: DataFrame,
    marks: DataFrame,
    group: Sequence[str],
    point_ts: str,
    mark_ts: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` to ``points``: marks of the same group with ``mark_ts <= point_ts``.

    Marks and points are merged into one time-ordered stream per group and
    day bucket (marks sorted first at equal times), counted with a running
    sum, and offset by the marks of earlier buckets.  ``points`` must not
    have NULL ``point_ts``.
    """
    g = list(group)
    row_type = points.select(F.struct(*points.columns).alias("_row")).schema["_row"].dataType
    m = marks.select(
        *g, F.col(mark_ts).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(row_type).alias("_row")
    )
    pts = points.select(*g, F.col(point_ts).alias("_t"), F.lit(1).alias("_kind"), F.struct(*points.columns).alias("_row"))
    stream = _with_bucket(m.unionByName(pts), "_t")
    w = Window.partitionBy(*g, BUCKET).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    run = stream.withColumn("_run", F.sum(1 - F.col("_kind")).over(w))
    per_bucket = stream.groupBy(*g, BUCKET).agg(F.sum(1 - F.col("_kind")).alias("_c"))
    ws = Window.partitionBy(*g).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offs = per_bucket.withColumn("_off", F.coalesce(F.sum("_c").over(ws), F.lit(0))).drop("_c")
    counted = run.filter("_kind = 1").join(offs, [*g, BUCKET], "left")
    return counted.select("_row.*", (F.col("_run") + F.col("_off")).cast("long").alias(out_col))
