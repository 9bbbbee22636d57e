"""Running totals over a sorted table that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize


def running_totals(
    df: DataFrame, values: Sequence[str], order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before_<value>``: the sum of ``value`` over all earlier rows of the same ``by`` keys.

    The rows are dealt out in sorted runs, one for each partition, so a hot key
    spreads over many of them.  Each run's total comes first; the totals of the
    earlier runs (at most one row for each run and key) are then added to the
    totals within a run.  NULL keys form a group of their own; rows that tie in
    ``order`` follow one another in any order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*by, *order).withColumn("_run", F.spark_partition_id())
    runs = materialize(ranged, "sorted-runs")
    earlier = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy(*by, "_run").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    totals = totals.select(
        F.col("_run").alias("_of_run"),
        *[F.col(c).alias(f"_of_{c}") for c in by],
        *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_earlier_{v}") for v in values],
    )
    same = F.col("_run") == F.col("_of_run")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    within = Window.partitionBy(*by, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return runs.join(totals, same).select(
        *df.columns,
        *[
            (F.col(f"_earlier_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"before_{v}")
            for v in values
        ],
    )
