"""Dimensions: users, products and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import mean_of_ints
from shoplake.operators.merge import ADD, KEEP, REPLACE, upsert_accumulate


def dim_users(fact_sessions: DataFrame) -> DataFrame:
    """Per user (exact text), recomputed from session facts.

    ``first_seen`` is the earliest start, ``last_seen`` the latest end,
    ``total_sessions`` the fact rows and ``total_actions`` the summed action
    counts.  Recomputing makes a rerun give the same rows.
    """
    return fact_sessions.groupBy("user_id").agg(
        F.min("start_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("total_sessions"),
        F.sum("actions_count").cast("int").alias("total_actions"),
    )


def user_run_totals(stg_sessions: DataFrame) -> DataFrame:
    """One nightly run's contribution to the accumulating user dimension.

    Grouped from staging, as the nightly transform does: earliest start,
    latest end, staged sessions and summed action list lengths (NULL lists
    are ignored; NULL when all are NULL).
    """
    return stg_sessions.groupBy("user_id").agg(
        F.min("start_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("total_sessions"),
        F.sum(F.array_size("actions")).cast("long").alias("total_actions"),
    )


# How the accumulating merge treats each column of a stored user.
ACCUMULATE_RULES = {
    "first_seen": KEEP,
    "last_seen": REPLACE,
    "total_sessions": ADD,
    "total_actions": ADD,
}


def merge_user_totals(stored: DataFrame | None, run: DataFrame) -> DataFrame:
    """Merge one run's totals into the stored dimension (first_seen kept,
    last_seen replaced, totals added, so rerunning a load doubles them)."""
    return upsert_accumulate(stored, run, ["user_id"], ACCUMULATE_RULES)


def dim_products(fact_reviews: DataFrame) -> DataFrame:
    """Per product (exact text): first mention, review count and exact mean rating."""
    return fact_reviews.groupBy("product_id").agg(
        F.min("submitted_at").alias("first_mentioned"),
        F.count(F.lit(1)).cast("int").alias("review_count"),
        mean_of_ints(F.col("rating"), 2, "decimal(3,2)").alias("avg_rating"),
    )
