"""Approximate aggregates and sampling with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's mergeable quantile summaries (``percentile_approx``), both combined
on the map side, so their cost and memory per group stay fixed however large
or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import product_number_from_path
from shoplake.functions.time import to_day

# Relative standard deviation of the distinct-user sketch (5% bound = 5 sigma).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_users(fact_sessions: DataFrame) -> DataFrame:
    return fact_sessions.groupBy(to_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("users_estimate"),
    )


def approx_session_duration_quantiles(fact_sessions: DataFrame) -> DataFrame:
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact_sessions.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "device",
        "sessions",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_resolution_time_percentiles(fact_tickets: DataFrame) -> DataFrame:
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return fact_tickets.groupBy("issue_type").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "issue_type",
        "tickets",
        F.col("_q")[0].cast("decimal(8,2)").alias("p50_hours"),
        F.col("_q")[1].cast("decimal(8,2)").alias("p90_hours"),
    )


def approx_top_products(stg_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed product pages.

    Per-product counts are combined on the map side, so a product holding a
    large share of events costs one partial count per task; the counts are
    exact, which meets the heavy-hitter error bounds with room to spare, and
    only the top ``k`` are sorted.
    """
    p = stg_events.select(product_number_from_path("details").alias("product_number")).filter(
        "product_number IS NOT NULL"
    )
    counts = p.groupBy("product_number").agg(F.count(F.lit(1)).alias("events_estimate"))
    return counts.orderBy(F.col("events_estimate").desc(), "product_number").limit(k)


# Keep probabilities of the stratified sample: common devices are sampled thinly.
COMMON_DEVICE_RATE = 0.01
RARE_DEVICE_RATE = 0.10


def stratified_session_sample(fact_sessions: DataFrame, seed: int = 42) -> DataFrame:
    """Keep each session independently, with 1% for mobile/desktop and 10% otherwise.

    The draw is a hash of the seed and the session's key, so the same seed and
    input give the same rows whatever the partitioning.
    """
    rate = F.when(F.col("device").isin("mobile", "desktop"), COMMON_DEVICE_RATE).otherwise(RARE_DEVICE_RATE)
    h = F.xxhash64(F.lit(seed), F.col("session_id"), F.col("start_time"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return fact_sessions.filter(u < rate)
