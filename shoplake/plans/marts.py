"""Daily marts: user engagement and support metrics.

Both are aggregates over the fact tables stored as upserted tables.  A mart
is stored by day (``period_start``); a refresh writes only the days that it
recomputes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import mean_of_decimals, mean_of_ints
from shoplake.functions.text import presence_map
from shoplake.functions.time import quarter_label, to_day
from shoplake.tables import ENGAGEMENT_COLUMNS, QUARTER, RESOLVED_STATUSES, SUPPORT_COLUMNS


def day_filter(ts_col: str, day: dt.date) -> Column:
    """Rows of one UTC day as a half-open time range plus its storage quarter.

    The range reaches the Parquet scan as pushed filters; the quarter equality
    prunes partitions of quarter-stored facts.
    """
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    ts = F.col(ts_col)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def quarter_of_day(day: dt.date) -> str:
    return f"{day.year}_q{(day.month - 1) // 3 + 1}"


def engagement(fact_sessions: DataFrame) -> DataFrame:
    """Per user and UTC start day: the engagement measures.

    A session belongs wholly to its start day.  ``unique_pages_visited`` is
    the sum of page counts and ``devices_used`` maps each distinct non-NULL
    device to 1: flags of use, not counts.
    """
    day = to_day("start_time")
    return (
        fact_sessions.groupBy("user_id", day.alias("period_start"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("total_sessions"),
            F.sum("duration_seconds").cast("long").alias("total_duration_seconds"),
            mean_of_ints(F.col("duration_seconds"), 2, "decimal(10,2)").alias("avg_session_duration"),
            F.sum("pages_count").cast("int").alias("unique_pages_visited"),
            F.sum("actions_count").cast("int").alias("total_actions"),
            presence_map(F.col("device")).alias("devices_used"),
            F.max("end_time").alias("last_activity"),
        )
        .withColumn("period_end", F.col("period_start"))
        .select(*ENGAGEMENT_COLUMNS)
    )


def support_metrics(fact_tickets: DataFrame) -> DataFrame:
    """Per UTC creation day and issue type (exact text): the support measures.

    The mean and maximum resolution hours cover every ticket of the group,
    open ones included.  ``metric_id`` is left NULL here; it is assigned when
    the rows are merged into the stored mart.
    """
    day = to_day("created_at")
    return (
        fact_tickets.groupBy(day.alias("period_start"), "issue_type")
        .agg(
            F.count(F.lit(1)).cast("int").alias("total_tickets"),
            F.count_if(F.col("status").isin(*RESOLVED_STATUSES)).cast("int").alias("resolved_tickets"),
            mean_of_decimals(F.col("resolution_time_hours"), 2, 2, "decimal(10,2)").alias(
                "avg_resolution_time_h"
            ),
            F.max("resolution_time_hours").cast("decimal(10,2)").alias("max_resolution_time_h"),
        )
        .withColumn("period_end", F.col("period_start"))
        .withColumn("metric_id", F.lit(None).cast("long"))
        .withColumn("satisfaction_score", F.lit(None).cast("decimal(3,2)"))
        .select(*SUPPORT_COLUMNS)
    )


def with_fact_quarter(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(QUARTER, quarter_label(ts_col))
