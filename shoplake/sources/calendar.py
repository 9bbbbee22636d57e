"""Generated sources: the day series and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import day_of_week, padded_day_name, padded_month_name

# The calendar the warehouse is created with.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2029, 12, 31)


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date_key``).

    Built from ``spark.range`` so the rows are generated in parallel rather
    than as one array on a single task.
    """
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key")
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension: nine columns per day.

    ``day_of_week`` counts from Sunday (0) to Saturday (6); Saturday and
    Sunday are the weekend; day and month names are English and padded to 9
    characters.
    """
    d = F.col("date_key")
    dow = day_of_week(d)
    return date_series(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        padded_day_name(d).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.quarter(d).alias("quarter"),
        padded_month_name(d).alias("month_name"),
    )
