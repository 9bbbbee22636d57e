"""Facts: insert-only history derived from staging.

A fact row is written once and never changed: later loads add only keys that
are not stored yet (:func:`shoplake.operators.merge.absent_rows`).  Session
and event facts carry their UTC storage quarter (``period_quarter``), which
is part of the time in their key, so the conflict check only reads the
quarters a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import duration_hours, duration_seconds, quarter_label
from shoplake.tables import (
    FACT_COLUMNS,
    FACT_EVENTS,
    FACT_REVIEWS,
    FACT_SESSIONS,
    FACT_TICKETS,
    QUARTER,
    FactSpec,
)


def fact_rule_reasons(spec: FactSpec):
    """Labels of the fact rule a staged row breaks (a required list or rating is NULL)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def split_fact_rule(stg: DataFrame, spec: FactSpec) -> tuple[DataFrame, DataFrame]:
    """(passing staged rows, refused staged rows with ``reasons``)."""
    if not spec.required:
        return stg, stg.limit(0).withColumn("reasons", fact_rule_reasons(spec))
    ok = F.lit(True)
    for c in spec.required:
        ok = ok & F.col(c).isNotNull()
    return stg.filter(ok), stg.filter(~ok).withColumn("reasons", fact_rule_reasons(spec))


def session_rows(stg: DataFrame) -> DataFrame:
    """Session facts from passing staged sessions: duration and list lengths."""
    return stg.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        duration_seconds("start_time", "end_time").alias("duration_seconds"),
        "device",
        F.array_size("pages_visited").cast("int").alias("pages_count"),
        F.array_size("actions").cast("int").alias("actions_count"),
        quarter_label("start_time").alias(QUARTER),
    )


def event_rows(stg: DataFrame) -> DataFrame:
    return stg.select(*FACT_COLUMNS["fact_events"], quarter_label("timestamp").alias(QUARTER))


def ticket_rows(stg: DataFrame) -> DataFrame:
    """Ticket facts: resolution hours (any status, may be negative) and thread length."""
    return stg.select(
        "ticket_id",
        "user_id",
        "status",
        "issue_type",
        "created_at",
        "updated_at",
        duration_hours("created_at", "updated_at").alias("resolution_time_hours"),
        F.array_size("messages").cast("int").alias("messages_count"),
    )


def review_rows(stg: DataFrame) -> DataFrame:
    """Review facts: every moderation status kept, flags dropped."""
    return stg.select(*FACT_COLUMNS["fact_reviews"])


DERIVE = {
    FACT_SESSIONS.table: session_rows,
    FACT_EVENTS.table: event_rows,
    FACT_TICKETS.table: ticket_rows,
    FACT_REVIEWS.table: review_rows,
}


def fact_rows(stg: DataFrame, spec: FactSpec) -> DataFrame:
    """All fact rows a staging table yields (before the insert-if-absent check)."""
    passing, _ = split_fact_rule(stg, spec)
    return DERIVE[spec.table](passing)


def storage_key(spec: FactSpec) -> list[str]:
    """Key used for the conflict check, with the storage quarter when there is one."""
    return [*spec.key, QUARTER] if spec.quarter_of else list(spec.key)


def partition_columns(spec: FactSpec) -> list[str]:
    return [QUARTER] if spec.quarter_of else []


def business_columns(spec: FactSpec) -> tuple[str, ...]:
    return FACT_COLUMNS[spec.table]


def session_facts(stg_sessions: DataFrame) -> DataFrame:
    """Session facts of a first run into an empty table (business columns)."""
    return fact_rows(stg_sessions, FACT_SESSIONS).select(*FACT_COLUMNS["fact_sessions"])


def event_facts(stg_events: DataFrame) -> DataFrame:
    return fact_rows(stg_events, FACT_EVENTS).select(*FACT_COLUMNS["fact_events"])


def ticket_facts(stg_tickets: DataFrame) -> DataFrame:
    return fact_rows(stg_tickets, FACT_TICKETS).select(*FACT_COLUMNS["fact_tickets"])


def review_facts(stg_reviews: DataFrame) -> DataFrame:
    return fact_rows(stg_reviews, FACT_REVIEWS).select(*FACT_COLUMNS["fact_reviews"])
