"""Corrections of stored facts, with every total that follows from them.

Facts are written once, so a nightly load never changes them.  These jobs do:
one brings ticket facts up to date, the other erases users.  Both recompute only
the mart groups that they touch, delete groups that no fact is left for, and let
all their tables become current together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import to_day
from shoplake.operators.merge import assign_surrogate_ids, upsert_replace
from shoplake.operators.scratch import materialize
from shoplake.operators.storage import Warehouse
from shoplake.plans import changes, marts
from shoplake.plans.replication import (
    ERASED_USERS,
    QUARANTINE,
    SUPPORT_MART,
    build_dim_products,
    dealt_by_day,
    run_timestamp,
    user_key,
)
from shoplake.tables import FACT_COLUMNS, SUPPORT_KEY

GROUP = ["period_start", "issue_type"]


def _replace_rows(wh: Warehouse, table: str, by: str, values: Sequence[object], rows: DataFrame) -> None:
    """Let ``rows`` be all that the partitions ``by`` = ``values`` hold; partitions left without rows go."""
    wh.drop_partitions(table, [f"{by}={v}" for v in values])
    wh.replace_partitions(rows, table)


def refresh_support_groups(wh: Warehouse, groups: DataFrame, run_ts: dt.datetime) -> None:
    """Recompute the support mart's ``groups`` (day and issue type) from the ticket facts.

    Groups without tickets are deleted; the others keep their ``metric_id``.
    """
    groups = materialize(groups.select(*GROUP).distinct(), "mart-groups")
    days = [r[0] for r in groups.select("period_start").distinct().collect()]  # bounded by the calendar
    if not days:
        return
    tickets = wh.read("fact_tickets").withColumn("period_start", to_day("created_at"))
    fresh = marts.support_metrics(tickets.join(groups, GROUP, "left_semi").drop("period_start"))
    mart = wh.read(SUPPORT_MART)
    fresh = assign_surrogate_ids(fresh.withColumn("_calculated_at", F.lit(run_ts).cast("timestamp")), mart, SUPPORT_KEY, "metric_id")
    stored = mart.filter(F.col("period_start").isin(days))
    known = stored.join(fresh.select(*SUPPORT_KEY), list(SUPPORT_KEY), "left_semi")
    merged = upsert_replace(known, fresh, SUPPORT_KEY, keep=("metric_id", "satisfaction_score"))
    rows = stored.join(groups, GROUP, "left_anti").unionByName(merged)
    _replace_rows(wh, SUPPORT_MART, "period_start", days, dealt_by_day(rows, groups.count(), len(days), SUPPORT_KEY))


def correct_ticket_facts(wh: Warehouse, current: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Give stored ticket facts the values of ``current`` and refresh the support mart accordingly.

    Stored tickets that ``current`` lacks stay as they are, and tickets that are
    not stored are not added.  Returns one row per changed ticket with its
    status and resolution time before and after.  NULL equals NULL, so a second
    run finds nothing to change and writes nothing.
    """
    columns = [c for c in FACT_COLUMNS["fact_tickets"] if c != "ticket_id"]
    stored = wh.read("fact_tickets")
    new = current.select("ticket_id", F.struct(*columns).alias("new"))
    both = stored.select("ticket_id", F.struct(*columns).alias("old")).join(new, "ticket_id")
    changes = materialize(both.filter(~F.col("old").eqNullSafe(F.col("new"))), "ticket-changes")
    if not changes.isEmpty():
        run_ts = run_ts or run_timestamp()
        corrected = changes.select("ticket_id", "new.*").withColumn("_loaded_at", F.lit(run_ts).cast("timestamp"))
        touched = [changes.select(to_day(f"{s}.created_at").alias("period_start"), f"{s}.issue_type") for s in ("old", "new")]
        with wh.together():
            wh.replace(upsert_replace(stored, corrected, ["ticket_id"]), "fact_tickets")
            refresh_support_groups(wh, touched[0].union(touched[1]), run_ts)
    return changes.select(
        "ticket_id",
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("status"),
        F.col("old.resolution_time_hours").alias("old_resolution_time_hours"),
        F.col("new.resolution_time_hours").alias("resolution_time_hours"),
    )


# Tables that hold rows of users, and those with totals over them.
USER_TABLES = (
    "stg_user_sessions", "stg_support_tickets", "stg_moderation_queue", "stg_user_recommendations",
    "fact_sessions", "fact_tickets", "fact_reviews", "dim_users", "mart_user_engagement",
)
TOTALS = ("dim_products", SUPPORT_MART)


def _delete_rows(wh: Warehouse, table: str, doomed: Column) -> None:
    """Delete rows; only the partitions that hold any are written."""
    rows, by = wh.read(table), wh.definitions[table].stored_by if table in wh.definitions else None
    if by is None:
        wh.replace(rows.filter(~doomed), table)
        return
    touched = [r[0] for r in rows.filter(doomed).select(by).distinct().collect()]  # bounded by the calendar
    if touched:
        left = rows.filter(F.col(by).isin(touched) & ~doomed)
        _replace_rows(wh, table, by, touched, left.hint("rebalance", by))


def erase_users(wh: Warehouse, user_ids: Sequence[str], run_ts: dt.datetime | None = None) -> DataFrame:
    """Delete everything about the given users (exact text) and correct what was counted with them.

    Hashes of the ids stay in a table of their own, which keeps later loads from
    storing these users again.  Returns ``table_name, rows_before, rows_after``.
    """
    run_ts = run_ts or run_timestamp()
    before = {t: wh.row_count(t) for t in (*USER_TABLES, *TOTALS)}
    erased = F.col("user_id").isin(list(user_ids))
    spark = wh.spark
    with wh.together():
        keys = spark.createDataFrame([(u,) for u in user_ids], "user_id string").select(user_key().alias("user_key"))
        known = wh.read_or_none(ERASED_USERS)
        wh.append(keys.distinct() if known is None else keys.distinct().join(known, "user_key", "left_anti"), ERASED_USERS)
        tickets = wh.read("fact_tickets").filter(erased)
        groups = materialize(tickets.select(to_day("created_at").alias("period_start"), "issue_type"), "erased-groups")
        for table in USER_TABLES:
            _delete_rows(wh, table, erased)
        changes.forget_users(wh, erased)
        refresh_support_groups(wh, groups, run_ts)
        build_dim_products(wh, run_ts)
        held = wh.read(QUARANTINE)
        for (source,) in held.join(keys, "user_key", "left_semi").select("table_name").distinct().collect():
            left = held.filter(F.col("table_name") == source).join(keys, "user_key", "left_anti")
            wh.replace_partition(left, QUARANTINE, "table_name", source)
    rows = [(t, n, wh.row_count(t)) for t, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
