"""Reports over the marts, the facts and the loads.

Each function takes the DataFrames it reads and returns a lazy DataFrame with
the report's columns.  Report SQL that DuckDB can run over the raw exports
lives beside the code in :mod:`shoplake.plans.report_sql`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import decimal_units, int_div, rounded_ratio, safe_percent
from shoplake.functions.text import compact_json
from shoplake.functions.time import to_day
from shoplake.operators.quality import REASONS, rule_parts
from shoplake.plans import staging
from shoplake.tables import QUARTER, StagingSpec


def top_users_by_time(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest user-days; a user may appear once per day.

    Ties are broken by user and day; minutes are integer division of seconds
    (toward zero) and the mean session length over 60 to 6 places.
    """
    secs = F.col("total_duration_seconds")
    minutes = F.when(secs < 0, -int_div(-secs, 60)).otherwise(int_div(secs, 60))
    avg_units = decimal_units(F.col("avg_session_duration"), 2)
    top = mart.orderBy(secs.desc_nulls_first(), F.col("user_id").asc(), F.col("period_start").asc()).limit(k)
    return top.select(
        "user_id",
        "total_sessions",
        minutes.cast("long").alias("total_minutes"),
        rounded_ratio(avg_units, F.lit(60), 6, "decimal(18,6)", shift=2).alias("avg_session_minutes"),
        "total_actions",
    )


def support_resolution_rate(mart: DataFrame) -> DataFrame:
    """One row per support mart row with its resolution rate, largest groups first."""
    return mart.select(
        "period_start",
        "issue_type",
        "total_tickets",
        "resolved_tickets",
        safe_percent(F.col("resolved_tickets"), F.col("total_tickets")).alias("resolution_rate_pct"),
        "avg_resolution_time_h",
    ).orderBy(F.col("total_tickets").desc_nulls_first(), "period_start", "issue_type")


def sessions_by_weekday(fact_sessions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions and exact mean minutes per weekday, Sunday first.

    Sessions join the calendar on their UTC start day; the calendar has a
    fixed size (one row per day of six years), so it is broadcast.  Days
    outside it drop out.
    """
    cal = F.broadcast(calendar.select("date_key", "day_name", "day_of_week"))
    joined = fact_sessions.join(cal, to_day("start_time") == F.col("date_key"), "inner")
    return (
        joined.groupBy("day_name", "day_of_week")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.sum(F.col("duration_seconds").cast("long")).alias("_s"),
        )
        .select(
            "day_name",
            "total_sessions",
            rounded_ratio(F.col("_s"), F.col("total_sessions") * 60, 6, "decimal(18,6)").alias(
                "avg_duration_minutes"
            ),
            "day_of_week",
        )
        .orderBy("day_of_week")
        .drop("day_of_week")
    )


def source_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and documents (distinct ``_id``) per source, plus their total."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("documents")).select(
            F.lit(name).alias("collection"), "rows", "documents"
        )
        for name, df in sources.items()
    ]
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    total = per.agg(F.sum("rows").alias("rows"), F.sum("documents").alias("documents")).select(
        F.lit("total").alias("collection"), "rows", "documents"
    )
    return per.unionByName(total)


def labelled_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """``layer, table_name, row_count`` for labelled tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
    ) for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def popular_pages_actions(stg_sessions: DataFrame) -> DataFrame:
    """Occurrences and sessions per page and per action over staged sessions.

    Lists are exploded and first counted per session, then per item, so a very
    common page is combined on the map side before it is shuffled.
    """
    pages = stg_sessions.select("session_id", F.lit("page").alias("kind"), F.explode("pages_visited").alias("item"))
    acts = stg_sessions.select("session_id", F.lit("action").alias("kind"), F.explode("actions").alias("item"))
    items = pages.unionByName(acts).filter(F.col("item").isNotNull())
    per_session = items.groupBy("kind", "item", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("kind", "item").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("sessions")
    )


def ticket_status_breakdown(stg_tickets: DataFrame) -> DataFrame:
    """Staged tickets per exact issue type and status."""
    return stg_tickets.groupBy("issue_type", "status").agg(F.count(F.lit(1)).alias("tickets"))


def validation_counts(classified: DataFrame, spec: StagingSpec) -> DataFrame:
    """Rule violations of one source's current documents, plus duplicate keys."""
    rules = classified.select(F.explode(rule_parts(F.col(REASONS))).alias("r")).groupBy(
        F.col("r.rule").alias("rule"), F.col("r.column_name").alias("column_name")
    ).agg(F.count(F.lit(1)).alias("violations"))
    dups = staging.duplicate_keys(classified, spec).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("duplicate_key").alias("rule"), F.lit(",".join(spec.key)).alias("column_name"), "violations"
    ).filter("violations > 0")
    return rules.unionByName(dups).select(F.lit(spec.source).alias("table_name"), "rule", "column_name", "violations")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def time_bounds_violations(stg_sessions: DataFrame, stg_events: DataFrame, lo: str = "2024-01-01", hi: str = "2027-01-01") -> DataFrame:
    """Staged sessions and events outside ``[lo, hi)`` (UTC)."""
    lo_ts, hi_ts = F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))

    def outside(c):
        return (F.col(c) < lo_ts) | (F.col(c) >= hi_ts)

    s = stg_sessions.filter(outside("start_time")).select(
        F.lit("stg_user_sessions").alias("table_name"), F.col("session_id").alias("record_id"), F.col("start_time").alias("event_time")
    )
    e = stg_events.filter(outside("timestamp")).select(
        F.lit("stg_event_logs").alias("table_name"), F.col("event_id").alias("record_id"), F.col("timestamp").alias("event_time")
    )
    return s.unionByName(e)


# Compact JSON of a staged event for hashing: times as UTC with milliseconds.
EVENT_HASH_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def source_row_hashes(stg_events: DataFrame) -> DataFrame:
    """SHA-256 of each staged event's compact JSON, for change detection."""
    body = F.to_json(F.struct("event_id", "timestamp", "event_type", "details"), EVENT_HASH_JSON)
    return stg_events.select("event_id", F.sha2(body, 256).alias("source_hash"))


def quarterly_partition_counts(fact_sessions: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Fact rows per storage quarter (read from the partition column)."""
    s = fact_sessions.groupBy(QUARTER).count().select(F.lit("fact_sessions").alias("table_name"), QUARTER, F.col("count").alias("row_count"))
    e = fact_events.groupBy(QUARTER).count().select(F.lit("fact_events").alias("table_name"), QUARTER, F.col("count").alias("row_count"))
    return s.unionByName(e)


def staging_json_export(stg_tickets: DataFrame) -> DataFrame:
    """Each staged ticket's message thread as compact JSON text."""
    return stg_tickets.select("ticket_id", compact_json(F.col("messages")).alias("messages_json"))


def reconcile_counts(entities: Sequence[tuple[str, DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: where every current document went, and whether the layers balance.

    Each entry is ``(entity, classified, dedup_losers, staged, fact_refused,
    facts)``; each count is taken from its own table, so ``balanced`` checks
    that documents = rejected + deduplicated + staged and staged =
    fact_rejected + facts.
    """
    measures = ("documents", "rejected", "deduplicated", "staged", "fact_rejected", "facts")
    parts = []
    for entity, classified, losers, staged, refused, facts in entities:
        counted = [
            (classified, "documents", F.count(F.lit(1))),
            (classified, "rejected", F.count_if(F.size(REASONS) > 0)),
            (losers, "deduplicated", F.coalesce(F.sum("losers"), F.lit(0))),
            (staged, "staged", F.count(F.lit(1))),
            (refused, "fact_rejected", F.count(F.lit(1))),
            (facts, "facts", F.count(F.lit(1))),
        ]
        for df, measure, agg in counted:
            parts.append(df.agg(agg.alias("n")).select(F.lit(entity).alias("entity"), F.lit(measure).alias("m"), "n"))
    out = union_all(parts).groupBy("entity").agg(
        *[F.sum(F.when(F.col("m") == m, F.col("n"))).cast("long").alias(m) for m in measures]
    )
    balanced = (F.col("documents") == F.col("rejected") + F.col("deduplicated") + F.col("staged")) & (
        F.col("staged") == F.col("fact_rejected") + F.col("facts")
    )
    return out.select(
        "entity", "documents", "rejected", "deduplicated", "staged", "fact_rejected", "facts", balanced.alias("balanced")
    )
