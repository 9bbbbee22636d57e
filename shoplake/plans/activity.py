"""Activity analytics over the staged and fact tables.

Joins between entities are written as a union of per-source partial
aggregates followed by one aggregation on the shared key, so each source is
shuffled once, pre-aggregated, and a hot user or product is combined on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import rounded_ratio
from shoplake.functions.text import product_number_from_id, product_number_from_path
from shoplake.functions.time import (
    hour_start,
    micros_between,
    month_start,
    parse_message_time,
    seconds_between,
    to_day,
    week_start,
)
from shoplake.plans.ordered import count_at_or_before, count_before, previous_and_next
from shoplake.tables import OPEN_STATUSES, RESOLVED_STATUSES



def _zero():
    return F.lit(0).cast("long")


def _null_long():
    return F.lit(None).cast("long")


def user_360_profile(
    fact_sessions: DataFrame, stg_tickets: DataFrame, fact_reviews: DataFrame, stg_recs: DataFrame
) -> DataFrame:
    """One row per user found in sessions, tickets, reviews or recommendations."""
    ts_null = F.lit(None).cast("timestamp")

    def part(df, sessions, duration, tickets, open_t, reviews, rating_sum, latest):
        return df.select(
            "user_id",
            sessions.alias("sessions"),
            duration.alias("duration"),
            tickets.alias("tickets"),
            open_t.alias("open_tickets"),
            reviews.alias("reviews"),
            rating_sum.alias("rating_sum"),
            latest.alias("latest"),
        )

    s = fact_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("duration_seconds").cast("long")).alias("d")
    )
    t = stg_tickets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("o")
    )
    r = fact_reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("rating").cast("long")).alias("s")
    )
    m = stg_recs.groupBy("user_id").agg(F.max("last_updated").alias("l"))
    parts = [
        part(s, F.col("c"), F.col("d"), _zero(), _zero(), _zero(), _null_long(), ts_null),
        part(t, _zero(), _zero(), F.col("c"), F.col("o"), _zero(), _null_long(), ts_null),
        part(r, _zero(), _zero(), _zero(), _zero(), F.col("c"), F.col("s"), ts_null),
        part(m, _zero(), _zero(), _zero(), _zero(), _zero(), _null_long(), F.col("l")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    agg = u.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.coalesce(F.sum("duration"), _zero()).alias("total_duration_seconds"),
        F.sum("tickets").alias("tickets"),
        F.sum("open_tickets").alias("open_tickets"),
        F.sum("reviews").alias("reviews"),
        F.sum("rating_sum").alias("_rs"),
        F.max("latest").alias("latest_recommendation_at"),
    )
    return agg.select(
        "user_id",
        F.col("sessions").cast("long").alias("sessions"),
        F.col("total_duration_seconds").cast("long").alias("total_duration_seconds"),
        F.col("tickets").cast("long").alias("tickets"),
        F.col("open_tickets").cast("long").alias("open_tickets"),
        F.col("reviews").cast("long").alias("reviews"),
        rounded_ratio(F.col("_rs"), F.col("reviews"), 2, "decimal(3,2)").alias("avg_rating"),
        "latest_recommendation_at",
    )


def product_activity_summary(stg_events: DataFrame, fact_reviews: DataFrame, stg_recs: DataFrame) -> DataFrame:
    """Page events, views, reviews, mean rating and recommendations per product number."""
    ev = stg_events.select(product_number_from_path("details").alias("p"), "event_type").filter("p IS NOT NULL")
    ev = ev.groupBy("p").agg(F.count(F.lit(1)).alias("e"), F.count_if(F.col("event_type") == "view").alias("v"))
    rv = fact_reviews.select(product_number_from_id("product_id").alias("p"), "rating").filter("p IS NOT NULL")
    rv = rv.groupBy("p").agg(F.count(F.lit(1)).alias("r"), F.sum(F.col("rating").cast("long")).alias("s"))
    rc = stg_recs.select(F.explode("recommended_products").alias("x"))
    rc = rc.select(product_number_from_id("x").alias("p")).filter("p IS NOT NULL").groupBy("p").agg(
        F.count(F.lit(1)).alias("n")
    )

    def part(df, e, v, r, s, n):
        return df.select(
            "p", e.alias("page_events"), v.alias("views"), r.alias("reviews"), s.alias("_rs"), n.alias("recommended")
        )

    u = part(ev, F.col("e"), F.col("v"), _zero(), _null_long(), _zero())
    u = u.unionByName(part(rv, _zero(), _zero(), F.col("r"), F.col("s"), _zero()))
    u = u.unionByName(part(rc, _zero(), _zero(), _zero(), _null_long(), F.col("n")))
    agg = u.groupBy("p").agg(
        F.sum("page_events").alias("page_events"),
        F.sum("views").alias("views"),
        F.sum("reviews").alias("reviews"),
        F.sum("_rs").alias("_rs"),
        F.sum("recommended").alias("recommended"),
    )
    return agg.select(
        F.col("p").alias("product_number"),
        F.col("page_events").cast("long").alias("page_events"),
        F.col("views").cast("long").alias("views"),
        F.col("reviews").cast("long").alias("reviews"),
        rounded_ratio(F.col("_rs"), F.col("reviews"), 2, "decimal(3,2)").alias("avg_rating"),
        F.col("recommended").cast("long").alias("recommended"),
    )


def conversion_funnel_daily(stg_sessions: DataFrame) -> DataFrame:
    """Per UTC start day: sessions that viewed, carted, checked out, and viewed before checkout."""
    a = F.col("actions")
    first_view = F.coalesce(F.array_position(a, "view_product"), F.lit(0))
    last_checkout_rev = F.coalesce(F.array_position(F.reverse(a), "checkout"), F.lit(0))
    last_checkout = F.when(last_checkout_rev > 0, F.size(a) - last_checkout_rev + 1).otherwise(0)
    flags = stg_sessions.filter(F.col("start_time").isNotNull()).select(
        to_day("start_time").alias("day"),
        F.coalesce(F.array_contains(a, "view_product"), F.lit(False)).alias("v"),
        F.coalesce(F.array_contains(a, "add_to_cart"), F.lit(False)).alias("c"),
        F.coalesce(F.array_contains(a, "checkout"), F.lit(False)).alias("k"),
        ((first_view > 0) & (last_checkout > first_view)).alias("vk"),
    )
    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("v").alias("viewed"),
        F.count_if("c").alias("carted"),
        F.count_if("k").alias("checked_out"),
        F.count_if(F.coalesce(F.col("vk"), F.lit(False))).alias("viewed_then_checked_out"),
    )


def weekly_cohort_retention(fact_sessions: DataFrame) -> DataFrame:
    """Users by the Monday of their first session's week, active per later week."""
    user_weeks = fact_sessions.select("user_id", week_start("start_time").alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = user_weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id"
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def overlapping_user_sessions(fact_sessions: DataFrame) -> DataFrame:
    """Per user: overlapping session pairs and sessions in at least one pair.

    With a user's sessions ordered by start, session ``j`` overlaps every
    earlier-started session that has not ended by its start.  That number is
    (sessions started before ``j``) minus (sessions ended at or before ``j``'s
    start), both running counts, so pairs are counted without building them.
    ``j`` is in some pair when that number is positive or the next session
    starts before ``j`` ends.
    """
    s = fact_sessions.filter(F.col("end_time") > F.col("start_time")).select(
        "user_id", "session_id", "start_time", "end_time"
    )
    ranked = count_before(s, ["user_id"], "start_time", ["start_time", "session_id", "end_time"], "_before")
    ends = s.select("user_id", "end_time")
    counted = count_at_or_before(ranked, ends, ["user_id"], "start_time", "end_time", "_ended")
    nexts = previous_and_next(counted, ["user_id"], "start_time", ["session_id", "end_time"])
    active = F.col("_before") - F.col("_ended")
    involved = (active > 0) | (F.col("next_ts").isNotNull() & (F.col("next_ts") < F.col("end_time")))
    per = nexts.select("user_id", active.alias("_pairs"), involved.alias("_inv"))
    out = per.groupBy("user_id").agg(
        F.sum("_pairs").cast("long").alias("overlapping_pairs"),
        F.count_if("_inv").alias("sessions_involved"),
    )
    return out.filter("overlapping_pairs > 0")


def concurrent_sessions_hourly(fact_sessions: DataFrame) -> DataFrame:
    """Sessions and users active in each UTC hour; long sessions count in every hour."""
    s = fact_sessions.filter(F.col("end_time") > F.col("start_time"))
    last_hour = F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = s.select(
        "user_id",
        hour_start("start_time").alias("_first"),
        F.explode(F.sequence(hour_start("start_time"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    per_user = hours.groupBy("hour_start", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_first") == F.col("hour_start")).alias("_st")
    )
    return per_user.groupBy("hour_start").agg(
        F.sum("_n").cast("long").alias("active_sessions"),
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_st").cast("long").alias("started"),
    )


def ticket_messages_flat(stg_tickets: DataFrame) -> DataFrame:
    """One row per message of a staged ticket, with its parsed send time."""
    m = stg_tickets.select("ticket_id", F.posexplode("messages").alias("position", "m"))
    return m.select(
        "ticket_id",
        F.col("position").cast("int").alias("position"),
        F.col("m.sender").alias("sender"),
        F.col("m.message").alias("message"),
        parse_message_time(F.col("m.timestamp")).alias("sent_at"),
    )


def ticket_first_response_time(stg_tickets: DataFrame) -> DataFrame:
    """Time from creation to the first support reply with a readable time."""
    m = stg_tickets.select("ticket_id", "issue_type", "created_at", F.explode("messages").alias("m"))
    replies = m.filter(F.col("m.sender") == "support").select(
        "ticket_id", "issue_type", "created_at", parse_message_time(F.col("m.timestamp")).alias("t")
    ).filter("t IS NOT NULL")
    first = replies.groupBy("ticket_id", "issue_type", "created_at").agg(F.min("t").alias("first_response_at"))
    return first.select(
        "ticket_id",
        "issue_type",
        "first_response_at",
        seconds_between("created_at", "first_response_at").alias("response_seconds"),
    )


def sla_breach_tickets(fact_tickets: DataFrame, limit_hours: str = "48.00") -> DataFrame:
    """Resolved or closed tickets whose resolution hours exceed the limit."""
    lim = F.lit(limit_hours).cast("decimal(8,2)")
    hours = F.col("resolution_time_hours")
    return fact_tickets.filter(F.col("status").isin(*RESOLVED_STATUSES) & (hours > lim)).select(
        "ticket_id", "issue_type", "created_at", "resolution_time_hours", (hours - lim).cast("decimal(9,2)").alias("hours_over")
    )


def review_flag_summary(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews per flag and moderation status; reviews without a flag count under NULL."""
    distinct = F.array_distinct(F.array_compact("flags"))
    none = F.col("flags").isNull() | (F.size(distinct) == 0)
    per = stg_reviews.select(
        "moderation_status",
        F.when(none, F.array(F.lit(None).cast("string"))).otherwise(distinct).alias("_f"),
    )
    return per.select(F.explode("_f").alias("flag"), "moderation_status").groupBy("flag", "moderation_status").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def latest_lists(stg_recs: DataFrame) -> DataFrame:
    """Per user, the staged recommendation row with the greatest ``last_updated``."""
    w = Window.partitionBy("user_id").orderBy(F.col("last_updated").desc())
    return stg_recs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def recommendation_hit_rate(stg_recs: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Share of each user's latest recommended products the user reviewed afterwards."""
    latest = latest_lists(stg_recs).filter(F.size("recommended_products") > 0)
    items = latest.select(
        "user_id", "last_updated", F.explode(F.array_distinct("recommended_products")).alias("product_id")
    ).filter("product_id IS NOT NULL")
    reviewed = fact_reviews.select("user_id", "product_id", "submitted_at")
    hit = items.join(reviewed, ["user_id", "product_id"], "left").groupBy("user_id", "last_updated", "product_id").agg(
        F.max(F.col("submitted_at") > F.col("last_updated")).alias("_hit")
    )
    per = hit.groupBy("user_id", "last_updated").agg(
        F.count(F.lit(1)).alias("recommended"), F.count_if(F.coalesce("_hit", F.lit(False))).alias("hits")
    )
    return per.select(
        "user_id",
        "last_updated",
        "recommended",
        "hits",
        rounded_ratio(F.col("hits"), F.col("recommended"), 4, "decimal(5,4)").alias("hit_rate"),
    )


def recommended_product_counts(stg_recs: DataFrame) -> DataFrame:
    """Users and appearances per product over users' latest lists."""
    items = latest_lists(stg_recs).select("user_id", F.explode("recommended_products").alias("product_id"))
    per_user = items.filter("product_id IS NOT NULL").groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("long").alias("occurrences")
    )


def event_type_hourly_counts(stg_events: DataFrame) -> DataFrame:
    return stg_events.groupBy(hour_start("timestamp").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def product_page_views(stg_events: DataFrame) -> DataFrame:
    """Daily events, views and clicks per product page."""
    ev = stg_events.select(
        product_number_from_path("details").alias("product_number"), to_day("timestamp").alias("day"), "event_type"
    ).filter("product_number IS NOT NULL")
    return ev.groupBy("product_number", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )


# Lateness buckets in microseconds: (name, lower bound inclusive).
DAY_US = 86_400_000_000


def lateness_bucket(lateness_us):
    return (
        F.when(lateness_us.isNull(), "unknown")
        .when(lateness_us < 0, "ahead")
        .when(lateness_us < DAY_US, "under_1_day")
        .when(lateness_us < 7 * DAY_US, "1_to_7_days")
        .when(lateness_us < 30 * DAY_US, "7_to_30_days")
        .otherwise("over_30_days")
    )


def late_arrival_report(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw rows per source and lateness bucket (export time minus business time)."""
    parts = []
    for name, (df, business_time) in sources.items():
        parts.append(
            df.select(F.lit(name).alias("table_name"), lateness_bucket(micros_between(business_time, "exported_at")).alias("bucket"))
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name", "bucket").agg(F.count(F.lit(1)).alias("rows"))


def export_batch_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and export: rows, distinct documents and exact repeated rows."""
    parts = []
    for name, df in sources.items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        docs = whole.groupBy("exported_at", "_id").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
        per = docs.groupBy("exported_at").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("documents"),
            F.sum("_d").cast("long").alias("_distinct"),
        )
        parts.append(
            per.select(
                F.lit(name).alias("table_name"),
                "exported_at",
                "rows",
                "documents",
                (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def duration_bucket(secs):
    return (
        F.when(secs < 0, "negative")
        .when(secs < 60, "0_to_59")
        .when(secs < 300, "60_to_299")
        .when(secs < 900, "300_to_899")
        .when(secs < 3600, "900_to_3599")
        .when(secs < 86400, "3600_to_86399")
        .otherwise("day_or_more")
    )


def session_duration_histogram(fact_sessions: DataFrame) -> DataFrame:
    per_user = fact_sessions.groupBy(duration_bucket(F.col("duration_seconds")).alias("bucket"), "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_user.groupBy("bucket").agg(F.sum("_n").cast("long").alias("sessions"), F.count(F.lit(1)).alias("users"))


def device_mix_daily(fact_sessions: DataFrame) -> DataFrame:
    per_user = fact_sessions.groupBy(to_day("start_time").alias("day"), "device", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("duration_seconds").cast("long")).alias("_d")
    )
    return per_user.groupBy("day", "device").agg(
        F.sum("_n").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("_d").cast("long").alias("total_duration_seconds"),
    )


def engagement_rollup_periods(mart: DataFrame) -> DataFrame:
    """Mart totals by (year, quarter, month), (year, quarter), (year) and overall."""
    d = F.col("period_start")
    m = mart.select(
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        "user_id", "total_sessions", "total_duration_seconds",
    )
    return m.rollup("year", "quarter", "month").agg(
        F.sum(F.col("total_sessions").cast("long")).alias("sessions"),
        F.sum("total_duration_seconds").cast("long").alias("duration_seconds"),
        F.count(F.lit(1)).alias("user_days"),
        F.count_distinct("user_id").alias("users"),
    )


def product_rating_trends(fact_reviews: DataFrame) -> DataFrame:
    """Monthly and running mean rating per product.

    The running window runs over the monthly table, at most one row per
    product and month, so a heavily reviewed product stays a short window.
    """
    monthly = fact_reviews.groupBy("product_id", month_start("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("rating").cast("long")).alias("_s")
    )
    w = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    run = monthly.withColumn("cumulative_reviews", F.sum("reviews").over(w)).withColumn("_cs", F.sum("_s").over(w))
    return run.select(
        "product_id",
        "month",
        "reviews",
        rounded_ratio(F.col("_s"), F.col("reviews"), 2, "decimal(3,2)").alias("avg_rating"),
        F.col("cumulative_reviews").cast("long").alias("cumulative_reviews"),
        rounded_ratio(F.col("_cs"), F.col("cumulative_reviews"), 2, "decimal(3,2)").alias("cumulative_avg_rating"),
    )


def user_monthly_duration_rank(fact_sessions: DataFrame, top: int = 3) -> DataFrame:
    """Top users by time on site per UTC month, ties sharing a rank (1, 1, 3).

    The ``rank() <= k`` filter is planned as a group limit that is also applied
    before the shuffle, so each month sends only its local leaders.
    """
    totals = fact_sessions.groupBy(month_start("start_time").alias("month"), "user_id").agg(
        F.sum(F.col("duration_seconds").cast("long")).alias("total_duration_seconds")
    )
    w = Window.partitionBy("month").orderBy(F.col("total_duration_seconds").desc())
    return totals.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top).withColumn(
        "rank", F.col("rank").cast("int")
    )


def user_return_gaps(fact_sessions: DataFrame) -> DataFrame:
    """Per session: start of the same user's previous session and the gap in seconds."""
    s = fact_sessions.select("session_id", "start_time", "user_id")
    nb = previous_and_next(s, ["user_id"], "start_time", ["session_id"])
    return nb.select(
        "session_id",
        "start_time",
        "user_id",
        F.col("prev_ts").alias("previous_start"),
        seconds_between("prev_ts", "start_time").alias("gap_seconds"),
    )
