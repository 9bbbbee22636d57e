"""Hand-computed cases for rounding, calendar, validation, merges and reruns.

Rows are built in the tests; ids and texts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplake.plans import activity
from shoplake.functions.numeric import mean_of_decimals, mean_of_ints, safe_percent
from shoplake.functions.time import duration_hours, duration_seconds, parse_message_time, quarter_label
from shoplake.operators.dedup import first_per_key, first_per_repeated_key
from shoplake.operators.merge import assign_surrogate_ids, upsert_accumulate, upsert_replace
from shoplake.plans import dimensions, facts, marts, reports, staging
from shoplake.sources.calendar import dim_date
from shoplake.tables import SESSIONS, SOURCE_SCHEMAS

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_duration_rounding(spark):
    df = spark.createDataFrame(
        [(ts(2024, 1, 1), ts(2024, 1, 1, 0, 0, 2, 500000)), (ts(2024, 1, 1, 0, 0, 2, 500000), ts(2024, 1, 1))],
        "s timestamp, e timestamp",
    )
    assert [r[0] for r in df.select(duration_seconds("s", "e")).collect()] == [3, -3]


def test_hours_rounding(spark):
    base = ts(2024, 1, 1)
    rows = [(base, base + dt.timedelta(seconds=17.999999)), (base, base + dt.timedelta(seconds=18)),
            (base, base + dt.timedelta(seconds=3618))]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    assert [r[0] for r in df.select(duration_hours("s", "e")).collect()] == [Decimal("0.00"), Decimal("0.01"), Decimal("1.01")]


def test_hours_overflow_is_an_error(spark):
    df = spark.createDataFrame([(ts(2024, 1, 1), ts(2140, 1, 1))], "s timestamp, e timestamp")
    with pytest.raises(Exception):
        df.select(duration_hours("s", "e")).collect()


def test_exact_mean_is_rounded_once(spark):
    # 10,000 values of 0.01 and 10,001 of 0.00: the exact mean is just below 0.005.
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "v decimal(8,2)")
    assert df.agg(mean_of_decimals(F.col("v"), 2, 2, "decimal(10,2)")).first()[0] == Decimal("0.00")
    ints = spark.createDataFrame([(1,), (2,)], "v int")
    assert ints.agg(mean_of_ints(F.col("v"), 2, "decimal(10,2)")).first()[0] == Decimal("1.50")


def test_safe_percent(spark):
    df = spark.createDataFrame([(1, 32), (1, 0)], "a int, b int")
    assert [r[0] for r in df.select(safe_percent(F.col("a"), F.col("b"))).collect()] == [Decimal("3.13"), None]


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 2192
    assert cal.filter("is_weekend").count() == 626
    first = cal.orderBy("date_key").first()
    assert (first.day_of_week, first.day_name, first.month_name) == (1, "Monday   ", "January  ")


def test_quarter_of_late_night_session(spark):
    df = spark.createDataFrame([(ts(2024, 3, 31, 23, 50), ts(2024, 4, 1, 0, 10))], "s timestamp, e timestamp")
    r = df.select(quarter_label("s"), duration_seconds("s", "e"), marts.to_day("s")).first()
    assert (r[0], r[1], r[2]) == ("2024_q1", 1200, dt.date(2024, 3, 31))


def test_message_time_forms(spark):
    texts = ["2024-05-01T10:00:00", "2024-05-01T10:00:00.5Z", "2024-05-01T10:00:00+00:00", "01.05.2024 10:00", "soon", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_message_time("t")).collect()]
    assert got[0] == got[2] == got[3] == dt.datetime(2024, 5, 1, 10, 0)
    assert got[1] == dt.datetime(2024, 5, 1, 10, 0, 0, 500000)
    assert got[4] is None and got[5] is None


def _sessions(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["user_sessions"])


def test_first_document_wins_and_length_rules(spark):
    e = ts(2024, 2, 1, 2)
    rows = [
        ("aa01", "s1", "u1", ts(2024, 1, 1), ts(2024, 1, 1, 1), ["/home"], "mobile", ["login"], e),
        ("aa02", "s1", "u1", ts(2024, 1, 1), ts(2024, 1, 1, 1), ["/home"], "tablet", ["login"], e),
        ("aa03", "x" * 37, "u2", ts(2024, 1, 1), ts(2024, 1, 1, 1), [], "mobile", [], e),
        ("aa04", "s3", "ж" * 36, ts(2024, 1, 1), ts(2024, 1, 1, 1), [], "mobile", [], e),
        ("aa05", "s4", "u4" + " " * 40, ts(2024, 1, 1), ts(2024, 1, 1, 1), None, None, None, e),
    ]
    c = staging.classify(_sessions(spark, rows), SESSIONS)
    stg = {r.session_id: r for r in staging.stage_classified(c, SESSIONS).collect()}
    assert stg["s1"].device == "mobile"
    assert "x" * 37 not in stg and "s3" in stg
    assert stg["s4"].user_id == "u4" + " " * 34
    bad = {r._id: r.reasons for r in staging.rejected_documents(c, SESSIONS).collect()}
    assert bad == {"aa03": ["max_length:session_id"]}
    passing, refused = facts.split_fact_rule(staging.stage_classified(c, SESSIONS), facts.FACT_SESSIONS)
    assert [r.session_id for r in refused.collect()] == ["s4"]
    counts = {r.session_id: (r.pages_count, r.actions_count) for r in facts.session_rows(passing).collect()}
    assert counts["s3"] == (0, 0)


def test_upsert_replaces_with_null(spark):
    stored = spark.createDataFrame([("k", 5, 1)], "k string, v int, keep int")
    batch = spark.createDataFrame([("k", None, 9), ("n", 1, 2)], "k string, v int, keep int")
    got = {r.k: (r.v, r.keep) for r in upsert_replace(stored, batch, ["k"], keep=["keep"]).collect()}
    assert got == {"k": (None, 1), "n": (1, 2)}


def test_accumulate_doubles_on_rerun(spark):
    run = spark.createDataFrame(
        [("u", ts(2024, 3, 1), ts(2024, 3, 2), 2, 5)],
        "user_id string, first_seen timestamp, last_seen timestamp, total_sessions long, total_actions long",
    )
    once = dimensions.merge_user_totals(None, run)
    twice = dimensions.merge_user_totals(once, run).first()
    assert (twice.total_sessions, twice.total_actions) == (4, 10)
    january = run.withColumn("first_seen", F.lit(ts(2024, 1, 1))).withColumn("last_seen", F.lit(ts(2024, 1, 2)))
    moved = dimensions.merge_user_totals(once, january).first()
    assert moved.first_seen == dt.datetime(2024, 3, 1) and moved.last_seen == dt.datetime(2024, 1, 2)
    assert upsert_accumulate(once, run.withColumn("total_actions", F.lit(None).cast("long")), ["user_id"],
                             dimensions.ACCUMULATE_RULES).first().total_actions is None


def test_surrogate_ids_are_kept_and_grow(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, id long")
    batch = spark.createDataFrame([("b", None), ("c", None), ("d", None)], "k string, id long")
    got = {r.k: r.id for r in assign_surrogate_ids(batch, stored, ["k"], "id").collect()}
    assert got["b"] == 2 and sorted([got["c"], got["d"]]) == [3, 4]


def test_engagement_devices_and_pages(spark):
    f = spark.createDataFrame(
        [Row(session_id="a", user_id="u", start_time=ts(2024, 1, 1, 1), end_time=ts(2024, 1, 1, 2), duration_seconds=3600,
             device="desktop", pages_count=1, actions_count=1),
         Row(session_id="b", user_id="u", start_time=ts(2024, 1, 1, 3), end_time=ts(2024, 1, 1, 4), duration_seconds=3600,
             device="desktop", pages_count=1, actions_count=2),
         Row(session_id="c", user_id="v", start_time=ts(2024, 1, 1, 3), end_time=ts(2024, 1, 1, 4), duration_seconds=1,
             device=None, pages_count=0, actions_count=0)]
    )
    m = {r.user_id: r for r in marts.engagement(f).collect()}
    assert m["u"].unique_pages_visited == 2 and m["u"].devices_used == {"desktop": 1}
    assert m["v"].devices_used == {}


def test_support_mart_group(spark):
    rows = [("t1", "open", 10.0), ("t2", "resolved", 2.0), ("t3", "closed", 3.0)]
    f = spark.createDataFrame(
        [(t, "u", s, "payment", ts(2024, 1, 1), ts(2024, 1, 1), Decimal(h).quantize(Decimal("0.01")), 2) for t, s, h in rows],
        "ticket_id string, user_id string, status string, issue_type string, created_at timestamp, updated_at timestamp, "
        "resolution_time_hours decimal(8,2), messages_count int",
    )
    r = marts.support_metrics(f).first()
    assert (r.total_tickets, r.resolved_tickets, r.avg_resolution_time_h, r.max_resolution_time_h) == (
        3, 2, Decimal("5.00"), Decimal("10.00"))


def test_top_users_can_repeat_a_user(spark):
    mart = spark.createDataFrame(
        [("u", dt.date(2024, 1, d), 1, 10000 - d, Decimal("7499.00"), 1) for d in (1, 2)] + [("v", dt.date(2024, 1, 1), 1, 5, Decimal("5.00"), 1)],
        "user_id string, period_start date, total_sessions int, total_duration_seconds long, avg_session_duration decimal(10,2), total_actions int",
    )
    top = reports.top_users_by_time(mart, 2).collect()
    assert [r.user_id for r in top] == ["u", "u"]
    assert top[0].total_minutes == 166 and top[0].avg_session_minutes == Decimal("124.983333")


def test_reviews_without_a_flag_count_once(spark):
    # Made up: flags that are missing, empty, all NULL, and repeated.
    flags = [None, [], [None], ["spam", None, "spam"]]
    reviews = spark.createDataFrame([("pending", f) for f in flags], "moderation_status string, flags array<string>")
    assert sorted(map(tuple, activity.review_flag_summary(reviews).collect()), key=str) == [("spam", "pending", 1), (None, "pending", 3)]


@pytest.mark.parametrize("few", [1000, 0])
def test_first_row_of_repeated_keys_moves_only_those(spark, few):
    rows = [(f"k{i % 90}", None if i % 90 == 7 else i % 90, f"id{200 - i:03d}") for i in range(100)]
    rows += [(None, None, "id900"), (None, None, "id800"), (None, 1, None)]
    df = spark.createDataFrame(rows, "a string, b int, _id string").repartition(5).withColumn("at", F.spark_partition_id()).cache()
    got = first_per_repeated_key(df, ["a", "b"], few=few)
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, first_per_key(df, ["a", "b"]).collect()))
    assert got.count() == 92
    if few:
        repeated = [f"k{i}" for i in range(10)]
        alone = got.withColumn("now", F.spark_partition_id()).filter(F.col("a").isNotNull() & ~F.col("a").isin(repeated))
        assert alone.filter("at <> now").count() == 0
    df.unpersist()
