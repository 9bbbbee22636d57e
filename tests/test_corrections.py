"""Corrected ticket facts, erased users, ticket versions and exports kept as JSON text.

All rows are made up for the tests, except those of the small sample tables.
"""

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators.storage import Warehouse
from shoplake.plans import corrections, history, replication
from shoplake.session import new_run_folder
from shoplake.sources.documents import read_json_exports, read_source
from shoplake.tables import ALL_STAGING, SOURCE_SCHEMAS, SUPPORT_COLUMNS

DAY = dt.datetime(2024, 5, 1, 9)


def _fact(i, status, issue, day=0, hours=1):
    start = DAY + dt.timedelta(days=day)
    return (f"t{i}", "u", status, issue, start, start + dt.timedelta(hours=hours), hours, 0)


def _mart(wh):
    return {(r.period_start.day, r.issue_type): r for r in wh.read("mart_support_metrics").collect()}


def test_corrections_reach_every_group_they_touch(spark):
    wh = Warehouse(spark, new_run_folder(spark, "corrections"))
    columns = "ticket_id string, user_id string, status string, issue_type string, created_at timestamp, updated_at timestamp, hours int, messages_count int"
    rows = lambda x: spark.createDataFrame(x, columns).withColumn("resolution_time_hours", F.col("hours").cast("decimal(8,2)")).drop("hours")
    stored = [_fact(1, "open", "refund"), _fact(2, "open", "refund"), _fact(3, "open", "payment"), _fact(4, "open", "refund", 1), _fact(5, None, "account", 2)]
    wh.replace(rows(stored), "fact_tickets")
    replication.refresh_support_mart(wh)
    before, folders = _mart(wh), wh.folders("mart_support_metrics")
    # One is resolved, one changes its group and leaves none behind, one moves to a new day; one is not stored.
    current = [_fact(1, "resolved", "refund", 0, 7), _fact(3, "open", "refund"), _fact(4, "open", "refund", 5), _fact(5, None, "account", 2), _fact(9, "open", "refund")]
    changed = corrections.correct_ticket_facts(wh, rows(current))
    assert {(r.ticket_id, r.old_status, r.status, int(r.resolution_time_hours)) for r in changed.collect()} == {
        ("t1", "open", "resolved", 7), ("t3", "open", "open", 1), ("t4", "open", "open", 1)}
    after = _mart(wh)
    assert set(after) == {(1, "refund"), (6, "refund"), (3, "account")}
    assert (after[1, "refund"].total_tickets, after[1, "refund"].resolved_tickets) == (3, 1)
    assert after[1, "refund"].metric_id == before[1, "refund"].metric_id and after[6, "refund"].metric_id > max(r.metric_id for r in before.values())
    # The untouched day keeps its files, and the day without tickets has none.
    assert wh.folders("mart_support_metrics")["period_start=2024-05-03"] == folders["period_start=2024-05-03"]
    assert "period_start=2024-05-02" not in wh.folders("mart_support_metrics")
    state = wh._tables()
    assert corrections.correct_ticket_facts(wh, rows(current)).count() == 0 and wh._tables() == state


def test_corrected_mart_equals_a_new_one(spark, small_dir):
    wh = Warehouse(spark, new_run_folder(spark, "corrected"))
    wh.replace(jobs.replay_nightly_exports(spark, small_dir), "fact_tickets")
    replication.refresh_support_mart(wh)
    assert corrections.correct_ticket_facts(wh, jobs.fact_tickets(spark, small_dir)).count() > 0
    anew = Warehouse(spark, new_run_folder(spark, "anew"))
    anew.replace(wh.read("fact_tickets"), "fact_tickets")
    replication.refresh_support_mart(anew)
    columns = [c for c in SUPPORT_COLUMNS if c != "metric_id"]
    marts = [sorted(map(repr, w.read("mart_support_metrics").select(*columns).collect())) for w in (wh, anew)]
    assert marts[0] == marts[1]


def test_a_correction_leaves_no_replayed_tables(spark, small_dir, monkeypatch):
    replay, files = jobs.replay_nightly_exports, []

    def noted(*given):
        rows = replay(*given)
        files.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(jobs, "replay_nightly_exports", noted)
    assert jobs.correct_ticket_facts(spark, small_dir).count() > 0
    assert files and not any(os.path.exists(urlparse(f).path) for f in files)


def test_erased_users_do_not_come_back(spark, small_dir):
    exports = {s.source: read_source(spark, small_dir, s.source) for s in ALL_STAGING}
    # A document that breaks a rule, of a user who will be erased.
    bad = exports["user_sessions"].filter("user_id = 'user_0000000'").limit(1).withColumns({"_id": F.lit("f" * 24), "start_time": F.lit(None).cast("timestamp")})
    exports["user_sessions"] = exports["user_sessions"].union(bad)
    wh = Warehouse(spark, new_run_folder(spark, "erasure"))
    replication.load_all(spark, exports, wh)
    assert wh.read("quarantine").filter(F.col("_id") == "f" * 24).count() == 1
    report = {r.table_name: (r.rows_before, r.rows_after) for r in corrections.erase_users(wh, ["user_0000000", "nobody"]).collect()}
    assert report["fact_sessions"][0] > report["fact_sessions"][1] and report["dim_users"][0] == report["dim_users"][1] + 1
    assert wh.read("quarantine").filter(F.col("_id") == "f" * 24).count() == 0
    again = corrections.erase_users(wh, ["user_0000000"]).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again)
    replication.load_all(spark, exports, wh)
    assert {t: wh.row_count(t) for t in report} == {t: after for t, (_, after) in report.items()}
    assert wh.read("quarantine").filter(F.col("_id") == "f" * 24).count() == 0


def test_exactly_one_version_holds_at_any_time(spark, small_dir):
    tickets = read_source(spark, small_dir, "support_tickets")
    versions = history.ticket_versions(tickets).cache()
    nights = tickets.select("exported_at").distinct().withColumnRenamed("exported_at", "night")
    first = tickets.groupBy("_id").agg(F.min("exported_at").alias("first"))
    held = first.crossJoin(nights).filter("night >= first").join(versions, "_id")
    held = held.groupBy("_id", "night").agg(F.count_if((F.col("valid_from") <= F.col("night")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("night")))).alias("n"))
    assert held.filter("n <> 1").count() == 0 and held.count() > 100
    assert versions.agg(F.sum("states")).first()[0] == tickets.select("_id", "exported_at").distinct().count()


def test_json_lines_in_every_form(spark):
    folder = new_run_folder(spark, "json")
    lines = [
        '{"_id": {"$oid": "a1"}, "review_id": "r1", "user_id": "u", "product_id": "p", "review_text": "two\\nlines ж \U0001f600", "rating": {"$numberInt": "5"},'
        ' "moderation_status": "pending", "flags": ["spam", null], "submitted_at": {"$date": "2024-05-01T10:00:00.123Z"}, "__v": 0}',
        '{"_id": "a2", "review_id": "r2", "user_id": "u", "product_id": "p", "rating": 4, "moderation_status": "approved", "flags": [],'
        ' "submitted_at": {"$date": {"$numberLong": "1714557600123"}}}',
        '{"_id": "a3", "review_id": "r3", "rating": 9, "submitted_at": "2024-05-01T10:00:00.123Z"}',
        '{"_id": "a4", "review_id": ',
        "[1, 2]",
    ]
    night = dt.datetime(2024, 5, 2, 2, 0, 0, 5)
    rows = spark.createDataFrame([(x, night) for x in lines], "value string, exported_at timestamp")
    rows.coalesce(1).write.partitionBy("exported_at").text(f"{folder}/moderation_queue")
    docs, unreadable = read_json_exports(spark, folder, "moderation_queue")
    got = {r._id: r for r in docs.collect()}
    time = dt.datetime(2024, 5, 1, 10, 0, 0, 123000)
    same = docs.filter(F.col("submitted_at") == F.lit(time.replace(tzinfo=dt.timezone.utc)))
    assert set(got) == {"a1", "a2", "a3"} and same.count() == 3
    assert [got[i].rating for i in ("a1", "a2", "a3")] == [5, 4, 9]
    assert [got[i].flags for i in ("a1", "a2", "a3")] == [["spam", None], [], None]
    assert got["a1"].review_text == "two\nlines ж \U0001f600"
    assert docs.select("exported_at").distinct().collect() == rows.select("exported_at").distinct().collect()
    assert {r.line for r in unreadable.collect()} == set(lines[3:])
    for name in SOURCE_SCHEMAS:
        if name != "moderation_queue":
            spark.createDataFrame([("{}", night)], "value string, exported_at timestamp").write.mode("append").partitionBy("exported_at").text(f"{folder}/{name}")
    wh = Warehouse(spark, new_run_folder(spark, "json-load"))
    replication.load_json_exports(spark, folder, wh)
    assert wh.row_count("stg_moderation_queue") == 2
    assert wh.read("quarantine").select("_id", "reasons").collect()[0][1][-1] == "range:rating"
    assert wh.row_count("quarantine_lines") == 2 + len(SOURCE_SCHEMAS) - 1
