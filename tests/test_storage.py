"""Tables that change together, declared columns and jobs that stop midway.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.storage import Warehouse
from shoplake.plans import replication
from shoplake.session import new_run_folder
from shoplake.sources.documents import read_source
from shoplake.streaming import jobs as streaming
from shoplake.tables import ALL_STAGING, SOURCE_SCHEMAS, TICKETS


class Stopped(Exception):
    pass


class Interrupted(Warehouse):
    """A warehouse whose job dies before the given write."""

    writes_left = 0

    def _write(self, df, table, by):
        if self.writes_left == 0:
            raise Stopped
        self.writes_left -= 1
        return super()._write(df, table, by)


def contents(wh):
    """The business columns of every table, whatever the order and the times of the run."""
    out = {}
    for table in wh._tables():
        df = wh.read(table)
        df = df.select(*[c for c in df.columns if not c.startswith("_") or c == "_id"])
        df = df.select(*[F.to_json(c).alias(c) if df.schema[c].dataType.typeName() in ("map", "array") else F.col(c) for c in df.columns])
        out[table] = sorted(map(repr, df.collect()))
    return out


def test_a_step_that_stops_between_two_writes_changes_nothing(spark, small_dir):
    exports = {s.source: read_source(spark, small_dir, s.source) for s in ALL_STAGING}
    early = {n: df.filter(F.col("exported_at") < "2024-09-01") for n, df in exports.items()}
    clean = Warehouse(spark, new_run_folder(spark, "clean"))
    replication.replicate(spark, early, clean)
    first = contents(clean)
    replication.replicate(spark, exports, clean)
    second = contents(clean)
    wh = Interrupted(spark, new_run_folder(spark, "stopped"))
    wh.writes_left = -1
    replication.replicate(spark, early, wh)
    for step in (replication.extract_load_staging, None):
        for writes in (0, 1, 3):
            wh.writes_left = writes
            before = contents(wh)
            with pytest.raises(Stopped):
                if step:
                    step(spark, exports, wh)
                else:
                    replication.transform_staging_to_facts(spark, wh)
            assert contents(wh) == before
        assert (contents(wh) == first) == (step is not None)
        wh.writes_left = -1
        replication.extract_load_staging(spark, exports, wh)
    replication.transform_staging_to_facts(spark, wh)
    assert contents(wh) == second


def _ticket(i, status, night):
    day = dt.datetime(2024, 5, 1, 12)
    return (f"{i:024x}", f"t{i}", "u", status, "refund", [], day, day, dt.datetime(2024, 5, night, 2))


def test_a_stopped_ticket_batch_can_be_replayed(spark):
    wh = Interrupted(spark, new_run_folder(spark, "tickets"))
    wh.writes_left = -1
    schema = SOURCE_SCHEMAS["support_tickets"]
    streaming.ticket_state_batch(spark.createDataFrame([_ticket(1, "open", 2), _ticket(2, "open", 2)], schema), wh)
    later = spark.createDataFrame([_ticket(2, "closed", 3), _ticket(3, "open", 3)], schema)
    for writes in (0, 1):
        wh.writes_left = writes
        with pytest.raises(Stopped):
            streaming.ticket_state_batch(later, wh)
        assert dict(wh.read(TICKETS.table).select("ticket_id", "status").collect()) == {"t1": "open", "t2": "open"}
    wh.writes_left = -1
    streaming.ticket_state_batch(later, wh)
    streaming.ticket_state_batch(later, wh)
    assert dict(wh.read(TICKETS.table).select("ticket_id", "status").collect()) == {"t1": "open", "t2": "closed", "t3": "open"}


def test_left_out_columns_get_their_defaults_and_nulls_stay(spark):
    wh = Warehouse(spark, new_run_folder(spark, "defaults"))
    replication.init_warehouse(spark, wh)
    assert wh.row_count("dim_date") == 2192 and len(wh.definitions) == 14
    wh.append(spark.createDataFrame([("p", "3")], "product_id string, review_count string"), "dim_products")
    wh.append(spark.createDataFrame([("q",)], "product_id string"), "dim_products")
    wh.append(spark.createDataFrame([("r", None)], "product_id string, review_count int"), "dim_products")
    rows = {r.product_id: r for r in wh.read("dim_products").collect()}
    assert {p: r.review_count for p, r in rows.items()} == {"p": 3, "q": 0, "r": None}
    assert all(r.first_mentioned is None and r._updated_at is not None for r in rows.values())
    wh.append(spark.createDataFrame([("u", dt.date(2024, 5, 1))], "user_id string, period_start date"), "mart_user_engagement")
    row = wh.read("mart_user_engagement").first()
    assert (row.total_sessions, row.devices_used, row.period_end) == (0, {}, None)


def _session(i, user, day):
    start = dt.datetime(2024, 5, day, 10)
    return (f"s{i}", user, start, start + dt.timedelta(minutes=5), 300, "mobile", 2, 1, None, "2024_q2")


def test_refreshing_a_day_writes_that_day_only(spark):
    wh = Warehouse(spark, new_run_folder(spark, "one-day"))
    columns = wh.definitions["fact_sessions"].columns
    wh.append(spark.createDataFrame([_session(i, f"u{i % 3}", 1 + i % 4) for i in range(24)], columns), "fact_sessions")
    replication.refresh_engagement_mart(wh)
    before = wh.folders("mart_user_engagement")
    wh.append(spark.createDataFrame([_session(99, "u0", d) for d in (1, 2)], columns), "fact_sessions")
    replication.refresh_engagement_mart(wh, day=dt.date(2024, 5, 2))
    after = wh.folders("mart_user_engagement")
    assert {p for p in after if after[p] != before.get(p)} == {"period_start=2024-05-02"}
    replication.refresh_engagement_mart(wh, day=dt.date(2024, 5, 9))  # a day without sessions
    assert wh.folders("mart_user_engagement") == after
    for day in (1, 3, 4):
        replication.refresh_engagement_mart(wh, day=dt.date(2024, 5, day))
    by_day = contents(wh)["mart_user_engagement"]
    replication.refresh_engagement_mart(wh)
    assert contents(wh)["mart_user_engagement"] == by_day
