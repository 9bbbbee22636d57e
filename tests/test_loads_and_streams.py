"""First loads, repeated loads and event streams, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.merge import absent_rows
from shoplake.operators.storage import Warehouse
from shoplake.plans import replication, staging
from shoplake.session import new_run_folder
from shoplake.sources.documents import read_source
from shoplake.streaming import jobs as streaming
from shoplake.tables import REPLICATED, SOURCE_SCHEMAS

NIGHT = dt.datetime(2024, 5, 1, 2)


def test_an_initialised_warehouse_takes_the_next_load(spark, small_dir):
    wh = Warehouse(spark, new_run_folder(spark, "init"))
    replication.init_warehouse(spark, wh)
    tables = ["stg_user_sessions", "fact_sessions", "fact_reviews", "dim_users", "dim_products", "mart_user_engagement"]
    assert {t: wh.row_count(t) for t in tables} == dict.fromkeys(tables, 0)
    assert dict(wh.read("mart_support_metrics").dtypes)["metric_id"] == "bigint"
    with pytest.raises(ValueError):
        replication.init_warehouse(spark, wh)
    sources = {s.source: read_source(spark, small_dir, s.source) for s in REPLICATED}
    fresh = Warehouse(spark, new_run_folder(spark, "no-init"))
    loaded = replication.replicate(spark, sources, wh).collect()
    assert loaded == replication.replicate(spark, sources, fresh).collect()
    replication.refresh_engagement_mart(wh)
    assert wh.row_count("mart_user_engagement") > 0


def test_the_key_check_reads_only_the_quarters_of_the_batch(spark):
    wh = Warehouse(spark, new_run_folder(spark, "pruning"))
    schema = "k int, period_quarter string"
    wh.replace(spark.createDataFrame([(1, "2024_q1"), (2, "2024_q2")], schema), "t", ["period_quarter"])
    batch = spark.createDataFrame([(2, "2024_q2"), (3, "2024_q2"), (4, None)], schema)
    new = absent_rows(batch, wh.read("t"), ["k", "period_quarter"], "period_quarter")
    assert sorted(r.k for r in new.collect()) == [3, 4]
    plan = new._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and all("2024_q2" in line for line in filters)


def test_equal_recommendation_ids_stop_the_load(spark):
    staging.check_rec_ids(spark.createDataFrame([(1,), (2,)], "rec_id long"))
    with pytest.raises(ValueError):
        staging.check_rec_ids(spark.createDataFrame([(1,), (2,), (1,)], "rec_id long"))


def _events(spark):
    """Three nights: an hour of errors, its repeats and rows without an id, then a row that closes its window."""
    rows = [(f"a{i}", f"e{i}", NIGHT, "error" if i % 2 else "view", "/", NIGHT) for i in range(30)]
    rows += [("n1", None, NIGHT, "error", "/", NIGHT)]
    second, third = NIGHT + dt.timedelta(days=1), NIGHT + dt.timedelta(days=5)
    rows += [("n2", None, NIGHT, "error", "/", second), ("r1", "e1", NIGHT, "error", "/", second)]
    rows += [("z", "last", third, "view", "/", third)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["event_logs"])


def test_alerts_do_not_depend_on_how_exports_are_packed(spark):
    events = _events(spark)
    nights = [events.filter(F.col("exported_at") == F.lit(r[0])) for r in events.select("exported_at").distinct().sort("exported_at").collect()]
    results = []
    for batches in ([events], nights):
        wh = Warehouse(spark, new_run_folder(spark, "alerts"))
        for i, batch in enumerate(batches):
            for _ in range(2):  # a batch replayed after a stop
                streaming.event_window_batch(batch, wh, i, "15 minutes")
                streaming.write_closed_alerts(wh, i)
        assert wh.row_count(streaming.ALERTS) == 1
        results.append([(r.window_start, r.events, r.errors) for r in streaming.error_spike_alerts(wh).collect()])
    assert results[0] == results[1] == [(NIGHT, 31, 16)]
