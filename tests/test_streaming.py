"""Streams fed one export file per micro-batch, stopped and restarted midway.

The export files are cut from the small sample tables by export time, so
each micro-batch holds a few nightly exports; results must equal the
DuckDB statement over the whole table, with no row counted twice.
"""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark
from shoplake.operators.storage import Warehouse
from shoplake.plans.oracle_sql import STATEMENTS
from shoplake.sources.documents import read_source
from shoplake.streaming import jobs as streaming
from shoplake.tables import FACT_COLUMNS, TICKETS

CHUNKS = 6


def _split_exports(spark, source_dir, name, folder):
    """Write the table as CHUNKS files in export order, with increasing file times."""
    raw = read_source(spark, source_dir, name)
    times = sorted(r[0] for r in raw.select("exported_at").distinct().collect())
    bounds = [times[i * len(times) // CHUNKS] for i in range(CHUNKS)] + [None]
    paths = []
    for i in range(CHUNKS):
        part = raw.filter(F.col("exported_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("exported_at") < F.lit(bounds[i + 1]))
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        src = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dst = os.path.join(folder, f"chunk{i:02d}.parquet")
        os.rename(os.path.join(tmp, src), dst)
        stamp = time.time() - 1000 + i
        os.utime(dst, (stamp, stamp))
        paths.append(dst)
    return paths


def _stream(spark, folder, name):
    return streaming.export_stream(spark, f"{folder}/chunk*.parquet", name, files_per_batch=1)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_connection(small_dir)


def test_session_facts_stream_restart(spark, small_dir, duck):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    paths = _split_exports(spark, small_dir, "user_sessions", folder)
    late = [p + ".later" for p in paths[3:]]
    for p, q in zip(paths[3:], late):
        os.rename(p, q)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-"))
    cp = f"{wh.root}/_cp"
    streaming.stream_sessions_to_facts(_stream(spark, folder, "user_sessions"), wh, cp, update_mart=True)
    for p, q in zip(paths[3:], late):
        os.rename(q, p)
    # Restart from the checkpoint: only the new files are read.
    streaming.stream_sessions_to_facts(_stream(spark, folder, "user_sessions"), wh, cp, update_mart=True)
    got = wh.read("fact_sessions").select(*FACT_COLUMNS["fact_sessions"])
    assert got.count() == got.select("session_id", "start_time").distinct().count()
    assert diff(rows_of_spark(got), rows_of_duckdb(duck, STATEMENTS["stream_sessions_to_facts"])) == ""
    mart = wh.read("mart_user_engagement")
    assert mart.agg(F.sum("total_sessions")).first()[0] == got.count()


def test_ticket_state_stream(spark, small_dir, duck):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    _split_exports(spark, small_dir, "support_tickets", folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-"))
    streaming.stream_ticket_current_state(_stream(spark, folder, "support_tickets"), wh, f"{wh.root}/_cp")
    got = wh.read(TICKETS.table).select(*TICKETS.fields)
    assert diff(rows_of_spark(got), rows_of_duckdb(duck, STATEMENTS["stream_ticket_current_state"])) == ""


def test_event_windows_stream(spark, small_dir, duck):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    _split_exports(spark, small_dir, "event_logs", folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-"))
    streaming.stream_event_windows(_stream(spark, folder, "event_logs"), wh, f"{wh.root}/_cp", "1 hour")
    got = streaming.hourly_counts(wh)
    assert diff(rows_of_spark(got), rows_of_duckdb(duck, STATEMENTS["stream_event_counts_windowed"])) == ""
