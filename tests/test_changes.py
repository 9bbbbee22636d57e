"""Loads by what changed, and the model of returning users.  Sessions of single users are made up for the tests."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F
from shoplake import jobs
from shoplake.plans import  replication, staging, user_returns

CHANGES = """
WITH states AS (SELECT DISTINCT * FROM {source}),
before AS (
    SELECT exported_at, lag(exported_at) OVER w AS earlier,
           {content} AS content, lag({content}) OVER w AS content_before
    FROM states WINDOW w AS (PARTITION BY _id ORDER BY exported_at))
SELECT exported_at::TIMESTAMP, count(*) FILTER (earlier IS NULL), count(*) FILTER (earlier IS NOT NULL AND content IS DISTINCT FROM content_before),
       count(*) FILTER (earlier IS NOT NULL AND content IS NOT DISTINCT FROM content_before)
FROM before GROUP BY exported_at
"""


def rows_of(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_later_sessions_do_not_change_return_probabilities(spark, small_dir):
    sessions = jobs.fact_sessions(spark, small_dir)
    until = sessions.filter(F.col("start_time") < F.lit(user_returns.DEFAULT_TIME).cast("timestamp"))
    got, expected = (rows_of(user_returns.return_probabilities(s).scores, ["user_id", "return_probability"]) for s in (sessions, until))
    assert got == expected and len(got) == until.select("user_id").distinct().count()


def test_return_model_tells_regular_users_apart(spark):
    start = user_returns.DEFAULT_TIME
    rows = [(f"weekly {u}", start - dt.timedelta(days=7 * k + u % 7, hours=1)) for u in range(40) for k in range(50)]
    rows += [(f"once {u}", start - dt.timedelta(days=5 * u + 1)) for u in range(80)]
    res = user_returns.return_probabilities(spark.createDataFrame(rows, "user_id string, start_time timestamp"))
    got = {r.user_id: r.return_probability for r in res.scores.collect()}
    assert len(got) == 120 and res.holdout_auc > 0.9
    assert min(p for u, p in got.items() if u.startswith("weekly")) > 0.8 > 0.3 > max(p for u, p in got.items() if u.startswith("once"))
    nobody = user_returns.return_probabilities(spark.createDataFrame([], "user_id string, start_time timestamp"))
    assert nobody.scores.isEmpty() and nobody.model is None
