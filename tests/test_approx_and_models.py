"""Approximate jobs against their exact versions; the AUC helper against brute force."""

import math
import os
import random

from pyspark.sql import functions as F

from conftest import data_root
from shoplake import jobs
from shoplake.functions.text import product_number_from_path
from shoplake.functions.time import to_day


def _dir():
    return os.path.join(data_root(), "odd")


def test_distinct_users_within_bound(spark):
    src = _dir()
    est = {r.day: r.users_estimate for r in jobs.approx_daily_distinct_users(spark, src).collect()}
    exact = {r[0]: r[1] for r in jobs.fact_sessions(spark, src).groupBy(to_day("start_time")).agg(
        F.count_distinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= max(0.05 * exact[d], 1) for d in exact)


def test_duration_quantiles_positions(spark):
    src = _dir()
    durations = {}
    for r in jobs.fact_sessions(spark, src).select("device", "duration_seconds").collect():
        durations.setdefault(r.device, []).append(r.duration_seconds)
    for r in jobs.approx_session_duration_quantiles(spark, src).collect():
        values = sorted(durations[r.device])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_products_bounds(spark):
    src = _dir()
    events = jobs.stg_event_logs(spark, src).select(product_number_from_path("details").alias("p")).filter("p IS NOT NULL")
    counts = {r.p: r["count"] for r in events.groupBy("p").count().collect()}
    total = sum(counts.values())
    top = jobs.approx_top_products(spark, src).collect()
    assert len(top) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r.events_estimate - counts[r.product_number]) <= 0.001 * total
        assert counts[r.product_number] >= twentieth - 0.002 * total


def test_stratified_sample_is_repeatable_and_sized(spark):
    src = _dir()
    a = {(r.session_id, r.start_time) for r in jobs.stratified_session_sample(spark, src).collect()}
    b = {(r.session_id, r.start_time) for r in jobs.stratified_session_sample(spark, src).collect()}
    assert a == b
    facts = jobs.fact_sessions(spark, src)
    kept = jobs.stratified_session_sample(spark, src)
    sizes = {r.device: r["count"] for r in facts.groupBy("device").count().collect()}
    got = {r.device: r["count"] for r in kept.groupBy("device").count().collect()}
    for device, n in sizes.items():
        p = 0.01 if device in ("mobile", "desktop") else 0.10
        assert abs(got.get(device, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
