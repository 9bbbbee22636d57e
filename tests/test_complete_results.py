"""Jobs that must not lose results on long chains, heavy users or odd inputs.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.text import product_number_from_id
from shoplake.operators.components import connected_components
from shoplake.operators.storage import Warehouse
from shoplake.operators.totals import running_totals
from shoplake.plans import graph, history
from shoplake.session import new_run_folder


def test_a_chain_of_users_is_one_component(spark):
    rows = [(f"u{i:03d}", f"p{j:03d}") for i in range(250) for j in (i, i + 1)]
    got = graph.user_product_components(spark.createDataFrame(rows, "user_id string, product_id string")).collect()
    assert len(got) == 250
    assert {tuple(r)[1:] for r in got} == {("u000", 250, 251)}


def test_components_ignore_null_ends_and_keep_loops(spark):
    links = spark.createDataFrame([(1, 2), (None, 3), (4, 4), (5, 2), (7, 6)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 4: 4, 6: 6, 7: 6}


def test_page_ranks_solve_the_equation(spark):
    sessions = spark.createDataFrame([(["/a", "/b", "/c", "/a"],), (["/c", "/d"],), (["/e", "/a"],)], "pages_visited array<string>")
    nodes, edges = graph.page_transitions(sessions)
    got = {r.page: r.rank for r in graph.pagerank(nodes, edges).collect()}
    out = {}
    for r in edges.collect():
        out.setdefault(r.src, {})[r.dst] = r.w
    ranks = dict.fromkeys(got, 1 / len(got))
    for _ in range(500):
        loose = sum(ranks[p] for p in got if p not in out)
        ranks = {
            p: 0.15 / len(got) + 0.85 * (loose / len(got) + sum(ranks[q] * w[p] / sum(w.values()) for q, w in out.items() if p in w))
            for p in got
        }
    assert all(abs(got[p] - ranks[p]) < 1e-6 for p in got)


def test_running_totals_over_a_hot_key_and_null_keys(spark):
    rows = [("hot" if i % 3 else None, i * 7919 % 1000, i % 5) for i in range(1000)]
    got = running_totals(spark.createDataFrame(rows, "k string, o int, v int").repartition(5), ["v"], ["o"], by=["k"]).collect()
    assert len(got) == 1000
    for r in got[::37]:
        assert r.before_v == sum(v for k, o, v in rows if k == r.k and o < r.o)


def test_tables_without_rows_can_be_read(spark):
    wh = Warehouse(spark, new_run_folder(spark, "empty-table"))
    empty = spark.createDataFrame([], "a int, quarter string")
    wh.replace(empty, "t", ["quarter"])
    assert wh.read("t").columns == ["a", "quarter"] and wh.row_count("t") == 0
    wh.append(spark.createDataFrame([(1, "2024q1")], empty.schema), "t", ["quarter"])
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "2024q1")]


def test_long_waits_do_not_overflow(spark):
    far, near = dt.datetime(9990, 1, 1), dt.datetime(1, 1, 2)
    rows = [(f"{i:024x}", "approved", near, far) for i in range(60)]
    reviews = spark.createDataFrame(rows, "_id string, moderation_status string, submitted_at timestamp, exported_at timestamp")
    (got,) = history.moderation_decision_latency(reviews).collect()
    assert got.documents == 60 and got.avg_hours == got.max_hours


def test_an_id_with_a_final_newline_is_no_product(spark):
    rows = spark.createDataFrame([("prod_12",), ("prod_12\n",)], "id string").select(product_number_from_id(F.col("id")))
    assert [r[0] for r in rows.collect()] == [12, None]
