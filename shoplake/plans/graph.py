"""Graph jobs as iterative DataFrame joins.

Each iteration is a join of the current values with the edge table and an
aggregation by target node (combined on the map side); lineage is cut with
``checkpoint()`` to the session's shared checkpoint folder, so a lost
executor recomputes at most one round.  Only a convergence scalar per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.scratch import materialize

DAMPING = 0.85
# Iterations run between convergence checks and lineage cuts.  Each iteration
# reads the previous ranks twice (flow and dangling mass), so the unchecked
# plan doubles per iteration; five keeps it small.
ROUND = 5


def page_transitions(stg_sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, weighted edges) of page-to-page moves within sessions.

    Nodes are the distinct non-NULL pages; each consecutive pair of different
    pages adds 1 to the edge from the first to the second.
    """
    pages = F.col("pages_visited")
    pairs = stg_sessions.filter(F.size(pages) > 1).select(
        F.explode(F.arrays_zip(F.slice(pages, 1, F.size(pages) - 1), F.slice(pages, 2, F.size(pages) - 1))).alias("z")
    )
    z = pairs.select(F.col("z").getField("0").alias("src"), F.col("z").getField("1").alias("dst"))
    edges = z.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    edges = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = stg_sessions.select(F.explode(pages).alias("page")).filter(F.col("page").isNotNull()).distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, tol: float = 1e-9, max_iter: int = 300) -> DataFrame:
    """PageRank with damping 0.85; dangling nodes spread their rank evenly.

    rank(p) = 0.15/N + 0.85 (sum over edges q->p of rank(q) w(q,p)/W(q)
    + sum over nodes q without out-edges of rank(q)/N).  What dangling nodes
    spread adds the same amount to every page, and that only scales the
    solution.  So the ranks are iterated without it, until the largest relative
    change in a round is below ``tol``, and divided by their sum at the end.
    Raises if they have not settled after ``max_iter`` steps.  Columns:
    ``page, rank``.  Both tables are stored first, since every step reads them
    and what they are made from may be many times as large.
    """
    nodes, edges = materialize(nodes, "pages"), materialize(edges, "page-links")
    if nodes.isEmpty():
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("total_w"))
    norm = materialize(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")), "page-moves")
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0)), "page-ranks")
    for _ in range(-(-max_iter // ROUND)):
        prev = ranks
        for _ in range(ROUND):
            flow = norm.join(ranks.withColumnRenamed("page", "src"), "src").groupBy(F.col("dst").alias("page")).agg(
                F.sum(F.col("p") * F.col("rank")).alias("in_rank")
            )
            ranks = nodes.join(flow, "page", "left").select(
                "page", (1 - DAMPING + DAMPING * F.coalesce(F.col("in_rank"), F.lit(0.0))).alias("rank")
            )
        ranks = materialize(ranks, "page-ranks")
        change, total = ranks.alias("a").join(prev.alias("b"), "page").agg(
            F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("b.rank")), F.sum("a.rank")
        ).first()
        if change < tol:
            return ranks.select("page", (F.col("rank") / total).alias("rank"))
    raise RuntimeError(f"page ranks still change by {change:.1e} after {max_iter} steps")


def user_product_components(fact_reviews: DataFrame) -> DataFrame:
    """Connected groups of users linked through the products they reviewed.

    The label of a component is its smallest user id: users sort before
    products, so the least node of every component is a user.
    """
    edges = fact_reviews.select(
        F.concat(F.lit("0"), "user_id").alias("a"), F.concat(F.lit("1"), "product_id").alias("b")
    )
    nodes = connected_components(edges)
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).alias("component_users"),
        F.count_if(F.col("node").startswith("1")).alias("component_products"),
    )
    named = nodes.filter(F.col("node").startswith("0")).join(sizes, "component")
    return named.select(
        F.expr("substr(node, 2)").alias("user_id"),
        F.expr("substr(component, 2)").alias("component"),
        "component_users",
        "component_products",
    )
