"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.scratch import ScratchTables, materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its least node) of every node that has a link.

    Alternates two steps until the links stop changing: every node's larger
    neighbours are linked to its least neighbour, then its smaller ones are.
    Both keep the components as they are, and the links become stars around
    each component's least node after a number of rounds that grows with the
    logarithm of the graph's size, also for long chains.  Links with a NULL
    end are ignored; a link from a node to itself makes a component of one.
    """
    given = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u IS NOT NULL AND v IS NOT NULL")
    with ScratchTables(links.sparkSession) as work:
        edges = work.store(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
        state = _fingerprint(edges)
        while True:
            before, old = state, edges
            edges = work.store(_small_star(_large_star(old)), "links")
            work.delete(old)
            state = _fingerprint(edges)
            if state == before:
                break
        least = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
        return materialize(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(least).distinct(), "parts")


def _fingerprint(edges: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u OR u = v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).filter("u <> v").union(
        edges.filter("u = v")
    ).distinct()
