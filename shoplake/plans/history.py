"""Queries over the export history: how documents changed from night to night.

Every nightly export holds each document's state that night, so a source
table is also a history.  A document's state at export ``E`` is its row with
the latest ``exported_at`` not after ``E``; :func:`state_history` gives each
state the export at which it was replaced, so "as of every export" counts
are running sums of +1 / -1 changes over the export calendar, which grows
with nights rather than with data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import rounded_ratio
from shoplake.functions.time import hours_from_micros, micros_between
from shoplake.operators.documents import distinct_states, state_history
from shoplake.tables import OPEN_STATUSES

MICROS_PER_HOUR = 3_600_000_000


def ticket_status_transitions(tickets: DataFrame) -> DataFrame:
    """Status changes between consecutive exported states of each ticket document."""
    states = distinct_states(tickets.select("_id", "exported_at", "status"))
    w = Window.partitionBy("_id").orderBy("exported_at")
    pairs = states.select("_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                          F.lag("exported_at").over(w).alias("_prev"))
    changes = pairs.filter(F.col("_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_doc = changes.groupBy("from_status", "to_status", "_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("from_status", "to_status").agg(
        F.sum("_n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("documents")
    )


def counts_as_of_exports(docs: DataFrame, categories: dict[str, Column]) -> DataFrame:
    """Documents in each category as of every distinct export time.

    ``categories`` maps output names to conditions on a state's columns.  Each
    state adds 1 to its category at its export and removes it at the export
    that replaced it; a running sum over the export calendar gives the counts.
    """
    hist = state_history(docs)
    cat_cols = [F.when(cond, 1).otherwise(0).alias(name) for name, cond in categories.items()]
    states = hist.select("exported_at", "valid_until", *cat_cols)
    names = list(categories)
    starts = states.select(F.col("exported_at").alias("t"), *[F.col(n) for n in names])
    ends = states.filter(F.col("valid_until").isNotNull()).select(
        F.col("valid_until").alias("t"), *[(-F.col(n)).alias(n) for n in names]
    )
    deltas = starts.unionByName(ends).groupBy("t").agg(*[F.sum(n).alias(n) for n in names])
    exports = docs.select(F.col("exported_at").alias("t")).distinct()
    timeline = exports.join(deltas, "t", "left")
    # The export calendar is one row per night, so this ordered window is small.
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        F.col("t").alias("exported_at"),
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(w).cast("long").alias(n) for n in names],
    )


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Open and total ticket documents as of every nightly export."""
    out = counts_as_of_exports(
        tickets.select("_id", "exported_at", "status"),
        {"open_documents": F.col("status").isin(*OPEN_STATUSES), "total_documents": F.lit(True)},
    )
    return out.select("exported_at", "open_documents", "total_documents")


def moderation_backlog_daily(reviews: DataFrame) -> DataFrame:
    """Pending, decided and other review documents as of every nightly export."""
    s = F.col("moderation_status")
    pending = F.coalesce(s == "pending", F.lit(False))
    decided = F.coalesce(s.isin("approved", "rejected"), F.lit(False))
    return counts_as_of_exports(
        reviews.select("_id", "exported_at", "moderation_status"),
        {"pending": pending, "decided": decided, "other": ~pending & ~decided},
    )


def moderation_decision_latency(reviews: DataFrame) -> DataFrame:
    """Per decided status: documents, mean and maximum wait for the decision in hours."""
    s = F.col("moderation_status")
    decided = reviews.filter(s.isNotNull() & (s != "pending"))
    first = decided.groupBy("_id").agg(
        F.min_by(F.struct("moderation_status", "submitted_at", "exported_at"), F.col("exported_at")).alias("d")
    )
    waits = first.select(
        F.col("d.moderation_status").alias("moderation_status"),
        micros_between(F.col("d.submitted_at"), F.col("d.exported_at")).alias("_us"),
    ).filter("_us IS NOT NULL")
    per = waits.groupBy("moderation_status").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("_us").cast("decimal(28,0)")).alias("_sum"), F.max("_us").alias("_max")
    )
    return per.select(
        "moderation_status",
        "documents",
        rounded_ratio(F.col("_sum"), F.col("documents") * MICROS_PER_HOUR, 2, "decimal(12,2)").alias("avg_hours"),
        hours_from_micros(F.col("_max"), "decimal(12,2)").alias("max_hours"),
    )


VERSIONED = ("ticket_id", "user_id", "status", "issue_type", "created_at")


def ticket_versions(tickets: DataFrame) -> DataFrame:
    """The periods in which a ticket document kept its state, by the exports that carried it.

    A period starts at a document's first export and wherever one of the columns
    ``VERSIONED`` differs from the export before; it ends where the next starts.
    ``states`` counts its exports.
    """
    by_time = Window.partitionBy("_id").orderBy("exported_at")
    state = F.struct(*VERSIONED)
    numbered = distinct_states(tickets.select("_id", "exported_at", *VERSIONED)).select(
        "*",
        F.row_number().over(by_time).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("_id")).alias("exports"),
        F.lag(state).over(by_time).alias("before"),
    )
    starts = numbered.filter((F.col("number") == 1) | ~F.col("before").eqNullSafe(state))
    return starts.select(
        "_id",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
        *VERSIONED,
        (F.coalesce(F.lead("number").over(by_time), F.col("exports") + 1) - F.col("number")).cast("long").alias("states"),
    )
