"""Document versions: the current state of each document and states over time.

Every nightly export carries the state a document had that night, so a
document (``_id``) appears once per export, sometimes twice when a file was
loaded twice.  The current document is the row of the latest export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_documents(docs: DataFrame) -> DataFrame:
    """Per ``_id``, the row with the latest ``exported_at``.

    Rows equal in ``_id`` and ``exported_at`` are copies, so any of them is the
    state.  ``row_number() == 1`` lets Spark apply a partial group limit before
    the shuffle, so each map task sends at most one row per document even when
    a document repeats heavily.
    """
    w = Window.partitionBy("_id").orderBy(F.col("exported_at").desc())
    return docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_states(docs: DataFrame) -> DataFrame:
    """One row per ``(_id, exported_at)``: the exported states, copies removed."""
    w = Window.partitionBy("_id", "exported_at").orderBy(F.lit(1))
    return docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def state_history(docs: DataFrame) -> DataFrame:
    """Each exported state with the export at which it was replaced.

    Adds ``valid_until``: the next ``exported_at`` of the same document, NULL
    for the current state.  A state is the document's state at every export
    ``E`` with ``exported_at <= E < valid_until``.
    """
    w = Window.partitionBy("_id").orderBy("exported_at")
    following = docs.withColumn("valid_until", F.lead("exported_at").over(w))
    # A copy is followed by its like, so the last one of each export stays.
    return following.filter("valid_until IS NULL OR valid_until > exported_at")


def export_calendar(*frames: DataFrame) -> DataFrame:
    """Distinct export times of the given sources, with their rank (0 first).

    Exports are nightly, so this table grows with the calendar, not with the
    data: a few hundred rows per year.  The single-partition window that ranks
    them is therefore bounded.
    """
    times = None
    for df in frames:
        t = df.select("exported_at").distinct()
        times = t if times is None else times.union(t)
    times = times.distinct()
    return times.withColumn("export_index", F.row_number().over(Window.orderBy("exported_at")) - 1)
