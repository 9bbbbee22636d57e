"""Streaming ingestion and mart maintenance with ``foreachBatch``.

Each job reads an export stream (``spark.readStream`` over export files),
and every micro-batch is merged into Parquet tables of a
:class:`~shoplake.operators.storage.Warehouse`.  Progress is checkpointed, so
a restarted query resumes after the last committed batch; every batch write
is idempotent (insert-if-absent, or a rewrite keyed by the batch id), so a
batch replayed after a failure changes nothing twice.

A micro-batch may hold several nightly exports.  The jobs process the
exports of a batch in ``exported_at`` order (first arrival, per-export
watermarks), so the result is the same however the exports are packed into
batches, including one export per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.merge import absent_rows, upsert_replace
from shoplake.operators.quality import is_valid, validate
from shoplake.operators.storage import Warehouse
from shoplake.plans import facts, marts, staging
from shoplake.plans.replication import merge_into_mart
from shoplake.tables import ENGAGEMENT_KEY, FACT_SESSIONS, QUARTER, SESSIONS, SOURCE_SCHEMAS, TICKETS

STREAM_QUARANTINE = "stream_quarantine"


def export_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of export files of collection ``name`` (a folder or a glob)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


# -- sessions -> facts (-> engagement mart) -------------------------------------------
def _first_arrivals(rows: DataFrame, key) -> DataFrame:
    """Per key, the earliest row by ``exported_at`` then ``_id``."""
    from pyspark.sql import Window

    w = Window.partitionBy(*key).orderBy("exported_at", "_id")
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def session_fact_batch(batch: DataFrame, wh: Warehouse, batch_id: int) -> DataFrame:
    """Merge one micro-batch of session documents into the session facts.

    Every row is checked on its own against the staging rules and the fact
    rule; failing rows go to the stream quarantine (rewritten per batch id).
    Passing rows become facts; per key only the first arrival counts, and a
    key already stored changes nothing.  Returns the facts inserted.
    """
    checked = validate(batch.select("_id", *SESSIONS.fields, "exported_at"), SESSIONS)
    fact_rule = F.col("pages_visited").isNull() | F.col("actions").isNull()
    reasons = F.array_sort(
        F.array_compact(
            F.concat(
                F.col("reasons"),
                F.array(
                    F.when(F.col("pages_visited").isNull(), F.lit("not_null:pages_visited")),
                    F.when(F.col("actions").isNull(), F.lit("not_null:actions")),
                ),
            )
        )
    )
    checked = checked.withColumn("reasons", reasons).persist()
    bad = checked.filter(~is_valid()).select(
        F.lit(SESSIONS.source).alias("source"), "_id", "exported_at", "reasons"
    )
    wh.replace_partition(bad.withColumn("batch_id", F.lit(batch_id)), STREAM_QUARANTINE, "batch_id", batch_id)
    passing = checked.filter(is_valid() & ~fact_rule)
    rows = facts.session_rows(_first_arrivals(passing, FACT_SESSIONS.key))
    target = wh.read_or_none(FACT_SESSIONS.table)
    new = absent_rows(rows, target, facts.storage_key(FACT_SESSIONS), QUARTER).withColumn("_batch_id", F.lit(batch_id))
    new = new.persist()
    wh.append(new, FACT_SESSIONS.table, [QUARTER])
    checked.unpersist()
    return new


def refresh_touched_engagement(wh: Warehouse, touched: DataFrame, run_ts: dt.datetime) -> None:
    """Recompute the engagement mart groups of the given user-days from all stored facts."""
    groups = touched.select("user_id", marts.to_day("start_time").alias("period_start")).distinct()
    quarters = [r[0] for r in touched.select(QUARTER).distinct().collect()]  # bounded by the calendar
    fact = wh.read(FACT_SESSIONS.table).filter(F.col(QUARTER).isin(quarters))
    affected = fact.join(
        groups, (fact.user_id == groups.user_id) & (marts.to_day(fact.start_time) == groups.period_start), "left_semi"
    )
    batch = marts.engagement(affected).withColumn("_calculated_at", F.lit(run_ts).cast("timestamp")).persist()
    merge_into_mart(wh, "mart_user_engagement", batch, ENGAGEMENT_KEY)
    batch.unpersist()


def stream_sessions_to_facts(stream: DataFrame, wh: Warehouse, checkpoint: str, update_mart: bool = False):
    """Run the session fact stream (and optionally the engagement mart) to the end."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session_fact_batch(batch, wh, batch_id).unpersist()
        if update_mart:
            # The batch's own inserts, read back: a replayed batch finds the same rows.
            touched = wh.read(FACT_SESSIONS.table).filter(F.col("_batch_id") == batch_id)
            refresh_touched_engagement(wh, touched, dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    return run_to_end(stream, handle, checkpoint)


# -- tickets: current staged state -----------------------------------------------------
TICKET_DOCS = "stream_ticket_documents"


def ticket_state_batch(batch: DataFrame, wh: Warehouse) -> None:
    """Merge one micro-batch of ticket documents into the staged ticket table.

    The document table keeps each ``_id``'s latest exported state with its
    rule check; a state replaces the stored one only when it is newer, so a
    replayed batch changes nothing.  The staged table is then rebuilt for the
    ticket ids whose documents changed: the valid document with the smallest
    ``_id`` per ticket id, and no row where no valid document is left.
    """
    cols = ["_id", *TICKETS.fields, "exported_at"]
    latest = staging.classify(batch.select(*cols), TICKETS)
    stored = wh.read_or_none(TICKET_DOCS)
    if stored is not None:
        newer = latest.join(stored.select("_id", F.col("exported_at").alias("_seen")), "_id", "left").filter(
            F.col("_seen").isNull() | (F.col("exported_at") > F.col("_seen"))
        ).drop("_seen")
    else:
        newer = latest
    newer = newer.checkpoint()
    touched_ids = newer.select("ticket_id")
    if stored is not None:
        touched_ids = touched_ids.unionByName(stored.join(newer.select("_id"), "_id", "left_semi").select("ticket_id"))
    touched_ids = touched_ids.filter(F.col("ticket_id").isNotNull()).distinct().checkpoint()
    # Both tables change together, so a replayed batch finds either both old or both new.
    with wh.together():
        wh.replace(upsert_replace(stored, newer, ["_id"]), TICKET_DOCS)
        restaged = staging.stage_classified(wh.read(TICKET_DOCS).join(touched_ids, "ticket_id", "left_semi"), TICKETS)
        current = wh.read_or_none(TICKETS.table)
        kept = current.join(touched_ids, "ticket_id", "left_anti") if current is not None else None
        wh.replace(restaged if kept is None else kept.unionByName(restaged, allowMissingColumns=True), TICKETS.table)


def stream_ticket_current_state(stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    return run_to_end(stream, lambda b, i: ticket_state_batch(b, wh), checkpoint)


# -- events: windowed counts behind a watermark ----------------------------------------------
COUNTED_EVENTS = "stream_counted_events"
EVENT_TIME_STATE = "stream_event_time"
WATERMARK_DELAY = dt.timedelta(hours=48)


def _export_watermarks(rows: DataFrame, wh: Warehouse, batch_id: int) -> tuple[DataFrame, dt.datetime | None]:
    """Watermark of every export in a batch: latest event time of earlier exports minus the delay.

    The per-export maxima of one batch are a handful of rows (one per night),
    so they are ordered on the driver together with the stored maximum of
    earlier batches.
    """
    spark = rows.sparkSession
    per_export = rows.groupBy("exported_at").agg(F.max("timestamp").alias("m")).orderBy("exported_at").collect()
    state = wh.read_or_none(EVENT_TIME_STATE)
    running = None
    if state is not None:
        running = state.filter(F.col("batch_id") < batch_id).agg(F.max("max_time")).first()[0]
    marks = []
    for r in per_export:
        marks.append((r["exported_at"], running - WATERMARK_DELAY if running is not None else None))
        if r["m"] is not None and (running is None or r["m"] > running):
            running = r["m"]
    schema = "exported_at timestamp, watermark timestamp"
    return spark.createDataFrame(marks, schema), running


def event_window_batch(batch: DataFrame, wh: Warehouse, batch_id: int, window: str) -> None:
    """Merge one micro-batch of events into the counted-event table.

    Rows with no time are ignored; a row whose window ends at or before its
    export's watermark is dropped; of the rest, only the first arrival of an
    event id counts (earliest export, then smallest ``_id``), and an event id
    counted in an earlier batch is not counted again (NULL is an id like any
    other).  Counted rows of a batch
    are rewritten under the batch id, so a replayed batch is idempotent.
    """
    rows = batch.filter(F.col("timestamp").isNotNull()).persist()
    marks, running = _export_watermarks(rows, wh, batch_id)
    win = F.window("timestamp", window)
    kept = rows.join(F.broadcast(marks), "exported_at").withColumn("w", win).filter(
        F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark"))
    )
    first = _first_arrivals(kept, ["event_id"])
    counted = wh.read_or_none(COUNTED_EVENTS)
    if counted is not None:
        earlier = counted.filter(F.col("batch_id") < batch_id).select(F.col("event_id").alias("_counted"))
        first = first.join(earlier, F.col("event_id").eqNullSafe(F.col("_counted")), "left_anti")
    out = first.select(
        "event_id",
        "event_type",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.lit(batch_id).alias("batch_id"),
    )
    wh.replace_partition(out, COUNTED_EVENTS, "batch_id", batch_id)
    if running is not None:
        state = rows.sparkSession.createDataFrame([(batch_id, running)], "batch_id long, max_time timestamp")
        wh.replace_partition(state, EVENT_TIME_STATE, "batch_id", batch_id)
    rows.unpersist()


def stream_event_windows(
    stream: DataFrame, wh: Warehouse, checkpoint: str, window: str, alerts: bool = False
) -> StreamingQuery:
    """Count events per window; with ``alerts``, also write the alerts of windows as they close."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        event_window_batch(batch, wh, batch_id, window)
        if alerts:
            write_closed_alerts(wh, batch_id)

    return run_to_end(stream, handle, checkpoint)


def hourly_counts(wh: Warehouse) -> DataFrame:
    """Counted events per hour window and event type."""
    return wh.read(COUNTED_EVENTS).groupBy("window_start", "window_end", "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


# Alert rule: a window with at least this many events and this share of errors.
ALERT_MIN_EVENTS = 20
ALERT_ERROR_SHARE = 0.30
ALERTS = "stream_error_alerts"


def _spikes(counted: DataFrame) -> DataFrame:
    """Windows whose counted events are many enough and at least 30% errors."""
    per = counted.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "error").alias("errors")
    )
    return per.filter((F.col("events") >= ALERT_MIN_EVENTS) & (F.col("errors") * 10 >= F.col("events") * 3))


def _watermark(wh: Warehouse, before_batch: int | None = None) -> dt.datetime | None:
    """The watermark that the batches so far (or those before one) set for the next."""
    state = wh.read_or_none(EVENT_TIME_STATE)
    if state is None:
        return None
    if before_batch is not None:
        state = state.filter(F.col("batch_id") < before_batch)
    latest = state.agg(F.max("max_time")).first()[0]
    return None if latest is None else latest - WATERMARK_DELAY


def write_closed_alerts(wh: Warehouse, batch_id: int) -> None:
    """Write the alerts of the windows that this batch's event times close.

    No later row can enter a closed window, so an alert never changes.  Alerts
    are stored under the batch id, so a replayed batch writes the same ones.
    """
    closed, closing = _watermark(wh, batch_id), _watermark(wh, batch_id + 1)
    ended = F.lit(False) if closing is None else F.col("window_end") <= F.lit(closing)
    if closed is not None:
        ended = ended & (F.col("window_end") > F.lit(closed))
    wh.replace_partition(_spikes(wh.read(COUNTED_EVENTS).filter(ended)), ALERTS, "batch_id", batch_id)


def error_spike_alerts(wh: Warehouse) -> DataFrame:
    """The alerts given so far, and those that the windows still open would give if they closed now."""
    counted, closed = wh.read(COUNTED_EVENTS), _watermark(wh)
    still_open = counted if closed is None else counted.filter(F.col("window_end") > F.lit(closed))
    return wh.read(ALERTS).drop("batch_id").unionByName(_spikes(still_open))
