"""Runnable jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of nightly exports (``user_sessions.parquet``,
``event_logs.parquet``, ...).  Jobs that maintain stored tables run the real
load, merge and refresh steps into a warehouse folder under the session's
checkpoint root; reports read that warehouse.  Within one Spark application
the warehouse built from a given export folder is built once and reused by
every report (:func:`warehouse_for`); jobs whose point is the write itself
(replication, refreshes, surrogate ids) build their own fresh warehouse.
Each function returns a DataFrame with the job's published columns.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.scratch import ScratchTables
from shoplake.operators.storage import Warehouse
from shoplake.plans import activity, approx, facts, history, replication, reports, staging
from shoplake.session import configure, new_run_folder
from shoplake.sources.calendar import dim_date
from shoplake.sources.documents import read_source
from shoplake.tables import (
    ALL_STAGING,
    DIM_PRODUCT_COLUMNS,
    DIM_USER_COLUMNS,
    ENGAGEMENT_COLUMNS,
    EVENTS,
    FACT_COLUMNS,
    FACTS,
    RECOMMENDATIONS,
    REPLICATED,
    REVIEWS,
    SESSIONS,
    SOURCE_SCHEMAS,
    SUPPORT_COLUMNS,
    TICKETS,
    BY_SOURCE,
)

SOURCES = tuple(SOURCE_SCHEMAS)
DEFAULT_REFRESH_DAY = dt.date(2025, 3, 31)

_lock = threading.Lock()
_built: dict[tuple, Warehouse] = {}


def _sources(spark: SparkSession, source_dir: str, names=SOURCES) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


def build_warehouse(spark: SparkSession, source_dir: str, label: str = "warehouse") -> Warehouse:
    """Run the full nightly build into a fresh warehouse folder.

    Replication (staging, facts, user dimension), the recommendation staging
    table, the product dimension and both marts.
    """
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, label))
    src = _sources(spark, source_dir)
    replication.load_all(spark, src, wh)
    return wh


def _files(spark: SparkSession, source_dir: str) -> tuple:
    """Name, size and time of every export file, so that changed exports are loaded anew."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for source in SOURCES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{source}.parquet")
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir`` in this application (built on first use)."""
    configure(spark)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), _files(spark, source_dir))
    with _lock:
        wh = _built.get(key)
        if wh is None or not wh.exists("mart_support_metrics"):
            wh = build_warehouse(spark, source_dir)
            _built[key] = wh
    return wh


def _classified(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    configure(spark)
    return staging.classify(read_source(spark, source_dir, spec.source), spec)


def _table(spark, source_dir, name, columns=None) -> DataFrame:
    df = warehouse_for(spark, source_dir).read(name)
    return df.select(*columns) if columns else df


# -- staging ------------------------------------------------------------------
def _staging_job(spec):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        cols = ["rec_id", *spec.fields] if spec is RECOMMENDATIONS else list(spec.fields)
        return _table(spark, source_dir, spec.table, cols)

    job.__name__ = spec.table
    job.__doc__ = f"The staged {spec.entity}: current documents, validated, first per key."
    return job


stg_user_sessions = _staging_job(SESSIONS)
stg_event_logs = _staging_job(EVENTS)
stg_support_tickets = _staging_job(TICKETS)
stg_moderation_queue = _staging_job(REVIEWS)
stg_user_recommendations = _staging_job(RECOMMENDATIONS)


def extract_load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly load into a fresh warehouse; per-table read, document, reject and staged counts."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "load"))
    return replication.extract_load_staging(spark, _sources(spark, source_dir, [s.source for s in REPLICATED]), wh)


def transform_staging_to_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly load then transform into an empty warehouse; inserted and rejected rows."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "transform"))
    replication.extract_load_staging(spark, _sources(spark, source_dir, [s.source for s in REPLICATED]), wh)
    return replication.transform_staging_to_facts(spark, wh)


def replicate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole replication on an empty warehouse; rows per written table."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "replicate"))
    return replication.replicate(spark, _sources(spark, source_dir, [s.source for s in REPLICATED]), wh)


def init_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the declared tables, load an empty export, then the full ones; rows per table after each step."""
    configure(spark)
    return replication.first_run(spark, _sources(spark, source_dir), Warehouse(spark, new_run_folder(spark, "init")))


def correct_ticket_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the ticket facts that a history of nightly loads leaves up to date; returns what changed."""
    from shoplake.plans import corrections

    wh = Warehouse(spark, new_run_folder(spark, "correct-tickets"))
    with ScratchTables(spark) as work:
        # Only the ticket facts of the replay are kept, so disks never hold all its tables beside the current ones.
        wh.replace(replay_nightly_exports(spark, source_dir, Warehouse(spark, work.folder("replay"))), "fact_tickets")
    replication.refresh_support_mart(wh)
    return corrections.correct_ticket_facts(wh, fact_tickets(spark, source_dir))


def erase_users(spark: SparkSession, source_dir: str, user_ids: Sequence[str] = ("user_0000000",)) -> DataFrame:
    """Erase users from a warehouse built from the exports; rows per table before and after."""
    from shoplake.plans import corrections

    return corrections.erase_users(build_warehouse(spark, source_dir, "erase"), user_ids)


def load_changed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the history of exports, then the latest one as a nightly load; new and changed documents of each."""
    from shoplake.plans import changes

    configure(spark)
    sources = _sources(spark, source_dir, [s.source for s in REPLICATED])
    latest = max((t for df in sources.values() if (t := df.agg(F.max("exported_at")).first()[0])), default=None)
    wh = Warehouse(spark, new_run_folder(spark, "changes"))
    if latest is None:
        return changes.load_changes(spark, sources, wh)
    before = {name: df.filter(F.col("exported_at") < F.lit(latest)) for name, df in sources.items()}
    nightly = {name: df.filter(F.col("exported_at") == F.lit(latest)) for name, df in sources.items()}
    return changes.load_changes(spark, before, wh).union(changes.load_changes(spark, nightly, wh))


# -- facts and dimensions -------------------------------------------------------
def fact_sessions(spark, source_dir):
    """Session facts with durations and list counts."""
    return _table(spark, source_dir, "fact_sessions", FACT_COLUMNS["fact_sessions"])


def fact_events(spark, source_dir):
    return _table(spark, source_dir, "fact_events", FACT_COLUMNS["fact_events"])


def fact_tickets(spark, source_dir):
    return _table(spark, source_dir, "fact_tickets", FACT_COLUMNS["fact_tickets"])


def fact_reviews(spark, source_dir):
    return _table(spark, source_dir, "fact_reviews", FACT_COLUMNS["fact_reviews"])


def dim_users(spark, source_dir):
    return _table(spark, source_dir, "dim_users", DIM_USER_COLUMNS)


def dim_products(spark, source_dir):
    return _table(spark, source_dir, "dim_products", DIM_PRODUCT_COLUMNS)


# -- marts --------------------------------------------------------------------
def mart_user_engagement(spark, source_dir):
    return _table(spark, source_dir, replication.ENGAGEMENT_MART, ENGAGEMENT_COLUMNS)


def mart_support_metrics(spark, source_dir):
    return _table(spark, source_dir, replication.SUPPORT_MART, SUPPORT_COLUMNS)


def _day_refresh(spark, source_dir, refresh, table, columns, day):
    """Refresh one day of the stored mart from the stored facts."""
    wh = warehouse_for(spark, source_dir)
    refresh(wh, day=day)
    return wh.read(table).filter(F.col("period_start") == F.lit(day)).select(*columns)


def mart_user_engagement_day(spark, source_dir, day: dt.date = DEFAULT_REFRESH_DAY):
    """Refresh the engagement mart for one day; returns that day's rows."""
    return _day_refresh(
        spark, source_dir, replication.refresh_engagement_mart, replication.ENGAGEMENT_MART, ENGAGEMENT_COLUMNS, day
    )


def mart_support_metrics_day(spark, source_dir, day: dt.date = DEFAULT_REFRESH_DAY):
    """Refresh the support mart for one creation day; returns that day's rows."""
    return _day_refresh(
        spark, source_dir, replication.refresh_support_mart, replication.SUPPORT_MART, SUPPORT_COLUMNS, day
    )


# -- reports --------------------------------------------------------------------
def top_users_by_time(spark, source_dir):
    return reports.top_users_by_time(mart_user_engagement(spark, source_dir))


def support_resolution_rate(spark, source_dir):
    return reports.support_resolution_rate(mart_support_metrics(spark, source_dir))


def sessions_by_weekday(spark, source_dir):
    return reports.sessions_by_weekday(fact_sessions(spark, source_dir), dim_date(spark))


def source_counts(spark, source_dir):
    configure(spark)
    return reports.source_counts(_sources(spark, source_dir))


def layer_counts(spark, source_dir):
    wh = warehouse_for(spark, source_dir)
    tables = [("staging", s.table, wh.read(s.table)) for s in REPLICATED]
    tables += [("fact", f.table, wh.read(f.table)) for f in FACTS]
    tables += [("mart", m, wh.read(m)) for m in (replication.ENGAGEMENT_MART, replication.SUPPORT_MART)]
    return reports.labelled_counts(tables)


def reconcile_counts(spark, source_dir):
    wh = warehouse_for(spark, source_dir)
    entries = []
    for spec, fact in zip(REPLICATED, FACTS):
        c = _classified(spark, source_dir, spec)
        refused = wh.read(replication.FACT_QUARANTINE).filter(F.col("table_name") == fact.table)
        entries.append((spec.entity, c, staging.dedup_losers(c, spec), wh.read(spec.table), refused, wh.read(fact.table)))
    return reports.reconcile_counts(entries)


def popular_pages_actions(spark, source_dir):
    return reports.popular_pages_actions(stg_user_sessions(spark, source_dir))


def ticket_status_breakdown(spark, source_dir):
    return reports.ticket_status_breakdown(stg_support_tickets(spark, source_dir))


def validation_report(spark, source_dir):
    return reports.union_all([reports.validation_counts(_classified(spark, source_dir, s), s) for s in ALL_STAGING])


def quarantine_bad_rows(spark, source_dir):
    """The quarantined documents of all five staging loads, with their reasons."""
    return _table(spark, source_dir, replication.QUARANTINE, ["table_name", "_id", "exported_at", "reasons"])


def duplicate_key_report(spark, source_dir):
    parts = [
        staging.duplicate_keys(_classified(spark, source_dir, s), s).select(
            F.lit(s.source).alias("table_name"), "key_value", "documents", "kept_id", "identical"
        )
        for s in REPLICATED
    ]
    return reports.union_all(parts)


def time_bounds_violations(spark, source_dir):
    return reports.time_bounds_violations(stg_user_sessions(spark, source_dir), stg_event_logs(spark, source_dir))


def source_row_hashes(spark, source_dir):
    return reports.source_row_hashes(stg_event_logs(spark, source_dir))


def quarterly_partition_counts(spark, source_dir):
    wh = warehouse_for(spark, source_dir)
    return reports.quarterly_partition_counts(wh.read("fact_sessions"), wh.read("fact_events"))


def staging_json_export(spark, source_dir):
    return reports.staging_json_export(stg_support_tickets(spark, source_dir))


def support_metric_ids(spark, source_dir, cutoff: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)):
    """Two support-mart upserts (exports before ``cutoff``, then all); keys and ids."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "metric-ids"))
    src = read_source(spark, source_dir, TICKETS.source)
    early = {TICKETS.source: src.filter(F.col("exported_at") < F.lit(cutoff))}
    replication.extract_load_staging(spark, early, wh, [TICKETS])
    _tickets_only_facts(spark, wh)
    replication.refresh_support_mart(wh)
    later = Warehouse(spark, new_run_folder(spark, "metric-ids-full"))
    replication.extract_load_staging(spark, {TICKETS.source: src}, later, [TICKETS])
    _tickets_only_facts(spark, later)
    # The second run upserts into the mart the first run stored.
    later.replace(wh.read(replication.SUPPORT_MART), replication.SUPPORT_MART)
    replication.refresh_support_mart(later)
    return later.read(replication.SUPPORT_MART).select("period_start", "issue_type", "metric_id")


def _tickets_only_facts(spark, wh):
    spec = next(f for f in FACTS if f.table == "fact_tickets")
    rows = facts.fact_rows(wh.read(spec.staging.table), spec)
    wh.replace(rows.withColumn("_loaded_at", F.current_timestamp()), spec.table)


# -- analytics --------------------------------------------------------------------
def user_360_profile(spark, source_dir):
    return activity.user_360_profile(
        fact_sessions(spark, source_dir),
        stg_support_tickets(spark, source_dir),
        fact_reviews(spark, source_dir),
        stg_user_recommendations(spark, source_dir),
    )


def product_activity_summary(spark, source_dir):
    return activity.product_activity_summary(
        stg_event_logs(spark, source_dir), fact_reviews(spark, source_dir), stg_user_recommendations(spark, source_dir)
    )


def conversion_funnel_daily(spark, source_dir):
    return activity.conversion_funnel_daily(stg_user_sessions(spark, source_dir))


def weekly_cohort_retention(spark, source_dir):
    return activity.weekly_cohort_retention(fact_sessions(spark, source_dir))


def overlapping_user_sessions(spark, source_dir):
    return activity.overlapping_user_sessions(fact_sessions(spark, source_dir))


def concurrent_sessions_hourly(spark, source_dir):
    return activity.concurrent_sessions_hourly(fact_sessions(spark, source_dir))


def ticket_first_response_time(spark, source_dir):
    return activity.ticket_first_response_time(stg_support_tickets(spark, source_dir))


def ticket_messages_flat(spark, source_dir):
    return activity.ticket_messages_flat(stg_support_tickets(spark, source_dir))


def sla_breach_tickets(spark, source_dir):
    return activity.sla_breach_tickets(fact_tickets(spark, source_dir))


def review_flag_summary(spark, source_dir):
    return activity.review_flag_summary(stg_moderation_queue(spark, source_dir))


def recommendation_hit_rate(spark, source_dir):
    return activity.recommendation_hit_rate(stg_user_recommendations(spark, source_dir), fact_reviews(spark, source_dir))


def recommended_product_counts(spark, source_dir):
    return activity.recommended_product_counts(stg_user_recommendations(spark, source_dir))


def event_type_hourly_counts(spark, source_dir):
    return activity.event_type_hourly_counts(stg_event_logs(spark, source_dir))


def product_page_views(spark, source_dir):
    return activity.product_page_views(stg_event_logs(spark, source_dir))


def late_arrival_report(spark, source_dir):
    configure(spark)
    src = _sources(spark, source_dir)
    return activity.late_arrival_report({n: (df, BY_SOURCE[n].business_time) for n, df in src.items()})


def export_batch_counts(spark, source_dir):
    configure(spark)
    return activity.export_batch_counts(_sources(spark, source_dir))


def session_duration_histogram(spark, source_dir):
    return activity.session_duration_histogram(fact_sessions(spark, source_dir))


def device_mix_daily(spark, source_dir):
    return activity.device_mix_daily(fact_sessions(spark, source_dir))


def engagement_rollup_periods(spark, source_dir):
    return activity.engagement_rollup_periods(mart_user_engagement(spark, source_dir))


def product_rating_trends(spark, source_dir):
    return activity.product_rating_trends(fact_reviews(spark, source_dir))


def user_monthly_duration_rank(spark, source_dir):
    return activity.user_monthly_duration_rank(fact_sessions(spark, source_dir))


def user_return_gaps(spark, source_dir):
    return activity.user_return_gaps(fact_sessions(spark, source_dir))


# -- export history -------------------------------------------------------------
def ticket_status_transitions(spark, source_dir):
    configure(spark)
    return history.ticket_status_transitions(read_source(spark, source_dir, "support_tickets"))


def ticket_versions(spark, source_dir):
    """The periods in which each ticket document kept its state."""
    configure(spark)
    return history.ticket_versions(read_source(spark, source_dir, "support_tickets"))


def ticket_backlog_daily(spark, source_dir):
    configure(spark)
    return history.ticket_backlog_daily(read_source(spark, source_dir, "support_tickets"))


def moderation_backlog_daily(spark, source_dir):
    configure(spark)
    return history.moderation_backlog_daily(read_source(spark, source_dir, "moderation_queue"))


def moderation_decision_latency(spark, source_dir):
    configure(spark)
    return history.moderation_decision_latency(read_source(spark, source_dir, "moderation_queue"))


# -- approximate ------------------------------------------------------------------
def approx_daily_distinct_users(spark, source_dir):
    return approx.approx_daily_distinct_users(fact_sessions(spark, source_dir))


def approx_session_duration_quantiles(spark, source_dir):
    return approx.approx_session_duration_quantiles(fact_sessions(spark, source_dir))


def approx_top_products(spark, source_dir):
    return approx.approx_top_products(stg_event_logs(spark, source_dir))


def approx_resolution_time_percentiles(spark, source_dir):
    return approx.approx_resolution_time_percentiles(fact_tickets(spark, source_dir))


def stratified_session_sample(spark, source_dir, seed: int = 42):
    return approx.stratified_session_sample(fact_sessions(spark, source_dir), seed)



# -- replays of the nightly history -------------------------------------------------
def replay_nightly_exports(spark, source_dir, wh: Warehouse | None = None):
    """Replay the replication over every export in order; returns the final ticket facts.

    Writes the replayed session, event, ticket and review facts, and staging as
    of the last export, into ``wh``, an empty warehouse (a fresh one by default).
    """
    from shoplake.plans import replay

    configure(spark)
    src = _sources(spark, source_dir, [s.source for s in REPLICATED])
    calendar = replay.replay_calendar(*src.values()).persist()
    wh = wh or Warehouse(spark, new_run_folder(spark, "replay"))
    for fact in FACTS:
        with ScratchTables(spark) as work:
            rows = replay.replayed_facts(src[fact.staging.source], fact, calendar, work.store)
            if fact.quarter_of:
                rows = rows.withColumn("period_quarter", F.concat(
                    F.year(fact.quarter_of).cast("string"), F.lit("_q"), F.quarter(fact.quarter_of).cast("string")))
            wh.replace(rows, fact.table, facts.partition_columns(fact))
            work.free_shuffles()
    replication.extract_load_staging(spark, src, wh)
    calendar.unpersist()
    return wh.read("fact_tickets").select(*FACT_COLUMNS["fact_tickets"])


def dim_users_accumulate(spark, source_dir):
    """The accumulating user merge replayed over every nightly session export."""
    from shoplake.plans import replay

    configure(spark)
    raw = read_source(spark, source_dir, SESSIONS.source)
    calendar = replay.replay_calendar(raw).persist()
    wh = Warehouse(spark, new_run_folder(spark, "dim-users-accumulate"))
    with ScratchTables(spark) as work:
        wh.replace(replay.accumulated_users(raw, SESSIONS, calendar, work.store), "dim_users")
    calendar.unpersist()
    return wh.read("dim_users").select("user_id", "first_seen", "last_seen", "total_sessions", "total_actions")


# -- streaming ----------------------------------------------------------------------
def _stream_run(spark, source_dir, name, label):
    from shoplake.streaming import jobs as streaming

    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, label))
    stream = streaming.export_stream(spark, f"{source_dir.rstrip('/')}/{name}.parquet*", name)
    return streaming, wh, stream, f"{wh.root}/_checkpoints/{label}"


def stream_sessions_to_facts(spark, source_dir):
    """Stream session documents into insert-only session facts, checkpointed."""
    streaming, wh, stream, cp = _stream_run(spark, source_dir, "user_sessions", "stream-session-facts")
    streaming.stream_sessions_to_facts(stream, wh, cp)
    return wh.read("fact_sessions").select(*FACT_COLUMNS["fact_sessions"])


def stream_engagement_mart_update(spark, source_dir):
    """Keep the engagement mart current from the session fact stream."""
    streaming, wh, stream, cp = _stream_run(spark, source_dir, "user_sessions", "stream-engagement")
    streaming.stream_sessions_to_facts(stream, wh, cp, update_mart=True)
    return wh.read(replication.ENGAGEMENT_MART).select(*ENGAGEMENT_COLUMNS)


def stream_ticket_current_state(spark, source_dir):
    """Upsert each ticket's current staged state from the ticket export stream."""
    streaming, wh, stream, cp = _stream_run(spark, source_dir, "support_tickets", "stream-tickets")
    streaming.stream_ticket_current_state(stream, wh, cp)
    return wh.read(TICKETS.table).select(*TICKETS.fields)


def stream_event_counts_windowed(spark, source_dir):
    """Hourly event counts per type behind a 48-hour watermark."""
    streaming, wh, stream, cp = _stream_run(spark, source_dir, "event_logs", "stream-event-counts")
    streaming.stream_event_windows(stream, wh, cp, "1 hour")
    return streaming.hourly_counts(wh)


def stream_error_spike_alerts(spark, source_dir):
    """15-minute windows where errors make up an unusual share of traffic."""
    streaming, wh, stream, cp = _stream_run(spark, source_dir, "event_logs", "stream-error-alerts")
    streaming.stream_event_windows(stream, wh, cp, "15 minutes", alerts=True)
    return streaming.error_spike_alerts(wh)


# -- graphs ---------------------------------------------------------------------------
def page_transition_rank(spark, source_dir):
    """PageRank of site pages over page-to-page moves within staged sessions."""
    from shoplake.plans import graph

    nodes, edges = graph.page_transitions(stg_user_sessions(spark, source_dir))
    return graph.pagerank(nodes, edges)


def user_product_components(spark, source_dir):
    """Connected groups of users linked through the products they reviewed."""
    from shoplake.plans import graph

    return graph.user_product_components(fact_reviews(spark, source_dir))


def near_duplicate_reviews(spark, source_dir):
    """Pairs of reviews with nearly the same text (MinHash LSH, exact Jaccard)."""
    from shoplake.plans import similarity

    return similarity.near_duplicate_reviews(fact_reviews(spark, source_dir))


# -- models ---------------------------------------------------------------------------
def _model_folder(spark, label):
    return Warehouse(spark, new_run_folder(spark, label))


def _save_metrics(spark, wh, name, metrics: dict):
    rows = [(k, float(v)) for k, v in metrics.items()]
    wh.replace(spark.createDataFrame(rows, "metric string, value double"), f"{name}_metrics")


def review_moderation_classifier(spark, source_dir):
    """Score pending reviews by probability of rejection; stores the model and hold-out AUC."""
    from shoplake.plans import models

    res = models.review_moderation_classifier(stg_moderation_queue(spark, source_dir))
    wh = _model_folder(spark, "review-classifier")
    res.model.write().overwrite().save(f"{wh.root}/model")
    _save_metrics(spark, wh, "review_classifier", {"holdout_auc": res.holdout_auc})
    wh.replace(res.scores, "pending_review_scores")
    return wh.read("pending_review_scores")


def ticket_resolution_time_model(spark, source_dir):
    """Predict resolution hours of open tickets; stores the model, hold-out and baseline errors."""
    from shoplake.plans import models

    res = models.ticket_resolution_time_model(fact_tickets(spark, source_dir), stg_support_tickets(spark, source_dir))
    wh = _model_folder(spark, "ticket-model")
    if res.model is not None:
        res.model.write().overwrite().save(f"{wh.root}/model")
    _save_metrics(spark, wh, "ticket_model", {"holdout_mae": res.holdout_mae, "baseline_mae": res.baseline_mae})
    wh.replace(res.predictions, "open_ticket_predictions")
    return wh.read("open_ticket_predictions")


def user_return_model(spark, source_dir):
    """Probability of each user to come back within 30 days; stores the model and hold-out AUC."""
    from shoplake.plans import user_returns

    res = user_returns.return_probabilities(fact_sessions(spark, source_dir))
    wh = _model_folder(spark, "return-model")
    if res.model is not None:
        res.model.write().overwrite().save(f"{wh.root}/model")
    _save_metrics(spark, wh, "return_model", {"holdout_auc": res.holdout_auc})
    wh.replace(res.scores, "return_probabilities")
    return wh.read("return_probabilities")


def product_recommendations_cf(spark, source_dir):
    """New product lists per user from review ratings (ALS collaborative filtering)."""
    from shoplake.plans import models

    return models.product_recommendations_cf(fact_reviews(spark, source_dir))


def user_engagement_kmeans(spark, source_dir):
    """Engagement segments of users from their session, action and device features."""
    from shoplake.plans import models

    return models.user_engagement_kmeans(fact_sessions(spark, source_dir))
