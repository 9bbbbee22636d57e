"""The nightly replication and mart refresh, as jobs over a :class:`Warehouse`.

``extract_load_staging`` replaces the staging tables from the exported
collections, ``transform_staging_to_facts`` appends new fact keys and
recomputes the user dimension, and the two ``refresh_*_mart`` jobs upsert the
daily marts.  Bad documents are quarantined with their reasons instead of
aborting the load.  Every step can be rerun after a failure: staging and the
dimension are recomputed, facts only gain keys they lack, and marts are
rewritten per quarter from a complete result.  Only counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.merge import absent_rows, assign_surrogate_ids, upsert_replace
from shoplake.operators.quality import is_valid
from shoplake.operators.scratch import free_shuffles
from shoplake.operators.storage import Warehouse
from shoplake.plans import dimensions, facts, marts, staging
from shoplake.sources.calendar import dim_date
from shoplake.sources.documents import read_json_exports
from shoplake.tables import (
    ENGAGEMENT_KEY,
    FACTS,
    QUARTER,
    RECOMMENDATIONS,
    REPLICATED,
    SOURCE_SCHEMAS,
    SUPPORT_KEY,
    FactSpec,
    StagingSpec,
)

QUARANTINE = "quarantine"
FACT_QUARANTINE = "quarantine_facts"
UNREADABLE = "quarantine_lines"
ERASED_USERS = "erased_users"
ENGAGEMENT_MART = "mart_user_engagement"
SUPPORT_MART = "mart_support_metrics"

LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("documents", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("staged", T.LongType()),
    ]
)
TRANSFORM_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)
ROW_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_timestamp() -> dt.datetime:
    """The audit time of one run; constant for every row the run writes."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, col: str, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn(col, F.lit(run_ts).cast("timestamp"))


def user_key() -> Column:
    """What stands for a user where the id itself must not be kept."""
    return F.sha2("user_id", 256)


def without_erased(classified: DataFrame, wh: Warehouse) -> DataFrame:
    """Leave out the documents of users that were erased."""
    if "user_id" not in classified.columns or not wh.exists(ERASED_USERS):
        return classified
    erased = wh.read(ERASED_USERS).select(F.col("user_key").alias("_erased"))
    return classified.join(erased, user_key() == F.col("_erased"), "left_anti")


def extract_load_staging(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    wh: Warehouse,
    specs: Sequence[StagingSpec] = REPLICATED,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Validate, deduplicate and replace the staging tables of ``specs``.

    Rejected documents go to the ``quarantine`` table (one partition per
    source).  All tables become current together.  Returns one row per staging
    table: ``table_name, rows_read, documents, rejected, staged``.
    """
    with wh.together():
        return _load_staging(spark, sources, wh, specs, run_ts or run_timestamp())


def _load_staging(
    spark: SparkSession, sources: Mapping[str, DataFrame], wh: Warehouse, specs: Sequence[StagingSpec], run_ts: dt.datetime
) -> DataFrame:
    """One source after the other, so that the cache and the shuffle files hold one at a time."""
    report = []
    for spec in specs:
        raw = sources[spec.source]
        c = without_erased(staging.classify(raw, spec), wh).persist(StorageLevel.MEMORY_AND_DISK)
        # One pass fills the cache and counts documents and rejects.
        row = c.agg(F.count(F.lit(1)), F.count_if(~is_valid())).first()
        rej = stamp(rejected_rows(c, spec), "_quarantined_at", run_ts)
        wh.replace_partition(rej, QUARANTINE, "table_name", spec.source)
        wh.replace(staged_rows(c, spec, run_ts, cached=True), spec.table)
        # Row counts of written Parquet come from the file footers.
        report.append((spec.table, raw.count(), int(row[0]), int(row[1]), wh.read(spec.table).count()))
        c.unpersist()
        del c, rej
        free_shuffles(spark)
    return spark.createDataFrame(report, LOAD_REPORT)


def rejected_rows(classified: DataFrame, spec: StagingSpec) -> DataFrame:
    """Rejected documents with their reasons and the key of their user."""
    key = user_key() if "user_id" in spec.fields else F.lit(None).cast("string")
    return staging.rejected_documents(classified.withColumn("user_key", key), spec, "user_key")


def staged_rows(classified: DataFrame, spec: StagingSpec, run_ts: dt.datetime, cached: bool = False) -> DataFrame:
    """The rows of a staging table with their load time and hash."""
    staged = stamp(staging.stage_classified(classified, spec, cached), "_loaded_at", run_ts)
    return staged.withColumn("_source_hash", F.sha2(staging_json(staged, spec), 256))


def staging_json(df: DataFrame, spec: StagingSpec):
    """Compact JSON of a staged row's business fields in schema order, NULLs kept."""
    return F.to_json(F.struct(*[F.col(c) for c in spec.fields]), staging.JSON_EXACT)


def _fact_batch(wh: Warehouse, spec: FactSpec) -> tuple[DataFrame, DataFrame]:
    stg = wh.read(spec.staging.table)
    passing, refused = facts.split_fact_rule(stg, spec)
    return facts.DERIVE[spec.table](passing), refused


def transform_staging_to_facts(
    spark: SparkSession,
    wh: Warehouse,
    fact_specs: Sequence[FactSpec] = FACTS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Append fact rows for absent keys, quarantine refused rows, recompute ``dim_users``.

    Returns ``table_name, inserted, rejected, total`` for the four facts and
    the user dimension.  All of them become current together.  A second run on
    the same staging inserts nothing.
    """
    with wh.together():
        return _transform(spark, wh, fact_specs, run_ts or run_timestamp())


def _transform(spark: SparkSession, wh: Warehouse, fact_specs: Sequence[FactSpec], run_ts: dt.datetime) -> DataFrame:
    report = []
    for spec in fact_specs:
        rows, refused = _fact_batch(wh, spec)
        target = wh.read_or_none(spec.table)
        before = target.count() if target is not None else 0
        new = absent_rows(rows, target, facts.storage_key(spec), QUARTER if spec.quarter_of else None)
        wh.append(stamp(new, "_loaded_at", run_ts), spec.table, facts.partition_columns(spec))
        refused_rows = refused.select(
            F.lit(spec.table).alias("table_name"),
            F.to_json(F.struct(*[F.col(k) for k in spec.key]), staging.JSON_EXACT).alias("record_key"),
            "reasons",
        )
        wh.replace_partition(stamp(refused_rows, "_quarantined_at", run_ts), FACT_QUARANTINE, "table_name", spec.table)
        total = wh.read(spec.table).count()
        rejected = wh.read(FACT_QUARANTINE).filter(F.col("table_name") == spec.table).count()
        report.append([spec.table, total - before, rejected, total])

    new_dim = stamp(dimensions.dim_users(wh.read("fact_sessions")), "_updated_at", run_ts)
    old_dim = wh.read_or_none("dim_users")
    wh.replace(new_dim, "dim_users")
    current = wh.read("dim_users")
    total_users = current.count()
    new_users = total_users if old_dim is None else current.join(old_dim, "user_id", "left_anti").count()
    report.append(["dim_users", new_users, 0, total_users])
    return spark.createDataFrame([tuple(r) for r in report], TRANSFORM_REPORT)


def replicate(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    wh: Warehouse,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The whole replication: staging, then facts and the user dimension.

    Returns ``table_name, row_count`` for the nine tables it writes.
    """
    run_ts = run_ts or run_timestamp()
    extract_load_staging(spark, sources, wh, REPLICATED, run_ts)
    transform_staging_to_facts(spark, wh, FACTS, run_ts)
    tables = [s.table for s in REPLICATED] + [f.table for f in FACTS] + ["dim_users"]
    return spark.createDataFrame([(t, wh.read(t).count()) for t in tables], ROW_COUNTS)


ROWS_PER_FILE = 1_000_000


def dealt_by_day(rows: DataFrame, count: int, days: int, key: Sequence[str]) -> DataFrame:
    """Deal mart rows out so that each day is one file, or several where a day has very many rows.

    ``count`` is about the number of rows.  Many small days are written by all cores.
    """
    per_day = 1 + count // (days * ROWS_PER_FILE)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, count // ROWS_PER_FILE)
    return rows.repartition(tasks, "period_start", F.pmod(F.xxhash64(*key), F.lit(per_day)))


def merge_into_mart(wh: Warehouse, table: str, batch: DataFrame, key: Sequence[str], keep: Sequence[str] = ()) -> None:
    """Upsert recomputed groups into a stored mart; only the days of ``batch`` are read and written."""
    days = [r[0] for r in batch.select("period_start").distinct().collect()]  # bounded by the calendar
    if not days:
        if not wh.exists(table):
            wh.create(table)
        return
    stored = wh.read_or_none(table)
    if stored is not None:
        stored = stored.filter(F.col("period_start").isin(days))
    merged = upsert_replace(stored, batch, key, keep)
    wh.replace_partitions(dealt_by_day(merged, batch.count(), len(days), key), table)


def refresh_engagement_mart(
    wh: Warehouse,
    run_ts: dt.datetime | None = None,
    day: dt.date | None = None,
) -> None:
    """Upsert the engagement mart from session facts (all days, or one day)."""
    run_ts = run_ts or run_timestamp()
    fact = wh.read("fact_sessions")
    if day is not None:
        fact = fact.filter((F.col(QUARTER) == marts.quarter_of_day(day)) & marts.day_filter("start_time", day))
    batch = stamp(marts.engagement(fact), "_calculated_at", run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    merge_into_mart(wh, ENGAGEMENT_MART, batch, ENGAGEMENT_KEY)
    batch.unpersist()


def refresh_support_mart(
    wh: Warehouse,
    run_ts: dt.datetime | None = None,
    day: dt.date | None = None,
) -> None:
    """Upsert the support mart from ticket facts; new keys get new ``metric_id``s.

    An upsert leaves ``metric_id`` and ``satisfaction_score`` of stored rows alone.
    """
    run_ts = run_ts or run_timestamp()
    fact = wh.read("fact_tickets")
    if day is not None:
        fact = fact.filter(marts.day_filter("created_at", day))
    batch = stamp(marts.support_metrics(fact), "_calculated_at", run_ts)
    stored = wh.read_or_none(SUPPORT_MART)
    batch = assign_surrogate_ids(batch, stored, SUPPORT_KEY, "metric_id")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    merge_into_mart(wh, SUPPORT_MART, batch, SUPPORT_KEY, keep=("metric_id", "satisfaction_score"))
    batch.unpersist()


def stage_recommendations(
    spark: SparkSession, sources: Mapping[str, DataFrame], wh: Warehouse, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Load the recommendation lists, a staging table the nightly load leaves out."""
    report = extract_load_staging(spark, sources, wh, [RECOMMENDATIONS], run_ts)
    staging.check_rec_ids(wh.read(RECOMMENDATIONS.table))
    return report


def load_json_exports(spark: SparkSession, folder: str, wh: Warehouse, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load all five staging tables from document exports kept as JSON text.

    Lines that hold no JSON document go to a table of their own, with their
    export; documents that break a rule are quarantined as in any other load.
    """
    run_ts = run_ts or run_timestamp()
    sources = {}
    with wh.together():
        for name in SOURCE_SCHEMAS:
            sources[name], unreadable = read_json_exports(spark, folder, name)
            wh.replace_partition(stamp(unreadable, "_quarantined_at", run_ts), UNREADABLE, "table_name", name)
        report = extract_load_staging(spark, sources, wh, REPLICATED, run_ts)
        return report.union(stage_recommendations(spark, sources, wh, run_ts))


def build_dim_products(wh: Warehouse, run_ts: dt.datetime | None = None) -> None:
    run_ts = run_ts or run_timestamp()
    wh.replace(stamp(dimensions.dim_products(wh.read("fact_reviews")), "_updated_at", run_ts), "dim_products")


def init_warehouse(spark: SparkSession, wh: Warehouse) -> None:
    """Create all declared tables without rows, and the calendar with one row for each day.

    A warehouse that has any of them is refused, because it would be emptied.
    """
    stored = [t for t in wh.definitions if wh.exists(t)]
    if stored:
        raise ValueError(f"the warehouse {wh.root} has tables already: {', '.join(stored)}")
    with wh.together():
        for table in wh.definitions:
            wh.create(table)
        wh.replace(dim_date(spark), "dim_date")


def load_all(spark: SparkSession, sources: Mapping[str, DataFrame], wh: Warehouse, run_ts: dt.datetime | None = None) -> None:
    """One complete load: staging, facts, both dimensions and both marts."""
    run_ts = run_ts or run_timestamp()
    replicate(spark, sources, wh, run_ts)
    stage_recommendations(spark, sources, wh, run_ts)
    build_dim_products(wh, run_ts)
    refresh_engagement_mart(wh, run_ts)
    refresh_support_mart(wh, run_ts)


def first_run(spark: SparkSession, sources: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Create a warehouse, load an export without documents and then ``sources``; rows of each table after each step."""
    init_warehouse(spark, wh)
    created = {t: wh.row_count(t) for t in wh.definitions}
    load_all(spark, {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}, wh)
    empty = {t: wh.row_count(t) for t in wh.definitions}
    load_all(spark, sources, wh)
    rows = [(t, created[t], empty[t], wh.row_count(t)) for t in wh.definitions]
    return spark.createDataFrame(rows, "table_name string, created_rows long, empty_load_rows long, loaded_rows long")
