"""Staging: current documents, validated, one per business key.

For each source collection: take the current state of every document (the
row of its latest export), evaluate the table's rules, set failing documents
aside with their reasons, and keep the first valid document per key (the
smallest ``_id``, i.e. first in insertion order).  Values are kept exactly as
stored apart from the trailing-space cut of the length rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.dedup import first_per_key, first_per_repeated_key
from shoplake.operators.documents import current_documents
from shoplake.operators.quality import REASONS, is_valid, validate
from shoplake.tables import RECOMMENDATIONS, StagingSpec

# JSON options that keep NULL fields and full microsecond precision.
JSON_EXACT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def classify(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Current documents of a source with their rule violations (``reasons``)."""
    cols = ["_id", *spec.fields, "exported_at"]
    return validate(current_documents(raw.select(*cols)), spec)


def valid_documents(classified: DataFrame) -> DataFrame:
    return classified.filter(is_valid())


def rejected_documents(classified: DataFrame, spec: StagingSpec, *more: str) -> DataFrame:
    """Quarantine rows: ``table_name, _id, exported_at, reasons`` and the columns ``more``."""
    return classified.filter(~is_valid()).select(
        F.lit(spec.source).alias("table_name"), "_id", "exported_at", REASONS, *more
    )


def stage_classified(classified: DataFrame, spec: StagingSpec, cached: bool = False) -> DataFrame:
    """The staging rows from classified documents; ``cached`` if these are cheap to read several times."""
    first = first_per_repeated_key if cached else first_per_key
    kept = first(valid_documents(classified), spec.key)
    if spec is RECOMMENDATIONS:
        return kept.select(rec_id(), *spec.fields)
    return kept.select(*spec.fields)


def stage(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Build one staging table from its raw source rows."""
    return stage_classified(classify(raw, spec), spec)


def rec_id():
    """Surrogate id of a recommendation list: a 64-bit hash of its key.

    It depends on ``(user_id, last_updated)`` only, so it is the same in every
    run and for every input; :func:`check_rec_ids` makes sure that it is unique.
    """
    return F.xxhash64("user_id", "last_updated").alias("rec_id")


def check_rec_ids(staged: DataFrame) -> None:
    """Raise if two recommendation lists have the same ``rec_id``."""
    clash = staged.groupBy("rec_id").count().filter("count > 1").first()
    if clash is not None:
        raise ValueError(f"{clash['count']} recommendation lists share rec_id {clash['rec_id']}")


def key_text(spec: StagingSpec):
    """The business key as one text value (columns joined by a comma)."""
    if len(spec.key) == 1:
        return F.col(spec.key[0]).cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in spec.key])


def duplicate_keys(classified: DataFrame, spec: StagingSpec) -> DataFrame:
    """Keys held by more than one valid current document.

    Columns: ``key_value, documents, kept_id, identical`` where ``kept_id`` is
    the staged document (smallest ``_id``) and ``identical`` says whether all
    copies agree in every business field.  Aggregated with partial
    aggregation, so a key held by a huge number of documents is combined on
    the map side.
    """
    valid = valid_documents(classified)
    content = F.to_json(F.struct(*[F.col(c) for c in spec.fields]), JSON_EXACT)
    h64, h32 = F.xxhash64(content), F.hash(content)
    agg = valid.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("_id").alias("kept_id"),
        F.min(h64).alias("_lo64"),
        F.max(h64).alias("_hi64"),
        F.min(h32).alias("_lo32"),
        F.max(h32).alias("_hi32"),
    )
    # All copies agree when both content hashes are constant over the group.
    same = (F.col("_lo64") == F.col("_hi64")) & (F.col("_lo32") == F.col("_hi32"))
    return agg.filter("documents > 1").select(
        key_text(spec).alias("key_value"), "documents", "kept_id", same.alias("identical")
    )


def dedup_losers(classified: DataFrame, spec: StagingSpec) -> DataFrame:
    """Per key, the number of ``losers``: valid documents not staged because another holds the key."""
    return valid_documents(classified).groupBy(*spec.key).agg((F.count(F.lit(1)) - 1).alias("losers"))
