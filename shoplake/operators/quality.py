"""Data-quality rules of the staging tables.

Parquet tables do not enforce ``NOT NULL``, ``CHECK`` or ``varchar(n)``, so the
rules are evaluated as columns.  Each document gets the sorted list of rule
labels it breaks (``not_null:user_id``, ``max_length:session_id``,
``range:rating``); an empty list means it is valid.  As in a ``varchar(n)``
column, a value that is too long only because of trailing spaces is cut to
the limit instead of rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.tables import StagingSpec

REASONS = "reasons"


def not_null_violation(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit(f"not_null:{col}"))


def length_violation(col: str, limit: int) -> Column:
    """Too long even after dropping trailing spaces (length in characters)."""
    c = F.col(col)
    return F.when(F.length(F.rtrim(c)) > limit, F.lit(f"max_length:{col}"))


def range_violation(col: str, lo: int, hi: int) -> Column:
    """Outside ``[lo, hi]``; a NULL passes."""
    c = F.col(col)
    return F.when(~c.between(lo, hi), F.lit(f"range:{col}"))


def cut_to_length(col: str, limit: int) -> Column:
    """Trailing spaces beyond the limit are cut, as a ``varchar(n)`` store does."""
    c = F.col(col)
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def violation_labels(spec: StagingSpec) -> Column:
    """Sorted distinct labels of the rules a row breaks."""
    checks = [not_null_violation(c) for c in spec.not_null]
    checks += [length_violation(c, n) for c, n in spec.max_length.items()]
    checks += [range_violation(c, lo, hi) for c, (lo, hi) in spec.ranges.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate(docs: DataFrame, spec: StagingSpec) -> DataFrame:
    """Add ``reasons`` and apply the length cut to the limited columns.

    Validation is evaluated on the stored values before any cut, so that a
    value too long through other characters is reported rather than cut.
    """
    labelled = docs.withColumn(REASONS, violation_labels(spec))
    cuts = {c: cut_to_length(c, n) for c, n in spec.max_length.items()}
    return labelled.withColumns(cuts)


def is_valid() -> Column:
    return F.size(F.col(REASONS)) == 0


def rule_parts(reasons: Column) -> Column:
    """Split each ``rule:column`` label into a struct of rule and column."""
    return F.transform(
        reasons,
        lambda r: F.struct(
            F.substring_index(r, ":", 1).alias("rule"),
            F.substring_index(r, ":", -1).alias("column_name"),
        ),
    )
