"""Keyed merges into stored tables: the Parquet form of ``ON CONFLICT``.

* :func:`absent_rows` - insert-if-absent: batch rows whose key is not stored.
* :func:`upsert_replace` - new keys are added, matched rows take the listed
  columns from the batch (an incoming NULL overwrites), other columns and
  unmatched stored rows stay.
* :func:`upsert_accumulate` - the same join with a rule per column: keep the
  stored value, replace it, or add the batch's value to it.
* :func:`assign_surrogate_ids` - ids that new keys get once and keep.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP = "keep"
REPLACE = "replace"
ADD = "add"


def absent_rows(
    batch: DataFrame, target: DataFrame | None, key: Sequence[str], partition: str | None = None
) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (a left anti join).

    A rerun of the same batch finds every key stored and adds nothing.  With
    ``partition``, a storage partition column that is part of the key, only the
    stored partitions that the batch touches are read.
    """
    if target is None:
        return batch
    if partition is not None:
        touched = [r[0] for r in batch.select(partition).distinct().collect()]  # bounded by the calendar
        target = target.filter(F.col(partition).isin([p for p in touched if p is not None]))
    return batch.join(target.select(*key), list(key), "left_anti")


def _flagged(df: DataFrame, flag: str, prefix: str, key: Sequence[str]) -> DataFrame:
    cols = [F.col(c).alias(c if c in key else f"{prefix}{c}") for c in df.columns]
    return df.select(*cols, F.lit(True).alias(flag))


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    rules: Mapping[str, str],
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key`` with a rule per non-key column.

    ``rules`` maps columns to ``keep``, ``replace`` or ``add``; a column not
    listed is replaced.  Columns present in only one side are kept from it.
    The merged frame has the target's columns followed by new batch columns.
    """
    if target is None:
        return batch
    old = _flagged(target, "_old", "o_", key)
    new = _flagged(batch, "_new", "n_", key)
    joined = old.join(new, list(key), "full_outer")
    matched_new = F.col("_new").isNotNull()
    matched_old = F.col("_old").isNotNull()
    out = [F.col(k) for k in key]
    columns = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    for c in columns:
        if c in key:
            continue
        o, n = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c not in batch.columns:
            out.append(o.alias(c))
            continue
        if c not in target.columns:
            out.append(n.alias(c))
            continue
        rule = rules.get(c, REPLACE)
        if rule == KEEP:
            value = F.when(matched_old, o).otherwise(n)
        elif rule == ADD:
            value = F.when(matched_old & matched_new, o + n).when(matched_new, n).otherwise(o)
        else:
            value = F.when(matched_new, n).otherwise(o)
        out.append(value.alias(c))
    return joined.select(*out)


def upsert_replace(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert where matched rows take every batch column except those in ``keep``."""
    return upsert(target, batch, key, {c: KEEP for c in keep})


def upsert_accumulate(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Upsert with ``keep`` / ``replace`` / ``add`` rules (a NULL addend gives NULL)."""
    return upsert(target, batch, key, rules)


def assign_surrogate_ids(
    batch: DataFrame, stored: DataFrame | None, key: Sequence[str], id_col: str
) -> DataFrame:
    """Give ``id_col`` to every batch row: the stored id for a stored key, else a new one.

    New ids start above the largest stored id and follow key order, so every
    id given now is greater than every earlier one.  Numbering runs in one
    task over the new keys only; for the support mart those are days times
    issue types, a set bounded by the calendar.
    """
    base = 0
    if stored is not None:
        # One scalar reaches the driver: the largest id given so far.
        base = stored.agg(F.max(id_col)).first()[0] or 0
    plain = batch.drop(id_col) if id_col in batch.columns else batch
    if stored is not None:
        with_known = plain.join(stored.select(*key, id_col), list(key), "left")
    else:
        with_known = plain.withColumn(id_col, F.lit(None).cast("long"))
    fresh = with_known.filter(F.col(id_col).isNull()).drop(id_col)
    numbered = fresh.withColumn(
        id_col, (F.row_number().over(Window.orderBy(*key)) + F.lit(int(base))).cast("long")
    )
    kept = with_known.filter(F.col(id_col).isNotNull())
    return kept.unionByName(numbered)
