"""First document per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize

FEW_KEYS = 1_000_000  # hashes of keys that every executor can hold


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("_id",)) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` (ascending).

    ``dropDuplicates`` keeps an arbitrary row, so the choice is made explicit:
    with the default order the smallest ``_id`` (first inserted) wins.  The
    ``row_number() == 1`` filter is planned as a group limit that is also
    applied before the shuffle, so a key held by many documents does not send
    them all to one task.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_per_repeated_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ("_id",), few: int = FEW_KEYS
) -> DataFrame:
    """The rows of :func:`first_per_key`, for a cached table in which most keys have one row.

    Hashes of the keys tell which of them repeat.  Only rows with these hashes
    are shuffled and sorted; all others stay where they are.  Where more than
    ``few`` hashes repeat, all rows are.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    repeated = materialize(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-keys")
    if repeated.count() > few:
        return first_per_key(df, key, order)
    alone = hashed.join(F.broadcast(repeated), "_hash", "left_anti")
    several = hashed.join(F.broadcast(repeated), "_hash", "left_semi")
    return alone.union(first_per_key(several, key, order)).drop("_hash")
