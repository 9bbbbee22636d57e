"""Column expressions on texts that several operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send fewer rows at once to Python while this lasts, since a batch of long texts fills memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), rows) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_id(text: str | Column = "text") -> Column:
    """A 128-bit hash that stands for a text; NULL for a NULL text."""
    return F.unhex(F.md5(text))


def word_count(text: str | Column = "text") -> Column:
    """The number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def alphanumeric_words(text: str | Column = "text") -> Column:
    """The lower-case runs of letters and digits of a text, in order."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def window_hashes(words: str, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words of an array column.

    Empty for shorter arrays.  ``words`` names a column, not an expression, so
    that the array is made once and not again for every word.
    """
    n = F.size(words)
    run = F.transform(
        F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)])
    )
    return F.when(n >= size, run).otherwise(F.array().cast("array<bigint>"))
