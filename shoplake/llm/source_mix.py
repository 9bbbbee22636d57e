"""Mixing the sources of a corpus to target weights.

Each source gets a target number of words.  Whole passes over the source come
first; what then remains of the target is filled with a weighted random sample
without replacement (Efraimidis and Spirakis): every document draws an
exponential key scaled by its quality weight, and documents are taken in order
of their keys until the running total of their words reaches the target.

The draw is a hash of the document and a seed, so reruns agree.  A source is
never sorted in one task, and the sample is described by its last key: texts
are neither shuffled nor joined by id.

Results for odd rows: a NULL text has no words; documents without words are
taken with the passes and never count; NULL sources form a source of their
own; a missing or non-positive quality counts as almost none, so such a
document comes last; repeated rows draw the same key and are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.texts import word_count
from shoplake.operators.scratch import materialize
from shoplake.operators.totals import running_totals

WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_PASSES = 2
SYMBOLS = "#*$%&|<>"


def letter_share(text: str = "text") -> Column:
    """A simple quality weight: the share of characters that are not symbols of markup or noise."""
    n = F.char_length(text)
    return F.when(n > 0, F.char_length(F.translate(text, SYMBOLS, "")) / n)


def draw(quality: Column, seed: int) -> Column:
    """An exponential variable with the quality as its rate; small keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11).cast("double") + 0.5) / 2.0**53
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-9))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget_ratio: float = BUDGET_RATIO, max_passes: float = MAX_PASSES
) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    ``budget_ratio`` times all words.  No target exceeds ``max_passes`` times its
    source; what that cuts off is shared again by weight.  The shares therefore
    follow one common level: a source gets its weight times the level, or its
    limit where that is less.  Sorted by limit over weight, the sources at their
    limit come first, and running totals give the level that spends the budget.
    """
    place = running_totals(
        sizes.select("source", "source_size", F.lit(1).alias("one")), ["one"], [F.col("source").isNull(), F.col("source")]
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = place.select(
        "source", "source_size",
        F.get(cycle, (F.col("before_one") % len(weights)).cast("int")).alias("weight"),
        (F.lit(float(max_passes)) * F.col("source_size")).alias("limit"),
    )
    sorted_ = materialize(
        running_totals(weighed, ["limit", "weight"], [F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source")]),
        "targets",
    )
    words, weight = sorted_.agg(F.sum("source_size"), F.sum("weight")).first()
    if not words:
        return sorted_.select("source", "source_size", F.lit(0.0).alias("target"))
    level = (F.lit(budget_ratio * words) - F.col("before_limit")) / (F.lit(weight) - F.col("before_weight"))
    common = sorted_.select((F.col("limit") / F.col("weight")).alias("own"), level.alias("level"))
    (reached,) = common.filter("level < own").agg(F.max("level")).first()
    target = F.col("limit") if reached is None else F.least("limit", F.col("weight") * F.lit(reached))
    return sorted_.select("source", "source_size", target.alias("target"))


def mix_plan(drawn: DataFrame, **targets) -> DataFrame:
    """For each source: its ``target``, whole ``passes`` and the last key of the sample.

    ``drawn`` holds ``source``, ``size`` and ``key`` of every document.  The
    document at the target's edge is taken if more than half of it fits.
    """
    sizes = materialize(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    plan = source_targets(sizes, **targets)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    plan = materialize(plan.withColumn("passes", passes.cast("int")), "mix-plan")
    rest = plan.select(
        F.col("source").alias("_source"), (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")
    )
    ranked = running_totals(drawn.filter("size > 0"), ["size"], ["key"], by=["source"])
    taken = ranked.join(rest, F.col("source").eqNullSafe(F.col("_source"))).filter(
        F.col("before_size") + F.col("size") / 2 <= F.col("rest")
    )
    last = materialize(taken.groupBy("_source").agg(F.max("key").alias("last_key")), "last-keys")
    return materialize(
        plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mix-plan"
    )


def copies(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, the times that the mix takes a document."""
    p = plan.withColumnRenamed("source", "_source")
    extra = (F.col("size") > 0) & (F.col("key") <= F.col("last_key"))
    return docs.join(p, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("passes") + F.when(extra, 1).otherwise(0)
    )


def mixed(docs: DataFrame, quality: Column | None = None, seed: int = 1, **targets) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns only."""
    quality = letter_share() if quality is None else quality
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("own")
    keyed = docs.select("source", word_count().alias("size"), draw(quality, seed).alias("key"), own)
    plan = mix_plan(materialize(keyed.drop("own"), "drawn"), **targets)
    counted = copies(plan, keyed).filter("copies > 0")
    return counted.select("own", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("own.*")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the standard mix takes each document of the corpus, in words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    keyed = docs.select("doc_id", "source", word_count().alias("size"), draw(letter_share(), 1).alias("key"))
    drawn = materialize(keyed, "drawn")
    return copies(mix_plan(drawn.drop("doc_id")), drawn).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
