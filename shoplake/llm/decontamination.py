"""Documents that contain items of a benchmark.

An item counts as contained if at least 0.8 of its distinct 5-word runs
(letters and digits in lower case) occur in the document, however long the
document is.

The search is by MinHash sketches made for containment: each item keeps the
least hashes of its runs.  Items are partitioned by size.  The least hashes of
a long item are smaller than those of a short one, so each partition has a
bound of its own below which all its sketches lie, and only runs of documents
below a partition's bound are looked up among its sketches.  A document that
holds enough of an item's sketch becomes a candidate, and candidates are
verified on the full sets of runs.

With 12 hashes kept and 3 found, an item of which exactly 0.8 is contained is
missed with a probability below one in 100,000; items of up to 12 runs are
looked up in full.

An item of fewer than five words is one run: it is contained where its words
stand together.

Results for odd rows: NULL and empty texts contain nothing; an item without
words is never found; copies and rows with equal or
NULL ids are each judged by their own text; a repeated item id is treated as
one item with the runs of all its rows; an empty table or benchmark gives no
pairs.  Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.texts import alphanumeric_words, text_id, window_hashes
from shoplake.operators.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
KEPT_HASHES = 12
FOUND_HASHES = 3


def item_runs(benchmark: DataFrame) -> DataFrame:
    """``item_id``, its number of distinct runs ``n``, and one row for each ``run``."""
    words = benchmark.select("item_id", alphanumeric_words().alias("words")).filter(F.size("words") > 0)
    own = window_hashes("words", SHINGLE_WORDS)
    for size in range(1, SHINGLE_WORDS):
        own = F.when(F.size("words") == size, window_hashes("words", size)).otherwise(own)
    runs = words.select("item_id", F.explode(own).alias("run")).distinct()
    sizes = runs.groupBy(F.col("item_id").alias("_item_id")).agg(F.count("*").alias("n"))
    return runs.join(sizes, F.col("item_id").eqNullSafe(F.col("_item_id"))).select("item_id", "n", "run")


def _short_sizes(benchmark: DataFrame) -> list[int]:
    """The numbers of words below five that items have."""
    sizes = benchmark.select(F.size(alphanumeric_words()).alias("size")).filter(F.col("size").between(1, SHINGLE_WORDS - 1))
    return [r.size for r in sizes.distinct().collect()]  # four at most


def _text_runs(short: list[int]) -> Column:
    """The runs of five words of the column ``words``, and those of the sizes ``short``."""
    runs = window_hashes("words", SHINGLE_WORDS)
    return F.concat(runs, *[window_hashes("words", size) for size in short]) if short else runs


def sketches(runs: DataFrame) -> DataFrame:
    """The least hashes of every item, its size partition and that partition's bound.

    Partition p holds the items of 2**p to 2**(p+1) - 1 runs.  ``kept`` is the
    size of the item's sketch.
    """
    items = runs.groupBy("item_id", "n").agg(F.slice(F.array_sort(F.collect_list("run")), 1, KEPT_HASHES).alias("sketch"))
    part = F.floor(F.log2("n")).cast("int")
    items = items.select("item_id", "n", part.alias("partition"), F.size("sketch").alias("kept"), "sketch")
    bounds = items.groupBy("partition").agg(F.max(F.element_at("sketch", -1)).alias("bound"))
    return items.join(bounds, "partition").select("item_id", "partition", "bound", "kept", F.explode("sketch").alias("run"))


def contained_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``text_id``, ``item_id`` and ``containment`` of every item found in a document."""
    runs = materialize(item_runs(benchmark), "item-runs")
    text_runs = _text_runs(_short_sizes(benchmark))
    sketch = materialize(sketches(runs), "item-sketches")
    bounds = [tuple(r) for r in sketch.groupBy("partition").agg(F.max("bound")).collect()]  # one row for each power of two
    texts = docs.select(F.col("doc_id"), "text")
    words = texts.select(text_id().alias("text_id"), alphanumeric_words().alias("words"))
    looked_up = words.select("text_id", F.explode(text_runs).alias("run")).filter(
        F.col("run") <= F.lit(max((b for _, b in bounds), default=0))
    )
    # A size partition takes part only with the runs below its own bound.
    within = [F.when(F.col("run") <= F.lit(b), F.lit(p)) for p, b in bounds]
    sized = looked_up.withColumn("partition", F.explode(F.array_compact(F.array(*within)))) if bounds else looked_up.withColumn("partition", F.lit(0))
    hits = sized.join(sketch.select("partition", "run", "item_id", "kept"), ["partition", "run"])
    found = hits.groupBy("text_id", "item_id", "kept").agg(F.count_distinct("run").alias("found"))
    candidates = materialize(
        found.filter(F.col("found") >= F.least(F.lit(FOUND_HASHES), F.ceil(F.col("kept") * min_containment))).select(
            F.col("text_id").alias("_text_id"), "item_id"
        ),
        "candidates",
    )
    items = runs.groupBy("item_id").agg(F.collect_list("run").alias("item_runs"))
    checked = texts.withColumn("text_id", text_id()).join(candidates, F.col("text_id") == F.col("_text_id"))
    checked = checked.select("doc_id", "text_id", "item_id", alphanumeric_words().alias("words"))
    checked = checked.select("doc_id", "text_id", F.col("item_id").alias("_item_id"), text_runs.alias("runs"))
    both = checked.join(items, F.col("_item_id").eqNullSafe(F.col("item_id")))
    share = F.size(F.array_intersect("item_runs", "runs")) / F.size("item_runs")
    return both.select("doc_id", "text_id", "item_id", share.alias("containment")).filter(
        F.col("containment") >= min_containment
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that contain no item; NULL texts stay."""
    found = contained_items(docs, benchmark, min_containment).select(F.col("text_id").alias("_found")).distinct()
    return docs.join(materialize(found, "contaminated"), text_id(docs["text"]) == F.col("_found"), "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the corpus that contains a benchmark item, with the item."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return contained_items(docs, benchmark).select("doc_id", "item_id", "containment")
