"""Sharding a corpus by extendible hashing.

A directory maps the leading bits of a document's hash to its shard.  It
starts as one shard for all documents; a shard above the byte limit is split
on one more bit, the others are left alone, until every shard fits.  Adding
documents later splits only the shards that overflow.

The sizes of all prefixes of up to 12 more bits come from one aggregation, and
only prefixes that are still too large are looked at again, so the number of
passes grows very slowly with the corpus.

Results for odd rows: a NULL text counts 0 bytes and is hashed like an empty
one; rows that repeat id and text share all bits, so their shard is dealt into
numbered parts instead, each within the limit; a single document above the limit
makes a shard of its own; a column that is itself named ``shard`` is written as
``own_shard``; an empty table gives no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize
from shoplake.session import new_run_folder

MAX_BYTES = 64 << 20
STEP_BITS = 12
HASH_BITS = 60
MAX_TASKS = 1 << 15  # tasks that write; above it, a task writes several shards one after the other


def document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), 64 - HASH_BITS)


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _prefix(hash_: str | Column, bits: int) -> Column:
    return F.shiftright(hash_, HASH_BITS - bits)


def directory(sized: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The shards: ``depth`` (bits), ``prefix``, ``bytes``, ``parts`` (1 unless rows repeat) and ``part_rows``, the rows that fit a part.

    ``sized`` holds ``hash`` and ``bytes`` of every document.
    """
    depth, open_, found = 0, sized, None
    while depth < HASH_BITS:
        deep = min(depth + STEP_BITS, HASH_BITS)
        fine = open_.groupBy(_prefix("hash", deep).alias("fine")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("lo"), F.max("hash").alias("hi"), F.max("bytes").alias("most")
        )
        fine = materialize(fine, "prefix-sizes")
        levels = fine.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("depth"))
        levels = levels.withColumn("prefix", F.expr(f"shiftright(fine, {deep} - depth)"))
        sums = levels.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("bytes"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("most").alias("most")
        )
        # Rows of one hash cannot be told apart by more bits.
        fits = sums.filter((F.col("bytes") <= max_bytes) | (F.col("lo") == F.col("hi")))
        # A prefix is a shard if it fits and its parent does not.
        parents = fits.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(
            F.shiftleft("prefix", 1), F.shiftleft("prefix", 1) + 1)).alias("prefix"))
        shards = materialize(fits.join(parents, ["depth", "prefix"], "left_anti").select(
            "depth", "prefix", "bytes", F.greatest(F.ceil(F.col("bytes") / max_bytes), F.lit(1)).cast("int").alias("parts"),
            F.greatest(F.floor(F.lit(max_bytes) / F.greatest("most", F.lit(1))), F.lit(1)).alias("part_rows"),
        ), "shards")
        found = shards if found is None else found.union(shards)
        rest = sums.filter((F.col("depth") == deep) & (F.col("bytes") > max_bytes) & (F.col("lo") < F.col("hi")))
        rest = materialize(rest.select(F.col("prefix").alias("_rest")), "oversized")
        if rest.isEmpty():
            break
        open_, depth = open_.join(rest, _prefix("hash", deep) == F.col("_rest"), "left_semi"), deep
    return materialize(found, "directory")


def with_shard(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``shard``, the name of each document's shard: its bits, and a part number where rows repeat."""
    depths = [r[0] for r in shards.select("depth").distinct().collect()]  # at most one for each bit
    own = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("own"), document_hash().alias("hash"))
    # Exactly one of a document's prefixes is in the directory.
    keys = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix("hash", d).alias("prefix")) for d in depths])
    names = shards.select(
        F.struct("depth", "prefix").alias("key"), "parts", "part_rows",
        F.when(F.col("depth") == 0, "all").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("bits"),
    )
    entries = own.withColumn("key", F.explode(keys)) if len(depths) > 1 else own.withColumn("key", F.get(keys, F.lit(0)))
    placed = entries.join(names, "key")
    whole = placed.filter("parts = 1").select("own.*", F.col("bits").alias("shard"))
    if shards.filter("parts > 1").isEmpty():
        return whole
    # Dealt out first, so that no task numbers more than about one part's rows.
    dealt = placed.filter("parts > 1").withColumn("hand", F.pmod(F.monotonically_increasing_id(), "parts"))
    row = F.row_number().over(Window.partitionBy("bits", "hand").orderBy("hash")) - 1
    part = F.concat_ws("-", "bits", F.col("hand").cast("string"), F.floor(row / F.col("part_rows")).cast("string"))
    return whole.unionByName(dealt.select("own.*", part.alias("shard")))


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write the documents as one folder ``shard=<bits>`` for each shard."""
    docs = docs.withColumnRenamed("shard", "own_shard")
    sized = materialize(docs.select(document_hash().alias("hash"), text_bytes().alias("bytes")), "document-sizes")
    shards = directory(sized, max_bytes)
    tasks = shards.agg(F.least(F.coalesce(F.sum("parts"), F.lit(1)), F.lit(MAX_TASKS))).first()[0]
    with_shard(docs, shards).repartition(tasks, "shard").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus in shards and read back where each document is."""
    path = f"{new_run_folder(spark, 'shards')}/documents"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_shards(docs, path)
    rows = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, shard string").parquet(path)
    return rows.select("doc_id", "shard", text_bytes().alias("bytes"))
