"""From raw documents to token files, in five stages.

Each stage takes the documents that the one before it kept, as a stored table,
and returns those that it keeps; the last one writes token files and returns
where each document is in them.  NULL texts pass the filters and count as empty
texts; an empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, near_duplicates, source_mix, token_files, toxicity
from shoplake.operators.scratch import materialize
from shoplake.session import new_run_folder


def _send_few_texts(spark: SparkSession) -> None:
    """Let Python workers get fewer texts at once, since a batch of long ones fills an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones finds toxic."""
    _send_few_texts(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample the documents of each source to its target weight."""
    return source_mix.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    _send_few_texts(spark)
    path = f"{new_run_folder(spark, 'token-files')}/ids"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_token_files(docs, path, vocabulary)
    places = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens")
    return places.withColumn("path", F.lit(path))


STAGES = [
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
