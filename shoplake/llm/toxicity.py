"""Toxicity scores from character n-grams.

A linear classifier looks at which runs of 3 to 5 bytes of the lower-case text
occur in a document (hashed to 2**18 features).  Each feature is scaled by its
naive Bayes log-count ratio, the logarithm of how much more often toxic
documents hold it than others, before a logistic regression is fitted; so rare
but telling runs count from the start (Wang and Manning, 2012).

The model is fitted in one task, on a bounded sample of labelled documents with
about as many toxic ones as others.  Every document is then scored by its whole
text.

Results for odd rows: NULL and empty texts get the score of a text without any
feature; documents with a NULL or missing label are not learned from; repeated
rows get equal scores; without labels of both classes every score is 0; an
empty table gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 18
LENGTHS = (3, 4, 5)
SAMPLE = 2000  # labelled documents of each class that the model is fitted on, at most
STEPS = 80
SMOOTHING = 1.0
PENALTY = 1e-3
THRESHOLD = 0.7
PIECE_BYTES = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Which features occur in a text, as one flag for each.

    The text is looked at piece by piece, each overlapping the next by the
    longest n-gram, so long texts need little memory.
    """
    found = np.zeros(1 << BITS, dtype=bool)
    data = np.frombuffer(text, dtype=np.uint8)
    for lo in range(0, len(data), PIECE_BYTES):
        piece = data[lo : lo + PIECE_BYTES + max(LENGTHS) - 1].astype(np.uint32)
        code = piece.copy()
        for n in range(2, max(LENGTHS) + 1):
            if n > len(piece):
                break
            code = code[:-1] * np.uint32(0x01000193) + piece[n - 1 :]
            if n in LENGTHS:
                found[((code ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return found


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found = features(text)
        total = float(self.weights[found].sum()) / max(1.0, np.sqrt(float(np.count_nonzero(found))))
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50))))


def fit(texts: list[bytes], toxic: np.ndarray) -> Model:
    """A model from labelled texts."""
    if toxic.all() or not toxic.any():
        return Model(np.zeros(1 << BITS, np.float32), -50.0)
    rows = [np.flatnonzero(features(t)).astype(np.int32) for t in texts]
    size = np.array([len(r) for r in rows])
    index, first = np.concatenate(rows), np.concatenate([[0], np.cumsum(size)[:-1]])
    del rows
    of_toxic = np.repeat(toxic, size)
    p = np.bincount(index[of_toxic], minlength=1 << BITS) + SMOOTHING
    q = np.bincount(index[~of_toxic], minlength=1 << BITS) + SMOOTHING
    ratio = np.log((p / (toxic.sum() + 2 * SMOOTHING)) / (q / ((~toxic).sum() + 2 * SMOOTHING)))
    scale = 1 / np.sqrt(np.maximum(size, 1))
    w, bias, y = np.full(1 << BITS, 0.1), 0.0, toxic.astype(float)
    m, v, rate = np.zeros(len(w) + 1), np.zeros(len(w) + 1), 0.1
    for step in range(1, STEPS + 1):
        held = (w * ratio).astype(np.float32)[index]
        total = np.where(size > 0, np.add.reduceat(np.append(held, 0), np.minimum(first, len(held))), 0) * scale + bias
        error = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - y
        slope = np.bincount(index, np.repeat((error * scale).astype(np.float32), size), 1 << BITS) * ratio / len(y) + PENALTY * w / len(y)
        g = np.append(slope, error.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g  # Adam
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return Model((w * ratio).astype(np.float32), float(bias))


def learning_part(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label may be learned from; the others are held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 != 1


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model on at most ``sample`` documents of each class, chosen by a hash of their ids."""
    told = labels.filter("toxic IN (0, 1)").filter(learning_part()).select(F.col("doc_id").alias("_id"), "toxic").distinct()
    order = F.xxhash64(F.lit("sample"), "_id")
    chosen = told.filter("toxic = 1").orderBy(order).limit(sample).union(told.filter("toxic = 0").orderBy(order).limit(sample))
    # At most 2 * sample rows, so this side and the task that fits the model have a fixed bound.
    rows = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_id")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        model = fit(table["text"].to_pylist(), table["toxic"].to_numpy() == 1)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    sampled = rows.orderBy("_id", "text").limit(2 * sample).select("text", F.col("toxic").cast("int").alias("toxic"))
    fitted = sampled.coalesce(1).mapInArrow(run, "weights binary, bias double").collect()
    return Model(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["bias"]) if fitted else fit([], np.zeros(0, bool))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, between 0 and 1, to the documents."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each feature

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast.value
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.lower(F.coalesce("text", F.lit(""))).cast("binary")))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold."""
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("own")
    return scored(docs.select("text", own), model).filter(F.col("score") < threshold).select("own.*")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of the corpus; ``held_out`` marks those whose labels were not used."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learning_part()).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
