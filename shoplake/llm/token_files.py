"""Token ids of a corpus in packed files, in order of ``doc_id``.

Documents are sorted by ``doc_id`` into shards, encoded, closed with an end id
and written as chunks: rows of a Parquet table that hold the ids of many
documents as Simple-8b words, with each document's id and length, and the
first word of each block of 4096 ids.  Spark commits the files, so a lost
executor leaves no half-written shard.

Results for odd rows: a NULL or empty text has only the end id; repeated rows
and rows of one ``doc_id`` follow one another in order of their texts; NULL
ids come first; an empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.simple8b import BLOCK, pack, unpack_blocks
from shoplake.llm.texts import text_id
from shoplake.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
CHUNK_IDS = 1 << 19
KNOWN_WORDS = 500_000
# Lower-case Latin letters in UTF-8, then ASCII punctuation: normalizing leaves such a word as it is.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
# Byte-level models write these bytes as other characters, and all others of these letters as themselves.
BYTE_CHARACTERS = {b: b + 162 for b in range(0x80, 0xA1)} | {0xAD: 323}
PLAIN_PROBES = ("the", "underway", "q", *(f"a{chr(c)}{chr(c)}b" for c in range(0xE0, 0x100) if c != 0xF7))
# Texts that show whether a tokenizer works piece by piece, as the encoder needs it to.
PROBES = ("The END of it,  and\tmore.\nNew line", "Ünder-way 3.14, (x) a.b don't \u00a0 \U0001f600!", "<|endoftext|> A <|b|>")

CHUNKS = (
    "shard int, chunk int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "blocks array<long>, escaped array<long>, words binary"
)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what ASCII white space separates.

    The tokenizer must also ignore case and keep a full stop or comma apart from
    the letters before it.  The ids of a text are then those of its pieces, one
    after the other.  Each new piece goes through the tokenizer once and is
    remembered, which makes encoding a corpus several times faster.  Plain
    words go straight to the tokenizer's model if it is a byte-level one, since
    normalizing a word takes longer than finding its ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.direct = all(
            self._plain_ids(w.encode()) == self._ids(w) and self._ids(w + "'!?") == self._ids(w) + self._ids("'!?")
            for w in PLAIN_PROBES
        )
        for text in PROBES:
            if self.encode([text.encode()])[0] != self._ids(text):
                raise ValueError(f"the tokenizer does not encode {text!r} piece by piece: {path}")

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain_ids(self, word: bytes) -> bytes:
        """The ids of a word of lower-case Latin letters."""
        return array("I", [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]).tobytes()

    def _learn_plain(self, words: set[bytes]) -> set[bytes]:
        """Learn the plain words, with or without punctuation after them; returns the others."""
        known, others = self.known, set()
        for w in words:
            parts = PLAIN.fullmatch(w)
            if parts is None:
                others.add(w)
                continue
            letters, end = parts.groups()
            ids = known.get(letters)
            if ids is None:
                ids = known[letters] = self._plain_ids(letters)
            if end:
                if end not in known:
                    self._learn([end])
                known[w] = ids + known[end]
        return others

    def _learn(self, pieces: list[bytes]) -> None:
        for lo in range(0, len(pieces), 4096):
            some = pieces[lo : lo + 4096]
            found = self.tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, found, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        # Special tokens are spelled with "<|" and keep their case.
        pieces = [(t if b"<|" in t else t.lower()).split() for t in texts]
        known = self.known
        out: list[bytes | None] = []
        for p in pieces:
            try:
                out.append(b"".join(map(known.__getitem__, p)))
            except KeyError:
                out.append(None)
        later = [i for i, x in enumerate(out) if x is None]
        if later:
            self._learn_all({w for i in later for w in pieces[i]})
            for i in later:
                out[i] = b"".join(map(known.__getitem__, pieces[i]))
        return out

    def _learn_all(self, words: set[bytes]) -> None:
        """Make sure that all these pieces are known."""
        known = self.known
        new = {w for w in words if w not in known}
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        if self.direct:
            new = self._learn_plain(new)
        ended = {w for w in new if w[-1] in b".," and w[-2:-1].isalpha()}
        plain = (new - ended) | {w[:-1] for w in ended} | {w[-1:] for w in ended}
        self._learn([w for w in plain if w not in known])
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in ended)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that its tasks share what it remembers."""
    return WordEncoder(path)


def _chunk(shard: int, chunk: int, before: int, ids: list[bytes], doc_ids: list[int | None]) -> pa.RecordBatch:
    lengths = [len(x) // 4 for x in ids]
    words, blocks, escaped = pack(np.frombuffer(b"".join(ids), "<u4"))
    row = {
        "shard": shard, "chunk": chunk, "ids_before": before, "n_ids": sum(lengths), "doc_ids": doc_ids,
        "lengths": lengths, "blocks": blocks.tolist(), "escaped": escaped.view(np.int64).tolist(),
        "words": words.astype("<u8").tobytes(),
    }
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 4, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode all documents into packed files under ``path``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(vocabulary), TaskContext.get().partitionId()
        chunk = before = held = 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                part = batch.slice(lo, 64)
                for doc_id, x in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids.append(x + end)
                    doc_ids.append(doc_id)
                    held += len(x) // 4 + 1
                    if held >= CHUNK_IDS:
                        yield _chunk(shard, chunk, before, ids, doc_ids)
                        chunk, before, held, ids, doc_ids = chunk + 1, before + held, 0, [], []
        if ids:
            yield _chunk(shard, chunk, before, ids, doc_ids)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        text_id(F.coalesce("text", F.lit(""))).alias("tie"),
    )
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(run, CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``start`` among all ids, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, blocks = np.frombuffer(row["words"], "<u8"), np.array(row["blocks"], np.int64)
                escaped = np.array(row["escaped"], np.int64).view(np.uint64)
                ids = unpack_blocks(words, blocks, escaped, 0, -(-row["n_ids"] // BLOCK)).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["shard"]] * len(lengths), pa.int32()),
                        pa.array(ends - lengths + row["ids_before"], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[4 * (e - n) : 4 * e] for n, e in zip(lengths, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "shard", "start", "n_tokens", "ids"],
                )

    chunks = spark.read.schema(CHUNKS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, so this side is never larger than the number of files.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start")
    )
    docs = chunks.mapInArrow(run, "doc_id long, shard int, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def token_file_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the whole corpus into packed files and read back each document's place and checksum."""
    path = f"{new_run_folder(spark, 'token-files')}/ids"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
