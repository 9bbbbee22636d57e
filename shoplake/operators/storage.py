"""The warehouse's storage: Parquet tables that change together.

Every write goes into a new folder, ``<table>/run=<id>``, and changes nothing
that can be read.  One small file, written last, then names the folders that
make up each table.  So a job that stops between two writes leaves the tables
as they were, and a rerun starts from there; and a query that still reads an
older state finds its files.

A table can be stored by one partition column.  The file then names folders for
each partition, so replacing a day or a quarter leaves the files of all others
alone.  Folders that are no longer named can be deleted when no query reads
them any more, for instance by a retention rule of the file store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.tables import DEFINITIONS, TableDefinition

Tables = dict[str, dict[str, Any]]
# Hashes and ids in hexadecimal, a large part of most tables, take half the room that they take with Snappy.
COMPRESSION = "zstd"


class Warehouse:
    """Parquet tables under ``root`` (any Hadoop-compatible path).

    ``definitions`` declare columns, types and defaults; writes to a table that
    is not declared take the columns of their rows.
    """

    def __init__(self, spark: SparkSession, root: str, definitions: Mapping[str, TableDefinition] = DEFINITIONS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.definitions = definitions
        self._changing: Tables | None = None

    # -- the current tables ----------------------------------------------------
    def _path(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _names(self, folder: str) -> list[str]:
        fs, where = self._path(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []

    def _states(self) -> list[str]:
        return [n for n in self._names(f"{self.root}/_current") if n.endswith(".json")]

    def _tables(self) -> Tables:
        """What each table consists of; inside ``together``, with the changes made so far."""
        if self._changing is not None:
            return self._changing
        states = self._states()
        if not states:
            return {}
        fs, where = self._path(f"{self.root}/_current/{states[-1]}")
        stream = fs.open(where)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, tables: Tables) -> None:
        number = int(self._states()[-1].split(".")[0]) + 1 if self._states() else 0
        fs, part = self._path(f"{self.root}/_current/{uuid.uuid4().hex}.part")
        stream = fs.create(part)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        if not fs.rename(part, self._path(f"{self.root}/_current/{number:012d}.json")[1]):
            raise RuntimeError(f"another job changed the warehouse at the same time: {self.root}")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Make everything written in this block current at once, when it ends without an error."""
        if self._changing is not None:  # part of a larger step
            yield
            return
        self._changing = self._tables()
        try:
            yield
            self._publish(self._changing)
        finally:
            self._changing = None

    # -- reads -------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return table in self._tables()

    def folders(self, table: str) -> dict[str, list[str]]:
        """The folders of each partition of a table (one unnamed partition if it has no column for that)."""
        stored = self._tables()[table]["parts"]
        return {part: [f"{self.root}/{table}/run={run}/{part}".rstrip("/") for run in runs] for part, runs in stored.items()}

    def read(self, table: str) -> DataFrame:
        schema = T.StructType.fromJson(self._tables()[table]["schema"])
        folders = [f for part in self.folders(table).values() for f in part]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return reader.parquet(*folders).select(*schema.names)

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    # -- writes ------------------------------------------------------------------
    def _write(self, df: DataFrame, table: str, by: str | None) -> dict[str, list[str]]:
        """Write rows into a new folder; returns the partitions that it has."""
        run = uuid.uuid4().hex[:12]
        path = f"{self.root}/{table}/run={run}"
        if by is None:
            df.write.parquet(path, compression=COMPRESSION)
            return {"": [run]}
        df.write.partitionBy(by).parquet(path, compression=COMPRESSION)
        return {name: [run] for name in self._names(path) if "=" in name}

    def _change(self, table: str, schema: T.StructType, parts: dict[str, list[str]]) -> None:
        """Set what a table consists of; columns that it had before stay."""
        with self.together():
            stored = self._changing.get(table, {"schema": {"type": "struct", "fields": []}})
            fields = stored["schema"]["fields"]
            known = {f["name"] for f in fields}
            fields = fields + [f for f in schema.jsonValue()["fields"] if f["name"] not in known]
            self._changing[table] = {"schema": {"type": "struct", "fields": fields}, "parts": parts}

    def _declared(self, df: DataFrame, table: str, by: Sequence[str]) -> tuple[DataFrame, str | None]:
        """The rows with the declared columns and types, and the column that the table is stored by."""
        definition = self.definitions.get(table)
        if definition is None:
            return df, next(iter(by), None)
        return definition.conform(df), definition.stored_by

    def create(self, table: str) -> None:
        """Create a declared table without rows."""
        self._change(table, self.definitions[table].columns, {})

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace a table's whole contents; ``df`` may read the table itself."""
        df, by = self._declared(df, table, partition_by)
        parts = self._write(df, table, by)
        with self.together():
            self._changing.pop(table, None)
            self._change(table, df.schema, parts)

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows; partitions are created on demand."""
        df, by = self._declared(df, table, partition_by)
        stored = self._tables()[table]["parts"] if self.exists(table) else {}
        added = self._write(df, table, by)
        self._change(table, df.schema, {p: stored.get(p, []) + added.get(p, []) for p in {**stored, **added}})

    def replace_partitions(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace only the partitions present in ``df``, which may read the table itself."""
        df, by = self._declared(df, table, partition_by)
        stored = self._tables()[table]["parts"] if self.exists(table) else {}
        self._change(table, df.schema, {**stored, **self._write(df, table, by)})

    def replace_partition(self, df: DataFrame, table: str, column: str, value: str | int) -> None:
        """Replace one partition (``column=value``) of a table, even with no rows.

        Used for per-source tables such as the quarantine, where a load that
        rejects nothing must still clear that source's earlier rows.
        """
        rows, run = df.drop(column), uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.root}/{table}/run={run}/{column}={value}", compression=COMPRESSION)
        stored = self._tables()[table]["parts"] if self.exists(table) else {}
        kind = T.LongType() if isinstance(value, int) else T.StringType()
        schema = T.StructType([*rows.schema.fields, T.StructField(column, kind)])
        self._change(table, schema, {**stored, f"{column}={value}": [run]})

    def drop_partitions(self, table: str, names: Sequence[str]) -> None:
        """Take partitions (``column=value``) out of a table; their files stay."""
        stored = self._tables()[table]
        kept = {part: runs for part, runs in stored["parts"].items() if part not in set(names)}
        self._change(table, T.StructType.fromJson(stored["schema"]), kept)
