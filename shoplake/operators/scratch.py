"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_run_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet under the checkpoint root and read it back.

    This cuts the lineage without tying the rows to an executor, and gives the
    planner the table's true size, so later joins are broadcast only when the
    side really is small.
    """
    return _stored(df, f"{new_run_folder(df.sparkSession, label)}/table")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of the jobs that have ended.

    It does so once the driver's references to them are collected, and a
    driver with much memory may not collect any before disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class ScratchTables:
    """Intermediate tables of one piece of work, deleted when it ends.

    Whatever the work returns must be stored elsewhere before the end, since
    results are lazy and would otherwise still read these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_run_folder(spark, "work")
        self._stored: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, for the time of this work."""
        path = f"{self._folder}/{len(self._stored)}-{label}"
        table = _stored(df, path)
        self._stored[id(table)] = table, path
        return table

    def folder(self, label: str) -> str:
        """The path of a folder for what this work writes by other means; deleted with its tables."""
        return f"{self._folder}/{label}"

    def delete(self, *tables: DataFrame) -> None:
        """Delete tables that ``store`` returned and that nothing reads any more."""
        for table in tables:
            self._remove(self._stored[id(table)][1])

    def free_shuffles(self) -> None:
        free_shuffles(self._spark)

    def _remove(self, path: str) -> None:
        where = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self._remove(self._folder)
