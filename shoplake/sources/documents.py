"""Reading the nightly document exports with their declared schemas.

A collection is read whole: the nightly load has no filter.  Each source is
read with the schema declared in :mod:`shoplake.tables`, so a missing field is
NULL, an extra field is dropped and nothing is inferred.  Parquet
exports are supported, and JSON text as document stores export it: ids and times
in objects such as ``{"$oid": ...}`` and ``{"$date": ...}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.tables import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Path of one exported collection inside an export folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one exported collection (Parquet) with its declared schema."""
    return read_parquet_export(spark, source_path(source_dir, name), name)


def read_parquet_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet export of collection ``name``, keeping only declared fields.

    Reading with the declared schema makes column pruning and filter pushdown
    reach the Parquet scan; a field absent from the files reads as NULL.
    """
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


def _unwrapped(field: str, *wrappers: str) -> Column:
    """A value given as it is or inside an object such as ``{"$oid": ...}``, as text."""
    inner = [F.get_json_object(field, f"$.{w}") for w in wrappers]
    return F.coalesce(*inner, F.when(~F.startswith(F.col(field), F.lit("{")), F.col(field)))


def _export_time(field: str) -> Column:
    """A time written as ISO text, ``{"$date": "..."}`` or ``{"$date": {"$numberLong": ...}}``."""
    millis = F.get_json_object(field, "$.$date.$numberLong").try_cast("long")
    return F.coalesce(F.timestamp_millis(millis), F.try_to_timestamp(_unwrapped(field, "$date")))


def _export_value(f: T.StructField) -> Column:
    """A top-level field of an export line, from any form that the export may give it."""
    if isinstance(f.dataType, T.TimestampType):
        value = _export_time(f.name)
    elif isinstance(f.dataType, T.IntegerType):
        value = _unwrapped(f.name, "$numberInt", "$numberLong").try_cast("int")
    elif f.name == "_id":
        value = _unwrapped(f.name, "$oid")
    else:
        value = F.col(f.name)
    return value.alias(f.name)


def read_json_exports(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The documents of collection ``name`` and the lines that hold none, from exports kept as JSON text.

    Each export is a file of its own, ``<folder>/<name>/exported_at=<time>/...``,
    with one document per line.  The export time comes from that path.  Missing
    fields are NULL, unknown ones are ignored, and lists come back exactly.
    Columns of the second result: ``exported_at`` and ``line``.
    """
    schema = SOURCE_SCHEMAS[name]
    fields = [f for f in schema.fields if f.name != "exported_at"]
    wrapped = (T.TimestampType, T.IntegerType)
    as_text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, wrapped) else f.dataType) for f in fields])
    as_text = as_text.add("_line", T.StringType())
    lines = spark.read.schema("value string, exported_at timestamp").text(f"{folder.rstrip('/')}/{name}")
    parsed = lines.select(
        "value", "exported_at", F.from_json("value", as_text, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line"}).alias("d")
    )
    # A blank line gives no document at all; a document without an id cannot be followed over time.
    bad = F.col("d").isNull() | F.col("d._line").isNotNull() | F.col("d._id").isNull()
    documents = parsed.filter(~bad).select("d.*", "exported_at").select(*[_export_value(f) for f in fields], "exported_at")
    return documents, parsed.filter(bad).select("exported_at", F.col("value").alias("line"))


def read_document_store(spark: SparkSession, name: str, **options: str) -> DataFrame:
    """Read a live collection through the MongoDB Spark connector, if installed.

    ``options`` are passed to the connector (``connection.uri``, ``database``,
    ``collection``).  The declared schema is applied so the result has the same
    shape as a file export.
    """
    schema = SOURCE_SCHEMAS[name]
    reader = spark.read.format("mongodb").schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_sources(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Read several collections of one export folder."""
    return {n: read_source(spark, source_dir, n) for n in names}
