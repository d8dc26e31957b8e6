"""Raw extract reads: declared schemas, checked reads and the table folder layout.

Each raw source is one Parquet table under a folder, named ``<table>.parquet``
(a file or a directory of part files). Raw column names are the source headers
in lower case with underscores; every landed table has ``_ingested_at``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

SNAPSHOT_TABLES = (
    "seat_orders",
    "trips",
    "customer_accounts",
    "customer_groups",
    "aeroplanes",
    "aircraft_catalog",
)
CHANGE_TABLES = ("order_changes", "trip_changes")
LANDED_TABLES = SNAPSHOT_TABLES + CHANGE_TABLES
REFERENCE_TABLES = ("cities",)

ORDER_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("price_eur", T.StringType()),
        T.StructField("seat_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

TRIP_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("airplane_id", T.LongType()),
        T.StructField("start_timestamp", T.TimestampNTZType()),
        T.StructField("end_timestamp", T.TimestampNTZType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "seat_orders": ORDER_EXTRACT_SCHEMA,
    "order_changes": ORDER_EXTRACT_SCHEMA,
    "trips": TRIP_EXTRACT_SCHEMA,
    "trip_changes": TRIP_EXTRACT_SCHEMA,
    "customer_accounts": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("customer_group_id", T.LongType()),
            T.StructField("email", T.StringType()),
            T.StructField("phone_number", T.StringType()),
            T.StructField("_ingested_at", T.TimestampType()),
        ]
    ),
    "customer_groups": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("type", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("registry_number", T.StringType()),
            T.StructField("_ingested_at", T.TimestampType()),
        ]
    ),
    "aeroplanes": T.StructType(
        [
            T.StructField("airplane_id", T.LongType()),
            T.StructField("manufacturer", T.StringType()),
            T.StructField("airplane_model", T.StringType()),
            T.StructField("_ingested_at", T.TimestampType()),
        ]
    ),
    "aircraft_catalog": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("_ingested_at", T.TimestampType()),
        ]
    ),
    "cities": T.StructType(
        [
            T.StructField("city", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("time_zone", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
}


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, location: str, fmt: str = "parquet", schema: T.StructType | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Scan a raw source in any Spark file format, optionally with a declared schema.

    Odd headers such as ``Price (EUR)`` are kept as they are; refer to them with
    ``F.col`` (or backticks in SQL).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(location)


@dataclass(frozen=True)
class StoredColumn:
    """One way in which part files store a column; ``type`` is None for files without it."""

    name: str
    type: str | None
    required: bool
    files: int
    example: str


def _spark_type(field: pa.Field, physical: dict[str, str]) -> str:
    if pa.types.is_timestamp(field.type):
        # The older 96-bit timestamps are instants, though the file can't say so.
        return "timestamp" if field.type.tz is not None or physical[field.name] == "INT96" else "timestamp_ntz"
    return from_arrow_type(field.type).simpleString()


def _read_footers(batches: Iterator[pa.RecordBatch], expected: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The columns of each file, and those of ``expected`` that it lacks."""
    for batch in batches:
        rows = []
        for uri in batch["file"].to_pylist():
            # The Hadoop names of object stores stand for the same files.
            system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            with pq.ParquetFile(path, filesystem=system) as file:
                physical = {column.path: column.physical_type for column in map(file.schema.column, range(len(file.schema)))}
                own = [(field.name, _spark_type(field, physical), not field.nullable, uri) for field in file.schema_arrow]
            # Columns that the folders' names give are in no file.
            stored = {column[0] for column in own} | set(re.findall(r"/([^/=]+)=[^/]*(?=/)", uri))
            rows += own + [(name, None, False, uri) for name in expected if name not in stored]
        names = ["name", "type", "required", "file"]
        types = [pa.string(), pa.string(), pa.bool_(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def column_variants(spark: SparkSession, files: Sequence[str], expected: Sequence[str] = ()) -> DataFrame:
    """``file``, ``name``, ``type`` and ``required`` of every column of every Parquet file, by its own footer.

    A file without a column of ``expected`` has a row with a null type. Tasks read the footers,
    some hundred files each.
    """
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(-(-len(files) // 200) or 1)
    return listed.mapInArrow(lambda batches: _read_footers(batches, expected), "name string, type string, required boolean, file string")


def stored_columns(spark: SparkSession, location: str, expected: Sequence[str] = ()) -> list[StoredColumn]:
    """The different ways in which the part files at ``location`` store their columns."""
    variants = column_variants(spark, spark.read.parquet(location).inputFiles(), expected)
    grouped = variants.groupBy("name", "type", "required").agg(F.count("*").alias("files"), F.min("file").alias("example"))
    return [StoredColumn(**row.asDict()) for row in grouped.orderBy("name", "type", "required").collect()]


def check_declared_columns(stored: Sequence[StoredColumn], declared: T.StructType, table: str = "table") -> None:
    """Raise :class:`SchemaMismatchError` for the first declared column that a file lacks or stores as another type."""
    for field in declared.fields:
        for column in stored:
            if column.name == field.name and column.type is None:
                raise SchemaMismatchError(f"{table}: declared column '{field.name}' is missing in {column.example}")
            if column.name == field.name and column.type != field.dataType.simpleString():
                raise SchemaMismatchError(
                    f"{table}: column '{field.name}' is stored as {column.type}, declared {field.dataType.simpleString()}, in {column.example}"
                )


def read_declared(spark: SparkSession, location: str, declared: T.StructType, table: str = "table") -> DataFrame:
    """Read a Parquet table under its declared schema, failing on a missing or retyped column.

    The footer of every part file is checked, as parts may differ; Spark alone would read a missing
    column as NULLs. Rows come back exactly as stored, extra stored columns are not returned.
    """
    names = [field.name for field in declared.fields]
    check_declared_columns(stored_columns(spark, location, names), declared, table)
    return spark.read.parquet(location).select(*names)


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order extract with its declared schema and raw headers; nothing trimmed or cast."""
    return read_declared(spark, table_path(folder, "seat_orders"), ORDER_EXTRACT_SCHEMA, "seat_orders")


# Reference SQL (DuckDB): the raw order extract under its declared columns.
READ_RAW_ORDERS_SQL = """
SELECT order_id, customer_id, trip_id, price_eur, seat_no, status, _ingested_at FROM seat_orders"""
