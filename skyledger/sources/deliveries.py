"""A stored table that grows by deliveries, whose columns may change from one to the next."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.raw import column_variants


def judge_deliveries(spark: SparkSession, files: DataFrame, declared: T.StructType) -> DataFrame:
    """Per ``batch_date`` the columns that any of its files adds, lacks or stores as another type.

    ``files`` has ``batch_date`` and ``file``. Each file's own footer counts. Names are in order.
    """
    types = {field.name: field.dataType.simpleString() for field in declared.fields}
    # One name per file, as long as the deliveries have files; no rows of theirs.
    footers = column_variants(spark, [row.file for row in files.select("file").collect()], list(types))
    expected = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])[F.col("name")]

    def named(condition) -> F.Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("name"))))

    return footers.join(files, "file").groupBy("batch_date").agg(
        named(expected.isNull()).alias("added_columns"),
        named(F.col("type").isNull()).alias("missing_columns"),
        named(F.col("type") != expected).alias("retyped_columns"),
    )


def load_deliveries(spark: SparkSession, deliveries: Mapping[_dt.date, str], declared: T.StructType, root: str) -> DataFrame:
    """Load each delivery into the table at ``root`` unless one of its files breaks the declared columns.

    ``deliveries`` gives the folder of each batch. A batch with a missing or retyped column in any
    file is kept out whole; other columns are taken in with the batch that brings them (see
    :func:`read_deliveries`). Each batch has a folder of its own, which a repeated load writes anew, so nothing is
    loaded twice and a stopped load can be run again.

    Returns one row per batch: ``batch_date``, ``delivered_rows``, ``loaded_rows`` (0 if rejected), ``added_columns``,
    ``missing_columns`` and ``retyped_columns``.
    """
    listed = [(date, file) for date, folder in deliveries.items() for file in spark.read.parquet(folder).inputFiles()]
    files = spark.createDataFrame(listed, "batch_date date, file string")
    judged = judge_deliveries(spark, files, declared).collect()
    rows = []
    for batch in judged:
        folder = deliveries[batch.batch_date]
        accepted = not batch.missing_columns and not batch.retyped_columns
        if accepted:
            spark.read.option("mergeSchema", True).parquet(folder).write.mode("overwrite").parquet(f"{root}/batch_date={batch.batch_date}")
        # Counting needs no column, so files that disagree can be counted too.
        delivered = spark.read.parquet(folder).count()
        rows.append((batch.batch_date, delivered, delivered if accepted else 0, batch.added_columns, batch.missing_columns, batch.retyped_columns))
    return spark.createDataFrame(rows, "batch_date date, delivered_rows bigint, loaded_rows bigint, added_columns array<string>, missing_columns array<string>, retyped_columns array<string>")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All loaded rows with every column that a loaded batch had, NULL where a batch lacks it."""
    return spark.read.option("mergeSchema", True).parquet(root)
