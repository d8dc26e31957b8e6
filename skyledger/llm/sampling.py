"""Bounded samples for training, drawn by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_distinct(rows: DataFrame, column: str, about: int) -> DataFrame:
    """About ``about`` rows with distinct non-null values of ``column``, the same ones on every run.

    Rows are kept by the range of their hash, so nothing is sorted and no task holds more than its
    share. Of repeated values one row stays. With fewer distinct values all are drawn.
    """
    rows = rows.where(F.col(column).isNotNull())
    distinct = rows.agg(F.approx_count_distinct(F.xxhash64(column))).first()[0]
    if distinct > about:
        rows = rows.where(F.xxhash64(column) < int(2**64 * (about / distinct)) - 2**63)
    return rows.dropDuplicates([column])
