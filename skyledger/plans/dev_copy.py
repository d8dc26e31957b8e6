"""A small copy of the raw extracts around recent trips, for trying out changes of the models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.cleaning import utc_date
from skyledger.plans.inputs import RawTables
from skyledger.sources.storage import SUCCESS_MARKER, list_children, new_run_folder, new_stamp, path_exists

COPIED_TABLES = ("trips", "seat_orders", "customer_accounts", "customer_groups", "aeroplanes", "aircraft_catalog")
REPORT = "copied_rows"


def latest_dev_copy(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete copy under ``root``; every job can run on it."""
    copies = [f"{root}/{name}" for name in list_children(spark, root) if name.startswith("copy=")]
    complete = [path for path in copies if path_exists(spark, f"{path}/{REPORT}/{SUCCESS_MARKER}")]
    return complete[-1] if complete else None


def build_recent_dev_copy(spark: SparkSession, folder: str, root: str | None = None, as_of: _dt.date | None = None,
                          days: int = 30) -> DataFrame:
    """Copy the trips within ``days`` of ``as_of``, and all rows that belong to them, and count both.

    Rows are copied unchanged, with their repeats. An id in the copy finds its row there exactly if it
    does in the full tables. ``as_of`` is by default the newest landing date of trips. A copy takes the place of
    the one before once it is complete (see :func:`latest_dev_copy`); without ``root`` it goes to a new folder.
    """
    raw = RawTables(spark, folder)
    copy = f"{root or new_run_folder(spark, 'build_recent_dev_copy')}/copy={new_stamp()}"
    newest = F.lit(as_of) if as_of else raw.trips.agg(utc_date(F.max("_ingested_at"))).scalar()

    def copied(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{copy}/{name}.parquet")
        return spark.read.parquet(f"{copy}/{name}.parquet")

    def named_by(name: str, key: str, rows: DataFrame, column: str) -> DataFrame:
        ids = rows.select(F.col(column).alias(key)).distinct()
        return copied(name, raw.table(name).join(ids, key, "left_semi").select(*raw.table(name).columns))

    start = F.to_date("start_timestamp")
    trips = copied("trips", raw.trips.where(start.between(F.date_sub(newest, days), F.date_add(newest, days))))
    orders = named_by("seat_orders", "trip_id", trips, "trip_id")
    accounts = named_by("customer_accounts", "customer_id", orders, "customer_id")
    named_by("customer_groups", "id", accounts, "customer_group_id")
    named_by("aeroplanes", "airplane_id", trips, "airplane_id")
    copied("aircraft_catalog", raw.aircraft_catalog)

    def rows_of(where: str) -> DataFrame:
        counts = [spark.read.parquet(f"{where}/{name}.parquet").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows") for name in COPIED_TABLES]
        union = counts[0]
        for count in counts[1:]:
            union = union.unionByName(count)
        return union

    report = rows_of(folder).withColumnRenamed("rows", "source_rows").join(
        rows_of(copy).withColumnRenamed("rows", "copied_rows"), "table_name")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{copy}/{REPORT}")
    return spark.read.parquet(f"{copy}/{REPORT}")
