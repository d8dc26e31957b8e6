"""A small hand-checkable marketplace, built as raw extracts (all rows made up for tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.raw import DECLARED_SCHEMAS

LANDED = dt.datetime(2024, 8, 10, 6, 0, tzinfo=dt.timezone.utc)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def raw(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DECLARED_SCHEMAS[table])


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    catalog_body = json.dumps({
        "Aero": {"S2": {"max_seats": 2, "max_distance": 500}, "M100": {"max_seats": 100, "max_distance": 2000}},
        "Zed": {"Z0": {"max_seats": 0, "max_distance": 100}},
    })
    return {
        "customer_groups": raw(spark, "customer_groups", [
            (1, "Company", "G1", "R1", LANDED), (2, " Private Group ", "G2", "R2", LANDED),
            (3, "company", "G3", "R3", LANDED), (4, None, "G4", "R4", LANDED)]),
        "customer_accounts": raw(spark, "customer_accounts", [
            (1, "Ann", 1, " ANN@Example.COM ", "+100", LANDED), (2, "Bo", None, None, None, LANDED),
            (3, "Cy", 9, "c@example.com", None, LANDED), (4, "Di", 2, "d@example.com", None, LANDED),
            (5, "Ed", 4, "e@example.com", None, LANDED)]),
        "aircraft_catalog": raw(spark, "aircraft_catalog", [(1, "models.json", catalog_body, LANDED)]),
        "aeroplanes": raw(spark, "aeroplanes", [
            (1, "Aero", "S2", LANDED), (2, "Aero", "M100", LANDED), (3, "Zed", "Z0", LANDED),
            (4, "Zed", "Ghost", LANDED), (5, "Aero", "S2", LANDED)]),
        "trips": raw(spark, "trips", [
            (10, "A", "B", 1, ts("2024-08-01 08:00"), ts("2024-08-01 10:00"), LANDED),
            (11, "B", "A", 2, ts("2024-08-01 23:00"), ts("2024-08-01 22:00"), LANDED),
            (12, "A", "B", 4, ts("2024-08-02 09:00"), ts("2024-08-02 09:00"), LANDED),
            (13, "A", "B", 2, ts("2024-08-05 09:00"), ts("2024-08-05 11:00"), LANDED),
            (14, None, "B", 3, None, None, LANDED)]),
        "seat_orders": raw(spark, "seat_orders", [
            (100, 1, 10, "100.00", "1a", "Finished", LANDED), (101, 1, 10, "50.00", "1b", " booked ", LANDED),
            (102, 2, 10, "70.00", "1c", "Finished", LANDED), (103, 3, 11, "200.00", "2a", "Cancelled", LANDED),
            (104, 2, 12, "30.00", "3a", "Refunded", LANDED), (105, 99, 12, "-5.00", "3b", "Finished", LANDED),
            (106, 1, 77, "40.00", "9a", "Booked", LANDED), (107, 3, 12, None, "3c", "Booked", LANDED)]),
    }


def write_tables(tables: dict[str, DataFrame], folder: str) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
