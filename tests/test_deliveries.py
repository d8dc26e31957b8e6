"""Deliveries whose columns change, each made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.sources.deliveries import load_deliveries, read_deliveries
from skyledger.sources.raw import DECLARED_SCHEMAS
from tests.fixtures import edge_tables


def test_new_columns_are_taken_in_and_broken_batches_kept_out(spark, scratch):
    orders = edge_tables(spark)["seat_orders"]
    second_files = [orders, orders.withColumn("channel", F.lit("web")), orders.drop("seat_no"), orders.withColumn("price_eur", F.lit(1.5)), orders.limit(0)]
    days = {}
    for number, second in enumerate(second_files):
        days[dt.date(2026, 10, 1 + number)] = folder = f"{scratch}/delivery-{number}"
        for part in (orders, second):
            part.coalesce(1).write.mode("append").parquet(folder)

    report = load_deliveries(spark, days, DECLARED_SCHEMAS["seat_orders"], f"{scratch}/orders").orderBy("batch_date").collect()
    assert [tuple(row)[1:] for row in report] == [
        (16, 16, [], [], []), (16, 16, ["channel"], [], []), (16, 0, [], ["seat_no"], []), (16, 0, [], [], ["price_eur"]), (8, 8, [], [], [])]
    loaded = read_deliveries(spark, f"{scratch}/orders")
    assert {r.batch_date.day: (r.n, r.web) for r in loaded.groupBy("batch_date").agg(F.count("*").alias("n"), F.count("channel").alias("web")).collect()} == {1: (16, 0), 2: (16, 8), 5: (8, 0)}

    again = load_deliveries(spark, days, DECLARED_SCHEMAS["seat_orders"], f"{scratch}/orders").orderBy("batch_date").collect()
    assert again == report and read_deliveries(spark, f"{scratch}/orders").count() == 40
