"""Reading raw extracts whose part files differ (all made up for the tests)."""

from __future__ import annotations

import pytest

from skyledger.sources.raw import DECLARED_SCHEMAS, SchemaMismatchError, read_declared, stored_columns
from tests.fixtures import edge_tables

ORDERS = DECLARED_SCHEMAS["seat_orders"]


def test_every_part_must_have_the_declared_columns(spark, scratch):
    orders = edge_tables(spark)["seat_orders"]
    for name, parts, message in (
        ("missing", (orders, orders.drop("seat_no")), r"'seat_no' is missing in file:.*part-"),
        ("retyped", (orders, orders.withColumn("price_eur", orders.price_eur.cast("double"))), r"'price_eur' is stored as double, declared string, in file:.*part-"),
    ):
        # A partition folder per part keeps them in one table.
        for number, part in enumerate(parts):
            part.coalesce(1).write.parquet(f"{scratch}/{name}/part={number}")
        with pytest.raises(SchemaMismatchError, match=message):
            read_declared(spark, f"{scratch}/{name}", ORDERS)


def test_whole_deliveries_are_read_as_stored(spark, scratch):
    orders = edge_tables(spark)["seat_orders"]
    for number, part in enumerate((orders, orders.selectExpr("'x' AS note", "*"))):
        part.coalesce(1).write.parquet(f"{scratch}/orders/part={number}")
    rows = read_declared(spark, f"{scratch}/orders", ORDERS)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in ORDERS]
    assert sorted(map(str, rows.collect())) == sorted(map(str, orders.union(orders).collect()))
    found = {(c.name, c.type): c.files for c in stored_columns(spark, f"{scratch}/orders", ["part", "order_id", "fare"])}
    assert found["order_id", "bigint"] == found["_ingested_at", "timestamp"] == found["fare", None] == 2
    assert found["note", "string"] == 1 and ("part", None) not in found
