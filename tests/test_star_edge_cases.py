"""The star schema, quality report and incremental refresh on a hand-checked marketplace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators import incremental, quality
from skyledger.plans.inputs import Staged, Star
from skyledger.sources.catalog import flatten_models
from skyledger.operators import staging
from tests.fixtures import edge_tables

D = dt.date


def star_of(tables) -> Star:
    return Star(Staged(
        orders=staging.stg_orders(tables["seat_orders"]),
        trips=staging.stg_trips(tables["trips"]),
        customers=staging.stg_customers(tables["customer_accounts"]),
        groups=staging.stg_customer_groups(tables["customer_groups"]),
        aeroplanes=staging.stg_aeroplanes(tables["aeroplanes"]),
        models=staging.stg_aeroplane_models(flatten_models(tables["aircraft_catalog"])),
    ))


@pytest.fixture(scope="module")
def star(spark):
    return star_of(edge_tables(spark))


def test_dim_customer_segments_and_lifetime_values(star):
    rows = {r.customer_id: (r.customer_segment, r.lifetime_orders, float(r.lifetime_gbv_eur),
                            float(r.lifetime_realized_revenue_eur)) for r in star.dim_customer.collect()}
    assert rows == {
        1: ("Company", 3, 190.0, 100.0),
        2: ("Individual", 2, 70.0, 70.0),
        3: ("Unknown group", 2, 0.0, 0.0),
        4: ("Private Group", 0, 0.0, 0.0),
        5: (None, 0, 0.0, 0.0),
    }
    emails = {r.customer_id: r.email for r in star.dim_customer.collect()}
    assert emails[1] == "ann@example.com"


def test_dim_aircraft_size_bands(star):
    bands = {r.aircraft_id: r.aircraft_size_segment for r in star.dim_aircraft.collect()}
    assert bands == {1: "Private jet", 2: "Regional", 3: "Private jet", 4: "Wide-body", 5: "Private jet"}


def test_dim_route(star):
    rows = {r.route_name: (r.trip_count, r.first_trip_date, r.latest_trip_date, r.route_id)
            for r in star.dim_route.collect()}
    assert rows["A -> B"] == (3, D(2024, 8, 1), D(2024, 8, 5), "7acf2f74e3c1d35dfd2d7d944446f9be")
    assert rows["B -> A"][:3] == (1, D(2024, 8, 1), D(2024, 8, 1))
    assert rows[None] == (1, None, None, None)


def test_fct_trips(star):
    rows = {r.trip_id: (r.total_orders, r.unique_customers, r.finished_orders, r.booked_orders,
                        r.cancelled_orders, float(r.gross_booking_value_eur), float(r.realized_revenue_eur),
                        r.booked_occupancy_rate) for r in star.fct_trips.collect()}
    assert rows == {
        10: (3, 2, 2, 1, 0, 220.0, 170.0, 1.5),
        11: (1, 1, 0, 0, 1, 0.0, 0.0, 0.0),
        12: (3, 3, 1, 1, 0, -5.0, -5.0, None),
        13: (0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        14: (0, 0, 0, 0, 0, 0.0, 0.0, None),
    }


def test_fct_orders(star):
    rows = {r.order_id: r for r in star.fct_orders.collect()}
    assert len(rows) == 8
    assert rows[106].order_service_date is None
    assert rows[107].gross_booking_value_eur is None
    assert rows[101].order_status == "BOOKED"
    assert rows[104].gross_booking_value_eur == Decimal("0.00")


def _mart_rows(df):
    return sorted(
        [(r.metric_date, r.dau, r.orders, r.finished_orders, r.booked_orders, r.cancelled_orders,
          float(r.gross_booking_value_eur), float(r.realized_revenue_eur), r.completed_or_scheduled_trips,
          r.active_routes, r.active_aircraft, r.avg_booked_occupancy_rate, r.cancellation_rate)
         for r in df.collect()], key=lambda t: (t[0] is None, t[0] or D(1, 1, 1), t[2]))


def test_growth_metrics_daily_keeps_two_null_date_rows(star):
    assert _mart_rows(star.growth_metrics_daily) == [
        (D(2024, 8, 1), 3, 4, 2, 1, 1, 220.0, 170.0, 2, 2, 2, 0.75, 0.25),
        (D(2024, 8, 2), 3, 3, 1, 1, 0, -5.0, -5.0, 1, 1, 1, None, 0.0),
        (D(2024, 8, 5), 0, 0, 0, 0, 0, 0.0, 0.0, 1, 1, 1, 0.0, 0.0),
        (None, 0, 0, 0, 0, 0, 0.0, 0.0, 1, 0, 1, None, 0.0),
        (None, 1, 1, 0, 1, 0, 40.0, 0.0, 0, 0, 0, None, 0.0),
    ]


def test_quality_report_on_edge_fixture(star):
    tables = star.staged.by_table_name()
    for name in ("dim_customer", "dim_aircraft", "dim_route", "fct_orders", "fct_trips", "growth_metrics_daily"):
        tables[name] = getattr(star, name)
    report = quality.quality_report(tables).collect()
    assert len(report) == 46
    status = {(r.table_name, r.column_name, r.rule): (r.status, r.failures) for r in report}
    counts = {s: sum(1 for v in status.values() if v[0] == s) for s in ("pass", "fail", "warn")}
    assert counts == {"pass": 32, "fail": 12, "warn": 2}
    assert status[("stg_trips", "end_at_local", "time_order")] == ("warn", 1)
    assert status[("fct_trips", "booked_occupancy_rate", "unit_interval")] == ("warn", 1)
    assert status[("growth_metrics_daily", "metric_date", "not_null")] == ("fail", 2)
    assert status[("growth_metrics_daily", "metric_date", "unique")] == ("pass", 0)
    assert status[("stg_orders", "order_status", "accepted_values")] == ("fail", 1)
    assert status[("stg_customer_groups", "customer_group_type", "accepted_values")] == ("fail", 1)


def test_incremental_refresh_lookback_and_merge(spark, star):
    tables = edge_tables(spark)
    orders = tables["seat_orders"].withColumn(
        "status", F.when(F.col("order_id").isin(100, 107), F.lit("Cancelled")).otherwise(F.col("status")))
    trips = tables["trips"].withColumn(
        "start_timestamp", F.when(F.col("trip_id") == 13, F.lit(dt.datetime(2024, 8, 20, 9, 0)).cast(
            "timestamp_ntz")).otherwise(F.col("start_timestamp")))
    changed = star_of({**tables, "seat_orders": orders, "trips": trips})
    target = star.growth_metrics_daily
    refreshed = incremental.refresh_growth_metrics(target, changed.fct_orders, changed.fct_trips, D(2024, 8, 9))
    rows = {r[0]: r for r in _mart_rows(refreshed) if r[0] is not None}
    assert rows[D(2024, 8, 1)] == (D(2024, 8, 1), 3, 4, 2, 1, 1, 220.0, 170.0, 2, 2, 2, 0.75, 0.25)
    assert rows[D(2024, 8, 2)][4:6] == (0, 1)
    assert rows[D(2024, 8, 2)][12] == pytest.approx(1 / 3)
    assert rows[D(2024, 8, 5)][8] == 1
    assert rows[D(2024, 8, 20)][8] == 1
    assert sum(1 for r in _mart_rows(refreshed) if r[0] is None) == 2
    again = incremental.refresh_growth_metrics(refreshed, changed.fct_orders, changed.fct_trips, D(2024, 8, 9))
    assert _mart_rows(again) == _mart_rows(refreshed)


def test_backfill_replaces_exactly_the_range(spark, star):
    tables = edge_tables(spark)
    trips = tables["trips"].withColumn(
        "start_timestamp", F.when(F.col("trip_id") == 13, F.lit(dt.datetime(2024, 8, 20, 9, 0)).cast(
            "timestamp_ntz")).otherwise(F.col("start_timestamp")))
    changed = star_of({**tables, "trips": trips})
    out = incremental.backfill_growth_metrics(star.growth_metrics_daily, changed.fct_orders, changed.fct_trips,
                                              D(2024, 8, 2), D(2024, 8, 31))
    dates = [r[0] for r in _mart_rows(out)]
    assert D(2024, 8, 5) not in dates and D(2024, 8, 20) in dates and D(2024, 8, 1) in dates
    assert dates.count(None) == 2
    rerun = incremental.backfill_growth_metrics(out, changed.fct_orders, changed.fct_trips,
                                                D(2024, 8, 2), D(2024, 8, 31))
    assert _mart_rows(rerun) == _mart_rows(out)
