"""Each metric query on the small marketplace, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from skyledger.plans import jobs
from tests.fixtures import edge_tables, raw, write_tables

EXPECTED = {
    # Customers 1, 2, 3 and 99 flew on 1 and 2 August, in the week from Monday, 29 July. Order 106 has no trip.
    "active_users_weekly": [("2024-07-29", 4)],
    "active_users_monthly": [("2024-08-01", 4)],
    # Neither the cancelled order 103 nor the refunded 104 makes a buyer.
    "daily_active_buyers": [("2024-08-01", 2), ("2024-08-02", 2)],
    "metrics_by_route": [("A -> B", 6, 4, "215.00", "165.00", 0, 0.0), ("B -> A", 1, 1, "0.00", "0.00", 1, 1.0), (None, 1, 1, "40.00", "0.00", 0, 0.0)],
    "metrics_by_customer_segment": [
        ("Company", 3, 1, "190.00", "100.00", 0, 0.0), ("Individual", 2, 1, "70.00", "70.00", 0, 0.0),
        ("Unknown group", 2, 1, "0.00", "0.00", 1, 0.5), (None, 1, 1, "-5.00", "-5.00", 0, 0.0)],
    # Trip 12 flies a model that the catalogue lacks, so it counts as wide-body.
    "metrics_by_aircraft_size": [
        ("Private jet", 3, 2, "220.00", "170.00", 0, 0.0), ("Regional", 1, 1, "0.00", "0.00", 1, 1.0),
        ("Wide-body", 3, 3, "-5.00", "-5.00", 0, 0.0), (None, 1, 1, "40.00", "0.00", 0, 0.0)],
    "metrics_by_price_band": [
        ("<0", 0, 1, 1, "-5.00", "-5.00", 0, 0.0), ("[0,100)", 1, 4, 2, "160.00", "70.00", 0, 0.0),
        ("[100,250)", 2, 2, 2, "100.00", "100.00", 1, 0.5), (None, None, 1, 1, "0.00", "0.00", 0, 0.0)],
    "metrics_by_status": [("BOOKED", 3, 2, "90.00", 0.375), ("CANCELLED", 1, 1, "200.00", 0.125), ("FINISHED", 3, 3, "165.00", 0.375), ("REFUNDED", 1, 1, "30.00", 0.125)],
    "metrics_by_every_dimension": [
        ("date", "2024-08-01", 4, 3, "220.00", "170.00", 1, 0.25), ("date", "2024-08-02", 3, 3, "-5.00", "-5.00", 0, 0.0), ("date", None, 1, 1, "40.00", "0.00", 0, 0.0),
        ("trip", "10", 3, 2, "220.00", "170.00", 0, 0.0), ("trip", "11", 1, 1, "0.00", "0.00", 1, 1.0),
        ("trip", "12", 3, 3, "-5.00", "-5.00", 0, 0.0), ("trip", "77", 1, 1, "40.00", "0.00", 0, 0.0),
        ("route", "A -> B", 6, 4, "215.00", "165.00", 0, 0.0), ("route", "B -> A", 1, 1, "0.00", "0.00", 1, 1.0), ("route", None, 1, 1, "40.00", "0.00", 0, 0.0),
        ("customer_segment", "Company", 3, 1, "190.00", "100.00", 0, 0.0), ("customer_segment", "Individual", 2, 1, "70.00", "70.00", 0, 0.0),
        ("customer_segment", "Unknown group", 2, 1, "0.00", "0.00", 1, 0.5), ("customer_segment", None, 1, 1, "-5.00", "-5.00", 0, 0.0),
        ("aircraft_size", "Private jet", 3, 2, "220.00", "170.00", 0, 0.0), ("aircraft_size", "Regional", 1, 1, "0.00", "0.00", 1, 1.0),
        ("aircraft_size", "Wide-body", 3, 3, "-5.00", "-5.00", 0, 0.0), ("aircraft_size", None, 1, 1, "40.00", "0.00", 0, 0.0),
        ("status", "BOOKED", 3, 2, "90.00", "0.00", 0, 0.0), ("status", "CANCELLED", 1, 1, "0.00", "0.00", 1, 1.0),
        ("status", "FINISHED", 3, 3, "165.00", "165.00", 0, 0.0), ("status", "REFUNDED", 1, 1, "0.00", "0.00", 0, 0.0),
        ("price_band", "<0", 1, 1, "-5.00", "-5.00", 0, 0.0), ("price_band", "[0,100)", 4, 2, "160.00", "70.00", 0, 0.0),
        ("price_band", "[100,250)", 2, 2, "100.00", "100.00", 1, 0.5), ("price_band", None, 1, 1, "0.00", "0.00", 0, 0.0)],
    "metrics_by_month_route_rollup": [
        ("route", "2024-08-01", "A -> B", 6, 4, "215.00", "165.00", 0, 0.0), ("route", "2024-08-01", "B -> A", 1, 1, "0.00", "0.00", 1, 1.0),
        ("month", "2024-08-01", None, 7, 4, "215.00", "165.00", 1, 1 / 7), ("all", None, None, 7, 4, "215.00", "165.00", 1, 1 / 7)],
    "high_cancellation_routes": [("B -> A", 1, 1.0)],
    # Three live orders for the two seats of trip 10.
    "overbooked_trips": [(10, "2024-08-01", "A", "B", "A -> B", 1, "Aero", "S2", 2, 3, 2, 2, 1, 0, "220.00", "170.00", 1.5)],
    "orphan_orders": [(105, 99, 12, "-5.00", "3B", "FINISHED")],
    "new_vs_returning_customers_daily": [("2024-08-01", 3, 3, 0), ("2024-08-02", 3, 1, 2)],
    "customer_retention_cohorts": [("2024-08-01", 0, 4, 4, 1.0)],
    "aircraft_utilisation_monthly": [(1, "2024-08-01", 1, 3, 2, 1.5), (2, "2024-08-01", 2, 0, 200, 0.0), (4, "2024-08-01", 1, 2, 0, None)],
    "top_routes_by_gbv_monthly": [("2024-08-01", 1, "A -> B", "215.00", 6), ("2024-08-01", 2, "B -> A", "0.00", 1)],
    # The two seats sold on trip 12 have no known capacity, so they don't load the other 102 seats.
    "seat_load_by_route_monthly": [("2024-08-01", "A -> B", 3, 5, 102, 3 / 102), ("2024-08-01", "B -> A", 1, 0, 100, 0.0)],
    # Order 106 names a trip that doesn't exist, so no trip has its 40 euros.
    "reconcile_gbv_totals": [
        ("fct_orders", "gross_booking_value_eur", "255.00", "0.00"), ("fct_orders", "realized_revenue_eur", "165.00", "0.00"),
        ("fct_trips", "gross_booking_value_eur", "215.00", "-40.00"), ("fct_trips", "realized_revenue_eur", "165.00", "0.00"),
        ("growth_metrics_daily", "gross_booking_value_eur", "255.00", "0.00"), ("growth_metrics_daily", "realized_revenue_eur", "165.00", "0.00")],
    # One degree along the equator is 111.195 km.
    "route_distance_price_per_km": [("A", "B", 111.195, 4, "215.00", 215 / 111.195 / 4), ("B", "A", 111.195, 0, "0.00", None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = edge_tables(spark)
    tables["cities"] = raw(spark, "cities", [("A", "XX", "UTC", 0.0, 0.0), ("B", "XX", "UTC", 0.0, 1.0)])
    return write_tables(tables, str(tmp_path_factory.mktemp("marketplace")))


def _plain(value):
    return str(value) if isinstance(value, (decimal.Decimal, dt.date)) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_metric_values(spark, folder, name):
    rows = getattr(jobs, name)(spark, folder).drop("transformed_at").collect()
    got = sorted(([_plain(value) for value in row] for row in rows), key=str)
    want = sorted(map(list, EXPECTED[name]), key=str)
    assert len(got) == len(want)
    for row, expected in zip(got, want):
        assert row == [pytest.approx(x, abs=1e-3) if isinstance(x, float) else x for x in expected]
