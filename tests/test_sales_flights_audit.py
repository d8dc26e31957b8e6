"""Sales by booking date, flights and order audits on small worked rows (all made up for tests)."""

from __future__ import annotations

import datetime as dt

from skyledger.operators import flights, order_audit, sales
from skyledger.plans import jobs
from skyledger.sources.storage import publish_version
from tests.fixtures import edge_tables, raw, write_tables

UTC = dt.timezone.utc
FCT = ("order_id long, customer_id long, order_service_date date, route_name string, order_status string, "
       "gross_booking_value_eur decimal(18,2), is_cancelled int")


def _at(day, hour=12):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def _fact(spark):
    from decimal import Decimal
    d = dt.date
    return spark.createDataFrame([
        (1, 1, d(2025, 1, 10), "A", "FINISHED", Decimal(100), 0),
        (1, 1, d(2025, 1, 10), "A", "FINISHED", Decimal(100), 0),
        (2, 2, d(2025, 3, 10), "A", "FINISHED", Decimal(50), 0),
        (3, 1, d(2025, 3, 5), "A", "CANCELLED", None, 1),
        (4, 1, d(2025, 4, 5), None, "BOOKED", Decimal(30), 0),
        (5, None, None, None, "BOOKED", Decimal(9), 0),
    ], FCT)


def _bookings(spark):
    return spark.createDataFrame([(1, _at(8)), (1, _at(8)), (2, _at(8)), (3, None), (4, _at(9))],
                                 "order_id long, booked_at timestamp")


def test_daily_sales_by_booking_date(spark):
    got = {r.booking_date: (r.orders, r.buyers, r.cancelled_orders, float(r.gross_booking_value_eur), r.avg_lead_days)
           for r in sales.daily_sales_by_booking_date(_fact(spark), _bookings(spark)).collect()}
    assert got == {dt.date(2025, 1, 8): (3, 2, 0, 250.0, (2 + 2 + 61) / 3), dt.date(2025, 1, 9): (1, 1, 0, 30.0, 86.0),
                   None: (2, 1, 1, 9.0, None)}


def test_booking_curve_by_route(spark):
    got = sorted(map(tuple, sales.booking_curve_by_route(_fact(spark), _bookings(spark)).collect()))
    assert got == [("A", 2, 2, 3, 1.0), ("A", 61, 1, 1, 1 / 3)]


def test_customer_lifetime_value_by_cohort(spark):
    got = sorted((r[0].month, r[1], r[2], float(r[3]), float(r[4]), r[5])
                 for r in sales.customer_lifetime_value_by_cohort(_fact(spark)).collect())
    assert got == [(1, 0, 1, 200.0, 200.0, 200.0), (1, 1, 1, 0.0, 200.0, 200.0), (1, 2, 1, 0.0, 200.0, 200.0),
                   (1, 3, 1, 30.0, 230.0, 230.0), (3, 0, 1, 50.0, 50.0, 50.0), (3, 1, 1, 0.0, 50.0, 50.0)]


def test_seats_sold_twice(spark):
    orders = spark.createDataFrame([
        (1, 1, 1, "1A", "BOOKED"), (1, 1, 1, "1A", "BOOKED"), (2, None, 1, "1A", "FINISHED"), (3, 1, 1, "1A", "CANCELLED"),
        (4, 1, 1, "2A", "BOOKED"), (4, 1, 1, "2A", "FINISHED"), (5, 1, 1, "", "BOOKED"), (6, 1, 1, "", "BOOKED"),
        (7, 1, None, "1A", "BOOKED"), (8, 1, None, "1A", "BOOKED"), (9, 1, 1, None, "BOOKED"),
    ], "order_id long, customer_id long, trip_id long, seat_no string, order_status string")
    assert list(map(tuple, sales.seats_sold_twice(orders).collect())) == [(1, "1A", 2, 1, [1, 2])]


def _trips(spark):
    day = lambda h, m=0, d=31: dt.datetime(2025, 1, d, h, m)
    rows = [(1, "X", "Y", "X -> Y", 7, day(8), day(9), day(8).date()), (2, "Y", "X", "Y -> X", 7, day(10), day(11), day(8).date()),
            (3, "Y", "X", "Y -> X", 7, day(10, 30), day(12), day(8).date()), (4, "X", "Y", "X -> Y", None, day(8), day(9), day(8).date()),
            (5, "X", "Y", "X -> Y", 7, day(9), day(8), day(8).date())]
    return spark.createDataFrame(rows + rows[:1], "trip_id long, origin_city string, destination_city string, route_name string, "
                                 "aircraft_id long, start_at_local timestamp_ntz, end_at_local timestamp_ntz, trip_start_date date")


def test_aircraft_rotation_gaps(spark):
    cities = spark.createDataFrame([("X", "UTC"), ("Y", "UTC")], "city string, time_zone string")
    got = sorted(tuple(r)[1:] for r in flights.aircraft_rotation_gaps(_trips(spark), cities).collect())
    assert got == [(1, "Y", 2, "Y", 60.0, False, False), (2, "X", 3, "Y", -30.0, True, True),
                   (3, "X", None, None, None, None, None)]


def test_departure_punctuality_monthly(spark):
    late = dt.datetime(2025, 2, 1, 0, 30)
    actual = spark.createDataFrame([(1, dt.datetime(2025, 1, 31, 7, 50)), (1, dt.datetime(2025, 1, 31, 7, 50)),
                                    (2, dt.datetime(2025, 1, 31, 10, 15)), (3, late), (4, None), (9, late)],
                                   "trip_id long, departed_at_local timestamp_ntz")
    got = sorted(map(tuple, flights.departure_punctuality_monthly(_trips(spark), actual).collect()))
    month = dt.date(2025, 1, 1)
    assert got == [("X -> Y", month, 1, 1, 1.0, -10.0), ("Y -> X", month, 2, 1, 0.5, (15 + 840) / 2)]


def test_order_version_history(spark):
    first = (1, 1, 1, "10", "1a", "Booked", _at(1))
    snapshot = raw(spark, "seat_orders", [first, first, (2, 1, 1, "x", "1b", "Booked", _at(1))])
    changes = raw(spark, "order_changes", [first, (1, 1, 1, "10", "1a", "Finished", _at(2)),
                                           (1, 1, 1, "10", "1a", "Cancelled", _at(2)), (1, 1, 1, "10", "1a", "Booked", _at(4))])
    rows = order_audit.order_version_history(snapshot, changes).selectExpr(
        "order_id", "order_status", "day(valid_from)", "day(valid_to)", "is_current").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "BOOKED", 1, 2, False), (1, "BOOKED", 4, None, True), (1, "CANCELLED", 2, 4, False),
        (1, "FINISHED", 2, 4, False), (2, "BOOKED", 1, None, True)]


def test_split_orders(spark):
    orders = spark.createDataFrame([
        (1, 1, 1, 10, "1A", "BOOKED"), (1, 1, 1, 10, "1A", "BOOKED"), (2, None, 9, -1, "1A", "PENDING"),
        (3, 9, None, None, "1A", None), (4, 1, 1, 10, "1A", "BOOKED"), (4, 1, 1, 10, "1A", "FINISHED"),
    ], "order_id long, customer_id long, trip_id long, price_eur int, seat_no string, order_status string")
    known = spark.createDataFrame([(1, 1), (1, 1), (None, None)], "customer_id long, trip_id long")
    usable, quarantined = order_audit.split_orders(orders, known, known)
    assert [r.order_id for r in usable.collect()] == [1]
    assert sorted((r.order_id, r.reasons) for r in quarantined.collect()) == [
        (2, "missing_customer,unknown_trip,negative_price,unknown_status"),
        (3, "unknown_customer,missing_trip,missing_price"), (4, "duplicate_order_id"), (4, "duplicate_order_id")]


def test_orders_are_judged_once_for_both_tables(spark, scratch, monkeypatch):
    folder = write_tables(edge_tables(spark), f"{scratch}/raw")
    written = {}

    def publish(rows, root, name):
        written[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return publish_version(rows, root, name)

    monkeypatch.setattr(jobs, "publish_version", publish)
    quarantined = jobs.quarantine_orders(spark, folder)
    assert {r.order_id for r in quarantined.collect()} == {104, 105, 106, 107}
    assert {"usable_orders", "quarantined_orders"} <= set(written)
    assert sum("Join" in plan for plan in written.values()) == 1


def test_growth_drivers_by_country_monthly(spark):
    from decimal import Decimal
    d = dt.date
    cities = spark.createDataFrame([("Arl", "AA"), ("arl ", "AB"), ("Bex", "BB")], "city string, country_code string")
    trips = spark.createDataFrame([
        (1, " ARL", d(2025, 1, 5)), (2, "Arl", d(2025, 2, 5)), (3, "Bex", d(2025, 1, 5)), (4, "Bex", d(2025, 3, 5)),
        (5, None, d(2025, 1, 5)), (6, "Arl", None)], "trip_id long, origin_city string, trip_start_date date")
    orders = spark.createDataFrame([
        (1, 1, "FINISHED", Decimal(100)), (1, 1, "BOOKED", Decimal(100)), (1, 2, "CANCELLED", Decimal(100)),
        (2, 1, "FINISHED", Decimal(150)), (2, None, "FINISHED", Decimal(150)), (2, None, "FINISHED", Decimal(150)),
        (2, 3, "BOOKED", None), (3, 1, "BOOKED", Decimal(10)), (4, 1, "BOOKED", Decimal(20)),
        (5, 1, "BOOKED", Decimal(7)), (6, 1, "BOOKED", Decimal(7)), (None, 1, "BOOKED", Decimal(7)),
    ], "trip_id long, customer_id long, order_status string, price_eur decimal(18,2)")
    got = {(r[0], r[1].month): (r[2], r[3], float(r[4]), float(r[5]), *r[6:])
           for r in sales.growth_drivers_by_country_monthly(orders, trips, cities).collect()}
    none = (None, None, None)
    assert got == {
        ("AA", 1): (1, 2, 200.0, 0.0, *none),
        # From one customer with two orders at 100 to two customers with three orders at 150.
        ("AA", 2): (2, 3, 450.0, 200.0, 200.0, -100.0, 150.0),
        ("BB", 1): (1, 1, 10.0, 0.0, *none), ("BB", 3): (1, 1, 20.0, 0.0, *none), (None, 1): (1, 1, 7.0, 0.0, *none)}
