"""Connections, spare aircraft, restated GBV, people and development copies on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from skyledger.operators import accounts, flights, graph
from skyledger.plans import dev_copy, jobs
from tests.fixtures import edge_tables, write_tables

TRIPS = ("trip_id long, origin_city string, destination_city string, aircraft_id long, start_at_local timestamp_ntz, "
         "end_at_local timestamp_ntz, trip_start_date date")


def _trip(trip_id, origin, destination, aircraft, day, start, end):
    at = lambda hour: dt.datetime(2025, 1, day) + dt.timedelta(hours=hour)
    return (trip_id, origin, destination, aircraft, at(start), at(end), at(start).date())


def _cities(spark):
    return spark.createDataFrame([(c, "UTC", 0.0, float(i)) for i, c in enumerate("XYZ")],
                                 "city string, time_zone string, latitude double, longitude double")


def _journeys(trips, orders, max_layover):
    """Journeys by following each customer's flights one by one."""
    by_id = {t[0]: t for t in trips}
    demand = {}
    for customer in {o[1] for o in orders if o[1] is not None}:
        taken = {o[2] for o in orders if o[1] == customer and o[3] in ("FINISHED", "BOOKED") and o[2] in by_id}
        path = sorted((by_id[t] for t in taken if by_id[t][5] > by_id[t][4]), key=lambda t: (t[4], t[0]))
        runs = []
        for trip in path:
            last = runs[-1][-1] if runs else None
            if last and last[2] == trip[1] and dt.timedelta(0) <= trip[4] - last[5] <= dt.timedelta(hours=max_layover):
                runs[-1].append(trip)
            else:
                runs.append([trip])
        for run in runs:
            if len(run) > 1 and run[0][1] != run[-1][2]:
                demand.setdefault((run[0][1], run[-1][2]), []).append(customer)
    direct = lambda pair: len({t[0] for t in trips if (t[1], t[2]) == pair})
    return sorted((*pair, len(who), len(set(who)), direct(pair)) for pair, who in demand.items())


def test_connecting_demand_equals_following_each_customer(spark):
    rng = random.Random(5)
    trips = []
    for trip_id in range(300):
        start = rng.randint(0, 23)
        trips.append(_trip(trip_id, *rng.sample("XYZ", 2), 1, rng.randint(1, 28), start, start + rng.choice((-1, 0, 1, 3, 30))))
    # Customer 0 holds a third of the orders.
    orders = [(n, rng.choice((None, 0, 0, 1, 2, 3)), rng.randint(0, 310), rng.choice(("FINISHED", "BOOKED", "CANCELLED")))
              for n in range(600)]
    frame = spark.createDataFrame(orders, "order_id long, customer_id long, trip_id long, order_status string")
    timed = spark.createDataFrame(trips + trips[:9], TRIPS)
    for hours in (24, 2):
        got = flights.connecting_demand_by_city_pair(frame, timed, _cities(spark), hours).collect()
        want = _journeys(trips, orders, hours)
        assert want and sorted(map(tuple, got)) == want


def test_spare_aircraft(spark):
    trips = spark.createDataFrame([
        _trip(1, "X", "Y", 1, 10, 8, 10),
        _trip(2, "Y", "X", 2, 5, 8, 10),  # aircraft 2 stands in X from day 5 on
        _trip(3, "Y", "X", 3, 9, 8, 10), _trip(4, "X", "Y", 3, 10, 10, 12),  # 3 leaves just as trip 1 arrives
        _trip(5, "Y", "X", 4, 9, 8, 10), _trip(6, "X", "Y", 4, 10, 9, 12),  # 4 leaves too early
        _trip(7, "Y", "X", 5, 10, 7, 9),  # 5 arrives too late
        _trip(8, "Y", "X", 6, 9, 7, 9), _trip(9, "Y", "X", 7, 9, 7, 9),  # 6 is too small, 7 can't fly that far
        _trip(10, "X", "Y", 1, 12, 8, 7), _trip(11, "Z", "Y", 1, 12, 18, 19),
    ], TRIPS)
    fleet = spark.createDataFrame([(1, 9, 900), (2, 9, 900), (3, 8, 900), (4, 8, 900), (5, 8, 900), (6, 3, 900), (7, 8, 9)],
                                  "aircraft_id long, max_seats int, max_distance_km int")
    overbooked = spark.createDataFrame([(1, 5), (1, 5), (10, 5), (11, 5)], "trip_id long, seats_needed long")
    got = flights.spare_aircraft(overbooked, trips, fleet, _cities(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, 5, 2, 3, 8), (10, 5, 0, None, None), (11, 5, 0, None, None)]


def test_pairs_of_trips_and_spare_aircraft_are_not_shuffled(spark):
    trips = spark.createDataFrame([
        _trip(1, "X", "Y", 1, 10, 8, 10), _trip(1, "X", "Y", 1, 10, 12, 14),  # two rows of one trip
        _trip(2, "X", "Y", 1, 11, 8, 10),
        _trip(3, "Y", "X", 2, 5, 8, 10), _trip(4, "Y", "X", 3, 5, 8, 10), _trip(5, "Y", "X", 4, 10, 10, 11),
    ], TRIPS)
    # Aircraft 2 has two rows.
    fleet = spark.createDataFrame([(2, 9, 900), (2, 8, 900), (3, 9, 900), (4, 7, 900)],
                                  "aircraft_id long, max_seats int, max_distance_km int")
    overbooked = spark.createDataFrame([(1, 5), (2, 5)], "trip_id long, seats_needed long")
    found = flights.spare_aircraft(overbooked, trips, fleet, _cities(spark))
    assert sorted(map(tuple, found.collect())) == [(1, 5, 3, 4, 7), (2, 5, 3, 4, 7)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    groups = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [trip_id" in line]
    # The first grouping over the pairs already leaves one row per trip and number of seats.
    assert any("max_seats" in group for group in groups)


def test_accounts_chain_to_people(spark):
    rows = [(5, "a@x", "+999 500"), (5, "a@x", "+999 500"), (3, "b@x", "00999-500"), (8, "b@x", None), (9, None, None),
            (2, "", "none"), (1, "", "n/a"), (None, "a@x", None)]
    people = accounts.unify_accounts(spark.createDataFrame(rows, "customer_id long, email string, phone_number string"))
    assert sorted(map(tuple, people.collect())) == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (5, 3, 3), (8, 3, 3), (9, 9, 1)]


def test_labels_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(10, 60)] + [(500, n) for n in range(100, 140)] + [(7, 7)]
    random.Random(1).shuffle(links)
    labels = dict(map(tuple, graph.component_labels(spark.createDataFrame(links, "a long, b long")).collect()))
    assert labels == {7: 7} | {n: 10 for n in range(10, 61)} | {n: 100 for n in (*range(100, 140), 500)}


def test_development_copy_keeps_references(spark, scratch):
    folder = write_tables(edge_tables(spark), f"{scratch}/raw")
    report = dev_copy.build_recent_dev_copy(spark, folder, f"{scratch}/copies", dt.date(2024, 8, 3), days=1)
    got = {r.table_name: (r.source_rows, r.copied_rows) for r in report.collect()}
    assert got == {"trips": (5, 1), "seat_orders": (8, 3), "customer_accounts": (5, 2), "customer_groups": (4, 0),
                   "aeroplanes": (5, 1), "aircraft_catalog": (1, 1)}
    first = dev_copy.latest_dev_copy(spark, f"{scratch}/copies")
    assert jobs.fct_orders(spark, first).count() == 3
    wider = dev_copy.build_recent_dev_copy(spark, folder, f"{scratch}/copies", days=30)
    assert {r.table_name: r.copied_rows for r in wider.collect()}["trips"] == 4
    assert dev_copy.latest_dev_copy(spark, f"{scratch}/copies") > first
