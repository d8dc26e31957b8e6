"""Approximate metrics within their stated bounds, graph jobs and global ranks against brute force."""

from __future__ import annotations

import random
from collections import Counter, deque

from pyspark.sql import functions as F

from skyledger.operators import approx, graph, metrics
from skyledger.plans import jobs


def test_customer_value_deciles_brute_force(spark, sf001):
    dim = jobs.star_from_folder(spark, sf001).dim_customer
    got = {r.decile: (r.customers, float(r.gbv_total_eur)) for r in metrics.customer_value_deciles(dim).collect()}
    customers = sorted({(r.customer_id, float(r.lifetime_gbv_eur)) for r in dim.collect()},
                       key=lambda t: (-t[1], t[0]))
    n = len(customers)
    want: dict[int, list] = {}
    for r, (_, gbv) in enumerate(customers, start=1):
        d = -(-10 * r // n)
        want.setdefault(d, [0, 0.0])
        want[d][0] += 1
        want[d][1] += gbv
    assert {d: (c, round(g, 2)) for d, (c, g) in want.items()} == {d: (c, round(g, 2)) for d, (c, g) in got.items()}


def test_heavy_customers_bounds(spark, sf001):
    orders = jobs.staged_from_folder(spark, sf001).orders
    ids = [r.customer_id for r in orders.select("customer_id").collect() if r.customer_id is not None]
    n = len(ids)
    exact = Counter(ids)
    got = {r.customer_id: r.approx_orders for r in approx.approx_heavy_customers(orders.repartition(5)).collect()}
    for cid, count in exact.items():
        if count >= 0.01 * n:
            assert cid in got
        if count < 0.009 * n:
            assert cid not in got
    for cid, estimate in got.items():
        assert exact[cid] - 0.001 * n <= estimate <= exact[cid]


def test_approx_daily_active_users_bounds(spark, sf001):
    fct = jobs.star_from_folder(spark, sf001).fct_orders
    exact = {r.d: r.n for r in fct.where("order_service_date IS NOT NULL").groupBy(
        F.col("order_service_date").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.metric_date: r.approx_active_customers for r in approx.approx_daily_active_users(fct).collect()}
    assert set(got) == set(exact)
    off = [d for d in exact if exact[d] and abs(got[d] - exact[d]) / exact[d] > 0.05]
    assert len(off) <= 0.01 * len(exact)
    assert all(abs(got[d] - exact[d]) <= 0.10 * exact[d] for d in exact)
    assert all(got[d] == exact[d] for d in exact if exact[d] <= 100)


def test_approx_price_quantiles_bounds(spark, sf001):
    fct = jobs.star_from_folder(spark, sf001).fct_orders
    got = {r.route_name: r for r in approx.approx_price_quantiles_by_route(fct).collect()}
    prices: dict[str, list[float]] = {}
    for r in fct.where("route_name IS NOT NULL AND price_eur IS NOT NULL AND order_status IN ('FINISHED','BOOKED')"
                       ).select("route_name", "price_eur").collect():
        prices.setdefault(r.route_name, []).append(float(r.price_eur))

    def quantile(values, q):
        values = sorted(values)
        for i, v in enumerate(values, start=1):
            if i >= q * len(values) - 1e-9:
                return v
        return values[-1]

    assert set(got) == set(prices)
    for route, values in prices.items():
        assert got[route].orders == len(values)
        for q, est in ((0.5, got[route].price_p50_eur), (0.9, got[route].price_p90_eur)):
            exact = quantile(values, q)
            within = abs(est - exact) <= 0.02 * abs(exact) if exact else est == exact
            lo, hi = quantile(values, max(q - 0.01, 0.0)), quantile(values, min(q + 0.01, 1.0))
            assert within or lo <= est <= hi


def test_components_and_hops_brute_force(spark, sf001):
    trips = jobs.staged_from_folder(spark, sf001).trips
    pairs = {(r.origin_city, r.destination_city) for r in trips.select("origin_city", "destination_city").collect()
             if r.origin_city is not None and r.destination_city is not None}
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for city in list(parent):
        groups.setdefault(find(city), []).append(city)
    want = {c: (min(members, key=lambda s: s.encode()), len(members)) for members in groups.values() for c in members}
    got = {r.city: (r.component, r.component_size) for r in graph.connected_components(trips).collect()}
    assert got == want

    adjacency: dict[str, set[str]] = {}
    for a, b in pairs:
        if a != b:
            adjacency.setdefault(a, set()).add(b)
    hops = {"Valmora": 0}
    queue = deque(["Valmora"])
    while queue:
        city = queue.popleft()
        for nxt in adjacency.get(city, ()):
            if nxt not in hops:
                hops[nxt] = hops[city] + 1
                queue.append(nxt)
    assert {r.city: r.hops for r in graph.reachability_hops(trips, "Valmora").collect()} == hops
