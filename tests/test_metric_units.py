"""Rolling windows, value deciles and customer groups on small worked rows (made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyledger.operators import metrics

FCT = ("customer_id long, order_service_date date, gross_booking_value_eur decimal(18,2), "
       "realized_revenue_eur decimal(18,2), is_cancelled int")


def _fact(spark, rows):
    return spark.createDataFrame([(c, d, None if g is None else Decimal(g), None, 0) for c, d, g in rows], FCT)


def test_rolling_7day_metrics_counts_customers_once_and_fills_gaps(spark):
    def day(n):
        return dt.date(2025, 1, n)
    fact = _fact(spark, [(1, day(1), 10), (1, day(3), 5), (None, day(3), None), (2, day(12), 1), (3, None, 9)])
    got = {r[0].day: (r[1], float(r[2]), r[3]) for r in metrics.rolling_7day_metrics(fact).collect()}
    assert sorted(got) == list(range(1, 13))
    assert [got[n] for n in (1, 2, 3, 7, 8, 9, 10, 12)] == [
        (1, 10.0, 1), (1, 10.0, 1), (3, 15.0, 1), (3, 15.0, 1), (2, 5.0, 1), (2, 5.0, 1), (0, 0.0, 0), (1, 1.0, 1)]
    assert metrics.rolling_7day_metrics(fact.limit(0)).count() == 0


def test_customer_groups_add_up_to_all_orders(spark):
    customers = spark.createDataFrame([(1, 7, "Club", "Company"), (2, None, None, None)],
                                      "customer_id long, customer_group_id long, customer_group_name string, "
                                      "customer_group_type string")
    fact = _fact(spark, [(1, None, 1), (1, None, 1), (2, None, 2), (9, None, 4), (None, None, 8)])
    got = {(r.customer_group_id, r.customer_group_type): (r.orders, r.active_customers, float(r.gross_booking_value_eur))
           for r in metrics.customer_group_revenue(fact, customers).collect()}
    assert got == {(7, "Company"): (2, 1, 2.0), (None, None): (1, 1, 2.0), (None, "Unknown customer"): (2, 1, 12.0)}


def test_customer_value_deciles(spark):
    customers = spark.createDataFrame([(n, Decimal(n)) for n in range(1, 21)],
                                      "customer_id long, lifetime_gbv_eur decimal(28,2)")
    got = sorted((r[0], r[1], float(r[2]), float(r[3]), float(r[4])) for r in metrics.customer_value_deciles(customers).collect())
    assert got == [(n, 2, 43.0 - 4 * n, 21.0 - 2 * n, 22.0 - 2 * n) for n in range(1, 11)]
