"""Approximate aggregates for dashboards at scale.

Sketches merge map-side, so only small summaries cross the shuffle:
a theta sketch for distinct customers, a quantile sketch for prices and
partial counts for heavy customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import QUALIFYING_STATUSES


def approx_daily_active_users(fct_orders: DataFrame, lg_entries: int = 15) -> DataFrame:
    """Approximate distinct customers per service date, in one scan.

    A theta sketch holds up to ``2**lg_entries`` customers exactly, so small
    dates are exact; beyond that the relative error is about
    ``2**(-lg_entries / 2)``.
    """
    dated = fct_orders.where(F.col("order_service_date").isNotNull())
    return dated.groupBy(F.col("order_service_date").alias("metric_date")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("double").alias("approx_active_customers"))


def approx_price_quantiles_by_route(fct_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile seat price per route (qualifying, priced orders)."""
    qualifying = fct_orders.where(F.col("route_name").isNotNull() & F.col("price_eur").isNotNull()
                                  & F.col("order_status").isin(*QUALIFYING_STATUSES))
    grouped = qualifying.groupBy("route_name").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(F.col("price_eur").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select("route_name", F.col("orders").cast("bigint"),
                          F.col("q")[0].alias("price_p50_eur"), F.col("q")[1].alias("price_p90_eur"))


def approx_heavy_customers(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the orders that name a customer.

    A grouped count with partial aggregation sends one row per customer and task,
    however many orders a customer has.
    """
    keyed = orders.where(F.col("customer_id").isNotNull())
    n = keyed.agg(F.count("*")).scalar()
    counts = keyed.groupBy("customer_id").agg(F.count("*").alias("approx_orders"))
    return counts.where(F.col("approx_orders") >= F.lit(min_share) * n).select(
        "customer_id", "approx_orders", (F.col("approx_orders") / n).cast("double").alias("share"))
