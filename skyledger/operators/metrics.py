"""Metric queries over the star schema.

Distinct counts and rates do not add up across groups, so every metric here
reads the order fact (not the daily mart). Where a metric needs a dimension
attribute, orders are first aggregated to the dimension key (customer or
aircraft), which collapses a hot key through partial aggregation before the
join and shrinks the join to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    BOOKED,
    CANCELLED,
    DEFAULT_PRICE_EDGES,
    FINISHED,
    price_band,
    safe_ratio,
)
from skyledger.operators.ranking import global_row_number
from skyledger.sources.storage import ensure_checkpoint_dir

MONEY_SUM = "decimal(28,2)"

ORDER_METRIC_COLUMNS = (
    "orders", "active_customers", "gross_booking_value_eur", "realized_revenue_eur", "cancelled_orders",
    "cancellation_rate",
)


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def order_metric_aggs() -> list[Column]:
    """Orders, distinct customers, GBV, revenue and cancellations over fact rows."""
    return [
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("gross_booking_value_eur").alias("gross_booking_value_eur"),
        F.sum("realized_revenue_eur").alias("realized_revenue_eur"),
        F.sum("is_cancelled").alias("cancelled_orders"),
    ]


def finish_order_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Default money to 0, counts to bigint, and add the cancellation rate."""
    return df.select(
        *keys,
        F.col("orders").cast("bigint").alias("orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        _money(F.col("gross_booking_value_eur")).alias("gross_booking_value_eur"),
        _money(F.col("realized_revenue_eur")).alias("realized_revenue_eur"),
        F.coalesce(F.col("cancelled_orders"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        safe_ratio(F.col("cancelled_orders"), F.col("orders")).alias("cancellation_rate"),
    )


def metrics_by(fct_orders: DataFrame, *keys: str) -> DataFrame:
    """Order metrics grouped by fact columns."""
    return finish_order_metrics(fct_orders.groupBy(*keys).agg(*order_metric_aggs()), list(keys))


def metrics_by_route(fct_orders: DataFrame) -> DataFrame:
    return metrics_by(fct_orders, "route_name")


def _per_key_totals(fct_orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fct_orders.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.sum("gross_booking_value_eur").alias("gross_booking_value_eur"),
        F.sum("realized_revenue_eur").alias("realized_revenue_eur"),
        F.sum("is_cancelled").alias("cancelled_orders"),
    )


def _roll_up_totals(per_key: DataFrame, by: str, customer_distinct: Column) -> DataFrame:
    grouped = per_key.groupBy(by).agg(
        F.sum("orders").alias("orders"),
        customer_distinct.alias("active_customers"),
        F.sum("gross_booking_value_eur").alias("gross_booking_value_eur"),
        F.sum("realized_revenue_eur").alias("realized_revenue_eur"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )
    return finish_order_metrics(grouped, [by])


def metrics_by_customer_segment(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Metrics per customer segment; unknown or NULL customers form the NULL segment.

    Orders are summed per customer first (a travel agency holding a tenth of
    all orders becomes one row), then matched to the customer's segment.
    Identical repeated customer rows count once.
    """
    per_customer = _per_key_totals(fct_orders, ["customer_id"])
    segments = dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_segment").distinct()
    joined = per_customer.join(segments, "customer_id", "left")
    return _roll_up_totals(joined, "customer_segment", F.count("customer_id"))


def customer_group_revenue(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Order metrics per customer group.

    Customers without a group form the NULL group; a group id that names no
    group keeps its id with NULL name and type. Orders whose customer is missing
    or unknown are one row of type ``Unknown customer``, so the rows add up to
    all orders. Orders are summed per customer first, so an agency account
    holding a large share of orders is one row before the join.
    """
    per_customer = _per_key_totals(fct_orders, ["customer_id"])
    accounts = dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_group_id", "customer_group_name", "customer_group_type").distinct()
    joined = per_customer.join(accounts.withColumn("known", F.lit(True)), "customer_id", "left").withColumn(
        "customer_group_type", F.when(F.col("known"), F.col("customer_group_type")).otherwise("Unknown customer"))
    keys = ["customer_group_id", "customer_group_name", "customer_group_type"]
    grouped = joined.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("active_customers"),
        F.sum("gross_booking_value_eur").alias("gross_booking_value_eur"),
        F.sum("realized_revenue_eur").alias("realized_revenue_eur"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )
    return finish_order_metrics(grouped, keys)


def metrics_by_aircraft_size(fct_orders: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Metrics per size band of the trip's aircraft; unknown aircraft form the NULL band."""
    per_pair = _per_key_totals(fct_orders, ["aircraft_id", "customer_id"])
    bands = dim_aircraft.where(F.col("aircraft_id").isNotNull()).select(
        "aircraft_id", "aircraft_size_segment").distinct()
    joined = per_pair.join(bands, "aircraft_id", "left")
    return _roll_up_totals(joined, "aircraft_size_segment", F.count_distinct("customer_id"))


def metrics_by_price_band(fct_orders: DataFrame, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Metrics per seat price band; ``edges`` are ascending EUR band edges."""
    label, order = price_band("price_eur", edges)
    banded = fct_orders.withColumn("price_band", label).withColumn("band_order", order)
    grouped = banded.groupBy("price_band", "band_order").agg(*order_metric_aggs())
    return finish_order_metrics(grouped, ["price_band", "band_order"])


DIMENSIONS = ("date", "trip", "route", "customer_segment", "aircraft_size", "status", "price_band")


def metrics_by_dimension(fct_orders: DataFrame, by: str, dim_customer: DataFrame | None = None,
                         dim_aircraft: DataFrame | None = None,
                         edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Orders, active customers, GBV, revenue and cancellation rate by one named dimension.

    ``by`` is one of :data:`DIMENSIONS`; segment and size bands need their
    dimension table. Every variant reads the order fact, because distinct
    counts and rates do not add up from coarser tables.
    """
    if by == "date":
        return metrics_by(fct_orders, "order_service_date")
    if by == "trip":
        return metrics_by(fct_orders, "trip_id")
    if by == "route":
        return metrics_by_route(fct_orders)
    if by == "status":
        return metrics_by(fct_orders, "order_status")
    if by == "price_band":
        return metrics_by_price_band(fct_orders, edges)
    if by == "customer_segment":
        if dim_customer is None:
            raise ValueError("metrics by customer segment need dim_customer")
        return metrics_by_customer_segment(fct_orders, dim_customer)
    if by == "aircraft_size":
        if dim_aircraft is None:
            raise ValueError("metrics by aircraft size need dim_aircraft")
        return metrics_by_aircraft_size(fct_orders, dim_aircraft)
    raise ValueError(f"unknown dimension {by!r}; choose one of {', '.join(DIMENSIONS)}")


def metrics_by_every_dimension(fct_orders: DataFrame, dim_customer: DataFrame, dim_aircraft: DataFrame,
                               edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """The metrics of :func:`metrics_by_dimension` for all of :data:`DIMENSIONS` in one table, from one pass over the orders.

    ``dimension`` names the dimension and ``value`` its value as text, NULL where it is unknown.
    Orders are read and joined once; grouping sets then sum them by each dimension.
    """
    segments = dim_customer.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_segment").distinct()
    bands = dim_aircraft.where(F.col("aircraft_id").isNotNull()).select("aircraft_id", "aircraft_size_segment").distinct()
    columns = ("order_service_date", "trip_id", "route_name", "customer_segment", "aircraft_size_segment", "order_status")
    values = [*map(F.col, columns), price_band("price_eur", edges)[0]]
    orders = fct_orders.join(segments, "customer_id", "left").join(bands, "aircraft_id", "left").select(
        "customer_id", "gross_booking_value_eur", "realized_revenue_eur", "is_cancelled",
        *[value.cast("string").alias(name) for name, value in zip(DIMENSIONS, values)])
    grouped = orders.groupingSets([[F.col(name)] for name in DIMENSIONS], *DIMENSIONS).agg(
        # Zero for the one dimension that a row is grouped by.
        *[F.grouping(name).alias(f"without_{name}") for name in DIMENSIONS], *order_metric_aggs())
    dimension = F.coalesce(*[F.when(F.col(f"without_{name}") == 0, F.lit(name)) for name in DIMENSIONS])
    labelled = grouped.withColumn("dimension", dimension).withColumn("value", F.coalesce(*DIMENSIONS))
    return finish_order_metrics(labelled, ["dimension", "value"])


def metrics_by_status(fct_orders: DataFrame) -> DataFrame:
    """Order count, distinct customers, price total and share of all orders per staged status."""
    grouped = fct_orders.groupBy("order_status").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("price_eur").alias("price_total_eur"),
    )
    # The grand total is a scalar subquery: computed once, then used as a constant.
    total = fct_orders.agg(F.count("*")).scalar()
    return grouped.select(
        "order_status",
        F.col("orders").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        _money(F.col("price_total_eur")).alias("price_total_eur"),
        (F.col("orders") / total).cast("double").alias("share_of_orders"),
    )


def metrics_by_month_route_rollup(fct_orders: DataFrame) -> DataFrame:
    """Monthly metrics per route plus month subtotals and a grand total, labelled by level."""
    dated = fct_orders.where(F.col("order_service_date").isNotNull()).withColumn(
        "month_start", F.trunc("order_service_date", "month"))
    grouped = dated.rollup("month_start", "route_name").agg(
        F.grouping_id().alias("_gid"), *order_metric_aggs())
    level = (F.when(F.col("_gid") == 0, F.lit("route"))
             .when(F.col("_gid") == 1, F.lit("month"))
             .otherwise(F.lit("all")))
    return finish_order_metrics(grouped.withColumn("level", level), ["level", "month_start", "route_name"])


def active_users(fct_orders: DataFrame, grain: str) -> DataFrame:
    """Distinct customers with any order per Monday-start week or calendar month."""
    if grain == "week":
        period, name = F.date_trunc("week", F.col("order_service_date")).cast("date"), "week_start"
    elif grain == "month":
        period, name = F.trunc("order_service_date", "month"), "month_start"
    else:
        raise ValueError("grain must be 'week' or 'month'")
    return (fct_orders.where(F.col("order_service_date").isNotNull())
            .groupBy(period.alias(name))
            .agg(F.count_distinct("customer_id").cast("bigint").alias("active_users")))


def daily_active_buyers(fct_orders: DataFrame) -> DataFrame:
    """Distinct customers with a FINISHED or BOOKED order per service date."""
    return (fct_orders.where(F.col("order_service_date").isNotNull()
                             & F.col("order_status").isin(FINISHED, BOOKED))
            .groupBy(F.col("order_service_date").alias("metric_date"))
            .agg(F.count_distinct("customer_id").cast("bigint").alias("active_buyers")))


def high_cancellation_routes(fct_orders: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Routes whose cancelled share is strictly above ``threshold``."""
    grouped = fct_orders.groupBy("route_name").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("cancelled"),
    )
    rate = (F.col("cancelled") / F.col("orders")).cast("double")
    return grouped.select("route_name", F.col("orders").cast("bigint"), rate.alias("cancellation_rate")).where(
        F.col("cancellation_rate") > F.lit(threshold))


def overbooked_trips(fct_trips: DataFrame) -> DataFrame:
    """Trip fact rows whose booked occupancy is strictly above 1."""
    return fct_trips.where(F.col("booked_occupancy_rate") > 1)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged order rows with no staged customer; NULL customer ids never match."""
    return orders.join(customers.select("customer_id").distinct(), "customer_id", "left_anti").select(
        *orders.columns)


def _active_customer_days(fct_orders: DataFrame) -> DataFrame:
    return (fct_orders.where(F.col("customer_id").isNotNull() & F.col("order_service_date").isNotNull())
            .select("customer_id", F.col("order_service_date").alias("metric_date")).distinct())


def new_vs_returning_customers_daily(fct_orders: DataFrame) -> DataFrame:
    """Active customers per date split into first-time and returning customers."""
    days = _active_customer_days(fct_orders)
    first = days.groupBy("customer_id").agg(F.min("metric_date").alias("first_date"))
    joined = days.join(first, "customer_id")
    grouped = joined.groupBy("metric_date").agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.col("metric_date") == F.col("first_date")).alias("new_customers"),
    )
    return grouped.select(
        "metric_date",
        F.col("active_customers").cast("bigint"),
        F.col("new_customers").cast("bigint"),
        (F.col("active_customers") - F.col("new_customers")).cast("bigint").alias("returning_customers"),
    )


def customer_retention_cohorts(fct_orders: DataFrame) -> DataFrame:
    """Customers by month of first service date, and how many are active in each later month."""
    months = (fct_orders.where(F.col("customer_id").isNotNull() & F.col("order_service_date").isNotNull())
              .select("customer_id", F.trunc("order_service_date", "month").alias("activity_month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    activity = months.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("activity_month", "cohort_month").cast("int"))
    grouped = activity.groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers"))
    return grouped.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def rolling_7day_metrics(fct_orders: DataFrame) -> DataFrame:
    """Trailing seven-day orders, GBV and distinct customers for every calendar date.

    Orders are summed per date and customer, and each sum is copied to the seven
    windows it belongs to, so one grouped count over one scan gives all three
    measures, without an ordered window over the whole history.
    """
    ensure_checkpoint_dir(fct_orders.sparkSession)
    per_customer = fct_orders.where(F.col("order_service_date").isNotNull()).groupBy(
        F.col("order_service_date").alias("day"), "customer_id").agg(
        F.count("*").alias("orders"), F.sum("gross_booking_value_eur").alias("gbv"))
    windows = per_customer.withColumn("metric_date", F.explode(F.sequence("day", F.date_add("day", 6)))).groupBy(
        "metric_date").agg(F.sum("orders").alias("orders_7d"), F.sum("gbv").alias("gbv_7d"),
                           F.count_distinct("customer_id").alias("active_customers_7d")).checkpoint()
    # One row per calendar date from here on. The last six windows end after the last order.
    span = windows.agg(F.min("metric_date").alias("first"), F.date_sub(F.max("metric_date"), 6).alias("last"))
    dates = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("metric_date"))
    return dates.join(windows, "metric_date", "left").select(
        "metric_date",
        F.coalesce("orders_7d", F.lit(0)).cast("bigint").alias("orders_7d"),
        _money(F.col("gbv_7d")).alias("gross_booking_value_7d_eur"),
        F.coalesce("active_customers_7d", F.lit(0)).cast("bigint").alias("active_customers_7d"),
    )


def aircraft_utilisation_monthly(fct_trips: DataFrame) -> DataFrame:
    """Per aircraft and month: trips, seats sold, seat capacity offered and load factor."""
    dated = fct_trips.where(F.col("aircraft_id").isNotNull() & F.col("trip_start_date").isNotNull())
    known = F.col("max_seats") > 0
    sold = F.col("finished_orders") + F.col("booked_orders")
    grouped = dated.groupBy("aircraft_id", F.trunc("trip_start_date", "month").alias("month_start")).agg(
        F.count("*").alias("trips"),
        F.sum(sold).alias("seats_sold"),
        F.sum(F.when(known, F.col("max_seats")).otherwise(0)).alias("seat_capacity"),
        F.sum(F.when(known, sold).otherwise(0)).alias("seats_sold_known"),
    )
    return grouped.select(
        "aircraft_id", "month_start",
        F.col("trips").cast("bigint"),
        F.col("seats_sold").cast("bigint"),
        F.col("seat_capacity").cast("bigint"),
        safe_ratio(F.col("seats_sold_known"), F.col("seat_capacity")).alias("load_factor"),
    )


def top_routes_by_gbv_monthly(fct_orders: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` routes by GBV in each service month, ranked without gaps.

    Routes are aggregated per month first; the ranking window then runs over
    one partition per month with a handful of rows each.
    """
    dated = fct_orders.where(F.col("order_service_date").isNotNull() & F.col("route_name").isNotNull())
    grouped = dated.groupBy(F.trunc("order_service_date", "month").alias("month_start"), "route_name").agg(
        F.sum("gross_booking_value_eur").alias("gbv"), F.count("*").alias("orders"))
    grouped = grouped.withColumn("gross_booking_value_eur", _money(F.col("gbv")))
    w = Window.partitionBy("month_start").orderBy(F.col("gross_booking_value_eur").desc(), F.col("route_name").asc())
    ranked = grouped.withColumn("rank_in_month", F.row_number().over(w))
    return ranked.where(F.col("rank_in_month") <= top_n).select(
        "month_start", F.col("rank_in_month").cast("int"), "route_name", "gross_booking_value_eur",
        F.col("orders").cast("bigint"))


def customer_value_deciles(dim_customer: DataFrame) -> DataFrame:
    """Ten equal-count customer groups by lifetime GBV (decile 1 = highest spenders).

    Positions come from a distributed global sort (see
    :func:`skyledger.operators.ranking.global_row_number`), never a single
    unpartitioned window.
    """
    customers = dim_customer.select("customer_id", "lifetime_gbv_eur").distinct()
    ranked = global_row_number(customers, [F.col("lifetime_gbv_eur").desc(), F.col("customer_id").asc()], "r")
    # The ranked rows come from a checkpoint, so the customers aren't computed again for the totals.
    n = ranked.agg(F.count("*")).scalar()
    gbv_all = ranked.agg(F.sum("lifetime_gbv_eur")).scalar()
    deciled = ranked.withColumn("decile", F.ceil(F.lit(10) * F.col("r") / n).cast("int"))
    grouped = deciled.groupBy("decile").agg(
        F.count("*").alias("customers"),
        F.sum("lifetime_gbv_eur").alias("gbv_total_eur"),
        F.min("lifetime_gbv_eur").alias("min_gbv_eur"),
        F.max("lifetime_gbv_eur").alias("max_gbv_eur"),
    ).withColumn("gbv_all", gbv_all)
    return grouped.select(
        "decile",
        F.col("customers").cast("bigint"),
        F.coalesce(F.col("gbv_total_eur"), F.lit(0)).cast("decimal(38,2)").alias("gbv_total_eur"),
        F.col("min_gbv_eur").cast(MONEY_SUM),
        F.col("max_gbv_eur").cast(MONEY_SUM),
        F.when(F.col("gbv_all") != 0, (F.col("gbv_total_eur") / F.col("gbv_all")).cast("double"))
        .alias("share_of_gbv"),
    )


def seat_load_by_route_monthly(fct_trips: DataFrame) -> DataFrame:
    """Per route and trip month: trips, seats sold, seat capacity offered and load factor.

    Capacity counts only trips whose aircraft model has a known positive seat
    count; the load factor compares seats sold on those trips with it.
    """
    dated = fct_trips.where(F.col("route_name").isNotNull() & F.col("trip_start_date").isNotNull())
    known = F.col("max_seats") > 0
    sold = F.col("finished_orders") + F.col("booked_orders")
    grouped = dated.groupBy(F.trunc("trip_start_date", "month").alias("month_start"), "route_name").agg(
        F.count("*").alias("trips"),
        F.sum(sold).alias("seats_sold"),
        F.sum(F.when(known, F.col("max_seats")).otherwise(0)).alias("seat_capacity"),
        F.sum(F.when(known, sold).otherwise(0)).alias("seats_sold_known"),
    )
    return grouped.select(
        "month_start", "route_name",
        F.col("trips").cast("bigint"),
        F.col("seats_sold").cast("bigint"),
        F.col("seat_capacity").cast("bigint"),
        safe_ratio(F.col("seats_sold_known"), F.col("seat_capacity")).alias("load_factor"),
    )
