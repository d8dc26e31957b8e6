"""When seats were sold, who holds them and what customers bring in over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.cleaning import utc_date
from skyledger.functions.measures import BOOKED, FINISHED


def with_booking_date(fct_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each order with the UTC date of its sale, NULL when it was never logged; re-sent sales count once."""
    sold = bookings.groupBy("order_id").agg(utc_date(F.max("booked_at")).alias("booking_date"))
    return fct_orders.join(sold, "order_id", "left")


def daily_sales_by_booking_date(fct_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Orders, buyers, GBV and mean lead time in days by the date of sale, orders without one in a NULL row."""
    lead = F.datediff("order_service_date", "booking_date")
    return with_booking_date(fct_orders, bookings).groupBy("booking_date").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_orders"),
        F.coalesce(F.sum("gross_booking_value_eur"), F.lit(0)).cast("decimal(28,2)").alias("gross_booking_value_eur"),
        F.avg(lead).alias("avg_lead_days"),
    )


def booking_curve_by_route(fct_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Share of each route's flown seats that were sold by each number of days before the flight."""
    flown = fct_orders.where((F.col("order_status") == FINISHED) & F.col("route_name").isNotNull()
                             & F.col("order_service_date").isNotNull())
    sold = with_booking_date(flown, bookings).where(F.col("booking_date").isNotNull())
    days = F.datediff("order_service_date", "booking_date").alias("days_before")
    per_day = sold.groupBy("route_name", days).agg(F.count("*").alias("seats_sold"))
    # At most one row per route and day here, whatever the number of orders.
    route = Window.partitionBy("route_name")
    so_far = F.sum("seats_sold").over(route.orderBy(F.desc("days_before")))
    return per_day.select("route_name", "days_before", "seats_sold", so_far.alias("seats_sold_to_date"),
                          (so_far / F.sum("seats_sold").over(route)).alias("share_sold"))


def seats_sold_twice(orders: DataFrame) -> DataFrame:
    """Seats of a trip that several live orders hold, with those orders; a repeated order counts once."""
    live = orders.where(F.col("order_status").isin(FINISHED, BOOKED) & F.col("trip_id").isNotNull()
                        & (F.col("seat_no") != ""))
    return live.groupBy("trip_id", "seat_no").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.array_sort(F.collect_set("order_id")).alias("order_ids"),
    ).where(F.col("orders") > 1)


def customer_lifetime_value_by_cohort(fct_orders: DataFrame) -> DataFrame:
    """Cumulative GBV of the customers who first flew in a month, for every month since, without gaps."""
    placed = fct_orders.where(F.col("customer_id").isNotNull() & F.col("order_service_date").isNotNull())
    per_customer = placed.groupBy("customer_id", F.trunc("order_service_date", "month").alias("month")).agg(
        F.sum("gross_booking_value_eur").alias("gbv"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = per_customer.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.sum("gbv").alias("gbv"), F.count("*").alias("customers"))
    # From here on there is one row per pair of months, so one task may hold them all.
    months = months.withColumn("latest", F.max("month").over(Window.partitionBy()))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = months.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).alias("cohort_size"),
        F.max(F.months_between("latest", "cohort_month")).cast("int").alias("last"))
    spine = cohorts.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), "last")).alias("months_since"))
    filled = spine.join(months.select("cohort_month", since.alias("months_since"), "gbv"),
                        ["cohort_month", "months_since"], "left")
    gbv = F.coalesce("gbv", F.lit(0)).cast("decimal(28,2)")
    total = F.sum(gbv).over(Window.partitionBy("cohort_month").orderBy("months_since")).cast("decimal(28,2)")
    return filled.select("cohort_month", "months_since", "cohort_size", gbv.alias("gbv_eur"),
                         total.alias("cumulative_gbv_eur"),
                         (total.cast("double") / F.col("cohort_size")).alias("cumulative_gbv_per_customer"))


def growth_drivers_by_country_monthly(orders: DataFrame, trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per country of departure and month: GBV, and how three causes changed it since the month before.

    The effects of more customers, more orders per customer and higher prices add up to the change of
    GBV. They are NULL after a month without orders. Trips from unknown cities form the NULL country.
    """
    city = F.lower(F.trim("city")).alias("origin")
    countries = cities.groupBy(city).agg(F.min("country_code").alias("country_code"))
    located = trips.where(F.col("trip_start_date").isNotNull()).select(
        "trip_id", F.trunc("trip_start_date", "month").alias("month_start"), F.lower(F.trim("origin_city")).alias("origin"))
    sold = orders.where(F.col("order_status").isin(FINISHED, BOOKED) & F.col("price_eur").isNotNull())
    placed = sold.join(located.join(countries, "origin", "left"), "trip_id")
    monthly = placed.groupBy("country_code", "month_start").agg(
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).alias("customers"),
        F.count("*").alias("orders"),
        F.sum("price_eur").cast("decimal(28,2)").alias("gbv_eur"),
    )
    history = Window.partitionBy("country_code").orderBy("month_start")
    follows = F.lag("month_start").over(history) == F.add_months("month_start", -1)

    def before(name: str) -> Column:
        return F.when(follows, F.lag(name).over(history))

    months = monthly.select("*", before("customers").alias("customers_before"), before("orders").alias("orders_before"),
                            before("gbv_eur").alias("gbv_before"))
    c, n, g = (F.col(name).cast("double") for name in ("customers", "orders", "gbv_eur"))
    c0, n0, g0 = (F.col(name).cast("double") for name in ("customers_before", "orders_before", "gbv_before"))
    return months.select(
        "country_code", "month_start", "customers", "orders", "gbv_eur",
        F.coalesce("gbv_before", F.lit(0)).cast("decimal(28,2)").alias("previous_gbv_eur"),
        ((c - c0) * g0 / c0).alias("customer_effect_eur"),
        ((n - c * n0 / c0) * g0 / n0).alias("frequency_effect_eur"),
        (g - n * g0 / n0).alias("price_effect_eur"),
    )
