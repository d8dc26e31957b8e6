"""Time zones and geography from the city reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.cleaning import local_to_instant
from skyledger.functions.measures import QUALIFYING_STATUSES, haversine_km


def with_utc_times(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Staged trips with their start and end as UTC instants.

    Start times are read in the origin's zone and end times in the
    destination's; the city table is small reference data that Spark
    broadcasts from its measured size.
    """
    origin = cities.select(F.col("city").alias("origin_city"), F.col("time_zone").alias("origin_zone"))
    dest = cities.select(F.col("city").alias("destination_city"), F.col("time_zone").alias("destination_zone"))
    joined = trips.join(origin, "origin_city", "left").join(dest, "destination_city", "left")
    start = local_to_instant(F.col("start_at_local"), F.col("origin_zone"))
    end = local_to_instant(F.col("end_at_local"), F.col("destination_zone"))
    return joined.select(*[joined[name] for name in trips.columns], start.alias("start_at_utc"), end.alias("end_at_utc"))


def trip_times_utc(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """UTC start and end instants of each trip and the flight duration in minutes."""
    out = with_utc_times(trips, cities).select("trip_id", "origin_city", "destination_city", "start_at_utc", "end_at_utc")
    duration = (F.unix_micros("end_at_utc") - F.unix_micros("start_at_utc")) / F.lit(6.0e7)
    return out.withColumn("duration_minutes", duration.cast("double"))


def route_distance_price_per_km(trips: DataFrame, cities: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Great-circle distance of each known directed route and GBV per seat-kilometre."""
    o = cities.select(F.col("city").alias("origin_city"), F.col("latitude").alias("lat1"),
                      F.col("longitude").alias("lon1"))
    d = cities.select(F.col("city").alias("destination_city"), F.col("latitude").alias("lat2"),
                      F.col("longitude").alias("lon2"))
    routes = (trips.where(F.col("origin_city") != F.col("destination_city"))
              .select("origin_city", "destination_city", "route_name").distinct()
              .join(o, "origin_city").join(d, "destination_city")
              .withColumn("distance_km", haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))))
    qualifying = fct_orders.where(F.col("order_status").isin(*QUALIFYING_STATUSES) & F.col("price_eur").isNotNull()
                                  & F.col("route_name").isNotNull())
    per_route = qualifying.groupBy("route_name").agg(
        F.count("*").alias("qualifying_orders"), F.sum("price_eur").alias("gbv"))
    joined = routes.join(per_route, "route_name", "left")
    n = F.coalesce(F.col("qualifying_orders"), F.lit(0)).cast("bigint")
    gbv = F.coalesce(F.col("gbv"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "origin_city", "destination_city", "distance_km",
        n.alias("qualifying_orders"),
        gbv.alias("gross_booking_value_eur"),
        F.when(n > 0, gbv.cast("double") / (n.cast("double") * F.col("distance_km"))).alias("price_per_km"),
    )


# Longest plausible flight in minutes; anything longer, or negative, is a data error.
MAX_FLIGHT_MINUTES = 20 * 60


def trip_duration_anomalies(trips: DataFrame, cities: DataFrame,
                            max_minutes: float = MAX_FLIGHT_MINUTES) -> DataFrame:
    """Trips whose UTC flight duration is negative, zero or longer than ``max_minutes``.

    Local times that look reversed are often fine once both zones are applied;
    what remains after the conversion is a real data error. Trips without
    known zones or times are not judged.
    """
    timed = trip_times_utc(trips, cities).where(F.col("duration_minutes").isNotNull())
    kind = (F.when(F.col("duration_minutes") < 0, F.lit("ends_before_start"))
            .when(F.col("duration_minutes") == 0, F.lit("zero_duration"))
            .when(F.col("duration_minutes") > max_minutes, F.lit("too_long")))
    return timed.withColumn("anomaly", kind).where(F.col("anomaly").isNotNull())
