"""How flights ran and connect: punctuality, the rotation of aircraft, spare aircraft and changes of plane."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.cleaning import epoch_micros_of_wall_clock
from skyledger.functions.measures import QUALIFYING_STATUSES, haversine_km
from skyledger.operators.geo import with_utc_times

MICROS_PER_MINUTE = 6.0e7


def departure_punctuality_monthly(trips: DataFrame, departures: DataFrame, on_time_minutes: float = 15) -> DataFrame:
    """On-time share and mean delay per route and month; early departures are on time and count as negative."""
    planned = trips.select("trip_id", "route_name", "start_at_local", "trip_start_date").distinct()
    actual = departures.select("trip_id", "departed_at_local").distinct()
    delay = epoch_micros_of_wall_clock(F.col("departed_at_local")) - epoch_micros_of_wall_clock(F.col("start_at_local"))
    flown = planned.join(actual, "trip_id").withColumn("delay", delay / MICROS_PER_MINUTE).where("delay IS NOT NULL")
    on_time = F.count_if(F.col("delay") <= on_time_minutes)
    return flown.groupBy("route_name", F.trunc("trip_start_date", "month").alias("month_start")).agg(
        F.count("*").alias("departures"),
        on_time.alias("on_time_departures"),
        (on_time / F.count("*")).alias("on_time_rate"),
        F.avg("delay").alias("avg_delay_minutes"),
    )


def rotations(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each flight of an aircraft with the times, the trip and the city of its next one, if any.

    Trips without an aircraft or with impossible times are left out.
    """
    flights = with_utc_times(trips.drop("transformed_at").distinct(), cities).where(
        F.col("aircraft_id").isNotNull() & (F.col("end_at_utc") > F.col("start_at_utc")))
    rotation = Window.partitionBy("aircraft_id").orderBy("start_at_utc", "trip_id")
    return flights.select(
        "aircraft_id", "trip_id", "destination_city", "end_at_utc",
        F.lead("trip_id").over(rotation).alias("next_trip_id"),
        F.lead("origin_city").over(rotation).alias("next_origin_city"),
        F.lead("start_at_utc").over(rotation).alias("next_start_at_utc"))


def aircraft_rotation_gaps(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each flight with its aircraft's next one, the minutes on the ground and whether the aircraft must be moved.

    Trips without an aircraft or with impossible times are left out. The last
    flight of an aircraft has no next one.
    """
    ground = F.unix_micros("next_start_at_utc") - F.unix_micros("end_at_utc")
    following = rotations(trips, cities).select(
        "aircraft_id", "trip_id", "destination_city", "next_trip_id", "next_origin_city",
        (ground / MICROS_PER_MINUTE).alias("ground_minutes"))
    return following.select("*", (F.col("ground_minutes") < 0).alias("overlaps_next"),
                            (F.col("next_origin_city") != F.col("destination_city")).alias("needs_repositioning"))


def spare_aircraft(overbooked: DataFrame, trips: DataFrame, aircraft: DataFrame, cities: DataFrame) -> DataFrame:
    """For each overbooked trip the smallest aircraft that stands free in its departure city.

    ``overbooked`` has ``trip_id`` and ``seats_needed``. A spare aircraft seats everyone, has the
    range, and stands in the city from before the departure until after the arrival. Trips with
    unknown or impossible times have none. Trips are judged one by one, so two may name the same aircraft.

    The time an aircraft stands is split by day, so trips meet only aircraft that stand in
    their city on the day they leave, and a busy city is spread over its days. Pairs of a trip and an
    aircraft are counted where they meet; they are by far the most rows and are never shuffled.
    """
    place = lambda end: cities.select(F.col("city").alias(f"{end}_city"), F.struct("latitude", "longitude").alias(end))
    distance = F.when(F.col("origin_city") == F.col("destination_city"), 0.0).otherwise(
        haversine_km(F.col("origin.latitude"), F.col("origin.longitude"),
                     F.col("destination.latitude"), F.col("destination.longitude")))
    timed = with_utc_times(trips.drop("transformed_at").distinct(), cities).join(overbooked.distinct(), "trip_id")
    flown = timed.where("end_at_utc > start_at_utc").join(place("origin"), "origin_city").join(
        place("destination"), "destination_city")
    needs = flown.select("trip_id", F.col("origin_city").alias("city"), "seats_needed", distance.alias("distance_km"),
                         "start_at_utc", "end_at_utc", F.to_date("start_at_utc").alias("day")).distinct()
    needs = needs.withColumn("trip_rows", F.count("*").over(Window.partitionBy("trip_id")))

    # An aircraft without a next flight stands until the last departure that could need it.
    last_day = needs.agg(F.max("day")).scalar()
    standing = rotations(trips, cities).select(
        "aircraft_id", F.col("destination_city").alias("city"), F.col("end_at_utc").alias("stands_from"),
        F.col("next_start_at_utc").alias("stands_until"))
    first, last = F.to_date("stands_from"), F.coalesce(F.to_date("stands_until"), last_day)
    standing = standing.withColumn("last", last).where(first <= F.col("last")).withColumn(
        "day", F.explode(F.sequence(first, F.col("last"))))
    fleet = aircraft.select("aircraft_id", "max_seats", "max_distance_km").distinct().withColumn(
        "aircraft_rows", F.count("*").over(Window.partitionBy("aircraft_id")))
    free = needs.join(standing.drop("last").join(fleet, "aircraft_id"), ["city", "day"]).where(
        (F.col("max_seats") >= F.col("seats_needed")) & (F.col("max_distance_km") >= F.col("distance_km"))
        & (F.col("stands_from") <= F.col("start_at_utc"))
        & (F.col("stands_until").isNull() | (F.col("stands_until") >= F.col("end_at_utc"))))
    # An aircraft stands only once over a whole trip, so a pair can repeat only if either has several different rows.
    repeats = F.when((F.col("trip_rows") > 1) | (F.col("aircraft_rows") > 1), F.col("aircraft_id"))
    by_size = free.groupBy("trip_id", "max_seats", repeats.alias("repeats")).agg(
        F.count("*").alias("pairs"), F.min("aircraft_id").alias("aircraft_id"))
    single = F.coalesce(F.sum(F.when(F.col("repeats").isNull(), F.col("pairs"))), F.lit(0))
    best = by_size.groupBy("trip_id").agg((single + F.count_distinct("repeats")).alias("spare_aircraft"),
                                          F.min(F.struct("max_seats", "aircraft_id")).alias("best"))
    return overbooked.distinct().join(best, "trip_id", "left").select(
        "trip_id", "seats_needed", F.coalesce("spare_aircraft", F.lit(0)).cast("bigint").alias("spare_aircraft"),
        "best.aircraft_id", "best.max_seats")


def connecting_demand_by_city_pair(orders: DataFrame, trips: DataFrame, cities: DataFrame,
                                   max_layover_hours: float = 24) -> DataFrame:
    """City pairs that customers travel by changing planes, with the direct trips on offer.

    A customer's flights are the trips of their finished and booked orders. A flight connects to
    the customer's next one if that leaves from the city where it arrives, at most
    ``max_layover_hours`` later. Journeys are longest runs of connecting flights; those of one
    flight, or back to where they began, are left out.

    One customer may hold a large share of all orders. Flights are therefore put in order within each
    customer's days, and only one row a day is carried from day to day.
    """
    timed = with_utc_times(trips.drop("transformed_at").distinct(), cities).select(
        "trip_id", "origin_city", "destination_city", "start_at_utc", "end_at_utc").distinct()
    travelled = orders.where(F.col("order_status").isin(*QUALIFYING_STATUSES) & F.col("customer_id").isNotNull())
    flights = travelled.select("customer_id", "trip_id").distinct().join(timed, "trip_id").where(
        "end_at_utc > start_at_utc").withColumn("day", F.to_date("start_at_utc"))

    customer_day = ["customer_id", "day"]
    within = Window.partitionBy(*customer_day).orderBy("start_at_utc", "trip_id")
    days = Window.partitionBy("customer_id").orderBy("day")
    arrival = F.struct("destination_city", "end_at_utc")
    last = flights.groupBy(*customer_day).agg(F.max_by(arrival, F.struct("start_at_utc", "trip_id")).alias("last"))
    earlier = last.select(*customer_day, F.lag("last").over(days).alias("earlier"))
    flights = flights.join(earlier, customer_day).withColumn("before", F.coalesce(F.lag(arrival).over(within), "earlier"))
    layover = F.unix_micros("start_at_utc") - F.unix_micros("before.end_at_utc")
    connects = (F.col("before.destination_city") == F.col("origin_city")) & layover.between(
        0, int(max_layover_hours * 60 * MICROS_PER_MINUTE))
    flights = flights.withColumn("begins", (~F.coalesce(connects, F.lit(False))).cast("int"))

    begun = flights.groupBy(*customer_day).agg(F.sum("begins").alias("begun"))
    begun = begun.select(*customer_day, (F.sum("begun").over(days) - F.col("begun")).alias("begun_before"))
    numbered = flights.withColumn("number", F.sum("begins").over(within)).join(begun, customer_day)
    order = F.struct("start_at_utc", "trip_id")
    journeys = numbered.groupBy("customer_id", (F.col("begun_before") + F.col("number")).alias("journey")).agg(
        F.count("*").alias("flights"), F.min_by("origin_city", order).alias("origin_city"),
        F.max_by("destination_city", order).alias("destination_city"))
    pair = ["origin_city", "destination_city"]
    demand = journeys.where("flights > 1 AND origin_city != destination_city").groupBy(*pair).agg(
        F.count("*").alias("journeys"), F.count_distinct("customer_id").alias("customers"))
    direct = timed.groupBy(*pair).agg(F.count_distinct("trip_id").alias("direct_trips"))
    return demand.join(direct, pair, "left").select(
        *pair, "journeys", "customers", F.coalesce("direct_trips", F.lit(0)).cast("bigint").alias("direct_trips"))
