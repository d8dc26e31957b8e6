"""Runnable jobs over a folder of raw extracts.

Every job here takes ``(spark, folder)``: ``folder`` holds the raw Parquet
tables (``seat_orders.parquet``, ``trips.parquet`` and so on). Jobs that
publish tables write them under a fresh run folder inside the session's shared
work root (see :func:`skyledger.sources.storage.work_root`) and return the
published table read back, so the returned DataFrame is cheap to consume.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.cleaning import parse_decimal_text, parse_int_text
from skyledger.operators import (accounts, approx, compare, flights, geo, graph, incremental, metrics, models,
                                 order_audit, quality, sales, staging)
from skyledger.operators.factstore import PartitionedFactStore
from skyledger.operators.marts import FCT_ORDER_COLUMNS, GROWTH_METRIC_COLUMNS
from skyledger.plans.inputs import RawTables, Staged, Star, staged_from_folder, star_from_folder
from skyledger.sources import catalog, raw as raw_sources
from skyledger.sources.landing import land_sources, read_landed
from skyledger.sources.sinks import write_partitioned_fact
from skyledger.sources.storage import (create_file_exclusively, list_children, new_run_folder, path_exists,
                                       publish_version, read_small_file)
from skyledger.streaming import feeds


def _publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    return spark.read.parquet(publish_version(df, root, name))


# ---------------------------------------------------------------- staging

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged seat orders: typed ids and price, trimmed upper-case seat and status, every row kept."""
    return staging.stg_orders(RawTables(spark, folder).seat_orders)


def stg_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips: trimmed cities, directed route name, local times and the service date."""
    return staging.stg_trips(RawTables(spark, folder).trips)


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers: trimmed name and phone, trimmed lower-case email."""
    return staging.stg_customers(RawTables(spark, folder).customer_accounts)


def stg_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer groups: trimmed type, name and registry number, case kept."""
    return staging.stg_customer_groups(RawTables(spark, folder).customer_groups)


def stg_aeroplanes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged aircraft: trimmed manufacturer and model and their model key."""
    return staging.stg_aeroplanes(RawTables(spark, folder).aeroplanes)


def stg_aeroplane_models(spark: SparkSession, folder: str) -> DataFrame:
    """Staged aircraft models from the flattened catalogue, capacities as integers."""
    return staging.stg_aeroplane_models(catalog.flatten_models(RawTables(spark, folder).aircraft_catalog))


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order extract under its declared schema; fails on a missing or retyped column."""
    return raw_sources.read_raw_orders(spark, folder)


def flatten_aircraft_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the catalogue, export it as CSV with a header and record unparsed documents."""
    docs = RawTables(spark, folder).aircraft_catalog
    run = new_run_folder(spark, "flatten_aircraft_catalog")
    flat = catalog.flatten_models(docs)
    catalog.export_csv(flat, f"{run}/aircraft_models_csv")
    publish_version(catalog.catalog_parse_report(docs), run, "parse_report")
    return flat


def build_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six staged tables (each a new whole version) and report rows and failed casts."""
    raw = RawTables(spark, folder)
    run = new_run_folder(spark, "build_staging_layer")
    staged = Staged.from_raw(raw)
    reports = []
    for table, df in staged.by_table_name().items():
        published = _publish(spark, run, table, df)
        reports.append((table, published))
    # Failed conversions compare raw text with its parsed value on the same row, so they
    # are counted from one pass over the raw source next to the staged projection.
    orders_check = raw.seat_orders.select(
        F.col("price_eur").alias("raw_price"), parse_decimal_text("price_eur").alias("price")
    ).agg(F.count("*").alias("rows"), staging.failed_casts(["raw_price"], ["price"]).alias("failed_casts"))
    flat = catalog.flatten_models(raw.aircraft_catalog)
    models_check = flat.select(
        "max_seats", "max_weight", "max_distance",
        parse_int_text("max_seats").alias("s"),
        parse_int_text("max_weight").alias("w"),
        parse_int_text("max_distance").alias("d"),
    ).agg(F.count("*").alias("rows"),
          staging.failed_casts(["max_seats", "max_weight", "max_distance"], ["s", "w", "d"]).alias("failed_casts"))
    parts = []
    for table, published in reports:
        if table == "stg_orders":
            part = orders_check
        elif table == "stg_aeroplane_models":
            part = models_check
        else:
            part = published.agg(F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("failed_casts"))
        parts.append(part.select(F.lit(table).alias("table_name"), F.col("rows").cast("bigint"),
                                 F.col("failed_casts").cast("bigint")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return _publish(spark, run, "staging_report", result.coalesce(1))


# ---------------------------------------------------------------- marts

def customers_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with group, segment and lifetime orders, GBV and revenue."""
    return star_from_folder(spark, folder).customers_enriched


def trip_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips with aircraft, capacity, order counts, GBV, revenue and booked occupancy."""
    return star_from_folder(spark, folder).trip_bookings


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension (a new whole version) and return it."""
    return _publish(spark, new_run_folder(spark, "dim_customer"), "dim_customer",
                    star_from_folder(spark, folder).dim_customer)


def dim_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the aircraft dimension with size bands and return it."""
    return _publish(spark, new_run_folder(spark, "dim_aircraft"), "dim_aircraft",
                    star_from_folder(spark, folder).dim_aircraft)


def dim_route(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the route dimension, one row per directed city pair, and return it."""
    return _publish(spark, new_run_folder(spark, "dim_route"), "dim_route",
                    star_from_folder(spark, folder).dim_route)


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order fact, one row per staged order and matching trip, and return it."""
    return _publish(spark, new_run_folder(spark, "fct_orders"), "fct_orders",
                    star_from_folder(spark, folder).fct_orders)


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trip fact, one row per staged trip, and return it."""
    return _publish(spark, new_run_folder(spark, "fct_trips"), "fct_trips",
                    star_from_folder(spark, folder).fct_trips)


def growth_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily growth mart over all history and return it."""
    return _publish(spark, new_run_folder(spark, "growth_metrics_daily"), "growth_metrics_daily",
                    star_from_folder(spark, folder).growth_metrics_daily.select(*GROWTH_METRIC_COLUMNS))


def publish_staged(spark: SparkSession, staged: Staged, root: str) -> Staged:
    """Write each staged table once and return a bundle that reads the written copies.

    Everything downstream then starts from one consistent, already-typed read
    instead of re-parsing the raw extracts per output.
    """
    published = {attr: _publish(spark, root, table, getattr(staged, attr))
                 for attr, table in Staged.TABLE_NAMES.items()}
    return Staged(**published)


def publish_star(spark: SparkSession, star: Star, root: str) -> Star:
    """Write dimensions and facts, then build the mart from the written facts."""
    published = Star(star.staged)
    for name in ("dim_customer", "dim_aircraft", "dim_route", "fct_orders", "fct_trips"):
        published.__dict__[name] = _publish(spark, root, name, getattr(star, name))
    published.__dict__["growth_metrics_daily"] = _publish(
        spark, root, "growth_metrics_daily", published.growth_metrics_daily.select(*GROWTH_METRIC_COLUMNS)
    )
    return published


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: stage once, write dimensions, facts and the daily mart; return the mart."""
    run = new_run_folder(spark, "build_star_schema")
    staged = publish_staged(spark, Staged.from_raw(RawTables(spark, folder)), f"{run}/staging")
    star = publish_star(spark, Star(staged), f"{run}/marts")
    return star.growth_metrics_daily


# ---------------------------------------------------------------- shared inputs

def _fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).fct_orders


def _scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a run parameter, never a table)."""
    return df.first()[0]


def newest_change_instant(spark: SparkSession, folder: str):
    """The newest ``_ingested_at`` over all landed tables: the 'now' of a replayed daily run."""
    raw = RawTables(spark, folder)
    newest = None
    for name in raw_sources.LANDED_TABLES:
        part = raw.table(name).agg(F.max("_ingested_at").alias("m"))
        newest = part if newest is None else newest.unionByName(part)
    return _scalar(newest.agg(F.max("m")))


def run_date_of(spark: SparkSession, folder: str):
    """UTC calendar date of the newest landing."""
    from skyledger.functions.cleaning import utc_date
    raw = RawTables(spark, folder)
    newest = None
    for name in raw_sources.LANDED_TABLES:
        part = raw.table(name).agg(F.max("_ingested_at").alias("m"))
        newest = part if newest is None else newest.unionByName(part)
    return _scalar(newest.agg(utc_date(F.max("m"))))


# ---------------------------------------------------------------- metrics

def active_users_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with any order per Monday-start week."""
    return metrics.active_users(_fct_orders(spark, folder), "week")


def active_users_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with any order per calendar month."""
    return metrics.active_users(_fct_orders(spark, folder), "month")


def daily_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with a finished or booked order per service date."""
    return metrics.daily_active_buyers(_fct_orders(spark, folder))


def metrics_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics per directed route."""
    return metrics.metrics_by_route(_fct_orders(spark, folder))


def metrics_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics per customer segment."""
    star = star_from_folder(spark, folder)
    return metrics.metrics_by_customer_segment(star.fct_orders, star.dim_customer)


def metrics_by_aircraft_size(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics per aircraft size band."""
    star = star_from_folder(spark, folder)
    return metrics.metrics_by_aircraft_size(star.fct_orders, star.dim_aircraft)


def metrics_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics per seat price band (edges 0, 100, 250, 500, 1000 EUR)."""
    return metrics.metrics_by_price_band(_fct_orders(spark, folder))


def metrics_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, customers, price total and share of orders per staged status."""
    return metrics.metrics_by_status(_fct_orders(spark, folder))


def metrics_by_every_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics by date, trip, route, customer segment, aircraft size, status and price band, as one table."""
    star = star_from_folder(spark, folder)
    return metrics.metrics_by_every_dimension(star.fct_orders, star.dim_customer, star.dim_aircraft)


def metrics_by_month_route_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly metrics per route with month subtotals and a grand total."""
    return metrics.metrics_by_month_route_rollup(_fct_orders(spark, folder))


def high_cancellation_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose cancelled share is above 20%."""
    return metrics.high_cancellation_routes(_fct_orders(spark, folder))


def overbooked_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with more finished and booked seats than the model's seat count."""
    return metrics.overbooked_trips(star_from_folder(spark, folder).fct_trips)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose customer is missing, NULL customers included."""
    staged = staged_from_folder(spark, folder)
    return metrics.orphan_orders(staged.orders, staged.customers)


def new_vs_returning_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per service date split into first-time and returning."""
    return metrics.new_vs_returning_customers_daily(_fct_orders(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    return metrics.customer_retention_cohorts(_fct_orders(spark, folder))


def rolling_7day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day orders, GBV and distinct customers for every calendar date."""
    return metrics.rolling_7day_metrics(_fct_orders(spark, folder))


def aircraft_utilisation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, seats sold, capacity and load factor per aircraft and month."""
    return metrics.aircraft_utilisation_monthly(star_from_folder(spark, folder).fct_trips)


def top_routes_by_gbv_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the highest GBV in each service month."""
    return metrics.top_routes_by_gbv_monthly(_fct_orders(spark, folder))


def customer_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count customer groups by lifetime GBV."""
    return metrics.customer_value_deciles(star_from_folder(spark, folder).dim_customer)


def trip_times_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Trip start and end as UTC instants from each city's zone, with flight duration."""
    return geo.trip_times_utc(staged_from_folder(spark, folder).trips, RawTables(spark, folder).cities)


def route_distance_price_per_km(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance per route and GBV per seat-kilometre."""
    star = star_from_folder(spark, folder)
    return geo.route_distance_price_per_km(star.staged.trips, RawTables(spark, folder).cities, star.fct_orders)


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the undirected route network, per city."""
    return graph.connected_components(staged_from_folder(spark, folder).trips)


def city_reachability_hops(spark: SparkSession, folder: str, origin: str = "Valmora") -> DataFrame:
    """Fewest legs from the origin city to every reachable city."""
    return graph.reachability_hops(staged_from_folder(spark, folder).trips, origin)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per service date (exact for small dates)."""
    return approx.approx_daily_active_users(_fct_orders(spark, folder))


def approx_price_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile seat price per route."""
    return approx.approx_price_quantiles_by_route(_fct_orders(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of orders, with under-counts within 0.1%."""
    return approx.approx_heavy_customers(staged_from_folder(spark, folder).orders)


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with no customer id."""
    return quality.check_not_null(staged_from_folder(spark, folder).orders, "customer_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that occur more than once among staged orders."""
    return quality.check_unique(staged_from_folder(spark, folder).orders, "order_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order statuses outside FINISHED, BOOKED and CANCELLED."""
    return quality.check_accepted_values(staged_from_folder(spark, folder).orders, "order_status",
                                         quality.ORDER_STATUSES)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose trip id matches no staged trip."""
    staged = staged_from_folder(spark, folder)
    return quality.check_relationships(staged.orders, "trip_id", staged.trips, "trip_id").select(
        "order_id", "trip_id")


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with a negative price."""
    return quality.check_non_negative(staged_from_folder(spark, folder).orders, "price_eur").select(
        "order_id", "price_eur")


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips that end before they start in local time (a warning)."""
    return quality.check_time_order(staged_from_folder(spark, folder).trips, "start_at_local",
                                    "end_at_local").select("trip_id", "start_at_local", "end_at_local")


def check_unit_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose booked occupancy lies outside [0, 1] (a warning)."""
    return quality.check_unit_interval(star_from_folder(spark, folder).fct_trips,
                                       "booked_occupancy_rate").select("trip_id", "booked_occupancy_rate")


def quality_tables(staged: Staged, star: Star) -> dict[str, DataFrame]:
    """The tables the declared rules read, by name."""
    tables = staged.by_table_name()
    for name in ("dim_customer", "dim_aircraft", "dim_route", "fct_orders", "fct_trips", "growth_metrics_daily"):
        tables[name] = getattr(star, name)
    return tables


def run_quality_suite(spark: SparkSession, folder: str, fail_on_error: bool = False) -> DataFrame:
    """Build and write the staged tables and marts, evaluate the 46 rules and write the report.

    With ``fail_on_error`` the run fails after the report is stored when a rule of
    error severity failed; otherwise the report is returned whatever it says.
    """
    run = new_run_folder(spark, "run_quality_suite")
    staged = publish_staged(spark, Staged.from_raw(RawTables(spark, folder)), f"{run}/staging")
    star = publish_star(spark, Star(staged), f"{run}/marts")
    report = quality.quality_report(quality_tables(staged, star))
    report = _publish(spark, run, "quality_report", report.coalesce(1))
    if fail_on_error:
        quality.require_no_errors(report)
    return report


def check_source_freshness(spark: SparkSession, folder: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Freshness of every landed source at ``as_of``, by default the newest landing in the folder."""
    raw = RawTables(spark, folder)
    as_of = as_of or newest_change_instant(spark, folder)
    return quality.source_freshness({name: raw.table(name) for name in raw_sources.LANDED_TABLES}, as_of)


def gate_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Schema findings and verdict for the order change batch against its contract."""
    return quality.validate_schema(RawTables(spark, folder).order_changes, stored=_delivered_order_columns(spark, folder))


def _delivered_order_columns(spark: SparkSession, folder: str) -> list[raw_sources.StoredColumn]:
    """How each file of the delivered order changes stores its columns."""
    return raw_sources.stored_columns(spark, raw_sources.table_path(folder, "order_changes"), [c.name for c in quality.ORDER_BATCH_CONTRACT])


def volume_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Service dates whose orders fell more than 30% from the previous day."""
    return quality.volume_drop_alerts(star_from_folder(spark, folder).growth_metrics_daily)


def metric_range_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose realized revenue or cancellation rate leaves its 28-day range."""
    return quality.metric_range_alerts(star_from_folder(spark, folder).growth_metrics_daily)


def reconcile_gbv_totals(spark: SparkSession, folder: str) -> DataFrame:
    """GBV and revenue totals of the order fact, trip fact and mart, with differences."""
    star = star_from_folder(spark, folder)
    return compare.reconcile_totals({"fct_orders": star.fct_orders, "fct_trips": star.fct_trips,
                                     "growth_metrics_daily": star.growth_metrics_daily})


# ---------------------------------------------------------------- incremental

def current_staged(spark: SparkSession, folder: str) -> Staged:
    """Staged tables with the order and trip change feeds applied (latest version per key)."""
    raw = RawTables(spark, folder)
    return Staged.from_raw(
        raw,
        orders_raw=incremental.current_rows(raw.seat_orders, raw.order_changes, "order_id"),
        trips_raw=incremental.current_rows(raw.trips, raw.trip_changes, "trip_id"),
    )


def _staged_updates(changes: DataFrame, key: str, stage) -> DataFrame:
    return stage(incremental.latest_versions(changes, key))


def merge_upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each changed order into the staged orders; write a new version."""
    raw = RawTables(spark, folder)
    target = staging.stg_orders(raw.seat_orders)
    updates = _staged_updates(raw.order_changes, "order_id", staging.stg_orders)
    incremental.assert_no_conflicts(updates, "order_id")
    merged = incremental.merge_upsert(target, updates, ["order_id"])
    return _publish(spark, new_run_folder(spark, "merge_upsert_orders"), "stg_orders", merged)


def merge_upsert_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each changed trip into the staged trips; write a new version."""
    raw = RawTables(spark, folder)
    target = staging.stg_trips(raw.trips)
    updates = _staged_updates(raw.trip_changes, "trip_id", staging.stg_trips)
    incremental.assert_no_conflicts(updates, "trip_id")
    merged = incremental.merge_upsert(target, updates, ["trip_id"])
    return _publish(spark, new_run_folder(spark, "merge_upsert_trips"), "stg_trips", merged)


FCT_ORDER_CLUSTER = ("trip_id", "customer_id", "route_name", "aircraft_id")
FCT_TRIP_CLUSTER = ("trip_id", "route_name", "aircraft_id")
#: Days before the run date that a refresh of the daily mart recomputes.
LOOKBACK_DAYS = 7


def apply_change_feeds_to_store(spark: SparkSession, snapshot: Staged, order_changes: DataFrame,
                                trip_changes: DataFrame, root: str) -> tuple[PartitionedFactStore,
                                                                             PartitionedFactStore]:
    """Build the staged snapshot's facts in date-partitioned stores, then apply both change feeds to them.

    Only changed orders, orders on changed trips and the trips these touch are
    recomputed; only their old and new date partitions are rewritten.
    """
    star = Star(snapshot)
    orders_store = PartitionedFactStore(spark, root, "fct_orders", "order_service_date", FCT_ORDER_CLUSTER)
    trips_store = PartitionedFactStore(spark, root, "fct_trips", "trip_start_date", FCT_TRIP_CLUSTER)
    orders_store.write_full(star.fct_orders)
    trips_store.write_full(star.fct_trips)

    order_updates = _staged_updates(order_changes, "order_id", staging.stg_orders)
    trip_updates = _staged_updates(trip_changes, "trip_id", staging.stg_trips)
    current_orders = incremental.merge_upsert(snapshot.orders, order_updates, ["order_id"])
    current_trips = incremental.merge_upsert(snapshot.trips, trip_updates, ["trip_id"])
    order_ids, trip_ids = incremental.affected_keys(order_updates, trip_updates, snapshot.orders)
    ids_root = f"{root}/affected"
    order_ids = _publish(spark, ids_root, "order_ids", order_ids)
    trip_ids = _publish(spark, ids_root, "trip_ids", trip_ids)
    # An order fact changes with its order or its trip's own data, not with other orders on the trip.
    changed_trips = trip_updates.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()

    stored = orders_store.read()
    insert = incremental.apply_order_changes(stored, current_orders, current_trips, order_ids, changed_trips)
    orders_store.replace_rows(
        incremental.order_fact_rows_to_keep(stored, order_ids, changed_trips),
        insert.select(*stored.columns),
        incremental.order_fact_rows_to_remove(stored, order_ids, changed_trips),
        f"{root}/staging",
    )
    stored_trips = trips_store.read()
    new_trips = incremental.recompute_trip_facts(current_trips, current_orders, snapshot.aeroplanes,
                                                 snapshot.models, trip_ids)
    trips_store.replace_rows(
        stored_trips.join(trip_ids, "trip_id", "left_anti"),
        new_trips.select(*stored_trips.columns),
        stored_trips.join(trip_ids, "trip_id", "left_semi"),
        f"{root}/staging",
    )
    return orders_store, trips_store


def apply_change_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both change feeds to date-partitioned fact stores and return the updated order fact."""
    run = new_run_folder(spark, "apply_change_feeds")
    raw = RawTables(spark, folder)
    snapshot = publish_staged(spark, Staged.from_raw(raw), f"{run}/snapshot")
    orders_store, _ = apply_change_feeds_to_store(spark, snapshot, raw.order_changes, raw.trip_changes, run)
    return orders_store.read().select(*FCT_ORDER_COLUMNS)


def facts_on_dates(staged: Staged, in_range: F.Column) -> tuple[DataFrame, DataFrame]:
    """Order and trip facts of the trips whose ``trip_start_date`` meets ``in_range``.

    Orders of other trips are left out before anything is summed.
    """
    trips = staged.trips.where(in_range)
    orders = staged.orders.join(trips.select("trip_id").distinct(), "trip_id", "left_semi")
    star = Star(staged.replace(trips=trips, orders=orders))
    return star.fct_orders, star.fct_trips


def refresh_daily_metrics_incremental(spark: SparkSession, folder: str,
                                      as_of: datetime.date | None = None) -> DataFrame:
    """Refresh the snapshot's daily mart with the changed facts, by default as of the newest landing date.

    The stored mart is the snapshot's; the facts are the snapshot with both
    change feeds applied. Only dates from the cutoff onward are recomputed, from
    the orders of their trips alone.
    """
    run = new_run_folder(spark, "refresh_daily_metrics_incremental")
    snapshot_mart = _publish(spark, run, "growth_metrics_daily",
                             star_from_folder(spark, folder).growth_metrics_daily.select(*GROWTH_METRIC_COLUMNS))
    as_of = as_of or run_date_of(spark, folder)
    recent = F.col("trip_start_date") >= F.date_sub(F.lit(as_of), LOOKBACK_DAYS)
    refreshed = incremental.refresh_growth_metrics(
        snapshot_mart, *facts_on_dates(current_staged(spark, folder), recent), as_of, LOOKBACK_DAYS)
    return _publish(spark, run, "growth_metrics_daily", refreshed)


def late_change_backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Service dates touched by changes that arrived after the seven-day lookback."""
    raw = RawTables(spark, folder)
    stg_trips_df = staging.stg_trips(raw.trips)
    # One row per change row, with its staged new start date and its own ingestion time.
    new_dates = raw.trip_changes.select(
        "trip_id", "_ingested_at", F.to_date(F.col("start_timestamp").cast("timestamp_ntz")).alias("new_date"))
    return incremental.late_change_backfill_dates(raw.order_changes, raw.trip_changes, stg_trips_df, new_dates)


def backfill_metric_dates(spark: SparkSession, folder: str, start: datetime.date | None = None,
                          end: datetime.date | None = None) -> DataFrame:
    """Recompute ``start`` to ``end`` on the snapshot mart, by default the span that late changes touched."""
    run = new_run_folder(spark, "backfill_metric_dates")
    snapshot_mart = _publish(spark, run, "growth_metrics_daily",
                             star_from_folder(spark, folder).growth_metrics_daily.select(*GROWTH_METRIC_COLUMNS))
    bounds = start, end
    if None in bounds:
        late = late_change_backfill_dates(spark, folder)
        first, last = late.agg(F.min("service_date"), F.max("service_date")).first()
        bounds = start or first, end or last
    if None in bounds:
        return snapshot_mart
    facts = facts_on_dates(current_staged(spark, folder), F.col("trip_start_date").between(*bounds))
    backfilled = incremental.backfill_growth_metrics(snapshot_mart, *facts, *bounds)
    return _publish(spark, run, "growth_metrics_daily", backfilled)


def diff_table_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Orders added, removed or changed between the snapshot and the current order fact."""
    run = new_run_folder(spark, "diff_table_builds")
    old = star_from_folder(spark, folder).fct_orders
    new = Star(current_staged(spark, folder)).fct_orders
    return compare.diff_builds(_publish(spark, run, "old", old), _publish(spark, run, "new", new), "order_id")


def publish_partitioned_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact partitioned by service date; report rows per written partition."""
    run = new_run_folder(spark, "publish_partitioned_facts")
    fct = _publish(spark, run, "fct_orders_input", star_from_folder(spark, folder).fct_orders)
    path = f"{run}/fct_orders"
    write_partitioned_fact(fct, path, "order_service_date", FCT_ORDER_CLUSTER)
    return fct.groupBy("order_service_date").agg(F.count("*").cast("bigint").alias("rows"))


def land_raw_extracts(spark: SparkSession, folder: str, root: str | None = None,
                      ingestion_date: datetime.date | None = None, run_id: str | None = None) -> DataFrame:
    """Land all eight landed tables for a date and run; sources that the run has already landed are skipped.

    By default the date is the newest landing date and the run is named after it. Without ``root``
    they go to a new folder.
    """
    raw = RawTables(spark, folder)
    day = ingestion_date or run_date_of(spark, folder)
    root = root or f"{new_run_folder(spark, 'land_raw_extracts')}/landing"
    return land_sources(spark, {n: raw.table(n) for n in raw_sources.LANDED_TABLES}, root, day,
                        run_id or f"daily-{day.isoformat()}")


# ---------------------------------------------------------------- streaming

def stream_land_change_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land both change feeds through exactly-once streams and summarise what was landed."""
    run = new_run_folder(spark, "stream_land_change_feeds")
    landings = {}
    for name in raw_sources.CHANGE_TABLES:
        stream = feeds.change_stream(spark, raw_sources.table_path(folder, name), raw_sources.DECLARED_SCHEMAS[name])
        landings[name] = f"{run}/landing/{name}"
        feeds.land_change_stream(stream, landings[name], f"{run}/checkpoints/{name}")
    return feeds.landed_summary(spark, landings)


def stream_current_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream order changes into the staged snapshot and return every order's current state.

    How many changes were rejected, as they name no order, is stored as the table ``rejected``.
    ``root`` holds the state: a later call goes on where the stream stopped. Without it the job
    starts from the snapshot in a new folder.
    """
    run = root or new_run_folder(spark, "stream_current_orders")
    state = feeds.CurrentOrders(spark, f"{run}/current_orders")
    state.initialise(RawTables(spark, folder).seat_orders)
    stream = feeds.change_stream(spark, raw_sources.table_path(folder, "order_changes"),
                                 raw_sources.ORDER_EXTRACT_SCHEMA)
    state.follow(stream)
    publish_version(state.rejected_rows(), run, "rejected")
    return state.read().select("order_id", "customer_id", "trip_id", "price_eur", "seat_no", "order_status")


def stream_daily_order_metrics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream order changes into the order fact and write the daily order totals anew.

    ``root`` holds the state, as for :func:`stream_current_orders`.
    """
    run = root or new_run_folder(spark, "stream_daily_order_metrics")
    raw = RawTables(spark, folder)
    daily = feeds.DailyOrderMetrics(spark, f"{run}/metrics")
    daily.initialise(raw.seat_orders, staging.stg_trips(raw.trips))
    daily.follow(feeds.change_stream(spark, raw_sources.table_path(folder, "order_changes"),
                                     raw_sources.ORDER_EXTRACT_SCHEMA))
    return _publish(spark, run, "daily_order_metrics", daily.read())


# ---------------------------------------------------------------- models

def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit cancellation risk on closed orders and score every open booking."""
    star = star_from_folder(spark, folder)
    run = new_run_folder(spark, "cancellation_risk_model")
    features = _publish(spark, run, "features",
                        models.cancellation_features(star.fct_orders, star.dim_aircraft, star.dim_customer))
    model = models.fit_cancellation_model(features)
    return models.score_cancellation_risk(model, features)


def daily_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the 28 days after the newest landing date from the mart's history."""
    daily = star_from_folder(spark, folder).growth_metrics_daily
    # Both models read the history several times, so it is summed once.
    history = _publish(spark, new_run_folder(spark, "daily_demand_forecast"), "history",
                       daily.select("metric_date", "orders", "gross_booking_value_eur"))
    return models.daily_demand_forecast(history, run_date_of(spark, folder))


# ---------------------------------------------------------------- the daily run

class RunInProgressError(RuntimeError):
    """Another daily run has started and not finished."""


def claim_run(spark: SparkSession, root: str, run_id: str) -> int:
    """Start a run and return its number; refuse while a run of another id has not finished.

    Each start creates the file of the next number, which only one process can
    do; a refused run leaves nothing behind. A run id that stopped may start
    again: it takes a new number, and should the earlier process still live, it
    fails at its next :func:`hold_run`.
    """
    names = list_children(spark, f"{root}/_runs")
    last = max((int(name.split(".")[0]) for name in names), default=0)
    if last and f"{last}.finished" not in names:
        holder = read_small_file(spark, f"{root}/_runs/{last}.started")
        if holder not in ("", run_id):  # empty when the process stopped while starting
            raise RunInProgressError(f"daily run {holder} has started and not finished")
    if not create_file_exclusively(spark, f"{root}/_runs/{last + 1}.started", run_id):
        raise RunInProgressError("another daily run started at the same time")
    return last + 1


def hold_run(spark: SparkSession, root: str, number: int) -> None:
    """Fail when a later start has taken over from run ``number``."""
    if path_exists(spark, f"{root}/_runs/{number + 1}.started"):
        raise RunInProgressError(f"daily run number {number} was started again elsewhere")


def finish_run(spark: SparkSession, root: str, number: int) -> None:
    """Mark run ``number`` as finished, which lets the next run start."""
    hold_run(spark, root, number)
    create_file_exclusively(spark, f"{root}/_runs/{number}.finished", "")


def daily_run(spark: SparkSession, folder: str, root: str, run_date, run_id: str, as_of) -> DataFrame:
    """Land, gate, stage, update facts and the mart, then check quality and freshness.

    One run at a time (see :func:`claim_run`). The same run id may start again
    after a stop: landing skips finished sources, and every other step writes to
    a folder of its own. All tables come from the landed copies. A rejected order
    batch ends the run before any table changes, with the gate's report stored;
    the corrected batch is landed by a run with a new id.
    """
    number = claim_run(spark, root, run_id)
    raw = RawTables(spark, folder)
    landing = f"{root}/landing"
    land_sources(spark, {n: raw.table(n) for n in raw_sources.LANDED_TABLES}, landing, run_date, run_id)
    landed = {n: read_landed(spark, landing, n, run_date, run_id) for n in raw_sources.LANDED_TABLES}

    # Landing rewrites the files with nullable columns, so the delivered ones tell what may be null.
    gate = quality.validate_schema(landed["order_changes"], stored=_delivered_order_columns(spark, folder))
    gate = _publish(spark, f"{root}/reports", "gate_order_changes", gate)
    if gate.where(F.col("verdict") == "fail").limit(1).count():
        finish_run(spark, root, number)
        raise quality.BatchRejectedError(f"order batch of run {run_id} does not meet its schema contract")

    run = f"{root}/runs/{run_id}/{number}"
    snapshot = publish_staged(spark, Staged(
        orders=staging.stg_orders(landed["seat_orders"]),
        trips=staging.stg_trips(landed["trips"]),
        customers=staging.stg_customers(landed["customer_accounts"]),
        groups=staging.stg_customer_groups(landed["customer_groups"]),
        aeroplanes=staging.stg_aeroplanes(landed["aeroplanes"]),
        models=staging.stg_aeroplane_models(catalog.flatten_models(landed["aircraft_catalog"])),
    ), f"{run}/staging")
    previous_mart = _publish(spark, f"{run}/marts", "growth_metrics_daily_snapshot",
                             Star(snapshot).growth_metrics_daily.select(*GROWTH_METRIC_COLUMNS))
    hold_run(spark, root, number)
    orders_store, trips_store = apply_change_feeds_to_store(
        spark, snapshot, landed["order_changes"], landed["trip_changes"], f"{run}/facts")
    order_updates = _staged_updates(landed["order_changes"], "order_id", staging.stg_orders)
    trip_updates = _staged_updates(landed["trip_changes"], "trip_id", staging.stg_trips)
    current = snapshot.replace(
        orders=incremental.merge_upsert(snapshot.orders, order_updates, ["order_id"]),
        trips=incremental.merge_upsert(snapshot.trips, trip_updates, ["trip_id"]),
    )
    mart = _publish(spark, f"{run}/marts", "growth_metrics_daily", incremental.refresh_growth_metrics(
        previous_mart, orders_store.read(), trips_store.read(), run_date, LOOKBACK_DAYS))

    star = Star(current)
    tables = current.by_table_name()
    for name in ("dim_customer", "dim_aircraft", "dim_route"):
        tables[name] = _publish(spark, f"{run}/marts", name, getattr(star, name))
    tables["fct_orders"] = orders_store.read().select(*FCT_ORDER_COLUMNS)
    tables["fct_trips"] = trips_store.read()
    tables["growth_metrics_daily"] = mart
    hold_run(spark, root, number)
    report = _publish(spark, f"{root}/reports", "quality", quality.quality_report(tables).coalesce(1))
    publish_version(quality.source_freshness(landed, as_of), f"{root}/reports", "freshness")
    finish_run(spark, root, number)
    return report


def daily_ingestion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for the newest landing date found in ``folder``, in a fresh work folder."""
    day = run_date_of(spark, folder)
    root = new_run_folder(spark, "daily_ingestion_run")
    return daily_run(spark, folder, root, day, f"daily-{day.isoformat()}", newest_change_instant(spark, folder))


def seat_load_by_route_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Seats sold, capacity and load factor per route and month."""
    return metrics.seat_load_by_route_monthly(star_from_folder(spark, folder).fct_trips)


def trip_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose UTC flight duration is negative, zero or over 20 hours."""
    return geo.trip_duration_anomalies(staged_from_folder(spark, folder).trips, RawTables(spark, folder).cities)


def customer_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, GBV, revenue and cancellation rate per customer group."""
    star = star_from_folder(spark, folder)
    return metrics.customer_group_revenue(star.fct_orders, star.dim_customer)


# ---------------------------------------------------------------- sales, flights and order audit

def daily_sales_by_booking_date(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers, GBV and lead time by the date seats were sold."""
    return sales.daily_sales_by_booking_date(star_from_folder(spark, folder).fct_orders,
                                             RawTables(spark, folder).order_bookings)


def booking_curve_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """How early each route's seats sell."""
    return sales.booking_curve_by_route(star_from_folder(spark, folder).fct_orders,
                                        RawTables(spark, folder).order_bookings)


def seats_sold_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Seats that more than one live order holds."""
    return sales.seats_sold_twice(stg_orders(spark, folder))


def customer_lifetime_value_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative GBV of each acquisition month's customers."""
    return sales.customer_lifetime_value_by_cohort(star_from_folder(spark, folder).fct_orders)


def growth_drivers_by_country_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's monthly GBV change, split into customers, orders per customer and prices."""
    staged = staged_from_folder(spark, folder)
    return sales.growth_drivers_by_country_monthly(staged.orders, staged.trips, RawTables(spark, folder).cities)


def departure_punctuality_monthly(spark: SparkSession, folder: str, on_time_minutes: float = 15) -> DataFrame:
    """On-time share and mean delay of departures per route and month."""
    return flights.departure_punctuality_monthly(stg_trips(spark, folder), RawTables(spark, folder).trip_departures,
                                                 on_time_minutes)


def aircraft_rotation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ground time, overlaps and empty repositioning flights between an aircraft's flights."""
    return flights.aircraft_rotation_gaps(stg_trips(spark, folder), RawTables(spark, folder).cities)


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each order with the time span in which it was current."""
    raw = RawTables(spark, folder)
    return _publish(spark, new_run_folder(spark, "order_version_history"), "order_versions",
                    order_audit.order_version_history(raw.seat_orders, raw.order_changes))


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the usable orders and the quarantined ones; return the latter with their reasons."""
    staged = staged_from_folder(spark, folder)
    run = new_run_folder(spark, "quarantine_orders")
    usable, quarantined = order_audit.split_orders(staged.orders, staged.customers, staged.trips,
                                                   lambda judged: _publish(spark, run, "judged_orders", judged))
    publish_version(usable, run, "usable_orders")
    return _publish(spark, run, "quarantined_orders", quarantined)


# ---------------------------------------------------------------- planning and accounts

def connecting_demand_by_city_pair(spark: SparkSession, folder: str, max_layover_hours: float = 24) -> DataFrame:
    """City pairs that customers travel by changing planes, to see where a direct route would pay."""
    staged = staged_from_folder(spark, folder)
    return flights.connecting_demand_by_city_pair(staged.orders, staged.trips, RawTables(spark, folder).cities,
                                                  max_layover_hours)


def spare_aircraft_for_overbooked_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest aircraft free in the departure city that seats everyone on an overbooked trip."""
    star = star_from_folder(spark, folder)
    needed = (F.col("finished_orders") + F.col("booked_orders")).alias("seats_needed")
    overbooked = metrics.overbooked_trips(star.fct_trips).select("trip_id", needed).distinct()
    overbooked = _publish(spark, new_run_folder(spark, "spare_aircraft_for_overbooked_trips"), "overbooked", overbooked)
    return flights.spare_aircraft(overbooked, star.staged.trips, star.dim_aircraft, RawTables(spark, folder).cities)


def gbv_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How late, moved and corrected orders changed the GBV of each month since the snapshot."""
    return compare.gbv_restatement_by_month(star_from_folder(spark, folder).fct_orders,
                                            Star(current_staged(spark, folder)).fct_orders)


def unify_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write which accounts belong to one person, by shared emails and phone numbers."""
    return _publish(spark, new_run_folder(spark, "unify_customer_accounts"), "people",
                    accounts.unify_accounts(stg_customers(spark, folder)))
