"""Incremental refresh: upserts, change feeds, lookback refresh and backfills.

Without a transactional table format, an upsert is written as a new table
version (small tables) or as a dynamic overwrite of only the date partitions it
touches (facts). Changed keys are joined, never collected: the set of changed
keys can be as large as the data and stays distributed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.cleaning import utc_date
from skyledger.operators import marts


class ConflictingUpdatesError(ValueError):
    """One key has two different update rows."""


def latest_versions(changes: DataFrame, key: str, version_col: str = "_ingested_at") -> DataFrame:
    """Per key, its rows with the newest ``version_col``, exact copies counted once.

    Rows with a NULL key never match another row, so each is kept as its own latest version.
    """
    keyed = changes.where(F.col(key).isNotNull())
    newest = keyed.groupBy(key).agg(F.max(version_col).alias("_newest"))
    latest = keyed.join(newest, key).where(F.col(version_col) == F.col("_newest")).drop("_newest").distinct()
    return latest.unionByName(changes.where(F.col(key).isNull()))


def conflicting_keys(updates: DataFrame, key: str) -> DataFrame:
    """Keys that still have more than one distinct update row."""
    return (updates.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n_versions"))
            .where(F.col("n_versions") > 1))


def assert_no_conflicts(updates: DataFrame, key: str) -> None:
    """Fail before anything is written when a key has two different update rows."""
    sample = conflicting_keys(updates, key).limit(5).collect()
    if sample:
        keys = ", ".join(str(r[key]) for r in sample)
        raise ConflictingUpdatesError(f"conflicting update rows for {key}: {keys}")


def merge_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key matches an update, insert the rest, delete nothing.

    A NULL key never matches, so target rows with NULL keys always stay.
    """
    all_keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    update_keys = updates.select(*keys).where(all_keys_present).distinct()
    kept = target.join(update_keys, list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def current_rows(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Raw rows as of now: snapshot rows of keys never changed plus the latest change per key."""
    return merge_upsert(snapshot, latest_versions(changes, key), [key])


# ---------------------------------------------------------------- the daily mart

def _not_before(col: str, cutoff: Column) -> Column:
    return F.col(col) >= cutoff


def refresh_growth_metrics(target: DataFrame | None, fct_orders: DataFrame, fct_trips: DataFrame,
                           as_of: _dt.date | Column, lookback_days: int = 7) -> DataFrame:
    """Recompute the daily mart from ``as_of - lookback_days`` onward and upsert it on metric_date.

    The cutoff is inclusive with no upper bound; NULL dates are left out of the
    recomputation. Target rows on other dates (NULL-date rows, older dates and
    dates that lost all their orders and trips) are kept unchanged. Without a
    target the result is the full mart. The date filter sits on the stored
    date columns, so it reaches the Parquet scan of partitioned facts.
    """
    if target is None:
        return marts.growth_metrics_daily(fct_orders, fct_trips).select(*marts.GROWTH_METRIC_COLUMNS)
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    cutoff = F.date_sub(as_of_col, lookback_days)
    recent = marts.growth_metrics_daily(
        fct_orders.where(_not_before("order_service_date", cutoff)),
        fct_trips.where(_not_before("trip_start_date", cutoff)),
    ).select(*marts.GROWTH_METRIC_COLUMNS)
    return merge_upsert(target.select(*marts.GROWTH_METRIC_COLUMNS), recent, ["metric_date"])


def backfill_growth_metrics(target: DataFrame, fct_orders: DataFrame, fct_trips: DataFrame,
                            start: _dt.date | Column, end: _dt.date | Column) -> DataFrame:
    """Replace exactly the dates in [start, end] with a recomputation; keep all other rows.

    A date in the range with neither orders nor trips ends with no row, so a
    rerun never duplicates or leaves stale rows inside the range.
    """
    lo = start if isinstance(start, Column) else F.lit(start).cast("date")
    hi = end if isinstance(end, Column) else F.lit(end).cast("date")
    recomputed = marts.growth_metrics_daily(
        fct_orders.where(F.col("order_service_date").between(lo, hi)),
        fct_trips.where(F.col("trip_start_date").between(lo, hi)),
    ).select(*marts.GROWTH_METRIC_COLUMNS)
    kept = target.select(*marts.GROWTH_METRIC_COLUMNS).where(
        F.col("metric_date").isNull() | ~F.col("metric_date").between(lo, hi))
    return kept.unionByName(recomputed)


# ---------------------------------------------------------------- facts

def affected_keys(order_updates: DataFrame, trip_updates: DataFrame, old_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed order ids, changed or touched trip ids) implied by one batch of updates.

    A trip is touched when it changed itself or when an order on it changed,
    through the order's old or its new trip id.
    """
    order_ids = order_updates.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    old_trip_of_changed = old_orders.join(order_ids, "order_id", "left_semi").select("trip_id")
    trip_ids = (trip_updates.select("trip_id")
                .unionByName(order_updates.select("trip_id"))
                .unionByName(old_trip_of_changed)
                .where(F.col("trip_id").isNotNull()).distinct())
    return order_ids, trip_ids


def apply_order_changes(stored_fct_orders: DataFrame, current_orders: DataFrame, current_trips: DataFrame,
                        changed_order_ids: DataFrame, changed_trip_ids: DataFrame) -> DataFrame:
    """New fact rows for the changed orders and the orders on changed trips.

    Returns the rows that replace those orders in the stored fact; together with
    :func:`order_fact_rows_to_remove` they define the update.
    """
    touched = (current_orders.join(changed_order_ids, "order_id", "left_semi")
               .unionByName(current_orders.join(changed_trip_ids, "trip_id", "left_semi")
                            .join(changed_order_ids, "order_id", "left_anti")))
    return marts.fct_orders(touched, current_trips)


def order_fact_rows_to_keep(stored_fct_orders: DataFrame, changed_order_ids: DataFrame,
                            changed_trip_ids: DataFrame) -> DataFrame:
    """Stored fact rows untouched by the update."""
    return (stored_fct_orders.join(changed_order_ids, "order_id", "left_anti")
            .join(changed_trip_ids, "trip_id", "left_anti"))


def order_fact_rows_to_remove(stored_fct_orders: DataFrame, changed_order_ids: DataFrame,
                              changed_trip_ids: DataFrame) -> DataFrame:
    """Stored fact rows of changed orders or of orders on changed trips, from one scan of the fact."""
    marked = (stored_fct_orders
              .join(changed_order_ids.withColumn("_changed_order", F.lit(True)), "order_id", "left")
              .join(changed_trip_ids.withColumn("_changed_trip", F.lit(True)), "trip_id", "left"))
    return (marked.where(F.coalesce(F.col("_changed_order"), F.col("_changed_trip"), F.lit(False)))
            .select(*stored_fct_orders.columns))


def recompute_trip_facts(current_trips: DataFrame, current_orders: DataFrame, aeroplanes: DataFrame,
                         models: DataFrame, trip_ids: DataFrame) -> DataFrame:
    """Trip fact rows for ``trip_ids``, each recomputed from all of its current orders."""
    trips = current_trips.join(trip_ids, "trip_id", "left_semi")
    orders = current_orders.join(trip_ids, "trip_id", "left_semi")
    return marts.fct_trips(marts.trip_bookings(trips, orders, aeroplanes, models))


# ---------------------------------------------------------------- late changes

def late_change_backfill_dates(order_changes: DataFrame, trip_changes: DataFrame, stg_trips: DataFrame,
                               new_trip_dates: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Service dates touched by changes that arrived after the lookback window had passed them.

    A change is late for a date when ``date(_ingested_at UTC) - lookback_days``
    is after that date. Order changes touch the dates of their trip in the
    staged trips; trip changes touch their new start date and the trip's
    snapshot start dates. ``new_trip_dates`` carries each trip change's staged
    start date in column ``new_date`` next to ``trip_id`` and ``_ingested_at``.
    """
    trip_dates = stg_trips.where(F.col("trip_start_date").isNotNull()).select(
        "trip_id", "trip_start_date").distinct()
    order_touch = order_changes.select("trip_id", "_ingested_at").join(trip_dates, "trip_id").select(
        F.col("trip_start_date").alias("service_date"), "_ingested_at", F.lit(1).alias("is_order"))
    snapshot_dates = trip_dates.groupBy("trip_id").agg(F.collect_set("trip_start_date").alias("old_dates"))
    trip_touch = (new_trip_dates.join(snapshot_dates, "trip_id", "left")
                  .select("_ingested_at", F.explode(F.array_distinct(F.filter(
                      F.concat(F.array("new_date"), F.coalesce("old_dates", F.array().cast("array<date>"))),
                      lambda d: d.isNotNull()))).alias("service_date"))
                  .select("service_date", "_ingested_at", F.lit(0).alias("is_order")))
    touches = order_touch.unionByName(trip_touch)
    late = touches.where(F.date_sub(utc_date(F.col("_ingested_at")), lookback_days) > F.col("service_date"))
    return late.groupBy("service_date").agg(
        F.count_if(F.col("is_order") == 1).cast("bigint").alias("late_order_changes"),
        F.count_if(F.col("is_order") == 0).cast("bigint").alias("late_trip_changes"),
        F.max("_ingested_at").alias("newest_ingested_at"),
    )


def growth_metrics_incremental(target: DataFrame | None, fct_orders: DataFrame, fct_trips: DataFrame,
                               as_of: _dt.date | Column, lookback_days: int = 7) -> DataFrame:
    """The daily mart refreshed from ``as_of - lookback_days`` onward (see :func:`refresh_growth_metrics`)."""
    return refresh_growth_metrics(target, fct_orders, fct_trips, as_of, lookback_days)


def backfill_range(target: DataFrame, fct_orders: DataFrame, fct_trips: DataFrame,
                   start: _dt.date | Column, end: _dt.date | Column) -> DataFrame:
    """The daily mart with exactly [start, end] recomputed (see :func:`backfill_growth_metrics`)."""
    return backfill_growth_metrics(target, fct_orders, fct_trips, start, end)


def facts_incremental(stored_fct_orders: DataFrame, stored_fct_trips: DataFrame, snapshot_orders: DataFrame,
                      snapshot_trips: DataFrame, aeroplanes: DataFrame, models: DataFrame,
                      order_updates: DataFrame, trip_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both facts after a batch of staged order and trip updates, recomputing only what they touch.

    Returns ``(fct_orders, fct_trips)``: stored rows of untouched orders and
    trips unchanged, plus recomputed rows for changed orders, orders on changed
    trips, and every trip that gained, lost or changed an order. To write only
    the affected date partitions, use
    :class:`skyledger.operators.factstore.PartitionedFactStore`.
    """
    current_orders = merge_upsert(snapshot_orders, order_updates, ["order_id"])
    current_trips = merge_upsert(snapshot_trips, trip_updates, ["trip_id"])
    order_ids, trip_ids = affected_keys(order_updates, trip_updates, snapshot_orders)
    changed_trips = trip_updates.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    orders = order_fact_rows_to_keep(stored_fct_orders, order_ids, changed_trips).unionByName(
        apply_order_changes(stored_fct_orders, current_orders, current_trips, order_ids, changed_trips)
        .select(*stored_fct_orders.columns))
    trips = stored_fct_trips.join(trip_ids, "trip_id", "left_anti").unionByName(
        recompute_trip_facts(current_trips, current_orders, aeroplanes, models, trip_ids)
        .select(*stored_fct_trips.columns))
    return orders, trips
