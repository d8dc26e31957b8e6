"""Streaming change feeds: batches, restarts and equality with the batch definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import incremental, staging
from skyledger.plans import jobs
from skyledger.sources.raw import ORDER_EXTRACT_SCHEMA
from skyledger.sources.storage import read_latest
from skyledger.streaming import feeds
from tests.conftest import normalized_rows

UTC = dt.timezone.utc


def _split_by_day(changes, folder, days):
    """Write change rows as one file per ingestion day, as a feed would deliver them."""
    for day in days:
        (changes.where(F.to_date(F.convert_timezone(None, F.lit("UTC"), "_ingested_at")) == F.lit(day))
         .coalesce(1).write.parquet(f"{folder}/{day.isoformat()}"))


def _days(changes):
    return sorted({r.d for r in changes.select(
        F.to_date(F.convert_timezone(None, F.lit("UTC"), "_ingested_at")).alias("d")).distinct().collect()})


def test_current_orders_stream_with_restart(spark, sf001, scratch):
    raw_orders = spark.read.parquet(f"{sf001}/seat_orders.parquet")
    changes = spark.read.parquet(f"{sf001}/order_changes.parquet")
    days = _days(changes)
    feed = f"{scratch}/feed"
    _split_by_day(changes, feed, days[: len(days) // 2])
    state = feeds.CurrentOrders(spark, f"{scratch}/state")
    state.initialise(raw_orders)
    state.follow(feeds.change_stream(spark, f"{feed}/*", ORDER_EXTRACT_SCHEMA))
    # More batches arrive after a stop; the query resumes from its checkpoint.
    _split_by_day(changes, feed, days[len(days) // 2:])
    state.follow(feeds.change_stream(spark, f"{feed}/*", ORDER_EXTRACT_SCHEMA))
    state.follow(feeds.change_stream(spark, f"{feed}/*", ORDER_EXTRACT_SCHEMA))

    want = incremental.merge_upsert(staging.stg_orders(raw_orders),
                                    staging.stg_orders(incremental.latest_versions(changes, "order_id")),
                                    ["order_id"]).drop("transformed_at")
    got = state.read().drop("transformed_at")
    cols = want.columns
    assert normalized_rows([r.asDict() for r in got.collect()], cols) == \
        normalized_rows([r.asDict() for r in want.collect()], cols)


def test_land_change_stream_exactly_once(spark, sf001, scratch):
    changes = spark.read.parquet(f"{sf001}/trip_changes.parquet")
    days = _days(changes)
    _split_by_day(changes, f"{scratch}/feed", days)
    stream = feeds.change_stream(spark, f"{scratch}/feed/*", ORDER_EXTRACT_SCHEMA.__class__(
        spark.read.parquet(f"{sf001}/trip_changes.parquet").schema.fields))
    feeds.land_change_stream(stream, f"{scratch}/landing", f"{scratch}/ckpt")
    feeds.land_change_stream(stream, f"{scratch}/landing", f"{scratch}/ckpt")
    landed = spark.read.parquet(f"{scratch}/landing")
    assert sorted(map(str, landed.collect())) == sorted(map(str, changes.collect()))


D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
TRIPS = "trip_id long, route_name string, aircraft_id long, trip_start_date date"


def _order(order_id, trip_id, status, hour, price="100.00", customer=7):
    return (order_id, customer, trip_id, price, "1A", status, dt.datetime(2025, 1, 1, hour, tzinfo=UTC))


def _batch(spark, *rows):
    return spark.createDataFrame(list(rows), "order_id long, customer_id long, trip_id long, price_eur string, "
                                             "seat_no string, status string, _ingested_at timestamp")


def _small_metrics(spark, root):
    metrics = feeds.DailyOrderMetrics(spark, root)
    trips = spark.createDataFrame([(1, "A-B", 1, D1), (2, "A-B", 1, D2)], TRIPS)
    metrics.initialise(_batch(spark, _order(1, 1, "Booked", 0), _order(2, 1, "Booked", 0, customer=8)), trips)
    return metrics


def _per_day(metrics):
    return {r.order_service_date: (r.orders, r.active_customers, float(r.gross_booking_value_eur), r.cancelled_orders)
            for r in metrics.read().collect()}


def _deliver(spark, state, feed, *rows):
    """Deliver each row in a file and micro-batch of its own."""
    for row in rows:
        _batch(spark, row).coalesce(1).write.mode("append").parquet(feed)
    state.follow(feeds.change_stream(spark, feed, ORDER_EXTRACT_SCHEMA, files_per_batch=1))


def test_order_of_arrival_does_not_matter(spark, scratch):
    older, newer = _order(1, 1, "Finished", 2), _order(1, 2, "Cancelled", 3)
    tied = _order(1, 2, "Finished", 3, price="50.00")
    keyless = _order(None, 1, "Booked", 4)
    for n, batches in enumerate(([older, newer, tied, keyless], [keyless, tied, newer, older], [newer, older, tied, newer])):
        metrics = _small_metrics(spark, f"{scratch}/{n}")
        _deliver(spark, metrics, f"{scratch}/feed{n}", *batches)
        current = sorted((r.order_id, r.trip_id, r.order_status) for r in metrics.orders.read().collect())
        assert current == [(1, 2, "CANCELLED"), (1, 2, "FINISHED"), (2, 1, "BOOKED")]
        days = _per_day(metrics)
        assert days[D1] == (1, 1, 100.0, 0)
        assert days[D2][:2] == (2, 1) and days[D2][3] == 1
        assert metrics.orders.rejected_rows().first()[0] == (keyless in batches)


def test_a_stopped_stream_goes_on(spark, scratch):
    feed = f"{scratch}/feed"
    metrics = _small_metrics(spark, f"{scratch}/state")
    _deliver(spark, metrics, feed, _order(1, 2, "Booked", 2, price="70.00"))
    resumed = _small_metrics(spark, f"{scratch}/state")
    assert _per_day(resumed) == {D1: (1, 1, 100.0, 0), D2: (1, 1, 70.0, 0)}
    _deliver(spark, resumed, feed, *[_order(1, 1 + n % 2, "Booked", 3 + n, price=f"{n}0.00") for n in range(5)])
    _deliver(spark, resumed, feed)
    assert _per_day(resumed) == {D1: (2, 2, 140.0, 0)}


def test_rejected_changes_are_counted_across_runs(spark, scratch):
    # Made-up orders: two different changes and a later one name no order.
    snapshot = _batch(spark, _order(1, 1, "Booked", 0))
    snapshot.write.parquet(f"{scratch}/in/seat_orders.parquet")
    feed = f"{scratch}/in/order_changes.parquet"
    _batch(spark, _order(1, 2, "Booked", 1), _order(None, 1, "Booked", 1), _order(None, 2, "Booked", 2)).write.parquet(feed)
    for rejected, trip in ((2, 2), (3, 5)):
        orders = jobs.stream_current_orders(spark, f"{scratch}/in", f"{scratch}/state")
        assert [(r.order_id, r.trip_id) for r in orders.collect()] == [(1, trip)]
        assert read_latest(spark, f"{scratch}/state", "rejected").first().rejected == rejected
        _batch(spark, _order(1, 5, "Booked", 3), _order(None, 1, "Booked", 3)).write.mode("append").parquet(feed)
