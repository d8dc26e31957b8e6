"""Upserts, latest versions and change feeds against brute-force recomputation."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators import incremental
from skyledger.plans import jobs
from tests.conftest import normalized_rows

UTC = dt.timezone.utc


def test_latest_versions_keeps_newest_and_drops_copies(spark):
    t1, t2 = dt.datetime(2026, 10, 2, tzinfo=UTC), dt.datetime(2026, 10, 3, tzinfo=UTC)
    changes = spark.createDataFrame([(1, "a", t1), (1, "b", t2), (1, "b", t2), (2, "c", t1), (None, "n", t1)],
                                    "k long, v string, _ingested_at timestamp")
    got = sorted((r.k, r.v) for r in incremental.latest_versions(changes, "k").collect() if r.k is not None)
    assert got == [(1, "b"), (2, "c")]
    assert incremental.latest_versions(changes, "k").where("k IS NULL").count() == 1


def test_merge_upsert_replaces_all_rows_of_a_key_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old"), (2, "keep"), (None, "null")], "k long, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "insert")], "k long, v string")
    merged = incremental.merge_upsert(target, updates, ["k"])
    got = sorted(((r.k is None, r.k or 0), r.v) for r in merged.collect())
    assert [v for _, v in got] == ["new", "keep", "insert", "null"]
    again = incremental.merge_upsert(merged, updates, ["k"])
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_conflicting_updates_are_rejected(spark):
    updates = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k long, v string")
    with pytest.raises(incremental.ConflictingUpdatesError):
        incremental.assert_no_conflicts(updates, "k")


def test_refresh_daily_metrics_matches_contract_definition(spark, sf001):
    got = jobs.refresh_daily_metrics_incremental(spark, sf001)
    target = jobs.star_from_folder(spark, sf001).growth_metrics_daily
    current = jobs.Star(jobs.current_staged(spark, sf001))
    want = incremental.refresh_growth_metrics(target, current.fct_orders, current.fct_trips,
                                              jobs.run_date_of(spark, sf001))
    columns = got.columns
    assert normalized_rows([r.asDict() for r in got.collect()], columns) == \
        normalized_rows([r.asDict() for r in want.collect()], columns)


def test_merge_upsert_orders_matches_definition(spark, sf001):
    got = jobs.merge_upsert_orders(spark, sf001)
    raw = jobs.RawTables(spark, sf001)
    current = incremental.current_rows(raw.seat_orders, raw.order_changes, "order_id")
    assert got.count() == current.count()
    changed = raw.order_changes.select("order_id").distinct()
    assert got.join(changed, "order_id", "left_semi").count() == \
        incremental.latest_versions(raw.order_changes, "order_id").count()


def test_facts_incremental_equals_rebuild(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    snapshot = jobs.staged_from_folder(spark, sf001)
    star = jobs.Star(snapshot)
    from skyledger.operators import staging
    order_updates = staging.stg_orders(incremental.latest_versions(raw.order_changes, "order_id"))
    trip_updates = staging.stg_trips(incremental.latest_versions(raw.trip_changes, "trip_id"))
    orders, trips = incremental.facts_incremental(
        star.fct_orders, star.fct_trips, snapshot.orders, snapshot.trips, snapshot.aeroplanes, snapshot.models,
        order_updates, trip_updates)
    rebuilt = jobs.Star(jobs.current_staged(spark, sf001))
    for got, want in ((orders, rebuilt.fct_orders), (trips, rebuilt.fct_trips)):
        cols = [c for c in want.columns if c != "transformed_at"]
        assert normalized_rows([r.asDict() for r in got.collect()], cols) == \
            normalized_rows([r.asDict() for r in want.collect()], cols)
