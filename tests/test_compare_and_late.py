"""Build diffs, late-change dates and the daily run's gate, against brute-force definitions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.plans import jobs
from skyledger.sources.storage import read_latest
from tests.fixtures import edge_tables, write_tables

UTC = dt.timezone.utc


def test_late_change_backfill_dates_brute_force(spark, sf001):
    got = {r.service_date: (r.late_order_changes, r.late_trip_changes) for r in
           jobs.late_change_backfill_dates(spark, sf001).collect()}
    raw = jobs.RawTables(spark, sf001)
    trip_dates = defaultdict(set)
    for r in raw.trips.select("trip_id", "start_timestamp").collect():
        if r.start_timestamp is not None:
            trip_dates[r.trip_id].add(r.start_timestamp.date())

    def ingest_day(ts):
        return ts.astimezone(UTC).date() if ts.tzinfo else ts.date()

    want = defaultdict(lambda: [0, 0])
    for r in raw.order_changes.select("trip_id", "_ingested_at").collect():
        for d in trip_dates.get(r.trip_id, ()):
            if ingest_day(r._ingested_at) - dt.timedelta(days=7) > d:
                want[d][0] += 1
    for r in raw.trip_changes.select("trip_id", "start_timestamp", "_ingested_at").collect():
        touched = set(trip_dates.get(r.trip_id, ()))
        if r.start_timestamp is not None:
            touched.add(r.start_timestamp.date())
        for d in touched:
            if ingest_day(r._ingested_at) - dt.timedelta(days=7) > d:
                want[d][1] += 1
    assert got == {d: tuple(v) for d, v in want.items()}


def test_daily_run_stops_on_a_rejected_batch(spark, scratch):
    tables = edge_tables(spark)
    stamp = dt.datetime(2024, 8, 11, tzinfo=UTC)
    changes = tables["seat_orders"].limit(2).withColumn("_ingested_at", F.lit(stamp))
    # The batch stores trip_id as text: a changed type that the contract rejects.
    tables["order_changes"] = changes.withColumn("trip_id", F.col("trip_id").cast("string"))
    tables["trip_changes"] = tables["trips"].limit(0)
    folder = write_tables(tables, f"{scratch}/raw")
    root = f"{scratch}/work"
    with pytest.raises(quality.BatchRejectedError):
        jobs.daily_run(spark, folder, root, dt.date(2024, 8, 11), "run-1", stamp)
    import os
    assert not os.path.exists(f"{root}/runs")
    # The gate's findings are stored, and a run with a corrected batch may start.
    assert read_latest(spark, f"{root}/reports", "gate_order_changes").where("verdict = 'fail'").count()
    assert jobs.claim_run(spark, root, "run-2")


def test_daily_run_on_edge_tables(spark, scratch):
    tables = edge_tables(spark)
    stamp = dt.datetime(2024, 8, 11, tzinfo=UTC)
    tables["order_changes"] = tables["seat_orders"].where("order_id = 100").withColumn(
        "status", F.lit("Cancelled")).withColumn("_ingested_at", F.lit(stamp))
    tables["trip_changes"] = tables["trips"].limit(0)
    folder = write_tables(tables, f"{scratch}/raw")
    report = jobs.daily_run(spark, folder, f"{scratch}/work", dt.date(2024, 8, 11), "run-1", stamp).collect()
    assert len(report) == 46
    again = jobs.daily_run(spark, folder, f"{scratch}/work", dt.date(2024, 8, 11), "run-1", stamp).collect()
    assert sorted(map(str, again)) == sorted(map(str, report))
