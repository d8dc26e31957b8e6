"""UTC trip times and duration anomalies against a plain-Python conversion."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from skyledger.operators import geo
from skyledger.plans import jobs


def _to_utc(local: dt.datetime, zone: str) -> dt.datetime:
    # fold=0 takes the earlier instant in a repeated hour; a skipped hour is shifted forward.
    aware = local.replace(tzinfo=ZoneInfo(zone), fold=0)
    back = aware.astimezone(dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    if back != local:
        gap = aware.utcoffset() - local.replace(tzinfo=ZoneInfo(zone), fold=1).utcoffset()
        aware = (local + abs(gap)).replace(tzinfo=ZoneInfo(zone))
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_trip_times_utc_matches_zoneinfo(spark, sf001):
    trips = jobs.staged_from_folder(spark, sf001).trips
    cities = spark.read.parquet(f"{sf001}/cities.parquet")
    zones = {r.city: r.time_zone for r in cities.collect()}
    got = geo.trip_times_utc(trips, cities).collect()
    source = trips.select("trip_id", "origin_city", "destination_city", "start_at_local", "end_at_local").collect()
    assert len(got) == len(source)
    expected = {}
    for r in source:
        start = _to_utc(r.start_at_local, zones[r.origin_city]) if r.start_at_local and r.origin_city in zones else None
        end = (_to_utc(r.end_at_local, zones[r.destination_city])
               if r.end_at_local and r.destination_city in zones else None)
        expected.setdefault(r.trip_id, []).append((start, end))
    for r in got:
        start = r.start_at_utc.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.start_at_utc else None
        end = r.end_at_utc.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.end_at_utc else None
        assert (start, end) in expected[r.trip_id]
        if start and end:
            assert abs(r.duration_minutes - (end - start).total_seconds() / 60) < 1e-9


def test_duration_anomalies_are_the_implausible_trips(spark, sf001):
    trips = jobs.staged_from_folder(spark, sf001).trips
    cities = spark.read.parquet(f"{sf001}/cities.parquet")
    times = geo.trip_times_utc(trips, cities).collect()
    want = sorted(r.trip_id for r in times if r.duration_minutes is not None
                  and (r.duration_minutes <= 0 or r.duration_minutes > geo.MAX_FLIGHT_MINUTES))
    got = sorted(r.trip_id for r in geo.trip_duration_anomalies(trips, cities).collect())
    assert got == want
