"""Versioned tables, immutable landing and the partitioned fact writer."""

from __future__ import annotations

import datetime as dt

from skyledger.plans import jobs
from skyledger.sources.storage import latest_version, publish_version, read_latest, table_versions


def _rows(df):
    return sorted(map(str, df.collect()))


def test_versions_are_immutable_and_latest_wins(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    p1 = publish_version(first, scratch, "t")
    p2 = publish_version(second, scratch, "t")
    assert table_versions(spark, scratch, "t") == [p1, p2]
    assert latest_version(spark, scratch, "t") == p2
    assert _rows(read_latest(spark, scratch, "t")) == _rows(second)
    assert _rows(spark.read.parquet(p1)) == _rows(first)


def test_daily_runs_are_exclusive_and_resumable(spark, scratch):
    import pytest

    from skyledger.plans.jobs import RunInProgressError, claim_run, finish_run, hold_run
    first = claim_run(spark, scratch, "day-1")
    with pytest.raises(RunInProgressError):
        claim_run(spark, scratch, "day-2")
    resumed = claim_run(spark, scratch, "day-1")
    for step in (hold_run, finish_run):  # the process that was replaced can go no further
        with pytest.raises(RunInProgressError):
            step(spark, scratch, first)
    finish_run(spark, scratch, resumed)
    # The refused run left no trace, so any run may start now.
    finish_run(spark, scratch, claim_run(spark, scratch, "day-3"))
    claim_run(spark, scratch, "day-2")


def test_extracts_land_under_the_date_and_run_given(spark, data_dir, scratch):
    day = dt.date(2026, 10, 5)
    for run_id, status in (("first", "landed"), ("first", "skipped"), ("second", "landed")):
        rows = jobs.land_raw_extracts(spark, f"{data_dir}/sf0.001", scratch, day, run_id).collect()
        assert len(rows) == 8 and {(r.ingestion_date, r.run_id, r.status) for r in rows} == {(day, run_id, status)}
