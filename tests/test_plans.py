"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from skyledger.operators import metrics
from skyledger.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs.star_from_folder(spark, sf001)


@pytest.mark.parametrize("name", ["fct_orders", "fct_trips", "dim_customer", "dim_aircraft", "dim_route",
                                  "growth_metrics_daily", "customers_enriched"])
def test_star_plans_stay_in_the_jvm(star, name):
    plan = plan_of(getattr(star, name))
    assert not [f for f in FORBIDDEN if f in plan]


def test_metric_plans_stay_in_the_jvm(star):
    for df in (metrics.metrics_by_customer_segment(star.fct_orders, star.dim_customer),
               metrics.metrics_by_status(star.fct_orders),
               metrics.rolling_7day_metrics(star.fct_orders),
               metrics.metrics_by_month_route_rollup(star.fct_orders)):
        plan = plan_of(df)
        assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(star):
    plan = plan_of(metrics.metrics_by_route(star.fct_orders))
    order_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "price_eur" in line]
    assert order_scans and all("_ingested_at" not in line and "seat_no" not in line for line in order_scans)
