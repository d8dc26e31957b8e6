"""The named-dimension entry point and the combined anomaly detector."""

from __future__ import annotations

import pytest

from skyledger.operators import metrics, quality
from skyledger.plans import jobs


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs.star_from_folder(spark, sf001)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_metrics_by_dimension_matches_the_specific_metrics(star):
    assert _rows(metrics.metrics_by_dimension(star.fct_orders, "route")) == \
        _rows(metrics.metrics_by_route(star.fct_orders))
    assert _rows(metrics.metrics_by_dimension(star.fct_orders, "customer_segment", dim_customer=star.dim_customer)) \
        == _rows(metrics.metrics_by_customer_segment(star.fct_orders, star.dim_customer))
    by_date = metrics.metrics_by_dimension(star.fct_orders, "date")
    assert by_date.count() == star.fct_orders.select("order_service_date").distinct().count()
    with pytest.raises(ValueError):
        metrics.metrics_by_dimension(star.fct_orders, "aircraft_size")
    with pytest.raises(ValueError):
        metrics.metrics_by_dimension(star.fct_orders, "weather")


def test_detect_anomalies_returns_both_alert_kinds(star):
    found = quality.detect_anomalies(star.growth_metrics_daily)
    assert set(found) == {"volume_drop", "metric_range"}
    assert _rows(found["volume_drop"]) == _rows(quality.volume_drop_alerts(star.growth_metrics_daily))
