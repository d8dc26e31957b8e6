"""The recommended session settings."""

from __future__ import annotations

from skyledger.session import RECOMMENDED_CONF


def test_recommended_settings_enable_adaptive_execution_and_utc():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


def test_session_carries_the_settings(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
