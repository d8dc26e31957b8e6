"""Column functions: parsing, bands, distances and local-time conversion."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.functions.cleaning import local_to_instant, parse_decimal_text, parse_int_text
from skyledger.functions.measures import haversine_km, haversine_km_py, price_band, price_band_labels, size_band


def test_parse_decimal_text(spark):
    values = ["150", "149.90", " -20.00 ", "n/a", "", "1,234.50", "TBD", "1.234", "   ", None, "007.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(parse_decimal_text("v").alias("p")).collect()]
    assert got == [Decimal("150.00"), Decimal("149.90"), Decimal("-20.00"), None, None, None, None, None, None,
                   None, Decimal("7.50")]


def test_parse_int_text(spark):
    df = spark.createDataFrame([(v,) for v in ["9", " 12 ", "9.5", "x", None, "99999999999"]], "v string")
    assert [r.p for r in df.select(parse_int_text("v").alias("p")).collect()] == [9, 12, None, None, None, None]


def test_size_band_edges(spark):
    df = spark.createDataFrame([(s,) for s in [20, 21, 100, 101, 220, 221, None]], "s int")
    got = [r.b for r in df.select(size_band("s").alias("b")).collect()]
    assert got == ["Private jet", "Regional", "Regional", "Narrow-body", "Narrow-body", "Wide-body", "Wide-body"]


def test_price_bands(spark):
    assert [n for n, _ in price_band_labels([0, 100, 250, 500, 1000])] == [
        "<0", "[0,100)", "[100,250)", "[250,500)", "[500,1000)", ">=1000"]
    df = spark.createDataFrame([(Decimal(v) if v is not None else None,) for v in
                                ["-0.01", "0", "99.99", "100", "999.99", "1000", None]], "p decimal(18,2)")
    label, order = price_band("p")
    got = [(r.l, r.o) for r in df.select(label.alias("l"), order.alias("o")).collect()]
    assert got == [("<0", 0), ("[0,100)", 1), ("[0,100)", 1), ("[100,250)", 2), ("[500,1000)", 4),
                   (">=1000", 5), (None, None)]


def test_haversine_matches_python(spark):
    pts = [(38.3672, -38.6052, 30.2872, -72.7058), (0.0, 0.0, 0.0, 180.0), (10.0, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.k for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect()]
    for value, p in zip(got, pts):
        assert abs(value - haversine_km_py(*p)) < 1e-6


def test_local_to_instant_handles_gaps_and_overlaps(spark):
    rows = [(dt.datetime(2026, 3, 29, 3, 30), "Europe/Riga"),  # skipped hour: moves forward by the gap
            (dt.datetime(2026, 10, 25, 3, 30), "Europe/Riga"),  # repeated hour: earlier instant
            (dt.datetime(2026, 7, 1, 12, 0), "UTC"),
            (None, "UTC")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string")
    out = df.select(F.unix_seconds(local_to_instant(F.col("t"), F.col("z"))).alias("s")).collect()
    utc = dt.timezone.utc
    assert [r.s for r in out] == [
        int(dt.datetime(2026, 3, 29, 1, 30, tzinfo=utc).timestamp()),
        int(dt.datetime(2026, 10, 25, 0, 30, tzinfo=utc).timestamp()),
        int(dt.datetime(2026, 7, 1, 12, 0, tzinfo=utc).timestamp()),
        None,
    ]


def test_local_to_instant_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 12, 0), "Europe/Riga")], "t timestamp_ntz, z string")
    expr = F.unix_seconds(local_to_instant(F.col("t"), F.col("z"))).alias("s")
    before = df.select(expr).first().s
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(expr).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
