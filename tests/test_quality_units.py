"""Single checks, freshness grading, the schema gate and alerts on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import quality

UTC = dt.timezone.utc


def test_check_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    assert [(r.k, r.n_records) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]


def test_check_accepted_values_is_case_sensitive_and_passes_null(spark):
    df = spark.createDataFrame([("Company",), ("company",), ("Organization",), (None,), ("company",)], "t string")
    got = {(r.value, r.n_records) for r in quality.check_accepted_values(df, "t", quality.GROUP_TYPES).collect()}
    assert got == {("company", 2), ("Organization", 1)}


def test_row_checks(spark):
    df = spark.createDataFrame([(1, -1.0, 0.0), (2, 0.0, 1.0), (3, None, 1.5), (4, 2.0, -0.1)],
                               "id long, v double, r double")
    assert [r.id for r in quality.check_non_negative(df, "v").collect()] == [1]
    assert sorted(r.id for r in quality.check_unit_interval(df, "r").collect()) == [3, 4]
    assert [r.id for r in quality.check_not_null(df, "v").collect()] == [3]


def test_check_time_order(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, t(2024, 1, 1, 10), t(2024, 1, 1, 9)), (2, t(2024, 1, 1, 10), t(2024, 1, 1, 10)),
                                (3, None, t(2024, 1, 1))], "id long, s timestamp_ntz, e timestamp_ntz")
    assert [r.id for r in quality.check_time_order(df, "s", "e").collect()] == [1]


def test_check_relationships_skips_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 11)], "id long, fk long")
    parent = spark.createDataFrame([(10,)], "fk long")
    assert sorted(r.id for r in quality.check_relationships(child, "fk", parent, "fk").collect()) == [3, 4]


def test_freshness_grades(spark):
    as_of = dt.datetime(2026, 10, 3, 0, 0, tzinfo=UTC)
    schema = T.StructType([T.StructField("_ingested_at", T.TimestampType())])

    def landed(hours_ago):
        return spark.createDataFrame([(as_of - dt.timedelta(hours=hours_ago),)], schema)

    sources = {"h24": landed(24), "h25": landed(25), "h48": landed(48), "h49": landed(49), "future": landed(-2),
               "empty": spark.createDataFrame([], schema)}
    got = {r.source: (r.status, r.age_hours) for r in quality.source_freshness(sources, as_of).collect()}
    assert got["h24"] == ("pass", pytest.approx(24.0))
    assert got["h25"][0] == "warn" and got["h48"][0] == "warn" and got["h49"][0] == "error"
    assert got["future"] == ("pass", pytest.approx(-2.0))
    assert got["empty"] == ("error", None)


def _batch(spark, extra=None, drop=None, retype=None):
    rows = [(1, 5, 9, "10.00", "1A", "Booked", dt.datetime(2026, 10, 2, tzinfo=UTC)),
            (2, None, 9, " n/a ", "1B", "Booked", dt.datetime(2026, 10, 2, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, trip_id long, price_eur string, "
                                     "seat_no string, status string, _ingested_at timestamp")
    if extra:
        df = df.withColumn(extra, F.lit(None).cast("string"))
    if drop:
        df = df.drop(drop)
    if retype:
        df = df.withColumn(retype, F.col(retype).cast("string"))
    return df


def test_gate_findings(spark):
    ok = {r.column_name: (r.finding, r.uncastable_rows, r.verdict) for r in
          quality.validate_schema(_batch(spark, extra="promo_code")).collect()}
    assert ok["price_eur"] == ("ok", 1, "warn")
    assert ok["promo_code"] == ("added_nullable", 0, "warn")
    assert ok["order_id"] == ("ok", 0, "pass")
    missing = {r.column_name: r.finding for r in quality.validate_schema(_batch(spark, drop="seat_no")).collect()}
    assert missing["seat_no"] == "missing"
    changed = {r.column_name: (r.finding, r.verdict) for r in
               quality.validate_schema(_batch(spark, retype="trip_id")).collect()}
    assert changed["trip_id"] == ("type_changed", "fail")
    required = _batch(spark).withColumn("channel", F.lit("web"))
    req = {r.column_name: (r.finding, r.verdict) for r in quality.validate_schema(required).collect()}
    assert req["channel"] == ("added_required", "fail")


def test_volume_drop_alerts(spark):
    d = dt.date
    daily = spark.createDataFrame([(d(2024, 1, 1), 100), (d(2024, 1, 2), 70), (d(2024, 1, 3), 100),
                                   (d(2024, 1, 4), 69), (d(2024, 1, 6), 10), (None, 5)],
                                  "metric_date date, orders long")
    got = {(r.metric_date, r.orders, r.previous_orders) for r in quality.volume_drop_alerts(daily).collect()}
    assert got == {(d(2024, 1, 4), 69, 100), (d(2024, 1, 5), 0, 69)}


def test_metric_range_alerts_window(spark):
    d = dt.date
    rows = [(d(2024, 1, 1) + dt.timedelta(days=i), float(v), 0.1) for i, v in enumerate([5, 6, 7, 20])]
    rows.append((d(2024, 3, 1), 1.0, 0.5))
    daily = spark.createDataFrame(rows, "metric_date date, realized_revenue_eur double, cancellation_rate double")
    got = {(r.metric_date, r.metric) for r in quality.metric_range_alerts(daily).collect()}
    assert got == {(d(2024, 1, 2), "realized_revenue_eur"), (d(2024, 1, 3), "realized_revenue_eur"),
                   (d(2024, 1, 4), "realized_revenue_eur")}


def test_gate_added_column_declared_nullable_is_optional(spark):
    declared = _batch(spark).withColumn("channel", F.lit("web").cast("string"))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in declared.schema.fields])
    nullable = spark.createDataFrame(declared.rdd, schema)
    got = {r.column_name: r.finding for r in quality.validate_schema(nullable).collect()}
    assert got["channel"] == "added_nullable"


def test_gate_judges_every_part_file(spark, scratch):
    """Parts made up for the test: each differs from the first one in its own way."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from skyledger.sources.raw import stored_columns
    required = pa.schema([pa.field("order_id", pa.int64()), pa.field("trip_id", pa.int64()), pa.field("seat_no", pa.string()),
                          pa.field("channel", pa.string(), nullable=False), pa.field("agent", pa.string(), nullable=False)])
    parts = [
        pa.table({"order_id": [1], "trip_id": [1], "seat_no": ["1A"], "channel": ["web"], "agent": ["x"]}, schema=required),
        pa.table({"order_id": [2], "trip_id": ["2"], "channel": ["web"], "agent": ["x"], "note": ["late"]}).cast(
            pa.schema([pa.field("order_id", pa.int64()), pa.field("trip_id", pa.string()), required.field("channel"), pa.field("agent", pa.string()), pa.field("note", pa.string())])),
    ]
    for number, part in enumerate(parts):
        pq.write_table(part, f"{scratch}/part-{number}.parquet")
    contract = [quality.ColumnContract("order_id", T.LongType(), True), quality.ColumnContract("trip_id", T.LongType()),
                quality.ColumnContract("seat_no", T.StringType())]
    stored = stored_columns(spark, scratch, [c.name for c in contract])
    batch = spark.read.parquet(scratch)
    found = {r.column_name: (r.actual_type, r.finding, r.verdict) for r in quality.validate_schema(batch, contract, stored).collect()}
    assert found == {
        "order_id": ("bigint", "ok", "pass"), "trip_id": ("string", "type_changed", "fail"), "seat_no": (None, "missing", "fail"),
        "channel": ("string", "added_required", "fail"), "agent": ("string", "added_nullable", "warn"), "note": ("string", "added_nullable", "warn")}


def test_require_no_errors_names_the_failed_rules(spark):
    report = spark.createDataFrame([("t", "a", "unique", "error", 2, "fail"), ("t", "b", "time_order", "warn", 1, "warn")],
                                   quality.REPORT_SCHEMA)
    quality.require_no_errors(report.where("status = 'warn'"))
    with pytest.raises(quality.QualityGateError, match=r"t\.a unique"):
        quality.require_no_errors(report)
