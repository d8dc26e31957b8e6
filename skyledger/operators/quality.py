"""Data-quality checks, the declared rule suite, freshness, the schema gate and alerts.

Each ``check_*`` returns the offending rows of one rule as a DataFrame. The
suite evaluates many rules at once: row-level rules of a table share a single
aggregate pass (``count_if`` per rule), key rules add one grouped count or one
anti join each, and everything is unioned into one small report.
"""

from __future__ import annotations

import decimal
import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.cleaning import DECIMAL_TEXT_PATTERN
from skyledger.sources.raw import StoredColumn

ERROR = "error"
WARN = "warn"


# ---------------------------------------------------------------- single checks

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count("*").alias("n_records")).where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (case-sensitive), with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``."""
    keys = parent.select(F.col(field_name).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def check_time_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start; equal times and NULLs pass."""
    return df.where(F.col(end) < F.col(start))


def check_unit_interval(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` lies outside [0, 1]; both ends and NULL pass."""
    return df.where((F.col(column) < 0) | (F.col(column) > 1))


# ---------------------------------------------------------------- the rule suite

@dataclass(frozen=True)
class Rule:
    """One declared rule: a check kind on a table column, with a severity."""

    table: str
    column: str
    rule: str
    severity: str = ERROR
    params: Mapping[str, object] = field(default_factory=dict)


def key_rules(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, "not_null"), Rule(table, column, "unique")]


ORDER_STATUSES = ("FINISHED", "BOOKED", "CANCELLED")
GROUP_TYPES = ("Company", "Private Group", "Organisation")

DECLARED_RULES: tuple[Rule, ...] = tuple(
    key_rules("stg_customers", "customer_id")
    + key_rules("stg_customer_groups", "customer_group_id")
    + [Rule("stg_customer_groups", "customer_group_type", "accepted_values", params={"values": GROUP_TYPES})]
    + key_rules("stg_aeroplanes", "aircraft_id")
    + [Rule("stg_aeroplanes", "aircraft_model_key", "relationships",
            params={"to": "stg_aeroplane_models", "field": "aircraft_model_key"})]
    + key_rules("stg_aeroplane_models", "aircraft_model_key")
    + [Rule("stg_aeroplane_models", "max_seats", "not_null"),
       Rule("stg_aeroplane_models", "max_seats", "non_negative"),
       Rule("stg_aeroplane_models", "max_distance_km", "not_null"),
       Rule("stg_aeroplane_models", "max_distance_km", "non_negative")]
    + key_rules("stg_trips", "trip_id")
    + [Rule("stg_trips", "end_at_local", "time_order", WARN, params={"start": "start_at_local"}),
       Rule("stg_trips", "aircraft_id", "not_null"),
       Rule("stg_trips", "aircraft_id", "relationships", params={"to": "stg_aeroplanes", "field": "aircraft_id"})]
    + key_rules("stg_orders", "order_id")
    + [Rule("stg_orders", "customer_id", "not_null"),
       Rule("stg_orders", "customer_id", "relationships", params={"to": "stg_customers", "field": "customer_id"}),
       Rule("stg_orders", "trip_id", "not_null"),
       Rule("stg_orders", "trip_id", "relationships", params={"to": "stg_trips", "field": "trip_id"}),
       Rule("stg_orders", "price_eur", "not_null"),
       Rule("stg_orders", "price_eur", "non_negative"),
       Rule("stg_orders", "order_status", "accepted_values", params={"values": ORDER_STATUSES})]
    + key_rules("dim_customer", "customer_id")
    + key_rules("dim_aircraft", "aircraft_id")
    + [Rule("dim_aircraft", "max_seats", "not_null"), Rule("dim_aircraft", "max_seats", "non_negative")]
    + key_rules("dim_route", "route_id")
    + key_rules("fct_orders", "order_id")
    + [Rule("fct_orders", "price_eur", "not_null"), Rule("fct_orders", "price_eur", "non_negative")]
    + key_rules("fct_trips", "trip_id")
    + [Rule("fct_trips", "booked_occupancy_rate", "unit_interval", WARN)]
    + key_rules("growth_metrics_daily", "metric_date")
    + [Rule("growth_metrics_daily", "cancellation_rate", "unit_interval")]
)

ROW_RULES = ("not_null", "non_negative", "time_order", "unit_interval", "accepted_values")

REPORT_SCHEMA = "table_name string, column_name string, rule string, severity string, failures bigint, status string"


def _row_rule_failures(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return F.count_if(c.isNull())
    if rule.rule == "non_negative":
        return F.count_if(c < 0)
    if rule.rule == "time_order":
        return F.count_if(c < F.col(str(rule.params["start"])))
    if rule.rule == "unit_interval":
        return F.count_if((c < 0) | (c > 1))
    if rule.rule == "accepted_values":
        return F.count_distinct(F.when(~c.isin(*rule.params["values"]), c))
    raise ValueError(f"not a row rule: {rule.rule}")


def _labelled(df: DataFrame, rule: Rule) -> DataFrame:
    return df.select(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """One row per rule: table, column, rule, severity, failures and status ('pass', 'warn' or 'fail')."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [r for r in table_rules if r.rule in ROW_RULES]
        if row_rules:
            # All row-level rules of a table are answered by one scan.
            agg = df.agg(*[_row_rule_failures(r).alias(f"r{i}") for i, r in enumerate(row_rules)])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(i).alias("i"), F.col(f"r{i}").cast("bigint").alias("failures"))
                for i in range(len(row_rules))])).alias("s")).select("s.*")
            labels = df.sparkSession.createDataFrame(
                [(i, r.table, r.column, r.rule, r.severity) for i, r in enumerate(row_rules)],
                "i int, table_name string, column_name string, rule string, severity string")
            parts.append(F.broadcast(labels).join(stacked, "i").drop("i"))
        for rule in table_rules:
            if rule.rule == "unique":
                failures = check_unique(df, rule.column).agg(F.count("*").alias("failures"))
            elif rule.rule == "relationships":
                parent = tables[str(rule.params["to"])]
                failures = check_relationships(df.select(rule.column), rule.column, parent,
                                               str(rule.params["field"])).agg(F.count("*").alias("failures"))
            else:
                continue
            parts.append(_labelled(failures, rule))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == F.lit(WARN), F.lit("warn")).otherwise(F.lit("fail")))
    return report.withColumn("status", status)


class QualityGateError(RuntimeError):
    """An error-severity rule failed."""


def failed_error_rules(report_rows: Sequence) -> list[str]:
    return [f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['failures']})"
            for r in report_rows if r["status"] == "fail"]


def require_no_errors(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` naming the failed rules of error severity, if any."""
    failed = failed_error_rules(report.where(F.col("status") == "fail").collect())
    if failed:
        raise QualityGateError(", ".join(failed))


# ---------------------------------------------------------------- freshness

FRESH_WARN_HOURS = 24.0
FRESH_ERROR_HOURS = 48.0


def source_freshness(sources: Mapping[str, DataFrame], as_of: _dt.datetime | Column,
                     warn_after_hours: float = FRESH_WARN_HOURS,
                     error_after_hours: float = FRESH_ERROR_HOURS) -> DataFrame:
    """Age of the newest ``_ingested_at`` per source, graded pass / warn / error (empty is error)."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast(T.TimestampType())
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max("_ingested_at").alias("newest_ingested_at"))
                     .select(F.lit(name).alias("source"), "newest_ingested_at"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    age = ((F.unix_micros(as_of_col) - F.unix_micros(F.col("newest_ingested_at"))) / F.lit(3.6e9)).cast("double")
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull(), F.lit("error"))
              .when(F.col("age_hours") <= warn_after_hours, F.lit("pass"))
              .when(F.col("age_hours") <= error_after_hours, F.lit("warn"))
              .otherwise(F.lit("error")))
    return out.select("source", "newest_ingested_at", "age_hours", status.alias("status"))


# ---------------------------------------------------------------- schema gate

@dataclass(frozen=True)
class ColumnContract:
    name: str
    data_type: T.DataType
    required: bool = False
    text_pattern: str | None = None


ORDER_BATCH_CONTRACT: tuple[ColumnContract, ...] = (
    ColumnContract("order_id", T.LongType(), required=True),
    ColumnContract("customer_id", T.LongType()),
    ColumnContract("trip_id", T.LongType()),
    ColumnContract("price_eur", T.StringType(), text_pattern=DECIMAL_TEXT_PATTERN),
    ColumnContract("seat_no", T.StringType()),
    ColumnContract("status", T.StringType()),
    ColumnContract("_ingested_at", T.TimestampType(), required=True),
)


def _delivered_types(schema: T.StructType, contract: Sequence[ColumnContract],
                     stored: Sequence[StoredColumn] | None) -> tuple[dict[str, str], dict[str, str | None]]:
    """The type of each delivered column, and a finding for each added one; None if its values must tell.

    Of several types the one that breaks the contract counts. A column missing in any file has no type.
    """
    declared = {c.name: c.data_type.simpleString() for c in contract}
    if stored is None:
        # A column that the batch declares nullable is an optional addition whatever its data holds.
        return ({f.name: f.dataType.simpleString() for f in schema.fields},
                {f.name: "added_nullable" if f.nullable else None for f in schema.fields if f.name not in declared})
    variants: dict[str, list[StoredColumn]] = {}
    for column in stored:
        variants.setdefault(column.name, []).append(column)
    files = max((sum(v.files for v in found) for found in variants.values()), default=0)
    types = {name: min((v.type for v in found), key=lambda t: (t == declared.get(name), t))
             for name, found in variants.items() if all(v.type for v in found)}
    added = {name: "added_required" if all(v.required for v in found) and sum(v.files for v in found) == files else "added_nullable"
             for name, found in variants.items() if name not in declared}
    return types, added


def validate_schema(batch: DataFrame, contract: Sequence[ColumnContract] = ORDER_BATCH_CONTRACT,
                    stored: Sequence[StoredColumn] | None = None) -> DataFrame:
    """Per column of the contract or the batch: finding, uncastable rows and verdict.

    Findings: 'ok', 'added_nullable', 'added_required', 'missing', 'type_changed'.
    Verdict: 'fail' for missing, type_changed or added_required; 'warn' for
    added_nullable or uncastable values; else 'pass'. Data-dependent counts
    come from one aggregate pass over the batch.

    Spark takes a batch's columns from one of its files and reads them all as nullable. ``stored``
    tells how every delivered file stores its columns (see
    :func:`skyledger.sources.raw.stored_columns`, with the contract's names as ``expected``). A column is then missing or
    retyped if it is so in any file, added if any file has it, and required only if every file has
    it and declares it not nullable.
    """
    spark = batch.sparkSession
    actual_types, added_findings = _delivered_types(batch.schema, contract, stored)

    aggs = []
    for c in contract:
        if c.text_pattern and actual_types.get(c.name) == c.data_type.simpleString():
            text = F.trim(F.col(c.name))
            aggs.append(F.count_if(F.col(c.name).isNotNull() & ~text.rlike(c.text_pattern)).alias(f"u_{c.name}"))
    aggs += [F.count_if(F.col(name).isNull()).alias(f"n_{name}") for name, finding in added_findings.items() if finding is None]
    counts = batch.agg(*aggs) if aggs else None

    rows = []
    for c in contract:
        actual, expected = actual_types.get(c.name), c.data_type.simpleString()
        finding = "missing" if actual is None else "ok" if actual == expected else "type_changed"
        rows.append((c.name, expected, actual, finding, f"u_{c.name}" if (c.text_pattern and finding == "ok") else None, None))
    for name, finding in added_findings.items():
        rows.append((name, None, actual_types[name], finding, None, f"n_{name}"))
    spec = spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, "
                                       "finding string, uncastable_col string, null_col string")
    if counts is None:
        joined = spec.withColumn("uncastable_rows", F.lit(0).cast("bigint")).withColumn("null_rows", F.lit(None))
    else:
        # Turn the one-row counts into (name, value) pairs and attach them by name.
        pairs = counts.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(n) for n in counts.columns]),
            F.array(*[F.col(n).cast("bigint") for n in counts.columns]))).alias("k", "v"))
        joined = (spec.join(pairs.withColumnRenamed("k", "uncastable_col").withColumnRenamed("v", "uncastable_rows"),
                            "uncastable_col", "left")
                  .join(pairs.withColumnRenamed("k", "null_col").withColumnRenamed("v", "null_rows"),
                        "null_col", "left"))
    nullable_added = F.col("null_rows") > 0
    finding = F.coalesce(F.col("finding"), F.when(nullable_added, F.lit("added_nullable"))
                         .otherwise(F.lit("added_required")))
    with_finding = joined.withColumn("finding", finding).withColumn(
        "uncastable_rows", F.coalesce(F.col("uncastable_rows"), F.lit(0)).cast("bigint"))
    verdict = (F.when(F.col("finding").isin("missing", "type_changed", "added_required"), F.lit("fail"))
               .when((F.col("finding") == "added_nullable") | (F.col("uncastable_rows") > 0), F.lit("warn"))
               .otherwise(F.lit("pass")))
    return with_finding.select("column_name", "expected_type", "actual_type", "finding", "uncastable_rows",
                               verdict.alias("verdict"))


class BatchRejectedError(RuntimeError):
    """A landed batch failed its schema contract."""


# ---------------------------------------------------------------- alerts

def _day_shifted(df: DataFrame, days: int, date_col: str = "metric_date") -> DataFrame:
    return df.withColumn(date_col, F.date_add(F.col(date_col), days))


def volume_drop_alerts(daily: DataFrame, max_drop: float = 0.30) -> DataFrame:
    """Dates whose order count fell by more than ``max_drop`` from the previous calendar day.

    A calendar spine fills missing days with 0; the previous day comes from a
    one-day shifted equi-join, so no ordered window crosses the whole history.
    """
    dated = daily.where(F.col("metric_date").isNotNull()).groupBy("metric_date").agg(
        F.sum("orders").alias("orders"))
    bounds = dated.agg(F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi"))
    spine = bounds.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.col("hi"))).alias("metric_date"))
    prev = _day_shifted(dated, 1).withColumnRenamed("orders", "previous_orders")
    joined = spine.join(dated, "metric_date", "left").join(prev, "metric_date", "left").select(
        "metric_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("previous_orders", F.lit(0)).cast("bigint").alias("previous_orders"),
    )
    # A decimal keeps the threshold as it was written.
    keep = 1 - decimal.Decimal(str(max_drop))
    alert = (F.col("previous_orders") > 0) & (
        F.col("orders") < F.col("previous_orders") * F.lit(keep))
    return joined.where(alert).select(
        "metric_date", "orders", "previous_orders",
        (F.lit(1.0) - F.col("orders") / F.col("previous_orders")).cast("double").alias("drop_ratio"))


RANGE_METRICS = ("realized_revenue_eur", "cancellation_rate")


def metric_range_alerts(daily: DataFrame, metrics: Sequence[str] = RANGE_METRICS, days: int = 28) -> DataFrame:
    """Dates whose metric leaves the min-max range of the previous ``days`` days.

    Each earlier row is copied to the ``days`` dates whose window it belongs to,
    and the range is a grouped min/max per (date, metric): linear in the mart,
    distributed, and without an unpartitioned window.
    """
    dated = daily.where(F.col("metric_date").isNotNull())
    long = dated.select("metric_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")
    ).select("metric_date", "m.metric", "m.value")
    history = (long.withColumn("target_date", F.explode(F.sequence(
        F.date_add("metric_date", 1), F.date_add("metric_date", days))))
        .groupBy(F.col("target_date").alias("metric_date"), "metric")
        .agg(F.min("value").alias("range_min"), F.max("value").alias("range_max")))
    joined = long.join(history, ["metric_date", "metric"])
    out = joined.where((F.col("value") < F.col("range_min")) | (F.col("value") > F.col("range_max")))
    return out.select("metric_date", "metric", "value", "range_min", "range_max")


def detect_anomalies(daily: DataFrame, max_drop: float = 0.30, metrics: Sequence[str] = RANGE_METRICS,
                     days: int = 28) -> dict[str, DataFrame]:
    """Both alert kinds over the daily mart: volume drops and metrics leaving their recent range."""
    return {
        "volume_drop": volume_drop_alerts(daily, max_drop),
        "metric_range": metric_range_alerts(daily, metrics, days),
    }


_LANDED_SOURCES = ("seat_orders", "trips", "customer_accounts", "customer_groups", "aeroplanes", "aircraft_catalog",
                   "order_changes", "trip_changes")

CHECK_SOURCE_FRESHNESS_SQL = "WITH newest AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source, max(_ingested_at) AS newest_ingested_at FROM {t}" for t in _LANDED_SOURCES) + """),
as_of AS (SELECT max(newest_ingested_at) AS t FROM newest)
SELECT source, newest_ingested_at,
       (epoch((SELECT t FROM as_of)) - epoch(newest_ingested_at)) / 3600.0 AS age_hours,
       CASE WHEN newest_ingested_at IS NULL THEN 'error'
            WHEN (epoch((SELECT t FROM as_of)) - epoch(newest_ingested_at)) / 3600.0 <= 24 THEN 'pass'
            WHEN (epoch((SELECT t FROM as_of)) - epoch(newest_ingested_at)) / 3600.0 <= 48 THEN 'warn'
            ELSE 'error' END AS status
FROM newest"""


# Reference SQL (DuckDB) for the gate on the order change batch: the contract as
# rows, the stored columns from the catalogue, and the uncastable prices.
GATE_LANDED_BATCH_SQL = r"""
WITH contract(column_name, expected_type) AS (VALUES
    ('order_id', 'bigint'), ('customer_id', 'bigint'), ('trip_id', 'bigint'), ('price_eur', 'string'),
    ('seat_no', 'string'), ('status', 'string'), ('_ingested_at', 'timestamp')),
actual AS (
    SELECT column_name,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns WHERE table_name = 'order_changes'),
uncast AS (
    SELECT count(*) FILTER (WHERE price_eur IS NOT NULL
                            AND NOT regexp_full_match(trim(price_eur), '-?[0-9]+(\.[0-9]{1,2})?')) AS n
    FROM order_changes),
joined AS (
    SELECT coalesce(c.column_name, a.column_name) AS column_name, c.expected_type, a.actual_type,
           CASE WHEN a.column_name IS NULL THEN 'missing' WHEN c.column_name IS NULL THEN 'added_nullable'
                WHEN a.actual_type <> c.expected_type THEN 'type_changed' ELSE 'ok' END AS finding,
           CAST(CASE WHEN c.column_name = 'price_eur' AND a.actual_type = c.expected_type
                     THEN (SELECT n FROM uncast) ELSE 0 END AS BIGINT) AS uncastable_rows
    FROM contract c FULL OUTER JOIN actual a ON a.column_name = c.column_name)
SELECT column_name, expected_type, actual_type, finding, uncastable_rows,
       CASE WHEN finding IN ('missing', 'type_changed', 'added_required') THEN 'fail'
            WHEN finding = 'added_nullable' OR uncastable_rows > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM joined"""
