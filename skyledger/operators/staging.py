"""Staging: clean and type each raw source, keeping every row.

Staging never filters or deduplicates: repeated rows and repeated keys are
kept so that the quality checks can report them. Each staged table gets
``transformed_at``, the run's timestamp. All expressions are built-in column
functions, so each staging step is a single codegen'd projection over a
pruned Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.cleaning import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN, run_timestamp


def _parsed(column: str, pattern: str, kind: str) -> str:
    """Text read as a number where it is one by ``pattern``, else NULL, whatever the session's ANSI setting."""
    return f"CASE WHEN TRIM({column}) RLIKE r'{pattern}' THEN TRY_CAST(TRIM({column}) AS {kind}) END"


#: Per staged table its raw source and its columns as Spark SQL, so that the same text defines DataFrames and stored views.
STAGED_COLUMNS: dict[str, tuple[str, dict[str, str]]] = {
    "stg_orders": ("seat_orders", {
        "order_id": "BIGINT(order_id)",
        "customer_id": "BIGINT(customer_id)",
        "trip_id": "BIGINT(trip_id)",
        "price_eur": _parsed("price_eur", DECIMAL_TEXT_PATTERN, "DECIMAL(18, 2)"),
        "seat_no": "UPPER(TRIM(seat_no))",
        "order_status": "UPPER(TRIM(status))",
    }),
    "stg_trips": ("trips", {
        "trip_id": "BIGINT(trip_id)",
        "origin_city": "TRIM(origin_city)",
        "destination_city": "TRIM(destination_city)",
        "route_name": "CONCAT(TRIM(origin_city), ' -> ', TRIM(destination_city))",
        "aircraft_id": "BIGINT(airplane_id)",
        "start_at_local": "CAST(start_timestamp AS TIMESTAMP_NTZ)",
        "end_at_local": "CAST(end_timestamp AS TIMESTAMP_NTZ)",
        "trip_start_date": "DATE(CAST(start_timestamp AS TIMESTAMP_NTZ))",
    }),
    "stg_customers": ("customer_accounts", {
        "customer_id": "BIGINT(customer_id)",
        "customer_name": "TRIM(name)",
        "customer_group_id": "BIGINT(customer_group_id)",
        "email": "LOWER(TRIM(email))",
        "phone_number": "TRIM(phone_number)",
    }),
    "stg_customer_groups": ("customer_groups", {
        "customer_group_id": "BIGINT(id)",
        "customer_group_type": "TRIM(type)",
        "customer_group_name": "TRIM(name)",
        "registry_number": "TRIM(registry_number)",
    }),
    "stg_aeroplanes": ("aeroplanes", {
        "aircraft_id": "BIGINT(airplane_id)",
        "manufacturer": "TRIM(manufacturer)",
        "aircraft_model": "TRIM(airplane_model)",
        "aircraft_model_key": "CONCAT(TRIM(manufacturer), '||', TRIM(airplane_model))",
    }),
    # The source is the flattened catalogue. Units stay as they are.
    "stg_aeroplane_models": ("aircraft_models", {
        "manufacturer": "TRIM(manufacturer)",
        "aircraft_model": "TRIM(aircraft_model)",
        "aircraft_model_key": "CONCAT(TRIM(manufacturer), '||', TRIM(aircraft_model))",
        "max_seats": _parsed("max_seats", INTEGER_TEXT_PATTERN, "INT"),
        "max_weight_kg": _parsed("max_weight", INTEGER_TEXT_PATTERN, "INT"),
        "max_distance_km": _parsed("max_distance", INTEGER_TEXT_PATTERN, "INT"),
        "engine_type": "TRIM(engine_type)",
    }),
}


def staged_columns(table: str) -> list[Column]:
    """The columns of a staged table but its run timestamp."""
    return [F.expr(sql).alias(name) for name, sql in STAGED_COLUMNS[table][1].items()]


def staged_sql(table: str, source: str) -> str:
    """A query that stages ``source`` whenever it is read, for a stored view."""
    columns = [f"{sql} AS {name}" for name, sql in STAGED_COLUMNS[table][1].items()]
    return f"SELECT {', '.join(columns)}, CURRENT_TIMESTAMP() AS transformed_at FROM {source}"


def _stage(raw: DataFrame, table: str, run_ts: _dt.datetime | None) -> DataFrame:
    return raw.select(*staged_columns(table), run_timestamp(run_ts).alias("transformed_at"))


def stg_orders(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Typed ids and price, trimmed upper-case seat and status; unreadable prices become NULL."""
    return _stage(raw, "stg_orders", run_ts)


def stg_trips(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Trimmed cities, directed route name, local times unchanged and the service date."""
    return _stage(raw, "stg_trips", run_ts)


def stg_customers(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Trimmed name and phone, trimmed lower-case email."""
    return _stage(raw, "stg_customers", run_ts)


def stg_customer_groups(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Trimmed type, name and registry number; case is left alone."""
    return _stage(raw, "stg_customer_groups", run_ts)


def stg_aeroplanes(raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Trimmed manufacturer and model and their joined model key."""
    return _stage(raw, "stg_aeroplanes", run_ts)


def stg_aeroplane_models(flat: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Models from the flattened catalogue: integer capacities (no unit conversion)."""
    return _stage(flat, "stg_aeroplane_models", run_ts)


def failed_casts(raw_text_cols: list[str], parsed_cols: list[str]) -> F.Column:
    """Aggregate: rows where some non-NULL text became NULL after parsing."""
    cond = None
    for raw_col, parsed in zip(raw_text_cols, parsed_cols):
        c = F.col(raw_col).isNotNull() & F.col(parsed).isNull()
        cond = c if cond is None else (cond | c)
    return F.count_if(cond)


# Reference SQL (DuckDB) for each staged table over views named as the raw
# tables. ``transformed_at`` is left out: it is the run's clock, not data.
STG_ORDERS_SQL = r"""
SELECT CAST(order_id AS BIGINT) AS order_id,
       CAST(customer_id AS BIGINT) AS customer_id,
       CAST(trip_id AS BIGINT) AS trip_id,
       CASE WHEN regexp_full_match(trim(price_eur), '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(trim(price_eur) AS DECIMAL(18,2)) END AS price_eur,
       upper(trim(seat_no)) AS seat_no,
       upper(trim(status)) AS order_status
FROM seat_orders
"""

STG_TRIPS_SQL = r"""
SELECT CAST(trip_id AS BIGINT) AS trip_id,
       trim(origin_city) AS origin_city,
       trim(destination_city) AS destination_city,
       trim(origin_city) || ' -> ' || trim(destination_city) AS route_name,
       CAST(airplane_id AS BIGINT) AS aircraft_id,
       start_timestamp AS start_at_local,
       end_timestamp AS end_at_local,
       CAST(start_timestamp AS DATE) AS trip_start_date
FROM trips
"""

STG_CUSTOMERS_SQL = r"""
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       trim(name) AS customer_name,
       CAST(customer_group_id AS BIGINT) AS customer_group_id,
       lower(trim(email)) AS email,
       trim(phone_number) AS phone_number
FROM customer_accounts
"""

STG_CUSTOMER_GROUPS_SQL = r"""
SELECT CAST(id AS BIGINT) AS customer_group_id,
       trim(type) AS customer_group_type,
       trim(name) AS customer_group_name,
       trim(registry_number) AS registry_number
FROM customer_groups
"""

STG_AEROPLANES_SQL = r"""
SELECT CAST(airplane_id AS BIGINT) AS aircraft_id,
       trim(manufacturer) AS manufacturer,
       trim(airplane_model) AS aircraft_model,
       trim(manufacturer) || '||' || trim(airplane_model) AS aircraft_model_key
FROM aeroplanes
"""
