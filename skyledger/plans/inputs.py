"""Lazy bundles of staged tables and star-schema tables over one folder of raw extracts."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import marts, staging
from skyledger.sources.catalog import flatten_models
from skyledger.sources.raw import read_table


@dataclass
class RawTables:
    """The raw extracts under ``folder``; each attribute is a lazy Parquet scan."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


@dataclass
class Staged:
    """The six staged tables."""

    orders: DataFrame
    trips: DataFrame
    customers: DataFrame
    groups: DataFrame
    aeroplanes: DataFrame
    models: DataFrame

    TABLE_NAMES = {
        "orders": "stg_orders",
        "trips": "stg_trips",
        "customers": "stg_customers",
        "groups": "stg_customer_groups",
        "aeroplanes": "stg_aeroplanes",
        "models": "stg_aeroplane_models",
    }

    @classmethod
    def from_raw(cls, raw: RawTables, run_ts: _dt.datetime | None = None,
                 orders_raw: DataFrame | None = None, trips_raw: DataFrame | None = None) -> Staged:
        return cls(
            orders=staging.stg_orders(orders_raw if orders_raw is not None else raw.seat_orders, run_ts),
            trips=staging.stg_trips(trips_raw if trips_raw is not None else raw.trips, run_ts),
            customers=staging.stg_customers(raw.customer_accounts, run_ts),
            groups=staging.stg_customer_groups(raw.customer_groups, run_ts),
            aeroplanes=staging.stg_aeroplanes(raw.aeroplanes, run_ts),
            models=staging.stg_aeroplane_models(flatten_models(raw.aircraft_catalog), run_ts),
        )

    def by_table_name(self) -> dict[str, DataFrame]:
        return {table: getattr(self, attr) for attr, table in self.TABLE_NAMES.items()}

    def replace(self, **tables: DataFrame) -> Staged:
        values = {attr: getattr(self, attr) for attr in self.TABLE_NAMES}
        values.update(tables)
        return Staged(**values)


class Star:
    """Dimensions, facts and the daily mart over a :class:`Staged` bundle, built lazily."""

    def __init__(self, staged: Staged):
        self.staged = staged

    @cached_property
    def customers_enriched(self) -> DataFrame:
        s = self.staged
        return marts.customers_enriched(s.customers, s.groups, s.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.customers_enriched)

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return marts.dim_aircraft(self.staged.aeroplanes, self.staged.models)

    @cached_property
    def dim_route(self) -> DataFrame:
        return marts.dim_route(self.staged.trips)

    @cached_property
    def trip_bookings(self) -> DataFrame:
        s = self.staged
        return marts.trip_bookings(s.trips, s.orders, s.aeroplanes, s.models)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return marts.fct_trips(self.trip_bookings)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.staged.orders, self.staged.trips)

    @cached_property
    def growth_metrics_daily(self) -> DataFrame:
        return marts.growth_metrics_daily(self.fct_orders, self.fct_trips)


def staged_from_folder(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None) -> Staged:
    return Staged.from_raw(RawTables(spark, folder), run_ts)


def star_from_folder(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None) -> Star:
    return Star(staged_from_folder(spark, folder, run_ts))
