"""All models published by layer, for other jobs and sessions to find by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.staging import STAGED_COLUMNS, staged_sql
from skyledger.plans.inputs import RawTables, Staged, Star
from skyledger.sources.catalog import flatten_models
from skyledger.sources.raw import table_path
from skyledger.sources.sinks import publish_layer
from skyledger.sources.storage import publish_version, work_root

#: Models stored as tables, in the order in which they build on each other.
TABLE_MODELS = {
    "intermediate": ("customers_enriched", "trip_bookings"),
    "marts": ("dim_customer", "dim_aircraft", "dim_route", "fct_orders", "fct_trips", "growth_metrics_daily"),
}


def publish_warehouse_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish six staging views, two intermediate tables and six marts; count the rows of each.

    The views read the raw extracts in ``folder``. Each table is built once, from the published
    models before it, and replaces its earlier version. Files lie under ``root``, by default a
    folder ``warehouse`` in the session's work root.
    """
    root = root or f"{work_root(spark)}/warehouse"
    # The nested catalogue is flattened to files, as other sources come; a view then reads them.
    models = publish_version(flatten_models(RawTables(spark, folder).aircraft_catalog), f"{root}/raw", "aircraft_models")
    published = []
    for name, (source, _) in STAGED_COLUMNS.items():
        path = models if source == "aircraft_models" else table_path(folder, source)
        publish_layer(staged_sql(name, f"parquet.`{path}`"), name, "staging", spark, root)
        published.append(("staging", name, "view"))

    star = Star(Staged(**{attribute: spark.table(f"staging.{name}") for attribute, name in Staged.TABLE_NAMES.items()}))
    for layer, names in TABLE_MODELS.items():
        for name in names:
            # What builds on this model reads the published table.
            setattr(star, name, publish_layer(getattr(star, name), name, layer, spark, root))
            published.append((layer, name, "table"))
    counts = [
        spark.table(f"{layer}.{name}").agg(F.lit(layer).alias("schema_name"), F.lit(name).alias("model_name"), F.lit(kind).alias("materialized"), F.count("*").alias("row_count"))
        for layer, name, kind in published
    ]
    return reduce(DataFrame.unionByName, counts)
