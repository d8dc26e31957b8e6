"""The history of each order's versions, and the orders that are not fit for the marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import BOOKED, CANCELLED, FINISHED
from skyledger.operators.staging import staged_columns


def order_version_history(snapshot_raw: DataFrame, changes_raw: DataFrame) -> DataFrame:
    """Every distinct version of each order with the time span in which it was the latest known.

    Versions that landed at the same instant all stay, with equal spans.
    """
    columns = [*staged_columns("stg_orders"), F.col("_ingested_at").alias("valid_from")]
    versions = snapshot_raw.select(*columns).unionByName(changes_raw.select(*columns)).distinct()
    later = (Window.partitionBy("order_id").orderBy(F.unix_micros("valid_from").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    return versions.withColumn("valid_to", F.min("valid_from").over(later)).withColumn(
        "is_current", F.col("valid_to").isNull())


def split_orders(orders: DataFrame, customers: DataFrame, trips: DataFrame,
                 store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Staged orders that are fit for use, and the others with their ``reasons``, joined by commas.

    ``store`` may write the judged orders and read them back, so that both results come from one computation.
    """
    # Equal rows share their order id, so one shuffle serves both the distinct rows and the count per id.
    rows = orders.drop("transformed_at").repartition("order_id").distinct()
    rows = rows.withColumn("_versions", F.count("*").over(Window.partitionBy("order_id")))
    for parent, key in ((customers, "customer_id"), (trips, "trip_id")):
        known = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_known_{key}", F.lit(True))
        rows = rows.join(known, key, "left")

    reasons = {
        "duplicate_order_id": F.col("_versions") > 1,
        "missing_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_known_customer_id").isNull(),
        "missing_trip": F.col("trip_id").isNull(),
        "unknown_trip": F.col("trip_id").isNotNull() & F.col("_known_trip_id").isNull(),
        "missing_price": F.col("price_eur").isNull(),
        "negative_price": F.col("price_eur") < 0,
        "unknown_status": ~F.col("order_status").isin(FINISHED, BOOKED, CANCELLED),
    }
    named = F.concat_ws(",", *[F.when(holds, name) for name, holds in reasons.items()])
    columns = [name for name in orders.columns if name != "transformed_at"]
    judged = store(rows.select(*columns, named.alias("reasons")))
    return judged.where("reasons = ''").drop("reasons"), judged.where("reasons <> ''")
