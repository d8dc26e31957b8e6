"""Change feeds as streams: landing, current order state and daily order metrics.

Every stream reads new Parquet files of a change feed as they arrive, lands them
through the exactly-once file sink and keeps its progress in a checkpoint
folder, so a stopped query resumes where it left off. Current state is a query
over a stored snapshot and the landed changes that compares versions, so neither
batch boundaries nor the order of arrival matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import marts, staging
from skyledger.operators.incremental import latest_versions, merge_upsert
from skyledger.sources.raw import ORDER_EXTRACT_SCHEMA
from skyledger.sources.storage import is_file, latest_version, publish_version, read_latest


def change_stream(spark: SparkSession, location: str, schema: T.StructType, files_per_batch: int = 1_000) -> DataFrame:
    """Stream the Parquet files of a change feed.

    ``location`` may be a folder that receives new files or a single file; a
    single file is watched through its parent folder with a name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, location):
        parent, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(location)


def land_change_stream(stream: DataFrame, landing: str, checkpoint: str) -> None:
    """Append every streamed row unchanged to ``landing``; exactly once across restarts."""
    query = (stream.writeStream.format("parquet").option("path", landing)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def landed_summary(spark: SparkSession, landings: dict[str, str]) -> DataFrame:
    """Rows and newest ``_ingested_at`` per landed source (read through the sink's commit log)."""
    parts = [spark.read.parquet(path).agg(F.count("*").cast("bigint").alias("rows"),
                                          F.max("_ingested_at").alias("newest_ingested_at"))
             .select(F.lit(source).alias("source"), "rows", "newest_ingested_at")
             for source, path in landings.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- current orders

class CurrentOrders:
    """The current staged state of every order: a snapshot and the changes landed since, merged when read.

    Per order id the rows of the newest ``_ingested_at`` among all changes
    replace the snapshot's rows; different rows of one instant all stay. Changes
    without an order id are never applied, only counted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def initialise(self, snapshot_orders_raw: DataFrame) -> None:
        """Store the snapshot; does nothing when a stopped stream starts again."""
        if latest_version(self.spark, self.root, "snapshot") is None:
            publish_version(staging.stg_orders(snapshot_orders_raw), self.root, "snapshot")

    def follow(self, stream: DataFrame) -> None:
        """Land the changes that the stream has not delivered before."""
        land_change_stream(stream, f"{self.root}/changes", f"{self.root}/checkpoint")

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(ORDER_EXTRACT_SCHEMA).parquet(f"{self.root}/changes")

    def snapshot(self) -> DataFrame:
        return read_latest(self.spark, self.root, "snapshot")

    def changed(self) -> DataFrame:
        """The staged latest version of each changed order."""
        return staging.stg_orders(latest_versions(self._changes().where(F.col("order_id").isNotNull()), "order_id"))

    def read(self) -> DataFrame:
        return merge_upsert(self.snapshot(), self.changed(), ["order_id"])

    def rejected_rows(self) -> DataFrame:
        """One row: how many changes came without an order id."""
        return self._changes().agg(F.count_if(F.col("order_id").isNull()).alias("rejected"))


# ---------------------------------------------------------------- daily order metrics

DAILY_ORDER_METRIC_COLUMNS = (
    "order_service_date", "orders", "active_customers", "gross_booking_value_eur", "realized_revenue_eur",
    "cancelled_orders", "cancellation_rate",
)
CUSTOMER_DAY = ("order_service_date", "customer_id")
ADDITIVE = {"orders": "bigint", "gross_booking_value_eur": "decimal(28,2)", "realized_revenue_eur": "decimal(28,2)",
            "is_cancelled": "bigint"}


def _customer_day_totals(rows: DataFrame) -> DataFrame:
    """Sums of the additive measures per service date and customer; days that cancel out are left out."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in ADDITIVE.items()]
    return rows.groupBy(*CUSTOMER_DAY).agg(*sums).where(F.col("orders") != 0)


def _daily_totals(customer_days: DataFrame) -> DataFrame:
    totals = customer_days.groupBy("order_service_date").agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("active_customers"),
        F.sum("gross_booking_value_eur").cast("decimal(28,2)").alias("gross_booking_value_eur"),
        F.sum("realized_revenue_eur").cast("decimal(28,2)").alias("realized_revenue_eur"),
        F.sum("is_cancelled").alias("cancelled_orders"),
    )
    return totals.withColumn("cancellation_rate", F.col("cancelled_orders") / F.col("orders")).select(
        *DAILY_ORDER_METRIC_COLUMNS)


class DailyOrderMetrics:
    """Daily order totals kept current as order changes stream in.

    The snapshot's totals per service date and customer are stored once. To them comes what the changed
    orders contribute now, and from them goes what these contributed before, so an order moves from
    its old date to its new one and no other order is summed again. No change is dropped, however
    old its date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.orders = CurrentOrders(spark, f"{root}/orders")

    def _contributions(self, orders: DataFrame, sign: int) -> DataFrame:
        fct = marts.fct_orders(orders, read_latest(self.spark, self.root, "trips")).withColumn("orders", F.lit(1))
        return fct.select(*CUSTOMER_DAY, *[(F.col(name) * sign).cast(kind).alias(name)
                                           for name, kind in ADDITIVE.items()])

    def initialise(self, snapshot_orders_raw: DataFrame, trips: DataFrame) -> None:
        """Store the snapshot's totals and the staged trips; does nothing when a stopped stream starts again."""
        if latest_version(self.spark, self.root, "trips") is None:
            publish_version(trips, self.root, "trips")
        self.orders.initialise(snapshot_orders_raw)
        if latest_version(self.spark, self.root, "customer_days") is None:
            publish_version(_customer_day_totals(self._contributions(self.orders.snapshot(), 1)), self.root,
                            "customer_days")

    def follow(self, stream: DataFrame) -> None:
        self.orders.follow(stream)

    def read(self) -> DataFrame:
        changed = self.orders.changed()
        before = self.orders.snapshot().join(changed.select("order_id").distinct(), "order_id", "left_semi")
        stored = read_latest(self.spark, self.root, "customer_days")
        return _daily_totals(_customer_day_totals(stored.unionByName(self._contributions(before, -1)).unionByName(
            self._contributions(changed, 1))))


# Reference SQL (DuckDB): rows and newest landing per change feed.
STREAM_LAND_CHANGE_FEEDS_SQL = """
SELECT 'order_changes' AS source, CAST(count(*) AS BIGINT) AS rows, max(_ingested_at) AS newest_ingested_at
FROM order_changes
UNION ALL
SELECT 'trip_changes', CAST(count(*) AS BIGINT), max(_ingested_at) FROM trip_changes"""
