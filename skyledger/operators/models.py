"""Learned models with Spark MLlib: cancellation risk and daily demand forecast.

Training and scoring run as distributed MLlib jobs on DataFrames; nothing is
collected to the driver except model coefficients.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import BOOKED, CANCELLED, FINISHED

RISK_CATEGORICAL = ("route_name", "aircraft_size_segment", "customer_segment")
RISK_NUMERIC = ("price_eur",)


def cancellation_features(fct_orders: DataFrame, dim_aircraft: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Order rows with route, aircraft size band, price and customer segment.

    Missing categories become the explicit level 'unknown'; a missing price
    becomes 0 with a flag, so every order can be scored.
    """
    bands = dim_aircraft.where(F.col("aircraft_id").isNotNull()).select(
        "aircraft_id", "aircraft_size_segment").dropDuplicates(["aircraft_id"])
    segments = dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_segment").dropDuplicates(["customer_id"])
    joined = fct_orders.join(bands, "aircraft_id", "left").join(segments, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id", "trip_id", "order_service_date", "order_status",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in RISK_CATEGORICAL],
        F.coalesce(F.col("price_eur").cast("double"), F.lit(0.0)).alias("price_eur"),
        F.col("price_eur").isNull().cast("double").alias("price_missing"),
        (F.col("order_status") == F.lit(CANCELLED)).cast("double").alias("label"),
    )


def _risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in RISK_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in RISK_CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in RISK_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in RISK_CATEGORICAL] + ["price_eur", "price_missing"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=indexers + [encoder, assembler, lr])


def fit_cancellation_model(features: DataFrame) -> PipelineModel:
    """Fit on closed orders: FINISHED (kept) against CANCELLED."""
    closed = features.where(F.col("order_status").isin(FINISHED, CANCELLED))
    return _risk_pipeline().fit(closed)


def score_cancellation_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of cancellation for each open (BOOKED) order."""
    open_orders = features.where(F.col("order_status") == F.lit(BOOKED))
    scored = model.transform(open_orders)
    return scored.select(
        "order_id", "customer_id", "trip_id", "order_service_date", *RISK_CATEGORICAL, "price_eur",
        vector_to_array("probability")[1].alias("cancel_probability"))


# ---------------------------------------------------------------- demand forecast

def _calendar_features(df: DataFrame, origin: _dt.date) -> DataFrame:
    t = F.datediff(F.col("metric_date"), F.lit(origin)).cast("double")
    dow = F.dayofweek("metric_date")
    cols = [t.alias("t")] + [(dow == d).cast("double").alias(f"dow_{d}") for d in range(2, 8)]
    return df.select("*", *cols)


FORECAST_FEATURES = ["t"] + [f"dow_{d}" for d in range(2, 8)]


def daily_demand_forecast(daily: DataFrame, as_of: _dt.date, horizon_days: int = 28) -> DataFrame:
    """Forecast orders and GBV for ``horizon_days`` after ``as_of``.

    A linear trend plus day-of-week effects is fitted with MLlib on all dates
    from the first in the mart to ``as_of`` (the mart has one row per date,
    missing dates count as zero demand). Forecasts are floored at zero.
    """
    start = daily.where(F.col("metric_date") <= F.lit(as_of)).agg(F.min("metric_date")).first()[0] or as_of
    spark = daily.sparkSession
    spine = spark.range((as_of - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("metric_date"))
    history = (spine.join(daily.where(F.col("metric_date").isNotNull())
                          .select("metric_date", "orders", "gross_booking_value_eur"), "metric_date", "left")
               .select("metric_date",
                       F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
                       F.coalesce("gross_booking_value_eur", F.lit(0)).cast("double").alias("gbv")))
    train = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(
        _calendar_features(history, start))
    future = spark.range(horizon_days).select(
        F.date_add(F.lit(as_of), F.col("id").cast("int") + 1).alias("metric_date"))
    future = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(
        _calendar_features(future, start))
    out = future.select("metric_date", "features")
    for target, name in (("orders", "orders_forecast"), ("gbv", "gross_booking_value_forecast_eur")):
        model = LinearRegression(featuresCol="features", labelCol=target, regParam=0.0).fit(train)
        out = model.transform(out).withColumn(name, F.greatest(F.col("prediction"), F.lit(0.0))).drop("prediction")
    return out.select(F.col("metric_date").alias("forecast_date"), "orders_forecast",
                      "gross_booking_value_forecast_eur")
