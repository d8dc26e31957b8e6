"""MLlib models: held-out quality of the cancellation model and shape of the demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skyledger.operators import models
from skyledger.plans import jobs


def test_cancellation_model_beats_chance_on_held_out_orders(spark, sf001):
    star = jobs.star_from_folder(spark, sf001)
    features = models.cancellation_features(star.fct_orders, star.dim_aircraft, star.dim_customer)
    closed = features.where(F.col("order_status").isin("FINISHED", "CANCELLED"))
    train, test = closed.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_cancellation_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert auc > 0.55
    scored = models.score_cancellation_risk(model, features)
    assert scored.count() == features.where("order_status = 'BOOKED'").count()
    bad = scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count()
    assert bad == 0


def test_demand_forecast_horizon(spark, sf001):
    daily = jobs.star_from_folder(spark, sf001).growth_metrics_daily
    as_of = dt.date(2026, 10, 1)
    out = models.daily_demand_forecast(daily, as_of).collect()
    assert [r.forecast_date for r in out] == [as_of + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r.orders_forecast >= 0 and r.gross_booking_value_forecast_eur >= 0 for r in out)


def test_demand_forecast_uses_history_older_than_a_year(spark):
    as_of = dt.date(2026, 1, 1)
    recent = [(as_of - dt.timedelta(days=k), 100, 1000) for k in range(400)]
    older = [(as_of - dt.timedelta(days=k), 10, 100) for k in range(400, 800)]

    def forecast(rows):
        daily = spark.createDataFrame(rows, "metric_date date, orders long, gross_booking_value_eur long")
        return models.daily_demand_forecast(daily, as_of).first().orders_forecast

    assert abs(forecast(recent) - 100) < 1
    assert forecast(recent + older) > 110


def test_demand_forecast_reads_a_stored_history(spark, data_dir, monkeypatch):
    read = []
    monkeypatch.setattr(models, "daily_demand_forecast", lambda daily, as_of: read.extend(daily.inputFiles()) or daily)
    jobs.daily_demand_forecast(spark, f"{data_dir}/sf0.001")
    assert read and all("/history/" in path for path in read)
