"""Evaluation of the trained models against naive baselines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bookwatch.books import current_books
from bookwatch.learning.forecast import forecast_errors, forecast_prices
from bookwatch.learning.history import TRAINING_END
from bookwatch.learning.spike_risk import area_under_roc, estimate_spike_risk
from bookwatch.plans.facts import resample_hourly
from bookwatch.registry import query
from bookwatch.sources.scratch import checkpoint


def score_models(hours: DataFrame, training_end: datetime = TRAINING_END) -> DataFrame:
    """Score each model against its naive baseline on the hours from `training_end` onward."""
    hours = checkpoint(
        hours.select("item_id", "hour", "price", "supply", "listings", "cv")
    )
    forecast_metrics = forecast_errors(forecast_prices(hours, training_end)).selectExpr(
        "'price_forecast' as model",
        "'rms_log_error' as metric",
        "rows_scored",
        "forecast_error as score",
        "unchanged_error as baseline",
        "forecast_error < unchanged_error as beats_baseline",
    )
    risk_metrics = area_under_roc(estimate_spike_risk(hours, training_end)).selectExpr(
        "'spike_risk'", "'area_under_roc'", "rows_scored", "auc", "0.5d", "auc > 0.5"
    )
    return forecast_metrics.union(risk_metrics)


@query
def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the price forecast and spike risk models over the holdout period."""
    return score_models(resample_hourly(current_books(spark, folder)))
