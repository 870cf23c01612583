"""Price forecasting with a linear regression that learns the rate of mean reversion."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, sqrt

from bookwatch.books import current_books
from bookwatch.functions.clock import hour_start
from bookwatch.functions.money import to_gold, to_gold_double
from bookwatch.learning.history import (
    MAX_LOG_MOVE,
    TRAINING_END,
    clip_log_return,
    make_examples,
)
from bookwatch.plans.facts import resample_hourly, log_ratio
from bookwatch.registry import query

HORIZON_HOURS = 6

FEATURES = (
    "price_vs_last_hour",
    "price_vs_six_hours",
    "price_vs_day",
    "price_vs_all_past",
    "supply_vs_last_hour",
    "supply_vs_day",
)

log = logging.getLogger(__name__)


def forecast_prices(
    hours: DataFrame,
    training_end: datetime = TRAINING_END,
    horizon: int = HORIZON_HOURS,
    max_training_move: float = MAX_LOG_MOVE,
) -> DataFrame:
    """Return hourly forecast and actual prices `horizon` hours ahead, from `training_end` onward.

    Training labels (log returns) are clipped to +/- `max_training_move`. Forecasts are not clipped.
    """
    train_df, test_df = make_examples(hours, FEATURES, horizon, training_end)
    train_df = train_df.filter("later_price > 0").select(
        "features",
        clip_log_return(log_ratio("later_price", "price"), max_training_move).alias(
            "label"
        ),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = test_df.withColumn("prediction", lit(min_label or 0.0))
    else:
        model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        predictions = model.transform(test_df)
    return predictions.select(
        "item_id",
        hour_start("hour").alias("snapshot_hour"),
        to_gold("price").alias("price_gold"),
        (to_gold_double("price") * exp("prediction")).alias("forecast_gold"),
        to_gold("later_price").alias("actual_gold"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared log error of the forecasts and of a no-change baseline."""

    def rmsle(prediction_col: str) -> Column:
        log_error = log_ratio(
            col(prediction_col).cast("double"), col("actual_gold").cast("double")
        )
        return sqrt(avg(log_error**2))

    return forecasts.filter("actual_gold > 0").agg(
        count("*").alias("rows_scored"),
        rmsle("forecast_gold").alias("forecast_error"),
        rmsle("price_gold").alias("unchanged_error"),
    )


@query
def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each item's price six hours ahead over the holdout period."""
    forecasts = forecast_prices(resample_hourly(current_books(spark, folder)))
    errors = forecast_errors(forecasts).first()
    log.info("On %d hours the error is %s, against %s for an unchanged price.", *errors)
    return forecasts
