"""Next-hour price spike prediction. Thin books with high price dispersion are at risk."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from bookwatch.books import current_books
from bookwatch.functions.clock import hour_start
from bookwatch.functions.stats import total
from bookwatch.learning.history import TRAINING_END, make_examples
from bookwatch.operators.ordered import with_preceding_aggregates
from bookwatch.plans.facts import resample_hourly
from bookwatch.plans.trends import SPIKE, SpikeRule
from bookwatch.registry import query

FEATURES = (
    "price_vs_day",
    "price_vs_all_past",
    "price_swing",
    "supply_vs_last_hour",
    "supply_vs_day",
    "book_spread",
    "book_depth",
    "book_thinness",
)

TOLERANCE = 1e-7
MAX_STEPS = 10_000
"""Iteration limit. Training raises an error if it has not converged to `TOLERANCE` by then."""

log = logging.getLogger(__name__)


def estimate_spike_risk(
    hours: DataFrame, training_end: datetime = TRAINING_END, rule: SpikeRule = SPIKE
) -> DataFrame:
    """Return the predicted spike `risk` and actual outcome per hour, from `training_end` onward."""
    spiked = rule.is_high(col("later_price"), col("price"))
    train_df, test_df = make_examples(hours, FEATURES, 1, training_end)
    train_df = train_df.select("features", spiked.cast("double").alias("label"))
    base_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        model = LogisticRegression(
            regParam=0.001, tol=TOLERANCE, maxIter=MAX_STEPS
        ).fit(train_df)
        if model.summary.totalIterations >= MAX_STEPS:
            raise RuntimeError(
                f"The spike risk model did not converge in {MAX_STEPS} steps."
            )
        predictions = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        predictions = test_df.withColumn("risk", lit(base_rate))
    return predictions.select(
        "item_id",
        hour_start("hour").alias("snapshot_hour"),
        "risk",
        spiked.alias("spiked"),
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute `auc`, the probability that a spike hour scores higher than a non-spike hour.

    Scores are ranked exactly, block by block. Ties count as 0.5.
    """
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("spiked").alias("spikes"), count_if(~col("spiked")).alias("calm")
    )
    ranked = with_preceding_aggregates(
        counts_by_risk, [], ["risk"], {"calmer": (F.sum, col("calm"))}
    )
    return ranked.withColumn("outranked", expr("coalesce(calmer, 0) + calm / 2")).agg(
        total(expr("spikes + calm")).alias("rows_scored"),
        expr(
            "try_divide(sum(spikes * outranked), double(sum(spikes)) * sum(calm))"
        ).alias("auc"),
    )


@query
def spike_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each item's probability of a 25% next-hour price spike over the holdout period."""
    predictions = estimate_spike_risk(resample_hourly(current_books(spark, folder)))
    log.info(
        "On %d hours the area under the ROC curve is %s.",
        *area_under_roc(predictions).first(),
    )
    return predictions
