"""Point-in-time features per item and hour, and a time-based train/test split.

Features are relative to each item's own recent history, so one model generalizes across price
levels and to new items. All features use trailing windows to avoid leaking future data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    stddev_samp,
)

from bookwatch.functions.clock import epoch_hour
from bookwatch.plans.facts import hour_range_window, value_at_hour_offset
from bookwatch.sources.scratch import checkpoint

TRAINING_END = datetime(2026, 7, 25, tzinfo=timezone.utc)

MAX_LOG_MOVE = 1.5
"""Log return cap. In a thin book an extreme price can pass the outlier filter and skew the fit."""


class TrainTestSplit(NamedTuple):
    """Rows of `item_id, hour, price, later_price, features`, split at the training cutoff."""

    training: DataFrame
    held_out: DataFrame


def clip_log_return(log_return: Column, limit: float = MAX_LOG_MOVE) -> Column:
    """Clip `log_return` to `[-limit, limit]`, replacing null with zero."""
    filled = coalesce(log_return, lit(0.0))
    return greatest(lit(-limit), least(filled, lit(limit)))


def _feature_columns() -> dict[str, Column]:
    price, supply = ln("price"), log1p("supply")
    day_window = hour_range_window(-23, 0)
    expanding_window = hour_range_window(Window.unboundedPreceding, 0)
    return {
        "price_vs_last_hour": clip_log_return(price - value_at_hour_offset(price, -1)),
        "price_vs_six_hours": clip_log_return(
            price - avg(price).over(hour_range_window(-5, 0))
        ),
        "price_vs_day": clip_log_return(price - avg(price).over(day_window)),
        "price_vs_all_past": clip_log_return(price - avg(price).over(expanding_window)),
        "price_swing": clip_log_return(stddev_samp(price).over(day_window)),
        "supply_vs_last_hour": clip_log_return(
            supply - value_at_hour_offset(supply, -1)
        ),
        "supply_vs_day": clip_log_return(supply - avg(supply).over(day_window)),
        "book_spread": clip_log_return(log1p("cv")),
        "book_depth": ln("listings"),
        "book_thinness": 1 / col("listings"),
    }


def make_examples(
    hours: DataFrame, features: Sequence[str], horizon: int, training_end: datetime
) -> TrainTestSplit:
    """Build examples pairing each positive hourly price with the price `horizon` hours later.

    Training rows require a non-null target price observed before `training_end`.
    """
    feature_cols = _feature_columns()
    examples = checkpoint(
        hours.select(
            "item_id",
            "hour",
            "price",
            value_at_hour_offset("price", horizon).alias("later_price"),
            array(*[feature_cols[name] for name in features]).alias("features"),
        )
        .filter("price > 0")
        .withColumn("features", array_to_vector("features"))
    )
    cutoff = epoch_hour(lit(training_end))
    return TrainTestSplit(
        training=examples.filter(
            (col("hour") + horizon < cutoff) & isnotnull("later_price")
        ),
        held_out=examples.filter(col("hour") >= cutoff),
    )
