"""Correlation and elasticity between each item's price and supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from bookwatch.books import current_books
from bookwatch.functions.money import to_gold_double
from bookwatch.functions.stats import (
    MIN_CORRELATION_POINTS,
    correlation,
    has_multiple_values,
)
from bookwatch.plans.facts import (
    resample_hourly,
    value_at_hour_offset,
    log_ratio,
    with_previous_hour,
)
from bookwatch.registry import query

MAX_LAG_HOURS = 6
MIN_FITTED_HOURS = 24


def correlate_price_and_supply(hourly_books: DataFrame) -> DataFrame:
    """Correlate price with supply per item, for both levels and hourly changes."""
    price_change = expr("price - previous_price")
    supply_change = expr("supply - previous_supply")
    return (
        with_previous_hour(hourly_books.filter("supply is not null"), "price", "supply")
        .groupBy("item_id")
        .agg(
            count("*").alias("hours"),
            correlation("price", "supply").alias("level_corr"),
            count(price_change).alias("changes"),
            correlation(price_change, supply_change).alias("change_corr"),
        )
    )


def correlate_with_lags(
    hourly_books: DataFrame, max_lag: int = MAX_LAG_HOURS
) -> DataFrame:
    """Correlate hourly log changes in price with lagged log changes in supply, per item and lag."""
    log_changes = with_previous_hour(hourly_books, "price", "supply").select(
        "item_id",
        "hour",
        log_ratio("price", "previous_price").alias("price_move"),
        log_ratio("supply", "previous_supply").alias("supply_move"),
    )
    lagged_changes = array(
        *[value_at_hour_offset("supply_move", -lag) for lag in range(max_lag + 1)]
    )
    return (
        log_changes.select(
            "item_id", "price_move", lagged_changes.alias("earlier_moves")
        )
        .selectExpr("*", "posexplode(earlier_moves) as (lag_hours, supply_move)")
        .filter("price_move is not null and supply_move is not null")
        .groupBy("item_id", "lag_hours")
        .agg(
            count("*").alias("pairs"),
            correlation("price_move", "supply_move").alias("correlation"),
        )
        .filter(col("pairs") >= MIN_CORRELATION_POINTS)
    )


def fit_elasticity(
    hourly_books: DataFrame, min_hours: int = MIN_FITTED_HOURS
) -> DataFrame:
    """Fit ln(price in gold) = intercept + elasticity * ln(supply) per item by least squares."""
    log_values = hourly_books.filter("price > 0 and supply > 0").select(
        "item_id", ln(to_gold_double("price")).alias("y"), ln("supply").alias("x")
    )
    fits = log_values.groupBy("item_id").agg(
        count("*").alias("hours"),
        when(has_multiple_values("x"), regr_intercept("y", "x")).alias("intercept"),
        when(has_multiple_values("x"), regr_slope("y", "x")).alias("elasticity"),
        F.pow(correlation("x", "y"), 2).alias("r_squared"),
    )
    return fits.filter(col("hours") >= min_hours)


@query
def price_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each item's price-supply correlation, to show where low supply means high prices."""
    return correlate_price_and_supply(resample_hourly(current_books(spark, folder)))


@query
def lagged_supply_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Report lagged correlations, to show by how many hours supply changes lead price changes."""
    return correlate_with_lags(resample_hourly(current_books(spark, folder)))


@query
def price_supply_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's percentage change in price for a one percent increase in supply."""
    return fit_elasticity(resample_hourly(current_books(spark, folder)))
