"""Per-item asking price dispersion and price volatility over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, median, stddev_samp, when

from bookwatch.books import current_books
from bookwatch.functions.clock import utc_day
from bookwatch.functions.stats import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    round_to_four_places,
)
from bookwatch.operators.ordered import with_global_row_number
from bookwatch.plans.facts import (
    resample_hourly,
    log_ratio,
    deduplicate_item_names,
    with_item_names,
    with_previous_hour,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs

STABLE_CV_THRESHOLD = 0.1
VOLATILE_CV_THRESHOLD = 0.5


def rank_by_volatility(books: DataFrame) -> DataFrame:
    """Compute each item's mean, median and max `cv`, then rank by mean and band by median."""
    # Fixed-point sums are independent of row order, so equal means tie exactly.
    item_stats = (
        books.filter("cv is not null")
        .withColumn("steps", to_fixed_point(col("cv")))
        .groupBy("item_id")
        .agg(
            count("*").alias("snapshots"),
            (avg("steps") / FIXED_POINT_SCALE).alias("avg_cv"),
            (median("steps") / FIXED_POINT_SCALE).alias("median_cv"),
            (F.max("steps") / FIXED_POINT_SCALE).alias("max_cv"),
        )
    )
    band = (
        when(col("median_cv") < STABLE_CV_THRESHOLD, "stable")
        .when(col("median_cv") < VOLATILE_CV_THRESHOLD, "moderate")
        .otherwise("volatile")
    )
    return with_global_row_number(item_stats, [desc("avg_cv"), "item_id"]).withColumn(
        "band", band
    )


def compute_daily_volatility(hourly_books: DataFrame) -> DataFrame:
    """Compute mean `cv` and the standard deviation of hourly log returns per item and UTC day."""
    return (
        with_previous_hour(hourly_books, "price")
        .withColumn("log_return", log_ratio("price", "previous_price"))
        .groupBy("item_id", utc_day("snapshot_timestamp").alias("day"))
        .agg(
            count("*").alias("hours"),
            avg(round_to_four_places(col("cv"))).alias("avg_cv"),
            count("log_return").alias("return_count"),
            stddev_samp("log_return").alias("return_stddev"),
        )
    )


@query
def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items from most to least volatile, normalized for price level."""
    inputs = Inputs(spark, folder)
    ranking = rank_by_volatility(current_books(spark, folder))
    return with_item_names(ranking, deduplicate_item_names(inputs["item_lookup"]))


@query
def volatility_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volatility metrics for each item."""
    return compute_daily_volatility(resample_hourly(current_books(spark, folder)))
