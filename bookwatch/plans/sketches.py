"""Estimates from mergeable sketches, which are pre-aggregated map-side regardless of skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from bookwatch.functions.clock import utc_day
from bookwatch.functions.money import to_gold, to_gold_double
from bookwatch.plans.fences import fence_columns
from bookwatch.plans.staging import (
    DEFAULT_FENCE,
    Fence,
    filter_priced_since,
    filter_since,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs

SPREAD_PERCENTS = (1, 25, 50, 75, 99)


def estimate_fences(
    priced_listings: DataFrame, accuracy: int = 500, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Estimate each book's outlier bounds from approximate quartiles.

    The relative rank error is at most 1/`accuracy`.
    """
    book_stats = priced_listings.groupBy(*BOOK_KEY).agg(
        count("*").alias("listing_count"),
        percentile_approx(
            col("unit_price").cast("double"), [0.25, 0.75], accuracy
        ).alias("q"),
    )
    quartiles = book_stats.selectExpr("*", "q[0] as q1", "q[1] as q3")
    return quartiles.select(*BOOK_KEY, "listing_count", *fence_columns(fence))


def estimate_price_spread(
    priced_listings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return each item's exact min and max price and approximate `SPREAD_PERCENTS` percentiles.

    The relative rank error is at most 1/`accuracy`.
    """
    fractions = [percent / 100 for percent in SPREAD_PERCENTS]
    item_stats = priced_listings.groupBy("item_id").agg(
        count("*").alias("row_count"),
        to_gold(F.min("unit_price")).alias("min_price_gold"),
        to_gold(F.max("unit_price")).alias("max_price_gold"),
        percentile_approx("unit_price", fractions, accuracy).alias("estimates"),
    )
    percentile_cols = {
        f"p{percent:02d}_gold": to_gold_double(col("estimates")[index])
        for index, percent in enumerate(SPREAD_PERCENTS)
    }
    return item_stats.withColumns(percentile_cols).drop("estimates")


def estimate_distinct_listings(
    listings: DataFrame, log2_buckets: int = 13
) -> DataFrame:
    """Count rows and estimate distinct listing ids per item, by UTC day and for period 'all'.

    The overall estimate merges the daily HyperLogLog sketches, so the listings are scanned only
    once. The default sketch size has a standard error of about 1%.
    """
    daily_sketches = listings.groupBy(
        "item_id", utc_day("snapshot_timestamp").alias("day")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg("auction_id", log2_buckets).alias("sketch"),
    )
    return (
        daily_sketches.withColumn("period", expr("explode(array(string(day), 'all'))"))
        .groupBy("item_id", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_listings"),
        )
    )


@query
def approx_price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each book's quartiles and outlier bounds without ranking its listings."""
    return estimate_fences(filter_priced_since(Inputs(spark, folder)["raw_listings"]))


@query
def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's asking price percentiles across all snapshots, including outliers."""
    return estimate_price_spread(
        filter_priced_since(Inputs(spark, folder)["raw_listings"])
    )


@query
def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct listing count per item, by day and overall."""
    return estimate_distinct_listings(
        filter_since(Inputs(spark, folder)["raw_listings"])
    )
