"""Audits of the outlier fence: its bounds, rejected listings and comparisons with alternative rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from bookwatch.functions.columns import explode_records
from bookwatch.functions.money import to_gold, to_gold_double
from bookwatch.functions.stats import total
from bookwatch.operators.percentiles import with_percentiles
from bookwatch.plans.staging import (
    CUTOFF,
    DEFAULT_FENCE,
    QUARTILES,
    Fence,
    filter_priced_since,
    with_quartiles,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, LISTING_KEY, Inputs

CANDIDATE_FLOORS = (0, 5, 10, 25, 50)
FUNNEL_CLASSES = ("before_cutoff", "unpriced", "too_high", "too_low", "kept")


def fence_columns(fence: Fence = DEFAULT_FENCE) -> list[Column]:
    """Return columns for the quartiles `q1` and `q3` and the derived bounds, in gold."""
    bounds = fence.bounds()
    return [
        to_gold_double("q1").alias("q1_gold"),
        to_gold_double("q3").alias("q3_gold"),
        to_gold_double(bounds.lowest).alias("lower_bound_gold"),
        to_gold_double(bounds.high).alias("upper_bound_gold"),
    ]


def describe_fences(
    priced_listings: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Return each book's listing count, quartiles and bounds, and whether the floor is its lower bound."""
    bounds = fence.bounds()
    books = with_quartiles(priced_listings).groupBy(*BOOK_KEY, *QUARTILES).count()
    return books.select(
        *BOOK_KEY,
        col("count").alias("listing_count"),
        *fence_columns(fence),
        (bounds.floor > bounds.low).alias("floor_applied"),
    )


def find_outliers(
    priced_listings: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Return the listings outside the fence, each with the first bound it violates."""
    bounds = fence.bounds()
    price = col("unit_price")
    too_high = price > bounds.high
    too_low = price < bounds.low
    reason = (
        when(too_high, "too_high").when(too_low, "too_low").otherwise("below_floor")
    )
    violated_bound = (
        when(too_high, bounds.high).when(too_low, bounds.low).otherwise(bounds.floor)
    )
    outliers = with_quartiles(priced_listings).filter(~bounds.keep())
    return outliers.select(
        *LISTING_KEY,
        "item_id",
        to_gold(price).alias("unit_price_gold"),
        "quantity",
        reason.alias("reason"),
        to_gold_double(violated_bound).alias("bound_gold"),
    )


def _build_variant_conditions(
    priced_listings: DataFrame, fence: Fence
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the listings with percentile columns, and the filter condition for each rule variant."""
    bounds = fence.bounds()
    price = col("unit_price")
    return with_percentiles(
        priced_listings, BOOK_KEY, "unit_price", {**QUARTILES, "p99": 99}
    ), {
        "p99": price <= col("p99"),
        "upper_only": price <= bounds.high,
        "zero_floor": replace(fence, floor_percent=0).bounds().keep(),
        "relative_floor": bounds.keep(),
    }


def filter_by_variant(
    priced_listings: DataFrame, variant: str, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Filter listings by 'p99', 'upper_only', 'zero_floor' or 'relative_floor' (the current rule)."""
    percentiles_df, conditions = _build_variant_conditions(priced_listings, fence)
    return percentiles_df.filter(conditions[variant]).select(*priced_listings.columns)


def compare_variants(
    priced_listings: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Compare per-item row counts and price ranges across all four rule variants in a single pass."""
    percentiles_df, conditions = _build_variant_conditions(priced_listings, fence)
    price = col("unit_price")
    kept_prices = [
        when(condition, price).alias(name) for name, condition in conditions.items()
    ]
    variant_aggs = [
        agg_func(name).alias(f"{name}_{agg_func.__name__}")
        for name in conditions
        for agg_func in (count, F.min, F.max)
    ]
    item_stats = (
        percentiles_df.select("item_id", *kept_prices)
        .groupBy("item_id")
        .agg(count("*").alias("rows"), *variant_aggs)
    )
    variant_metrics = explode_records(
        {
            "variant": lit(name),
            "kept_rows": f"{name}_count",
            "dropped_rows": col("rows") - col(f"{name}_count"),
            "min_price_gold": to_gold(f"{name}_min"),
            "max_price_gold": to_gold(f"{name}_max"),
        }
        for name in conditions
    )
    return item_stats.select("item_id", variant_metrics)


def compare_floors(
    priced_listings: DataFrame,
    floors: Sequence[int] = CANDIDATE_FLOORS,
    fence: Fence = DEFAULT_FENCE,
) -> DataFrame:
    """For each of `floors`, count the kept rows and the books whose minimum price differs from `fence`'s."""
    bounds = fence.bounds()
    price = col("unit_price")
    book_aggs = [
        count_if(price.between(bounds.low, bounds.high)).alias("in_reach"),
        F.min(when(bounds.keep(), price)).alias("lowest"),
    ]
    global_aggs = [total("in_reach").alias("in_reach")]
    for floor in floors:
        kept_price = when(replace(fence, floor_percent=floor).bounds().keep(), price)
        count_col = f"kept_{floor}"
        min_price_col = f"lowest_{floor}"
        min_changed = ~col(min_price_col).eqNullSafe(col("lowest"))
        book_aggs += [
            count(kept_price).alias(count_col),
            F.min(kept_price).alias(min_price_col),
        ]
        global_aggs += [
            total(count_col).alias(count_col),
            count_if(min_changed).alias(f"changed_{floor}"),
        ]
    floor_metrics = explode_records(
        {
            "floor_percent": lit(floor),
            "kept_rows": f"kept_{floor}",
            "dropped_by_floor": col("in_reach") - col(f"kept_{floor}"),
            "changed_minima": f"changed_{floor}",
        }
        for floor in floors
    )
    return (
        with_quartiles(priced_listings)
        .groupBy(*BOOK_KEY)
        .agg(*book_aggs)
        .agg(*global_aggs)
        .select(floor_metrics)
    )


def compute_row_funnel(
    listings: DataFrame, cutoff: datetime = CUTOFF, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Count the raw rows in each of `FUNNEL_CLASSES` per item."""
    bounds = fence.bounds()
    is_before_cutoff = col("snapshot_timestamp") < cutoff
    excluded = listings.filter(is_before_cutoff | isnull("unit_price")).select(
        "item_id",
        when(is_before_cutoff, "before_cutoff").otherwise("unpriced").alias("fate"),
    )
    fence_status = when(col("unit_price") > bounds.high, "too_high").when(
        bounds.keep(), "kept"
    )
    eligible = with_quartiles(filter_priced_since(listings, cutoff)).select(
        "item_id", fence_status.otherwise("too_low").alias("fate")
    )
    counts = [
        count_if(col("fate") == status).alias(status) for status in FUNNEL_CLASSES
    ]
    classified = excluded.unionByName(eligible)
    return classified.groupBy("item_id").agg(count("*").alias("raw_rows"), *counts)


def find_books_below_floor(
    priced_listings: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Return books with listings below the floor, with their minimum price before and after filtering."""
    bounds = fence.bounds()
    price = col("unit_price")
    books = (
        with_quartiles(priced_listings)
        .groupBy(*BOOK_KEY, "q1")
        .agg(
            count_if(price < bounds.floor).alias("penny_count"),
            F.min(price).alias("lowest"),
            F.min(when(bounds.keep(), price)).alias("lowest_kept"),
        )
    )
    return books.filter("penny_count > 0").select(
        *BOOK_KEY,
        "penny_count",
        to_gold("lowest").alias("lowest_gold"),
        expr("if(lowest > 0, q1 / lowest, null)").alias("times_below"),
        to_gold("lowest_kept").alias("kept_min_gold"),
    )


@query
def price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quartiles and outlier bounds that staging applies to each book."""
    return describe_fences(filter_priced_since(Inputs(spark, folder)["raw_listings"]))


@query
def rejected_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that staging rejects as outliers, with the rejection reason."""
    return find_outliers(filter_priced_since(Inputs(spark, folder)["raw_listings"]))


@query
def fence_variant_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the listings kept per item by the current outlier rule and its three predecessors."""
    return compare_variants(filter_priced_since(Inputs(spark, folder)["raw_listings"]))


@query
def fence_floor_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how sensitive row counts and reported prices are to the choice of the 10% floor."""
    return compare_floors(filter_priced_since(Inputs(spark, folder)["raw_listings"]))


@query
def staging_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and staged row counts per item, so that no rows are dropped silently."""
    return compute_row_funnel(Inputs(spark, folder)["raw_listings"])


@query
def penny_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return books where a near-zero listing would have set the price without outlier filtering."""
    return find_books_below_floor(
        filter_priced_since(Inputs(spark, folder)["raw_listings"])
    )
