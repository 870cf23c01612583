"""Transformations for the basket, the manually maintained list of items whose listings are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number

from bookwatch.operators.skew import lookup_join
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.pulls import market_listings, parse_pulls


def get_basket_ids(basket: DataFrame) -> DataFrame:
    """Return the distinct item IDs in the basket."""
    return basket.select("item_id").distinct()


def in_basket(df: DataFrame, basket: DataFrame) -> DataFrame:
    """Filter `df` to rows whose item is in the basket."""
    return lookup_join(df, get_basket_ids(basket), ["item_id"], "left_semi")


def exclude_basket_items(df: DataFrame, basket: DataFrame) -> DataFrame:
    """Filter `df` to rows whose item is not in the basket."""
    return lookup_join(df, get_basket_ids(basket), ["item_id"], "left_anti")


def with_basket_flag(
    df: DataFrame,
    basket: DataFrame,
    item_col: str = "item_id",
    flag_col: str = "in_basket",
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the ID in `item_col` is in the basket."""
    basket_flags = get_basket_ids(basket).select(
        col("item_id").alias(item_col), lit(True).alias(flag_col)
    )
    return lookup_join(df, basket_flags, [item_col], "left").fillna(False, [flag_col])


def find_missing_tiers(basket: DataFrame, tier_pairs: DataFrame) -> DataFrame:
    """Return item IDs that are missing from the basket but paired with a basket item."""
    symmetric_pairs = tier_pairs.selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) as (item_id, partner)"
    )
    paired_ids = (
        in_basket(symmetric_pairs, basket).selectExpr("partner as item_id").distinct()
    )
    return exclude_basket_items(paired_ids, basket)


def rank_candidates(
    listings: DataFrame, basket: DataFrame, catalog: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` items outside the basket by distinct listing count, with their names."""
    sort_cols = [desc("listing_count"), "item_id"]
    item_counts = (
        exclude_basket_items(listings, basket)
        .groupBy("item_id")
        .agg(
            count_distinct("auction_id").alias("listing_count"),
            count_distinct("snapshot_timestamp").alias("snapshot_count"),
        )
    )
    position = row_number().over(Window.orderBy(*sort_cols))
    top_items = (
        item_counts.orderBy(*sort_cols).limit(top_n).withColumn("position", position)
    )
    return top_items.join(catalog, "item_id", "left").selectExpr(
        "position",
        "item_id",
        "name.en_us as item_name",
        "listing_count",
        "snapshot_count",
    )


@query
def basket_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 untracked items with the most distinct listings."""
    inputs = Inputs(spark, folder)
    listings = market_listings(parse_pulls(inputs["book_pulls"]))
    return rank_candidates(listings, inputs["basket"], inputs["item_catalog"])
