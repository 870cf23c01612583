"""Reports on landed market responses. None of them reads or writes the listing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode_outer, expr

from bookwatch.functions.clock import format_iso_timestamp, seconds_between
from bookwatch.operators.skew import lookup_join
from bookwatch.plans.basket import with_basket_flag
from bookwatch.plans.facts import (
    PRICE_AND_SUPPLY,
    select_fact_columns,
    build_item_books,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.sources.pulls import (
    deduplicate_listings,
    market_listings,
    parse_pulls,
    filter_usable_pulls,
    with_snapshot_time,
)
from bookwatch.sources.scratch import checkpoint


def preview_pulls(parsed_pulls: DataFrame) -> DataFrame:
    """Return whether each pull parsed as an order book, its listing count and its first listing."""
    return parsed_pulls.selectExpr(
        "pull_id",
        "readable",
        "last_modified",
        "if(readable, bigint(coalesce(array_size(auctions), 0)), null) as listing_count",
        "get(auctions, 0).item.id as sample_item_id",
        "get(auctions, 0).quantity as sample_quantity",
        "get(auctions, 0).unit_price as sample_unit_price",
    )


def summarise_pulls(parsed_pulls: DataFrame, basket: DataFrame) -> DataFrame:
    """Return each usable pull's snapshot time and counts of listings and items in the basket.

    `basket_size` is the row count of the basket, including duplicates.
    """
    pull_cols = ["pull_id", "fetched_at", "snapshot_timestamp", "time_source"]
    listings = filter_usable_pulls(parsed_pulls).select(
        *pull_cols, explode_outer("auctions.item.id").alias("item_id")
    )
    item_counts = with_basket_flag(
        listings.groupBy(*pull_cols, "item_id").count(), basket
    )
    pulls = item_counts.groupBy(*pull_cols).agg(
        expr("sum(if(in_basket, count, 0))").alias("matched_listings"),
        count_if("in_basket").alias("matched_items"),
    )
    return pulls.withColumn("basket_size", basket.agg(count("*")).scalar())


def measure_poll_drift(pulls: DataFrame) -> DataFrame:
    """Compute each successful pull's lag and flag snapshots its collector had already fetched."""
    join_keys = ["collector_id", "snapshot_timestamp"]
    successful_pulls = with_snapshot_time(
        pulls.filter("http_status = 200").drop("body")
    )
    first_pulls = successful_pulls.groupBy(*join_keys).agg(
        F.min("pull_id").alias("first_pull")
    )
    return lookup_join(successful_pulls, first_pulls, join_keys, "left").select(
        "pull_id",
        "snapshot_timestamp",
        "time_source",
        seconds_between("snapshot_timestamp", "fetched_at").alias("lag_seconds"),
        expr("coalesce(pull_id > first_pull, false)").alias("repeated"),
    )


def aggregate_market_books(parsed_pulls: DataFrame, basket: DataFrame) -> DataFrame:
    """Compute price and supply for every book in the pulls and flag tracked items."""
    listings = checkpoint(deduplicate_listings(market_listings(parsed_pulls)))
    facts = select_fact_columns(build_item_books(listings)).select(
        *BOOK_KEY, *PRICE_AND_SUPPLY
    )
    return with_basket_flag(facts, basket)


@query
def probe_market_book(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke test the collectors by parsing each response as an order book and showing a sample."""
    return preview_pulls(parse_pulls(Inputs(spark, folder)["book_pulls"]))


@query
def pull_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ingest summary for each pull as a dry run, without loading any data."""
    inputs = Inputs(spark, folder)
    return summarise_pulls(parse_pulls(inputs["book_pulls"]), inputs["basket"]).select(
        "pull_id",
        format_iso_timestamp("snapshot_timestamp").alias("snapshot_iso"),
        "matched_listings",
        "matched_items",
        "basket_size",
    )


@query
def snapshot_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far polls lag behind source refreshes and which returned a duplicate snapshot."""
    return measure_poll_drift(Inputs(spark, folder)["book_pulls"])


@query
def full_market_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report price and supply for all items on the market, including untracked ones."""
    inputs = Inputs(spark, folder)
    return aggregate_market_books(parse_pulls(inputs["book_pulls"]), inputs["basket"])
