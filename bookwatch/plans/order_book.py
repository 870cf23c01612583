"""Order book analysis: depth by ask price and changes to listings across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from bookwatch.functions.money import to_gold
from bookwatch.functions.stats import total
from bookwatch.operators.ordered import with_preceding_aggregates
from bookwatch.operators.skew import apply_by_group_size, lookup_join
from bookwatch.plans.facts import is_consecutive_snapshot, snapshot_window
from bookwatch.plans.staging import (
    DEFAULT_FENCE,
    Fence,
    remove_outliers,
    filter_priced_since,
    filter_since,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.sources.scratch import checkpoint_to_parquet

_LISTING = ["item_id", "auction_id"]


def build_price_ladders(
    priced_listings: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Return each book's non-outlier price levels, ranked by price, with cumulative supply."""
    preceding_aggs = {
        "rungs_below": (F.sum, lit(1)),
        "quantity_below": (F.sum, col("quantity")),
        "price_below": (F.max, col("unit_price")),
    }

    def accumulate_levels(levels: DataFrame, oversized: bool) -> DataFrame:
        return with_preceding_aggregates(
            levels, BOOK_KEY, ["unit_price"], preceding_aggs, oversized
        )

    def build_levels(listings: DataFrame, oversized: bool) -> DataFrame:
        levels = (
            remove_outliers(listings, fence, oversized)
            .groupBy(*BOOK_KEY, "unit_price")
            .agg(count("*").alias("listing_count"), total("quantity").alias("quantity"))
        )
        if oversized:
            # Recheck group sizes: prices repeat, so an oversized book may have few price levels.
            return apply_by_group_size(
                checkpoint_to_parquet(levels), BOOK_KEY, accumulate_levels
            )
        return accumulate_levels(levels, False)

    return apply_by_group_size(priced_listings, BOOK_KEY, build_levels).select(
        *BOOK_KEY,
        expr("int(coalesce(rungs_below, 0) + 1)").alias("rung"),
        to_gold("unit_price").alias("price_gold"),
        "listing_count",
        "quantity",
        expr("coalesce(quantity_below, 0) + quantity").alias("cumulative_quantity"),
        to_gold(expr("unit_price - price_below")).alias("step_gold"),
    )


def find_undercuts(listings: DataFrame, fence: Fence = DEFAULT_FENCE) -> DataFrame:
    """Find books with new, non-outlier listings priced below the previous book's minimum.

    An undercut implies that the minimum price dropped, so only the few listings below the
    previous minimum are anti-joined against the previous snapshot.
    """
    priced_listings = listings.filter("unit_price is not null").select(
        *BOOK_KEY, "auction_id", "unit_price"
    )
    books = (
        remove_outliers(priced_listings, fence)
        .groupBy(*BOOK_KEY, "q1", "q3")
        .agg(F.min("unit_price").alias("price"))
    )
    price_drops = books.withColumns(
        {
            "place": row_number().over(snapshot_window()),
            "previous_snapshot": lag("snapshot_timestamp").over(snapshot_window()),
            "previous_price": lag("price").over(snapshot_window()),
        }
    ).filter(
        is_consecutive_snapshot("previous_snapshot") & expr("price < previous_price")
    )

    candidates = lookup_join(priced_listings, price_drops, BOOK_KEY, "inner").filter(
        fence.bounds().keep() & expr("unit_price < previous_price")
    )
    previous_listings = listings.selectExpr(
        *_LISTING, "snapshot_timestamp as previous_snapshot"
    )
    events = (
        candidates.join(
            previous_listings.hint("merge"), previous_listings.columns, "left_anti"
        )
        .groupBy(*BOOK_KEY, "place", "previous_price")
        .agg(count("*").alias("undercut_count"), F.min("unit_price").alias("lowest"))
    )
    # Gaps and islands: the book and event row numbers differ by a constant within a streak.
    streak_id = col("place") - row_number().over(snapshot_window())
    streak_window = Window.partitionBy("item_id", "streak_id").orderBy("place")
    return events.withColumn("streak_id", streak_id).select(
        *BOOK_KEY,
        "undercut_count",
        to_gold("previous_price").alias("previous_min_gold"),
        to_gold("lowest").alias("lowest_undercut_gold"),
        row_number().over(streak_window).cast("bigint").alias("streak"),
    )


def compute_listing_churn(listings: DataFrame) -> DataFrame:
    """Count each book's listings and units added, removed and retained since the previous book.

    Listings are shuffled once to find the previous observation of each. Additions and removals
    are derived by subtracting the retained totals from the current and previous book's totals.
    """
    listing_window = Window.partitionBy(*_LISTING).orderBy("snapshot_timestamp")
    last_seen = lag("snapshot_timestamp").over(listing_window)
    observations = listings.fillna(0, ["quantity"]).withColumns(
        {
            "last_seen": when(is_consecutive_snapshot(last_seen), last_seen),
            "last_quantity": lag("quantity").over(listing_window),
        }
    )
    cohorts = observations.groupBy(*BOOK_KEY, "last_seen").agg(
        count("*").alias("listings"),
        F.sum("quantity").alias("units"),
        F.sum("last_quantity").alias("units_before"),
    )
    metric_cols = ["listings", "units", "units_before"]
    by_item = cohorts.repartition("item_id")
    books = by_item.groupBy(*BOOK_KEY).agg(
        F.sum("listings").alias("listings"),
        F.sum("units").alias("units"),
        F.max("last_seen").alias("last_seen"),
        *[max_by(name, "last_seen").alias(f"stayed_{name}") for name in metric_cols],
    )
    consecutive_books = books.withColumns(
        {
            "previous_snapshot": lag("snapshot_timestamp").over(snapshot_window()),
            "previous_listings": lag("listings").over(snapshot_window()),
            "previous_units": lag("units").over(snapshot_window()),
        }
    ).filter(is_consecutive_snapshot("previous_snapshot"))
    retained_totals = {
        f"stayed_{name}": expr(f"if(last_seen = previous_snapshot, stayed_{name}, 0)")
        for name in metric_cols
    }
    return consecutive_books.withColumns(retained_totals).selectExpr(
        *BOOK_KEY,
        "previous_snapshot",
        "listings - stayed_listings as new_listings",
        "previous_listings - stayed_listings as gone_listings",
        "stayed_listings as continued_listings",
        "units - stayed_units as quantity_added",
        "previous_units - stayed_units_before as quantity_removed",
        "stayed_units - stayed_units_before as quantity_shift",
    )


def compute_listing_lifetimes(listings: DataFrame) -> DataFrame:
    """Return each listing's first and last snapshot and whether it is in its item's latest book."""
    snapshot_col = "snapshot_timestamp"
    latest_snapshots = listings.groupBy("item_id").agg(
        F.max(snapshot_col).alias("newest")
    )
    return (
        lookup_join(listings, latest_snapshots, ["item_id"], "inner")
        .groupBy(*_LISTING)
        .agg(
            F.min(snapshot_col).alias("first_seen"),
            F.max(snapshot_col).alias("last_seen"),
            count("*").alias("snapshots_seen"),
            to_gold(min_by("unit_price", snapshot_col)).alias("first_price_gold"),
            min_by("quantity", snapshot_col).alias("first_quantity"),
            max_by("quantity", snapshot_col).alias("last_quantity"),
            bool_or(col(snapshot_col) == col("newest")).alias("still_listed"),
        )
    )


@query
def price_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cumulative quantity available at each price level, per item and snapshot."""
    return build_price_ladders(
        filter_priced_since(Inputs(spark, folder)["raw_listings"])
    )


@query
def undercut_events(spark: SparkSession, folder: str) -> DataFrame:
    """Report snapshots where new listings undercut the previous minimum, with streak lengths."""
    return find_undercuts(filter_since(Inputs(spark, folder)["raw_listings"]))


@query
def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Break down supply changes into new listings, removed listings and partial sales."""
    return compute_listing_churn(filter_since(Inputs(spark, folder)["raw_listings"]))


@query
def listing_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long each listing was active and how much of it sold in that time."""
    return compute_listing_lifetimes(
        filter_since(Inputs(spark, folder)["raw_listings"])
    )
