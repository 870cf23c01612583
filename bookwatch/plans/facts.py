"""The fact table (one row per book) and the time series helpers used by every report.

Listings are aggregated into books before any per-item sort. Each item then has only one row per
snapshot, so windows partitioned by item are safe however skewed the listings are.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    ln,
    stddev_samp,
    try_divide,
    when,
)

from bookwatch.functions.clock import epoch_hour, shift_timestamp
from bookwatch.functions.columns import as_column
from bookwatch.functions.money import COPPER_PER_GOLD, to_gold, to_gold_double
from bookwatch.functions.stats import round_to_four_places
from bookwatch.operators.skew import apply_by_group_size, lookup_join
from bookwatch.plans.staging import (
    CUTOFF,
    DEFAULT_FENCE,
    Fence,
    remove_outliers,
    filter_priced_since,
)
from bookwatch.sources.inputs import BOOK_KEY

MAX_SNAPSHOT_GAP = timedelta(minutes=90)
"""A larger gap implies a missed snapshot, so the snapshots on either side are not compared."""

PRICE_AND_SUPPLY = ["min_price_gold", "total_quantity", "listing_count"]
FACT_COLUMNS = [*BOOK_KEY, *PRICE_AND_SUPPLY, "price_stddev", "price_cv"]


def aggregate_books(
    staged_listings: DataFrame, ids_are_unique: bool = False
) -> DataFrame:
    """Aggregate staged listings into books, with unrounded prices in copper.

    `price` is the minimum, which is what a buyer pays. `cv` is the sample standard deviation
    (`spread`) divided by that price, not by the mean; it makes cheap and expensive items comparable.

    Set `ids_are_unique` if a key guarantees unique IDs per book, to skip the distinct count's shuffle.
    """
    return _aggregate_book_metrics(
        staged_listings, count("*") if ids_are_unique else count_distinct("auction_id")
    )


def _aggregate_sorted_books(staged_listings: DataFrame) -> DataFrame:
    """Like `aggregate_books`, but count distinct IDs with `lag`. Each book must fit in one task.

    `count_distinct` would hold every listing of the task in two hash tables, with all measures.
    """
    previous_id = lag("auction_id").over(
        Window.partitionBy(*BOOK_KEY).orderBy("auction_id")
    )
    flagged = staged_listings.withColumn(
        "_is_new", ~col("auction_id").eqNullSafe(previous_id)
    )
    return _aggregate_book_metrics(flagged, count_if("_is_new"))


def _aggregate_book_metrics(
    staged_listings: DataFrame, distinct_listings: Column
) -> DataFrame:
    books = staged_listings.groupBy(*BOOK_KEY).agg(
        F.min("unit_price").alias("price"),
        F.sum("quantity").alias("supply"),
        count("*").alias("listings"),
        distinct_listings.alias("distinct_listings"),
        stddev_samp("unit_price").alias("spread"),
    )
    return books.withColumn("cv", try_divide("spread", "price"))


def build_item_books(
    listings: DataFrame, cutoff: datetime = CUTOFF, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Stage raw listings and aggregate them into books, sharing one shuffle between both steps."""

    def stage_and_aggregate(df: DataFrame, oversized: bool) -> DataFrame:
        if oversized:
            return aggregate_books(remove_outliers(df, fence, oversized))
        # Sort once for both the quartiles and the distinct ID count.
        sorted_df = df.sortWithinPartitions(*BOOK_KEY, "auction_id")
        return _aggregate_sorted_books(remove_outliers(sorted_df, fence, oversized))

    return apply_by_group_size(
        filter_priced_since(listings, cutoff), BOOK_KEY, stage_and_aggregate
    )


def get_min_prices(listings: DataFrame) -> DataFrame:
    """Return the minimum `price` of each book with priced listings, before outlier removal."""
    priced_listings = listings.filter("unit_price is not null")
    return priced_listings.groupBy(*BOOK_KEY).agg(F.min("unit_price").alias("price"))


def to_stored_facts(books: DataFrame) -> DataFrame:
    """Convert books to the storage schema: `FACT_COLUMNS` plus the columns `books_from_facts` needs."""
    return books.select(
        *BOOK_KEY,
        to_gold("price").alias("min_price_gold"),
        col("supply").alias("total_quantity"),
        col("distinct_listings").alias("listing_count"),
        round_to_four_places(to_gold_double("spread")).alias("price_stddev"),
        round_to_four_places(col("cv")).alias("price_cv"),
        col("listings").alias("kept_rows"),
        col("spread").alias("exact_spread"),
    )


def select_fact_columns(books: DataFrame) -> DataFrame:
    """Convert books to the fact table schema, in gold and rounded to four decimal places."""
    return to_stored_facts(books).select(*FACT_COLUMNS)


def books_from_facts(facts: DataFrame) -> DataFrame:
    """Reconstruct the exact books passed to `to_stored_facts`, so reports don't have to read listings."""
    return facts.selectExpr(
        *BOOK_KEY,
        f"bigint(min_price_gold * {COPPER_PER_GOLD}) as price",
        "total_quantity as supply",
        "kept_rows as listings",
        "listing_count as distinct_listings",
        "exact_spread as spread",
    ).withColumn("cv", try_divide("spread", "price"))


def deduplicate_item_names(item_lookup: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained lookup by item ID, keeping the name that sorts first."""
    valid_items = item_lookup.filter("item_id is not null")
    return valid_items.groupBy("item_id").agg(F.min("item_name").alias("item_name"))


def with_item_names(df: DataFrame, item_names: DataFrame) -> DataFrame:
    """Add `item_name` after `item_id`; it is null for items missing from `item_names`."""
    other_cols = [column for column in df.columns if column != "item_id"]
    return lookup_join(df, item_names, ["item_id"], "left").select(
        "item_id", "item_name", *other_cols
    )


def snapshot_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by ascending snapshot time."""
    return Window.partitionBy("item_id").orderBy("snapshot_timestamp")


def is_consecutive_snapshot(previous_snapshot: Column | str) -> Column:
    """Check whether a row's snapshot is at most `MAX_SNAPSHOT_GAP` after `previous_snapshot`."""
    return col("snapshot_timestamp") <= shift_timestamp(
        previous_snapshot, MAX_SNAPSHOT_GAP
    )


def resample_hourly(books: DataFrame) -> DataFrame:
    """Keep each item's last book per UTC hour, adding the epoch hour as `hour`."""
    item_window = Window.partitionBy("item_id").orderBy("hour", "snapshot_timestamp")
    return (
        books.withColumn("hour", epoch_hour("snapshot_timestamp"))
        .withColumn("_next_hour", lead("hour").over(item_window))
        .filter("_next_hour is distinct from hour")
        .drop("_next_hour")
    )


def hour_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-item range window over `resample_hourly` rows. Negative hour offsets are earlier."""
    return (
        Window.partitionBy("item_id")
        .orderBy("hour")
        .rangeBetween(start_offset, end_offset)
    )


def value_at_hour_offset(value: Column | str, offset: int) -> Column:
    """Return the item's `value` exactly `offset` hours away. Unlike `lag`, a missing hour gives null."""
    return F.max(value).over(hour_range_window(offset, offset))


def with_previous_hour(hourly_books: DataFrame, *measures: str) -> DataFrame:
    """Add `previous_<measure>`, the value in the previous clock hour, for each of `measures`."""
    return hourly_books.withColumns(
        {f"previous_{name}": value_at_hour_offset(name, -1) for name in measures}
    )


def log_ratio(later: Column | str, earlier: Column | str) -> Column:
    """Return ln(later / earlier), or null unless both are positive."""
    later = as_column(later)
    earlier = as_column(earlier)
    return when((later > 0) & (earlier > 0), ln(try_divide(later, earlier)))
