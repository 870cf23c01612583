"""Staging filters: select priced listings since the cutoff and remove outliers per book."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, greatest, raise_error, when

from bookwatch.functions.clock import truncate_to_utc_hour
from bookwatch.functions.columns import as_column
from bookwatch.functions.money import to_gold
from bookwatch.operators.percentiles import with_percentiles
from bookwatch.sources.inputs import BOOK_KEY, LISTING_COLUMNS

CUTOFF = datetime(2026, 7, 14, 0, 3, 11, tzinfo=timezone.utc)
"""The first snapshot of continuous collection. Earlier ones are stored but too sparse to use."""

QUARTILES = {"q1": 25, "q3": 75}


class PriceBounds(NamedTuple):
    """A book's price bounds in copper. Comparisons are exact for quartiles up to 10^14."""

    low: Column
    floor: Column
    high: Column

    @property
    def lowest(self) -> Column:
        """The stricter of the two lower bounds."""
        return greatest(self.low, self.floor)

    def keep(self, price: Column | str = "unit_price") -> Column:
        """Return whether `price` is within the bounds, inclusive."""
        return as_column(price).between(self.lowest, self.high)


@dataclass(frozen=True)
class Fence:
    """IQR outlier rule: prices must be within `reach` interquartile ranges of the quartiles.

    In a right-skewed book, the lower bound falls below zero and lets near-zero listings set the
    price. A listing must therefore also cost at least `floor_percent` of the first quartile.
    """

    reach: float = 1.5
    floor_percent: float | Column = 10.0

    def bounds(self, q1: Column | str = "q1", q3: Column | str = "q3") -> PriceBounds:
        """Compute a book's price bounds from its quartiles."""
        q1, q3 = as_column(q1), as_column(q3)
        margin = (q3 - q1) * self.reach
        return PriceBounds(
            low=q1 - margin, floor=q1 * self.floor_percent / 100, high=q3 + margin
        )


DEFAULT_FENCE = Fence()


def filter_since(listings: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return listings from snapshots at or after `cutoff`."""
    return listings.filter(col("snapshot_timestamp") >= cutoff)


def filter_priced_since(listings: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return listings since `cutoff` with a non-null item id and price, including zero prices."""
    return filter_since(listings, cutoff).filter(
        "item_id is not null and unit_price is not null"
    )


def with_quartiles(
    priced_listings: DataFrame, oversized: bool | None = None
) -> DataFrame:
    """Add the book's price quartiles `q1` and `q3` to each listing, unweighted by quantity."""
    return with_percentiles(
        priced_listings, BOOK_KEY, "unit_price", QUARTILES, oversized
    )


def remove_outliers(
    priced_listings: DataFrame, fence: Fence, oversized: bool | None = None
) -> DataFrame:
    """Add quartile columns and filter to listings within the bounds of `fence`."""
    return with_quartiles(priced_listings, oversized).filter(fence.bounds().keep())


def kept_listings(
    listings: DataFrame, cutoff: datetime = CUTOFF, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Return the listings that pass the staging filters, with prices still in copper."""
    return remove_outliers(filter_priced_since(listings, cutoff), fence).select(
        *LISTING_COLUMNS
    )


def overflows_int32(col_name: str) -> Column:
    """Return whether the column's value is outside the signed 32-bit integer range."""
    return ~col(col_name).between(-(2**31), 2**31 - 1)


def cast_quantity_to_int(listings: DataFrame) -> DataFrame:
    """Cast `quantity` to a 32-bit integer, raising an error on overflow instead of wrapping."""
    error_message = format_string(
        "The quantity of listing %d exceeds 32 bits.", "auction_id"
    )
    overflow_check = when(overflows_int32("quantity"), raise_error(error_message))
    return listings.withColumn(
        "quantity", overflow_check.otherwise(col("quantity").cast("int"))
    )


def select_staging_columns(valid_listings: DataFrame) -> DataFrame:
    """Project `kept_listings` to the output schema, with prices in gold and the snapshot hour."""
    return valid_listings.select(
        "auction_id",
        "item_id",
        to_gold("unit_price").alias("unit_price_gold"),
        "quantity",
        "snapshot_timestamp",
        truncate_to_utc_hour("snapshot_timestamp").alias("snapshot_hour"),
    )
