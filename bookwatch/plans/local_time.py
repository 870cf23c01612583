"""Market reports in the players' local time zone, accounting for daylight saving time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    from_utc_timestamp,
    max_by,
    min_by,
    percentile,
    try_divide,
)

from bookwatch.books import current_books
from bookwatch.functions.clock import (
    PACIFIC,
    SECONDS_PER_HOUR,
    local_day,
    local_hour,
    seconds_between,
    shift_timestamp,
    format_utc_timestamp,
)
from bookwatch.functions.money import to_gold, to_gold_double
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs

PACIFIC_SUMMER_OFFSET = timedelta(hours=-7)


def compare_local_times(
    listings: DataFrame,
    zone: str = PACIFIC,
    fixed_offset: timedelta = PACIFIC_SUMMER_OFFSET,
) -> DataFrame:
    """Compare each snapshot's time at `fixed_offset` from UTC with its local time in `zone`."""
    fixed_local = shift_timestamp("snapshot_timestamp", fixed_offset)
    zone_local = from_utc_timestamp("snapshot_timestamp", zone)
    offset_hours = seconds_between("snapshot_timestamp", zone_local) / SECONDS_PER_HOUR
    snapshots = listings.groupBy("snapshot_timestamp").agg(
        count("*").alias("listing_count")
    )
    return snapshots.withColumns(
        {
            "fixed_local": format_utc_timestamp(fixed_local),
            "zone_local": format_utc_timestamp(zone_local),
            "offset_hours": offset_hours.cast("int"),
            "differs": fixed_local != zone_local,
        }
    )


def summarise_daily_prices(books: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Compute open, high, low and close prices and mean supply per item and local day."""
    return books.groupBy(
        "item_id", local_day("snapshot_timestamp", zone).alias("local_day")
    ).agg(
        count("*").alias("snapshots"),
        to_gold(min_by("price", "snapshot_timestamp")).alias("open_gold"),
        to_gold(F.max("price")).alias("high_gold"),
        to_gold(F.min("price")).alias("low_gold"),
        to_gold(max_by("price", "snapshot_timestamp")).alias("close_gold"),
        avg("supply").alias("avg_supply"),
    )


def build_hourly_profile(books: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Compute median price and mean supply per item and local hour of day.

    `price_index` is the ratio of the hour's median price to the item's overall median.
    """
    overall_median = percentile("price", 0.5).over(Window.partitionBy("item_id"))
    hourly_median = percentile("price", 0.5)
    return (
        books.withColumn("overall", overall_median)
        .groupBy("item_id", local_hour("snapshot_timestamp", zone).alias("local_hour"))
        .agg(
            count("*").alias("snapshots"),
            to_gold_double(hourly_median).alias("median_price_gold"),
            try_divide(hourly_median, F.max("overall")).alias("price_index"),
            avg("supply").alias("avg_supply"),
        )
    )


@query
def local_snapshot_times(spark: SparkSession, folder: str) -> DataFrame:
    """List snapshots in Pacific time, flagging those where a fixed offset is an hour off."""
    return compare_local_times(Inputs(spark, folder)["raw_listings"])


@query
def daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report OHLC prices per item and calendar day in Pacific time."""
    return summarise_daily_prices(current_books(spark, folder))


@query
def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each item by hour of day in Pacific time to show when best to buy or sell."""
    return build_hourly_profile(current_books(spark, folder))
