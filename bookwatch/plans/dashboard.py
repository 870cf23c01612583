"""Metrics for the five pages of the dashboard report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    try_divide,
    when,
)

from bookwatch.books import current_books
from bookwatch.functions.clock import (
    PACIFIC,
    epoch_hour,
    hour_start,
    local_day,
    shift_timestamp,
)
from bookwatch.functions.columns import explode_records
from bookwatch.functions.money import to_gold, to_gold_double
from bookwatch.functions.stats import correlation, total
from bookwatch.plans.facts import (
    resample_hourly,
    deduplicate_item_names,
    with_item_names,
    with_previous_hour,
)
from bookwatch.plans.trends import SPIKE
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.sources.scratch import checkpoint

LOOKBACK = timedelta(hours=24)

LOOKBACK_BUFFER = timedelta(hours=2)
"""Extra history to read so that a report's first hour can be compared with the previous clock hour."""

_PERIODS = ("item", "item_day")
_ALL_LEVELS = (*_PERIODS, "item_hour")

# Maps each page to its measures and the drill-down levels at which they are shown.
PAGES = {
    "kpis": {
        "latest_price_gold": ("item",),
        "latest_supply": ("item",),
        "hours_seen": _PERIODS,
    },
    "price_trends": {
        "price_gold": _ALL_LEVELS,
        "low_price_gold": _PERIODS,
        "high_price_gold": _PERIODS,
        "price_change_ratio": ("item_hour",),
    },
    "supply_trends": {
        "supply": _ALL_LEVELS,
        "listings": _ALL_LEVELS,
        "supply_change_ratio": ("item_hour",),
    },
    "volatility": {
        "price_cv": _ALL_LEVELS,
        "max_price_cv": _PERIODS,
        "stddev_gold": _PERIODS,
    },
    "price_vs_volume": {
        "price_gold": _ALL_LEVELS,
        "supply": _ALL_LEVELS,
        "price_supply_corr": _PERIODS,
        "spike_hours": _PERIODS,
    },
}


@dataclass(frozen=True)
class ReportFilter:
    """Item and date filters for the report. Dates are local to `zone`, and both ends are inclusive."""

    item_ids: Sequence[int] | None = None
    first_day: date | None = None
    last_day: date | None = None
    zone: str = PACIFIC

    def span(
        self, lookback: timedelta = timedelta()
    ) -> tuple[datetime | None, datetime | None]:
        """Return the UTC time range from `lookback` before `first_day` to the end of `last_day`."""
        start = self.first_day and self._midnight(self.first_day) - lookback
        return start, self.last_day and self._midnight(
            self.last_day + timedelta(days=1)
        )

    def apply(self, books: DataFrame, lookback: timedelta = timedelta()) -> DataFrame:
        """Filter `books` by item and time range, using plain columns to allow predicate pushdown."""
        start, end = self.span(lookback)
        if self.item_ids is not None:
            books = books.filter(col("item_id").isin(list(self.item_ids)))
        if start:
            books = books.filter(col("snapshot_timestamp") >= start)
        return books.filter(col("snapshot_timestamp") < end) if end else books

    def _midnight(self, day: date) -> datetime:
        return datetime.combine(day, time.min, ZoneInfo(self.zone)).astimezone(
            timezone.utc
        )


def compute_market_kpis(books: DataFrame) -> DataFrame:
    """Compute one row of market-wide KPIs in a single pass, using item and snapshot grouping sets."""
    subtotals = books.groupingSets(
        [["item_id"], ["snapshot_timestamp"]], *BOOK_KEY
    ).agg(
        F.sum("listings").alias("listings"),
        max_by("supply", "snapshot_timestamp").alias("latest_supply"),
    )
    is_item = isnotnull("item_id")
    hour = epoch_hour("snapshot_timestamp")
    return subtotals.agg(
        count("item_id").alias("items_tracked"),
        count("snapshot_timestamp").alias("snapshots"),
        total(when(is_item, col("listings"))).alias("kept_listings"),
        F.min("snapshot_timestamp").alias("first_snapshot"),
        F.max("snapshot_timestamp").alias("latest_snapshot"),
        count_distinct(hour).alias("captured_hours"),
        (count_distinct(hour) / (F.max(hour) - F.min(hour) + 1)).alias("coverage"),
        F.sum(when(is_item, col("latest_supply"))).alias("current_supply"),
    )


def get_latest_books(books: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return each item's latest book and its price change since the last book at least `lookback` older."""
    snapshot_ts = col("snapshot_timestamp")
    latest_ts = F.max(snapshot_ts).over(Window.partitionBy("item_id"))
    earlier_ts = when(snapshot_ts <= shift_timestamp("newest", -lookback), snapshot_ts)
    price = max_by("price", snapshot_ts)
    earlier_price = max_by("price", earlier_ts)
    return (
        books.withColumn("newest", latest_ts)
        .groupBy("item_id")
        .agg(
            F.max(snapshot_ts).alias("snapshot_timestamp"),
            to_gold(price).alias("min_price_gold"),
            max_by("supply", snapshot_ts).alias("total_quantity"),
            max_by("listings", snapshot_ts).alias("listing_count"),
            to_gold(earlier_price).alias("earlier_price_gold"),
            try_divide(price - earlier_price, earlier_price).alias("change_ratio"),
        )
    )


def _build_measures() -> dict[str, Column]:
    """Build the aggregate expressions. Price and supply aren't additive over time, so they are averaged."""
    return {
        "latest_price_gold": to_gold_double(max_by("price", "snapshot_timestamp")),
        "latest_supply": max_by("supply", "snapshot_timestamp"),
        "hours_seen": count("*"),
        "price_gold": to_gold_double(avg("price")),
        "low_price_gold": to_gold_double(F.min("price")),
        "high_price_gold": to_gold_double(F.max("price")),
        "price_change_ratio": avg(try_divide("price", "previous_price") - 1),
        "supply": avg("supply"),
        "listings": avg("listings"),
        "supply_change_ratio": avg(try_divide("supply", "previous_supply") - 1),
        "price_cv": avg("cv"),
        "max_price_cv": F.max("cv"),
        "stddev_gold": to_gold_double(avg("spread")),
        "price_supply_corr": correlation(
            expr("if(supply is null, null, price)"), "supply"
        ),
        "spike_hours": count_if("spiked"),
    }


def build_report_pages(
    books: DataFrame,
    item_lookup: DataFrame,
    report_filter: ReportFilter = ReportFilter(),
) -> DataFrame:
    """Build the report in long format: `page, level, item_id, item_name, day, hour, measure, value`.

    `level` is 'market' for the market-wide KPIs, then drills down through 'item', 'item_day' and
    'item_hour'. Dimensions finer than a row's level are null. Rows with a null value are dropped.
    """
    books = checkpoint(
        report_filter.apply(books, LOOKBACK_BUFFER).drop("distinct_listings")
    )
    hourly_books = report_filter.apply(
        with_previous_hour(resample_hourly(books), "price", "supply")
    ).withColumns(
        {
            "day": local_day("snapshot_timestamp", report_filter.zone),
            "spiked": SPIKE.applies(),
        }
    )
    dimensions = ["item_id", "day", "hour"]
    rollups = hourly_books.groupingSets(
        [dimensions[:1], dimensions[:2], dimensions], *dimensions
    ).agg(
        *[
            measure.cast("double").alias(name)
            for name, measure in _build_measures().items()
        ]
    )
    level = expr("if(day is null, 'item', if(hour is null, 'item_day', 'item_hour'))")
    unpivoted_measures = explode_records(
        {
            "page": lit(page),
            "measure": lit(name),
            "value": when(col("level").isin(*levels), col(name)),
        }
        for page, measures in PAGES.items()
        for name, levels in measures.items()
    )
    item_metrics = (
        with_item_names(rollups, deduplicate_item_names(item_lookup))
        .withColumn("level", level)
        .select(
            "level",
            "item_id",
            "item_name",
            "day",
            hour_start("hour").alias("hour"),
            unpivoted_measures,
        )
    )
    market_metrics = (
        compute_market_kpis(report_filter.apply(books))
        .drop("first_snapshot", "latest_snapshot")
        .unpivot([], None, "measure", "value")
        .withColumns({"page": lit("kpis"), "level": lit("market")})
    )
    report = item_metrics.unionByName(market_metrics, allowMissingColumns=True).filter(
        "value is not null"
    )
    return report.select(
        "page", "level", "item_id", "item_name", "day", "hour", "measure", "value"
    )


@query
def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return market-wide KPIs: tracked counts, time range, hourly coverage and current supply."""
    return compute_market_kpis(current_books(spark, folder))


@query
def latest_item_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's latest price and supply, and its 24-hour price change."""
    inputs = Inputs(spark, folder)
    latest_books = get_latest_books(current_books(spark, folder))
    return with_item_names(latest_books, deduplicate_item_names(inputs["item_lookup"]))


@query
def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single table that feeds all five report pages at every drill-down level."""
    inputs = Inputs(spark, folder)
    return build_report_pages(current_books(spark, folder), inputs["item_lookup"])
