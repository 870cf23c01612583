"""Freshness checks on the latest snapshot: point-in-time, hourly history and per item."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from bookwatch.functions.clock import (
    epoch_hour,
    hour_start,
    seconds_between,
    shift_timestamp,
)
from bookwatch.plans.basket import get_basket_ids
from bookwatch.plans.staging import CUTOFF
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs

REPORT_TIME = datetime(2026, 7, 28, 21, tzinfo=timezone.utc)


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for snapshot age. The defaults allow one missed hourly run."""

    warn_after: timedelta = timedelta(hours=2)
    error_after: timedelta = timedelta(hours=6)

    def status(self, age_seconds: Column) -> Column:
        """Return 'pass', 'warn' or 'error'. Upper bounds are inclusive; a null age is an error."""
        return (
            when(age_seconds <= self.warn_after.total_seconds(), "pass")
            .when(age_seconds <= self.error_after.total_seconds(), "warn")
            .otherwise("error")
        )


FRESHNESS_THRESHOLDS = FreshnessThresholds()


def _with_age(
    df: DataFrame, as_of: Column | str, thresholds: FreshnessThresholds
) -> DataFrame:
    age = seconds_between("latest_snapshot", as_of)
    return df.withColumns({"age_seconds": age, "status": thresholds.status(age)})


def check_freshness(
    listings: DataFrame,
    as_of: datetime,
    thresholds: FreshnessThresholds = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return one row with the age of the latest snapshot at `as_of`, ignoring load times."""
    latest = listings.agg(F.max("snapshot_timestamp").alias("latest_snapshot"))
    return _with_age(latest.select(lit(as_of).alias("as_of"), "*"), "as_of", thresholds)


def replay_freshness(
    listings: DataFrame,
    start: datetime = CUTOFF,
    thresholds: FreshnessThresholds = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Replay the freshness check at every whole hour after `start`, up to the last load."""
    first_check = epoch_hour(lit(start)) + 1
    next_whole_hour = (
        epoch_hour(shift_timestamp("loaded_at", -timedelta.resolution)) + 1
    )
    # Group rows by the first hourly check at which they were visible.
    hourly_loads = listings.groupBy(
        greatest(next_whole_hour, first_check).alias("hour")
    ).agg(
        F.max("snapshot_timestamp").alias("newest"),
        F.max("loaded_at").alias("last_load"),
    )
    hour_window = Window.orderBy("hour")
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    load_intervals = hourly_loads.withColumns(
        {
            "from_hour": coalesce(lag("hour").over(hour_window) + 1, first_check),
            "newest_before": F.max("newest").over(preceding_window),
            "is_last": lead("hour").over(hour_window).isNull(),
        }
    )
    checks = (
        load_intervals.withColumn("check", explode(sequence("from_hour", "hour")))
        .withColumn("checked_at", hour_start("check"))
        .filter("not is_last or checked_at <= last_load")
        .selectExpr(
            "checked_at",
            "greatest(newest_before, if(check = hour, newest, null)) as latest_snapshot",
        )
    )
    return _with_age(checks, "checked_at", thresholds)


def check_item_freshness(
    listings: DataFrame,
    basket: DataFrame,
    thresholds: FreshnessThresholds = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Check each basket item's age against the latest overall snapshot; 'never' if never listed."""
    items = listings.groupBy("item_id").agg(
        F.max("snapshot_timestamp").alias("latest_snapshot")
    )
    as_of = listings.agg(F.max("snapshot_timestamp")).scalar()
    tracked = (
        get_basket_ids(basket).join(items, "item_id", "left").withColumn("as_of", as_of)
    )
    item_ages = _with_age(tracked, "as_of", thresholds).drop("as_of")
    return item_ages.withColumn(
        "status", expr("if(latest_snapshot is null, 'never', status)")
    )


@query
def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness status of the listing history at the report time."""
    return check_freshness(Inputs(spark, folder)["raw_listings"], REPORT_TIME)


@query
def freshness_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report freshness at each past hour, using only the data loaded by that time."""
    return replay_freshness(Inputs(spark, folder)["raw_listings"])


@query
def item_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report freshness per tracked item to catch stale items that a table-level check misses."""
    inputs = Inputs(spark, folder)
    return check_item_freshness(inputs["raw_listings"], inputs["basket"])
