"""Gap alerts for items that are missing from snapshots for too long.

The stream's only state is *presence intervals*: periods in which an item had no gap long enough to
trigger an alert. A late snapshot extends an interval, starts a new one or merges two, and alerts
are the gaps between intervals. State therefore grows with the number of alerts, not of snapshots.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead
from pyspark.sql.streaming import DataStreamWriter

from bookwatch.functions.clock import seconds_between, shift_timestamp
from bookwatch.plans.freshness import FRESHNESS_THRESHOLDS, FreshnessThresholds
from bookwatch.plans.staging import CUTOFF, filter_since
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.streaming.runner import Source, catch_up, for_each_batch
from bookwatch.warehouse import Warehouse, create_scratch_warehouse


def merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge an item's `(first_seen, last_seen)` intervals that overlap or are within `max_gap`."""
    item_window = Window.partitionBy("item_id").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence", col("first_seen") > shift_timestamp(previous_end, max_gap)
        )
        .withColumn("spell", count_if("after_silence").over(item_window))
        .groupBy("item_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("spell")
    )


def build_gap_alerts(
    intervals: DataFrame, limits: FreshnessThresholds = FRESHNESS_THRESHOLDS
) -> DataFrame:
    """Return alerts for gaps that exceed `limits`. Open gaps run to the latest snapshot overall."""
    resumed_at = lead("first_seen").over(
        Window.partitionBy("item_id").orderBy("first_seen")
    )
    latest_snapshot = intervals.agg(F.max("last_seen")).scalar()
    gap_seconds = seconds_between("last_seen", coalesce("resumed_at", "now"))
    alerts = intervals.withColumns(
        {"resumed_at": resumed_at, "now": latest_snapshot}
    ).select(
        "item_id",
        col("last_seen").alias("silent_since"),
        "resumed_at",
        gap_seconds.alias("silent_seconds"),
        limits.status(gap_seconds).alias("severity"),
    )
    return alerts.filter("severity != 'pass'")


def follow_gaps(
    warehouse: Warehouse,
    listings: Source,
    cutoff: datetime = CUTOFF,
    limits: FreshnessThresholds = FRESHNESS_THRESHOLDS,
) -> DataStreamWriter:
    """Build a stream that updates `gap_alerts` with the gaps in the snapshots received so far."""
    intervals_table = warehouse["presence_spells"]

    def process_batch(batch: DataFrame) -> None:
        book_keys = filter_since(batch, cutoff).select(*BOOK_KEY).distinct()
        new_intervals = book_keys.selectExpr(
            "item_id",
            "snapshot_timestamp as first_seen",
            "snapshot_timestamp as last_seen",
        )
        intervals_table.replace(
            merge_intervals(
                intervals_table.read().unionByName(new_intervals), limits.warn_after
            )
        )
        warehouse["gap_alerts"].replace(
            build_gap_alerts(intervals_table.read(), limits)
        )

    return for_each_batch(
        warehouse, "gaps", listings, process_batch, ["presence_spells", "gap_alerts"]
    )


@query
def stream_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing history and return the alerts for items missing for over two hours."""
    warehouse = create_scratch_warehouse(spark)
    catch_up(follow_gaps(warehouse, Inputs(spark, folder).stream("raw_listings")))
    return warehouse["gap_alerts"].read()
