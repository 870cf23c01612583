"""The daily data-quality report."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from bookwatch.jobs.ingest import tracked_items
from bookwatch.plans.quality import run_daily_checks
from bookwatch.plans.staging import CUTOFF
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.scratch import checkpoint
from bookwatch.warehouse import Warehouse, copy_to_scratch_warehouse


def monitor_quality(
    warehouse: Warehouse,
    basket: DataFrame | None,
    lookup: DataFrame,
    cutoff: datetime = CUTOFF,
    first_day: date | None = None,
) -> DataFrame:
    """Check each UTC day of the history, upsert the results, and return the full report.

    If `first_day` is set, earlier days are unchanged and results from that day on match a full run.
    """
    history = warehouse["listing_history"]
    report = warehouse["quality_report"]
    start = max(cutoff, datetime.combine(first_day or date.min, time.min, timezone.utc))
    has_prior_data = (
        start > cutoff and not history.read_between(cutoff, start).isEmpty()
    )
    inputs = history.read_between(start), tracked_items(warehouse, basket), lookup
    results = checkpoint(
        run_daily_checks(*inputs, continued_on=first_day if has_prior_data else None)
    )
    report.upsert(results, results.select("day").distinct())
    return report.read()


@query
def quality_monitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all daily quality checks since the cutoff, and return the monitoring table."""
    inputs = Inputs(spark, folder)
    return monitor_quality(
        copy_to_scratch_warehouse(inputs), inputs["basket"], inputs["item_lookup"]
    )
