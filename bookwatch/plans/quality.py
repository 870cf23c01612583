"""Data quality checks for the stored history, pending batches and manually maintained lists."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
)

from bookwatch.functions.clock import (
    HOURS_PER_DAY,
    hour_start,
    shift_timestamp,
    utc_day,
)
from bookwatch.functions.columns import explode_matching_labels
from bookwatch.functions.stats import total
from bookwatch.operators.checks import Constraints, count_copies, pass_or_fail
from bookwatch.operators.skew import lookup_join, salted_join
from bookwatch.plans.basket import get_basket_ids, with_basket_flag
from bookwatch.plans.coverage import with_empty_hours, with_hour
from bookwatch.plans.facts import deduplicate_item_names, with_item_names
from bookwatch.plans.freshness import FRESHNESS_THRESHOLDS
from bookwatch.plans.staging import DEFAULT_FENCE, overflows_int32, with_quartiles
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, LISTING_KEY, LISTING_VALUES, Inputs
from bookwatch.sources.scratch import checkpoint

HISTORY_CONSTRAINTS = Constraints(
    not_null=[*LISTING_KEY, "item_id", "loaded_at"],
    key=LISTING_KEY,
    key_test="unique_snapshot_listing",
)

BATCH_ROW_KEY = ["batch_id", "row_no"]


def lacks_required_field() -> Column:
    """Return a predicate for listings that can't be stored because a required field is null."""
    return expr("snapshot_timestamp is null or auction_id is null or item_id is null")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name for later aggregation, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def audit_grain(listings: DataFrame) -> DataFrame:
    """Compare each snapshot's row count with its distinct listing and item counts."""
    item_stats = (
        listings.groupBy(*BOOK_KEY)
        .count()
        .groupBy("snapshot_timestamp")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("item_count"),
            F.max("count").alias("max_rows_per_item"),
        )
    )
    listing_counts = listings.groupBy("snapshot_timestamp").agg(
        count_distinct("auction_id").alias("listing_count")
    )
    return item_stats.join(listing_counts, "snapshot_timestamp").selectExpr(
        "snapshot_timestamp",
        "row_count",
        "listing_count",
        "item_count",
        "max_rows_per_item",
        "row_count - item_count as rows_lost_by_item_key",
        "item_count >= 2 and max_rows_per_item = 1 as collapsed",
    )


def check_batches(backlog: DataFrame) -> DataFrame:
    """Count constraint violations per batch. Redelivered rows are counted once."""
    null_checks = {
        "null_snapshots": isnull("snapshot_timestamp"),
        "null_auction_ids": isnull("auction_id"),
        "null_item_ids": isnull("item_id"),
    }
    distinct_rows = backlog.groupBy(
        *BATCH_ROW_KEY, *LISTING_KEY, "item_id", "quantity"
    ).count()
    key_stats = distinct_rows.groupBy("batch_id", *LISTING_KEY).agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("distinct_rows"),
        *[count_if(condition).alias(name) for name, condition in null_checks.items()],
        count_if(overflows_int32("quantity")).alias("oversized_quantities"),
    )
    is_duplicate = expr("distinct_rows > 1 and null_snapshots + null_auction_ids = 0")
    batch_stats = key_stats.groupBy("batch_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ["delivered_rows", "distinct_rows", *null_checks]
        ],
        count_if(is_duplicate).alias("repeated_keys"),
        F.sum("oversized_quantities").alias("oversized_quantities"),
    )
    status = (
        when(greatest(*null_checks) > 0, "error")
        .when(greatest("repeated_keys", "oversized_quantities") > 0, "warn")
        .otherwise("pass")
    )
    return batch_stats.withColumn("status", status)


def find_conflicts(backlog: DataFrame, history: DataFrame) -> DataFrame:
    """Return batch rows whose key is already stored with different values, with both versions."""

    def prefix_values(df: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
        values = [col(name).alias(f"{prefix}_{name}") for name in LISTING_VALUES]
        return df.select(*extra_cols, *LISTING_KEY, *values)

    snapshots = backlog.select("snapshot_timestamp").distinct()
    stored = prefix_values(
        lookup_join(history, snapshots, snapshots.columns, "left_semi"), "stored"
    )
    incoming = prefix_values(backlog, "offered", *BATCH_ROW_KEY)
    values_differ = " or ".join(
        f"offered_{n} is distinct from stored_{n}" for n in LISTING_VALUES
    )
    value_cols = [
        f"{prefix}_{name}"
        for name in LISTING_VALUES
        for prefix in ("offered", "stored")
    ]
    conflicts = salted_join(incoming, stored, LISTING_KEY, "inner").filter(
        values_differ
    )
    return conflicts.select(*BATCH_ROW_KEY, *LISTING_KEY, *value_cols).distinct()


def find_config_problems(
    basket: DataFrame, lookup: DataFrame, catalog: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per item and type of inconsistency across the four sources."""
    combined = _union_by_name(
        basket.selectExpr("item_id", "true as in_basket"),
        lookup.filter("item_id is not null").selectExpr(
            "item_id", "true as in_lookup", "item_name"
        ),
        catalog.selectExpr(
            "item_id", "true as in_catalog", "name.en_us as catalog_name"
        ),
        listings.groupBy("item_id").count(),
    )
    items = combined.groupBy("item_id").agg(
        *[count(name).alias(name) for name in ("in_basket", "in_lookup", "in_catalog")],
        F.min("item_name").alias("first_name"),
        F.max("item_name").alias("last_name"),
        F.max("catalog_name").alias("catalog_name"),
        total("count").alias("raw_rows"),
    )
    checks = {
        "basket_repeat": "in_basket > 1",
        "lookup_repeat": "in_lookup > 1",
        "no_name": "(in_basket > 0 or raw_rows > 0) and first_name is null",
        "not_in_basket": "in_lookup > 0 and in_basket = 0",
        "not_in_catalog": "in_basket > 0 and in_catalog = 0",
        "name_differs": "first_name != catalog_name or last_name != catalog_name",
        "never_listed": "in_basket > 0 and raw_rows = 0",
    }
    problem = explode_matching_labels(
        {name: expr(condition) for name, condition in checks.items()}
    )
    return items.select("item_id", problem.alias("problem"), "raw_rows")


def run_daily_checks(
    listings: DataFrame,
    basket: DataFrame,
    lookup: DataFrame,
    continued_on: date | None = None,
) -> DataFrame:
    """Count failures of eight checks for each UTC day from the first day with data to the last.

    If the history has rows before `listings`, set `continued_on` to the day it resumes. The
    report then starts on that day, and the hours before its first row count as missing.
    """
    day = utc_day("snapshot_timestamp").alias("day")
    day_of_hour = utc_day(hour_start("hour")).alias("day")
    is_late = col("loaded_at") > shift_timestamp(
        "snapshot_timestamp", FRESHNESS_THRESHOLDS.warn_after
    )
    row_checks = {
        "unpriced_rows": isnull("unit_price"),
        "null_quantity_rows": isnull("quantity"),
        "late_rows": is_late,
    }
    failure_counts = [
        count_if(condition).alias(name) for name, condition in row_checks.items()
    ]
    item_hours = checkpoint(
        with_hour(listings).groupBy("hour", "item_id").agg(*failure_counts)
    )

    hours = item_hours.select("hour")
    if continued_on:
        hour_before_start = unix_date(lit(continued_on)) * HOURS_PER_DAY - 1
        calendar = with_empty_hours(
            hours.union(hours.limit(1).select(hour_before_start)).distinct()
        )
        calendar = calendar.filter(col("hour") > hour_before_start)
    else:
        calendar = with_empty_hours(hours.distinct())
    missing_hours = calendar.groupBy(day_of_hour).agg(
        count_if("missing").alias("missing_hours")
    )

    item_days = item_hours.groupBy(day_of_hour, "item_id").agg(
        *[F.sum(n).alias(n) for n in row_checks]
    )
    item_metrics = with_basket_flag(
        with_item_names(item_days, deduplicate_item_names(lookup)), basket
    ).selectExpr(
        "* except (item_id, item_name, in_basket)",
        "bigint(item_name is null) as unnamed_items",
        "bigint(in_basket) as basket_items",
    )

    listings_with_quartiles = with_quartiles(listings.filter("unit_price is not null"))
    low_outliers = listings_with_quartiles.filter(
        col("unit_price") < DEFAULT_FENCE.bounds().floor
    )
    duplicate_keys = count_copies(listings, LISTING_KEY).filter("copies > 1")

    metrics = _union_by_name(
        missing_hours,
        item_metrics,
        low_outliers.select(day, lit(1).alias("penny_rows")),
        duplicate_keys.select(day, lit(1).alias("repeated_keys")),
    )
    daily_totals = metrics.groupBy("day").agg(
        *[total(name).alias(name) for name in metrics.columns[1:]]
    )
    absent_count = get_basket_ids(basket).agg(count("*")).scalar() - col("basket_items")
    return (
        daily_totals.withColumn("absent_basket_items", absent_count)
        .drop("basket_items")
        .unpivot("day", None, "check_name", "failures")
        .withColumn("status", pass_or_fail("failures"))
    )


@query
def history_constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the history's not-null and unique key constraints, which file storage can't enforce."""
    return HISTORY_CONSTRAINTS.report(Inputs(spark, folder)["raw_listings"])


@query
def key_grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag snapshots with only one listing per item and count rows an item-level key would drop."""
    return audit_grain(Inputs(spark, folder)["raw_listings"])


@query
def batch_constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pending batches would be rejected or would load with warnings."""
    return check_batches(Inputs(spark, folder)["listing_backlog"])


@query
def skipped_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report replayed listings that conflict with the history and would be silently skipped."""
    inputs = Inputs(spark, folder)
    return find_conflicts(inputs["listing_backlog"], inputs["raw_listings"])


@query
def config_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the manually maintained basket and name lookup against the catalogue and history."""
    inputs = Inputs(spark, folder)
    return find_config_problems(
        inputs["basket"],
        inputs["item_lookup"],
        inputs["item_catalog"],
        inputs["raw_listings"],
    )
