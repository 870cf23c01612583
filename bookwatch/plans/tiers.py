"""Infer which of a commodity's two item ids is the Gold tier.

The source has no tier field, and the higher id is often not Gold. Gold costs more than Silver, so
the tier is inferred by comparing both ids' minimum prices in the same snapshot. Outliers are not
removed here; use `kept_listings` instead of raw listings to prevent a near-zero price from
reversing a comparison.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lower,
    sequence,
    struct,
    trim,
    try_divide,
    when,
)

from bookwatch.functions.clock import epoch_hour, shift_timestamp
from bookwatch.functions.columns import as_column
from bookwatch.functions.money import format_gold, to_gold
from bookwatch.operators.skew import lookup_join
from bookwatch.plans.basket import with_basket_flag
from bookwatch.plans.facts import get_min_prices
from bookwatch.plans.staging import filter_priced_since
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.pulls import (
    market_listings,
    get_latest_usable_pulls,
    parse_pulls,
)

MIN_SNAPSHOTS = 24
MIN_SHARE = 0.75
CONFIRMATION_STREAK = 12
NOTE_MAX_AGE = timedelta(hours=2)

_PAIR_KEY = ["name", "low_id", "high_id"]


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one per `item_id`."""
    return pairs.withColumn("item_id", explode(array("low_id", "high_id")))


def get_pair_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct `item_id` values across all pairs."""
    return explode_pairs(pairs).select("item_id").distinct()


def _id_with_greater_value(
    low_id_value: Column | str, high_id_value: Column | str
) -> Column:
    """Return the id in the pair with the greater value, or null on a tie."""
    low = as_column(low_id_value)
    high = as_column(high_id_value)
    return when(low > high, col("low_id")).when(high > low, col("high_id"))


def _min_price_for_side(id_col: str) -> Column:
    return F.min(when(col("item_id") == col(id_col), col("price")))


def find_shared_snapshots(min_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and snapshot in which both ids have a price.

    `dearer_id` is the higher-priced id, or null on a tie.
    """
    prices = lookup_join(min_prices, explode_pairs(pairs), ["item_id"], "inner")
    return (
        # Each pair has at most two rows per snapshot, and all downstream steps are keyed by pair.
        prices.repartition("name")
        .groupBy(*_PAIR_KEY, "snapshot_timestamp")
        .agg(
            _min_price_for_side("low_id").alias("low_price"),
            _min_price_for_side("high_id").alias("high_price"),
        )
        .filter("low_price is not null and high_price is not null")
        .withColumn("dearer_id", _id_with_greater_value("low_price", "high_price"))
    )


def _count_tier_votes(min_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each pair's shared snapshots, how often each id was priced higher, and ties."""
    counts = (
        find_shared_snapshots(min_prices, pairs)
        .groupBy("name")
        .agg(
            count("*").alias("snapshots"),
            expr("count_if(low_price > high_price)").alias("low_dearer"),
            expr("count_if(low_price < high_price)").alias("high_dearer"),
            expr("count_if(low_price = high_price)").alias("ties"),
        )
    )
    return pairs.join(counts, "name", "left").fillna(0, counts.columns[1:])


def assign_tiers_by_vote(
    min_prices: DataFrame,
    pairs: DataFrame,
    min_snapshots: int = MIN_SNAPSHOTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Assign Gold to the id priced higher in at least `min_share` of the shared snapshots.

    A pair needs at least `min_snapshots` shared snapshots to be decided.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError("min_share must be above one half, or both ids could win.")
    leading_share = try_divide(greatest("low_dearer", "high_dearer"), "snapshots")
    status = (
        when(col("snapshots") < min_snapshots, "too_few")
        .when(leading_share >= min_share, "decided")
        .otherwise("contested")
    )
    gold_id = expr(
        "if(status = 'decided', if(low_dearer > high_dearer, low_id, high_id), null)"
    )
    votes = (
        _count_tier_votes(min_prices, pairs)
        .withColumn("status", status)
        .withColumn("gold_id", gold_id)
    )
    return votes.drop("low_id", "high_id")


def _with_streaks(shared_snapshots: DataFrame) -> DataFrame:
    """Label streaks of the same `dearer_id` with an id (`spell`) and 1-based position (`run`)."""
    window = Window.partitionBy("name").orderBy("snapshot_timestamp")
    row_number = F.row_number().over(window)
    continues_streak = lag("dearer_id").over(window) == col("dearer_id")
    return (
        shared_snapshots.withColumns(
            {
                "place": row_number,
                "start": when(continues_streak, None).otherwise(row_number),
            }
        )
        .withColumn("spell", F.max("start").over(window))
        .withColumn("run", expr("place - spell + 1"))
    )


def find_streaks(min_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each streak in which the same id was priced higher. Ties and gaps don't end it."""
    untied_snapshots = find_shared_snapshots(min_prices, pairs).filter(
        "dearer_id is not null"
    )
    return (
        _with_streaks(untied_snapshots)
        .groupBy("name", "spell")
        .agg(
            F.min("snapshot_timestamp").alias("first_snapshot"),
            F.max("snapshot_timestamp").alias("last_snapshot"),
            F.min("dearer_id").alias("dearer_id"),
            count("*").alias("snapshots"),
            to_gold(expr("max(abs(low_price - high_price))")).alias("max_gap_gold"),
        )
        .drop("spell")
    )


def confirm_tiers(
    min_prices: DataFrame,
    pairs: DataFrame,
    previous_state: DataFrame,
    min_streak: int = CONFIRMATION_STREAK,
) -> DataFrame:
    """Confirm an id as Gold once it is priced higher in `min_streak` consecutive snapshots.

    Returns the first and last confirmation times and the latest confirmed id. A tie resets the
    streak. Pairs in `previous_state` are updated incrementally, using only snapshots after their
    `last_snapshot`. Pairs with no new snapshots are omitted.
    """
    states = previous_state.select("name", struct("*").alias("was"))
    shared_snapshots = find_shared_snapshots(min_prices, pairs).join(
        states, "name", "left"
    )
    confirmed_at = (
        f"if(run >= {min_streak} and dearer_id is not null, snapshot_timestamp, null)"
    )
    return (
        _with_streaks(
            shared_snapshots.filter(
                "was is null or snapshot_timestamp > was.last_snapshot"
            )
        )
        .withColumn("goes_on", expr("spell = 1 and dearer_id = was.last_dearer_id"))
        .withColumn("run", expr("run + if(goes_on, was.last_run, 0)"))
        .withColumn("confirmed_at", expr(confirmed_at))
        .groupBy("name", "was")
        .agg(
            expr("count(*) + coalesce(was.snapshots, 0) as snapshots"),
            expr(
                "coalesce(was.first_confirmed_at, min(confirmed_at)) as first_confirmed_at"
            ),
            expr(
                "coalesce(max(confirmed_at), was.last_confirmed_at) as last_confirmed_at"
            ),
            expr("coalesce(max_by(dearer_id, confirmed_at), was.gold_id) as gold_id"),
            expr("max(snapshot_timestamp) as last_snapshot"),
            expr("max_by(dearer_id, snapshot_timestamp) as last_dearer_id"),
            expr("max_by(run, snapshot_timestamp) as last_run"),
        )
        .drop("was")
    )


def compare_current_prices(pulls: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the current minimum price of both ids in each pair, as numbers and formatted text."""
    listings = market_listings(get_latest_usable_pulls(pulls))
    min_prices = listings.groupBy("item_id").agg(F.min("unit_price").alias("price"))
    pair_prices = (
        lookup_join(explode_pairs(pairs), min_prices, ["item_id"], "left")
        .groupBy(*_PAIR_KEY)
        .agg(
            to_gold(_min_price_for_side("low_id")).alias("low_min_gold"),
            to_gold(_min_price_for_side("high_id")).alias("high_min_gold"),
        )
    )
    return pair_prices.withColumns(
        {
            "low_text": format_gold("low_min_gold"),
            "high_text": format_gold("high_min_gold"),
        }
    )


def audit_basket_tiers(
    min_prices: DataFrame, pairs: DataFrame, basket: DataFrame
) -> DataFrame:
    """Infer each pair's Gold id by majority vote and report which tiers are in the basket."""
    basket_flags = with_basket_flag(pairs, basket, "low_id", "holds_low")
    basket_flags = with_basket_flag(basket_flags, basket, "high_id", "holds_high")
    votes = _count_tier_votes(min_prices, pairs).withColumn(
        "gold_id", _id_with_greater_value("low_dearer", "high_dearer")
    )
    return votes.join(basket_flags.drop("low_id", "high_id"), "name").selectExpr(
        "name",
        "snapshots",
        "gold_id",
        "gold_id = greatest(low_id, high_id) as higher_id_is_gold",
        """case when holds_low and holds_high then 'both'
                when not (holds_low or holds_high) then 'neither'
                when gold_id is null then 'undecided'
                when gold_id = if(holds_low, low_id, high_id) then 'gold'
                else 'silver' end as basket_holds""",
    )


def match_noted_prices(
    price_checks: DataFrame,
    min_prices: DataFrame,
    pairs: DataFrame,
    max_age: timedelta = NOTE_MAX_AGE,
) -> DataFrame:
    """Match each in-game price check to the closest-priced id in its pair, as of `seen_at`.

    The join is bucketed by hour, so each check only joins to snapshots in the few hourly buckets
    that cover its `max_age` lookback.
    """
    normalized_name = lower(trim("name")).alias("tidy_name")
    valid_checks = price_checks.select(
        "check_id",
        normalized_name,
        lower(trim("tier")).alias("tier"),
        "seen_at",
        "price_gold",
    ).filter(
        "tier in ('gold', 'silver') and seen_at is not null and price_gold is not null"
    )
    paired_checks = lookup_join(
        valid_checks, pairs.select(normalized_name, *_PAIR_KEY), ["tidy_name"], "inner"
    )

    seen_hour = epoch_hour("seen_at")
    hour_buckets = explode(
        sequence(seen_hour - ceil(max_age / timedelta(hours=1)), seen_hour)
    )
    prices = find_shared_snapshots(min_prices, pairs).select(
        "name",
        epoch_hour("snapshot_timestamp").alias("hour"),
        "snapshot_timestamp",
        "low_price",
        "high_price",
    )
    in_lookback = col("snapshot_timestamp").between(
        shift_timestamp("seen_at", -max_age), col("seen_at")
    )
    snapshot = when(
        in_lookback, struct("snapshot_timestamp", "low_price", "high_price")
    )
    latest_snapshots = (
        lookup_join(
            paired_checks.withColumn("hour", hour_buckets),
            prices,
            ["name", "hour"],
            "left",
        )
        .groupBy("check_id", *_PAIR_KEY, "tier", "price_gold")
        .agg(F.max(snapshot).alias("snapshot"))
    )

    low_diff = F.abs(to_gold("snapshot.low_price") - col("price_gold"))
    high_diff = F.abs(to_gold("snapshot.high_price") - col("price_gold"))
    return latest_snapshots.withColumn(
        "matched_id", _id_with_greater_value(-low_diff, -high_diff)
    ).selectExpr(
        "check_id",
        "name",
        "snapshot.snapshot_timestamp",
        "matched_id",
        """case when tier = 'gold' then matched_id
                when matched_id = low_id then high_id
                when matched_id = high_id then low_id end as gold_id""",
    )


@query
def compare_tier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return both tiers' current minimum prices for comparison with in-game prices."""
    inputs = Inputs(spark, folder)
    return compare_current_prices(inputs["book_pulls"], inputs["tier_pairs"])


@query
def tier_price_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find price crossovers between tiers, which indicate how reliable a single comparison is."""
    inputs = Inputs(spark, folder)
    return find_streaks(
        get_min_prices(filter_priced_since(inputs["raw_listings"])),
        inputs["tier_pairs"],
    )


@query
def basket_tier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the basket tracks each commodity's Gold id, using market-wide prices."""
    inputs = Inputs(spark, folder)
    min_prices = get_min_prices(market_listings(parse_pulls(inputs["book_pulls"])))
    return audit_basket_tiers(min_prices, inputs["tier_pairs"], inputs["basket"])


@query
def tier_from_observed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the Gold id from each manual price check; the game shows tiers but not ids."""
    inputs = Inputs(spark, folder)
    min_prices = get_min_prices(inputs["raw_listings"])
    return match_noted_prices(inputs["price_checks"], min_prices, inputs["tier_pairs"])
