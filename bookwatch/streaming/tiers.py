"""Incrementally confirm the Gold-tier item id of each pair as snapshots arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bookwatch.operators.skew import lookup_join
from bookwatch.plans.basket import in_basket
from bookwatch.plans.facts import get_min_prices
from bookwatch.plans.staging import CUTOFF, filter_priced_since
from bookwatch.plans.tiers import (
    CONFIRMATION_STREAK,
    confirm_tiers,
    get_pair_ids,
    explode_pairs,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.sources.scratch import checkpoint
from bookwatch.streaming.runner import Source, catch_up, for_each_batch
from bookwatch.warehouse import Warehouse, create_scratch_warehouse

DECISION_COLUMNS = [
    "name",
    "snapshots",
    "first_confirmed_at",
    "last_confirmed_at",
    "gold_id",
]


def follow_tiers(
    warehouse: Warehouse,
    listings: Source,
    pairs: DataFrame,
    cutoff: datetime = CUTOFF,
    run: int = CONFIRMATION_STREAK,
) -> DataStreamWriter:
    """Build a stream that incrementally updates `tier_confirmations`.

    Each pair's row stores its current streak, so newer snapshots continue from that state. A
    late-arriving row can lower a past price and so create or break a streak. The minimum price per
    paired item and snapshot is therefore stored in `tier_lows`, and only pairs with late data are
    recomputed from that history.
    """
    min_prices_table = warehouse["tier_lows"]
    confirmations_table = warehouse["tier_confirmations"]

    def process_batch(batch: DataFrame) -> None:
        batch_prices = checkpoint(
            in_basket(
                get_min_prices(filter_priced_since(batch, cutoff)), get_pair_ids(pairs)
            )
        )
        book_keys = batch_prices.select(*BOOK_KEY)
        combined_prices = min_prices_table.read(book_keys).unionByName(batch_prices)
        min_prices_table.upsert(
            combined_prices.groupBy(*BOOK_KEY).agg(F.min("price").alias("price")),
            book_keys,
        )

        previous_state = confirmations_table.read()
        affected_pairs = checkpoint(
            lookup_join(book_keys, explode_pairs(pairs), ["item_id"], "inner")
            .groupBy(*pairs.columns)
            .agg(F.min("snapshot_timestamp").alias("oldest"))
            .join(previous_state, "name", "left")
            .selectExpr(
                *pairs.columns, "coalesce(oldest <= last_snapshot, false) as is_late"
            )
        )
        on_time_pairs, late_pairs = (
            affected_pairs.filter(condition).drop("is_late")
            for condition in ("not is_late", "is_late")
        )
        updates = confirm_tiers(
            min_prices_table.read_around(book_keys), on_time_pairs, previous_state, run
        )
        if not late_pairs.isEmpty():
            updates = updates.union(
                confirm_tiers(
                    min_prices_table.read(),
                    late_pairs,
                    confirmations_table.no_rows(),
                    run,
                )
            )
        updates = checkpoint(updates)
        confirmations_table.upsert(updates, updates.select("name"))

    return for_each_batch(
        warehouse, "tiers", listings, process_batch, ["tier_lows", "tier_confirmations"]
    )


@query
def stream_tier_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing history and return each pair's confirmed Gold id.

    An id is confirmed once it has the higher price in twelve consecutive snapshots.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    catch_up(
        follow_tiers(warehouse, inputs.stream("raw_listings"), inputs["tier_pairs"])
    )
    return warehouse["tier_confirmations"].read().select(*DECISION_COLUMNS)
