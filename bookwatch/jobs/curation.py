"""Maintain reference data that used to be edited manually: item names, the basket and tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwatch.jobs.ingest import store_basket, tracked_items
from bookwatch.plans.facts import get_min_prices, deduplicate_item_names
from bookwatch.plans.names import get_matched_names, merge_names, resolve_searches
from bookwatch.plans.staging import filter_priced_since
from bookwatch.plans.tiers import MIN_SHARE, MIN_SNAPSHOTS, assign_tiers_by_vote
from bookwatch.registry import query
from bookwatch.sources.inputs import Inputs, read_input, write_output
from bookwatch.sources.scratch import checkpoint
from bookwatch.warehouse import Warehouse, create_scratch_warehouse


def store_lookup(warehouse: Warehouse, lookup: DataFrame) -> DataFrame:
    """Overwrite the item names with `lookup`, without deduplicating, and return them.

    Previously resolved names are preserved for ids that are missing or unnamed in `lookup`.
    """
    names = warehouse["item_names"]
    resolved = warehouse["resolved_names"]
    if resolved.version().number:
        fallback_names = resolved.read().join(lookup.dropna(), "item_id", "left_anti")
        lookup = lookup.join(fallback_names, "item_id", "left_anti").unionByName(
            fallback_names
        )
    names.replace(lookup)
    return names.read()


def load_lookup(warehouse: Warehouse, path: str) -> DataFrame:
    """Load the lookup file at `path` into the warehouse, and return the item names."""
    return store_lookup(warehouse, read_input(warehouse.spark, "item_lookup", path))


def propose_basket(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    """Store the ids that `searches` matched as a proposed basket; return every search's outcome."""
    resolved = resolve_searches(searches)
    warehouse["proposed_basket"].replace(get_matched_names(resolved))
    return resolved.drop("searched_at")


def adopt_resolved_names(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    """Fill in missing item names from `searches`; return all ids, each with its `action`."""
    names = warehouse["item_names"]
    matched_names = get_matched_names(resolve_searches(searches))
    merged = checkpoint(
        merge_names(deduplicate_item_names(names.read()), matched_names)
    )
    changes = merged.filter("action != 'kept'")
    if not changes.isEmpty():
        for table in (warehouse["resolved_names"], names):
            table.upsert(changes, changes.select("item_id"))
    return merged


def track_searched_items(
    warehouse: Warehouse, searches: DataFrame, basket: DataFrame | None = None
) -> None:
    """Add the items that `searches` matched to the stored basket, and fill in their missing names.

    The next ingest loads their listings, including a backfill from previously processed pulls.
    """
    adopt_resolved_names(warehouse, searches)
    propose_basket(warehouse, searches)
    store_basket(
        warehouse, tracked_items(warehouse, basket), warehouse["proposed_basket"].read()
    )


def decide_tiers(
    warehouse: Warehouse,
    priced_listings: DataFrame,
    pairs: DataFrame,
    min_snapshots: int = MIN_SNAPSHOTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Recompute the votes from `priced_listings`, overwrite the tier table, and return it."""
    votes = warehouse["tier_votes"]
    votes.replace(
        assign_tiers_by_vote(
            get_min_prices(priced_listings), pairs, min_snapshots, min_share
        )
    )
    return votes.read()


@query
def load_item_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Export the item names to an editable CSV, and load that file back as the lookup."""
    warehouse = create_scratch_warehouse(spark)
    path = f"{warehouse.root}/item_lookup.csv"
    write_output(Inputs(spark, folder)["item_lookup"], path)
    return load_lookup(warehouse, path)


@query
def resolve_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each searched name to an id, or to the best candidates for manual review."""
    return propose_basket(
        create_scratch_warehouse(spark), Inputs(spark, folder)["name_searches"]
    )


@query
def merge_resolved_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lookup, fill in missing names from the searches, and return the merged names."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse["item_names"].replace(deduplicate_item_names(inputs["item_lookup"]))
    return adopt_resolved_names(warehouse, inputs["name_searches"])


@query
def tier_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's Gold id if enough snapshots agree to rule out a brief price inversion."""
    inputs = Inputs(spark, folder)
    priced_listings = filter_priced_since(inputs["raw_listings"])
    return decide_tiers(
        create_scratch_warehouse(spark), priced_listings, inputs["tier_pairs"]
    )
