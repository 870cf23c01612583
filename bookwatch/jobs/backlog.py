"""Load spooled batches of listings, which may be late, duplicated or invalid."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from bookwatch.jobs.ingest import with_load_time
from bookwatch.jobs.models import refresh_facts
from bookwatch.operators.dedup import first_wins
from bookwatch.operators.skew import MaterializedLookup, lookup_join
from bookwatch.plans.facts import PRICE_AND_SUPPLY
from bookwatch.plans.quality import BATCH_ROW_KEY, lacks_required_field
from bookwatch.plans.staging import CUTOFF, DEFAULT_FENCE, Fence, filter_priced_since
from bookwatch.registry import query
from bookwatch.sources.inputs import BOOK_KEY, LISTING_COLUMNS, LISTING_KEY, Inputs
from bookwatch.sources.scratch import checkpoint
from bookwatch.warehouse import Warehouse, copy_to_scratch_warehouse

DELIVERY_KEY = ["received_at", *BATCH_ROW_KEY]


class LoadResult(NamedTuple):
    """History rows for a load's incoming keys, split into newly added and existing rows."""

    added: DataFrame
    existing: DataFrame


def load_batches(warehouse: Warehouse, backlog: DataFrame) -> LoadResult:
    """Append new listings from valid batches, and quarantine invalid batches in full.

    A row with a missing key or item indicates a faulty extraction, so its whole batch is rejected.
    Deduplication keeps the stored listing if there is one, and otherwise the first to arrive.
    """
    invalid_ids = MaterializedLookup.of(
        backlog.filter(lacks_required_field()).select("batch_id").distinct()
    )
    if invalid_ids.count:
        rejected = lookup_join(backlog, invalid_ids, ["batch_id"], "left_semi")
        warehouse["quarantined_batches"].insert_new(rejected.distinct(), DELIVERY_KEY)

    accepted = lookup_join(
        backlog.drop("received_at"), invalid_ids, ["batch_id"], "left_anti"
    )
    deduped = checkpoint(
        first_wins(accepted, LISTING_KEY, BATCH_ROW_KEY).select(*LISTING_COLUMNS)
    )
    return LoadResult(
        *warehouse["listing_history"].insert_or_find(
            with_load_time(deduped), LISTING_KEY
        )
    )


def merge_batches(
    warehouse: Warehouse,
    backlog: DataFrame,
    cutoff: datetime = CUTOFF,
    fence: Fence = DEFAULT_FENCE,
) -> DataFrame:
    """Load late-arriving batches and recompute facts only for books with new priced listings.

    Returns those facts with an `action` column: 'inserted', 'updated' or 'unchanged'.
    """
    history = warehouse["listing_history"]
    facts = warehouse["book_facts"]
    refresh_facts(facts, history, cutoff, fence)
    added = load_batches(warehouse, backlog).added
    affected_keys = checkpoint(
        filter_priced_since(added, cutoff).select(*BOOK_KEY).distinct()
    )
    measures = struct(*PRICE_AND_SUPPLY)
    previous_facts = facts.read(affected_keys).select(
        *BOOK_KEY, measures.alias("before")
    )
    refresh_facts(facts, history, cutoff, fence)

    action = (
        when(isnull("before"), "inserted")
        .when(col("before") == measures, "unchanged")
        .otherwise("updated")
    )
    joined = facts.read(affected_keys).join(previous_facts, BOOK_KEY, "left")
    return joined.select(*BOOK_KEY, *PRICE_AND_SUPPLY, action.alias("action"))


@query
def load_listing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog into a copy of the history, and return each accepted listing as stored."""
    inputs = Inputs(spark, folder)
    result = load_batches(copy_to_scratch_warehouse(inputs), inputs["listing_backlog"])
    added = result.added.select(*LISTING_COLUMNS, lit("added").alias("outcome"))
    return added.union(result.existing.select(*LISTING_COLUMNS, lit("existing")))


@query
def merge_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, merge the backlog into it, and return the affected facts."""
    inputs = Inputs(spark, folder)
    return merge_batches(copy_to_scratch_warehouse(inputs), inputs["listing_backlog"])
