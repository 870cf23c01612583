"""Load the order book aggregates used by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwatch.jobs.incremental import IncrementalRefresh
from bookwatch.operators.skew import lookup_join
from bookwatch.plans.facts import books_from_facts, build_item_books
from bookwatch.plans.staging import CUTOFF, DEFAULT_FENCE
from bookwatch.sources.inputs import BOOK_KEY, Inputs
from bookwatch.warehouse import Warehouse


def current_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `build_item_books` result for `folder`, scanning as few listings as possible.

    If the folder is a warehouse whose facts were built with the default cutoff and outlier fence,
    those facts are reused and only books with new listings are recomputed.
    """
    warehouse = Warehouse(spark, str(folder))
    history = warehouse["listing_history"]
    facts = warehouse["book_facts"]
    refresh = IncrementalRefresh(history, CUTOFF, DEFAULT_FENCE)
    if not refresh.can_update(facts):
        return build_item_books(Inputs(spark, folder)["raw_listings"])
    stale_keys = refresh.stale_books(facts)
    stored_books = books_from_facts(facts.read())
    if stale_keys is None:
        return stored_books
    recomputed = build_item_books(history.read(stale_keys))
    return lookup_join(stored_books, stale_keys, BOOK_KEY, "left_anti").unionByName(
        recomputed
    )
