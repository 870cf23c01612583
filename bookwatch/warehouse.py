"""Definitions of the warehouse tables maintained by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from bookwatch.sources.inputs import LISTING_SCHEMA, SCHEMAS, Inputs
from bookwatch.sources.scratch import create_scratch_dir
from bookwatch.sources.tables import Table

_SNAPSHOT_COLUMN = "snapshot_timestamp"
_BOOK_KEY_SCHEMA = "item_id bigint, snapshot_timestamp timestamp"
_PRICE_AND_SUPPLY_SCHEMA = (
    "min_price_gold decimal(20,4), total_quantity bigint, listing_count bigint"
)
_FACTS_SCHEMA = f"{_BOOK_KEY_SCHEMA}, {_PRICE_AND_SUPPLY_SCHEMA}, price_stddev double, price_cv double"
_BOOKS_SCHEMA = f"{_FACTS_SCHEMA}, kept_rows bigint, exact_spread double"

# Table name -> (schema, time column used for daily partitioning, or None if unpartitioned).
TABLES: dict[str, tuple[str, str | None]] = {
    # Ingestion
    "listing_history": (SCHEMAS["raw_listings"], _SNAPSHOT_COLUMN),
    "market_listings": (
        f"pull_id bigint, position int, {LISTING_SCHEMA}",
        _SNAPSHOT_COLUMN,
    ),
    "pull_reports": (
        "pull_id bigint, fetched_at timestamp, snapshot_timestamp timestamp, time_source string,"
        " matched_listings bigint, matched_items bigint, basket_size bigint, basket_digest bigint",
        "fetched_at",
    ),
    "quarantined_pulls": (
        f"{SCHEMAS['book_pulls']}, reason string, bad_listings bigint",
        "fetched_at",
    ),
    "quarantined_batches": (SCHEMAS["listing_backlog"], "received_at"),
    # Models
    "item_names": (SCHEMAS["item_lookup"], None),
    "resolved_names": (SCHEMAS["item_lookup"], None),
    "kept_listings": (LISTING_SCHEMA, _SNAPSHOT_COLUMN),
    "book_facts": (_BOOKS_SCHEMA, _SNAPSHOT_COLUMN),
    "fact_tests": (
        "test_name string, rows_tested bigint, failures bigint, status string",
        None,
    ),
    "failing_facts": (f"test_name string, {_FACTS_SCHEMA}, item_name string", None),
    "view_databases": ("database string", None),
    # Curation and reporting
    "proposed_basket": (SCHEMAS["item_lookup"], None),
    "widened_basket": (SCHEMAS["basket"], None),
    "tier_votes": (
        "name string, snapshots bigint, low_dearer bigint, high_dearer bigint, ties bigint,"
        " status string, gold_id bigint",
        None,
    ),
    "quality_report": (
        "day date, check_name string, failures bigint, status string",
        None,
    ),
    # Streaming
    "first_copies": (f"{LISTING_SCHEMA}, batch_id bigint", _SNAPSHOT_COLUMN),
    "quarantined_rows": (SCHEMAS["listing_backlog"], "received_at"),
    "received_listings": (LISTING_SCHEMA, _SNAPSHOT_COLUMN),
    "live_facts": (_BOOKS_SCHEMA, _SNAPSHOT_COLUMN),
    "spike_alerts": (
        f"{_BOOK_KEY_SCHEMA}, previous_snapshot timestamp, price_ratio double, supply_ratio double",
        _SNAPSHOT_COLUMN,
    ),
    "hourly_listings": (LISTING_SCHEMA, _SNAPSHOT_COLUMN),
    "hourly_market": (
        "item_id bigint, snapshot_hour timestamp, row_count bigint, min_price_gold decimal(20,4),"
        " max_price_gold decimal(20,4), avg_price_gold double, price_stddev double,"
        " total_quantity bigint",
        "snapshot_hour",
    ),
    "board_listings": (LISTING_SCHEMA, _SNAPSHOT_COLUMN),
    "price_board": (
        f"{_BOOK_KEY_SCHEMA}, {_PRICE_AND_SUPPLY_SCHEMA}, dropped_count bigint",
        None,
    ),
    "presence_spells": (
        "item_id bigint, first_seen timestamp, last_seen timestamp",
        None,
    ),
    "gap_alerts": (
        "item_id bigint, silent_since timestamp, resumed_at timestamp, silent_seconds double,"
        " severity string",
        None,
    ),
    "tier_lows": (f"{_BOOK_KEY_SCHEMA}, price bigint", _SNAPSHOT_COLUMN),
    "tier_confirmations": (
        "name string, snapshots bigint, first_confirmed_at timestamp,"
        " last_confirmed_at timestamp, gold_id bigint, last_snapshot timestamp,"
        " last_dearer_id bigint, last_run bigint",
        None,
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables and streaming checkpoints. Unwritten tables read as empty."""

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.root, name, *TABLES[name])

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root.rstrip('/')}/_checkpoints/{stream_name}"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory for temporary job output."""
    return Warehouse(spark, create_scratch_dir(spark))


def copy_to_scratch_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse whose history is a shallow clone of the input `raw_listings`."""
    warehouse = create_scratch_warehouse(inputs.spark)
    history = inputs.history()
    paths = history.data_paths() if history else [inputs.path("raw_listings")]
    warehouse["listing_history"].adopt(*paths)
    return warehouse
