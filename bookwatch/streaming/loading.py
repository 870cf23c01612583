"""Streaming ingestion that stores each listing exactly once despite duplicate or late delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bookwatch.jobs.backlog import DELIVERY_KEY
from bookwatch.jobs.ingest import INGESTED, basket_digest, ingest_pulls
from bookwatch.jobs.models import refresh_all
from bookwatch.operators.dedup import first_wins
from bookwatch.plans.quality import BATCH_ROW_KEY, lacks_required_field
from bookwatch.plans.staging import CUTOFF, DEFAULT_FENCE, Fence
from bookwatch.registry import query
from bookwatch.sources.inputs import LISTING_KEY, Inputs
from bookwatch.streaming.runner import catch_up, for_each_batch
from bookwatch.warehouse import Warehouse, create_scratch_warehouse


def follow_pulls(
    warehouse: Warehouse, pulls: DataFrame, basket: DataFrame | None = None
) -> DataStreamWriter:
    """Ingest a stream of pulls into `listing_history`, exactly as the batch job would.

    Each basket has its own checkpoint, so starting with a new basket reprocesses all pulls.
    """
    stream_name = f"ingest_{basket_digest(warehouse, basket)}"
    return for_each_batch(
        warehouse,
        stream_name,
        pulls,
        lambda batch: ingest_pulls(warehouse, batch, basket),
        INGESTED,
    )


def follow_and_refresh(
    warehouse: Warehouse,
    pulls: DataFrame,
    basket: DataFrame | None,
    lookup: DataFrame,
    cutoff: datetime = CUTOFF,
    fence: Fence = DEFAULT_FENCE,
) -> DataStreamWriter:
    """Run `refresh_all` on each micro-batch. Only a restart with a new basket reprocesses files."""

    def process_batch(batch: DataFrame) -> None:
        refresh_all(warehouse, batch, basket, lookup, cutoff, fence)

    return for_each_batch(
        warehouse, f"refresh_{basket_digest(warehouse, basket)}", pulls, process_batch
    )


def follow_backlog(warehouse: Warehouse, backlog: DataFrame) -> DataStreamWriter:
    """Deduplicate the backlog into `first_copies`, keeping each listing's first occurrence.

    Rows missing a required field are written to `quarantined_rows`.
    """

    def process_batch(batch: DataFrame) -> None:
        invalid_rows = batch.filter(lacks_required_field()).distinct()
        warehouse["quarantined_rows"].insert_new(invalid_rows, DELIVERY_KEY)
        valid_rows = batch.filter(~lacks_required_field()).drop("received_at")
        warehouse["first_copies"].insert_new(
            first_wins(valid_rows, LISTING_KEY, BATCH_ROW_KEY), LISTING_KEY
        )

    return for_each_batch(
        warehouse, "dedup", backlog, process_batch, ["quarantined_rows", "first_copies"]
    )


@query
def stream_ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw pulls into a new listing history table and return its rows."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    catch_up(follow_pulls(warehouse, inputs.stream("book_pulls"), inputs["basket"]))
    return warehouse["listing_history"].read().drop("loaded_at")


@query
def stream_dedup_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the backlog and return the first occurrence of each listing with its batch id."""
    warehouse = create_scratch_warehouse(spark)
    catch_up(follow_backlog(warehouse, Inputs(spark, folder).stream("listing_backlog")))
    return warehouse["first_copies"].read()
