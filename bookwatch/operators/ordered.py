"""Running aggregates and ranks over groups that may be too large for one window partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from bookwatch.sources.scratch import checkpoint

Measure = tuple[Callable[[str], Column], Column]
"""An aggregate that can merge its own partial results (`F.sum`, `F.max`), and its input column."""


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    oversized: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add each of `measures`, aggregated over the preceding rows of the same `key`; null if none.

    Groups that may be `oversized` are split into blocks that are processed in parallel. Each
    block is aggregated to one row, and a running aggregate of those rows per key gives each block
    its initial value. `order_by` must have no ties within a key.

    If given, `block` must be non-decreasing along `order_by`, and `df` is read twice. Otherwise,
    range partitioning creates evenly sized blocks.
    """

    def accumulate(
        input_df: DataFrame, partition_cols: Sequence, sort_cols: Sequence
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: aggregate(name).over(preceding)
                for name, (aggregate, _) in measures.items()
            }
        )

    df = df.withColumns({name: value for name, (_, value) in measures.items()})
    if not oversized:
        return accumulate(df, key, order_by)
    if block is None:
        # Range boundaries can change on recomputation, so checkpoint the block ids before use.
        partitioned_df = checkpoint(df).repartitionByRange(*key, *order_by)
        blocks_df = checkpoint(
            partitioned_df.withColumn("_block", spark_partition_id())
        )
    else:
        blocks_df = df.withColumn("_block", block)

    block_aggs_df = blocks_df.groupBy(*key, "_block").agg(
        *[aggregate(name).alias(name) for name, (aggregate, _) in measures.items()]
    )
    offsets_df = accumulate(block_aggs_df, key, ["_block"]).withColumn(
        "_is_row", lit(False)
    )
    combined_df = blocks_df.withColumn("_is_row", lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    accumulated_df = accumulate(combined_df, [*key, "_block"], ["_is_row", *order_by])
    return accumulated_df.filter("_is_row").drop("_block", "_is_row")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number by `order_by`, without a single-partition sort."""
    counted_df = with_preceding_aggregates(
        df, [], order_by, {"position": (F.sum, lit(1))}
    )
    return counted_df.withColumn("position", expr("int(coalesce(position, 0) + 1)"))


def top_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each `key`, ranked by `order_by`.

    Spark applies limits of up to 1,000 both before and after the shuffle, so each task shuffles
    at most `limit` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )
