"""Exact interpolated percentiles of integers, for groups of any size.

Percentiles are interpolated linearly at position p*(n-1), as in SQL's `percentile_cont`, and
returned as doubles. Quartiles of integers are multiples of 1/4, which a double represents exactly
up to 10^15.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, get, lit, percentile, size

from bookwatch.operators.skew import apply_by_group_size, lookup_join
from bookwatch.sources.scratch import checkpoint_to_parquet

HISTOGRAM_BINS = 8192
"""Histogram resolution per pass. A group has at most about 90 times this many bins."""


def with_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    oversized: bool | None = None,
) -> DataFrame:
    """Add a column per entry in `percents` with that percentile of `value_col` in the row's group.

    `value_col` must not contain nulls. Normal-sized groups need one shuffle, which a later
    aggregation on `key` reuses. Rows of `oversized` groups are not shuffled. If `oversized` is
    None, group sizes are counted to choose the strategy.
    """
    if oversized is None:
        return apply_by_group_size(
            df,
            key,
            lambda subset, is_large: with_percentiles(
                subset, key, value_col, percents, is_large
            ),
        )
    if oversized:
        percentiles = summarise_large_groups(df, key, value_col, percents)
        return lookup_join(df, percentiles.select(*key, *percents), key, "inner")
    fractions = [percent / 100 for percent in percents.values()]
    percentiles = percentile(value_col, fractions).over(Window.partitionBy(*key))
    percentile_cols = {
        name: col("_found")[index] for index, name in enumerate(percents)
    }
    return (
        df.withColumn("_found", percentiles).withColumns(percentile_cols).drop("_found")
    )


def summarise_large_groups(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's `size`, `lowest`, `highest` and `percents` without shuffling input rows.

    Each pass builds a histogram to locate the bins containing the percentiles. If such a bin
    holds multiple distinct values, the next pass subdivides only that bin. The initial bins are
    logarithmic, so values up to 10^7 take at most two passes, and any 64-bit values at most five.
    If given, `weight_col` holds each row's frequency weight.
    """
    df = df.selectExpr(*key, f"{value_col} as _value", f"{weight_col or 1} as _weight")
    is_target = " or ".join(
        f"{_percentile_weight_sql(percent)} > 0" for percent in percents.values()
    )
    group_cols = [*key, "size", "lowest", "highest"]

    group_window = Window.partitionBy(*key)
    log_bin_sql = (
        f"floor(signum(_value) * log1p(abs(double(_value))) * {HISTOGRAM_BINS})"
    )
    bins = _refine_histogram(
        df.withColumn("_below", lit(0)), key, log_bin_sql
    ).withColumns(
        {
            "size": F.sum("_copies").over(group_window),
            "lowest": F.min("_low").over(group_window),
            "highest": F.max("_high").over(group_window),
        }
    )
    while True:
        target_bins = checkpoint_to_parquet(bins.filter(is_target))
        unresolved_bins = target_bins.filter("_low < _high")
        if unresolved_bins.isEmpty():
            break
        in_range_df = lookup_join(df, unresolved_bins, key, "inner").filter(
            "_value between _low and _high"
        )
        linear_bin_sql = (
            f"(_value - _low) div ((_high - _low) div {HISTOGRAM_BINS} + 1)"
        )
        bins = target_bins.filter("_low = _high").unionByName(
            _refine_histogram(in_range_df, group_cols, linear_bin_sql)
        )

    percentile_aggs = [
        expr(
            f"double(sum(_low * cast({_percentile_weight_sql(percent)} as decimal(3))) / 100)"
        ).alias(name)
        for name, percent in percents.items()
    ]
    return target_bins.groupBy(*group_cols).agg(*percentile_aggs)


def _refine_histogram(
    df: DataFrame, group_cols: Sequence[str], bin_sql: str
) -> DataFrame:
    """Subdivide each bin by `bin_sql` and update `_below`, the count of preceding values."""
    parent_bin_key = [*group_cols, "_below"]
    bins = df.groupBy(*parent_bin_key, expr(bin_sql).alias("_cell")).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.sum("_weight").alias("_copies"),
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(*parent_bin_key).orderBy("_cell")
    )
    return bins.withColumn(
        "_below", col("_below") + running_count - col("_copies")
    ).drop("_cell")


def _percentile_weight_sql(percent: int) -> str:
    """Return SQL for a bin's interpolation weight in a percentile, in hundredths.

    The bin holds `_copies` values, preceded by `_below` others. If each sorted value spans a unit
    interval, the percentile is their mean weighted by overlap with [p*(n-1), p*(n-1) + 1].
    """
    start = f"(size - 1) * {percent}"
    overlap_end = f"least({start} + 100, (_below + _copies) * 100)"
    return f"greatest({overlap_end} - greatest({start}, _below * 100), 0)"


def sorted_array_percentile(values: Column, percent: int) -> Column:
    """Return the interpolated percentile of a sorted array, or null if it is empty."""
    position = (size(values) - 1) * (percent / 100)
    lower = get(values, position.cast("int")).cast("double")
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)
