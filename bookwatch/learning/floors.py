"""Estimate a price floor for each item from its distribution of undercuts.

Undercut depth is ln(Q1 / price). Genuine depths are roughly exponentially distributed, with a rate
that varies widely between items, while mispriced listings are extreme outliers. The rate is
estimated from the item's median depth, which is robust to mispriced listings. The floor is then
set at the depth that only one in 10,000 genuine undercuts would exceed.
"""

from __future__ import annotations

from dataclasses import replace
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile, try_divide, when

from bookwatch.functions.stats import total
from bookwatch.operators.skew import lookup_join
from bookwatch.plans.staging import (
    DEFAULT_FENCE,
    Fence,
    filter_priced_since,
    with_quartiles,
)
from bookwatch.registry import query
from bookwatch.sources.inputs import LISTING_COLUMNS, Inputs

TARGET_DROP_RATE = 0.0001
PRIOR_UNDERCUTS = 20


def learn_floors(
    priced_listings: DataFrame,
    fence: Fence = DEFAULT_FENCE,
    target_drop_rate: float = TARGET_DROP_RATE,
    prior_undercuts: int = PRIOR_UNDERCUTS,
) -> DataFrame:
    """Estimate each item's `floor_percent` of Q1, with drop counts for it and the default floor.

    Floors are not clamped. Each item's estimate is shrunk towards the floor of `fence`, a prior
    with a pseudo-count of `prior_undercuts`; `own_weight` is the weight of the item's estimate.
    Drop counts include only listings that would be rejected solely because of the floor.
    """
    # Bucketing by thousandths of Q1 reduces even the highest-volume item to about 2,000 rows.
    is_undercut = expr("q1 > 0 and unit_price < q1")
    permille = when(is_undercut, expr("floor(greatest(unit_price, 0) * 1e3 / q1)"))
    meets_lower_bound = col("unit_price") >= fence.bounds().low
    histogram = (
        with_quartiles(priced_listings)
        .groupBy(
            "item_id", permille.alias("permille"), meets_lower_bound.alias("in_reach")
        )
        .count()
    )

    item_window = Window.partitionBy("item_id")
    median_ratio = (
        percentile("permille", 0.5, col("count")).over(item_window) + 0.5
    ) / 1000
    item_estimate = coalesce(100 * F.pow(median_ratio, -log2(target_drop_rate)), lit(0))
    undercuts = F.sum(expr("if(permille is null, 0, count)")).over(item_window)
    weight = coalesce(try_divide(undercuts, undercuts + prior_undercuts), lit(0))
    floor_columns = {
        "undercuts": undercuts,
        "own_weight": weight,
        "floor_percent": F.round(
            weight * item_estimate + (1 - weight) * fence.floor_percent, 1
        ),
    }

    def count_dropped(floor_percent: Column) -> Column:
        is_dropped = col("in_reach") & (col("permille") < F.round(floor_percent * 10))
        return total(when(is_dropped, col("count")))

    return (
        histogram.withColumns(floor_columns)
        .groupBy("item_id", *floor_columns)
        .agg(
            F.sum("count").alias("listings"),
            count_dropped(lit(fence.floor_percent)).alias("dropped_by_default"),
            count_dropped(col("floor_percent")).alias("dropped_by_learned"),
        )
    )


def filter_by_floors(
    priced_listings: DataFrame, floors: DataFrame, fence: Fence = DEFAULT_FENCE
) -> DataFrame:
    """Build staging rows using the floors from `learn_floors`, defaulting to `fence`'s floor."""
    floor_lookup = floors.select("item_id", "floor_percent")
    item_floor = coalesce("floor_percent", lit(fence.floor_percent))
    item_fence = replace(fence, floor_percent=item_floor)
    enriched = with_quartiles(
        lookup_join(priced_listings, floor_lookup, ["item_id"], "left")
    )
    return enriched.filter(item_fence.bounds().keep()).select(*LISTING_COLUMNS)


@query
def learned_price_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's price floor from its history: higher if stable, lower if volatile."""
    return learn_floors(filter_priced_since(Inputs(spark, folder)["raw_listings"]))
