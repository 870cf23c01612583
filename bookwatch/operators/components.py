"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from bookwatch.operators.skew import MaterializedLookup, lookup_join
from bookwatch.sources.scratch import checkpoint_to_parquet

_STEPS_PER_ORDER = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Return one `(node, component)` row per node in the edge list `links(node, neighbour)`.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the lowest-hashing node among itself and its
    neighbours, which shrinks any graph by a constant factor. A chain of n nodes therefore takes
    about log n iterations, where label propagation would take n. The label is an arbitrary member
    of the component. Nodes with only self-loops are omitted.

    A hub loses only about half of its leaves under a new hash, so each ordering is reused for a
    few iterations to contract hubs fully. The first ordering uses the node ids themselves.
    """
    reversed_links = links.selectExpr("neighbour as node", "node as neighbour")
    links = _deduplicate_links(links.unionByName(reversed_links))
    merges = []
    while not links.isEmpty():
        merge = MaterializedLookup.of(
            _choose_merges(links, seed=len(merges) // _STEPS_PER_ORDER)
        )
        merges.append(merge)
        links = _deduplicate_links(
            _apply_merges(_apply_merges(links, "node", merge), "neighbour", merge)
        )
    if not merges:
        return links.selectExpr("node", "node as component")

    labels = merges.pop()
    for merge in reversed(merges):
        labels = MaterializedLookup.of_stored(
            checkpoint_to_parquet(_apply_merges(merge.rows, "component", labels))
        )
    return labels.rows


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(links.filter("node != neighbour").distinct())


def _choose_merges(links: DataFrame, seed: int) -> DataFrame:
    candidates_df = links.select(
        "node", explode(array("node", "neighbour")).alias("choice")
    )
    target = (
        min_by("choice", xxhash64(lit(seed), "choice")) if seed else F.min("choice")
    )
    merges = MaterializedLookup.of(
        candidates_df.groupBy("node").agg(target.alias("component"))
    )
    # Pointer jumping (following the target's own target) saves about a third of the iterations.
    return _apply_merges(merges.rows, "component", merges)


def _apply_merges(
    rows: DataFrame, node_col: str, merges: MaterializedLookup
) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    joined_df = lookup_join(
        rows, merges.renamed(node_col, "_target"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("_target", node_col)).select(
        *rows.columns
    )
