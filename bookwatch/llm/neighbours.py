"""Approximate nearest neighbour search by inner product, using learned partitions.

A router fitted on a bounded sample assigns every vector to one cell, and routes each query to its
most likely cells, where it is scored exactly against the original vectors. The number of cells to
probe is calibrated: a sample of rows is searched by brute force, and the index uses the fewest
probes that reach the target recall.

Small cells are combined into bundles, and a query is shuffled once to each bundle that it probes.
Large bundles are split into shards and their queries into groups. A task scores one shard against
one group and emits only the top k per query, so a hot cell is spread over many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from bookwatch.llm.corpus import hash_sample
from bookwatch.llm.partitions import Router, fit_router, rank_in_group
from bookwatch.operators.ordered import top_per_group
from bookwatch.operators.skew import repartition_by_key
from bookwatch.sources.scratch import checkpoint_to_parquet

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_HITS_SCHEMA = """query_id bigint, shard bigint,
    hits array<struct<distance: double, vec_id: bigint, cell: int>>"""
_ROUTES_TYPE = "array<struct<bundle: int, cells: array<int>>>"
_TILE_KEY = ["shard", "group"]
_SAMPLE_PER_CELL = 16
_QUERY_BATCH_SIZE = 128
_ROUTING_BATCH_SIZE = 1024
_MERGE_BATCH_SIZE = 1024

log = logging.getLogger(__name__)


class IndexConfig(NamedTuple):
    """Settings for building an index.

    The router is fitted on at most `sample_size` vectors. `test_queries` rows are searched
    by brute force to choose a probe count that reaches `recall` on the top `neighbours` results.
    A task holds about `block_rows` vectors and as many queries at a time.
    """

    neighbours: int = 20
    recall: float = 0.95
    sample_size: int = 20_000
    test_queries: int = 500
    block_rows: int = 8192


@dataclass(frozen=True)
class Index:
    """All valid vectors with their assigned `cell`, and the `recall` measured for `probes`."""

    rows: DataFrame
    router: Router | None
    cell_sizes: np.ndarray
    how: IndexConfig
    probes: int = 1
    recall: float = 1.0

    def search(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Return the nearest rows to each of `queries(vec_id, embedding)`, as `RESULT_SCHEMA`.

        The row with the query's own id is excluded, and ties go to the smaller id. Extra cells are
        probed if the selected ones hold too few rows. Probing all cells is an exact search.
        """
        if not self.router:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        valid_queries = select_valid_vectors(queries).filter(
            F.size("embedding") == len(self.router.weights)
        )
        results = _search_index(self, valid_queries, probes or self.probes)
        return results.select("query_id", posexplode("hits")).selectExpr(
            "query_id", "pos + 1 as rank", "col.vec_id", "0 - col.distance as score"
        )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)` for rows with a non-null id and a finite, non-zero vector.

    Other columns are ignored. For a duplicate id, the vector that sorts first is kept.
    """
    valid_vectors = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        """vec_id is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> abs(double(x)) < double('infinity'))"""
    )
    return top_per_group(valid_vectors, ["vec_id"], ["embedding"], 1)


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> Index:
    """Index the valid vectors of the most common dimension; others can't be compared with them."""
    valid_vectors = checkpoint_to_parquet(select_valid_vectors(vectors))
    dim_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if not most_common:
        return Index(valid_vectors, None, np.zeros(0, np.int64), config)
    rows = valid_vectors.filter(F.size("embedding") == most_common.length)

    sampled_rows = hash_sample(rows, "vec_id", config.sample_size).toArrow()
    # Deduplicate the sample so that a frequently repeated vector doesn't occupy many cells.
    sample = np.unique(_to_matrix(sampled_rows["embedding"]), axis=0)
    num_cells = max(
        1, min(isqrt(most_common["count"]), len(sample) // _SAMPLE_PER_CELL)
    )
    router = fit_router(sample, num_cells)

    cell = _map_vector_batches(
        lambda batch: pa.array(router.logits(batch).argmax(axis=1)), "bigint"
    )
    assigned = checkpoint_to_parquet(rows.withColumn("cell", cell))
    return _calibrate_probes(
        Index(assigned, router, _count_by(assigned, "cell", num_cells), config)
    )


def _calibrate_probes(index: Index) -> Index:
    num_cells = len(index.cell_sizes)
    sampled_rows = hash_sample(
        index.rows.drop("cell"), "vec_id", index.how.test_queries, seed=1
    )
    queries = checkpoint_to_parquet(sampled_rows)
    exact_results = _search_index(index, queries, num_cells).join(
        queries.toDF("query_id", "embedding"), "query_id"
    )
    ground_truth = exact_results.select("embedding", "hits.cell").toArrow()
    if not (true_cells := pc.list_flatten(ground_truth["cell"]).to_numpy()).size:
        return replace(index, probes=num_cells)

    cell_ranks = np.argsort(
        index.router.likeliest_first(_to_matrix(ground_truth["embedding"])), axis=1
    )
    query_idx = pc.list_parent_indices(ground_truth["cell"].combine_chunks()).to_numpy()
    true_cell_ranks = cell_ranks[query_idx, true_cells]
    probes = int(np.quantile(true_cell_ranks, index.how.recall, method="higher")) + 1
    recall = float((true_cell_ranks < probes).mean())
    log.info(
        "Probing %d of %d cells finds %.3f of the true neighbours.",
        probes,
        num_cells,
        recall,
    )
    return replace(index, probes=probes, recall=recall)


def _search_index(index: Index, queries: DataFrame, probes: int) -> DataFrame:
    """Return each query with its top-k `hits`, nearest first."""
    router = index.router
    cell_sizes = index.cell_sizes
    k = index.how.neighbours
    # Using fewer bundles than tasks would reduce shuffle volume only by leaving tasks idle.
    num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_to_bundle = _assign_bundles(
        cell_sizes, min(index.how.block_rows, ceil(cell_sizes.sum() / num_tasks))
    )

    def route_queries(vectors: np.ndarray) -> pa.Array:
        probe_order = router.likeliest_first(vectors)
        min_probes = (cell_sizes[probe_order].cumsum(axis=1) <= k).sum(
            axis=1, keepdims=True
        ) + 1
        is_probed = np.argsort(probe_order, axis=1) < np.maximum(probes, min_probes)
        return _build_routes(is_probed & (cell_sizes > 0), cell_to_bundle)

    routed = checkpoint_to_parquet(
        queries.withColumn("routes", _map_vector_batches(route_queries, _ROUTES_TYPE))
    )
    query_routes = routed.select("vec_id", "embedding", inline("routes"))
    rows = index.rows.withColumn("bundle", _lookup_by_index(cell_to_bundle, "cell"))
    bundle_sizes = np.bincount(cell_to_bundle, cell_sizes).astype(np.int64)
    row_counts = {
        "shard": bundle_sizes,
        "group": _count_by(query_routes, "bundle", len(bundle_sizes)),
    }
    block_counts = {
        key: -(-num_rows // index.how.block_rows)
        for key, num_rows in row_counts.items()
    }
    query_tiles = _group_into_tiles(query_routes, block_counts, "group")
    index_tiles = _group_into_tiles(rows, block_counts, "shard")
    results = query_tiles.cogroup(index_tiles).applyInArrow(
        lambda queries, rows: _top_k_in_tile(queries, rows, k), _HITS_SCHEMA
    )

    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    num_shards = int(block_counts["shard"].sum())
    while num_shards > 1:
        merged_shard = expr(f"shard div {_MERGE_BATCH_SIZE}").alias("shard")
        results = results.groupBy("query_id", merged_shard).agg(top_hits)
        num_shards = ceil(num_shards / _MERGE_BATCH_SIZE)
    return results


def _assign_bundles(cell_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Map cells to bundles: consecutive cells with at most `capacity` rows, or one larger cell."""
    cell_to_bundle = np.empty(len(cell_sizes), np.int32)
    bundle = 0
    bundle_size = 0
    for cell, size in enumerate(cell_sizes):
        if bundle_size and bundle_size + size > capacity:
            bundle, bundle_size = bundle + 1, 0
        cell_to_bundle[cell], bundle_size = bundle, bundle_size + size
    return cell_to_bundle


def _build_routes(is_probed: np.ndarray, cell_to_bundle: np.ndarray) -> pa.Array:
    """Convert a query-by-cell mask to `_ROUTES_TYPE`: each query's cells, grouped by bundle."""
    query_idx, cell = np.nonzero(is_probed)
    bundle = cell_to_bundle[cell]
    starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(bundle, prepend=-1)
    )
    cells = _to_list_array(np.append(starts, len(cell)), pa.array(cell, pa.int32()))
    routes = pa.StructArray.from_arrays([bundle[starts], cells], ["bundle", "cells"])
    return _to_list_array(
        np.searchsorted(query_idx[starts], np.arange(len(is_probed) + 1)), routes
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _map_vector_batches(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ROUTING_BATCH_SIZE)
        batches = (
            _to_matrix(vectors.slice(start, _ROUTING_BATCH_SIZE)) for start in starts
        )
        return pa.concat_arrays(list(map(func, batches)))

    return arrow_udf(apply_in_batches, return_type)("embedding")


def _count_by(rows: DataFrame, key: str, num_values: int) -> np.ndarray:
    counts = dict(rows.groupBy(key).count().collect())
    return np.array([counts.get(value, 0) for value in range(num_values)], np.int64)


def _lookup_by_index(values: np.ndarray, key: str) -> Column:
    return get(lit(values), col(key).cast("int"))


def _group_into_tiles(
    rows: DataFrame, block_counts: Mapping[str, np.ndarray], hashed_key: str
) -> GroupedData:
    """Hash each row to a `hashed_key` block in its bundle and replicate it across the other key."""
    (replicated_key,) = block_counts.keys() - {hashed_key}

    def first_block(key: str) -> Column:
        return _lookup_by_index(
            np.cumsum(block_counts[key]) - block_counts[key], "bundle"
        )

    num_blocks = _lookup_by_index(block_counts[hashed_key], "bundle")
    num_replicas = _lookup_by_index(block_counts[replicated_key], "bundle")
    tiled = (
        rows.filter(num_replicas > 0)
        .withColumn(
            hashed_key, first_block(hashed_key) + pmod(xxhash64("vec_id"), num_blocks)
        )
        .withColumn(
            replicated_key,
            explode(
                sequence(
                    first_block(replicated_key),
                    first_block(replicated_key) + num_replicas - 1,
                )
            ),
        )
    )
    return repartition_by_key(tiled.drop("bundle"), *_TILE_KEY).groupBy(*_TILE_KEY)


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` rows from the cells it probes in one shard."""
    empty_arrays = (
        np.empty(0, np.int64),
        np.empty(0),
        np.empty(0, np.int64),
        np.empty(0, np.int32),
    )
    candidates = (
        _candidate_pairs(queries, rows, k) if queries.num_rows and rows.num_rows else ()
    )
    query_idx, distance, ids, cells = map(
        np.concatenate, zip(empty_arrays, *candidates)
    )
    top_k = _top_k_indices(query_idx, distance, ids, k)
    fields = {"distance": distance[top_k], "vec_id": ids[top_k], "cell": cells[top_k]}
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    hits = _to_list_array(
        np.searchsorted(query_idx[top_k], np.arange(queries.num_rows + 1)), entries
    )
    return pa.table(
        {"query_id": queries["vec_id"], "shard": queries["shard"], "hits": hits}
    )


def _candidate_pairs(
    queries: pa.Table, rows: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query index, distance, vector id, cell) arrays for pairs that may be in the top `k`.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. It is only
    used to select candidates, within an error tolerance, and these are rescored by summing in
    dimension order. Each query's running `top_scores` prune most rows in its later cells.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"])
    probed = queries["cells"].combine_chunks()
    probe_query_idx = pc.list_parent_indices(probed).to_numpy()
    probe_cells = probed.flatten().to_numpy()
    max_abs = pc.max(pc.abs(pc.list_flatten(rows["embedding"]))).as_py()
    tolerance = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * max_abs
        * np.abs(query_vectors).sum(axis=1)
    )
    top_scores = np.full((len(query_vectors), k), -np.inf)
    for cell, ids, vectors in _iter_cells(rows, k):
        cell_query_idx = probe_query_idx[probe_cells == cell]
        for start in range(0, len(cell_query_idx), _QUERY_BATCH_SIZE):
            batch_idx = cell_query_idx[start : start + _QUERY_BATCH_SIZE]
            is_not_self, batch = (
                query_ids[batch_idx, None] != ids,
                query_vectors[batch_idx],
            )
            approx_scores = np.where(is_not_self, batch @ vectors.T, -np.inf)
            top_scores[batch_idx] = np.partition(
                np.hstack([top_scores[batch_idx], approx_scores]), -k
            )[:, -k:]
            threshold = top_scores[batch_idx, 0] - tolerance[batch_idx]
            query_idx, row_idx = np.nonzero(
                is_not_self & (approx_scores >= threshold[:, None])
            )
            distance = -sum(
                left[query_idx] * right[row_idx]
                for left, right in zip(batch.T, vectors.T)
            )
            top_k = _top_k_indices(query_idx, distance, ids[row_idx], k)
            yield batch_idx[query_idx[top_k]], distance[top_k], ids[
                row_idx[top_k]
            ], np.full(len(top_k), cell)


def _iter_cells(
    rows: pa.Table, k: int
) -> Iterator[tuple[np.int32, np.ndarray, np.ndarray]]:
    """Yield `(cell, ids, vectors)`, dropping duplicate vectors that can't win the id tie-break."""
    rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    cells, starts = np.unique(
        rows["cell"].to_numpy().astype(np.int32), return_index=True
    )
    columns = rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"])
    for cell, ids, vectors in zip(
        cells, *(np.split(column, starts[1:]) for column in columns)
    ):
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        is_candidate = (
            rank_in_group(np.unique(vector_bytes, return_inverse=True)[1]) <= k
        )
        yield cell, ids[is_candidate], vectors[is_candidate]


def _top_k_indices(
    query_idx: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` nearest pairs, sorted by query and then distance."""
    order = np.lexsort((ids, distance, query_idx))
    return order[rank_in_group(query_idx[order]) < k]
