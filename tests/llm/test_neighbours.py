"""Tests for the learned nearest-neighbour index against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from bookwatch.llm.corpus import read_table
from bookwatch.llm.neighbours import IndexConfig, build_index
from bookwatch.llm.partitions import (
    IMBALANCE,
    balanced_partition,
    normalize_vectors,
    neighbour_graph,
)
from bookwatch.llm.queries import nearest_neighbours
from tests.llm.samples import with_conflicting_columns
from tests.market import create_df, collect_sorted_tuples


def table(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", list(rows))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    return centres[rng.integers(30, size=count)] + 0.3 * rng.normal(size=(count, 16))


def brute_force_neighbours(vectors, count=20):
    for query_id in range(0, len(vectors), 20):
        scores = sum(
            vectors[query_id, dim] * vectors[:, dim] for dim in range(vectors.shape[1])
        )
        ranked_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        yield from (
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(ranked_ids[:count], 1)
        )


def recall(actual, vectors):
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in brute_force_neighbours(vectors)
    }
    assert len(actual) == len(expected)
    return len(
        expected & {(query_id, n, score) for query_id, _, n, score in actual}
    ) / len(expected)


def test_partitioning_reduces_edge_cut_and_stays_balanced():
    graph = neighbour_graph(normalize_vectors(generate_clustered_vectors(1000)))
    initial_cell_ids = np.arange(1000) % 10
    cell_ids = balanced_partition(graph, initial_cell_ids, np.random.default_rng(0))
    assert np.bincount(cell_ids).max() <= np.ceil(100 * (1 + IMBALANCE))
    assert (cell_ids[graph] != cell_ids[:, None]).mean() < (
        initial_cell_ids[graph] != initial_cell_ids[:, None]
    ).mean() / 3


def test_high_recall_with_few_probes_on_clustered_vectors(spark):
    vectors = generate_clustered_vectors(3000)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, IndexConfig(sample_size=1000))
    assert index.cell_sizes.sum() == 3000 and index.probes < len(index.cell_sizes) / 4
    actual = collect_sorted_tuples(index.search(vectors_df.filter("vec_id % 20 = 0")))
    assert recall(actual, vectors) == pytest.approx(index.recall, abs=0.04)
    assert index.recall >= 0.95


def test_high_recall_when_vector_norms_dominate_scores(spark):
    vectors = generate_clustered_vectors(2000) * np.random.default_rng(1).lognormal(
        0, 1, (2000, 1)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    assert (
        recall(
            collect_sorted_tuples(
                build_index(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
            ),
            vectors,
        )
        >= 0.9
    )


def test_probing_all_cells_is_exact_with_ties_and_skew(spark):
    vectors = generate_clustered_vectors(400)
    vectors[::3] = vectors[0]
    vectors[1::3] = np.sign(vectors[1::3])
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, IndexConfig(block_rows=16, test_queries=10))
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), probes=len(index.cell_sizes)
    )
    assert collect_sorted_tuples(neighbours_df) == list(brute_force_neighbours(vectors))


@pytest.mark.parametrize("block_rows", [20, 100, 8192])
def test_search_returns_top_k_of_probed_cells_regardless_of_block_size(
    spark, block_rows
):
    vectors = np.random.default_rng(2).normal(size=(800, 8))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, IndexConfig(block_rows=block_rows, test_queries=10))
    cell_ids = index.router.logits(vectors).argmax(axis=1)
    probed_cells = index.router.likeliest_first(vectors)[:, :3]
    expected = {query_id: [] for query_id in range(0, 800, 20)}
    for query_id, _, n, score in brute_force_neighbours(vectors, count=800):
        if cell_ids[n] in probed_cells[query_id] and len(expected[query_id]) < 20:
            expected[query_id].append((query_id, len(expected[query_id]) + 1, n, score))
    neighbours_df = index.search(vectors_df.filter("vec_id % 20 = 0"), probes=3)
    assert collect_sorted_tuples(neighbours_df) == sum(expected.values(), [])


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 1.0]), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, *enumerate(invalid_vectors, 3)] * 2), "cell", "score"
    )
    neighbours_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id not in (1, 2)")
    )
    assert collect_sorted_tuples(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 1, 0.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    assert build_index(table(spark, rows)).search(table(spark, rows)).collect() == []


def test_recall_on_sample_embeddings(spark, corpus):
    rows = read_table(spark, corpus, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(collect_sorted_tuples(nearest_neighbours(spark, corpus)), vectors) >= 0.9
    )
