"""Tests for near-duplicate grouping against a brute-force, all-pairs SQL query."""

from __future__ import annotations

from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from bookwatch.llm import near_duplicates
from bookwatch.llm.corpus import SCHEMAS
from bookwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from bookwatch.llm.queries import DUPLICATE_GROUPS_SQL, duplicate_groups
from bookwatch.llm.shingles import MinMaxHash
from tests.comparing import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    word,
)
from tests.market import create_df, collect_sorted_tuples


def assert_matches_brute_force(groups, table):
    with duckdb.connect() as conn:
        conn.register("documents", table)
        assert_same_table(
            groups.toArrow(), conn.sql(DUPLICATE_GROUPS_SQL).to_arrow_table()
        )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def generate_edge_cases():
    """Generate near-threshold variants, a transitive chain, and texts sharing a passage."""
    rng = Random(1)
    variants = [generate_prose(rng, 80)]
    passage = generate_prose(rng, 60)
    for _ in range(150):
        variants.append(apply_random_edits(rng, rng.choice(variants), rng.randrange(5)))
    chain = [make_numbered_words(start, start + 40) for start in range(0, 120, 4)]
    shared_passage_texts = [
        f"{passage} {generate_prose(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts = [
        *variants,
        *chain,
        *shared_passage_texts,
        "a B",
        "A\tb",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS[:7] * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [10**9, 12_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, size):
    docs = documents(spark, generate_edge_cases())
    groups = near_duplicate_groups(
        docs, SimilarityConfig(block_bytes=size, meeting_block_bytes=size)
    )
    assert_matches_brute_force(groups, docs.toArrow())


def test_similarity_threshold_is_inclusive(cramped):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(200, 304),
        make_numbered_words(200, 278),
    ]
    assert collect_sorted_tuples(near_duplicate_groups(documents(cramped, texts))) == [
        (0, 100, 0, True),
        (1, 75, 0, False),
        (2, 100, 2, True),
        (3, 74, 3, True),
    ]


def test_large_group_and_shared_passage_need_no_cross_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_across_blocks")
    rng = Random(2)
    original = generate_prose(rng, 200)
    passage = generate_prose(rng, 60)
    variants = [apply_random_edits(rng, original, 1) for _ in range(400)]
    docs = documents(
        spark, variants + [f"{passage} {generate_prose(rng, 40)}" for _ in range(400)]
    )
    groups = near_duplicate_groups(docs, SimilarityConfig(block_bytes=50_000))
    assert collect_sorted_tuples(groups.filter("kept").select("doc_id")) == [
        (0,),
        *zip(range(400, 800)),
    ]


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash(bands=40, rows=4)
    unions = rng.integers(2**64, size=(4000, 4), dtype=np.uint64)
    estimates = [
        (hasher.signature(u[:3]) == hasher.signature(u[1:])).mean() for u in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 160


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    docs = documents(spark, [long_text, f"{long_text} end", None, "", "x", "X"])
    null_id_df = create_df(spark, SCHEMAS["documents"], [(None, "x", None, None, None)])
    input_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "kept", "component_id", "row", "count"
    )
    expected_df = input_df.filter("doc_id is null or doc_id in (0, 2, 3, 4)").distinct()
    assert collect_sorted_tuples(
        drop_near_duplicates(input_df)
    ) == collect_sorted_tuples(expected_df)
    assert drop_near_duplicates(input_df.limit(0)).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, corpus):
    table = pq.read_table(f"{corpus}/documents.parquet")
    assert_matches_brute_force(duplicate_groups(spark, corpus), table)
