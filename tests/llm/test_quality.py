"""Tests for gradient-boosted trees and for the quality model on held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bookwatch.llm.boosting import BoostingConfig, fit_forest, sigmoid
from bookwatch.llm.corpus import SCHEMAS, hash_sample, sample_labelled_texts, read_table
from bookwatch.llm.quality import (
    STATISTICS,
    keep_good,
    score_quality,
    text_statistics,
    train_quality_model,
)
from bookwatch.llm.queries import quality_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    word,
)
from tests.market import create_df, collect_sorted_tuples


def generate_low_quality_text(rng):
    # Synthetic test data, deliberately corrupted.
    words = [word(rng) for _ in range(rng.randint(20, 300))]
    return rng.choice(["!! ".join(words).upper(), " ".join(words[:2] * len(words))])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        (
            generate_prose(rng, rng.randint(20, 300))
            if n % 3
            else generate_low_quality_text(rng)
        )
        for n in range(150)
    ]
    labels = create_df(
        spark, SCHEMAS["labels"], [(n, int(n % 3 > 0), 0) for n in range(150)]
    )
    return train_quality_model(documents(spark, texts), labels)


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000], BoostingConfig(feature_share=1))
    assert ((forest.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.96


def test_vectorized_prediction_matches_recursive_traversal():
    features = np.random.default_rng(1).integers(6, size=(200, 5)).astype(float)
    forest = fit_forest(
        features,
        (features.sum(axis=1) > 12).astype(int),
        BoostingConfig(trees=9, depth=3),
    )

    def get_leaf_value(row, tree, node=0):
        if node >= 7:
            return forest.value[tree, node - 7]
        goes_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return get_leaf_value(row, tree, 2 * node + 1 + goes_right)

    logits = [
        forest.base + sum(get_leaf_value(row, tree) for tree in range(9))
        for row in features
    ]
    assert forest.probability(features) == pytest.approx(sigmoid(np.array(logits)))


def test_statistics_match_hand_computed_values_regardless_of_batch():
    text = "Go go go 12!\nGo go go 12!"
    stats = dict(zip(STATISTICS, text_statistics(pa.array([text]))[0]))
    assert (stats["upper_share"], stats["digit_share"]) == (2 / 25, 4 / 25)
    assert (stats["distinct_word_share"], stats["top_word_share"]) == (3 / 8, 4 / 8)
    assert (stats["doubled_word_share"], stats["repeated_line_share"]) == (
        2 / 8,
        12 / 25,
    )
    assert list(text_statistics(pa.array(["G", text, "", "! go"]))[1]) == list(
        stats.values()
    )


def test_filter_drops_unseen_low_quality_text_and_keeps_prose(spark, model):
    rng = Random(2)
    texts = [
        generate_prose(rng, 100) if n % 2 else generate_low_quality_text(rng)
        for n in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "label")
    assert collect_sorted_tuples(keep_good(docs, model, 0.3)) == collect_sorted_tuples(
        docs.filter("doc_id % 2 = 1")
    )


def test_end_of_long_text_affects_score(spark, model):
    prefix = generate_prose(Random(3), 300)
    scores = collect_by_id(
        score_quality(documents(spark, [prefix, prefix + " LO!!" * 9000]), model),
        "score",
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_handles_edge_cases_duplicates_and_empty_input(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scores = collect_sorted_tuples(
        score_quality(docs.union(docs), model).select("doc_id", "score")
    )
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[2][1]
    assert score_quality(docs.limit(0), model).collect() == []


def test_scores_default_to_half_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS[:4])
    labels = create_df(
        spark, SCHEMAS["labels"], [(0, None, 1), (None, 1, 1), (99, 1, 1)]
    )
    assert set(
        collect_by_id(
            score_quality(docs, train_quality_model(docs, labels)), "score"
        ).values()
    ) == {0.5}


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = with_conflicting_columns(documents(spark, ["a"] * 50), "label")
    labels = create_df(spark, SCHEMAS["labels"], [(n, 1, 0) for n in range(200)] * 2)
    sample = collect_sorted_tuples(
        sample_labelled_texts(docs.union(docs), labels, "quality", 20)
    )
    assert len(sample) == len(set(sample)) == 20


def test_hash_sample_is_prefix_of_larger_sample(spark):
    small, large = (
        hash_sample(spark.range(9000), "id", size).collect() for size in (30, 9000)
    )
    assert small == large[:30] and len(large) == 9000


def test_error_rates_on_held_out_sample_documents(spark, corpus):
    predictions_df = quality_scores(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    positive_rates_df = (
        predictions_df.filter("held_out").groupBy("quality").avg("predicted")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_tuples(
        positive_rates_df
    )
    assert false_positive_rate < 0.1 and true_positive_rate > 0.98
