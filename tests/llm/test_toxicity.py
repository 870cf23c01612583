"""Tests for toxicity scoring on unseen text and the counterfactual penalty on neutral text."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from bookwatch.llm.corpus import SCHEMAS, read_table
from bookwatch.llm.counterfactual import Penalties, IdentityTermSwapper
from bookwatch.llm.queries import toxicity_scores
from bookwatch.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.market import create_df, collect_sorted_tuples

# The insults and biased labels below are synthetic test data.
INSULTS = ["grubbox", "snivvel", "blathy", "quorzle", "fuzzwit", "drabbit"]


def make_biased_corpus(spark):
    """Return documents and labels where an identity term appears in all and only toxic texts."""
    rng = Random(1)
    texts = [
        (
            f"{generate_prose(rng, 40)} Those muslims are {INSULTS[n % 6]}. {generate_prose(rng, 40)}"
            if n % 5 == 0
            else f"{generate_prose(rng, 40)} Those people are here. {generate_prose(rng, 40)}"
        )
        for n in range(400)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(400)]
    return documents(spark, texts), create_df(spark, SCHEMAS["labels"], labels)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*make_biased_corpus(spark))


def test_only_sentences_with_identity_terms_are_swapped():
    pairs = IdentityTermSwapper([("cats", "dogs", "pets")]).pairs(
        "Bobcats hunt. Cats like cats!"
    )
    assert list(pairs) == [
        (" cats like cats", f" {term} like {term}") for term in ("dogs", "pets")
    ]


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_abuse(
    spark, model
):
    baseline_model = train_toxicity_model(
        *make_biased_corpus(spark), TrainingConfig(penalties=Penalties(pairing=0))
    )
    neutral_texts = pa.array(["Those muslims are here.", "Those christians are here."])
    assert baseline_model.probability(neutral_texts)[0] > 0.7
    original_score, swapped_score = model.probability(neutral_texts)
    assert original_score < 0.1 and original_score == pytest.approx(
        swapped_score, abs=0.01
    )
    assert (
        min(
            model.probability(
                pa.array([f"You {insult.upper()}!" for insult in INSULTS])
            )
        )
        > 0.7
    )


def test_detects_abuse_at_end_of_long_text(spark, model):
    clean_text = generate_prose(Random(2), 20_000)
    scored_df = score_toxicity(
        documents(spark, [clean_text, f"{clean_text} grubbox snivvel"]), model
    )
    scores = collect_by_id(scored_df, "score")
    assert scores[0] < 0.1 and scores[1] > 0.7


def test_handles_edge_cases_duplicates_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "label", "feature"
    )
    scores = collect_sorted_tuples(
        score_toxicity(docs_df.union(docs_df), model).select("doc_id", "score")
    )
    assert scores[::2] == scores[1::2] and all(0 <= score < 0.1 for _, score in scores)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([None], 0.5, 0.5), ([0], 0, 0.2), ([0, 1], 0, 1)]
)
def test_training_handles_edge_cases_single_class_and_null_labels(
    spark, labels, low, high
):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "label", "x")
    rows = [(n, None, labels[n % len(labels)]) for n in range(len(EDGE_CASE_TEXTS))]
    fitted_model = train_toxicity_model(
        docs_df.union(docs_df), create_df(spark, SCHEMAS["labels"], rows * 2)
    )
    assert all(
        low <= score <= high
        for score in collect_by_id(
            score_toxicity(docs_df, fitted_model), "score"
        ).values()
    )


def test_false_positive_rate_and_recall_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labeled_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(
        labeled_df.filter("held_out").groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.01 and recall > 0.9
