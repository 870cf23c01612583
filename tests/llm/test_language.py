"""Tests for language identification on held-out synthetic texts and sample corpus documents."""

from __future__ import annotations

from random import Random

import pytest

from bookwatch.llm.corpus import SCHEMAS, read_table
from bookwatch.llm.language import SamplingConfig, identify_language, train_dictionaries
from bookwatch.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.market import create_df, collect_sorted_tuples

LANGUAGES = {
    "ka": SYLLABLES,
    "zh": ("zhu", "wyx", "gö", "bry", "ich", "fä", "qua", "st", "oog"),
    "ру": ("ра", "бо", "ни", "ст", "ко", "же", "лю", "мы", "ва"),
}


def make_labelled_corpus(spark):
    rng = Random(1)
    languages = [*LANGUAGES] * 30
    rows = [
        (n, generate_prose(rng, 200, LANGUAGES[lang]), lang, None, 0)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "ka", None, None),
        (900, "12", "digits", None, 2),
        (901, "a", None, None, 1),
    ]
    return create_df(spark, SCHEMAS["documents"], rows)


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        with_conflicting_columns(make_labelled_corpus(spark), "lot", "count", "excerpt")
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, dictionaries):
    assert list(dictionaries) == ["ka", "zh", "ру"]
    assert (
        train_dictionaries(make_labelled_corpus(spark).repartition(7)) == dictionaries
    )
    assert (
        max(
            map(
                len,
                train_dictionaries(
                    make_labelled_corpus(spark), SamplingConfig(excerpts=2)
                ).values(),
            )
        )
        < 2000
    )
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(make_labelled_corpus(spark), SamplingConfig(max_languages=2))


def test_identifies_language_of_unseen_texts_regardless_of_case(spark, dictionaries):
    rng = Random(2)
    languages = [*LANGUAGES] * 10
    texts = [
        generate_prose(rng, rng.randint(8, 400), LANGUAGES[lang]).upper()
        for lang in languages
    ]
    predictions_df = identify_language(documents(spark, texts), dictionaries)
    assert collect_by_id(predictions_df, "language") == dict(enumerate(languages))


def test_prediction_uses_full_text(spark, dictionaries):
    rng = Random(3)
    text = f"{generate_prose(rng, 2000)} {generate_prose(rng, 9000, LANGUAGES['zh'])}"
    assert collect_by_id(
        identify_language(documents(spark, [text]), dictionaries), "language"
    ) == {0: "zh"}


def test_unknown_language_is_undetermined_due_to_low_margin(spark, dictionaries):
    unknown_text = generate_prose(Random(4), 200, ("λο", "γος", "θε", "μα", "ξυ", "φι"))
    (row,) = identify_language(documents(spark, [unknown_text]), dictionaries).collect()
    assert (
        row.language == "und"
        and row.closest_language in LANGUAGES
        and row.margin < 0.02
    )


def test_handles_edge_cases_duplicates_and_empty_input(spark, dictionaries):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "language", "margin", "row", "found"
    )
    predictions_df = identify_language(docs.union(docs), dictionaries)
    actual = collect_sorted_tuples(
        predictions_df.select("doc_id", "closest_language", "confidence")
    )
    assert actual[::2] == actual[1::2] and all(0 <= row[2] <= 1 for row in actual)
    assert [n for n, lang, _ in actual[::2] if lang == "und"] == [0, 1, 2, 4]
    assert train_dictionaries(docs.limit(0)) == {}
    assert set(collect_by_id(identify_language(docs, {}), "language").values()) == {
        "und"
    }
    assert identify_language(docs.limit(0), dictionaries).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, corpus):
    predictions_df = document_languages(spark, corpus).join(
        read_table(spark, corpus, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
