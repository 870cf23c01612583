"""Tests for pipeline stages on the sample corpus with injected rows, edge cases and empty input."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, length

from bookwatch.llm.corpus import read_table
from bookwatch.sources.scratch import checkpoint_to_parquet
from corpus_pipeline import STAGES, run
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_each_stage_applies_its_transformation(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    high_quality_docs = docs.join(
        read_table(spark, corpus, "labels").filter("quality = 1"), "doc_id"
    )
    text = (
        high_quality_docs.filter("n_chars between 2000 and 4000")
        .orderBy("doc_id")
        .first()
        .text
    )
    unseen_text = " ".join(reversed(text.split(" ")))
    # The credential and the spam text are synthetic test data.
    text_with_secret = f"{unseen_text} token%3DMadeUp1234 end."
    near_duplicate = f"{unseen_text} the end."
    spam = "BUY!! NOW!! " * 99
    docs = docs.union(
        documents(spark, [text_with_secret, near_duplicate, spam], first_id=9000)
    )

    results = {}
    for name, stage in STAGES:
        results[name] = checkpoint_to_parquet(
            stage(spark, next(reversed(results.values()), docs), corpus)
        )
    texts = {
        name: collect_by_id(results[name].filter("doc_id >= 9000"), "text")
        for name, _ in STAGES[:3]
    }
    assert texts == {
        "quality": {9000: text_with_secret, 9001: near_duplicate},
        "near_duplicates": {9000: text_with_secret},
        "secrets": {9000: f"{unseen_text} [REDACTED] end."},
    }
    assert all(results[name].dtypes == docs.dtypes for name, _ in STAGES[:-1])
    assert results["secrets"].filter(length("text") != col("n_chars")).isEmpty()
    doc_counts = Counter(results["mixing"].select("doc_id").collect())
    assert set(doc_counts.values()) == {1, 2}
    assert (
        Counter(results["packing"].filter("piece = 0").select("doc_id").collect())
        == doc_counts
    )


def test_each_stage_handles_edge_cases_and_duplicates(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS),
        "score",
        "kept",
        "secrets",
        "position",
        "length",
    )
    for _, stage in STAGES[:-1]:
        result_df = stage(spark, docs.union(docs), corpus)
        assert result_df.dtypes == docs.dtypes
        assert {row.position for row in result_df.collect()} == {"theirs"}
    packed_df = STAGES[-1][1](spark, docs.union(docs), corpus)
    assert packed_df.filter("piece = 0").count() == 2 * len(EDGE_CASE_TEXTS)


def test_empty_corpus_produces_empty_manifest(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).select("sequence_id").collect() == []
