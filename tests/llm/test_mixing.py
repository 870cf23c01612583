"""Tests that source mixing meets reference targets and interleaves sources proportionally."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from bookwatch.llm.corpus import SCHEMAS
from bookwatch.llm.mixing import mix_sources
from bookwatch.llm.queries import source_mix
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.market import create_df, collect_sorted_tuples

MAX_DOC_LENGTH = 20


def make_skewed_corpus(spark):
    rng = Random(1)
    sources = rng.choices(["hot", "Z", "a", "é", "", None], [12, 1, 4, 2, 3, 2], k=900)
    rows = [
        (n, "w\t" * rng.randint(0, MAX_DOC_LENGTH), None, name, 0)
        for n, name in enumerate(sources)
    ]
    return create_df(spark, SCHEMAS["documents"], rows)


def reference_mix_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if budget_per_weight * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: budget_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_mix_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[name] - target) < max_doc_sizes[name]
        for name, target in targets.items()
    )
    assert (
        -1 < sampled_sizes.total() - 1.5 * sizes.total() < max(max_doc_sizes.values())
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_skewed_corpus(spark), (3, 1, 2), 1.5, 2)


def test_sources_meet_redistributed_targets(mix):
    rows = mix.usage().collect()
    assert len(rows) == 900
    assert_meets_targets(rows)


def test_every_prefix_is_proportional_and_documents_repeat_only_after_full_epoch(mix):
    usage = {row.doc_id: row for row in mix.usage().collect()}
    targets = {row.source: row.target for row in usage.values()}
    order = collect_sorted_tuples(mix.documents().select("position", "doc_id"))
    assert [position for position, _ in order] == list(range(len(order)))
    emitted_sizes, doc_counts = Counter(), Counter()
    for _, doc_id in order:
        row = usage[doc_id]
        assert doc_counts[doc_id] == emitted_sizes[row.source] // row.source_size
        doc_counts[doc_id] += 1
        emitted_sizes[row.source] += row.size
        progress = emitted_sizes.total() / sum(targets.values())
        assert all(
            abs(emitted_sizes[name] - progress * target) <= 2 * MAX_DOC_LENGTH
            for name, target in targets.items()
        )
    assert all(
        row.taken == doc_counts[doc_id] * row.size for doc_id, row in usage.items()
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    repartitioned_mix = mix_sources(
        make_skewed_corpus(session).repartition(7), (3, 1, 2), 1.5, 2
    )
    assert collect_sorted_tuples(repartitioned_mix.schedule) == collect_sorted_tuples(
        mix.schedule
    )
    assert collect_sorted_tuples(
        mix_sources(make_skewed_corpus(spark), (3, 1, 2), 1.5, 2, seed=1).schedule
    ) != collect_sorted_tuples(mix.schedule)


def test_named_weights_exclude_unlisted_sources(spark):
    usage = mix_sources(
        make_skewed_corpus(spark), {"hot": 3, None: 1}, budget=0.1
    ).usage()
    sampled_sizes = dict(
        collect_sorted_tuples(usage.filter("taken > 0").groupBy("source").sum("taken"))
    )
    assert set(sampled_sizes) == {"hot", None} and sampled_sizes["hot"] / sampled_sizes[
        None
    ] == pytest.approx(3, rel=0.15)


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    null_id_df = create_df(
        spark, SCHEMAS["documents"], [(None, "no id", None, None, None)]
    )
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS).union(null_id_df),
        "size",
        "position",
        "row",
        "queue",
    )
    full_mix = mix_sources(docs.union(docs), [1], budget=9)
    non_empty_docs = docs.filter("doc_id is null or doc_id > 2")
    assert collect_sorted_tuples(
        full_mix.documents(position=None)
    ) == collect_sorted_tuples(non_empty_docs.union(non_empty_docs))
    assert collect_sorted_tuples(
        full_mix.usage().filter("doc_id < 6").select("doc_id", "size", "taken")
    ) == [(n, size, 2 * size) for n, size in enumerate([0, 0, 0, 1, 3, 6])]
    assert mix_sources(docs.limit(0), [1]).usage().collect() == []


def test_sample_corpus_mix_meets_targets(spark, corpus):
    assert_meets_targets(source_mix(spark, corpus).collect())
