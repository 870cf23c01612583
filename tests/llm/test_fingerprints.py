"""Tests that winnowing matches a sequential reference and meets its detection guarantee."""

from __future__ import annotations

from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from bookwatch.llm.fingerprints import (
    BASE,
    MODULUS,
    WinnowingConfig,
    format_fingerprint,
    find_matches,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.market import create_df, collect_sorted_tuples


def reference_fingerprints(text, ngram_size, window_size):
    digests = [xxhash.xxh64_digest(word.encode(), 42) for word in text.lower().split()]
    word_hashes = [
        int.from_bytes(digest, "big", signed=True) % MODULUS for digest in digests
    ]
    rolling_hash, hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        outgoing_term = (
            word_hashes[i - ngram_size] * BASE**ngram_size if i >= ngram_size else 0
        )
        rolling_hash = (rolling_hash * BASE + word_hash - outgoing_term) % MODULUS
        if i >= min(ngram_size, len(word_hashes)) - 1:
            hashes.append(rolling_hash)
    starts = range(max(1, len(hashes) - window_size + 1)) if hashes else []
    positions = range(len(hashes))
    selected = {
        min(positions[i : i + window_size], key=lambda n: (hashes[n], -n))
        for i in starts
    }
    return [(hashes[i], i) for i in sorted(selected)]


@pytest.mark.parametrize(("gram", "window"), [(5, 4), (1, 1), (2, 7), (6, 3)])
def test_fingerprints_match_rolling_hash_reference(spark, gram, window):
    rng = Random(1)
    texts = [" ".join(rng.choices("aB", k=size)) for size in range(30)] + [
        generate_prose(rng, 3000)
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, texts), method=WinnowingConfig(gram, window)
    )
    assert collect_by_id(fingerprints_df, "fingerprint") == {
        n: reference_fingerprints(text, gram, window) for n, text in enumerate(texts)
    }


def test_breaks_ties_by_rightmost_position(spark):
    fingerprints_df = with_fingerprints(documents(spark, ["la " * 10]))
    assert collect_by_id(fingerprints_df, "fingerprint.position") == {0: [3, 4, 5]}


def test_detects_passage_of_guaranteed_length_at_correct_position(spark):
    passages = [
        " ".join(f"shared{n}-{k}" for k in range(WinnowingConfig().guarantee))
        for n in range(60)
    ]
    docs = documents(
        spark, [f"{'left ' * n}{text} end of one" for n, text in enumerate(passages)]
    )
    originals = documents(
        spark, [f"start of two {text} right" for text in passages * 2], 100
    )
    matches = find_matches(docs, originals).collect()
    assert {match.doc_id for match in matches} == set(range(60))
    for n, position, *original in matches:
        assert n <= position < n + WinnowingConfig().window
        assert original == [100 + n, 3 + position - n, 2]


def test_similarity_ignores_case_and_whitespace_and_detects_appended_text(spark):
    long_text = generate_prose(Random(2), 5000)
    rows = [
        (0, "A  b\nC", "a b c"),
        (1, None, " "),
        (2, "", "a"),
        (3, long_text, f"{long_text}{' more' * 9}"),
    ]
    fingerprint_cols = [
        WinnowingConfig().fingerprint(col_name) for col_name in ("one", "two")
    ]
    actual = collect_sorted_tuples(
        create_df(spark, "n int, one string, two string", rows).select(
            "n", jaccard_similarity(*fingerprint_cols)
        )
    )
    assert actual[:3] == [(0, 1.0), (1, 1.0), (2, 0.0)]
    assert 0.99 < actual[3][1] < 1


def test_handles_edge_cases_duplicates_and_empty_input(spark, capsys):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "fingerprint", "hash", "position"
    )
    fingerprints_df = with_fingerprints(docs.union(docs))
    sizes = collect_sorted_tuples(
        fingerprints_df.select(
            "doc_id", F.size("fingerprint"), format_fingerprint("fingerprint") == ""
        )
    )
    assert sizes[::2] == sizes[1::2]
    assert sizes[:8:2] == [(0, 0, True), (1, 0, True), (2, 0, True), (3, 1, False)]
    assert fingerprints_df.columns == docs.columns
    assert with_fingerprints(docs.limit(0)).collect() == []
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out
