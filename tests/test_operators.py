"""Test the generic operators against brute-force results, using sessions that force large-input code paths."""

from __future__ import annotations

from itertools import accumulate, product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from bookwatch.operators import components
from bookwatch.operators.checks import Constraints
from bookwatch.operators.components import connected_components
from bookwatch.operators.ordered import (
    top_per_group,
    with_global_row_number,
    with_preceding_aggregates,
)
from bookwatch.operators.percentiles import summarise_large_groups, with_percentiles
from bookwatch.operators.skew import apply_by_group_size, lookup_join, many_to_many_join
from bookwatch.operators.text_joins import containment_join, edit_distance_join
from bookwatch.session import MAX_BROADCAST_BYTES
from tests.market import create_df, collect_sorted_tuples


def make_skewed_rows(num_rows=300):
    """Return (key, value) rows, about half of which have key 0."""
    rng = Random(1)
    return [
        (n % 2 * rng.randrange(40), rng.randrange(-99, 99)) for n in range(num_rows)
    ]


def texts(spark, words):
    return create_df(spark, "text string", [(word,) for word in words])


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def add_typos(rng, word):
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(word), rng.randrange(len(word) + 1)])
        word = word[:pos] + rng.choice(["", "a", "é"]) + word[pos + rng.randrange(2) :]
    return word or "b"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    df = create_df(cramped, "key int, value int", [*make_skewed_rows(), (None, 1)])
    lookup_df = create_df(
        cramped, "key int, name string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(cramped):
    df = create_df(cramped, "key int, value int", [(0, value) for value in range(900)])
    joined_df = lookup_join(df, create_df(cramped, "key int", [(0,)]), ["key"], "inner")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 450


def test_many_to_many_join_spreads_high_fanout_key_across_partitions(cramped):
    left_df, right_df = (
        create_df(cramped, f"key int, {column} int", [(0, v) for v in range(12)])
        for column in "ab"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    ("name", "is_broadcast"), [("short", True), ("long" * 100, False)]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, capsys, name, is_broadcast
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, "200")
    df = create_df(session, "key int, value int", make_skewed_rows())
    lookup_df = create_df(session, "key int, name string", [(0, name)])
    lookup_join(df, lookup_df, ["key"], "left").explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


def test_oversized_group_is_detected_regardless_of_compression(spark, tmp_path):
    spark.range(1_000_003).selectExpr("least(id, 2) as key").write.parquet(
        f"{tmp_path}/rows"
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000

    def flag_oversized(df, oversized):
        return df.distinct().withColumn("oversized", lit(oversized))

    result_df = apply_by_group_size(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"], flag_oversized
    )
    assert collect_sorted_tuples(result_df) == [(0, False), (1, False), (2, True)]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_percentiles_match_numpy(request, session):
    percentiles = {"least": 0, "q1": 25, "p99": 99, "most": 100}
    df = create_df(
        request.getfixturevalue(session), "key int, value bigint", make_skewed_rows()
    )
    actual = collect_sorted_tuples(with_percentiles(df, ["key"], "value", percentiles))
    assert [row[:2] for row in actual] == sorted(make_skewed_rows())
    for key, _, *values in actual:
        group = [value for row_key, value in make_skewed_rows() if row_key == key]
        assert values == pytest.approx(np.percentile(group, list(percentiles.values())))


def test_large_group_percentiles_are_exact(cramped):
    rng = Random(8)
    groups = {
        1: [10**14 + rng.randrange(10 ** rng.randrange(1, 10)) for _ in range(502)],
        2: [-(10**9) - rng.randrange(10**5) for _ in range(503)],
        3: [-(2**63), -1, 0, 0, 2, 2**63 - 1],
    }
    rows = [(key, value, 2) for key, values in groups.items() for value in values]
    counts_df = create_df(cramped, "key int, value bigint, copies int", rows)
    summary_df = summarise_large_groups(
        counts_df, ["key"], "value", {"q1": 25, "q3": 75}, "copies"
    )
    assert collect_sorted_tuples(summary_df) == [
        (
            key,
            2 * len(values),
            min(values),
            max(values),
            *np.percentile(values * 2, [25, 75]),
        )
        for key, values in groups.items()
    ]


@pytest.mark.parametrize("block", [None, "place div 7"])
def test_running_sums_carry_across_blocks(cramped, block):
    rows = [
        (key, position, value)
        for position, (key, value) in enumerate(make_skewed_rows())
    ]
    running_sums_df = with_preceding_aggregates(
        create_df(cramped, "key int, place int, value int", rows),
        ["key"],
        ["place"],
        {"before": (F.sum, col("value"))},
        block=block and expr(block),
    )
    hot_key_rows = [
        row for row in collect_sorted_tuples(running_sums_df) if row[0] == 0
    ]
    assert [row[3] for row in hot_key_rows] == [
        None,
        *accumulate(row[2] for row in hot_key_rows[:-1]),
    ]


def test_global_row_number_supports_descending_order(cramped):
    ranked_df = with_global_row_number(cramped.range(100), [desc("id")])
    assert collect_sorted_tuples(ranked_df) == [(n, 100 - n) for n in range(100)]


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(90).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert collect_sorted_tuples(top_df) == [(86, 0), (87, 1), (88, 0), (89, 1)]
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_connected_components_handles_long_chain_and_star(spark):
    chain, star = range(200), range(1000, 1100)
    edges = (
        [(n, n + 1) for n in chain[:-1]] + [(n, 1000) for n in star] + [(5000, 5000)]
    )
    labels_df = connected_components(
        create_df(spark, "node bigint, neighbour bigint", edges)
    )
    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in collect_sorted_tuples(members_df)) == [
        list(chain),
        list(star),
    ]


def test_star_graph_converges_in_two_iterations(spark, monkeypatch):
    choose_merges_spy = Mock(side_effect=components._choose_merges)
    monkeypatch.setattr(components, "_choose_merges", choose_merges_spy)
    labels_df = connected_components(
        spark.range(5000).selectExpr("id as node", "2500L as neighbour")
    )
    assert collect_sorted_tuples(labels_df.groupBy("component").count()) == [(0, 5000)]
    assert choose_merges_spy.call_count == 2


def test_containment_join_finds_every_pair(spark):
    rng = Random(2)
    source = "".join(rng.choices("aabé🌿", k=150))

    def sample_substrings():
        starts = rng.choices(range(len(source)), k=80)
        return {
            source[start : start + rng.choice([1, 2, 3, 7, 20, 70])] for start in starts
        }

    left = sample_substrings()
    right = sample_substrings()
    expected = [(a, b) for a, b in product(left, right) if a in b or b in a]
    assert collect_sorted_tuples(
        containment_join(texts(spark, left), texts(spark, right))
    ) == sorted(expected)


@pytest.mark.parametrize("names", [200, 2000])
def test_containment_join_limits_matches_for_common_substrings(spark, names):
    prefix = "sturdy iron buckle"
    substrings = {
        prefix[start : start + length] for start in range(10) for length in (3, 8)
    }
    catalog = [
        (f"{prefix} {n} {'rare' if n < 9 else 'arera'}", n) for n in range(names)
    ]
    search_terms = [*substrings, "rar", f"a {prefix} 3 rare b"]
    catalog_df = create_df(spark, "text string, priority int", catalog)
    pairs = set(
        collect_sorted_tuples(
            containment_join(texts(spark, search_terms), catalog_df, enough=5)
        )
    )
    for term in search_terms:
        matches = [(term, name) for name, _ in catalog if term in name or name in term]
        assert (
            set(matches[-5:])
            <= {pair for pair in pairs if pair[0] == term}
            <= set(matches)
        )
    assert len(pairs) <= 20 * len(search_terms)


def test_edit_distance_join_finds_every_pair(spark):
    rng = Random(3)
    lengths = [
        1,
        2,
        3,
        5,
        9,
        11,
        12,
        13,
        15,
        16,
        17,
        23,
        24,
        25,
        31,
        32,
        33,
        34,
        63,
        64,
        65,
        90,
    ]
    words = ["".join(rng.choices("abé🌿", k=length)) for length in lengths]
    left, right = [{add_typos(rng, word) for word in words * 6} for _ in range(2)]
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= 2
        and (distance := reference_edit_distance(a, b)) <= 2
    ]
    pairs_df = edit_distance_join(texts(spark, left), texts(spark, right), 2)
    assert collect_sorted_tuples(pairs_df) == sorted(expected)


def test_constraints_report_failure_counts_and_failing_rows(spark):
    df = create_df(
        spark, "key int, value int", [(1, 1), (1, None), (2, 2), (None, 3), (None, 4)]
    )
    constraints = Constraints(not_null=["value"], key=["key"], key_test="unique")
    assert collect_sorted_tuples(constraints.report(df)) == [
        ("not_null_value", 5, 1, "fail"),
        ("unique", 5, 2, "fail"),
    ]
    assert collect_sorted_tuples(constraints.failing_rows(df)) == [
        ("not_null_value", 1, None),
        ("unique", 1, 1),
        ("unique", 1, None),
        ("unique", None, 3),
        ("unique", None, 4),
    ]
