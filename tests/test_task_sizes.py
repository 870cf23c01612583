"""Test that in-memory operations scale by adding tasks, keeping the rows per task bounded."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from bookwatch.operators import checks
from bookwatch.plans import facts, quality
from bookwatch.plans.staging import CUTOFF
from bookwatch.registry import get_all_queries
from bookwatch.session import TASK_ROWS
from bookwatch.sources import tables
from bookwatch.sources.inputs import LISTING_KEY, LISTING_SCHEMA, Inputs
from bookwatch.warehouse import Warehouse
from tests.comparing import assert_matches_sql
from tests.market import HOUR, create_df, collect_sorted_tuples, write_inputs

ROWS_PER_TASK = 200


def count_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, str(ROWS_PER_TASK))
    return session


@pytest.fixture(scope="module")
def many_books(tmp_path_factory):
    """Write 1,600 listings across 400 order books. Prices double and supply halves in the second hour."""
    listings = [
        (
            CUTOFF + hour * HOUR,
            4 * item_id + n,
            item_id,
            2 - hour,
            (100 + n) * (1 + hour),
            CUTOFF,
        )
        for hour in range(2)
        for item_id in range(200)
        for n in range(4)
    ]
    backlog = [(1, 1, CUTOFF, CUTOFF, 9000, 0, 1, 101)]
    inputs = {"raw_listings": listings, "listing_backlog": backlog}
    return write_inputs(tmp_path_factory.mktemp("books"), inputs)


@pytest.fixture
def loads_of(monkeypatch):
    """Provide a helper that spies on a function and returns a list accumulating its output partition sizes."""

    def record_partition_sizes(module, func_name):
        partition_sizes = []
        original_func = getattr(module, func_name)

        def spy(*args):
            df = original_func(*args)
            partition_sizes.extend(count_rows_per_task(df))
            return df

        monkeypatch.setattr(module, func_name, spy)
        return partition_sizes

    return record_partition_sizes


def test_constraints_count_keys_in_bounded_partitions(
    small_tasks, many_books, loads_of
):
    partition_sizes = loads_of(checks, "count_copies")
    query_name = "history_constraint_checks"
    assert_matches_sql(
        get_all_queries()[query_name](small_tasks, many_books), query_name, many_books
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_hot_and_null_keys_are_counted_exactly(cramped):
    keys = [
        *[(n, n) for n in range(50)],
        *[(None, 1)] * 40,
        *[(7, 7)] * 30,
        (1, None),
        (2, 2),
    ]
    df = create_df(cramped, "a int, b int", keys)
    assert collect_sorted_tuples(
        checks.count_copies(df, ["a", "b"])
    ) == collect_sorted_tuples(df.groupBy("a", "b").count())


def test_quality_monitor_counts_keys_in_bounded_partitions(
    small_tasks, many_books, loads_of
):
    partition_sizes = loads_of(quality, "count_copies")
    get_all_queries()["quality_monitor_report"](small_tasks, many_books)
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_build_item_books_buffers_each_listing_once(small_tasks, many_books, capsys):
    facts.build_item_books(Inputs(small_tasks, many_books)["raw_listings"]).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"keys=\[[^\]]*auction_id", plan)
    assert (plan.count("Sort ["), plan.count("Exchange ")) == (1, 1)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_auction_id_is_counted_once_if_any_row_is_an_inlier(request, session):
    outliers = [(1, 1), (2, 9000), (20, 9000)]
    inliers = [(auction_id, 100) for auction_id in [*range(10), 3, 3, None, None]]
    rows = [
        (CUTOFF, auction_id, 7, 1, price) for auction_id, price in outliers + inliers
    ]
    books_df = facts.build_item_books(
        create_df(request.getfixturevalue(session), LISTING_SCHEMA, rows)
    )
    assert collect_sorted_tuples(books_df.select("listings", "distinct_listings")) == [
        (14, 10)
    ]


def test_late_listings_are_matched_against_history_in_bounded_partitions(
    small_tasks, many_books, loads_of, tmp_path
):
    listings_df = Inputs(small_tasks, many_books)["raw_listings"]
    history_table = Warehouse(small_tasks, str(tmp_path))["listing_history"]
    history_table.append(listings_df.filter("item_id > 0"))
    partition_sizes = loads_of(tables, "checkpoint")
    inserted_df, existing_df = history_table.insert_or_find(listings_df, LISTING_KEY)
    assert collect_sorted_tuples(inserted_df) == collect_sorted_tuples(
        listings_df.filter("item_id = 0")
    )
    assert collect_sorted_tuples(existing_df) == collect_sorted_tuples(
        listings_df.filter("item_id > 0")
    )
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_new_batch_is_deduplicated_against_received_listings_in_bounded_partitions(
    small_tasks, many_books, monkeypatch, tmp_path
):
    listings_df = Inputs(small_tasks, many_books)["raw_listings"]
    received_table = Warehouse(small_tasks, str(tmp_path))["received_listings"]
    received_table.append(listings_df)
    batch_df = listings_df.union(
        listings_df.withColumn("auction_id", col("auction_id") + 1000)
    )
    monkeypatch.setattr(received_table, "_append", lambda _, df: df)
    partition_sizes = count_rows_per_task(
        received_table.insert_new(batch_df, LISTING_KEY)
    )
    assert sum(partition_sizes) == 1600 and max(partition_sizes) < 2 * ROWS_PER_TASK
