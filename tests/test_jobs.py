"""Tests for batch job reruns: idempotency, incremental merges and partial overwrites."""

from __future__ import annotations

from datetime import timedelta

import pytest
from bookwatch.jobs import backlog, curation, monitoring
from bookwatch.plans.facts import (
    build_item_books,
    deduplicate_item_names,
    to_stored_facts,
)
from bookwatch.plans.staging import CUTOFF
from bookwatch.sources.inputs import Inputs
from bookwatch.warehouse import TABLES, copy_to_scratch_warehouse
from tests.comparing import assert_same_table
from tests.market import collect_sorted_tuples


def get_table_versions(warehouse, table_names=TABLES):
    return {name: warehouse[name].version().number for name in table_names}


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


def test_merge_batches_matches_full_rebuild_and_is_idempotent(inputs):
    warehouse = copy_to_scratch_warehouse(inputs)
    backlog.merge_batches(warehouse, inputs["listing_backlog"])
    rebuilt_df = to_stored_facts(build_item_books(warehouse["listing_history"].read()))
    assert_same_table(warehouse["book_facts"].read().toArrow(), rebuilt_df.toArrow())
    quarantine_counts_df = (
        warehouse["quarantined_batches"].read().groupBy("batch_id").count()
    )
    assert collect_sorted_tuples(quarantine_counts_df) == [(2, 25), (3, 25), (4, 25)]

    versions_before_rerun = get_table_versions(warehouse)
    assert backlog.merge_batches(warehouse, inputs["listing_backlog"]).isEmpty()
    assert get_table_versions(warehouse) == versions_before_rerun


def test_merging_names_is_idempotent(warehouse, inputs):
    names_table = warehouse["item_names"]
    names_table.replace(deduplicate_item_names(inputs["item_lookup"]))
    merged_df = curation.adopt_resolved_names(warehouse, inputs["name_searches"])
    rerun_df = curation.adopt_resolved_names(warehouse, inputs["name_searches"])
    assert collect_sorted_tuples(names_table.read()) == collect_sorted_tuples(
        merged_df.drop("action")
    )
    assert collect_sorted_tuples(rerun_df.select("action").distinct()) == [("kept",)]
    assert names_table.version().number == 2


def test_monitoring_overwrites_only_requested_days(inputs):
    warehouse = copy_to_scratch_warehouse(inputs)
    basket_df = inputs["basket"]
    lookup_df = inputs["item_lookup"]
    start_date = CUTOFF.date() + timedelta(days=3)
    initial_rows = collect_sorted_tuples(
        monitoring.monitor_quality(warehouse, basket_df, lookup_df)
    )
    rerun_df = monitoring.monitor_quality(
        warehouse, basket_df.limit(0), lookup_df, first_day=start_date
    )
    changed_rows = set(collect_sorted_tuples(rerun_df)) - set(initial_rows)

    assert rerun_df.count() == len(initial_rows)
    assert {row[1:] for row in changed_rows} == {("absent_basket_items", 0, "pass")}
    assert min(changed_rows)[0] >= start_date
