"""Tests for the CLI output and exit codes that a scheduler relies on."""

from __future__ import annotations

import pytest

from bookwatch.cli import INPUT_OPTIONS, main
from bookwatch.registry import get_all_queries
from tests.market import HOUR, MICROSECOND, collect_sorted_tuples


def get_input_paths(input_dir, options):
    return {
        option: f"{input_dir}/{INPUT_OPTIONS[option]}.parquet"
        for option in options.split()
    }


@pytest.fixture
def run(spark):
    def run_command(name, /, **options):
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        return main([name, *flags], spark)

    return run_command


@pytest.fixture
def adopted(run, warehouse, awkward):
    assert (
        run(
            "adopt",
            warehouse=warehouse.root,
            listings=f"{awkward}/raw_listings.parquet",
        )
        == 0
    )
    return warehouse.root


def test_list_prints_all_query_names(run, capsys):
    assert run("list") == 0
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(get_all_queries())


def test_freshness_fails_only_in_the_error_state(run, adopted, market, capsys):
    latest_snapshot_time = max(row[0] for row in market["raw_listings"])
    status_by_age = {
        2 * HOUR: "pass",
        2 * HOUR + MICROSECOND: "warn",
        6 * HOUR: "warn",
        6 * HOUR + MICROSECOND: "error",
    }
    for age, status in status_by_age.items():
        assert run(
            "freshness", warehouse=adopted, as_of=latest_snapshot_time + age
        ) == (status == "error")
        assert capsys.readouterr().out.startswith(status)
    assert (
        run(
            "freshness",
            warehouse=adopted,
            as_of=latest_snapshot_time + 9 * HOUR,
            error_hours=12,
        )
        == 0
    )


def test_build_fails_until_lookup_is_deduplicated(run, adopted, warehouse, tmp_path):
    lookup_path = tmp_path / "names.csv"
    lookup_path.write_text("item_id,item_name\n1,Ash\n1,Ash (old)\n")
    assert run("build", warehouse=adopted, lookup=lookup_path) == 1
    failures_df = (
        warehouse["failing_facts"].read().select("test_name", "item_id").distinct()
    )
    assert collect_sorted_tuples(failures_df) == [("unique_item_snapshot", 1)]

    lookup_path.write_text("item_id,item_name\n1,Ash\n")
    assert run("build", warehouse=adopted, lookup=lookup_path) == 0
    assert warehouse["failing_facts"].read().isEmpty()
    assert warehouse["book_facts"].version().number == 1


def test_jobs_and_streams_default_to_warehouse_tables(run, warehouse, awkward):
    root = warehouse.root
    assert (
        run(
            "track-names", warehouse=root, **get_input_paths(awkward, "searches basket")
        )
        == 0
    )
    assert run("ingest", warehouse=root, **get_input_paths(awkward, "pulls")) == 0
    assert run("compact", warehouse=root) == run("follow-prices", warehouse=root) == 0
    assert collect_sorted_tuples(warehouse["price_board"].read().select("item_id")) == [
        (1,),
        (6,),
    ]


def test_vote_tiers_respects_min_snapshots(run, adopted, warehouse, awkward):
    pairs_path = f"{awkward}/tier_pairs.parquet"
    assert (
        run("vote-tiers", warehouse=adopted, pairs=pairs_path, min_snapshots=1000) == 0
    )
    assert collect_sorted_tuples(
        warehouse["tier_votes"].read().select("status").distinct()
    ) == [("too_few",)]


@pytest.mark.parametrize(
    ("command", "sources", "table"),
    [
        ("ingest", "pulls basket", "listing_history"),
        ("load-batches", "backlog", "listing_history"),
        ("merge-batches", "backlog", "book_facts"),
        ("load-market", "pulls", "market_listings"),
        ("load-lookup", "lookup", "item_names"),
        ("widen-basket", "pulls basket pairs", "widened_basket"),
        ("resolve-names", "searches", "proposed_basket"),
        ("merge-names", "searches", "item_names"),
        ("follow-refresh", "pulls basket lookup", "book_facts"),
        ("follow-gaps", "listings", "gap_alerts"),
    ],
)
def test_command_populates_target_table(
    run, warehouse, awkward, command, sources, table
):
    assert (
        run(command, warehouse=warehouse.root, **get_input_paths(awkward, sources)) == 0
    )
    assert not warehouse[table].read().isEmpty()
