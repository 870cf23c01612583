"""Test queries against hand-calculated results, using synthetic logs and listings."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bookwatch.plans.staging import CUTOFF
from bookwatch.registry import get_all_queries
from tests.market import HOUR, collect_sorted_tuples, write_inputs

MIDNIGHT = CUTOFF.replace(minute=0, second=0)


def hour(hour_offset):
    return MIDNIGHT + hour_offset * HOUR


def snapshot(hour_offset):
    """Return the snapshot timestamp, which is 30 minutes past the given hour."""
    return hour(hour_offset + 0.5)


def make_listing(hour_offset, item=1, auction=1, quantity=1, price=100, delay=0):
    return (
        snapshot(hour_offset),
        auction,
        item,
        quantity,
        price,
        snapshot(hour_offset + delay),
    )


def make_run_log_lines(hour_offset, matched_count):
    return [
        f"Snapshot time: {snapshot(hour_offset).isoformat()}",
        f"Matched {matched_count} listings across 1 / 14 items.",
        (
            f"Inserted up to {matched_count} rows."
            if matched_count
            else "Nothing to insert."
        ),
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **inputs):
        return collect_sorted_tuples(
            get_all_queries()[query_name](spark, write_inputs(tmp_path, inputs))
        )

    return run_query


def test_freshness_degrades_until_late_load_arrives(run):
    rows = [
        make_listing(0, delay=1),
        make_listing(4, item=2, delay=3),
        make_listing(7, item=3, delay=1),
    ]
    status_by_hour = {2: "pass", 3: "warn", 4: "warn", 5: "warn", 6: "warn", 7: "error"}
    assert run("freshness_history", raw_listings=rows) == [
        (hour(1), None, None, "error"),
        *[
            (hour(n), snapshot(0), 3600 * n - 1800, status)
            for n, status in status_by_hour.items()
        ],
        (hour(8), snapshot(4), 12_600, "warn"),
    ]
    assert run(
        "item_freshness", raw_listings=rows, basket=[(1,), (2,), (2,), (3,), (4,)]
    ) == [
        (1, snapshot(0), 25_200, "error"),
        (2, snapshot(4), 10_800, "warn"),
        (3, snapshot(7), 0, "pass"),
        (4, None, None, "never"),
    ]


def test_churn_reconciles_with_supply_change(run):
    books_by_hour = {
        0: {1: 10, 2: 5, 3: None},
        1: {1: 7, 3: 2, 4: 20, 5: None},
        3: {1: 7},
    }
    rows = [
        make_listing(hour_offset, auction=auction, quantity=quantity)
        for hour_offset, book in books_by_hour.items()
        for auction, quantity in book.items()
    ]
    assert run("listing_churn", raw_listings=rows) == [
        (1, snapshot(1), snapshot(0), 2, 1, 2, 20, 5, -1)
    ]


def test_log_queries_detect_duplicate_snapshot_failure_and_missed_run(run):
    traceback = ["Traceback (most recent call last):", '  File "poll.py", line 3']
    root_cause_lines = [
        *traceback,
        "OSError: no route",
        "",
        "It caused the following exception:",
        "",
    ]
    lines = [
        *make_run_log_lines(0, 2) * 2,
        *make_run_log_lines(2, 3),
        *[*root_cause_lines, *traceback, "ConnectionError: gave up"],
        *["WARNING: no header", *make_run_log_lines(5, 0)],
        make_run_log_lines(7, 0)[0],
    ]
    inputs = {
        "run_log": [
            (1, line_number, line) for line_number, line in enumerate(lines, 1)
        ],
        "raw_listings": [
            make_listing(0),
            make_listing(0, auction=2),
            make_listing(2),
            make_listing(5),
            make_listing(6),
        ],
    }
    assert run("run_log_runs", **inputs) == [
        (1, 1, snapshot(0), 2, 1, 14, 2, "loaded", False),
        (1, 4, snapshot(0), 2, 1, 14, 2, "loaded", False),
        (1, 7, snapshot(2), 3, 1, 14, 3, "loaded", False),
        (1, 20, snapshot(5), 0, 1, 14, None, "empty", True),
        (1, 23, snapshot(7), None, None, None, None, "unfinished", False),
    ]
    assert run("run_log_failures", **inputs) == [
        (1, 10, 2, "OSError", "ConnectionError", snapshot(2))
    ]
    assert run("explain_missing_hours", **inputs) == [
        (1, snapshot(0), snapshot(2), 1, "repeated_snapshot", True),
        (1, snapshot(2), snapshot(5), 2, "failed_run", True),
        (1, snapshot(5), snapshot(7), 1, "no_run", False),
    ]
    assert run("log_load_reconciliation", **inputs) == [
        (snapshot(0), 2, 2, "ok"),
        (snapshot(2), 3, 1, "short"),
        (snapshot(5), 0, 1, "excess"),
        (snapshot(6), None, 1, "unlogged"),
    ]


def test_lower_id_is_gold_tier_despite_tie_and_price_crossing(run):
    lower_id_prices = [300] * 13 + [200] + [250] * 5 + [150] * 5
    rows = [
        make_listing(hour_offset, item=1, price=price)
        for hour_offset, price in enumerate(lower_id_prices)
    ]
    rows += [
        make_listing(hour_offset, item=2, auction=2, price=200)
        for hour_offset in range(25)
    ]
    inputs = {"raw_listings": rows, "tier_pairs": [("Ash", 1, 2), ("Wax", 2, 3)]}
    assert run("tier_vote", **inputs) == [
        ("Ash", 24, 18, 5, 1, "decided", 1),
        ("Wax", 0, 0, 0, 0, "too_few", None),
    ]
    assert run("tier_price_crossings", **inputs) == [
        ("Ash", snapshot(0), snapshot(18), 1, 18, Decimal("0.01")),
        ("Ash", snapshot(19), snapshot(23), 2, 5, Decimal("0.005")),
    ]
    assert run("stream_tier_decisions", **inputs) == [
        ("Ash", 24, snapshot(11), snapshot(12), 1)
    ]
