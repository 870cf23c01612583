"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor
from random import Random

import pytest

from bookwatch.plans import sketches
from bookwatch.plans.staging import CUTOFF
from tests.market import HOUR, collect_sorted_tuples, write_inputs


@pytest.fixture(scope="module")
def listings(market):
    """Return the edge-case listings plus two order books large enough to force sketch compression."""
    rng = Random(4)
    large_book_listings = [
        (
            snapshot_ts,
            10**6 + id_offset + n,
            77,
            1,
            round(rng.lognormvariate(9, 2)),
            snapshot_ts,
        )
        for snapshot_ts, id_offset in [(CUTOFF, 0), (CUTOFF + 24 * HOUR, 10_000)]
        for n in range(30_000)
    ]
    return market["raw_listings"] + large_book_listings


@pytest.fixture(scope="module")
def folder(spark, listings, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("deep"), {"raw_listings": listings})


def sorted_prices(listings, key_func):
    groups = defaultdict(list)
    for snapshot_ts, _, item_id, _, price, _ in listings:
        if price is not None and snapshot_ts >= CUTOFF:
            groups[key_func(item_id, snapshot_ts)].append(price / 10_000)
    return {key: sorted(prices) for key, prices in groups.items()}


def is_within_rank_error(estimate, prices, quantile, rank_error):
    min_rank = max(1, floor((quantile - rank_error) * len(prices)))
    max_rank = min(len(prices), ceil((quantile + rank_error) * len(prices)) + 1)
    return prices[min_rank - 1] <= estimate <= prices[max_rank - 1]


def test_approx_price_fences_within_rank_error(spark, folder, listings):
    prices_by_book = sorted_prices(
        listings, lambda item_id, snapshot_ts: (item_id, snapshot_ts)
    )
    rows = collect_sorted_tuples(sketches.approx_price_fences(spark, folder))
    assert [row[:2] for row in rows] == sorted(prices_by_book)
    for item_id, snapshot_ts, count, q1, q3, lower, upper in rows:
        prices = prices_by_book[item_id, snapshot_ts]
        assert count == len(prices)
        assert is_within_rank_error(q1, prices, 0.25, 0.01) and is_within_rank_error(
            q3, prices, 0.75, 0.01
        )
        assert lower == pytest.approx(max(q1 - 1.5 * (q3 - q1), q1 / 10))
        assert upper == pytest.approx(q3 + 1.5 * (q3 - q1))


def test_approx_price_percentiles_within_rank_error(spark, folder, listings):
    prices_by_item = sorted_prices(listings, lambda item_id, snapshot_ts: item_id)
    rows = collect_sorted_tuples(sketches.approx_price_percentiles(spark, folder))
    assert [row[0] for row in rows] == sorted(prices_by_item)
    for item_id, count, min_price, max_price, *estimates in rows:
        prices = prices_by_item[item_id]
        assert (count, float(min_price), float(max_price)) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for estimate, percentile in zip(
            estimates, sketches.SPREAD_PERCENTS, strict=True
        ):
            assert is_within_rank_error(estimate, prices, percentile / 100, 0.005)


def test_approx_distinct_listings_within_relative_error(spark, folder, listings):
    auction_ids_by_item_period = defaultdict(list)
    for snapshot_ts, auction_id, item_id, *_ in listings:
        if snapshot_ts >= CUTOFF:
            auction_ids_by_item_period[item_id, str(snapshot_ts.date())].append(
                auction_id
            )
            auction_ids_by_item_period[item_id, "all"].append(auction_id)
    rows = collect_sorted_tuples(sketches.approx_distinct_listings(spark, folder))
    assert [row[:2] for row in rows] == sorted(auction_ids_by_item_period)
    for item_id, period, count, estimate in rows:
        assert count == len(auction_ids_by_item_period[item_id, period])
        assert estimate == pytest.approx(
            len(set(auction_ids_by_item_period[item_id, period])), rel=0.05
        )
