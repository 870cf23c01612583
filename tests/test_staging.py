"""Test outlier filtering and fact metrics against hand-calculated results and exact rational arithmetic."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import variance

import pytest

from bookwatch.plans.facts import (
    books_from_facts,
    select_fact_columns,
    build_item_books,
    to_stored_facts,
)
from bookwatch.plans.fences import filter_by_variant
from bookwatch.plans.staging import CUTOFF, Fence, kept_listings
from bookwatch.sources.inputs import Inputs
from tests.market import (
    MICROSECOND,
    generate_edge_case_market,
    create_df,
    collect_sorted_tuples,
    write_inputs,
)

LOW_OUTLIER_BOOK = [(1, 100), (5, 390_000), (7, 391_000), (2, 9_000_000)]


def make_book_listings(spark, offers, snapshot_ts=CUTOFF):
    rows = [
        (snapshot_ts, auction_id, 1, *offer, snapshot_ts)
        for auction_id, offer in enumerate(offers)
    ]
    return create_df(spark, "raw_listings", rows)


def collect_prices(listings_df):
    return [
        price for (price,) in collect_sorted_tuples(listings_df.select("unit_price"))
    ]


def exact_quartile(prices, quartile):
    index, weight = divmod(Fraction((len(prices) - 1) * quartile, 4), 1)
    return prices[index] + weight * (prices[index + bool(weight)] - prices[index])


def reference_inlier_prices(prices):
    q1 = exact_quartile(prices, 1)
    q3 = exact_quartile(prices, 3)
    margin = (q3 - q1) * 3 / 2
    lower_bound = max(q1 - margin, q1 / 10)
    upper_bound = q3 + margin
    return prices[bisect_left(prices, lower_bound) : bisect_right(prices, upper_bound)]


def is_rounded_sqrt(rounded, square):
    midpoint = Fraction(round(rounded * 10_000), 10_000)
    tolerance = Fraction(1, 20_000)
    return max(midpoint - tolerance, 0) ** 2 <= square <= (midpoint + tolerance) ** 2


def test_facts_exclude_low_and_high_outliers(spark):
    books_df = build_item_books(make_book_listings(spark, LOW_OUTLIER_BOOK))
    assert collect_sorted_tuples(select_fact_columns(books_df)) == [
        (1, CUTOFF, Decimal(39), 12, 2, 0.0707, 0.0018)
    ]
    assert collect_sorted_tuples(
        books_from_facts(to_stored_facts(books_df))
    ) == collect_sorted_tuples(books_df)


@pytest.mark.parametrize(
    ("variant", "lowest"),
    [
        ("p99", 100),
        ("upper_only", 100),
        ("zero_floor", 100),
        ("relative_floor", 390_000),
    ],
)
def test_only_relative_floor_removes_low_outlier(spark, variant, lowest):
    prices = collect_prices(
        filter_by_variant(make_book_listings(spark, LOW_OUTLIER_BOOK), variant)
    )
    assert (prices[0], prices[-1]) == (lowest, 391_000)


def test_outlier_bounds_are_inclusive(spark):
    # Q1 is 30 and Q3 is 70, so the lower bound is 3 and the upper bound is 130.
    prices = [2, 3, 30, 40, 50, 60, 70, 130, 131]
    assert (
        collect_prices(
            kept_listings(make_book_listings(spark, [(1, p) for p in prices]))
        )
        == prices[1:-1]
    )


def test_cutoff_and_outlier_fence_are_configurable(spark):
    pre_cutoff_df = make_book_listings(spark, LOW_OUTLIER_BOOK, CUTOFF - MICROSECOND)
    assert collect_prices(kept_listings(pre_cutoff_df)) == []
    assert (
        len(
            collect_prices(
                kept_listings(
                    pre_cutoff_df, CUTOFF - MICROSECOND, Fence(reach=9, floor_percent=0)
                )
            )
        )
        == 4
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_facts_match_exact_arithmetic(request, session, tmp_path):
    """This seed produces many standard deviations that are ties when rounded to four decimal places."""
    listings = generate_edge_case_market(seed=11)["raw_listings"]
    prices_by_book = defaultdict(list)
    for snapshot_ts, _, item_id, _, price, _ in listings:
        if price is not None and snapshot_ts >= CUTOFF:
            prices_by_book[item_id, snapshot_ts].append(Fraction(price, 10_000))
    inliers_by_book = {
        book: reference_inlier_prices(sorted(prices))
        for book, prices in prices_by_book.items()
    }

    spark = request.getfixturevalue(session)
    inputs = Inputs(spark, write_inputs(tmp_path, {"raw_listings": listings}))
    facts = collect_sorted_tuples(
        select_fact_columns(build_item_books(inputs["raw_listings"]))
    )
    assert [fact[:2] for fact in facts] == sorted(
        book for book in inliers_by_book if inliers_by_book[book]
    )
    for item_id, snapshot_ts, min_price, _, count, stddev, cv in facts:
        prices = inliers_by_book[item_id, snapshot_ts]
        assert (Fraction(min_price), count) == (prices[0], len(prices))
        assert (stddev is None, cv is None) == (
            count == 1,
            count == 1 or min_price == 0,
        )
        assert stddev is None or is_rounded_sqrt(stddev, variance(prices))
        assert cv is None or is_rounded_sqrt(abs(cv), variance(prices) / prices[0] ** 2)


def test_facts_plan_has_one_scan_and_one_shuffle(spark, awkward, capsys):
    select_fact_columns(
        build_item_books(Inputs(spark, awkward)["raw_listings"])
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Scan parquet") == 1
    assert plan.count(") Exchange") == 1
    assert "GreaterThanOrEqual(snapshot_timestamp" in plan
    assert "loaded_at" not in plan
