"""Tests for dashboard measures at each aggregation level and for report filters."""

from __future__ import annotations
from datetime import date
from statistics import mean

import pytest
from bookwatch.plans.dashboard import (
    PAGES,
    ReportFilter,
    dashboard_report,
    build_report_pages,
)
from bookwatch.plans.facts import build_item_books
from bookwatch.registry import get_reference_sql
from bookwatch.sources.inputs import Inputs
from tests.comparing import run_sql
from tests.market import collect_sorted_tuples


@pytest.fixture(scope="module")
def report(spark, awkward):
    return collect_sorted_tuples(dashboard_report(spark, awkward))


def get_measure_values(report, page, level, measure):
    rows = [row for row in report if (row[0], row[1], row[6]) == (page, level, measure)]
    values_by_key = {
        (item_id, hour or day): value for _, _, item_id, _, day, hour, _, value in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_reference_query(name, input_dir):
    return run_sql(get_reference_sql(name), input_dir).to_pylist()


def test_every_page_has_all_its_measures(report):
    assert {(row[0], row[6], row[1]) for row in report if row[1] != "market"} == {
        (page, measure, level)
        for page, measures in PAGES.items()
        for measure, levels in measures.items()
        for level in levels
    }


def test_date_filter_preserves_daily_and_hourly_values(spark, report, awkward):
    inputs = Inputs(spark, awkward)
    day = date(2026, 7, 14)
    books_df = build_item_books(inputs["raw_listings"])
    filtered_rows = collect_sorted_tuples(
        build_report_pages(
            books_df, inputs["item_lookup"], ReportFilter(None, day, day)
        )
    )
    actual, expected = (
        {r[:7]: r[7] for r in rows if r[4] == day} for rows in (filtered_rows, report)
    )
    assert actual == pytest.approx(expected)
    first_hour = min(row[5] for row in actual if row[5])
    assert (first_hour, "price_change_ratio") in {row[5:] for row in actual}
