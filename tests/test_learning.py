"""Tests for model accuracy on held-out data, look-ahead leakage and degenerate inputs."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from bookwatch.learning import clusters, floors, forecast, scorecard, spike_risk
from bookwatch.plans.facts import resample_hourly, build_item_books
from bookwatch.plans.staging import CUTOFF, kept_listings, filter_priced_since
from bookwatch.registry import get_reference_sql
from bookwatch.sources.inputs import Inputs
from bookwatch.sources.scratch import checkpoint
from tests.comparing import assert_same_table, run_sql
from tests.market import FIXED_PRICE, create_df, collect_sorted_tuples

SPLIT_TIME = CUTOFF.replace(minute=0, second=0) + timedelta(days=4)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def hours(spark, awkward):
    return checkpoint(
        resample_hourly(build_item_books(Inputs(spark, awkward)["raw_listings"]))
    )


def held_out(input_dir, columns, horizon):
    query = f"""
        with hours as ({get_reference_sql("hourly_books")})
        select h.item_id, h.snapshot_hour, {columns}
        from hours h
        left join hours l on l.item_id = h.item_id and l.hour_no = h.hour_no + {horizon}
        where h.price > 0 and h.snapshot_hour >= timestamptz '2026-07-25 00:00:00+00'"""
    return run_sql(query, input_dir)


def test_forecast_beats_naive_baseline(spark, sample):
    forecasts_df = forecast.price_forecast(spark, sample)
    expected = held_out(sample, "h.gold as price_gold, l.gold as actual_gold", 6)
    assert_same_table(forecasts_df.drop("forecast_gold").toArrow(), expected)

    labeled = np.array(
        [row[2:] for row in collect_sorted_tuples(forecasts_df) if row[4]], float
    )
    baseline_rmse, rmse = np.sqrt(
        np.mean(np.log(labeled[:, :2] / labeled[:, 2:]) ** 2, axis=0)
    )
    assert rmse < 0.97 * baseline_rmse
    metrics = collect_sorted_tuples(forecast.forecast_errors(forecasts_df))
    assert metrics == [pytest.approx((len(labeled), rmse, baseline_rmse))]


def test_spike_risk_ranks_spikes_above_non_spikes(spark, sample):
    risks_df = spike_risk.spike_risk_model(spark, sample)
    expected = held_out(sample, "4 * l.price >= 5 * h.price as spiked", 1)
    assert_same_table(risks_df.drop("risk").toArrow(), expected)

    rows = collect_sorted_tuples(risks_df)
    positive_scores, negative_scores = [
        np.array([row[2] for row in rows if row[3] is label]) for label in (True, False)
    ]
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc > 0.7
    assert spike_risk.area_under_roc(risks_df).first().auc == pytest.approx(
        auc, rel=1e-12
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (forecast.forecast_prices, "forecast_gold"),
        (spike_risk.estimate_spike_risk, "risk"),
    ],
)
def test_future_data_does_not_leak_into_predictions(hours, model, column):
    end_time = SPLIT_TIME + timedelta(hours=20)

    def collect_predictions(hourly_df):
        predictions_df = model(hourly_df, SPLIT_TIME).filter(
            col("snapshot_hour") < end_time
        )
        return [
            row[2]
            for row in collect_sorted_tuples(
                predictions_df.select("item_id", "snapshot_hour", column)
            )
        ]

    full_data_predictions = collect_predictions(hours)
    assert full_data_predictions and all(
        0 < value < np.inf for value in full_data_predictions
    )
    assert collect_predictions(
        hours.filter(col("snapshot_timestamp") < end_time)
    ) == pytest.approx(full_data_predictions)


def test_forecast_falls_back_to_current_price_without_training_data(hours):
    rows = collect_sorted_tuples(forecast.forecast_prices(hours, CUTOFF))
    assert rows and all(float(price) == predicted for _, _, price, predicted, _ in rows)


def test_models_do_not_beat_baseline_on_constant_price(hours):
    scores_df = scorecard.score_models(
        hours.filter(col("item_id") == FIXED_PRICE), SPLIT_TIME
    )
    assert collect_sorted_tuples(
        scores_df.select("model", "score", "beats_baseline")
    ) == [
        ("price_forecast", 0.0, False),
        ("spike_risk", None, None),
    ]


def test_fit_raises_on_non_convergence(hours, monkeypatch):
    monkeypatch.setattr(spike_risk, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        spike_risk.estimate_spike_risk(hours, SPLIT_TIME)


def test_scorecard_when_price_doubles_after_low_listing_count(spark):
    split_hour = int(SPLIT_TIME.timestamp()) // 3600
    cycle = [(100, 5, 5), (100, 5, 5), (100, 5, 1), (200, 5, 5)]
    rows = [(1, split_hour + n, *cycle[n % 4], 0.1) for n in range(-400, 46)]
    schema = "item_id bigint, hour bigint, price bigint, supply bigint, listings bigint, cv double"
    forecast_metrics, risk_metrics = collect_sorted_tuples(
        scorecard.score_models(create_df(spark, schema, rows), SPLIT_TIME)
    )
    # At the six-hour horizon, every other price doubles or halves. The features predict each drop,
    # but are identical for two hours of which only one precedes a rise, so both miss by half the rise.
    baseline_rmse = np.log(2) / np.sqrt(2)
    assert forecast_metrics[2:] == pytest.approx(
        (40, baseline_rmse / 2, baseline_rmse, True), abs=1e-3
    )
    assert risk_metrics == ("spike_risk", "area_under_roc", 45, 1.0, 0.5, True)


def test_within_cluster_variance_is_below_threshold(spark, sample):
    clustered_df = clusters.item_behaviour_clusters(spark, sample)
    query = f"""
        select item_id, ln(median(price / 10000)) as log_price, ln(avg(listings)) as log_depth,
            ln(1 + median(cv)) as log_cv
        from ({get_reference_sql("books")})
        where listings >= 2 and price > 0
        group by item_id
        having count(*) >= 24"""
    assert_same_table(clustered_df.drop("cluster").toArrow(), run_sql(query, sample))

    rows = np.array(collect_sorted_tuples(clustered_df))
    features = rows[:, 1:4] / rows[:, 1:4].std(axis=0)
    labels = rows[:, 4]
    within_cluster_variance = sum(
        features[labels == k].var(axis=0).sum() * np.mean(labels == k) for k in range(4)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_variance <= 0.6 * 3


@pytest.mark.parametrize(
    "prices", [[1.0], [1.0, 1.0, 1.0], [1.0, 5.0], [1.0, 1.0, 5.0]]
)
def test_clustering_handles_fewer_distinct_items_than_clusters(spark, prices, caplog):
    rows = [(item_id, price, price, price) for item_id, price in enumerate(prices)]
    items_df = create_df(
        spark, "item_id bigint, log_price double, log_depth double, log_cv double", rows
    )
    labels = [
        row[-1] for row in collect_sorted_tuples(clusters.cluster_items(items_df))
    ]
    assert labels == [int(price > 1) for price in prices]
    assert ("no clear kinds" in caplog.text) == (len(set(prices)) > 1)


def test_learned_floors_match_ground_truth_and_filter_outliers(spark):
    stable_item = 1
    moderate_item = 2
    volatile_item = 3
    new_item = 4
    ground_truth = {
        stable_item: (70, 8000),
        moderate_item: (25, 8000),
        volatile_item: (0.5, 8000),
        new_item: (70, 24),
    }
    rng, rows = Random(6), []
    for item_id, (floor_percent, size) in ground_truth.items():
        rate = np.log(floors.TARGET_DROP_RATE) / np.log(floor_percent / 100)
        low_prices = [
            round(10**6 * np.exp(-rng.expovariate(rate))) for _ in range(size // 4 - 3)
        ]
        prices = [
            1,
            150_000,
            *low_prices,
            *[10**6] * (size // 4),
            *[10**7] * (size // 2),
        ]
        rows += [
            (CUTOFF, len(rows) + n, item_id, 1, price, CUTOFF)
            for n, price in enumerate(prices)
        ]
    priced_df = filter_priced_since(create_df(spark, "raw_listings", rows))
    floors_df = floors.learn_floors(priced_df)
    floors_by_item = {row.item_id: row for row in floors_df.collect()}

    learned_percents = [
        floors_by_item[item_id].floor_percent
        for item_id in (stable_item, moderate_item, volatile_item)
    ]
    assert learned_percents == pytest.approx([70, 25, 0.5], rel=0.1, abs=0.4)
    for item_id in (stable_item, moderate_item):
        assert (
            floors_by_item[item_id].dropped_by_default,
            floors_by_item[item_id].dropped_by_learned,
        ) == (1, 2)
    assert (
        1
        <= floors_by_item[volatile_item].dropped_by_learned
        < floors_by_item[volatile_item].dropped_by_default / 5
    )
    assert (
        floors_by_item[new_item].own_weight == 0.2
        and 10 < floors_by_item[new_item].floor_percent < 0.8 * 10 + 0.2 * 100
    )
    extra_retained_count = sum(
        row.dropped_by_default - row.dropped_by_learned
        for row in floors_by_item.values()
    )
    filtered_df = floors.filter_by_floors(priced_df, floors_df)
    assert (
        filtered_df.count() == kept_listings(priced_df).count() + extra_retained_count
    )
