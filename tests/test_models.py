"""Tests for models and searches: out-of-sample accuracy, no look-ahead bias, and determinism."""

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.building import make_df, collect_sorted_rows
from wickwork import Strategy
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.trades import compute_strategy_results
from wickwork.plans.day_shapes import cluster_days
from wickwork.plans.forecasts import forecast_ranges, predict_wins
from wickwork.plans.search import search_strategies
from wickwork.queries.models import FIRST_SCORED_DAY
from wickwork.sources.datasets import read_table, read_tables
from wickwork.strategy import MORNING_BUY, RULE_PARAMETER_NAMES


@pytest.fixture
def awkward_candles(spark, awkward_data):
    return read_table(spark, awkward_data, "candles")


def double_prices_from(candles, start_time):
    should_double = col("bar_time") >= start_time
    return candles.withColumns(
        {
            p: when(should_double, col(p) * 2).otherwise(col(p)).cast("decimal(6,2)")
            for p in PRICE_COLUMNS
        }
    )


def test_range_forecasts_beat_the_previous_range_baseline(spark, larger_data, store):
    forecasts = forecast_ranges(
        read_table(spark, larger_data, "candles"), FIRST_SCORED_DAY, store
    )
    actual, previous, predicted = np.array(
        [row[2:] for row in forecasts.collect()], dtype=float
    ).T
    report = store.table("range_forecast_errors").read().first()
    assert report.model_absolute_error == pytest.approx(
        np.abs(predicted - actual).mean()
    )
    assert report.previous_range_absolute_error == pytest.approx(
        np.abs(previous - actual).mean()
    )
    assert report.model_absolute_error < 0.8 * report.previous_range_absolute_error
    assert report.model_path.startswith(store.path)


def test_range_forecasts_are_robust_to_an_outlier_symbol(spark, small_data, store):
    # Merging several symbols inflates the daily range to the gap between their price levels.
    merged_symbol = when(col("symbol") < "G", "MERGED").otherwise(col("symbol"))
    candles = read_table(spark, small_data, "candles").withColumn(
        "symbol", merged_symbol
    )
    forecast_ranges(candles, FIRST_SCORED_DAY, store)
    report = store.table("range_forecast_errors").read().first()
    assert report.model_absolute_error < report.previous_range_absolute_error


def test_range_forecasts_do_not_leak_same_day_or_future_data(awkward_candles, store):
    def collect_forecasts(candles):
        forecasts = forecast_ranges(candles, FIRST_SCORED_DAY, store).filter(
            "bar_date <= '2023-11-22'"
        )
        return [row[-1] for row in collect_sorted_rows(forecasts)]

    before = collect_forecasts(awkward_candles)
    assert before and all(0 <= forecast < math.inf for forecast in before)
    assert collect_forecasts(
        double_prices_from(awkward_candles, "2023-11-22")
    ) == pytest.approx(before)


def test_win_probabilities_vary_and_are_no_worse_than_constant_baseline(
    spark, larger_data, store
):
    candles = read_table(spark, larger_data, "candles")
    trades = predict_wins(candles, MORNING_BUY, FIRST_SCORED_DAY, store)
    labels, probabilities = np.array(
        [row[2:] for row in trades.collect()], dtype=float
    ).T
    report = store.table("win_model_errors").read().first()
    assert 0 <= probabilities.min() < probabilities.max() <= 1
    assert report.model_squared_error == pytest.approx(
        np.square(probabilities - labels).mean()
    )
    assert report.model_squared_error <= report.constant_squared_error + 0.01


def test_win_probabilities_do_not_use_candles_after_entry(awkward_candles, store):
    def collect_probabilities(candles):
        trades = predict_wins(candles, MORNING_BUY, FIRST_SCORED_DAY, store)
        return dict(collect_sorted_rows(trades, "entry_bar_id", "win_probability"))

    before = collect_probabilities(awkward_candles)
    after = collect_probabilities(
        double_prices_from(awkward_candles, "2023-11-22 09:01")
    )
    unchanged_rows = awkward_candles.filter("bar_time < '2023-11-22 09:01'").collect()
    entry_ids = {row.bar_id for row in unchanged_rows} & before.keys() & after.keys()
    assert entry_ids and all(
        after[bar_id] == pytest.approx(before[bar_id]) for bar_id in entry_ids
    )


@pytest.mark.parametrize("cutoff_day, chance", [(1, 0.5), (3, 1.0)])
def test_models_handle_small_or_empty_training_sets(spark, store, cutoff_day, chance):
    wins = [
        (day, "A", f"2023-01-0{day} 09:00", 100, 112, 100, 100) for day in (1, 2, 3)
    ]
    candles = make_df(spark, "candles", wins)
    cutoff = date(2023, 1, cutoff_day)
    assert collect_sorted_rows(predict_wins(candles, MORNING_BUY, cutoff, store))[
        -1
    ] == (3, "A", True, chance)
    forecast = collect_sorted_rows(forecast_ranges(candles, cutoff, store))[-1]
    assert forecast == ("A", date(2023, 1, 3), 12, 12, pytest.approx(12))


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def test_day_clusters_minimize_inertia(spark, store):
    shapes = [(0, 100), (5, 90), (95, 0), (80, 30), (50, 50), (45, 70), (0, 0), (0, 0)]
    days = [
        (day, "A", f"2023-01-1{day} 09:00", open_price, 100, 0, close_price)
        for day, (open_price, close_price) in enumerate(shapes)
    ]
    flat_day = (9, "A", "2023-02-01 09:00", 5, 5, 5, 5)
    result = collect_sorted_rows(
        cluster_days(make_df(spark, "candles", [*days, flat_day]), store)
    )

    points = np.array([row[2:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert points == pytest.approx(np.array(shapes) / 100)
    min_inertia = min(
        compute_inertia(points, np.array((0, *other_labels)))
        for other_labels in product(range(4), repeat=7)
    )
    assert compute_inertia(points, labels) == pytest.approx(min_inertia)
    assert store.table("day_shape_centres").read().count() == 4


@pytest.mark.parametrize("closes", [(101, 102, 500, 900), (101, 101, 500), (7,)])
def test_day_clusters_separate_nearly_identical_days(spark, store, closes):
    days = [
        (day, "A", f"2023-01-1{day}", 0, 1000, 0, close)
        for day, close in enumerate(closes)
    ]
    result = cluster_days(make_df(spark, "candles", days), store)
    pairs = set(collect_sorted_rows(result, "close_position", "cluster_id"))
    assert sorted(cluster for _, cluster in pairs) == list(range(len(set(closes))))


def test_day_clusters_do_not_depend_on_partitioning(awkward_candles, store):
    expected = collect_sorted_rows(cluster_days(awkward_candles, store))
    assert expected == collect_sorted_rows(
        cluster_days(awkward_candles.repartition(7), store)
    )


def test_search_respects_trial_budget_and_selects_top_trials_as_parents(
    spark, awkward_data
):
    candles, strategies = read_tables(spark, awkward_data, "candles", "strategies")
    trials, rerun_trials = (
        sorted(
            search_strategies(
                candles, strategies, trials_per_generation=5, parents=2
            ).collect()
        )
        for _ in range(2)
    )
    assert trials == rerun_trials
    valid_strategies = strategies.dropna().filter(
        "type_order IN ('buy', 'sell') AND take_profit > 0 AND stop_loss > 0 "
        "AND start_hour BETWEEN 0 AND 23 AND start_minute BETWEEN 0 AND 59"
    )
    seed_params = set(collect_sorted_rows(valid_strategies, *RULE_PARAMETER_NAMES))
    trial_params = [tuple(t[name] for name in RULE_PARAMETER_NAMES) for t in trials]
    assert set(trial_params[: len(seed_params)]) == seed_params
    assert [trial.trial for trial in trials] == list(range(1, len(seed_params) + 11))
    assert len(set(trial_params)) == len(trial_params)

    ranking = sorted(trials, key=lambda trial: -trial.net_pips)
    for generation in (2, 3):
        top_trials = [
            trial.trial for trial in ranking if trial.generation < generation
        ][:2]
        parents = {
            trial.parent_trial for trial in trials if trial.generation == generation
        }
        assert parents <= set(top_trials)

    assert [trial for trial in trials if trial.is_best] == ranking[:1]
    standalone_results = compute_strategy_results(
        candles,
        Strategy(*(ranking[0][name] for name in RULE_PARAMETER_NAMES), lot_size=1),
    )
    assert (
        standalone_results.agg(F.sum("utility_pips")).first()[0] == ranking[0].net_pips
    )
