"""Tests for batch job failure recovery, idempotency and incremental runs."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import make_df, collect_sorted_rows, stop_before_write
from wickwork.plans import incremental, requests, stored_trades, sweeps
from wickwork.sources.datasets import read_tables
from wickwork.strategy import MORNING_BUY

CANDLES = [
    (1, "A", "2023-01-03 09:00", 100, 101, 99, 100),
    (2, "A", "2023-01-03 09:01", 100, 112, 100, 111),
    (3, "A", "2023-01-04 09:00", 111, 112, 110, 111),
]


@pytest.fixture
def candles(spark):
    return make_df(spark, "candles", CANDLES)


def test_interrupted_sweep_resumes_without_rerunning_finished_strategies(
    spark, candles, store
):
    rows = [
        (strategy_id, 9, 0, "buy", strategy_id + 1, 5, 1) for strategy_id in (1, 2, 3)
    ]
    strategies = make_df(spark, "strategies", [*rows, (4, 9, 0, "hold", 1, 1, 1)])
    with stop_before_write("finished_strategies", skip=1):
        sweeps.update_journals(strategies, candles, store, strategies_per_step=2)

    finished = store.table("finished_strategies", key=["strategy_id"])
    first_attempts = collect_sorted_rows(finished.read())
    journals = sweeps.update_journals(strategies, candles.repartition(2), store)
    assert collect_sorted_rows(journals, "strategy_id", "utility_pips") == [
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert collect_sorted_rows(finished.read())[:2] == first_attempts
    skipped = store.table("skipped_strategies").read()
    assert collect_sorted_rows(skipped, "strategy_id", "reason") == [(4, "bad_side")]


def test_sweep_reruns_when_a_candle_is_added_or_corrected(spark, candles, store):
    strategies = make_df(spark, "strategies", [(1, 9, 0, "buy", 1, 5, 1)])
    corrected = candles.withColumn("bar_open", lit(99).cast("decimal(6,2)"))
    versions = {
        candles.filter("bar_id < 3"): [100],
        candles: [100, 111],
        corrected: [99, 99],
    }
    for history, open_prices in versions.items():
        journals = sweeps.update_journals(strategies, history, store)
        assert collect_sorted_rows(journals, "id", "open_price") == list(
            enumerate(open_prices, start=1)
        )


def test_replacing_one_journal_leaves_the_others_unchanged(spark, candles, store):
    def make_strategies(*take_profits):
        rows = [
            (strategy_id, 9, 0, "buy", pips, 5, 1)
            for strategy_id, pips in enumerate(take_profits)
        ]
        return make_df(spark, "strategies", rows)

    sweeps.update_journals(make_strategies(2, 3), candles, store)
    journals = sweeps.update_journals(make_strategies(2, 4), candles, store)
    assert collect_sorted_rows(journals, "strategy_id", "utility_pips") == [
        (0, 2),
        (1, 4),
    ]

    sweeps.replace_journals(make_strategies(2), candles.filter("bar_id = 1"), store)
    assert collect_sorted_rows(
        sweeps.read_journals(make_strategies(2, 4), store), "strategy_id"
    ) == [(1,)]


def test_requests_are_processed_exactly_once(spark, candles, store):
    def make_request(request_id, side, from_day=None):
        return (
            request_id,
            "A",
            9,
            0,
            side,
            10,
            5,
            1,
            from_day,
            None,
            "2024-01-01 00:00",
            None,
        )

    rows = [make_request(1, "buy"), make_request(2, "hold"), make_request(3, "sell")]
    queue = make_df(
        spark, "run_requests", [*rows, make_request(4, "buy", date(2023, 1, 4))]
    )
    requests.process_pending_requests(
        queue.filter("request_id < 3"), candles.filter("bar_id < 3"), store
    )
    with stop_before_write("request_results"):
        requests.process_pending_requests(queue, candles, store)

    results = requests.process_pending_requests(queue, candles, store)
    assert collect_sorted_rows(results) == [
        (1, 1, 1, 1, 0, 10),
        (3, 2, 1, 0, 1, -5),
        (4, 1, 0, 0, 0, 0),
    ]
    rejected = store.table("rejected_requests").read()
    assert collect_sorted_rows(rejected, "request_id", "verdict") == [(2, "bad_side")]


def test_incremental_upsert_closes_open_trades_and_is_idempotent(spark, candles, store):
    # The first new candle arrives late and opens a trade that a candle from an earlier batch closes.
    new_rows = [
        (4, "A", "2023-01-02 09:00", 90, 90, 90, 90),
        (5, "A", "2023-01-05 10:00", 99, 99, 99, 99),
    ]
    incremental.upsert_journal(store, MORNING_BUY, 1, candles)
    columns = ("entry_bar_id", "opened_in", "closed_in", "utility_pips")
    table = incremental.journal_table(store)
    assert collect_sorted_rows(table.read(), *columns) == [
        (1, 1, 1, 10),
        (3, 1, None, None),
    ]
    for _ in range(2):
        incremental.upsert_journal(
            store, MORNING_BUY, 2, make_df(spark, "candles", new_rows), candles
        )
        assert collect_sorted_rows(table.read(), *columns) == [
            (1, 1, 1, 10),
            (3, 1, 2, -5),
            (4, 2, 2, 10),
        ]
    with pytest.raises(ValueError, match="follows the rule"):
        incremental.upsert_journal(store, replace(MORNING_BUY, stop_loss=6), 3, candles)


def test_backfill_is_atomic_and_idempotent(spark, awkward_data, store):
    closings, *entries_and_levels = read_tables(
        spark, awkward_data, "trade_closings", "trade_entries", "trade_levels"
    )
    journal = store.table("closings")
    trades = stored_trades.join_entries_to_levels(*entries_and_levels)
    journal.replace(closings)
    with stop_before_write("closings"):
        stored_trades.backfill_journal(journal, trades)
    assert collect_sorted_rows(journal.read()) == collect_sorted_rows(closings)

    first_run, second_run = (
        stored_trades.backfill_journal(journal, trades) for _ in range(2)
    )
    assert collect_sorted_rows(first_run.drop("updated")) == collect_sorted_rows(
        second_run.drop("updated")
    )
