"""Tests for stored runs: failure recovery, reopening, staged execution and merged history.

The price files are synthetic, and some are deliberately malformed.
"""

import re
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

import wickwork as ww
from tests.building import (
    parse_timestamp,
    make_df,
    collect_sorted_rows,
    settings,
    stop_before_write,
)
from tests.comparing import get_physical_plan, count_scanned_rows
from wickwork.plans import history, requests, staging, stored_trades, sweeps
from wickwork.plans.backtest import backtest_files
from wickwork.sources.candle_files import write_scratch_deliveries
from wickwork.strategy import MORNING_BUY

MORNING_SELL = replace(MORNING_BUY, type_order="sell")
RISING_FILE = [
    "2023.01.03,09:00,100,101,99,100,0",
    "2023.01.03,09:01,100,112,100,111,0",
]


@pytest.fixture
def candles(spark):
    rows = [
        (1, "A", "2023-01-03 09:00", 100, 101, 99, 100),
        (2, "A", "2023-01-03 09:01", 100, 112, 100, 111),
        (3, "A", "2023-01-04 09:00", 111, 112, 110, 111),
        (4, "no entry", "2023-01-04 10:00", 5, 5, 5, 5),
    ]
    return make_df(spark, "candles", rows)


def deliveries(spark, *files):
    lines = [
        (n, "A", k, line)
        for n, file in enumerate(files, 1)
        for k, line in enumerate(file)
    ]
    return write_scratch_deliveries(make_df(spark, "candle_lines", lines))


def collect_run_tables(run):
    return [(df.dtypes, collect_sorted_rows(df)) for df in run]


def test_interrupted_run_keeps_previous_tables_and_rerun_replaces_them(spark, store):
    with stop_before_write("_runs"):
        backtest_files(deliveries(spark, RISING_FILE), MORNING_BUY, store)
    with pytest.raises(FileNotFoundError):
        ww.open_backtest(spark, store.path)

    previous_tables = collect_run_tables(
        backtest_files(deliveries(spark, RISING_FILE), MORNING_BUY, store)
    )
    folder = deliveries(spark, ["a header"], RISING_FILE)
    for failure_point in ("statistics", "_runs"):
        with stop_before_write(failure_point):
            backtest_files(folder, MORNING_SELL, store)
        assert (
            collect_run_tables(ww.open_backtest(spark, store.path)) == previous_tables
        )
        assert store.table("refused_files").read().isEmpty()

    backtest_files(folder, MORNING_SELL, store)
    assert collect_sorted_rows(
        store.table("refused_files").read(), "delivery_id", "first_bad_line"
    ) == [(1, 1)]
    new_session = spark.newSession()
    files_before = sorted(Path(store.path).rglob("*"))
    ww.open_backtest(new_session, store.path)
    query = "SELECT delivery_id, type, utility_pips, win_rate FROM journal NATURAL JOIN statistics"
    assert collect_sorted_rows(new_session.sql(query)) == [(2, "sell", -5, "0.00%")]
    assert sorted(Path(store.path).rglob("*")) == files_before


@pytest.mark.parametrize("hour", [9, 25])
def test_staged_run_matches_full_run(spark, candles, store, hour):
    staged_run = [
        ww.store_entries(candles, hour, 0, store),
        ww.store_levels([MORNING_SELL.bracket], store),
        ww.store_journal(candles, store),
        ww.store_statistics(candles, store),
    ]
    full_run = ww.run_backtest(candles, replace(MORNING_SELL, start_hour=hour), store)
    assert collect_run_tables(staged_run) == collect_run_tables(full_run)


def test_stage_requires_upstream_tables_and_reflects_their_updates(candles, store):
    ww.store_entries(candles, 9, 0, store)
    for stage in (ww.store_journal, ww.store_statistics):
        with pytest.raises(FileNotFoundError):
            stage(candles, store)
    assert [path.name for path in Path(store.path).iterdir()] == ["entries"]

    levels_df = ww.store_levels([MORNING_BUY.bracket], store)
    store.table("levels").replace(levels_df.withColumn("tp_price", col("tp_price") - 9))
    assert collect_sorted_rows(
        ww.store_journal(candles, store), "id", "utility_pips"
    ) == [(1, 1), (2, 1)]


def test_rebuild_history_keeps_latest_row_per_minute_in_source_timezone(spark, store):
    def make_line(time, price):
        return f"2023.11.05,{time},{price},{price},{price},{price},0"

    first_file = [make_line("01:30", 1), make_line("00:30", 2), make_line("00:45", 3)]
    folder = deliveries(
        spark,
        first_file,
        [make_line("0:45", 4), make_line("00:45", 5)],
        [make_line("00:30", "x")],
    )
    ww.rebuild_history(ww.read_deliveries(spark, folder), store)
    with stop_before_write("_runs"):
        ww.rebuild_history(
            ww.read_deliveries(spark, deliveries(spark, RISING_FILE)), store
        )

    assert collect_sorted_rows(
        ww.candle_table(store).read(), "bar_id", "bar_time", "bar_open"
    ) == [
        (1, parse_timestamp("2023-11-05 01:30"), 2),
        (2, parse_timestamp("2023-11-05 01:45"), 5),
        (3, parse_timestamp("2023-11-05 01:30"), 1),
    ]
    assert collect_sorted_rows(store.table("refused_files").read(), "delivery_id") == [
        (3,)
    ]


def test_history_read_pushes_down_filters_and_avoids_shuffle(spark, store, tmp_path):
    hours = (datetime(2023, 1, 1) + timedelta(hours=n) for n in range(960))
    file = tmp_path / "prices.csv"
    file.write_text("".join(f"{time:%Y.%m.%d,%H:%M},1,1,1,1,0\n" for time in hours))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for symbol in "ABA":
            ww.store_history(
                ww.prepare_files(ww.read_candle_file(spark, str(file), symbol)), store
            )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stored_df = ww.candle_table(store).read()
        assert "hashpartitioning" not in get_physical_plan(stored_df)
    assert stored_df.count() == 2 * 960
    entries_df = ww.candles_at(stored_df, 9, 0)
    assert re.search(
        r"PushedFilters: .*EqualTo\(minute_of_day,540\)", get_physical_plan(entries_df)
    )
    assert ww.candles_at(stored_df, 8, 60).isEmpty()

    one_day_df = ww.candles_between(
        stored_df, parse_timestamp("2023-01-13"), parse_timestamp("2023-01-14")
    )
    last_exit_df = ww.trade_exit(
        stored_df, parse_timestamp("2023-02-09"), Decimal(1), Decimal(0)
    )
    assert (one_day_df.count(), last_exit_df.count()) == (48, 2)
    assert (
        max(count_scanned_rows(one_day_df), count_scanned_rows(last_exit_df))
        <= count_scanned_rows(stored_df) / 4
    )


def test_timeframe_filter_prunes_other_timeframes(candles, store):
    daily_df = history.resample(candles, store).filter("timeframe = '1d'")
    assert collect_sorted_rows(daily_df, "bar_high", "candle_count") == [
        (5, 1),
        (112, 1),
        (112, 2),
    ]
    assert count_scanned_rows(daily_df) == 3


def test_jobs_record_skipped_and_rejected_inputs(spark, candles, store):
    strategies = [(1, 9, 0, "buy", 10, 5, 1), (2, 9, None, "buy", 10, 5, 1)]
    sweeps.store_statistics(make_df(spark, "strategies", strategies), candles, store)
    skipped_df = store.table("skipped_strategies").read()
    assert collect_sorted_rows(skipped_df, "strategy_id", "reason") == [
        (2, "missing_parameter")
    ]

    request_rows = [
        (n, s, *strategies[0][1:], None, None, "2024-01-01", None)
        for n, s in enumerate("AZ")
    ]
    requests.validate_requests(
        make_df(spark, "run_requests", request_rows), candles, store
    )
    rejected_df = store.table("rejected_requests").read()
    assert collect_sorted_rows(rejected_df, "request_id", "verdict") == [
        (1, "unknown_symbol")
    ]

    loads = [(0, 1, "09:00"), (1, 2, "09:01"), (2, 2, "25:00")]
    rows = [
        (row_id, load_id, "A", "2023.01.03", hour, 1, 1, 1, 1, False)
        for row_id, load_id, hour in loads
    ]
    staged_df = make_df(spark, "staged_candles", rows)
    assert collect_sorted_rows(staging.prepare_staged(staged_df, store), "row_id") == [
        (0,)
    ]
    with stop_before_write("prepared_candles"):
        staging.prepare_staged(staged_df.filter("load_id = 1"), store)
    assert collect_sorted_rows(store.table("refused_loads").read()) == [(2, 1, 2)]


def test_failed_trade_journal_build_preserves_previous_journal(spark, candles, store):
    trades_df = stored_trades.join_entries_to_levels(
        make_df(spark, "trade_entries", [(7, "A", "2023-01-03 08:00", 100)]),
        make_df(spark, "trade_levels", [(7, 103, 90, "buy", 1)]),
    )
    stored_trades.build_journal(trades_df, candles, store)
    with stop_before_write("trade_journal"):
        stored_trades.build_journal(trades_df, candles.filter("bar_id = 1"), store)
    assert collect_sorted_rows(
        store.table("trade_journal").read(), "trade_id", "utility_pips"
    ) == [(7, 3)]
