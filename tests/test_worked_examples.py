"""Tests that compare query output on small synthetic datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal
from math import sqrt

import pytest
from pytest import approx

from tests.building import parse_timestamp, collect_sorted_rows, write_table
from wickwork.queries.catalog import all_queries


@pytest.fixture
def run(spark, tmp_path):
    """Provide `run(query, *columns, **tables)`, which queries the tables and returns sorted rows."""

    def run_query(query, *columns, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return collect_sorted_rows(
            all_queries()[query].run(spark, str(tmp_path)), *columns
        )

    return run_query


def candles(*rows):
    """Build 2023 candle rows in load order from (time, open, high, low, close) or (time, price)."""
    return [
        (bar_id, "A", f"2023-{time}", *(prices * 4)[:4])
        for bar_id, (time, *prices) in enumerate(rows, start=1)
    ]


def journal(*profits):
    return [
        (1, 10 * n, "A", *[None] * 8, pips) for n, pips in enumerate(profits, start=1)
    ]


BUY_AND_SELL = [(1, 9, 0, "buy", 10, 5, 1), (2, 9, 0, "sell", 10, 5, 1)]
RISE = (100, 110, 100, 110)
FALL = (100, 100, 90, 90)


def test_trailing_stop_uses_only_prior_highs(run):
    prices = candles(
        ("01-03 09:00", 100, 108, 96, 107),
        ("01-03 09:01", 107, 120, 104, 119),
        ("01-03 09:02", 119, 130, 115, 125),
        ("01-04 09:00", 125),
    )
    columns = ("entry_bar_id", "exit_bar_id", "stop_price", "utility_pips")
    actual = run("trailing_stop_exits", *columns, candles=prices)
    assert actual == [(1, 3, 115, 15), (4, None, None, None)]


def test_scaled_stop_is_half_the_mean_of_five_prior_daily_ranges(run):
    ranges = [50, 2, 4, 6, 8, 10.05]
    days = [
        (f"01-0{day} 12:00", 100, 100 + size, 100, 100)
        for day, size in enumerate(ranges, 1)
    ]
    prices = candles(
        *days, ("01-05 09:00", 100), ("01-09 09:00", 100, 106.02, 96.99, 100)
    )
    actual = run(
        "range_scaled_backtest", "stop_distance", "utility_pips", candles=prices
    )
    assert actual == [(Decimal("3.01"), Decimal("6.02"))]


def test_skips_entry_at_previous_exit_time_or_while_trade_is_open(run):
    opens = [100, 110, 111, 112]
    prices = candles(
        *((f"01-0{day} 09:00", price) for day, price in enumerate(opens, start=1))
    )
    actual = run(
        "one_trade_at_a_time", "id", "entry_bar_id", "utility_pips", candles=prices
    )
    assert actual == [(1, 1, 10), (2, 3, None)]


def test_walk_forward_selects_best_strategy_from_prior_months(run):
    # April's only trade stays open, so that month is not reported.
    days = {"01-03": RISE, "02-01": FALL, "02-02": FALL, "03-01": RISE, "04-03": [100]}
    prices = candles(*((f"{day} 09:00", *candle) for day, candle in days.items()))
    assert run("walk_forward", candles=prices, strategies=BUY_AND_SELL) == [
        ("A", date(2023, 2, 1), 1, 10, 2, -10),
        ("A", date(2023, 3, 1), 2, 15, 1, -5),
    ]


def test_in_sample_winner_that_underperforms_out_of_sample_is_overfitted(run):
    # Four days rise and four fall. The only sell strategy wins the 16 + 1 in-sample splits with
    # three or four down days, and both buys beat it out of sample. A selected buy is beaten by
    # at most one of the three strategies.
    prices = candles(
        *((f"01-0{day} 09:00", *(RISE if day % 2 else FALL)) for day in range(1, 9))
    )
    strategies = [*BUY_AND_SELL, (3, 9, 0, "buy", 10, 5, 1)]
    actual = run("overfitting_probability", candles=prices, strategies=strategies)
    assert actual == [("A", 17, approx(17 / 70))]


def test_ambiguous_exits_are_optimistic_for_buys_and_pessimistic_for_sells(run):
    prices = candles(("01-03 09:00", *RISE), ("01-04 09:00", 100, 120, 80, 100))
    actual = run("ambiguous_exits", candles=prices, strategies=BUY_AND_SELL)
    assert actual == [(1, 2, 1, 20, 20, 5), (2, 2, 1, -10, 5, -10)]


def test_bracket_grid_outcomes_change_at_price_extremes(run):
    def get_expected_outcome(take_profit, stop_loss):
        if take_profit <= 3:
            return 1, 0, 0, take_profit
        return (0, 1, 0, -stop_loss) if stop_loss <= 7 else (0, 0, 1, 0)

    prices = candles(("01-03 09:00", 100, 103, 98, 100), ("01-03 09:01", 93))
    brackets = [
        (take_profit, stop_loss)
        for take_profit in range(1, 21)
        for stop_loss in range(1, 21)
    ]
    assert run("bracket_grid", candles=prices) == [
        ("A", *bracket, *get_expected_outcome(*bracket)) for bracket in brackets
    ]


def test_hill_climb_raises_take_profit_to_highest_price(run):
    prices = candles(("01-03 09:00", 100, 113, 100, 100))
    assert run("bracket_hill_climb", candles=prices) == [("A", 13, 5, 3, 10, 13)]


def test_max_drawdown_reports_first_trough_on_tie(run):
    trades = journal(-2, 7, -4, None, -2, 6, -6, 1)
    assert run("max_drawdown", past_journals=trades) == [(1, 6, 50, 3, 0)]


def test_zero_and_null_profits_end_streak(run):
    trades = journal(1, 1, 0, 1, -1, -1, -1, None, -1, 1)
    assert run("win_loss_streaks", past_journals=trades) == [(1, 3, 2, 2, 3)]


def test_adjacent_trade_intervals_do_not_overlap(run):
    intervals = [(1, 3, 1), (2, 4, None), (3, 4, 1), (4, 5, 5), (2, 2, 9)]
    trades = [
        (n, 1, "A", f"2023-01-0{start}", "buy", lots, *[None] * 4, f"2023-01-0{end}", 0)
        for n, (start, end, lots) in enumerate(intervals)
    ]
    assert run("peak_open_trades", past_journals=trades) == [
        ("A", 2, parse_timestamp("2023-01-02"), 5)
    ]


def test_risk_ratios_use_daily_sums(run):
    trades = [
        (1, n, "A", *[None] * 7, f"2023-01-0{day}", pips)
        for n, (day, pips) in enumerate([(1, 10), (1, -4), (2, -2), (5, 2), (6, None)])
    ]
    ratios = sqrt(252) * 2 / 4, sqrt(252) * 2 / sqrt(4 / 3)
    assert run("risk_ratios", past_journals=trades) == [
        (1, 3, -2, 2, 4, *map(approx, ratios))
    ]


CANDLES_WITH_GAPS = candles(
    ("01-06 16:00", 1), ("01-06 16:00", 2), ("01-06 16:03", 5), ("01-08 16:03", 4)
)


def test_gaps_are_measured_between_latest_candle_versions(run):
    actual = run(
        "series_gaps",
        "missing_minutes",
        "over_weekend",
        "jump_pips",
        candles=CANDLES_WITH_GAPS,
    )
    assert actual == [(2, False, 3), (2879, True, -1)]


def test_only_short_gaps_are_forward_filled(run):
    actual = run(
        "clean_minute_series", "id", "bar_open", "filled", candles=CANDLES_WITH_GAPS
    )
    assert actual == [
        (1, 2, False),
        (2, 2, True),
        (3, 2, True),
        (4, 5, False),
        (5, 4, False),
    ]


def test_spike_requires_more_than_five_percent_deviation_from_median(run):
    closes = [100, 105, 100, 94.99, 100, 100, 105.01]
    prices = candles(*((f"01-03 10:0{n}", close) for n, close in enumerate(closes)))
    assert run("price_spikes", "bar_id", "median_close", candles=prices) == [
        (4, 100),
        (7, 100),
    ]


def test_breakout_trade_enters_on_next_candle(run):
    days = [
        [
            ("09:29", 100, 102, 98, 100),
            ("09:30", 100, 102, 90, 99),
            ("09:31", 99),
            ("10:00", 109),
        ],
        [("09:00", 100), ("09:40", 99), ("09:40", 50), ("09:41", 98), ("23:59", 88)],
        [("09:10", 100), ("09:30", 101)],
        [("09:10", 100, 102, 98, 100), ("09:30", 101)],
        [("08:59", 100), ("09:30", 150)],
    ]
    rows = [
        (f"01-0{n} {time}", *prices)
        for n, day in enumerate(days, 1)
        for time, *prices in day
    ]
    columns = ("trade_date", "type", "open_price", "utility_pips")
    actual = [
        row[1:]
        for row in run("opening_range_breakouts", *columns, candles=candles(*rows))
    ]
    assert actual == [
        ("buy", 99, 10),
        ("sell", 98, 10),
        ("buy", None, None),
        (None, None, None),
    ]


def make_timestamp(time):
    """Return the timestamp for a time of day on 2023-01-03, passing None through."""
    return time and parse_timestamp(f"2023-01-03 {time}")


def ticks(*rows):
    """Build tick rows in arrival order from (id, time of day, price)."""
    return [
        (tick_id, "A", make_timestamp(time), price, 1, make_timestamp("23:00"))
        for tick_id, time, price in rows
    ]


def make_trade_entries(*rows):
    """Build trade entry and level tables from (id, time of day, take profit, stop loss)."""
    return {
        "trade_entries": [
            (trade_id, "A", make_timestamp(time), 100) for trade_id, time, *_ in rows
        ],
        "trade_levels": [
            (trade_id, *levels, "buy", 1) for trade_id, _, *levels in rows
        ],
    }


def test_tick_exits_order_ticks_by_time_then_id(run):
    tick_rows = ticks(
        (9, "09:00:05", 94),
        (9, "09:00:05", 94),
        (8, "09:00:05", 110),
        (1, "09:00:06", 200),
        (2, "08:59:59", 1),
        (3, None, 1),
        (4, "09:00:01", None),
    )
    trades = make_trade_entries(
        (1, "09:00", 110, 95),
        (2, "09:00:05", 95, 111),
        (3, "09:00:07", 110, 95),
        (4, "09:00", 110, None),
        (5, None, 110, 95),
    )
    assert run("tick_exits", ticks=tick_rows, **trades) == [
        (1, 8, make_timestamp("09:00:05"), 110, "upper"),
        (2, 9, make_timestamp("09:00:05"), 94, "lower"),
        (3, None, None, None, None),
    ]


def test_entry_minute_scan_opens_one_trade_per_candle(run):
    # The last candle arrives late. Its trade is stopped out on the first candle, before its own high.
    prices = candles(
        ("01-03 09:00", 100),
        ("01-03 09:01", 104, 110, 95, 100),
        ("01-04 09:00", 90),
        ("01-04 23:59", 91),
        ("01-03 09:00", 105, 120, 105, 120),
    )
    assert run("entry_minute_scan", candles=prices) == [
        ("A", 540, 3, 2, 1, 5),
        ("A", 541, 1, 1, 0, -5),
        ("A", 1439, 1, 0, 0, 0),
    ]


def test_candle_can_fail_multiple_quality_checks(run):
    prices = candles(
        ("01-03 09:00", 5),
        ("01-03 09:02", 5),
        ("01-03 09:02", 5),
        ("01-03 09:00", 5, 6, 0, 7),
        ("01-03 09:01", 5, 6, 5.5, 6),
    )
    actual = run("candle_quality_report", candles=prices)
    assert actual == [
        ("A", 5, make_timestamp("09:00"), make_timestamp("09:02"), 2, 1, 2, 2, 1)
    ]


def test_ticks_are_reconciled_against_latest_candle_per_minute(run):
    prices = candles(
        ("01-03 09:00", *RISE), ("01-03 09:00", 100), ("01-03 09:01", *RISE)
    )
    unique_ticks = [
        (1, "09:00:59", 101),
        (2, "09:00", 100),
        (3, "09:01", 110),
        (4, "09:02", 7),
    ]
    tick_rows = ticks(*unique_ticks, unique_ticks[0], (5, "09:03", None))
    assert run("tick_candle_mismatches", candles=prices, ticks=tick_rows) == [
        ("A", make_timestamp("09:00"), "outside_range", 2, 2, 101, 100),
        ("A", make_timestamp("09:02"), "no_candle", None, 1, 7, 7),
    ]


def make_trade_exits(*rows):
    """Build trade exit rows from (id, time of day), with an entry time that queries must ignore."""
    return [
        (trade_id, make_timestamp("01:00"), *[None] * 6, make_timestamp(time))
        for trade_id, time in rows
    ]


def test_trade_is_unpaired_only_when_entry_or_levels_are_missing(run):
    entries = make_trade_entries((1, "09:00"), (2, "09:02"))["trade_entries"]
    levels = make_trade_entries((1, None, None, None), (3, None, 110, 95))[
        "trade_levels"
    ]
    tables = {"trade_entries": entries, "trade_levels": levels}
    assert run(
        "unpaired_trades",
        trade_closings=make_trade_exits((3, None), (4, None)),
        **tables,
    ) == [
        (2, True, False, False, "A", make_timestamp("09:02")),
        (3, False, True, True, None, None),
        (4, False, False, True, None, None),
    ]


def test_exits_are_classified_early_or_late_at_minute_granularity(run):
    prices = candles(("01-03 08:00", 200), ("01-03 09:10", *RISE))
    trades = make_trade_entries(
        *((n, "09:00", 110, 95) for n in (1, 2, 3, 5)), (4, "09:00", 111, 95)
    )
    exits = make_trade_exits(
        (1, "09:09:59"), (2, "09:10:59"), (3, "10:00"), (4, "10:00"), (5, None)
    )
    columns = ("trade_id", "rule_exit_time", "minutes_late", "verdict")
    tables = {"candles": prices, "trade_closings": exits, **trades}
    assert run("closings_versus_backtest", *columns, **tables) == [
        (1, make_timestamp("09:10"), -1, "early"),
        (2, make_timestamp("09:10"), 0, "on_time"),
        (3, make_timestamp("09:10"), 50, "late"),
        (4, None, None, "no_touch"),
    ]


def test_entry_price_is_checked_against_latest_candle_as_of_entry_time(run):
    prices = candles(("01-03 09:00", 50), ("01-03 09:00", *RISE), ("01-03 09:02", 1))
    entry_prices = [
        ("08:59", 100),
        ("09:00", None),
        ("09:01", 105),
        ("09:00:59", 100),
        ("09:00", 99),
    ]
    entries = [
        (n, "A", make_timestamp(time), price)
        for n, (time, price) in enumerate(entry_prices, start=1)
    ]
    assert run("entry_price_check", candles=prices, trade_entries=entries) == [
        (1, None, None, None, "no_candle"),
        (2, 2, 0, None, "no_price"),
        (3, 2, 60, -5, "stale"),
        (4, 2, 59, -10, "inside"),
        (5, 2, 0, -11, "outside"),
    ]


def test_only_latest_correction_from_valid_load_restates_trade(run):
    prices = candles(
        ("07-03 09:00", *RISE), ("07-04 09:00", *RISE), ("07-05 09:00", *RISE)
    )
    corrections = [
        (1, "7.3", "8:00", (100,) * 4),
        (1, "07.03", "08:00", FALL),
        (1, "07.05", "08:00", (100,) * 4),
        (1, "07.06", "08:00", RISE),
        (2, "07.04", "08:00", FALL),
        (2, "07.04", "24:00", FALL),
    ]
    staged_rows = [
        (row_id, load_id, "A", f"2023.{day}", hour, *candle, False)
        for row_id, (load_id, day, hour, candle) in enumerate(corrections)
    ]
    actual = run("restated_trades", candles=prices, staged_candles=staged_rows)
    assert actual == [(1, "A", 1, 1, 10, -5), (3, "A", 3, None, 10, None)]


THREE_DAYS = candles(
    ("01-02 09:00", *RISE), ("01-03 09:00", *FALL), ("01-04 09:00", *FALL)
)


def test_ranking_allows_losing_strategies_but_requires_closed_trades(run):
    other_strategies = [
        (3, 9, 0, "buy", 1, 5, 1),
        (4, 9, 0, "buy", 1, 5, 1),
        (5, 9, 0, "buy", 99, 99, 1),
    ]
    strategies = [*BUY_AND_SELL, *other_strategies, (6, 9, 0, "Sell", 10, 1, 1)]
    assert run("best_strategies", candles=THREE_DAYS, strategies=strategies) == [
        ("A", 1, 2, 3, 2, 15),
        ("A", 2, 1, 3, 1, 0),
        ("A", 3, 3, 3, 1, -9),
    ]


def test_strategy_correlation_uses_daily_profits(run):
    # Daily profits: strategy 1 (buy) is 10, -5, -5, -5; strategy 2 (sell) is -5, 10, 10, still
    # open; strategy 3 is 10, -10, -10, still open; strategy 4 is always zero.
    prices = [*THREE_DAYS, (9, "A", "2023-01-05 09:00", 100, 100, 95, 95)]
    strategies = [*BUY_AND_SELL, (3, 9, 0, "buy", 10, 10, 1), (4, 9, 0, "buy", 0, 0, 1)]
    assert run("strategy_correlation", candles=prices, strategies=strategies) == [
        (1, 2, 3, -1.0),
        (1, 3, 3, 1.0),
        (1, 4, 4, None),
        (2, 3, 3, -1.0),
        (2, 4, 3, None),
        (3, 4, 3, None),
    ]


def test_calendar_results_roll_up_months_and_include_unknown_exits_in_total(run):
    exits = [
        ("2022-12-31 23:59", 10),
        ("2023-01-01", -4),
        ("2023-07-01", None),
        (None, 0.5),
    ]
    trades = [
        (1, trade_no, "A", *[None] * 7, *trade_exit)
        for trade_no, trade_exit in enumerate(exits)
    ]
    assert [row[1:] for row in run("calendar_results", past_journals=trades)] == [
        ("2022", 1, 1, 0, 10),
        ("2022-12", 1, 1, 0, 10),
        ("2023", 2, 0, 1, -4),
        ("2023-01", 1, 0, 1, -4),
        ("2023-07", 1, 0, 0, 0),
        ("all", 4, 2, 1, 6.5),
        ("unknown", 1, 1, 0, 0.5),
    ]


def test_journal_audit_skips_other_checks_for_incomplete_rows(run):
    recorded_trades = [
        ("buy", 110, 95, 110, "09:00", 10),
        ("sell", 90, 105, 106, "10:00", -5),
        ("sell", 90, 105, 99, "08:00", -5),
        ("Buy", 110, 95, 111, "10:00", 10),
        ("buy", 110, None, 99, "08:00", 3),
    ]
    trades = [
        (
            1,
            trade_no,
            "A",
            make_timestamp("09:00"),
            side,
            1,
            100,
            *prices,
            make_timestamp(time),
            pips,
        )
        for trade_no, (side, *prices, time, pips) in enumerate(recorded_trades, start=1)
    ]
    assert run("journal_audit", "trade_no", "problem", past_journals=trades) == [
        (3, "exit_before_entry"),
        (3, "level_not_reached"),
        (3, "wrong_profit"),
        (4, "wrong_profit"),
        (5, "incomplete"),
    ]


def test_london_entry_time_shifts_when_only_new_york_observes_dst(run):
    times = [
        f"{day} {hour}:00"
        for day in ("03-10", "03-13", "03-27")
        for hour in ("04", "05")
    ]
    prices = [
        *candles(*((time, 1) for time in times)),
        (9, "B", "2023-03-13 09:00", *RISE),
    ]
    instruments = [
        ("A", None, None, "Europe/London", 0, 1),
        ("B", None, None, "europe/london", 0, 1),
    ]
    columns = ("entry_bar_id", "zone_used", "local_time")
    assert run(
        "market_time_entries", *columns, candles=prices, instruments=instruments
    ) == [
        (1, "Europe/London", parse_timestamp("2023-03-10 09:00")),
        (4, "Europe/London", parse_timestamp("2023-03-13 09:00")),
        (5, "Europe/London", parse_timestamp("2023-03-27 09:00")),
        (9, "America/New_York", parse_timestamp("2023-03-13 09:00")),
    ]


def test_median_range_uses_lower_middle_value_for_even_count(run):
    ranges = [
        ("01-02 09:00", 1),
        ("01-02 09:00", -8),
        ("01-09 09:59", 2),
        ("01-16 09:30", 5),
    ]
    rows = [
        (time, 10, 10 + size, 10, 10) for time, size in [*ranges, ("01-08 23:00", 3)]
    ]
    actual = run("range_by_time_of_day", candles=candles(*rows))
    assert actual == [("A", 1, 9, 4, 4.0, 2, 8), ("A", 7, 23, 1, 3.0, 3, 3)]


def test_correlated_symbols_are_grouped_transitively(run):
    # A and C are uncorrelated and B is their sum. D matches A but has too few samples; E is constant.
    moves_a = [1, -1] * 10
    moves_c = [1, 1, -1, -1] * 5
    moves_b = [a + c for a, c in zip(moves_a, moves_c)]
    moves_by_symbol = {
        "A": moves_a,
        "B": moves_b,
        "C": moves_c,
        "D": moves_a[:19],
        "E": [1] * 20,
    }
    rows = [
        (symbol, make_timestamp(f"09:{minute:02}"), 10, 20, 0, 10 + move)
        for symbol, moves in moves_by_symbol.items()
        for minute, move in enumerate(moves)
    ]
    assert run(
        "correlated_symbol_groups", candles=[(n, *row) for n, row in enumerate(rows)]
    ) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
