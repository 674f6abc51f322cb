"""Hand-computed sell cases for analyses that the built-in queries run on buys."""

from dataclasses import replace

import pytest

from tests.building import parse_timestamp, make_df, collect_sorted_rows
from wickwork.plans import exit_rules
from wickwork.strategy import MORNING_BUY

MORNING_SELL = replace(MORNING_BUY, type_order="sell")


@pytest.fixture(scope="module")
def candles(spark):
    """Trade 1 is up 6, then down 2, then takes profit on a next-day gap. Trade 5 stays open."""
    rows = [
        (1, "A", "2023-01-03 09:00", 100, 101, 99, 99),
        (2, "A", "2023-01-03 10:00", 99, 99, 94, 95),
        (3, "A", "2023-01-03 15:00", 95, 102, 95, 101),
        (4, "A", "2023-01-04 08:00", 87, 88, 86, 87),
        (5, "A", "2023-01-04 09:00", 87, 88, 83, 84),
    ]
    return make_df(spark, "candles", rows)


def test_day_trade_closes_at_the_last_price(candles):
    trades = exit_rules.backtest_day_trades(candles, MORNING_SELL)
    expected = [(1, "time", -1), (5, "time", 3)]
    assert (
        collect_sorted_rows(trades, "entry_bar_id", "exit_reason", "utility_pips")
        == expected
    )


def test_break_even_stop_closes_the_trade_without_a_loss(candles):
    assert collect_sorted_rows(
        exit_rules.backtest_break_even_trades(candles, MORNING_SELL, trigger=5)
    ) == [
        (
            1,
            "A",
            parse_timestamp("2023-01-03 10:00"),
            parse_timestamp("2023-01-03 15:00"),
            0,
        ),
        (5, "A", None, None, None),
    ]
    with pytest.raises(ValueError, match="trigger"):
        exit_rules.backtest_break_even_trades(candles, MORNING_SELL, trigger=10)
