"""Indicators and crossovers match a sequential reference, regardless of how a series is split."""

import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests.building import (
    parse_timestamp,
    make_df,
    collect_sorted_rows,
    stop_before_write,
)
from tests.comparing import get_physical_plan
from wickwork.plans.crossovers import backtest_crossovers, run_crossover
from wickwork.plans.indicators import compute_indicators

START = parse_timestamp("2023-03-11 09:00")


def make_random_walk(symbol, count, first_id, flat=()):
    """Generate time-ordered candles with time gaps. The price is constant at indices in `flat`."""
    rng = random.Random(count)
    price = Decimal(500)
    time = START
    rows = []
    for index in range(count):
        volatility = 0 if index in flat else 1
        close = price + volatility * Decimal(rng.randint(-2, 2)) / 4
        high = close + volatility * rng.randint(-1, 3)
        low = close - volatility * rng.randint(0, 2)
        time += timedelta(minutes=rng.choice([1, 1, 1, 700]))
        rows.append((first_id - index, symbol, time, price, high, low, close))
        price = close
    return rows


def with_older_versions(rows):
    stale_rows = [
        (-n, s, time + timedelta(seconds=30), *[9] * 4) for n, s, time, *_ in rows[::7]
    ]
    return rows + stale_rows


def reference_indicators(rows, ema_span, atr_period, rsi_period):
    def smooth(average, value, alpha):
        return (
            float(value)
            if average is None
            else alpha * float(value) + (1 - alpha) * average
        )

    ema = atr = gain = loss = prev_close = None
    for bar_id, _, _, _, high, low, close in rows:
        ranges, rsi = [abs(high - low)], np.nan
        if prev_close is not None:
            ranges += [abs(high - prev_close), abs(low - prev_close)]
            gain = smooth(gain, max(close - prev_close, 0), 1 / rsi_period)
            loss = smooth(loss, max(prev_close - close, 0), 1 / rsi_period)
            rsi = 100 * gain / (gain + loss) if gain + loss >= 1e-9 else np.nan
        ema = smooth(ema, close, 2 / (ema_span + 1))
        atr = smooth(atr, max(ranges), 1 / atr_period)
        prev_close = close
        yield bar_id, ema, atr, rsi


@pytest.mark.parametrize("lengths", [(200, 14, 14), (20_000, 2, 3)])
def test_indicator_state_carries_across_blocks(spark, as_if_large, lengths):
    series = make_random_walk(
        "A", 13_000, 20_000, flat=range(3800, 4400)
    ), make_random_walk("B", 1, 30_000)
    candles = make_df(spark, "candles", with_older_versions(series[0] + series[1]))
    result = compute_indicators(
        candles, **dict(zip(("ema_span", "atr_period", "rsi_period"), lengths))
    )
    assert "Python" not in get_physical_plan(result)

    expected = np.array(
        sorted(r for rows in series for r in reference_indicators(rows, *lengths))
    )
    actual = np.array(collect_sorted_rows(result, "bar_id", "ema", "atr", "rsi"), float)
    assert 100 < np.isnan(expected).sum() < 700
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def reference_trades(rows, fast, slow):
    def moving_average(end, period):
        return (
            Fraction(sum(row[6] for row in rows[end - period + 1 : end + 1])) / period
        )

    trades, side = [], None
    for index in range(slow - 1, len(rows) - 1):
        if ma_diff := moving_average(index, fast) - moving_average(index, slow):
            side, prev_side = "buy" if ma_diff > 0 else "sell", side
            if prev_side not in (None, side):
                _, symbol, time, price, *_ = rows[index + 1]
                if trades:
                    change = price - trades[-1][4]
                    trades[-1][5:] = (
                        time,
                        price,
                        change if prev_side == "buy" else -change,
                    )
                trades.append(
                    [symbol, len(trades) + 1, side, time, price, None, None, None]
                )
    return list(map(tuple, trades))


@pytest.mark.parametrize(("fast", "slow"), [(1, 2), (30, 120)])
def test_crossovers_are_detected_across_blocks_and_ties(spark, as_if_large, fast, slow):
    series = make_random_walk(
        "A", 5000, 10_000, flat=range(900, 2100)
    ), make_random_walk("B", slow + 1, 20_000)
    candles = make_df(spark, "candles", with_older_versions(series[0] + series[1]))
    expected = [
        trade for rows in series for trade in reference_trades(rows, fast, slow)
    ]
    assert len(expected) > 20
    assert collect_sorted_rows(backtest_crossovers(candles, fast, slow)) == expected


def test_crossover_run_writes_journal_and_statistics_atomically(spark, store):
    # The signals are buy, none, sell, sell, buy, sell, buy; the last has no candle to trade on.
    closes = [10, 11, 11, 9, 4, 8, 7, 20]
    rows = [
        (n, "A", START + timedelta(minutes=n), *[close] * 4)
        for n, close in enumerate(closes)
    ]
    candles = make_df(spark, "candles", [*rows, (9, "B", START, 1, 1, 1, 1)])
    run_crossover(candles, 1, 2, store)
    with stop_before_write("crossover_statistics"):
        run_crossover(candles, 1, 3, store)

    journal, stats = (
        store.table(f"crossover_{n}").read() for n in ("journal", "statistics")
    )
    trades = collect_sorted_rows(journal, "id", "type", "open_price", "utility_pips")
    assert trades == [(1, "sell", 4, -3), (2, "buy", 7, 13), (3, "sell", 20, None)]
    assert collect_sorted_rows(stats) == [
        ("A", 2, 1, 1, 13, 3, 10, "50.00%", Decimal("4.33"), 10, -3),
        ("B", None, 0, 0, None, None, None, "%", None, None, None),
    ]


def test_invalid_periods_are_rejected(spark):
    candles = make_df(spark, "candles", [])
    with pytest.raises(ValueError, match="fast < slow"):
        backtest_crossovers(candles, 50, 20)
    with pytest.raises(ValueError, match="two minutes"):
        compute_indicators(candles, atr_period=1)
