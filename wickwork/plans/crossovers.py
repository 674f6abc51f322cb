"""Moving average crossover strategy, with no fixed entry times or exit levels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lag, lead, when

from wickwork.functions.trading import pips_at
from wickwork.operators.candles import (
    BY_SYMBOL,
    deduplicate_by_minute,
    trade_price_type,
)
from wickwork.operators.ordered import (
    OrderedGroups,
    running_last,
    add_row_numbers,
    total,
)
from wickwork.operators.rolling import map_overlapping_blocks
from wickwork.operators.statistics import summarize
from wickwork.operators.trades import filter_closed_trades
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Store
from wickwork.strategy import BUY, SELL


class CrossoverRun(NamedTuple):
    """Output tables of a crossover run, read back from the store."""

    journal: DataFrame
    statistics: DataFrame


def run_crossover(
    candles: DataFrame, fast_period: int, slow_period: int, store: Store
) -> CrossoverRun:
    """Run the backtest and atomically overwrite `crossover_journal` and `crossover_statistics`.

    The journal holds all trades from `backtest_crossovers`. Statistics are reported for every
    symbol and cover closed trades only.
    """
    with store.replacing() as publish:
        journal = publish(
            "crossover_journal", backtest_crossovers(candles, fast_period, slow_period)
        )
        symbols = candles.select(*BY_SYMBOL).distinct()
        statistics = summarize(
            filter_closed_trades(journal), BY_SYMBOL, "id", groups=symbols
        )
        return CrossoverRun(journal, publish("crossover_statistics", statistics))


def backtest_crossovers(
    candles: DataFrame, fast_period: int, slow_period: int
) -> DataFrame:
    """Return each symbol's crossover trades, numbered chronologically. The last is still open.

    Using the latest candle per minute, the signal is a buy when the fast moving average of closes
    is above the slow one, and a sell when it is below. A signal opposite to the previous one
    reverses the position at the next candle's open. The first signal does not open a trade.
    """
    if not 1 <= fast_period < slow_period:
        raise ValueError(
            f"the means need lengths with 1 <= fast < slow, not {fast_period} and {slow_period}"
        )
    side = col("type_order")
    is_reversal = (side != col("side_before")) & isnotnull("entry_time")
    entries = (
        OrderedGroups.of(
            materialize(_find_signal_changes(candles, fast_period, slow_period)),
            BY_SYMBOL,
            ["bar_time"],
        )
        .running(side_before=running_last(side).before())
        .running(id=total(when(is_reversal, 1)))
        .rows.filter(is_reversal)
    )

    def with_exits(trades: DataFrame, window: WindowSpec) -> DataFrame:
        exit_time, close_price = (
            lead(name).over(window) for name in ("entry_time", "open_price")
        )
        return trades.withColumns({"exit_time": exit_time, "close_price": close_price})

    return map_overlapping_blocks(entries, BY_SYMBOL, with_exits, after=1).select(
        "symbol",
        "id",
        side.alias("type"),
        "entry_time",
        "open_price",
        "exit_time",
        "close_price",
        pips_at(col("close_price"))
        .cast(trade_price_type(candles))
        .alias("utility_pips"),
    )


def _find_signal_changes(
    candles: DataFrame, fast_period: int, slow_period: int
) -> DataFrame:
    """Return the few minutes where the signal changes, with the next candle's time and open."""

    def with_signals(block: DataFrame, window: WindowSpec) -> DataFrame:
        def rolling_sum(period: int) -> Column:
            return col("closes") - lag("closes", period, 0).over(window)

        # Cross-multiply the sums to compare the averages exactly, at the same cost for any period.
        scaled_diff = (
            rolling_sum(fast_period) * slow_period
            - rolling_sum(slow_period) * fast_period
        )
        signal = when(
            col("id") >= slow_period,
            when(scaled_diff > 0, BUY).when(scaled_diff < 0, SELL),
        )
        entry_columns = {
            "type_order": signal,
            "entry_time": lead("bar_time").over(window),
            "open_price": lead("bar_open").over(window).cast(trade_price_type(candles)),
        }
        return (
            block.withColumn("closes", F.sum("bar_close").over(window))
            .withColumns(entry_columns)
            .withColumn("last_signal", lag("type_order").over(window))
        )

    prices = deduplicate_by_minute(candles).select(
        "symbol", "bar_time", "bar_open", "bar_close"
    )
    numbered_prices = add_row_numbers(
        prices, BY_SYMBOL, ["bar_time"], sized_like=candles
    )
    return (
        map_overlapping_blocks(
            numbered_prices, BY_SYMBOL, with_signals, before=slow_period, after=1
        )
        .filter(isnotnull("type_order") & ~equal_null("type_order", "last_signal"))
        .select("symbol", "bar_time", "type_order", "entry_time", "open_price")
    )
