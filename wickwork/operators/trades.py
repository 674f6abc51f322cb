"""Build trades from candles: entries, take-profit and stop-loss levels, and exits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from wickwork.functions.trading import bracket_prices, nominal_profit
from wickwork.operators.candles import BY_SYMBOL, candles_at, trade_price_type
from wickwork.operators.touch import first_touch, first_touch_daily
from wickwork.sources.scratch import checkpoint_compacted
from wickwork.strategy import Bracket, Strategy


def candles_to_entries(
    candles: DataFrame, keep: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Create an entry at the open of every candle."""
    return candles.select(
        *keep,
        col("bar_id").alias("entry_bar_id"),
        col("bar_time").alias("entry_time"),
        col("bar_open").cast(trade_price_type(candles)).alias("open_price"),
    )


def select_entries_at(
    candles: DataFrame, hour: int, minute: int, keep: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Return an entry for every candle at the given time of day, including duplicate minutes."""
    return candles_to_entries(candles_at(candles, hour, minute), keep)


def with_bracket(entries: DataFrame, bracket: Bracket) -> DataFrame:
    """Add `type_order`, `tp_price` and `sl_price` to each entry."""
    price_type = entries.schema["open_price"].dataType
    levels = bracket_prices(lit(bracket.take_profit), lit(bracket.stop_loss))
    return entries.withColumn("type_order", lit(bracket.type_order)).withColumns(
        {name: level.cast(price_type) for name, level in levels.items()}
    )


def generate_strategy_trades(
    candles: DataFrame, strategy: Strategy, keep: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Return the trades that a strategy opens, with their take-profit and stop-loss levels."""
    entries = select_entries_at(
        candles, strategy.start_hour, strategy.start_minute, keep
    )
    return with_bracket(entries, strategy.bracket)


def with_profit(trades: DataFrame) -> DataFrame:
    """Add `utility_pips`, which is null for a trade without an `exit_time`."""
    return trades.withColumn(
        "utility_pips", when(isnotnull("exit_time"), nominal_profit())
    )


def settle_trades(
    trades: DataFrame, candles: DataFrame, series: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Add exit and profit columns to each trade, using `first_touch` to find the exit."""
    return with_profit(first_touch(trades, candles, series))


def settle_daily_trades(
    trades: DataFrame, candles: DataFrame, series: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Add exit and profit columns to daily trades. `trades` should be materialized."""
    return with_profit(first_touch_daily(trades, candles, series))


def compute_strategy_results(
    candles: DataFrame,
    strategy: Strategy,
    series: Sequence[str] = BY_SYMBOL,
    carry: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a strategy's trades on every series, with the exit and profit of those that close.

    `keep` lists extra columns to take from the entry candle, and `carry` from the exit candle.
    """
    trades = checkpoint_compacted(
        generate_strategy_trades(candles, strategy, [*series, *keep])
    )
    return with_profit(first_touch_daily(trades, candles, series, carry))


def filter_closed_trades(trades: DataFrame) -> DataFrame:
    """Return the settled trades that have an exit."""
    return trades.filter(isnotnull("exit_time"))
