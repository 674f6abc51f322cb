"""Opening range breakout backtest: enter in the direction of each day's first breakout."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from wickwork.functions.clock import date_of, minute_of_day
from wickwork.functions.trading import bracket_prices
from wickwork.operators.candles import trade_price_type
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.trades import settle_daily_trades
from wickwork.sources.scratch import checkpoint
from wickwork.strategy import BUY, SELL

_DAY_KEY = ["symbol", "trade_date"]


def backtest_breakouts(
    candles: DataFrame,
    start_time: time,
    range_minutes: int,
    take_profit: int,
    stop_loss: int,
) -> DataFrame:
    """Return each day that has an opening range, with its breakout, entry and exit, if any.

    The breakout is the day's first candle after the range to touch its high or low; touching both
    is a buy. The trade opens on the first candle with a later timestamp, to avoid look-ahead bias.
    Each step joins one row per day to the candles and aggregates them map-side.
    """
    bar_minute = minute_of_day("bar_time")
    start_minute = 60 * start_time.hour + start_time.minute
    dated_candles = candles.withColumn("trade_date", date_of("bar_time"))
    post_range_candles = dated_candles.filter(
        bar_minute >= start_minute + range_minutes
    )
    ranges = checkpoint(
        dated_candles.filter(
            bar_minute.between(start_minute, start_minute + range_minutes - 1)
        )
        .groupBy(*_DAY_KEY)
        .agg(F.max("bar_high").alias("range_high"), F.min("bar_low").alias("range_low"))
    )
    day_count = ranges.count()
    price_type = trade_price_type(candles)

    is_upside_breakout = col("bar_high") >= col("range_high")
    breakouts = checkpoint(
        post_range_candles.join(broadcast_if_small(ranges, day_count), _DAY_KEY)
        .filter(is_upside_breakout | (col("bar_low") <= col("range_low")))
        .groupBy(*_DAY_KEY)
        .agg(
            min_by("bar_time", "bar_id").alias("break_time"),
            when(min_by(is_upside_breakout, "bar_id"), BUY)
            .otherwise(SELL)
            .alias("type_order"),
        )
    )
    trades = checkpoint(
        post_range_candles.join(broadcast_if_small(breakouts, day_count), _DAY_KEY)
        .filter(col("bar_time") > col("break_time"))
        .groupBy(*_DAY_KEY, "type_order")
        .agg(
            min_by("bar_time", "bar_id").alias("entry_time"),
            min_by("bar_open", "bar_id").cast(price_type).alias("open_price"),
        )
        .withColumns(bracket_prices(lit(take_profit), lit(stop_loss)))
    )
    settled_trades = settle_daily_trades(trades, candles).select(
        *_DAY_KEY,
        "entry_time",
        "open_price",
        "exit_time",
        col("utility_pips").cast(price_type)
    )
    signals = breakouts.withColumnRenamed("type_order", "type")
    return ranges.join(signals, _DAY_KEY, "left").join(settled_trades, _DAY_KEY, "left")
