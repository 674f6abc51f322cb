"""Backtests for exit rules other than a fixed bracket with no time limit."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    signum,
    when,
)

from wickwork.functions.clock import date_of, minute_of_day, timestamp_ntz_literal
from wickwork.functions.trading import (
    TRADE_PRICE_TYPE,
    bracket_prices,
    exit_price,
    lower_level,
    pips_at,
    upper_level,
)
from wickwork.kernels.chain import take_in_turn
from wickwork.operators.candles import get_last_prices
from wickwork.operators.reach import join_first_hit
from wickwork.operators.spans import Spans
from wickwork.operators.touch import first_touch_since
from wickwork.operators.trades import (
    select_entries_at,
    settle_daily_trades,
    compute_strategy_results,
    with_bracket,
    with_profit,
)
from wickwork.sources.scratch import checkpoint
from wickwork.strategy import Strategy, validate_side


def backtest_day_trades(
    candles: DataFrame, strategy: Strategy, closing_hour: int = 16
) -> DataFrame:
    """Backtest trades that exit at the last close before `closing_hour` if neither level is hit."""
    start_minute = 60 * strategy.start_hour + strategy.start_minute
    in_session = minute_of_day("bar_time").between(start_minute, 60 * closing_hour - 1)
    session_keys = ["symbol", "day"]
    session_candles = candles.filter(in_session).withColumn("day", date_of("bar_time"))

    timed_out = isnull("exit_time")
    is_win = pips_at(col("close_price")) > 0
    exit_reason = (
        when(timed_out, "time").when(is_win, "take_profit").otherwise("stop_loss")
    )
    profit = coalesce("utility_pips", pips_at(col("last_price")))
    return (
        compute_strategy_results(session_candles, strategy, session_keys)
        .join(get_last_prices(session_candles, session_keys), session_keys)
        .select(
            "entry_bar_id",
            "symbol",
            "entry_time",
            coalesce("exit_time", "last_time").alias("exit_time"),
            exit_reason.alias("exit_reason"),
            profit.cast(TRADE_PRICE_TYPE).alias("utility_pips"),
        )
    )


def backtest_range_scaled_trades(
    candles: DataFrame, hour: int, minute: int, side: str, lookback_days: int = 5
) -> DataFrame:
    """Backtest trades with a stop of half the mean daily range and a target of twice the stop.

    The mean covers the previous `lookback_days` trading days. Entries with less history, or without
    a positive stop distance, are skipped.
    """
    validate_side(side)
    window = Window.partitionBy("symbol").orderBy("day").rowsBetween(-lookback_days, -1)
    half_mean_range = F.round(
        F.sum("range").over(window) / (2 * lookback_days), 2
    ).cast(TRADE_PRICE_TYPE)
    distance_expr = when(count("*").over(window) == lookback_days, half_mean_range)
    stop_distance = col("stop_distance")
    daily_stops = (
        candles.groupBy("symbol", date_of("bar_time").alias("day"))
        .agg((F.max("bar_high") - F.min("bar_low")).alias("range"))
        .select("symbol", "day", distance_expr.alias("stop_distance"))
        .filter(stop_distance > 0)
    )
    entries = select_entries_at(candles, hour, minute).withColumn(
        "day", date_of("entry_time")
    )
    trades = (
        checkpoint(entries.join(daily_stops, ["symbol", "day"]).drop("day"))
        .withColumn("type_order", lit(side))
        .withColumns(bracket_prices(2 * stop_distance, stop_distance))
    )
    return settle_daily_trades(trades, candles).select(
        "entry_bar_id",
        "symbol",
        "stop_distance",
        "exit_time",
        col("utility_pips").cast(TRADE_PRICE_TYPE),
    )


def backtest_sequential_trades(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Backtest trades numbered per symbol, skipping entries while a trade is open.

    All exits are computed in parallel first. Only the first entry per timestamp can be taken, so
    the sequential scan of a symbol reads one row per trading day, regardless of the candle count.
    """
    first_entries = (
        select_entries_at(candles, strategy.start_hour, strategy.start_minute)
        .groupBy("symbol", "entry_time")
        .agg(
            F.min("entry_bar_id").alias("entry_bar_id"),
            min_by("open_price", "entry_bar_id").alias("open_price"),
        )
    )
    trade_columns = [
        "entry_bar_id",
        "entry_time",
        "exit_time",
        col("utility_pips").cast(TRADE_PRICE_TYPE),
    ]
    candidates = settle_daily_trades(
        with_bracket(checkpoint(first_entries), strategy.bracket), candles
    ).select("symbol", *trade_columns)
    schema = candidates.withColumn("id", lit(None).cast("long")).schema
    selected_trades = candidates.groupBy("symbol").applyInArrow(take_in_turn, schema)
    return selected_trades.select("symbol", "id", *trade_columns)


def backtest_break_even_trades(
    candles: DataFrame, strategy: Strategy, trigger: int
) -> DataFrame:
    """Backtest trades whose stop moves to the entry price once they are `trigger` pips in profit.

    The new stop applies from the next candle in id order. `trigger` must be positive and below the
    take profit. `moved_at` is the timestamp of the candle that moved the stop, if any.
    """
    if not 0 < trigger < strategy.take_profit:
        raise ValueError(
            f"trigger must lie between 0 and the take profit, not at {trigger}"
        )
    # The first candle to hit the trigger or the stop either closes the trade or moves its stop.
    first_leg = compute_strategy_results(
        candles, replace(strategy, take_profit=trigger)
    )
    first_leg = checkpoint(with_bracket(first_leg, strategy.bracket))
    high, low = col("exit_high"), col("exit_low")
    is_stop_moved = coalesce((high < upper_level()) & (low > lower_level()), lit(False))

    adjusted_trades = first_leg.filter(is_stop_moved).select(
        "symbol",
        "entry_bar_id",
        "entry_time",
        "type_order",
        "open_price",
        "tp_price",
        col("open_price").alias("sl_price"),
        col("exit_time").alias("moved_at"),
        (col("exit_bar_id") + 1).alias("next_bar_id"),
    )
    unadjusted_trades = first_leg.filter(~is_stop_moved).withColumn(
        "close_price", exit_price(high, low)
    )
    second_leg = first_touch_since(adjusted_trades, candles, since="next_bar_id")
    return with_profit(
        second_leg.unionByName(unadjusted_trades, allowMissingColumns=True)
    ).select(
        "entry_bar_id",
        "symbol",
        "moved_at",
        "exit_time",
        col("utility_pips").cast(TRADE_PRICE_TYPE),
    )


def backtest_trailing_stop_buys(
    candles: DataFrame, hour: int, minute: int, distance: int
) -> DataFrame:
    """Backtest buys with no take profit and a trailing stop `distance` below the running high.

    Each trade is evaluated against candles at or after its entry time, in id order. A candle's own
    high does not move the stop it is tested against. No replay is needed: a trade exits at the first
    candle that is `distance` below either the entry price or an earlier high during the trade, and
    the latter depends on the trade only through its entry time.
    """
    # Find both cases in one search: triggers get a sentinel high of 1, every trade's upper level.
    columns = ["symbol", "bar_id", "bar_time", col("bar_low").alias("low")]
    lows = candles.select(
        *columns, col("bar_time").alias("position"), lit(0).alias("high")
    )
    stop_triggers = _find_stop_triggers(candles, distance, 60 * hour + minute).select(
        *columns, "position", lit(1).alias("high")
    )
    trades_with_exits = join_first_hit(
        select_entries_at(candles, hour, minute),
        lows.unionByName(stop_triggers),
        ["symbol"],
        start="entry_time",
        upper=lit(1),
        lower=col("open_price") - distance,
        rank_by=["bar_id"],
    ).withColumn("last_held_id", col("hit_bar_id") - 1)

    peak_price = greatest("open_price", "path_high")
    stop_price = when(isnotnull("hit_bar_id"), peak_price - distance)
    trades_with_highs = Spans.of(candles).path_totals(
        checkpoint(trades_with_exits), until="last_held_id"
    )
    return trades_with_highs.select(
        "entry_bar_id",
        "symbol",
        col("hit_bar_id").alias("exit_bar_id"),
        col("hit_bar_time").alias("exit_time"),
        stop_price.cast(TRADE_PRICE_TYPE).alias("stop_price"),
        (stop_price - col("open_price")).cast(TRADE_PRICE_TYPE).alias("utility_pips"),
    )


def _find_stop_triggers(
    candles: DataFrame, distance: int, entry_minute: int
) -> DataFrame:
    """Find candles whose low is at least `distance` below a previously loaded high.

    Each stops out all trades entered at or before `position`, the earlier of the two candles'
    timestamps. Only the first trigger between two entry minutes is kept, since they all apply to
    the same trades.
    """
    # Search backwards by id and rank by age, so the first hit is the most recent matching high.
    highs = candles.select(
        "symbol",
        (-col("bar_id")).alias("position"),
        (timestamp_ntz_literal(datetime.max) - col("bar_time")).alias("age"),
        col("bar_high").alias("high"),
    )
    drawdowns = join_first_hit(
        candles.select(
            "symbol", "bar_time", "bar_low", (1 - col("bar_id")).alias("before")
        ),
        highs,
        ["symbol"],
        start="before",
        upper=col("bar_low") + distance,
        rank_by=["age"],
    ).filter(isnotnull("hit_position"))

    high_time = timestamp_ntz_literal(datetime.max) - col("hit_age")
    entry_offset_sign = signum(minute_of_day("position") - entry_minute)
    interval_keys = {
        "day": date_of("position"),
        "side_of_entry": entry_offset_sign,
        "within_entry_minute": when(entry_offset_sign == 0, col("position")),
    }
    value_columns = ["bar_time", "bar_low", "position"]
    return checkpoint(
        drawdowns.withColumn("bar_id", 1 - col("before"))
        .withColumn("position", least("bar_time", high_time))
        .withColumns(interval_keys)
        .groupBy("symbol", *interval_keys)
        .agg(
            F.min("bar_id").alias("bar_id"),
            *(min_by(c, "bar_id").alias(c) for c in value_columns),
        )
        .select("symbol", "bar_id", *value_columns)
    )
