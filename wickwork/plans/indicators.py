"""Per-minute trend, volatility and momentum indicators for entry filters and stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from wickwork.functions.trading import candle_range
from wickwork.operators.candles import BY_SYMBOL, deduplicate_by_minute
from wickwork.operators.ordered import OrderedGroups, running_last, running_count
from wickwork.operators.rolling import ExponentialSmoothing, with_exponential_smoothing
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Store

# Below this smoothed movement the price is treated as flat and RSI is undefined.
_MIN_MOVEMENT = 1e-9


def compute_indicators(
    candles: DataFrame,
    *,
    ema_span: int = 200,
    atr_period: int = 14,
    rsi_period: int = 14
) -> DataFrame:
    """Compute EMA, ATR and RSI for the latest candle per symbol and minute, without look-ahead.

    `ema` smooths the closes with alpha = 2 / (span + 1). `atr` smooths the true range (the largest
    difference among the high, low and previous close) with alpha = 1 / period. `rsi` is smoothed
    gains as a percentage of smoothed gains plus losses; it is null for a symbol's first candle and
    when the price is flat. Smoothing continues across gaps and never resets.
    """
    if min(ema_span, atr_period, rsi_period) < 2:
        raise ValueError("an indicator takes at least two minutes")
    close = col("bar_close")
    prev_close = col("previous_close")
    close_distances = (
        F.abs(col(price) - prev_close) for price in ("bar_high", "bar_low")
    )
    indicator_inputs = materialize(
        OrderedGroups.of(
            deduplicate_by_minute(candles), BY_SYMBOL, ["bar_time"], sized_like=candles
        )
        .running(id=running_count(), previous_close=running_last(close).before())
        .rows.withColumns(
            {
                "move": close - prev_close,
                "span": greatest(candle_range(), *close_distances),
            }
        )
        .select("bar_id", "symbol", "bar_time", "id", "bar_close", "move", "span")
    )
    price_change = col("move")
    avg_gain = col("rise")
    avg_movement = col("rise") + col("fall")
    smoothed = with_exponential_smoothing(
        indicator_inputs,
        BY_SYMBOL,
        ema=ExponentialSmoothing(close, 2 / (ema_span + 1)),
        atr=ExponentialSmoothing(col("span"), 1 / atr_period),
        rise=ExponentialSmoothing(
            greatest(price_change, lit(0)), 1 / rsi_period, first_id=2
        ),
        fall=ExponentialSmoothing(
            greatest(-price_change, lit(0)), 1 / rsi_period, first_id=2
        ),
    )
    rsi = when(avg_movement >= _MIN_MOVEMENT, 100 * avg_gain / avg_movement)
    return smoothed.select(
        "bar_id", "symbol", "bar_time", "ema", "atr", rsi.alias("rsi")
    )


def store_indicators(candles: DataFrame, store: Store, **periods: int) -> DataFrame:
    """Overwrite the `indicators` table, passing `periods` through to `compute_indicators`."""
    return store.table("indicators").replace(compute_indicators(candles, **periods))
