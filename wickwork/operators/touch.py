"""First-touch joins: match each trade to the first candle that hits either of its levels.

A trade has `entry_time`, `tp_price` and `sl_price`. Its exit is the candle in its series with the
lowest `bar_id` that is at or after entry and whose high hits the upper level or whose low hits the
lower level. Levels are inclusive, the entry candle may be the exit, and there is no time limit.

The candle joins add `exit_bar_id`, `exit_time`, `exit_high`, `exit_low`, `close_price` and
the candle columns named in `carry`; all are null for a trade that never exits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from wickwork.functions.trading import exit_price, lower_level, upper_level
from wickwork.operators.candles import BY_SYMBOL, trade_price_type, filter_valid_ticks
from wickwork.operators.joins import materialize_lookup
from wickwork.operators.reach import join_first_hit
from wickwork.operators.spans import ExitDays, Spans

_EXIT_COLUMN_MAPPING = {
    "bar_id": "exit_bar_id",
    "bar_time": "exit_time",
    "bar_high": "exit_high",
    "bar_low": "exit_low",
}

# Approximate break-even thresholds between joining via span aggregates and sorting the candles.
MIN_CANDLES_PER_TRADE = 128
MOST_PAIRS_PER_CANDLE = 16


def first_touch(
    trades: DataFrame,
    candles: DataFrame,
    series: Sequence[str] = BY_SYMBOL,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join trades to their exit candles, for any trade count or id order. Sorts the candles once."""
    hits = join_first_hit(
        trades,
        candles_to_points(candles, [*series, *carry]),
        series,
        start="entry_time",
        upper=upper_level(),
        lower=lower_level(),
        rank_by=["bar_id"],
    )
    return _with_exit_columns(
        hits.toDF(*trades.columns, *carry, *_EXIT_COLUMN_MAPPING), candles
    )


def first_touch_daily(
    trades: DataFrame,
    candles: DataFrame,
    series: Sequence[str] = BY_SYMBOL,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run a first-touch join tuned for about one trade per day. `trades` should be materialized.

    Each trade is compared only with the candles of its candidate exit days. Trades and candidate
    pairs are counted first, and the join falls back to `first_touch` if there are too many, such
    as when minutes are often duplicated or ids are far from chronological order.
    """
    trade_count, candle_count = _count_rows(trades, candles)
    if trade_count * MIN_CANDLES_PER_TRADE <= candle_count:
        spans = Spans.of(candles, series)
        exit_days = spans.exit_days(_with_band(trades))
        if exit_days.pairs <= MOST_PAIRS_PER_CANDLE * spans.candle_count:
            exits = spans.exit_candles(exit_days, [*carry, *_EXIT_COLUMN_MAPPING])
            return _with_exit_columns(_join_on_band(trades, exits, exit_days), candles)
    return first_touch(trades, candles, series, carry)


def first_touch_since(trades: DataFrame, candles: DataFrame, since: str) -> DataFrame:
    """Join daily trades to their exit candles, ignoring any `bar_id` below their `since` column."""
    spans = Spans.of(candles)
    exit_days = spans.exit_days(_with_band(trades), since)
    if exit_days.pairs <= MOST_PAIRS_PER_CANDLE * spans.candle_count:
        exits = spans.exit_candles(exit_days, list(_EXIT_COLUMN_MAPPING))
    else:
        exits = spans.exit_candles_by_sorting(exit_days, list(_EXIT_COLUMN_MAPPING))
    return _with_exit_columns(_join_on_band(trades, exits, exit_days), candles)


def first_tick_touch(
    trades: DataFrame, ticks: DataFrame, series: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Add `exit_tick_id`, `exit_time` and `close_price` of the first tick at or beyond a level.

    Ticks are ordered by time, then id. Duplicates cannot change which tick is first, so
    deduplication is skipped to avoid a shuffle.
    """
    points = filter_valid_ticks(ticks).select(
        *series, "tick_id", "tick_time", "price", "price"
    )
    hits = join_first_hit(
        trades,
        points.toDF(*series, "tick_id", "position", "high", "low"),
        series,
        start="entry_time",
        upper=upper_level(),
        lower=lower_level(),
        rank_by=["position", "tick_id"],
    )
    return hits.drop("hit_low").toDF(
        *trades.columns, "exit_tick_id", "exit_time", "close_price"
    )


def candles_to_points(candles: DataFrame, keep: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Convert candles to the point schema that `join_first_hit` expects."""
    return candles.select(*keep, *_EXIT_COLUMN_MAPPING).toDF(
        *keep, "bar_id", "position", "high", "low"
    )


def _count_rows(left_df: DataFrame, right_df: DataFrame) -> tuple[int, int]:
    """Count the rows of both DataFrames in a single query."""
    combined_df = left_df.select(lit(True).alias("in_one")).union(
        right_df.select(lit(False))
    )
    return combined_df.agg(count_if("in_one"), count_if(~col("in_one"))).first()


def _with_band(trades: DataFrame) -> DataFrame:
    return trades.withColumns({"upper": upper_level(), "lower": lower_level()})


def _join_on_band(
    trades: DataFrame, exits: DataFrame, exit_days: ExitDays
) -> DataFrame:
    joined_df = _with_band(trades).join(
        materialize_lookup(exits), list(exit_days.band), "left"
    )
    return joined_df.select(*trades.columns, *exits.drop(*exit_days.band).columns)


def _with_exit_columns(joined_df: DataFrame, candles: DataFrame) -> DataFrame:
    close_price = exit_price(col("exit_high"), col("exit_low")).cast(
        trade_price_type(candles)
    )
    return joined_df.withColumnsRenamed(_EXIT_COLUMN_MAPPING).withColumn(
        "close_price", close_price
    )
