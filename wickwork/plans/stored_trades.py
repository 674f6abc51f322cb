"""Process manual trades, stored as entries, levels and closings with the join key `trade_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from wickwork.functions.clock import minute_number, seconds_between
from wickwork.functions.trading import (
    TRADE_DIFFERENCE_TYPE,
    TRADE_PRICE_TYPE,
    any_null,
    nominal_profit,
    upper_level,
)
from wickwork.operators.joins import as_of_join
from wickwork.operators.ordered import add_row_numbers
from wickwork.operators.touch import first_tick_touch, first_touch
from wickwork.operators.trades import filter_closed_trades, settle_trades
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Store, Table

TRADE_ATTRIBUTES = (
    "entry_time",
    "type_order",
    "lot_size",
    "open_price",
    "tp_price",
    "sl_price",
)

_BAND_COLUMNS = ("trade_id", "symbol", "entry_time", "tp_price", "sl_price")


def join_entries_to_levels(entries: DataFrame, levels: DataFrame) -> DataFrame:
    """Return trades that have both an entry and levels."""
    return entries.join(levels, "trade_id")


def find_unmatched_ids(
    entries: DataFrame, levels: DataFrame, closings: DataFrame
) -> DataFrame:
    """Return trade ids from any input table that `join_entries_to_levels` would silently drop."""
    present = lit(True)
    flag_columns = ["has_entry", "has_levels", "has_closing"]
    return (
        entries.select("trade_id", "symbol", "entry_time", present.alias("has_entry"))
        .join(
            levels.select("trade_id", present.alias("has_levels")), "trade_id", "full"
        )
        .join(
            closings.select("trade_id", present.alias("has_closing")),
            "trade_id",
            "full",
        )
        .fillna(False, flag_columns)
        .filter(~(col("has_entry") & col("has_levels")))
        .select("trade_id", *flag_columns, "symbol", "entry_time")
    )


def find_candle_exits(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the first candle that hits either level of each trade, or nulls if there is none."""
    return first_touch(materialize(trades.select(*_BAND_COLUMNS)), candles).select(
        "trade_id",
        "exit_bar_id",
        col("exit_time").alias("close_time"),
        _touched_level(col("exit_high")).alias("touched"),
        "close_price",
        seconds_between("entry_time", "exit_time").alias("duration_seconds"),
    )


def find_tick_exits(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the earliest tick to hit a level for each trade with an entry time and both levels."""
    return first_tick_touch(
        materialize(trades.select(*_BAND_COLUMNS).dropna()), ticks
    ).select(
        "trade_id",
        "exit_tick_id",
        "exit_time",
        col("close_price").cast(TRADE_PRICE_TYPE).alias("exit_price"),
        _touched_level(col("close_price")).alias("touched"),
    )


def build_journal(trades: DataFrame, candles: DataFrame, store: Store) -> DataFrame:
    """Overwrite the `trade_journal` table with the closed trades, numbered per symbol."""
    trades = materialize(trades)
    journal = add_row_numbers(
        filter_closed_trades(settle_trades(trades, candles)),
        ["symbol"],
        ["trade_id"],
        sized_like=trades,
    )
    return store.table("trade_journal").replace(
        journal.select(
            "trade_id",
            "symbol",
            "id",
            *TRADE_ATTRIBUTES,
            "close_price",
            "exit_time",
            seconds_between("entry_time", "exit_time").alias("duration_seconds"),
            col("utility_pips").cast(TRADE_DIFFERENCE_TYPE),
        )
    )


def backfill_journal(journal: Table, trades: DataFrame) -> DataFrame:
    """Backfill a stored journal of closings, compute profits, and return the rewritten table.

    If any of a row's `TRADE_ATTRIBUTES` is null and a matching trade exists, all six are copied
    from that trade and the row is flagged as `updated`. The table is overwritten atomically.
    """
    trade_lookup = trades.select("trade_id", struct(*TRADE_ATTRIBUTES).alias("trade"))
    backfilled_columns = {
        name: when(col("updated"), col("trade")[name]).otherwise(col(name))
        for name in TRADE_ATTRIBUTES
    }
    return journal.replace(
        journal.read()
        .join(trade_lookup, "trade_id", "left")
        .withColumn("updated", any_null(TRADE_ATTRIBUTES) & isnotnull("trade"))
        .withColumns(backfilled_columns)
        .select(
            "trade_id",
            *TRADE_ATTRIBUTES,
            "close_price",
            "exit_time",
            nominal_profit().cast(TRADE_DIFFERENCE_TYPE).alias("utility_pips"),
            "updated",
        )
    )


def compare_closings(
    closings: DataFrame, trades: DataFrame, candles: DataFrame
) -> DataFrame:
    """Classify each actual exit as early, on time or late relative to the first level hit."""
    actual_exits = closings.select(
        "trade_id", col("exit_time").alias("actual_exit_time")
    ).dropna()
    minutes_late = minute_number("actual_exit_time") - minute_number("exit_time")
    status = (
        when(minutes_late < 0, "early")
        .when(minutes_late == 0, "on_time")
        .when(minutes_late > 0, "late")
        .otherwise("no_touch")
    )
    return first_touch(
        materialize(trades.select(*_BAND_COLUMNS).join(actual_exits, "trade_id")),
        candles,
    ).select(
        "trade_id",
        "actual_exit_time",
        col("exit_time").alias("rule_exit_time"),
        minutes_late.alias("minutes_late"),
        status.alias("verdict"),
    )


def check_entry_prices(
    entries: DataFrame, candles: DataFrame, stale_seconds: int = 60
) -> DataFrame:
    """Validate each entry price against the symbol's latest candle as of the entry time."""
    quotes = candles.select(
        "symbol", "bar_time", "bar_id", "bar_high", "bar_low", "bar_close"
    )
    price = col("open_price")
    candle = col("match")
    age_seconds = seconds_between(candle["bar_time"], "entry_time")
    status = (
        when(candle.isNull(), "no_candle")
        .when(price.isNull(), "no_price")
        .when(age_seconds >= stale_seconds, "stale")
        .when(price.between(candle["bar_low"], candle["bar_high"]), "inside")
        .otherwise("outside")
    )
    matched = as_of_join(
        entries, quotes, ["symbol"], at="entry_time", order=["bar_time", "bar_id"]
    )
    return matched.select(
        "trade_id",
        candle["bar_id"].alias("bar_id"),
        age_seconds.alias("age_seconds"),
        (price - candle["bar_close"]).alias("price_gap"),
        status.alias("verdict"),
    )


def _touched_level(exit_high: Column) -> Column:
    return when(exit_high >= upper_level(), "upper").when(
        exit_high.isNotNull(), "lower"
    )
