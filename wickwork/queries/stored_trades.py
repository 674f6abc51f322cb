"""Queries on manually placed trades."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import stored_trades
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table, read_tables
from wickwork.sources.store import Store

_PAIRED = "(FROM trade_entries JOIN trade_levels USING (trade_id))"


def _read_paired_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_trades.join_entries_to_levels(
        *read_tables(spark, data_dir, "trade_entries", "trade_levels")
    )


def first_touch_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first candle, if any, that hits each stored trade's take profit or stop loss."""
    candles = read_table(spark, data_dir, "candles")
    return stored_trades.find_candle_exits(
        _read_paired_trades(spark, data_dir), candles
    )


FIRST_TOUCH_EXITS_SQL = f"""
SELECT trade_id, exit_bar_id, exit_time AS close_time,
       CASE exit_high >= greatest(tp_price, sl_price) WHEN true THEN 'upper' WHEN false THEN 'lower'
       END AS touched,
       close_price, {sql.seconds_between_sql("entry_time", "exit_time")} AS duration_seconds
FROM ({sql.trade_exits_sql(_PAIRED)})
"""


def stored_trades_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a journal with the exit, duration and profit of each stored trade that closes."""
    candles = read_table(spark, data_dir, "candles")
    return stored_trades.build_journal(
        _read_paired_trades(spark, data_dir), candles, Store.temporary(spark)
    )


STORED_TRADES_JOURNAL_SQL = f"""
SELECT trade_id, symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_id) AS id,
       entry_time, type_order, lot_size, open_price, tp_price, sl_price, close_price, exit_time,
       {sql.seconds_between_sql("entry_time", "exit_time")} AS duration_seconds, utility_pips
FROM ({sql.trade_exits_sql(_PAIRED)}) WHERE exit_time IS NOT NULL
"""


def tick_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exit tick for each stored trade with an entry time, take profit and stop loss."""
    ticks = read_table(spark, data_dir, "ticks")
    return stored_trades.find_tick_exits(_read_paired_trades(spark, data_dir), ticks)


TICK_EXITS_SQL = f"""
SELECT trade_id, tick_id AS exit_tick_id, tick_time AS exit_time, price::DECIMAL(7,2) AS exit_price,
       CASE price >= greatest(tp_price, sl_price) WHEN true THEN 'upper' WHEN false THEN 'lower'
       END AS touched
FROM {_PAIRED} t
LEFT JOIN {sql.USABLE_TICKS} k
  ON k.symbol = t.symbol AND tick_time >= entry_time
 AND (price >= greatest(tp_price, sl_price) OR price <= least(tp_price, sl_price))
WHERE entry_time IS NOT NULL AND tp_price IS NOT NULL AND sl_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY tick_time, tick_id) = 1
"""


def unpaired_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs that lack an entry or levels, which the inner join would silently drop."""
    tables = read_tables(
        spark, data_dir, "trade_entries", "trade_levels", "trade_closings"
    )
    return stored_trades.find_unmatched_ids(*tables)


UNPAIRED_TRADES_SQL = """
SELECT trade_id, trade_id IN (SELECT trade_id FROM trade_entries) AS has_entry,
       trade_id IN (SELECT trade_id FROM trade_levels) AS has_levels,
       trade_id IN (SELECT trade_id FROM trade_closings) AS has_closing, symbol, entry_time
FROM (SELECT trade_id FROM trade_entries UNION SELECT trade_id FROM trade_levels
      UNION SELECT trade_id FROM trade_closings)
LEFT JOIN trade_entries USING (trade_id)
WHERE trade_id NOT IN (SELECT trade_id FROM trade_entries JOIN trade_levels USING (trade_id))
"""


def journal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the closings journal from the entry and level tables and compute trade profits."""
    journal = Store.temporary(spark).table("closings")
    journal.replace(read_table(spark, data_dir, "trade_closings"))
    return stored_trades.backfill_journal(journal, _read_paired_trades(spark, data_dir))


_ATTRIBUTES = ", ".join(stored_trades.TRADE_ATTRIBUTES)

JOURNAL_BACKFILL_SQL = f"""
WITH completed AS (
    SELECT trade_id, {_ATTRIBUTES}, close_price, exit_time, true AS updated
    FROM (SELECT trade_id, close_price, exit_time FROM trade_closings
          WHERE {" OR ".join(f"{name} IS NULL" for name in stored_trades.TRADE_ATTRIBUTES)})
    JOIN {_PAIRED} USING (trade_id))
SELECT trade_id, {_ATTRIBUTES}, close_price, exit_time, {sql.PROFIT_EXPR} AS utility_pips, updated
FROM (FROM completed UNION ALL BY NAME
      SELECT *, false AS updated FROM trade_closings ANTI JOIN completed USING (trade_id))
"""


def closings_versus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's actual exit time with its backtested take-profit or stop-loss exit."""
    closings, candles = read_tables(spark, data_dir, "trade_closings", "candles")
    return stored_trades.compare_closings(
        closings, _read_paired_trades(spark, data_dir), candles
    )


CLOSINGS_VERSUS_BACKTEST_SQL = f"""
SELECT trade_id, actual.exit_time AS actual_exit_time, ruled.exit_time AS rule_exit_time,
       date_diff('minute', date_trunc('minute', ruled.exit_time),
                 date_trunc('minute', actual.exit_time)) AS minutes_late,
       CASE sign(minutes_late) WHEN -1 THEN 'early' WHEN 0 THEN 'on_time' WHEN 1 THEN 'late'
            ELSE 'no_touch' END AS verdict
FROM trade_closings actual JOIN ({sql.trade_exits_sql(_PAIRED)}) ruled USING (trade_id)
WHERE actual.exit_time IS NOT NULL
"""


def entry_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored entry's price against the latest candle as of its entry time."""
    entries, candles = read_tables(spark, data_dir, "trade_entries", "candles")
    return stored_trades.check_entry_prices(entries, candles)


ENTRY_PRICE_CHECK_SQL = f"""
SELECT trade_id, bar_id, {sql.seconds_between_sql("bar_time", "entry_time")} AS age_seconds,
       open_price - bar_close AS price_gap,
       CASE WHEN bar_id IS NULL THEN 'no_candle' WHEN open_price IS NULL THEN 'no_price'
            WHEN age_seconds >= 60 THEN 'stale'
            WHEN open_price BETWEEN bar_low AND bar_high THEN 'inside' ELSE 'outside' END AS verdict
FROM trade_entries e LEFT JOIN candles c ON c.symbol = e.symbol AND bar_time <= entry_time
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY bar_time DESC, bar_id DESC) = 1
"""
