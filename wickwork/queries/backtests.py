"""Per-stage and end-to-end backtests of a 09:00 buy (10-pip take profit, 5-pip stop loss)."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.functions.trading import TRADE_PRICE_TYPE
from wickwork.plans import backtest, incremental, lookup, staging
from wickwork.plans.loading import candle_table
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table, read_tables
from wickwork.sources.store import Store
from wickwork.strategy import MORNING_BUY, SELL, SIDES

_BOTH_SIDES = f"""(
    FROM {sql.buy_entries_sql()}
    UNION ALL
    SELECT * REPLACE ('sell' AS type_order, (open_price - 10)::DECIMAL(7,2) AS tp_price,
                      (open_price + 5)::DECIMAL(7,2) AS sl_price)
    FROM {sql.buy_entries_sql()})"""

_ID = "row_number() OVER (PARTITION BY symbol, type_order ORDER BY entry_bar_id) AS id"


def daily_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an entry at the open of every 09:00 candle."""
    candles = read_table(spark, data_dir, "candles")
    return backtest.store_entries(candles, 9, 0, Store.temporary(spark))


DAILY_ENTRIES_SQL = (
    f"SELECT symbol, {_ID}, entry_time, open_price FROM {sql.buy_entries_sql()}"
)


def bracket_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute take-profit and stop-loss prices for every 09:00 entry, as a buy and as a sell."""
    entries = backtest.build_entry_table(read_table(spark, data_dir, "candles"), 9, 0)
    brackets = [replace(MORNING_BUY.bracket, type_order=side) for side in SIDES]
    return (
        Store.temporary(spark)
        .table("levels")
        .replace(backtest.build_level_table(entries, brackets))
    )


BRACKET_LEVELS_SQL = f"""
SELECT symbol, {_ID}, type_order AS type, tp_price, sl_price, 0.20 AS lot_size FROM {_BOTH_SIDES}
"""


def single_exit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's first exit from the 1972.26 to 2012.26 band since 2023-11-23 08:00."""
    candles = read_table(spark, data_dir, "candles")
    levels = Decimal("2012.26"), Decimal("1972.26")
    exits = lookup.trade_exit(candles, datetime(2023, 11, 23, 8), *levels)
    return exits.withColumn("close_price", col("close_price").cast(TRADE_PRICE_TYPE))


SINGLE_EXIT_LOOKUP_SQL = f"""
SELECT symbol, bar_time AS close_time,
       if(bar_high >= 2012.26, bar_high, bar_low)::DECIMAL(7,2) AS close_price,
       {sql.seconds_between_sql("TIMESTAMP '2023-11-23 08:00:00'", "bar_time")} AS duration_seconds
FROM candles
WHERE bar_time >= TIMESTAMP '2023-11-23 08:00:00' AND (bar_high >= 2012.26 OR bar_low <= 1972.26)
QUALIFY bar_id = min(bar_id) OVER (PARTITION BY symbol)
"""


def backtest_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade journal for the 09:00 buy on every symbol."""
    candles = read_table(spark, data_dir, "candles")
    result = backtest.run_backtest(candles, MORNING_BUY, Store.temporary(spark))
    return result.journal.drop("entry_id")


BACKTEST_JOURNAL_SQL = f"""
WITH {sql.MORNING_TRADES}
SELECT symbol, {_ID}, entry_time, type_order AS type, 0.20 AS lot_size, open_price, tp_price,
       sl_price, close_price, exit_time,
       {sql.seconds_between_sql("entry_time", "exit_time")} AS duration_seconds,
       utility_pips::DECIMAL(7,2) AS utility_pips
FROM closed
"""


def backtest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten summary statistics for the 09:00 bracket per symbol and side."""
    candles = read_table(spark, data_dir, "candles")
    store = Store.temporary(spark)
    return backtest.run_backtest(
        candles, MORNING_BUY, store, both_sides=True
    ).statistics


BACKTEST_STATISTICS_SQL = f"""
WITH closed AS (
    SELECT *, type_order AS type FROM ({sql.trade_exits_sql(_BOTH_SIDES)}) WHERE exit_time IS NOT NULL),
runs AS (SELECT DISTINCT symbol, unnest(['buy', 'sell']) AS type FROM candles)
{sql.statistics("closed", "FROM runs", "symbol, type", "entry_bar_id")}
"""


def ticks_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten summary statistics for the 09:00 buy directly from the tick feed."""
    ticks = read_table(spark, data_dir, "ticks")
    result = backtest.backtest_ticks(ticks, MORNING_BUY, Store.temporary(spark))
    return result.statistics.drop("type")


TICKS_TO_STATISTICS_SQL = f"""
WITH minutes AS (SELECT *, epoch_us(bar_time) AS bar_id FROM ({sql.tick_candles()})),
closed AS (FROM ({sql.trade_exits_sql(sql.buy_entries_sql("minutes"), "minutes")}) WHERE exit_time IS NOT NULL)
{sql.statistics("closed", "SELECT DISTINCT symbol FROM minutes", "symbol", "entry_time")}
"""


def stage_by_stage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest in stages as a buy, rerun it as a sell, and trace each entry's lineage."""
    candles = read_table(spark, data_dir, "candles")
    store = Store.temporary(spark)
    backtest.store_entries(
        candles, MORNING_BUY.start_hour, MORNING_BUY.start_minute, store
    )
    for bracket in (MORNING_BUY.bracket, replace(MORNING_BUY.bracket, type_order=SELL)):
        backtest.store_levels([bracket], store)
        backtest.store_journal(candles, store)
        backtest.store_statistics(candles, store)
    return backtest.trace_entries(backtest.open_backtest(spark, store.path)).select(
        *(
            "symbol",
            "entry_id",
            "entry_time",
            "open_price",
            "type",
            "tp_price",
            "sl_price",
        ),
        *("journal_id", "exit_time", "utility_pips", "total_trades", "pips_utility"),
    )


STAGE_BY_STAGE_BACKTEST_SQL = f"""
SELECT symbol, row_number() OVER in_order AS entry_id, entry_time, open_price, type_order AS type,
       tp_price, sl_price,
       if(exit_time IS NULL, NULL, count(exit_time) OVER in_order) AS journal_id,
       exit_time, t.utility_pips::DECIMAL(7,2) AS utility_pips,
       nullif(count(exit_time) OVER whole, 0) AS total_trades,
       (sum(t.utility_pips) OVER whole)::BIGINT AS pips_utility
FROM ({sql.trade_exits_sql(f"(FROM {_BOTH_SIDES} WHERE type_order = 'sell')")}) t
WINDOW whole AS (PARTITION BY symbol), in_order AS (PARTITION BY symbol ORDER BY entry_bar_id)
"""

_RUN_REPORT = """
SELECT :name AS run_name, symbol, total_trades, win_trades, pips_utility,
       first_entry_time, last_exit_time
FROM statistics
LEFT JOIN (
    SELECT symbol, min(entry_time) AS first_entry_time, max(exit_time) AS last_exit_time
    FROM journal GROUP BY symbol) USING (symbol)
"""


def reopen_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a candle backtest and a tick backtest, then query each with SQL from a new session."""
    reports = Store.temporary(spark).table("run_reports")
    for name, backtest_fn in (
        ("candles", backtest.run_backtest),
        ("ticks", backtest.backtest_ticks),
    ):
        store = Store.temporary(spark)
        backtest_fn(read_table(spark, data_dir, name), MORNING_BUY, store)
        new_session = spark.newSession()
        backtest.open_backtest(new_session, store.path)
        reports.append(new_session.sql(_RUN_REPORT, {"name": name}))
    return reports.read()


REOPEN_SAVED_RUNS_SQL = f"""
WITH minutes AS (SELECT *, epoch_us(bar_time) AS bar_id FROM ({sql.tick_candles()})),
runs AS (
    SELECT 'candles' AS run_name, symbol FROM candles UNION SELECT 'ticks', symbol FROM minutes),
trades AS (
    SELECT 'candles' AS run_name, * FROM ({sql.trade_exits_sql(sql.buy_entries_sql())})
    UNION ALL
    SELECT 'ticks', * FROM ({sql.trade_exits_sql(sql.buy_entries_sql("minutes"), "minutes")}))
SELECT run_name, symbol, nullif(count(exit_time), 0) AS total_trades,
       count(*) FILTER (utility_pips > 0) AS win_trades, sum(utility_pips)::BIGINT AS pips_utility,
       min(entry_time) AS first_entry_time, max(exit_time) AS last_exit_time
FROM runs LEFT JOIN (FROM trades WHERE exit_time IS NOT NULL) USING (run_name, symbol)
GROUP BY run_name, symbol
"""


def incremental_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 09:00 buy journal incrementally from the first 90% of candles, then the rest."""
    candles = read_table(spark, data_dir, "candles")
    first_batch, second_batch = incremental.split_by_load_order(candles, percent=90)
    store = Store.temporary(spark)
    history = candle_table(store).replace(first_batch)
    incremental.upsert_journal(store, MORNING_BUY, 1, history)
    incremental.upsert_journal(
        store, MORNING_BUY, 2, second_batch, earlier_candles=history
    )
    journal = incremental.journal_table(store).read()
    profit = col("utility_pips").cast(TRADE_PRICE_TYPE)
    return journal.select(
        "entry_bar_id",
        "symbol",
        "entry_time",
        "opened_in",
        "closed_in",
        "exit_time",
        profit,
    )


INCREMENTAL_JOURNAL_SQL = f"""
WITH {sql.MORNING_TRADES},
instalments AS (
    SELECT bar_id, if(row_number() OVER (PARTITION BY symbol ORDER BY bar_id)
                      <= 9 * count(*) OVER (PARTITION BY symbol) // 10, 1, 2) AS number
    FROM candles)
SELECT entry_bar_id, symbol, entry_time, opening.number AS opened_in,
       if(exit_time IS NULL, NULL, greatest(opening.number, closing.number)) AS closed_in,
       exit_time, utility_pips::DECIMAL(7,2) AS utility_pips
FROM trades
JOIN instalments opening ON opening.bar_id = entry_bar_id
LEFT JOIN instalments closing ON closing.bar_id = exit_bar_id
"""


def restated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 09:00 buy trades that change when staged corrections replace stored prices."""
    candles, staged = read_tables(spark, data_dir, "candles", "staged_candles")
    return staging.find_restated_trades(candles, staged, MORNING_BUY)


RESTATED_TRADES_SQL = f"""
WITH {sql.ACCEPTED_LOADS}, {sql.MORNING_TRADES},
corrected AS (
    SELECT bar_id, symbol, bar_time, coalesce(n.bar_open, c.bar_open) AS bar_open,
           coalesce(n.bar_high, c.bar_high) AS bar_high, coalesce(n.bar_low, c.bar_low) AS bar_low
    FROM candles c LEFT JOIN newest n USING (symbol, bar_time))
SELECT entry_bar_id, symbol, was.exit_bar_id AS old_exit_bar_id, now.exit_bar_id AS new_exit_bar_id,
       was.utility_pips::DECIMAL(7,2) AS old_pips, now.utility_pips::DECIMAL(7,2) AS new_pips
FROM trades was
JOIN ({sql.trade_exits_sql(sql.buy_entries_sql("corrected"), "corrected")}) now USING (entry_bar_id, symbol)
WHERE old_exit_bar_id IS DISTINCT FROM new_exit_bar_id OR old_pips IS DISTINCT FROM new_pips
"""
