"""Queries that backtest alternative entry and exit rules for the 09:00 buy."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import breakouts, crossovers, exit_rules
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table
from wickwork.sources.store import Store
from wickwork.strategy import BUY, MORNING_BUY


def time_limited_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day trades that close before 16:00 if neither level is hit."""
    return exit_rules.backtest_day_trades(
        read_table(spark, data_dir, "candles"), MORNING_BUY
    )


TIME_LIMITED_EXITS_SQL = f"""
SELECT entry_bar_id, t.symbol, entry_time, bar_time AS exit_time,
       CASE WHEN bar_high >= tp_price THEN 'take_profit' WHEN bar_low <= sl_price THEN 'stop_loss'
            ELSE 'time' END AS exit_reason,
       (CASE exit_reason WHEN 'take_profit' THEN 10 WHEN 'stop_loss' THEN -5
             ELSE bar_close - open_price END)::DECIMAL(7,2) AS utility_pips
FROM {sql.buy_entries_sql()} t
JOIN candles c ON c.symbol = t.symbol AND bar_time >= entry_time
              AND bar_time < entry_time::DATE + INTERVAL 16 HOUR
QUALIFY row_number() OVER (
    PARTITION BY entry_bar_id
    ORDER BY if(exit_reason = 'time', NULL, bar_id) NULLS LAST, bar_time DESC, bar_id DESC) = 1
"""


def trailing_stop_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buys with no take profit and a trailing stop 5 pips below the running high."""
    return exit_rules.backtest_trailing_stop_buys(
        read_table(spark, data_dir, "candles"), 9, 0, distance=5
    )


TRAILING_STOP_EXITS_SQL = f"""
WITH paths AS (
    SELECT entry_bar_id, bar_id, bar_time, bar_low,
           greatest(open_price, max(bar_high) OVER (
               PARTITION BY entry_bar_id ORDER BY bar_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5 AS stop
    FROM {sql.buy_entries_sql()} t JOIN candles c ON c.symbol = t.symbol AND bar_time >= entry_time),
stopped AS (
    FROM paths WHERE bar_low <= stop QUALIFY bar_id = min(bar_id) OVER (PARTITION BY entry_bar_id))
SELECT entry_bar_id, symbol, bar_id AS exit_bar_id, bar_time AS exit_time,
       stop::DECIMAL(7,2) AS stop_price, (stop - open_price)::DECIMAL(7,2) AS utility_pips
FROM {sql.buy_entries_sql()} LEFT JOIN stopped USING (entry_bar_id)
"""


def break_even_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trades whose stop loss moves to the entry price after a 5-pip unrealised gain."""
    candles = read_table(spark, data_dir, "candles")
    return exit_rules.backtest_break_even_trades(candles, MORNING_BUY, trigger=5)


BREAK_EVEN_EXITS_SQL = f"""
WITH paths AS (
    SELECT entry_bar_id, t.symbol, bar_id, bar_time,
           first_value(if(bar_high >= open_price + 5, bar_time, NULL) IGNORE NULLS) OVER (
               PARTITION BY entry_bar_id ORDER BY bar_id) AS ahead_at,
           if(max(bar_high) OVER (PARTITION BY entry_bar_id ORDER BY bar_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              >= open_price + 5, 0, -5) AS stop,
           CASE WHEN bar_high >= tp_price THEN 10
                WHEN bar_low <= open_price + stop THEN stop END AS pips
    FROM {sql.buy_entries_sql()} t JOIN candles c ON c.symbol = t.symbol AND bar_time >= entry_time)
SELECT entry_bar_id, symbol, if(pips IS NULL OR stop = 0, ahead_at, NULL) AS moved_at,
       if(pips IS NULL, NULL, bar_time) AS exit_time, pips::DECIMAL(7,2) AS utility_pips
FROM paths
QUALIFY row_number() OVER (PARTITION BY entry_bar_id
                           ORDER BY if(pips IS NULL, NULL, bar_id) NULLS LAST, bar_id DESC) = 1
"""


def range_scaled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with levels scaled to the previous five daily ranges, so symbols are comparable."""
    return exit_rules.backtest_range_scaled_trades(
        read_table(spark, data_dir, "candles"), 9, 0, BUY
    )


RANGE_SCALED_BACKTEST_SQL = f"""
WITH distances AS (
    SELECT symbol, day, round(sum(pips) OVER recent * 0.1, 2) AS distance,
           count(*) OVER recent AS earlier_days
    FROM (SELECT symbol, bar_time::DATE AS day, max(bar_high) - min(bar_low) AS pips
          FROM candles GROUP BY ALL)
    WINDOW recent AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
opened AS (
    SELECT * REPLACE (open_price + 2 * distance AS tp_price, open_price - distance AS sl_price)
    FROM (SELECT *, entry_time::DATE AS day FROM {sql.buy_entries_sql()}) JOIN distances USING (symbol, day)
    WHERE earlier_days = 5 AND distance > 0)
SELECT entry_bar_id, symbol, distance::DECIMAL(7,2) AS stop_distance, exit_time,
       utility_pips::DECIMAL(7,2) AS utility_pips
FROM ({sql.trade_exits_sql("opened")})
"""


def one_trade_at_a_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest non-overlapping trades, skipping entries while the symbol has an open trade."""
    return exit_rules.backtest_sequential_trades(
        read_table(spark, data_dir, "candles"), MORNING_BUY
    )


ONE_TRADE_AT_A_TIME_SQL = f"""
WITH RECURSIVE {sql.MORNING_TRADES},
successors AS (
    SELECT a.entry_bar_id, first(b.entry_bar_id ORDER BY b.entry_time, b.entry_bar_id) AS next_id
    FROM trades a JOIN trades b ON b.symbol = a.symbol AND b.entry_time > a.exit_time GROUP BY ALL),
taken AS (
    SELECT first(entry_bar_id ORDER BY entry_time, entry_bar_id) AS entry_bar_id, 1::BIGINT AS id
    FROM trades GROUP BY symbol
    UNION ALL
    SELECT next_id, id + 1 FROM taken JOIN successors USING (entry_bar_id))
SELECT symbol, id, entry_bar_id, entry_time, exit_time, utility_pips::DECIMAL(7,2) AS utility_pips
FROM taken JOIN trades USING (entry_bar_id)
"""


def opening_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily trade in the direction of the first breakout of the 09:00 to 09:29 range."""
    candles = read_table(spark, data_dir, "candles")
    return breakouts.backtest_breakouts(
        candles, time(9), 30, take_profit=10, stop_loss=5
    )


OPENING_RANGE_BREAKOUTS_SQL = f"""
WITH dated AS (
    SELECT *, bar_time::DATE AS trade_date, 60 * hour(bar_time) + minute(bar_time) AS day_minute
    FROM candles),
ranges AS (
    SELECT symbol, trade_date, max(bar_high) AS range_high, min(bar_low) AS range_low
    FROM dated WHERE day_minute BETWEEN 540 AND 569 GROUP BY symbol, trade_date),
breaks AS (
    SELECT symbol, trade_date, bar_time AS break_time,
           if(bar_high >= range_high, 'buy', 'sell') AS type
    FROM dated JOIN ranges USING (symbol, trade_date)
    WHERE day_minute >= 570 AND (bar_high >= range_high OR bar_low <= range_low)
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY symbol, trade_date)),
entries AS (
    SELECT symbol, trade_date, type AS type_order, bar_time AS entry_time,
           bar_open::DECIMAL(7,2) AS open_price, bar_open + if(type = 'buy', 10, -10) AS tp_price,
           bar_open + if(type = 'buy', -5, 5) AS sl_price
    FROM dated JOIN breaks USING (symbol, trade_date)
    WHERE bar_time > break_time
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY symbol, trade_date))
SELECT symbol, trade_date, range_high, range_low, break_time, type, entry_time, open_price,
       exit_time, utility_pips::DECIMAL(7,2) AS utility_pips
FROM ranges
LEFT JOIN breaks USING (symbol, trade_date)
LEFT JOIN ({sql.trade_exits_sql("entries")}) USING (symbol, trade_date)
"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that reverses when the 20- and 50-bar moving averages of closes cross."""
    candles = read_table(spark, data_dir, "candles")
    return crossovers.run_crossover(candles, 20, 50, Store.temporary(spark)).journal


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.NUMBERED_MINUTES},
signals AS (
    SELECT symbol, n, lead(bar_time) OVER w AS entry_time,
           (lead(bar_open) OVER w)::DECIMAL(7,2) AS open_price,
           sign(50 * sum(bar_close) OVER (w ROWS 19 PRECEDING)
                - 20 * sum(bar_close) OVER (w ROWS 49 PRECEDING)) AS side
    FROM minutes WINDOW w AS (PARTITION BY symbol ORDER BY n)),
crossings AS (
    FROM signals WHERE n >= 50 AND side != 0
    QUALIFY side != lag(side) OVER (PARTITION BY symbol ORDER BY n))
SELECT symbol, row_number() OVER w AS id, if(side > 0, 'buy', 'sell') AS type, entry_time,
       open_price, lead(entry_time) OVER w AS exit_time, lead(open_price) OVER w AS close_price,
       (side * (close_price - open_price))::DECIMAL(7,2) AS utility_pips
FROM crossings WHERE entry_time IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY n)
"""
