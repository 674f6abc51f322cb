"""Queries that tune entry times and bracket distances."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import search, tuning
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table, read_tables
from wickwork.strategy import MORNING_BUY


def _grid_sql(max_pips: int) -> str:
    return f"""
hits AS (
    SELECT t.symbol, entry_bar_id, pips,
           min(bar_id) FILTER (bar_high >= open_price + pips) AS rise_id,
           min(bar_id) FILTER (bar_low <= open_price - pips) AS fall_id
    FROM (SELECT *, unnest(generate_series(1, {max_pips}))::INT AS pips FROM {sql.buy_entries_sql()}) t
    JOIN candles c ON c.symbol = t.symbol AND bar_time >= entry_time
    GROUP BY ALL),
grid AS (
    SELECT symbol, up.pips AS take_profit, down.pips AS stop_loss,
           count(*) FILTER (up.rise_id = least(up.rise_id, down.fall_id)) AS win_trades,
           count(least(up.rise_id, down.fall_id)) - win_trades AS loss_trades,
           count(*) - win_trades - loss_trades AS open_trades,
           win_trades * up.pips - loss_trades * down.pips AS net_pips
    FROM hits up JOIN hits down USING (symbol, entry_bar_id)
    GROUP BY symbol, up.pips, down.pips)"""


def entry_minute_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a buy with take profit 10 and stop loss 5 at each minute of the day."""
    candles = read_table(spark, data_dir, "candles")
    return tuning.backtest_by_entry_minute(candles, MORNING_BUY.bracket)


ENTRY_MINUTE_SCAN_SQL = f"""
SELECT symbol, (60 * hour(entry_time) + minute(entry_time))::INT AS minute_of_day,
       count(*) AS entries, {sql.OUTCOME_AGGREGATES}
FROM ({sql.trade_exits_sql(sql.buy_entries_sql(where="true"))}) GROUP BY ALL
"""


def sampled_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the `MORNING_BUY` bracket's win rate per symbol from 2,500 random entry candles."""
    candles = read_table(spark, data_dir, "candles")
    return tuning.estimate_baseline_win_rates(candles, MORNING_BUY.bracket)


def bracket_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 09:00 buy for every combination of take profit and stop loss from 1 to 20 pips."""
    return tuning.backtest_buy_grid(
        read_table(spark, data_dir, "candles"), 9, 0, max_pips=20
    )


BRACKET_GRID_SQL = f"WITH {_grid_sql(20)} FROM grid"


def bracket_hill_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each symbol's bracket by hill climbing in one-pip steps.

    The search starts at take profit 10 and stop loss 5, and caps both distances at 30 pips.
    """
    grid = tuning.backtest_buy_grid(
        read_table(spark, data_dir, "candles"), 9, 0, max_pips=30
    )
    return tuning.hill_climb_grid(grid, MORNING_BUY.take_profit, MORNING_BUY.stop_loss)


BRACKET_HILL_CLIMB_SQL = f"""
WITH RECURSIVE {_grid_sql(30)},
improvements AS (
    SELECT symbol, here.take_profit, here.stop_loss,
           near.take_profit AS next_take_profit, near.stop_loss AS next_stop_loss
    FROM grid here JOIN grid near USING (symbol)
    WHERE abs(near.take_profit - here.take_profit) + abs(near.stop_loss - here.stop_loss) = 1
      AND near.net_pips > here.net_pips
    QUALIFY row_number() OVER (PARTITION BY symbol, here.take_profit, here.stop_loss
                               ORDER BY near.net_pips DESC, near.take_profit, near.stop_loss) = 1),
walk AS (
    SELECT DISTINCT symbol, 10 AS take_profit, 5 AS stop_loss, 0 AS step FROM grid
    UNION ALL
    SELECT symbol, next_take_profit, next_stop_loss, step + 1
    FROM walk JOIN improvements USING (symbol, take_profit, stop_loss))
SELECT symbol, arg_max(take_profit, step) AS take_profit, arg_max(stop_loss, step) AS stop_loss,
       max(step) AS moves, arg_min(net_pips, step) AS start_pips,
       arg_max(net_pips, step) AS final_pips
FROM walk JOIN grid USING (symbol, take_profit, stop_loss) GROUP BY symbol
"""


def guided_strategy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search entry time, side and bracket distances over 48 trials.

    Each generation of candidates is derived from the best trials so far.
    """
    return search.search_strategies(
        *read_tables(spark, data_dir, "candles", "strategies")
    )
