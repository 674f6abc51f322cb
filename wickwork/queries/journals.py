"""Queries on the trade journals of earlier runs, stored in the `past_journals` table."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import compounding, confidence, journals
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table
from wickwork.sources.store import Store

_IN_ORDER = "PARTITION BY run_id ORDER BY trade_no"


def _read_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_journals")


def journal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten summary statistics for each run."""
    return journals.write_run_statistics(
        _read_journals(spark, data_dir), Store.temporary(spark)
    )


JOURNAL_STATISTICS_SQL = sql.statistics(
    "past_journals",
    groups="SELECT DISTINCT run_id FROM past_journals",
    keys="run_id",
    order="trade_no",
    pips="booked_pips",
)


def running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative profit after every trade."""
    return journals.compute_cumulative_profit(_read_journals(spark, data_dir))


RUNNING_PROFIT_SQL = f"""
SELECT run_id, trade_no, booked_pips,
       (sum(booked_pips) OVER ({_IN_ORDER}))::DECIMAL(18,2) AS accumulated_profit
FROM past_journals
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's maximum drawdown and its longest drawdown duration in trades."""
    return journals.compute_drawdowns(_read_journals(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH equities AS (
    SELECT *, sum(coalesce(booked_pips, 0)) OVER ({_IN_ORDER}) AS equity FROM past_journals),
falls AS (SELECT *, greatest(0, max(equity) OVER ({_IN_ORDER})) - equity AS fall FROM equities),
dives AS (SELECT *, count(*) FILTER (fall = 0) OVER ({_IN_ORDER}) AS dive FROM falls),
lengths AS (
    SELECT *, count(*) FILTER (fall > 0) OVER (PARTITION BY run_id, dive) AS length FROM dives)
SELECT run_id, max(fall)::DECIMAL(18,2) AS max_drawdown,
       first(trade_no ORDER BY fall DESC, trade_no) FILTER (fall > 0) AS trough_trade_no,
       max(length) AS longest_underwater, coalesce(sum(booked_pips), 0)::DECIMAL(18,2) AS final_pips
FROM lengths GROUP BY run_id
"""


def win_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and maximum length of each run's winning and losing streaks."""
    return journals.compute_streaks(_read_journals(spark, data_dir))


WIN_LOSS_STREAKS_SQL = f"""
WITH marked AS (
    SELECT run_id, sign(booked_pips) AS outcome,
           row_number() OVER ({_IN_ORDER})
           - row_number() OVER (PARTITION BY run_id, sign(booked_pips) ORDER BY trade_no) AS streak
    FROM past_journals)
SELECT run_id, count(*) FILTER (outcome = 1) AS win_streaks,
       count(*) FILTER (outcome = -1) AS loss_streaks,
       max(if(outcome = 1, length, 0)) AS longest_win,
       max(if(outcome = -1, length, 0)) AS longest_loss
FROM (SELECT run_id, outcome, streak, count(*) AS length FROM marked GROUP BY ALL) GROUP BY run_id
"""


def calendar_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each run's results by month and by year, with a grand total."""
    return journals.summarize_by_period(_read_journals(spark, data_dir))


CALENDAR_RESULTS_SQL = """
SELECT run_id, period, count(*) AS trades, count(*) FILTER (booked_pips > 0) AS win_trades,
       count(*) FILTER (booked_pips < 0) AS loss_trades,
       coalesce(sum(booked_pips), 0)::DECIMAL(18,2) AS net_pips
FROM (SELECT *, strftime(exit_time, '%Y') AS year, strftime(exit_time, '%Y-%m') AS month,
             unnest(if(exit_time IS NULL, ['all', 'unknown'], ['all', year, month])) AS period
      FROM past_journals)
GROUP BY ALL
"""


def peak_open_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open trades and lots per symbol, across all runs."""
    return journals.compute_peak_exposure(_read_journals(spark, data_dir))


PEAK_OPEN_TRADES_SQL = """
WITH exposure AS (
    SELECT symbol, instant, count(*) AS trades, sum(coalesce(lot_size, 0)) AS lots
    FROM (SELECT DISTINCT symbol, entry_time AS instant
          FROM past_journals WHERE exit_time > entry_time)
    JOIN past_journals USING (symbol)
    WHERE entry_time <= instant AND instant < exit_time GROUP BY ALL)
SELECT symbol, max(trades) AS peak_trades,
       first(instant ORDER BY trades DESC, instant) AS peak_time,
       max(lots)::DECIMAL(18,2) AS peak_lots
FROM exposure GROUP BY symbol
"""


def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's annualized Sharpe and Sortino ratios from its daily profit."""
    return journals.compute_risk_ratios(_read_journals(spark, data_dir))


RISK_RATIOS_SQL = """
SELECT run_id, count(*) AS trading_days, min(pips)::DECIMAL(18,2) AS worst_day,
       avg(pips) AS mean_pips,
       stddev_samp(pips) * (min(pips) < max(pips))::INT AS deviation,
       sqrt(252) * mean_pips / nullif(deviation, 0) AS sharpe,
       sqrt(252) * mean_pips / nullif(sqrt(avg(least(pips, 0) ** 2)), 0) AS sortino
FROM (SELECT run_id, exit_time::DATE, sum(booked_pips) AS pips FROM past_journals
      WHERE exit_time IS NOT NULL AND booked_pips IS NOT NULL GROUP BY ALL)
GROUP BY run_id
"""


def journal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal rows that are incomplete or violate the trading rule."""
    return journals.audit_journals(_read_journals(spark, data_dir))


JOURNAL_AUDIT_SQL = f"""
WITH complete AS (FROM past_journals WHERE COLUMNS(*) IS NOT NULL)
SELECT run_id, trade_no, 'incomplete' AS problem, symbol
FROM past_journals ANTI JOIN complete USING (run_id, trade_no)
UNION ALL
SELECT run_id, trade_no, 'exit_before_entry', symbol FROM complete WHERE exit_time < entry_time
UNION ALL
SELECT run_id, trade_no, 'level_not_reached', symbol FROM complete
WHERE sign(close_price - tp_price) * sign(close_price - sl_price) < 0
UNION ALL
SELECT run_id, trade_no, 'wrong_profit', symbol FROM complete WHERE booked_pips <> {sql.PROFIT_EXPR}
"""


def compounded_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each run on an account of 10,000, scaling position size with the balance."""
    return compounding.simulate_compounding(_read_journals(spark, data_dir))


COMPOUNDED_BALANCE_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT run_id, row_number() OVER ({_IN_ORDER}) AS place,
           (100 * coalesce(booked_pips, 0))::BIGINT AS pips
    FROM past_journals),
account AS (
    SELECT DISTINCT run_id, 1::BIGINT AS place, 0::BIGINT AS stake, 1000000::BIGINT AS cents
    FROM numbered
    UNION ALL
    SELECT run_id, place + 1, greatest(0, least(999, cents // 100000)) AS next_stake,
           cents + next_stake * pips
    FROM account JOIN numbered USING (run_id, place))
SELECT run_id, (arg_max(cents, place) * 0.01)::DECIMAL(18,2) AS final_balance,
       (max(cents) * 0.01)::DECIMAL(18,2) AS peak_balance,
       (min(cents) * 0.01)::DECIMAL(18,2) AS lowest_balance,
       count(*) FILTER (stake > 0) AS staked_trades
FROM account GROUP BY run_id
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles for winning, losing and break-even trades."""
    return journals.estimate_duration_quantiles(_read_journals(spark, data_dir))


def bootstrap_mean_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each run's mean profit per trade."""
    return confidence.estimate_mean_profit_intervals(_read_journals(spark, data_dir))
