"""Queries that backtest many strategies at once, from the `strategies` table or a request queue."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import requests, robustness, sweeps
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_tables
from wickwork.sources.store import Store

_HAS_PARAMETERS = """
    start_hour IS NOT NULL AND start_minute IS NOT NULL AND type_order IS NOT NULL
    AND take_profit IS NOT NULL AND stop_loss IS NOT NULL AND lot_size IS NOT NULL"""

_ON_TIME = "hour(bar_time) = start_hour AND minute(bar_time) = start_minute"

_TRADE = """
    c.symbol, bar_id AS entry_bar_id, bar_time AS entry_time, type_order, take_profit, stop_loss,
    bar_open::DECIMAL(7,2) AS open_price,
    if(type_order = 'buy', bar_open + take_profit, bar_open - take_profit) AS tp_price,
    if(type_order = 'buy', bar_open - stop_loss, bar_open + stop_loss) AS sl_price"""

_SWEEP = f"""
runnable AS (FROM strategies WHERE {_HAS_PARAMETERS} AND type_order IN ('buy', 'sell')),
opened AS (SELECT strategy_id, {_TRADE} FROM runnable JOIN candles c ON {_ON_TIME}),
closed AS (FROM ({sql.trade_exits_sql("opened")}) WHERE exit_time IS NOT NULL)"""


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "strategies", "candles")


def sweep_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade journal for each strategy and symbol."""
    return sweeps.update_journals(
        *_read_inputs(spark, data_dir), Store.temporary(spark)
    )


SWEEP_JOURNAL_SQL = f"""
WITH {_SWEEP}
SELECT strategy_id, symbol,
       row_number() OVER (PARTITION BY strategy_id, symbol ORDER BY entry_bar_id) AS id,
       entry_time, open_price, tp_price, sl_price, close_price, exit_time,
       utility_pips::DECIMAL(13,2) AS utility_pips
FROM closed
"""


def sweep_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten summary statistics for each strategy and symbol."""
    return sweeps.store_statistics(
        *_read_inputs(spark, data_dir), Store.temporary(spark)
    )


SWEEP_STATISTICS_SQL = f"""
WITH {_SWEEP},
runs AS (
    SELECT strategy_id, unnest((SELECT list(DISTINCT symbol) FROM candles)) AS symbol FROM runnable)
{sql.statistics("closed", "FROM runs", "strategy_id, symbol", "entry_bar_id")}
"""


def best_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable strategies for each symbol."""
    return sweeps.rank_strategies(
        sweeps.compute_sweep_results(*_read_inputs(spark, data_dir))
    )


BEST_STRATEGIES_SQL = f"""
WITH {_SWEEP}
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY net_pips DESC, strategy_id))::INT AS place,
       strategy_id, closed_trades, win_trades, net_pips
FROM (SELECT symbol, strategy_id, {sql.OUTCOME_AGGREGATES} FROM closed GROUP BY ALL)
QUALIFY place <= 3
"""


def ambiguous_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's best- and worst-case profit when exit candles hit both levels."""
    return sweeps.compute_ambiguity_bounds(
        sweeps.compute_sweep_results(*_read_inputs(spark, data_dir))
    )


AMBIGUOUS_EXITS_SQL = f"""
WITH {_SWEEP}
SELECT strategy_id, count(*) AS closed_trades, count(*) FILTER (ambiguous) AS ambiguous_trades,
       sum(utility_pips)::BIGINT AS net_pips,
       sum(if(ambiguous, abs(take_profit::BIGINT), utility_pips))::BIGINT AS best_pips,
       sum(if(ambiguous, -abs(stop_loss::BIGINT), utility_pips))::BIGINT AS worst_pips
FROM (SELECT *, exit_high >= greatest(tp_price, sl_price)
                AND exit_low <= least(tp_price, sl_price) AS ambiguous FROM closed)
GROUP BY strategy_id
"""


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's best strategy from prior results and return its out-of-sample profit."""
    return robustness.reselect_strategies_monthly(
        sweeps.compute_sweep_results(*_read_inputs(spark, data_dir))
    )


WALK_FORWARD_SQL = f"""
WITH {_SWEEP},
dated AS (SELECT *, date_trunc('month', entry_time)::DATE AS month_start FROM closed),
chosen AS (
    SELECT symbol, month_start, strategy_id, sum(utility_pips)::BIGINT AS train_pips
    FROM (SELECT DISTINCT symbol, month_start FROM dated) JOIN closed USING (symbol)
    WHERE exit_time < month_start
    GROUP BY symbol, month_start, strategy_id
    QUALIFY row_number() OVER (PARTITION BY symbol, month_start
                               ORDER BY train_pips DESC, strategy_id) = 1)
SELECT symbol, month_start, strategy_id, train_pips, count(utility_pips) AS test_trades,
       coalesce(sum(utility_pips), 0)::BIGINT AS test_pips
FROM chosen LEFT JOIN dated USING (symbol, month_start, strategy_id)
GROUP BY ALL
"""


def overfitting_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per symbol how often the best in-sample strategy is below median out of sample."""
    strategies, candles = _read_inputs(spark, data_dir)
    results = sweeps.compute_sweep_results(strategies, candles)
    return robustness.estimate_overfitting_risk(
        results, sweeps.filter_valid_strategies(strategies), candles
    )


OVERFITTING_PROBABILITY_SQL = f"""
WITH {_SWEEP},
blocks AS (
    SELECT symbol, day, 8 * (row_number() OVER (PARTITION BY symbol ORDER BY day) - 1)
                        // count(*) OVER (PARTITION BY symbol) AS block
    FROM (SELECT DISTINCT symbol, bar_time::DATE AS day FROM candles)),
earnings AS (
    SELECT symbol, strategy_id, block, sum(utility_pips) AS pips
    FROM (SELECT *, entry_time::DATE AS day FROM closed) JOIN blocks USING (symbol, day)
    GROUP BY ALL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT symbol) FROM closed)), strategy_id, 0, 0 FROM runnable),
halves AS (
    SELECT symbol, strategy_id, choice,
           sum(pips * ((choice >> block) & 1)) AS inside, sum(pips) - inside AS outside
    FROM (SELECT *, unnest([bits FOR bits IN range(256) IF bit_count(bits) = 4]) AS choice
          FROM earnings)
    GROUP BY symbol, strategy_id, choice),
winners AS (
    SELECT symbol, rank() OVER (PARTITION BY symbol, choice ORDER BY outside DESC) - 1 AS beaten_by
    FROM halves
    QUALIFY row_number() OVER (PARTITION BY symbol, choice ORDER BY inside DESC, strategy_id) = 1)
SELECT symbol, (count(*) FILTER (2 * beaten_by > (SELECT count(*) FROM runnable)))::INT AS failures,
       avg((2 * beaten_by > (SELECT count(*) FROM runnable))::INT) AS probability
FROM winners GROUP BY symbol
"""


def strategy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of daily profits for each pair of strategies."""
    return robustness.correlate_profits(
        sweeps.compute_sweep_results(*_read_inputs(spark, data_dir))
    )


STRATEGY_CORRELATION_SQL = f"""
WITH {_SWEEP},
daily AS (
    SELECT strategy_id, symbol, entry_time::DATE AS day, sum(utility_pips) AS pips
    FROM closed GROUP BY ALL)
SELECT a.strategy_id AS strategy_a, b.strategy_id AS strategy_b, count(*) AS shared_days,
       CASE WHEN min(a.pips) < max(a.pips) AND min(b.pips) < max(b.pips)
            THEN round(corr(a.pips, b.pips), 6) END AS correlation
FROM daily a JOIN daily b USING (symbol, day)
WHERE a.strategy_id < b.strategy_id GROUP BY ALL
"""


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backtest request and link duplicates to the first equivalent request."""
    tables = read_tables(spark, data_dir, "run_requests", "candles")
    return requests.validate_requests(*tables, Store.temporary(spark))


VALIDATE_RUN_REQUESTS_SQL = f"""
SELECT request_id, verdict,
       CASE WHEN verdict = 'ok' THEN min(request_id) OVER (
           PARTITION BY symbol, start_hour, start_minute, type_order, take_profit, stop_loss,
                        lot_size, from_day, until_day) END AS same_as
FROM (SELECT DISTINCT *,
             CASE WHEN symbol IS NULL OR NOT ({_HAS_PARAMETERS}) THEN 'missing_parameter'
                  WHEN type_order NOT IN ('buy', 'sell') THEN 'bad_side'
                  WHEN abs(lot_size) >= 10 THEN 'bad_lot'
                  WHEN symbol NOT IN (SELECT symbol FROM candles) THEN 'unknown_symbol'
                  ELSE 'ok' END AS verdict
      FROM run_requests)
"""


def requested_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid request using its own symbol, strategy and date range."""
    tables = read_tables(spark, data_dir, "run_requests", "candles")
    return requests.process_pending_requests(*tables, Store.temporary(spark))


REQUESTED_BACKTESTS_SQL = f"""
WITH served AS (
    SELECT DISTINCT * FROM run_requests
    WHERE symbol IS NOT NULL AND {_HAS_PARAMETERS} AND type_order IN ('buy', 'sell')
      AND abs(lot_size) < 10),
opened AS (
    SELECT request_id, {_TRADE}
    FROM served r JOIN candles c ON c.symbol = r.symbol AND {_ON_TIME}
    WHERE (from_day IS NULL OR bar_time::DATE >= from_day)
      AND (until_day IS NULL OR bar_time::DATE <= until_day))
SELECT request_id, count(entry_time) AS entries, count(utility_pips) AS closed_trades,
       count(*) FILTER (utility_pips > 0) AS win_trades,
       count(*) FILTER (utility_pips < 0) AS loss_trades,
       coalesce(sum(utility_pips), 0)::BIGINT AS net_pips
FROM served LEFT JOIN ({sql.trade_exits_sql("opened")}) USING (request_id)
GROUP BY request_id
"""
