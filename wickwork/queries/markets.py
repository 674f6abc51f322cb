"""Queries on market behavior."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import markets
from wickwork.sources.datasets import read_table, read_tables


def market_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select entries at 09:00 in each instrument's market time zone."""
    return markets.select_local_time_entries(
        *read_tables(spark, data_dir, "candles", "instruments"), 9, 0
    )


MARKET_TIME_ENTRIES_SQL = """
WITH instants AS (
    SELECT *, timezone('UTC', bar_time + INTERVAL 4 HOUR) AS if_summer,
           if(timezone('America/New_York', if_summer) = bar_time,
              if_summer, timezone('UTC', bar_time + INTERVAL 5 HOUR)) AS instant
    FROM candles),
zones AS (FROM instruments WHERE market_zone IN (SELECT name FROM pg_timezone_names()))
SELECT bar_id AS entry_bar_id, symbol, coalesce(market_zone, 'America/New_York') AS zone_used,
       bar_time AS entry_time, timezone(zone_used, instant) AS local_time,
       bar_open::DECIMAL(7,2) AS open_price
FROM instants LEFT JOIN zones USING (symbol)
WHERE hour(local_time) = 9 AND minute(local_time) = 0
"""


def range_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's candle ranges by weekday and hour."""
    return markets.compute_range_profile(read_table(spark, data_dir, "candles"))


RANGE_BY_TIME_OF_DAY_SQL = """
SELECT symbol, isodow(bar_time)::INT AS weekday, hour(bar_time)::INT AS hour_of_day,
       count(*) AS candle_count, avg(pips) AS mean_pips,
       list(pips ORDER BY pips)[(count(*) + 1) // 2] AS median_pips, max(pips) AS max_pips
FROM (SELECT *, abs(bar_high - bar_low) AS pips FROM candles) GROUP BY ALL
"""


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candle range quantiles per symbol and year."""
    return markets.estimate_range_quantiles(read_table(spark, data_dir, "candles"))


def approx_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct minutes have a candle or tick, per symbol and year and overall."""
    return markets.estimate_minute_coverage(
        *read_tables(spark, data_dir, "candles", "ticks")
    )


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of per-minute price changes for each pair of symbols."""
    return markets.correlate_price_changes(read_table(spark, data_dir, "candles"))


SYMBOL_CORRELATION_SQL = """
WITH moves AS (
    SELECT symbol, bar_time, arg_max(bar_close - bar_open, bar_id) AS move
    FROM candles GROUP BY ALL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
            THEN round(corr(a.move, b.move), 6) END AS correlation
FROM moves a JOIN moves b USING (bar_time) WHERE a.symbol < b.symbol GROUP BY ALL
"""


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph."""
    return markets.group_correlated_symbols(read_table(spark, data_dir, "candles"))


CORRELATED_SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE linked AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM ({SYMBOL_CORRELATION_SQL}) WHERE shared_minutes >= 20 AND correlation >= 0.5),
connected AS (
    SELECT symbol, symbol AS one FROM candles
    UNION
    SELECT symbol, other FROM connected JOIN linked USING (one))
SELECT symbol, min(one) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.one = symbol) AS links
FROM connected GROUP BY symbol
"""
