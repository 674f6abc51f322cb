"""Queries that build, transform and validate the candle history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.candles import aggregate_minute_candles
from wickwork.plans import export, history, indicators, quality, staging
from wickwork.queries import shared_sql as sql
from wickwork.sources.datasets import read_table, read_tables
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.store import Store

_PRICES = "bar_open, bar_high, bar_low, bar_close"

_NEWEST_MINUTES = """
minutes AS (
    FROM (SELECT * REPLACE (date_trunc('minute', bar_time) AS bar_time) FROM candles)
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_time))"""

_STEPS = f"""
{_NEWEST_MINUTES},
steps AS (
    SELECT *, lead(bar_time) OVER by_time AS next_time, lead(bar_open) OVER by_time AS next_open,
           date_diff('minute', bar_time, next_time) - 1 AS missing
    FROM minutes WINDOW by_time AS (PARTITION BY symbol ORDER BY bar_time))"""


def transform_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid staged load to candles with a New York timestamp and a price range."""
    staged = read_table(spark, data_dir, "staged_candles")
    return staging.prepare_staged(staged, Store.temporary(spark))


TRANSFORM_CANDLES_SQL = f"""
WITH {sql.ACCEPTED_LOADS}
SELECT row_id, symbol, bar_time, {_PRICES}, abs(bar_high - bar_low) AS pips FROM accepted
"""


def merge_staged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected minute candles and return the merged history."""
    candles, staged = read_tables(spark, data_dir, "candles", "staged_candles")
    store = Store.temporary(spark)
    staging.initialize_history(candles, store)
    return staging.merge_into_history(staged, store)


MERGE_STAGED_CANDLES_SQL = f"""
WITH {sql.ACCEPTED_LOADS}
SELECT bar_id, symbol, bar_time, {_PRICES}, 'kept' AS action
FROM candles ANTI JOIN newest USING (symbol, bar_time)
UNION ALL
SELECT bar_id, symbol, bar_time, {_PRICES}, 'updated'
FROM (SELECT bar_id, symbol, bar_time FROM candles) JOIN newest USING (symbol, bar_time)
UNION ALL
SELECT (SELECT coalesce(max(bar_id), 0) FROM candles) + row_number() OVER (ORDER BY row_id),
       symbol, bar_time, {_PRICES}, 'inserted'
FROM newest ANTI JOIN candles USING (symbol, bar_time)
"""


def clustered_candle_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all candles to a store clustered by time and read back the year 2023."""
    store = Store.temporary(spark)
    history.write_clustered(read_table(spark, data_dir, "candles"), store)
    return history.read_clustered(store, datetime(2023, 1, 1), datetime(2024, 1, 1))


CLUSTERED_CANDLE_STORE_SQL = f"""
SELECT bar_id, symbol, bar_time, (60 * hour(bar_time) + minute(bar_time))::INT AS minute_of_day,
       {_PRICES}
FROM candles WHERE year(bar_time) = 2023
"""


def candles_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw ticks into one-minute candles."""
    candles = aggregate_minute_candles(read_table(spark, data_dir, "ticks"))
    return Store.temporary(spark).table("candles").replace(candles)


CANDLES_FROM_TICKS_SQL = sql.tick_candles()


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles to five-minute, hourly and daily timeframes."""
    return history.resample(
        read_table(spark, data_dir, "candles"), Store.temporary(spark)
    )


RESAMPLE_CANDLES_SQL = """
SELECT symbol, timeframe, time_bucket(to_minutes(length), bar_time) AS period_start,
       first(bar_open ORDER BY bar_time, bar_id) AS bar_open,
       max(bar_high) AS bar_high, min(bar_low) AS bar_low,
       last(bar_close ORDER BY bar_time, bar_id) AS bar_close, count(*) AS candle_count
FROM (SELECT *, unnest(['5m', '1h', '1d']) AS timeframe, unnest([5, 60, 1440]) AS length
      FROM candles)
GROUP BY ALL
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every gap in each minute series, with its length and the price jump across it."""
    return history.find_gaps(read_table(spark, data_dir, "candles"))


SERIES_GAPS_SQL = f"""
WITH {_STEPS}
SELECT symbol, bar_time AS before_time, next_time AS after_time, missing AS missing_minutes,
       6 IN [isodow(day) FOR day IN generate_series((bar_time + INTERVAL 1 MINUTE)::DATE,
             (next_time - INTERVAL 1 MINUTE)::DATE, INTERVAL 1 DAY)] AS over_weekend,
       next_open - bar_close AS jump_pips
FROM steps WHERE missing > 0
"""


def clean_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one candle per minute in time order and fill gaps of up to five minutes."""
    return history.deduplicate_and_fill_gaps(
        read_table(spark, data_dir, "candles"), Store.temporary(spark)
    )


CLEAN_MINUTE_SERIES_SQL = f"""
WITH {_STEPS},
series AS (
    SELECT symbol, bar_time, {_PRICES}, false AS filled FROM minutes
    UNION ALL
    SELECT symbol, bar_time + to_minutes(unnest(generate_series(1, missing))),
           bar_close, bar_close, bar_close, bar_close, true
    FROM steps WHERE missing BETWEEN 1 AND 5)
SELECT symbol, bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS id,
       {_PRICES}, filled
FROM series
"""


def candle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each symbol's history that can distort a backtest."""
    return quality.build_quality_report(read_table(spark, data_dir, "candles"))


CANDLE_QUALITY_REPORT_SQL = f"""
SELECT symbol, count(*) AS candle_count, min(bar_time) AS first_time, max(bar_time) AS last_time,
       count(*) - count(DISTINCT bar_time) AS repeated,
       count(DISTINCT bar_time) FILTER (variants > 1) AS conflicting_times,
       count(*) FILTER (bar_time < latest_before) AS out_of_order,
       count(*) FILTER (bar_high < greatest(bar_open, bar_low, bar_close)
                        OR bar_low > least(bar_open, bar_high, bar_close)) AS inconsistent,
       count(*) FILTER (least({_PRICES}) <= 0) AS non_positive
FROM (SELECT *, count(DISTINCT [{_PRICES}]) OVER (PARTITION BY symbol, bar_time) AS variants,
             max(bar_time) OVER (PARTITION BY symbol ORDER BY bar_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM candles)
GROUP BY symbol
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier closes more than 5% from the median of a centered 11-candle window."""
    return quality.find_spikes(read_table(spark, data_dir, "candles"))


PRICE_SPIKES_SQL = """
SELECT bar_id, symbol, bar_time, bar_close, closes[(len(closes) + 1) // 2] AS median_close
FROM (SELECT *, list_sort(list(bar_close) OVER (PARTITION BY symbol ORDER BY bar_time, bar_id
                                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS closes
      FROM candles)
WHERE abs(bar_close - median_close) * 20 > abs(median_close)
"""


def tick_candle_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded minutes whose stored candle is missing or does not cover the tick price range."""
    return quality.reconcile_ticks(*read_tables(spark, data_dir, "ticks", "candles"))


TICK_CANDLE_MISMATCHES_SQL = f"""
WITH {_NEWEST_MINUTES}
SELECT symbol, bar_time, if(bar_id IS NULL, 'no_candle', 'outside_range') AS problem, bar_id,
       tick_count, t.bar_high AS tick_high, t.bar_low AS tick_low
FROM ({sql.tick_candles()}) t LEFT JOIN minutes m USING (symbol, bar_time)
WHERE bar_id IS NULL OR t.bar_high > m.bar_high OR t.bar_low < m.bar_low
"""


def export_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as yearly CSV files in the loader's format and read back their lines."""
    output_dir = new_scratch_path(spark, "export")
    export.export_history(read_table(spark, data_dir, "candles"), output_dir)
    return export.read_exported_lines(spark, output_dir)


# A New York time is in DST if it round-trips through UTC at an offset of UTC-4.
# The files use a fixed UTC-5 offset, so they are an hour behind New York during DST.
EXPORT_CANDLE_FILES_SQL = f"""
WITH timed AS (
    SELECT *, timezone('America/New_York', timezone('UTC', bar_time + INTERVAL 4 HOUR)) = bar_time
                  AS in_summer
    FROM candles)
SELECT symbol, year(bar_time)::INTEGER AS bar_year,
       row_number() OVER (PARTITION BY symbol, bar_year ORDER BY bar_id) AS line_no,
       concat_ws(',', strftime(bar_time - to_hours(in_summer::INTEGER), '%Y.%m.%d,%H:%M'),
                 {_PRICES}, 0) AS line_text
FROM timed
"""


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 200-period EMA and the 14-period ATR and RSI for each minute candle."""
    candles = read_table(spark, data_dir, "candles")
    return indicators.store_indicators(candles, Store.temporary(spark))


CANDLE_INDICATORS_SQL = f"""
WITH RECURSIVE {sql.NUMBERED_MINUTES},
steps AS MATERIALIZED (
    SELECT *, lag(bar_close) OVER (PARTITION BY symbol ORDER BY n) AS previous,
           (bar_close - previous)::DOUBLE AS change,
           greatest(abs(bar_high - bar_low), abs(bar_high - previous),
                    abs(bar_low - previous))::DOUBLE AS true_range
    FROM minutes),
smoothed AS (
    SELECT symbol, n, bar_close::DOUBLE AS ema, true_range AS atr,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.symbol, s.n, (2 * bar_close::DOUBLE + 199 * ema) / 201, (true_range + 13 * atr) / 14,
           coalesce((greatest(change, 0) + 13 * gain) / 14, greatest(change, 0)),
           coalesce((greatest(-change, 0) + 13 * loss) / 14, greatest(-change, 0))
    FROM smoothed p JOIN steps s ON s.symbol = p.symbol AND s.n = p.n + 1)
SELECT bar_id, symbol, bar_time, ema, atr,
       if(gain + loss >= 1e-9, 100 * gain / (gain + loss), NULL) AS rsi
FROM smoothed JOIN steps USING (symbol, n)
"""
