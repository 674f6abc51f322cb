"""Queries that run an input table through a streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickwork.queries import shared_sql as sql
from wickwork.sources.candle_files import write_scratch_deliveries
from wickwork.sources.datasets import read_table
from wickwork.sources.store import Store
from wickwork.strategy import MORNING_BUY
from wickwork.streaming import candles, ticks, trades
from wickwork.streaming.feeds import replay_in_order, stream_table
from wickwork.streaming.runner import run_available_now

_ARRIVAL = ("received_at", "tick_id")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every valid file that arrives in a watched directory and return its candles."""
    input_dir = write_scratch_deliveries(read_table(spark, data_dir, "candle_lines"))
    store = Store.temporary(spark)
    run_available_now(candles.ingest_files(input_dir, store))
    return candles.ingested_table(store).read()


STREAM_FILE_INGEST_SQL = f"""
WITH {sql.PREPARED_LINES}
SELECT delivery_id, symbol, id, bar_time, bar_open, bar_high, bar_low, bar_close,
       abs(bar_high - bar_low) AS pips
FROM prepared
"""


def stream_candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed loads and corrections, keeping the latest candle per symbol and minute."""
    store = Store.temporary(spark)
    run_available_now(
        candles.upsert_staged(stream_table(spark, data_dir, "staged_candles"), store)
    )
    return candles.read_latest_candles(store)


STREAM_CANDLE_UPSERT_SQL = f"""
SELECT symbol, bar_time, row_id, bar_open, bar_high, bar_low, bar_close,
       count(*) OVER same_minute AS versions
FROM (SELECT *, {sql.NEW_YORK_TIME_EXPR} AS bar_time FROM staged_candles)
WHERE bar_time IS NOT NULL
WINDOW same_minute AS (PARTITION BY symbol, bar_time)
QUALIFY row_id = max(row_id) OVER same_minute
"""


def stream_candles_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a tick stream into minute candles, dropping ticks more than ten minutes late."""
    store = Store.temporary(spark)
    tick_feed = read_table(spark, data_dir, "ticks")
    replay_in_order(tick_feed, _ARRIVAL, partial(ticks.build_candles, store=store))
    return ticks.read_candles(store).drop("volume")


STREAM_CANDLES_FROM_TICKS_SQL = f"""
SELECT * EXCLUDE (volume) FROM ({sql.tick_candles("received_at <= tick_time + INTERVAL 10 MINUTE")})
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's tick stream, splitting on gaps of more than five minutes."""
    store = Store.temporary(spark)
    tick_feed = read_table(spark, data_dir, "ticks")
    replay_in_order(tick_feed, _ARRIVAL, partial(ticks.track_sessions, store=store))
    return ticks.read_sessions(store)


STREAM_FEED_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, tick_time > lag(tick_time) OVER (PARTITION BY symbol ORDER BY tick_time)
                          + INTERVAL 5 MINUTE AS after_outage
    FROM {sql.USABLE_TICKS})
SELECT symbol, min(tick_time) AS first_time, max(tick_time) AS last_time, count(*) AS tick_count,
       max(price) AS high_price, min(price) AS low_price
FROM (SELECT *,
             count(*) FILTER (after_outage) OVER (PARTITION BY symbol ORDER BY tick_time) AS outages
      FROM marked)
GROUP BY symbol, outages
"""


def stream_backtest_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 09:00 buy strategy on a candle stream and return its open and closed trades."""
    store = Store.temporary(spark)
    job = partial(trades.trade_live, strategy=MORNING_BUY, store=store)
    replay_in_order(read_table(spark, data_dir, "candles"), ["bar_id"], job)
    return trades.read_journal(store)


STREAM_BACKTEST_JOURNAL_SQL = f"""
SELECT entry_bar_id, symbol, entry_time, open_price, exit_time, close_price,
       utility_pips::DECIMAL(7,2) AS utility_pips
FROM ({sql.trade_exits_sql(sql.buy_entries_sql(), same_series="c.symbol = t.symbol AND c.bar_id >= t.entry_bar_id")})
"""


def stream_trade_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trade entries to their levels as the two arrive on separate streams."""
    entries = stream_table(spark, data_dir, "trade_entries")
    levels = stream_table(spark, data_dir, "trade_levels")
    store = Store.temporary(spark)
    run_available_now(trades.pair_entries_with_levels(entries, levels, store))
    return trades.paired_trades_table(store).read()


STREAM_TRADE_PAIRING_SQL = (
    "SELECT * FROM trade_entries JOIN trade_levels USING (trade_id)"
)


def stream_journal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's counts, totals and profit factor as closed trades stream in."""
    store = Store.temporary(spark)
    run_available_now(
        trades.upsert_run_totals(stream_table(spark, data_dir, "past_journals"), store)
    )
    return trades.run_totals_table(store).read()


STREAM_JOURNAL_STATISTICS_SQL = f"""
SELECT run_id, count(*) AS total_trades, count(*) FILTER (booked_pips > 0) AS win_trades,
       count(*) FILTER (booked_pips < 0) AS loss_trades,
       (sum(booked_pips) FILTER (booked_pips > 0))::DECIMAL(18,2) AS pips_gains,
       (-sum(booked_pips) FILTER (booked_pips < 0))::DECIMAL(18,2) AS pips_losses,
       sum(booked_pips)::DECIMAL(18,2) AS pips_utility,
       {sql.half_up_ratio_sql("(100 * pips_gains)::BIGINT", "(100 * pips_losses)::BIGINT")}
           AS profit_factor,
       max(exit_time) AS last_exit_time
FROM past_journals GROUP BY run_id
"""
