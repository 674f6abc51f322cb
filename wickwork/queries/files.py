"""Queries on raw candle files, whose lines are stored in the `candle_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickwork.functions.trading import TRADE_PRICE_TYPE
from wickwork.operators.lines import FILE_KEY, validate_lines, build_file_report
from wickwork.operators.trades import compute_strategy_results
from wickwork.plans.backtest import backtest_files
from wickwork.plans.loading import (
    load_files,
    quarantine_lines,
    rebuild_history,
    reload_symbols,
)
from wickwork.queries import shared_sql as sql
from wickwork.sources.candle_files import read_deliveries, write_scratch_deliveries
from wickwork.sources.datasets import read_table
from wickwork.sources.store import Store
from wickwork.strategy import MORNING_BUY


def load_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, numbered rows from every CSV file whose lines all pass validation."""
    input_dir = write_scratch_deliveries(read_table(spark, data_dir, "candle_lines"))
    return load_files(read_deliveries(spark, input_dir), Store.temporary(spark)).rows


LOAD_CANDLE_FILES_SQL = f"""
WITH {sql.CHECKED_LINES}
SELECT delivery_id, symbol, id, date_text, hour_text,
       bar_open, bar_high, bar_low, bar_close, delete_flag
FROM lines
QUALIFY count(reason) OVER (PARTITION BY delivery_id, symbol) = 0
"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and row counts of each delivered file."""
    return build_file_report(
        validate_lines(read_table(spark, data_dir, "candle_lines"))
    )


LOAD_REPORT_SQL = f"""
WITH {sql.CHECKED_LINES}
SELECT delivery_id, symbol, if(count(reason) = 0, 'done', 'error') AS status,
       count(*) AS line_count, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(count(reason) = 0, count(*), 0) AS rows_loaded
FROM lines GROUP BY delivery_id, symbol
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that fails validation, with its rejection reason."""
    return quarantine_lines(
        read_table(spark, data_dir, "candle_lines"), Store.temporary(spark)
    )


QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.CHECKED_LINES}
SELECT delivery_id, symbol, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL
"""


def reload_keeps_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's stored data after all reloads; failed reloads leave it unchanged."""
    return reload_symbols(
        read_table(spark, data_dir, "candle_lines"), Store.temporary(spark)
    )


RELOAD_KEEPS_LAST_GOOD_SQL = f"""
WITH {sql.CHECKED_LINES},
files AS (
    SELECT symbol, delivery_id AS file_id, count(*) AS line_count, sum(bar_close) AS closes,
           max(if(count(reason) = 0, delivery_id, NULL)) OVER (PARTITION BY symbol) AS held_id
    FROM lines GROUP BY symbol, delivery_id)
SELECT symbol, held_id AS delivery_id,
       coalesce(max(line_count) FILTER (file_id = held_id), 0) AS stored_rows,
       (max(closes) FILTER (file_id = held_id))::DECIMAL(18,2) AS close_sum,
       count(*) FILTER (held_id IS NULL OR file_id > held_id) AS failed_since
FROM files GROUP BY symbol, held_id
"""

_FILE_RESULT = (
    *FILE_KEY,
    "total_trades",
    "win_trades",
    "loss_trades",
    "pips_utility",
    "max_pips_utility",
    "min_pips_utility",
)


def files_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 09:00 buy strategy on each valid raw CSV file and return its statistics."""
    input_dir = write_scratch_deliveries(read_table(spark, data_dir, "candle_lines"))
    result = backtest_files(input_dir, MORNING_BUY, Store.temporary(spark))
    return result.statistics.select(*_FILE_RESULT)


_FILE = ", ".join(FILE_KEY)
_SAME_FILE = "c.symbol = t.symbol AND c.delivery_id = t.delivery_id"

FILES_TO_STATISTICS_SQL = f"""
WITH {sql.PREPARED_LINES},
trades AS ({sql.trade_exits_sql(sql.buy_entries_sql("prepared", series=_FILE), "prepared", _SAME_FILE)}),
closed AS (FROM trades WHERE exit_time IS NOT NULL)
SELECT {", ".join(_FILE_RESULT)}
FROM ({sql.statistics("closed", f"SELECT DISTINCT {_FILE} FROM prepared", _FILE, "entry_bar_id")})
"""


def joined_history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 09:00 buy strategy on each symbol's merged history, so trades can span files."""
    input_dir = write_scratch_deliveries(read_table(spark, data_dir, "candle_lines"))
    history = rebuild_history(
        read_deliveries(spark, input_dir), Store.temporary(spark)
    ).rows
    return compute_strategy_results(history, MORNING_BUY, keep=["delivery_id"]).select(
        "symbol",
        col("entry_bar_id").alias("id"),
        "delivery_id",
        "entry_time",
        "open_price",
        col("exit_bar_id").alias("exit_id"),
        "exit_time",
        col("utility_pips").cast(TRADE_PRICE_TYPE),
    )


_FROM_ITSELF_ON = "c.symbol = t.symbol AND c.bar_id >= t.entry_bar_id"

JOINED_HISTORY_BACKTEST_SQL = f"""
WITH {sql.PREPARED_LINES},
newest AS (
    FROM (SELECT *, try_strptime(date_text || ' ' || hour_text, '%Y.%m.%d %H:%M') AS file_time
          FROM prepared)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, file_time ORDER BY delivery_id DESC, line_no DESC) = 1),
history AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY symbol ORDER BY file_time) AS bar_id)
    FROM newest)
SELECT symbol, entry_bar_id AS id, delivery_id, entry_time, open_price, exit_bar_id AS exit_id,
       exit_time, utility_pips::DECIMAL(7,2) AS utility_pips
FROM ({sql.trade_exits_sql(sql.buy_entries_sql("history", series=_FILE), "history", _FROM_ITSELF_ON)})
"""
