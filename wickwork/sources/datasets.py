"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

PRICE_FIELDS = "bar_open decimal(6,2), bar_high decimal(6,2), bar_low decimal(6,2), bar_close decimal(6,2)"
_LEVELS = "tp_price decimal(7,2), sl_price decimal(7,2)"
_ORDER = "type_order string, lot_size decimal(3,2)"
_RULE = "start_hour int, start_minute int, type_order string, take_profit int, stop_loss int"

SCHEMAS = {
    "candles": f"bar_id bigint, symbol string, bar_time timestamp_ntz, {PRICE_FIELDS}",
    "candle_lines": "delivery_id bigint, symbol string, line_no bigint, line_text string",
    "staged_candles": (
        "row_id bigint, load_id bigint, symbol string, date_text string, hour_text string, "
        f"{PRICE_FIELDS}, delete_flag boolean"
    ),
    "ticks": (
        "tick_id bigint, symbol string, tick_time timestamp_ntz, price decimal(6,2), "
        "quantity int, received_at timestamp_ntz"
    ),
    "trade_entries": (
        "trade_id bigint, symbol string, entry_time timestamp_ntz, open_price decimal(7,2)"
    ),
    "trade_levels": f"trade_id bigint, {_LEVELS}, {_ORDER}",
    "trade_closings": (
        f"trade_id bigint, entry_time timestamp_ntz, {_ORDER}, open_price decimal(7,2), "
        f"{_LEVELS}, close_price decimal(7,2), exit_time timestamp_ntz"
    ),
    "past_journals": (
        f"run_id bigint, trade_no bigint, symbol string, entry_time timestamp_ntz, {_ORDER}, "
        f"open_price decimal(7,2), {_LEVELS}, close_price decimal(7,2), exit_time timestamp_ntz, "
        "booked_pips decimal(7,2)"
    ),
    "run_requests": (
        f"request_id bigint, symbol string, {_RULE}, lot_size decimal(5,2), from_day date, "
        "until_day date, submitted_at timestamp_ntz, remark string"
    ),
    "strategies": f"strategy_id bigint, {_RULE}, lot_size decimal(3,2)",
    "instruments": (
        "symbol string, title string, asset_class string, market_zone string, "
        "spread decimal(6,2), contract_size int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
