"""Validate and load staged rows, which are typed but still have raw date and hour strings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wickwork.functions.clock import parse_market_time, is_valid_file_time
from wickwork.functions.trading import PRICE_COLUMNS, TRADE_PRICE_TYPE, candle_range
from wickwork.operators.candles import MINUTE_KEY
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.ordered import add_row_numbers
from wickwork.operators.trades import compute_strategy_results
from wickwork.sources.scratch import checkpoint, materialize
from wickwork.sources.store import Store, Table
from wickwork.strategy import Strategy

_HISTORY_COLUMNS = ("bar_id", *MINUTE_KEY, *PRICE_COLUMNS, "action")


class ValidatedLoads(NamedTuple):
    """Rows from accepted loads with a parsed `bar_time`, and one summary row per rejected load."""

    rows: DataFrame
    refused: DataFrame


def validate_loads(staged: DataFrame) -> ValidatedLoads:
    """Convert staged timestamps to market time, rejecting any load with an invalid timestamp."""
    rejected = checkpoint(
        staged.filter(~is_valid_file_time("date_text", "hour_text"))
        .groupBy("load_id")
        .agg(
            count("*").alias("unreadable_rows"),
            F.min("row_id").alias("first_unreadable_row"),
        )
    )
    accepted = staged.join(broadcast_if_small(rejected), "load_id", "left_anti")
    parsed = accepted.withColumn(
        "bar_time", parse_market_time("date_text", "hour_text")
    )
    return ValidatedLoads(parsed, rejected)


def prepare_staged(staged: DataFrame, store: Store) -> DataFrame:
    """Validate staged rows and overwrite the `prepared_candles` and `refused_loads` tables.

    The staged rows are never modified, so a rerun cannot apply the time conversion twice.
    """
    loads = validate_loads(staged)
    prepared = loads.rows.select(
        "row_id", *MINUTE_KEY, *PRICE_COLUMNS, candle_range().alias("pips")
    )
    with store.replacing() as publish:
        publish("refused_loads", loads.refused)
        return publish("prepared_candles", prepared)


def history_table(store: Store) -> Table:
    """Return the candle history table. `action` records the last operation on each candle."""
    return store.table("candle_history", key=["bar_id", "symbol"])


def initialize_history(candles: DataFrame, store: Store) -> None:
    """Overwrite the history table with `candles`."""
    initial_history = candles.withColumn("action", lit("kept"))
    history_table(store).replace(initial_history.select(*_HISTORY_COLUMNS))


def merge_into_history(staged: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest staged row per symbol and minute, and return the updated history.

    A staged row updates the prices of every matching candle, or is inserted with the next available
    id. Only affected candles are written. The merge is atomic and idempotent: an interrupted run
    leaves the history unchanged, and a rerun changes no ids or prices.
    """
    table = history_table(store)
    history = table.read()
    loads = validate_loads(staged)
    store.table("refused_loads").replace(loads.refused)

    is_new = isnull("bar_id")
    changes = materialize(
        _get_latest_rows(loads.rows)
        .join(history.select("bar_id", *MINUTE_KEY), list(MINUTE_KEY), "left")
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    max_bar_id = history.agg(F.max("bar_id")).first()[0] or 0
    inserts = add_row_numbers(
        changes.filter(is_new), ["action"], ["row_id"]
    ).withColumn("bar_id", col("id") + max_bar_id)
    table.upsert(
        changes.filter(~is_new)
        .unionByName(inserts.drop("id"))
        .select(*_HISTORY_COLUMNS)
    )
    return table.read()


def find_restated_trades(
    candles: DataFrame, staged: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return trades whose exit candle or profit would change if staged prices were applied."""
    corrections = _get_latest_rows(validate_loads(staged).rows).select(
        *MINUTE_KEY, struct(*PRICE_COLUMNS).alias("correction")
    )
    corrected = materialize(
        candles.join(corrections, list(MINUTE_KEY), "left")
        .withColumns(
            {name: coalesce(col("correction")[name], name) for name in PRICE_COLUMNS}
        )
        .drop("correction")
    )
    candle_versions = candles.withColumn("is_new", lit(False)).unionByName(
        corrected.withColumn("is_new", lit(True))
    )
    results = compute_strategy_results(
        candle_versions, strategy, series=["symbol", "is_new"]
    )

    is_new = col("is_new")
    exit_id = col("exit_bar_id")
    pips = col("utility_pips").cast(TRADE_PRICE_TYPE)
    same_exit = col("old_exit_bar_id").eqNullSafe(col("new_exit_bar_id"))
    same_profit = col("old_pips").eqNullSafe(col("new_pips"))
    return (
        results.groupBy("entry_bar_id", "symbol")
        .agg(
            F.max(when(~is_new, exit_id)).alias("old_exit_bar_id"),
            F.max(when(is_new, exit_id)).alias("new_exit_bar_id"),
            F.max(when(~is_new, pips)).alias("old_pips"),
            F.max(when(is_new, pips)).alias("new_pips"),
        )
        .filter(~(same_exit & same_profit))
    )


def _get_latest_rows(df: DataFrame) -> DataFrame:
    latest_prices = [max_by(name, "row_id").alias(name) for name in PRICE_COLUMNS]
    return df.groupBy(*MINUTE_KEY).agg(F.max("row_id").alias("row_id"), *latest_prices)
