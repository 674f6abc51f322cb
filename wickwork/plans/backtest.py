"""Build a strategy's entries, levels, journal and statistics, end to end or stage by stage."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from wickwork.functions.clock import minute_number, seconds_between
from wickwork.operators.candles import BY_SYMBOL, aggregate_minute_candles
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.lines import FILE_KEY
from wickwork.operators.ordered import add_row_numbers
from wickwork.operators.statistics import summarize
from wickwork.operators.trades import (
    filter_closed_trades,
    select_entries_at,
    settle_daily_trades,
    with_bracket,
)
from wickwork.plans.loading import prepare_files
from wickwork.sources.candle_files import read_deliveries
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Publish, Store
from wickwork.strategy import LOT_TYPE, SIDES, Bracket, Strategy


class Backtest(NamedTuple):
    """The four output tables of a run, as read back from the store."""

    entries: DataFrame
    levels: DataFrame
    journal: DataFrame
    statistics: DataFrame


def run_backtest(
    candles: DataFrame,
    strategy: Strategy,
    store: Store,
    *,
    series: Sequence[str] = BY_SYMBOL,
    both_sides: bool = False,
) -> Backtest:
    """Backtest a strategy on every series of `candles`, as both buy and sell if `both_sides`.

    Overwrites the `entries`, `levels`, `journal` and `statistics` tables and registers temp views
    with the same names. If any stage fails, its error propagates and no table changes.
    """
    sides = SIDES if both_sides else [strategy.type_order]
    with store.replacing() as publish:
        result = _publish_backtest(
            publish, candles, strategy, sides, _distinct_series(candles, series)
        )
    return _register_views(result)


def backtest_files(input_dir: str, strategy: Strategy, store: Store) -> Backtest:
    """Backtest a strategy on each file in `input_dir`, treating each as a separate price series.

    Atomically overwrites `file_candles` and `refused_files` along with the run's four tables.
    """
    files = prepare_files(read_deliveries(store.spark, input_dir))
    with store.replacing() as publish:
        publish("refused_files", files.refused)
        candles = publish("file_candles", files.rows.withColumnRenamed("id", "bar_id"))
        accepted_files = files.accepted.select(*FILE_KEY)
        result = _publish_backtest(
            publish, candles, strategy, [strategy.type_order], accepted_files
        )
    return _register_views(result)


def backtest_ticks(ticks: DataFrame, strategy: Strategy, store: Store) -> Backtest:
    """Backtest a strategy on ticks aggregated to minute candles, stored as `feed_candles`."""
    minute_candles = aggregate_minute_candles(ticks).withColumn(
        "bar_id", minute_number("bar_time")
    )
    with store.replacing() as publish:
        candles = publish("feed_candles", minute_candles)
        symbols = _distinct_series(candles, BY_SYMBOL)
        result = _publish_backtest(
            publish, candles, strategy, [strategy.type_order], symbols
        )
    return _register_views(result)


def open_backtest(spark: SparkSession, path: str) -> Backtest:
    """Load the tables of the run stored at `path` and register them as temp views.

    Nothing is computed or written. Raises `FileNotFoundError` if `path` has no completed run.
    """
    store = Store(spark, path)
    return _register_views(
        Backtest(*(store.table(name).read() for name in Backtest._fields))
    )


def store_entries(
    candles: DataFrame, hour: int, minute: int, store: Store
) -> DataFrame:
    """Run stage 1: rebuild only the `entries` table."""
    return store.table("entries").replace(build_entry_table(candles, hour, minute))


def store_levels(brackets: Sequence[Bracket], store: Store) -> DataFrame:
    """Run stage 2: rebuild only the `levels` table, from the stored entries."""
    return store.table("levels").replace(
        build_level_table(store.table("entries").read(), brackets)
    )


def store_journal(candles: DataFrame, store: Store) -> DataFrame:
    """Run stage 3: rebuild only the `journal` table, from the stored entries and levels."""
    entries, levels = (store.table(name).read() for name in ("entries", "levels"))
    series = _series_columns(entries)
    trades = entries.join(
        levels.withColumnRenamed("type", "type_order"), [*series, "id"]
    )
    return store.table("journal").replace(
        _build_journal_table(materialize(trades), candles, series)
    )


def store_statistics(candles: DataFrame, store: Store) -> DataFrame:
    """Run stage 4: rebuild only the `statistics` table, from the stored journal.

    Every series of `candles` gets a row for each side in the stored levels, even without a trade.
    """
    levels, journal = (store.table(name).read() for name in ("levels", "journal"))
    sides = [side for side in SIDES if not levels.filter(col("type") == side).isEmpty()]
    sides = sides or levels.schema["type"].metadata.get("sides", SIDES)
    series_df = _distinct_series(candles, _series_columns(journal))
    return store.table("statistics").replace(
        _build_statistics_table(journal, series_df, sides)
    )


def trace_entries(run: Backtest) -> DataFrame:
    """Join each entry to its levels, its journal row if it closed, and its series' statistics."""
    series = _series_columns(run.entries)
    exits = run.journal.select(
        *series,
        "entry_id",
        "type",
        col("id").alias("journal_id"),
        "exit_time",
        "utility_pips",
    )
    return (
        run.entries.join(run.levels, [*series, "id"])
        .withColumnRenamed("id", "entry_id")
        .join(exits, [*series, "entry_id", "type"], "left")
        .join(broadcast_if_small(run.statistics), [*series, "type"], "left")
    )


def build_entry_table(
    candles: DataFrame, hour: int, minute: int, series: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Return the entries at the given time of day, numbered per series in load order."""
    entries = add_row_numbers(
        select_entries_at(candles, hour, minute, series), series, ["entry_bar_id"]
    )
    return entries.select(*series, "id", "entry_time", "open_price")


def build_level_table(entries: DataFrame, brackets: Sequence[Bracket]) -> DataFrame:
    """Return one row per entry and bracket.

    The sides are recorded in column metadata so they are available even when there are no entries.
    """
    side_metadata = {"sides": [bracket.type_order for bracket in brackets]}
    side = col("type_order").alias("type", metadata=side_metadata)
    return _build_trades(entries, brackets).select(
        *_series_columns(entries), "id", side, "tp_price", "sl_price", "lot_size"
    )


def _publish_backtest(
    publish: Publish,
    candles: DataFrame,
    strategy: Strategy,
    sides: Sequence[str],
    series: DataFrame,
) -> Backtest:
    hour = strategy.start_hour
    minute = strategy.start_minute
    brackets = [replace(strategy.bracket, type_order=side) for side in sides]
    entries = publish(
        "entries", build_entry_table(candles, hour, minute, series.columns)
    )
    levels = publish("levels", build_level_table(entries, brackets))
    trades = _build_trades(entries, brackets)
    journal = publish("journal", _build_journal_table(trades, candles, series.columns))
    statistics = publish("statistics", _build_statistics_table(journal, series, sides))
    return Backtest(entries, levels, journal, statistics)


def _register_views(run: Backtest) -> Backtest:
    for name, table in run._asdict().items():
        table.createOrReplaceTempView(name)
    return run


def _distinct_series(candles: DataFrame, series: Sequence[str]) -> DataFrame:
    return candles.select(*series).distinct()


def _series_columns(table: DataFrame) -> list[str]:
    """Return the series key columns, which precede `id` in a run's tables."""
    return table.columns[: table.columns.index("id")]


def _build_trades(entries: DataFrame, brackets: Sequence[Bracket]) -> DataFrame:
    def apply_bracket(bracket: Bracket) -> DataFrame:
        lot_size = lit(bracket.lot_size).cast(LOT_TYPE)
        return with_bracket(entries, bracket).withColumn("lot_size", lot_size)

    return reduce(DataFrame.unionByName, map(apply_bracket, brackets))


def _build_statistics_table(
    journal: DataFrame, series: DataFrame, sides: Sequence[str]
) -> DataFrame:
    groups = series.withColumn("type", explode(lit(list(sides))))
    return summarize(journal, groups.columns, "id", groups=groups)


def _build_journal_table(
    trades: DataFrame, candles: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return the closed trades, renumbered.

    Each trade stays linked to its original entry, even if an earlier trade never exits.
    """
    trades = trades.withColumnRenamed("id", "entry_id")
    journal = add_row_numbers(
        filter_closed_trades(settle_daily_trades(trades, candles, series)),
        [*series, "type_order"],
        ["entry_id"],
        trades,
    )
    return journal.select(
        *series,
        "id",
        "entry_time",
        col("type_order").alias("type"),
        "lot_size",
        "open_price",
        "tp_price",
        "sl_price",
        "close_price",
        "exit_time",
        seconds_between("entry_time", "exit_time").alias("duration_seconds"),
        col("utility_pips").cast(trades.schema["open_price"].dataType),
        "entry_id",
    )
