"""Streaming jobs that run a strategy live, join trade entries to levels and update run totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.metrics import profit_aggregates, safe_ratio
from wickwork.functions.trading import PIP_TOTAL_TYPE, TRADE_PRICE_TYPE
from wickwork.operators.touch import first_touch_since
from wickwork.operators.trades import (
    filter_closed_trades,
    generate_strategy_trades,
    with_profit,
)
from wickwork.sources.scratch import checkpoint, materialize
from wickwork.sources.store import Store, Table
from wickwork.strategy import Strategy
from wickwork.streaming.runner import for_each_batch


def trade_live(
    candles: DataFrame, strategy: Strategy, store: Store
) -> DataStreamWriter:
    """Run a strategy on candles arriving in `bar_id` order; read its trades with `read_journal`.

    Unlike in a backtest, a trade is never closed by a candle that arrived before its entry. Open
    trades are stored in a table rather than in per-symbol state on a single task, so a skewed
    symbol is distributed across the cluster. A batch that is out of order for any symbol fails the
    stream before anything is written.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        open_table = store.table("live_open_trades")
        progress_table = store.table("live_last_ids")
        if progress_table.has_label(label):
            return
        high_water_marks_df = _get_high_water_marks(batch_df, progress_table)
        trades_df = generate_strategy_trades(batch_df, strategy)
        if open_table.exists():
            trades_df = trades_df.unionByName(open_table.read())
        exits_df = first_touch_since(
            checkpoint(trades_df), batch_df, since="entry_bar_id"
        )
        results_df = checkpoint(with_profit(exits_df))
        store.table("live_closed_trades").append(
            filter_closed_trades(results_df), label=label
        )
        open_table.replace(
            results_df.filter(isnull("exit_time")).select(trades_df.columns),
            label=label,
        )
        progress_table.replace(high_water_marks_df, label=label)

    return for_each_batch(candles, store, "live", process_batch)


def _get_high_water_marks(batch_df: DataFrame, progress_table: Table) -> DataFrame:
    """Return each symbol's highest `bar_id` after this batch.

    Raise `ValueError` if any `bar_id` is at or below its symbol's previous high-water mark.
    """
    bounds_df = batch_df.groupBy("symbol").agg(
        F.min("bar_id").alias("first"), F.max("bar_id").alias("last")
    )
    if not progress_table.exists():
        return bounds_df.select("symbol", col("last").alias("bar_id"))
    joined_df = checkpoint(bounds_df.join(progress_table.read(), "symbol", "full"))
    if violation := joined_df.filter(col("first") <= col("bar_id")).first():
        raise ValueError(
            f"{violation.symbol} goes back from bar_id {violation.bar_id} to {violation.first}"
        )
    return joined_df.select("symbol", greatest("last", "bar_id").alias("bar_id"))


def read_journal(store: Store) -> DataFrame:
    """Return all `trade_live` trades. Open trades have a null exit time, close price and profit."""
    # A batch writes its closed trades first, so a trade can briefly appear in both tables.
    open_df = store.table("live_open_trades").read()
    closed_df = store.table("live_closed_trades").read()
    still_open_df = open_df.join(closed_df, ["symbol", "entry_bar_id"], "left_anti")
    return closed_df.unionByName(still_open_df, allowMissingColumns=True).select(
        "entry_bar_id",
        "symbol",
        "entry_time",
        "open_price",
        "exit_time",
        col("close_price").cast(TRADE_PRICE_TYPE),
        col("utility_pips").cast(TRADE_PRICE_TYPE),
    )


def paired_trades_table(store: Store) -> Table:
    """Return the table of trades matched by `pair_entries_with_levels`."""
    return store.table("paired_trades")


def pair_entries_with_levels(
    entries_df: DataFrame, levels_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each trade to `paired_trades` once both its entry and its levels have arrived.

    Either side may be arbitrarily late, and a stream-stream join without a watermark would keep
    every row in state indefinitely. The `waiting_halves` table buffers only unmatched rows.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("trade_id", struct(*df.drop("trade_id").columns).alias(name))

    def join_batch(batch_df: DataFrame, label: str) -> None:
        unmatched_table = store.table("waiting_halves")
        if unmatched_table.exists():
            batch_df = batch_df.unionByName(unmatched_table.read())
        join_sides = [
            batch_df.select("trade_id", name).dropna() for name in ("entry", "levels")
        ]
        trades_df = materialize(join_sides[0].join(join_sides[1], "trade_id", "full"))
        is_matched = isnotnull("entry") & isnotnull("levels")
        matched_df = trades_df.filter(is_matched).select(
            "trade_id", "entry.*", "levels.*"
        )
        paired_trades_table(store).append(matched_df, label=label)
        unmatched_table.replace(trades_df.filter(~is_matched), label=label)

    combined_df = pack_as_struct(entries_df, "entry").unionByName(
        pack_as_struct(levels_df, "levels"), allowMissingColumns=True
    )
    return for_each_batch(combined_df, store, "pairing", join_batch)


def run_totals_table(store: Store) -> Table:
    """Return the table of current totals per run, maintained by `upsert_run_totals`."""
    return store.table("run_totals", key=["run_id"])


def upsert_run_totals(journal_df: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the counts, exact sums and profit factor of each changed run into `run_totals`."""
    sum_cols = ("pips_gains", "pips_losses", "pips_utility")
    totals_df = (
        journal_df.groupBy("run_id")
        .agg(
            *profit_aggregates(col("booked_pips")),
            F.max("exit_time").alias("last_exit_time"),
        )
        .select(
            "run_id",
            "total_trades",
            "win_trades",
            "loss_trades",
            *(col(name).cast(PIP_TOTAL_TYPE) for name in sum_cols),
            safe_ratio(col("pips_gains"), col("pips_losses")).alias("profit_factor"),
            "last_exit_time",
        )
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # Evaluating the batch commits the aggregation state, so it must run even on a retry.
        run_totals_table(store).upsert(checkpoint(batch_df), label=label)

    return for_each_batch(totals_df, store, "run_totals", upsert_batch).outputMode(
        "update"
    )
