"""Parameter sweeps: backtest a table of strategies on every symbol in one pass over the candles."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from wickwork.functions.clock import is_at_minute
from wickwork.functions.metrics import outcome_aggregates
from wickwork.functions.trading import any_null, bracket_prices, reached_both_levels
from wickwork.operators.joins import (
    broadcast_if_small,
    materialize_lookup,
    cross_join_keys,
)
from wickwork.operators.ordered import add_row_numbers
from wickwork.operators.statistics import summarize
from wickwork.operators.trades import (
    candles_to_entries,
    filter_closed_trades,
    settle_trades,
)
from wickwork.sources.scratch import checkpoint
from wickwork.sources.store import Store
from wickwork.strategy import LOT_LIMIT, PARAMETER_NAMES, RULE_PARAMETER_NAMES, SIDES

RUN_KEY = ("strategy_id", "symbol")

_VERSION_KEY = ["strategy_id", "rule"]


def parameter_error() -> Column:
    """Return the validation error for a row of strategy parameters, or null if it is valid."""
    return (
        when(any_null(PARAMETER_NAMES), "missing_parameter")
        .when(~col("type_order").isin(*SIDES), "bad_side")
        .when(F.abs("lot_size") >= LOT_LIMIT, "bad_lot")
    )


def filter_valid_strategies(strategies: DataFrame) -> DataFrame:
    """Return strategies whose parameters are all present and valid."""
    return strategies.filter(parameter_error().isNull())


def generate_sweep_trades(strategies: DataFrame, candles: DataFrame) -> DataFrame:
    """Generate trades with take-profit and stop-loss levels for each valid strategy."""
    rules = broadcast_if_small(
        filter_valid_strategies(strategies).select("strategy_id", *RULE_PARAMETER_NAMES)
    )
    return (
        candles_to_entries(candles)
        .join(rules, is_at_minute("entry_time", col("start_hour"), col("start_minute")))
        .withColumns(bracket_prices(col("take_profit"), col("stop_loss")))
        .drop("start_hour", "start_minute", "take_profit", "stop_loss")
    )


def compute_sweep_results(strategies: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the closed trades of every valid strategy, with their exits and profits."""
    return filter_closed_trades(
        settle_trades(generate_sweep_trades(strategies, candles), candles)
    )


def update_journals(
    strategies: DataFrame,
    candles: DataFrame,
    store: Store,
    strategies_per_step: int = 1000,
) -> DataFrame:
    """Incrementally update the `sweep_journals` table and return the journals for `strategies`.

    Strategies run in batches, and an interrupted sweep resumes after the last completed batch. A
    strategy is recomputed if its rule or any candle has changed since its last run.
    """
    _report_skipped(strategies, store)
    finished = store.table("finished_strategies", key=["strategy_id"])
    requested = _with_rule_version(filter_valid_strategies(strategies))
    history_hash = _hash_history(candles)
    while True:
        pending = requested
        if finished.exists():
            up_to_date = finished.read().filter(col("history") == history_hash)
            pending = requested.join(up_to_date, _VERSION_KEY, "left_anti")
        batch = checkpoint(pending.orderBy("strategy_id").limit(strategies_per_step))
        batch_size = batch.count()
        if batch_size or not finished.exists():
            _replace_journals(batch, candles, history_hash, store)
        if batch_size < strategies_per_step:
            return read_journals(strategies, store)


def replace_journals(strategies: DataFrame, candles: DataFrame, store: Store) -> None:
    """Run `strategies` and replace their stored journals without rewriting other journals.

    New journals become visible once their `attempt` is committed to `finished_strategies`. The
    commit also supersedes the old rows of any strategy that no longer has trades.
    """
    _replace_journals(strategies, candles, _hash_history(candles), store)


def read_journals(strategies: DataFrame, store: Store) -> DataFrame:
    """Read the stored journals for the `strategies` that have been run with their current rule."""
    finished = store.table("finished_strategies", key=["strategy_id"]).read()
    current_attempts = materialize_lookup(
        finished.join(
            _with_rule_version(filter_valid_strategies(strategies)),
            _VERSION_KEY,
            "left_semi",
        )
    )
    journals = store.table("sweep_journals").read()
    return journals.join(
        current_attempts, ["strategy_id", "attempt"], "left_semi"
    ).drop("attempt")


def store_statistics(
    strategies: DataFrame, candles: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the `sweep_statistics` table with one row per valid strategy and symbol."""
    _report_skipped(strategies, store)
    trades = generate_sweep_trades(strategies, candles)
    symbols = candles.select("symbol").distinct()
    runs = cross_join_keys(
        symbols, filter_valid_strategies(strategies).select("strategy_id")
    )
    statistics = summarize(
        filter_closed_trades(settle_trades(trades, candles)),
        RUN_KEY,
        "entry_bar_id",
        groups=runs,
        sized_like=trades,
    )
    return store.table("sweep_statistics").replace(statistics)


def rank_strategies(results: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most profitable strategies per symbol, breaking ties by lowest id.

    `results` is the output of `compute_sweep_results`.
    """
    metric_names = ("closed_trades", "win_trades", "net_pips")
    profit_window = Window.partitionBy("symbol").orderBy(
        desc("net_pips"), "strategy_id"
    )
    return (
        results.groupBy(*RUN_KEY)
        .agg(*outcome_aggregates(*metric_names))
        .select(
            "symbol",
            row_number().over(profit_window).alias("place"),
            "strategy_id",
            *metric_names,
        )
        .filter(col("place") <= top_n)
    )


def compute_ambiguity_bounds(results: DataFrame) -> DataFrame:
    """Compute best- and worst-case profit per strategy from `compute_sweep_results` output.

    A trade is ambiguous when one candle hits both levels, as their order is unknown. The backtest
    assumes the upper level was hit first, which favours buys and penalises sells. The bounds treat
    all ambiguous trades as wins or as losses, respectively.
    """
    is_ambiguous = reached_both_levels()
    gain = F.abs(col("tp_price") - col("open_price"))
    loss = F.abs(col("sl_price") - col("open_price"))

    def sum_net_pips(ambiguous_pips: Column) -> Column:
        return F.sum(
            when(is_ambiguous, ambiguous_pips)
            .otherwise(col("utility_pips"))
            .cast("long")
        )

    return results.groupBy("strategy_id").agg(
        *outcome_aggregates("closed_trades"),
        count_if(is_ambiguous).alias("ambiguous_trades"),
        *outcome_aggregates("net_pips"),
        sum_net_pips(gain).alias("best_pips"),
        sum_net_pips(-loss).alias("worst_pips"),
    )


def _replace_journals(
    strategies: DataFrame, candles: DataFrame, history_hash: str, store: Store
) -> None:
    attempt_id = lit(uuid4().hex).alias("attempt")
    store.table("sweep_journals").append(
        _build_journals(strategies, candles).select("*", attempt_id)
    )
    store.table("finished_strategies", key=["strategy_id"]).upsert(
        _with_rule_version(filter_valid_strategies(strategies)).select(
            *_VERSION_KEY, lit(history_hash).alias("history"), attempt_id
        )
    )


def _hash_history(candles: DataFrame) -> str:
    """Hash the candle columns that journals depend on, independent of row order or partitioning."""
    row_hash = xxhash64(
        "symbol", "bar_id", "bar_time", "bar_open", "bar_high", "bar_low"
    )
    return candles.agg(concat_ws(":", count("*"), bit_xor(row_hash))).first()[0]


def _with_rule_version(strategies: DataFrame) -> DataFrame:
    return strategies.withColumn("rule", concat_ws(" ", *RULE_PARAMETER_NAMES))


def _report_skipped(strategies: DataFrame, store: Store) -> None:
    skipped = strategies.withColumn("reason", parameter_error()).filter(
        isnotnull("reason")
    )
    store.table("skipped_strategies").replace(skipped)


def _build_journals(strategies: DataFrame, candles: DataFrame) -> DataFrame:
    trades = generate_sweep_trades(strategies, candles)
    return add_row_numbers(
        filter_closed_trades(settle_trades(trades, candles)),
        RUN_KEY,
        ["entry_bar_id"],
        trades,
    ).select(
        *RUN_KEY,
        "id",
        "entry_time",
        "open_price",
        "tp_price",
        "sl_price",
        col("close_price").cast(trades.schema["open_price"].dataType),
        "exit_time",
        col("utility_pips").cast(trades.schema["tp_price"].dataType),
    )
