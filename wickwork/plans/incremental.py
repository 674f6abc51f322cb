"""Incrementally update a stored trade journal as new batches of candles arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.candles import filter_candles_since
from wickwork.operators.joins import materialize_lookup
from wickwork.operators.ordered import add_row_numbers
from wickwork.operators.trades import settle_daily_trades, generate_strategy_trades
from wickwork.sources.scratch import checkpoint_compacted, materialize
from wickwork.sources.store import Store, Table
from wickwork.strategy import RULE_PARAMETER_NAMES, Strategy

_CANDLE_COLUMNS = ("bar_id", "symbol", "bar_time", *PRICE_COLUMNS)


def journal_table(store: Store) -> Table:
    """Return the table of open and closed trades, with the batches that opened and closed them."""
    return store.table("running_journal", key=["symbol", "entry_bar_id"])


def upsert_journal(
    store: Store,
    strategy: Strategy,
    batch_id: int,
    new_candles: DataFrame,
    earlier_candles: DataFrame | None = None,
) -> None:
    """Idempotently upsert the trades that a batch opens or closes.

    New candles must have higher ids than the `earlier_candles` of their symbol, so they cannot
    change a closed trade. A late-arriving entry may still exit on a previously loaded candle. Only
    the `earlier_candles` at or after a new entry time are searched, and if the stored history is
    `clustered_by_time`, only those are read. Raises `ValueError` if `strategy` differs from the one
    the journal was created with.
    """
    _ensure_same_strategy(strategy, store)
    table = journal_table(store)
    label = f"instalment{batch_id}"
    if table.has_label(label):
        return
    new_trades = generate_strategy_trades(new_candles, strategy).withColumn(
        "opened_in", lit(batch_id)
    )
    trades = checkpoint_compacted(new_trades)
    candles = new_candles
    if earlier_candles is not None:
        recent_candles = _filter_since_first_entry(earlier_candles, trades)
        candles = materialize(
            new_candles.select(*_CANDLE_COLUMNS).union(
                recent_candles.select(*_CANDLE_COLUMNS)
            )
        )
    if table.exists():
        open_trades = table.read().filter(isnull("closed_in"))
        trades = trades.unionByName(open_trades.select(trades.columns))

    has_exit = isnotnull("exit_time")
    updates = (
        settle_daily_trades(trades, candles)
        .filter(has_exit | (col("opened_in") == batch_id))
        .withColumn("closed_in", when(has_exit, batch_id))
    )
    table.upsert(
        updates.select(
            *trades.columns, "closed_in", "exit_time", "close_price", "utility_pips"
        ),
        label=label,
    )


def split_by_load_order(
    candles: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split each symbol's candles into the first `percent` (below 100, rounded down) and the rest."""
    symbol_counts = materialize_lookup(
        candles.groupBy("symbol").agg(count("*").alias("size"))
    )
    boundaries = (
        add_row_numbers(candles.select("symbol", "bar_id"), ["symbol"], ["bar_id"])
        .join(symbol_counts, "symbol")
        .filter(col("id") * 100 > col("size") * percent)
        .groupBy("symbol")
        .agg(F.min("bar_id").alias("boundary"))
    )
    joined = candles.join(materialize_lookup(boundaries), "symbol")
    in_first_split = col("bar_id") < col("boundary")
    return joined.filter(in_first_split).drop("boundary"), joined.filter(
        ~in_first_split
    ).drop("boundary")


def _ensure_same_strategy(strategy: Strategy, store: Store) -> None:
    table = store.table("running_rule")
    rule = " ".join(str(getattr(strategy, n)) for n in RULE_PARAMETER_NAMES)
    if not table.exists():
        table.replace(store.spark.sql("SELECT ? AS rule", args=[rule]))
    elif (stored_rule := table.read().first().rule) != rule:
        raise ValueError(
            f"the journal in {store.path} follows the rule {stored_rule!r}, not {rule!r}"
        )


def _filter_since_first_entry(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the candles at or after the earliest trade entry for their symbol."""
    if (min_entry_time := trades.agg(F.min("entry_time")).first()[0]) is None:
        return candles.limit(0)
    first_entries = trades.groupBy("symbol").agg(
        F.min("entry_time").alias("first_entry")
    )
    recent_candles = filter_candles_since(candles, min_entry_time).join(
        materialize_lookup(first_entries), "symbol"
    )
    return recent_candles.filter(col("bar_time") >= col("first_entry"))
