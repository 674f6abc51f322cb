"""Parameter tuning for entry times and bracket distances."""

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wickwork.functions.clock import minute_of_day
from wickwork.functions.metrics import outcome_aggregates
from wickwork.operators.joins import materialize_lookup
from wickwork.operators.reach import join_first_hit
from wickwork.operators.touch import candles_to_points
from wickwork.operators.trades import (
    candles_to_entries,
    select_entries_at,
    settle_trades,
    with_bracket,
)
from wickwork.sources.scratch import checkpoint
from wickwork.strategy import Bracket


def backtest_by_entry_minute(candles: DataFrame, bracket: Bracket) -> DataFrame:
    """Backtest all 1,440 daily entry times at once by opening a trade on every candle."""
    return (
        settle_trades(
            with_bracket(candles_to_entries(candles).drop("entry_bar_id"), bracket),
            candles,
        )
        .groupBy("symbol", minute_of_day("entry_time").alias("minute_of_day"))
        .agg(*outcome_aggregates("entries", "closed_trades", "win_trades", "net_pips"))
    )


def estimate_baseline_win_rates(
    candles: DataFrame, bracket: Bracket, sample_size: int = 2500, seed: int = 0
) -> DataFrame:
    """Estimate the win rate of random entries per symbol, as a baseline for timed entries.

    Sampling selects the candles with the lowest hashes, so it is deterministic. Before ranking, a
    prefilter reduces each symbol to the sample size plus a margin of ten standard deviations.
    """
    candle_counts = materialize_lookup(
        candles.groupBy("symbol").agg(count("*").alias("candle_count"))
    )
    sample_key = xxhash64("entry_bar_id", lit(seed)) / 2.0**64 + 0.5
    oversample_size = (sqrt(sample_size) + 6) ** 2
    sample_window = Window.partitionBy("symbol").orderBy(sample_key, "entry_bar_id")
    sampled_entries = checkpoint(
        candles_to_entries(candles)
        .join(candle_counts, "symbol")
        .filter(sample_key * col("candle_count") <= oversample_size)
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .select("symbol", "candle_count", "entry_time", "open_price")
    )
    win_count = count_if(col("utility_pips") > 0)
    return (
        settle_trades(with_bracket(sampled_entries, bracket), candles)
        .groupBy("symbol", "candle_count")
        .agg(
            count("*").alias("sample_size"), (win_count / count("*")).alias("win_share")
        )
    )


def backtest_buy_grid(
    candles: DataFrame, hour: int, minute: int, max_pips: int
) -> DataFrame:
    """Backtest a daily buy per symbol for every take-profit/stop-loss pair from 1 to `max_pips`.

    Each level is searched once rather than once per pair. For a given take profit, a trade loses
    only with the stops hit before it, which are always the nearest ones. Their count therefore
    determines an entire grid row, so trades are aggregated by it before the grid is exploded.
    """
    distances = list(range(1, max_pips + 1))
    offset = col("offset")
    level = col("open_price") + col("offset")
    entry_levels = select_entries_at(candles, hour, minute).withColumn(
        "offset", explode(lit([*distances, *(-distance for distance in distances)]))
    )
    level_hits = join_first_hit(
        entry_levels,
        candles_to_points(candles),
        ["symbol"],
        start="entry_time",
        upper=when(offset > 0, level),
        lower=when(offset < 0, level),
        rank_by=["bar_id"],
    )
    hit_bar_id = col("hit_bar_id")
    entry_window = Window.partitionBy("entry_bar_id", "symbol")
    hit_order_window = entry_window.orderBy(hit_bar_id.asc_nulls_last(), offset.desc())
    trade_counts = (
        level_hits.withColumn(
            "stops_before", count(when(offset < 0, hit_bar_id)).over(hit_order_window)
        )
        .filter(offset > 0)
        .withColumns({"take_profit": offset, "reached": hit_bar_id.isNotNull()})
        .groupBy("symbol", "take_profit", "stops_before", "reached")
        .count()
    )

    def count_trades_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_loss = col("stop_loss") <= col("stops_before")
    net_pips = col("win_trades") * col("take_profit") - col("loss_trades") * col(
        "stop_loss"
    )
    return (
        trade_counts.withColumn("stop_loss", explode(lit(distances)))
        .groupBy("symbol", "take_profit", "stop_loss")
        .agg(
            count_trades_if(~is_loss & col("reached")).alias("win_trades"),
            count_trades_if(is_loss).alias("loss_trades"),
            count_trades_if(~is_loss & ~col("reached")).alias("open_trades"),
        )
        .withColumn("net_pips", net_pips)
    )


def hill_climb_grid(grid: DataFrame, take_profit: int, stop_loss: int) -> DataFrame:
    """Hill-climb from a cell of `backtest_buy_grid` output to a local optimum for each symbol.

    Each step moves to the best neighbour, a cell that differs by one pip in one distance. Ties are
    broken by the smaller take profit, then the smaller stop loss.
    """
    cell_key = struct("take_profit", "stop_loss")

    def make_state(target: Column, stop: Column, moves: Column) -> Column:
        """Build a cell's search state, with fields ordered so that the best state sorts first."""
        position = struct(target.alias("take_profit"), stop.alias("stop_loss"))
        cost = -try_element_at("scores", position)
        state = struct(cost.alias("cost"), position.alias("at"), moves.alias("moves"))
        return when(cost.isNotNull(), state)

    def advance_state(current: Column, iteration: Column) -> Column:
        target = current["at"]["take_profit"]
        stop = current["at"]["stop_loss"]
        offsets = ((-1, 0), (1, 0), (0, -1), (0, 1))
        neighbours = [
            make_state(target + dx, stop + dy, iteration) for dx, dy in offsets
        ]
        best_neighbour = array_min(
            F.filter(array(*neighbours), lambda x: x["cost"] < current["cost"])
        )
        is_improving = current["moves"] == iteration - 1
        return coalesce(when(is_improving, best_neighbour), current)

    initial_state = make_state(lit(take_profit), lit(stop_loss), lit(0))
    return (
        grid.groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct(cell_key, "net_pips"))).alias("scores")
        )
        .withColumn(
            "end",
            aggregate(sequence(lit(1), size("scores")), initial_state, advance_state),
        )
        .select(
            "symbol",
            "end.at.*",
            "end.moves",
            (-initial_state["cost"]).alias("start_pips"),
            (-col("end.cost")).alias("final_pips"),
        )
    )
