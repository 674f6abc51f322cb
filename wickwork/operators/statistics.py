"""Summary statistics for a trade journal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickwork.functions.metrics import (
    format_percent,
    profit_aggregates,
    safe_ratio,
    round_pips,
)
from wickwork.operators.ordered import OrderedGroups, total


def summarize(
    journal: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    profit: str = "utility_pips",
    groups: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Compute counts, pip totals, win rate, profit factor and min/max cumulative profit per group.

    Cumulative profit is ordered by `order_col` and has no initial zero, so its minimum is not a
    drawdown. Pip values are rounded to integers before the profit factor is computed. Every row of
    `groups` gets a result even without trades: zero wins and losses, a win rate of '%' and nulls
    elsewhere. `sized_like` is passed to `OrderedGroups.of`.
    """
    totals = (
        OrderedGroups.of(
            journal.select(*keys, order_col, profit), keys, [order_col], sized_like
        )
        .running(accumulated=total(col(profit)))
        .rows.groupBy(*keys)
        .agg(
            *profit_aggregates(col(profit)),
            F.max("accumulated").alias("max_pips_utility"),
            F.min("accumulated").alias("min_pips_utility"),
        )
    )
    if groups is not None:
        totals = groups.join(totals, list(keys), "left")

    gains = round_pips(col("pips_gains"))
    losses = round_pips(col("pips_losses"))
    return totals.fillna({"win_trades": 0, "loss_trades": 0}).select(
        *keys,
        "total_trades",
        "win_trades",
        "loss_trades",
        gains.alias("pips_gains"),
        losses.alias("pips_losses"),
        round_pips(col("pips_utility")).alias("pips_utility"),
        format_percent(col("win_trades"), col("total_trades")).alias("win_rate"),
        safe_ratio(gains, losses).alias("profit_factor"),
        round_pips(col("max_pips_utility")).alias("max_pips_utility"),
        round_pips(col("min_pips_utility")).alias("min_pips_utility"),
    )
