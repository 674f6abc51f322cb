"""Aggregates and ratios that describe a set of trade results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from wickwork.functions.trading import PIP_TOTAL_TYPE


def profit_aggregates(profit: Column) -> list[Column]:
    """Return aggregates for trade counts and exact pip sums. A sum is null if no rows match."""
    return [
        count("*").alias("total_trades"),
        count_if(profit > 0).alias("win_trades"),
        count_if(profit < 0).alias("loss_trades"),
        F.sum(when(profit > 0, profit)).alias("pips_gains"),
        F.sum(when(profit < 0, -profit)).alias("pips_losses"),
        F.sum(profit).alias("pips_utility"),
    ]


def outcome_aggregates(*names: str) -> list[Column]:
    """Return the named trade aggregates. Expects whole `utility_pips`, or null for open trades."""
    profit = col("utility_pips")
    aggregates = {
        "entries": count("*"),
        "closed_trades": count(profit),
        "win_trades": count_if(profit > 0),
        "loss_trades": count_if(profit < 0),
        "net_pips": coalesce(F.sum(profit.cast("long")), lit(0)),
    }
    return [aggregates[name].alias(name) for name in names]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as decimals and round half up to two places. A zero denominator returns null."""
    decimal_type = "decimal(20,2)"
    quotient = try_divide(numerator.cast(decimal_type), denominator.cast(decimal_type))
    return F.round(quotient, 2).cast(PIP_TOTAL_TYPE)


def format_percent(part: Column, total: Column) -> Column:
    """Format a ratio as a percentage such as '40.00%', or just '%' if it is undefined."""
    return concat_ws("", safe_ratio(part * 100, total).cast("string"), lit("%"))


def round_pips(pips: Column) -> Column:
    """Round pips half away from zero; a plain cast would truncate them."""
    return F.round(pips).cast("long")
