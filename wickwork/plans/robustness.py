"""Robustness checks for top strategies. Each takes the output of `sweeps.compute_sweep_results`."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    lead,
    posexplode,
    rank,
    row_number,
    sequence,
    trunc,
    when,
)

from wickwork.functions.clock import date_of
from wickwork.functions.metrics import outcome_aggregates
from wickwork.operators.correlation import pairwise_correlation
from wickwork.operators.joins import materialize_lookup, cross_join_keys
from wickwork.plans.sweeps import RUN_KEY
from wickwork.sources.scratch import checkpoint


def reselect_strategies_monthly(results: DataFrame) -> DataFrame:
    """Run a monthly walk-forward test of the most profitable strategy to date for each symbol.

    Selection uses only trades that exited before the test month, to avoid look-ahead bias.
    """
    entry_month = _truncate_to_month("entry_time")
    exit_month = _truncate_to_month("exit_time")
    grouped = results.groupBy(
        *RUN_KEY, entry_month.alias("month_start"), exit_month.alias("exit_month")
    )
    monthly_metrics = checkpoint(
        grouped.agg(*outcome_aggregates("closed_trades", "net_pips"))
    )
    test_metrics = monthly_metrics.groupBy(*RUN_KEY, "month_start").agg(
        F.sum("closed_trades").alias("test_trades"),
        F.sum("net_pips").alias("test_pips"),
    )
    months = monthly_metrics.select("symbol", "month_start").distinct()
    last_months = months.groupBy("symbol").agg(F.max("month_start").alias("last_month"))

    # Forward-fill cumulative profit from the month after an exit through the next exit's month.
    exit_window = Window.partitionBy(*RUN_KEY).orderBy("exit_month")
    effective_months = sequence(
        add_months("exit_month", 1), "until", expr("INTERVAL 1 MONTH")
    )
    rank_window = Window.partitionBy("symbol", "month_start")
    return (
        monthly_metrics.groupBy(*RUN_KEY, "exit_month")
        .agg(F.sum("net_pips").alias("net_pips"))
        .join(last_months, "symbol")
        .filter(col("exit_month") < col("last_month"))
        .withColumn("train_pips", F.sum("net_pips").over(exit_window))
        .withColumn(
            "until", coalesce(lead("exit_month").over(exit_window), "last_month")
        )
        .withColumn("month_start", explode(effective_months))
        .join(months, ["symbol", "month_start"], "left_semi")
        .withColumn(
            "place", rank().over(rank_window.orderBy(desc("train_pips"), "strategy_id"))
        )
        .filter(col("place") == 1)
        .join(test_metrics, [*RUN_KEY, "month_start"], "left")
        .select(
            "symbol",
            "month_start",
            "strategy_id",
            "train_pips",
            "test_trades",
            "test_pips",
        )
        .fillna({"test_trades": 0, "test_pips": 0})
    )


def estimate_overfitting_risk(
    results: DataFrame, strategies: DataFrame, candles: DataFrame, num_blocks: int = 8
) -> DataFrame:
    """Estimate per symbol how often the best in-sample strategy is below the out-of-sample median.

    Uses combinatorially symmetric cross-validation: trading dates are split into `num_blocks`
    blocks, and every combination of half of them serves as an in-sample set. All `strategies` are
    ranked; those without trades score 0.
    """
    symbol_window = Window.partitionBy("symbol")
    day_index = row_number().over(symbol_window.orderBy("day")) - 1
    block_ranges = (
        candles.select("symbol", date_of("bar_time").alias("day"))
        .distinct()
        .withColumn(
            "block", floor(day_index * num_blocks / count("*").over(symbol_window))
        )
        .groupBy("symbol", "block")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    pips = col("utility_pips").cast("long")
    block_columns = [f"block_{block}" for block in range(num_blocks)]
    block_profits = checkpoint(
        results.withColumn("day", date_of("entry_time"))
        .join(materialize_lookup(block_ranges), "symbol")
        .filter(col("day").between(col("first_day"), col("last_day")))
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.sum(when(col("block") == n, pips)).alias(f"block_{n}")
                for n in range(num_blocks)
            )
        )
    )

    in_sample_sums = [
        expr(" + ".join(subset))
        for subset in combinations(block_columns, num_blocks // 2)
    ]
    rank_window = Window.partitionBy("symbol", "choice").orderBy(
        desc("chosen_half"), "strategy_id"
    )
    num_outperforming = count_if(col("other_half") > col("winner_other_half"))
    return (
        cross_join_keys(
            block_profits.select("symbol").distinct(), strategies.select("strategy_id")
        )
        .join(block_profits, list(RUN_KEY), "left")
        .fillna(0, block_columns)
        .select("*", posexplode(array(*in_sample_sums)).alias("choice", "chosen_half"))
        .withColumn("other_half", expr(" + ".join(block_columns)) - col("chosen_half"))
        .withColumn("winner_other_half", first("other_half").over(rank_window))
        .groupBy("symbol", "choice")
        .agg((num_outperforming * 2 > count("*")).alias("failed"))
        .groupBy("symbol")
        .agg(count_if("failed").cast("int").alias("failures"))
        .withColumn("probability", col("failures") / len(in_sample_sums))
    )


def correlate_profits(results: DataFrame) -> DataFrame:
    """Correlate profits for each strategy pair, aligned by symbol and entry date."""
    daily_profits = results.groupBy(*RUN_KEY, date_of("entry_time").alias("day")).agg(
        *outcome_aggregates("net_pips")
    )
    return pairwise_correlation(
        daily_profits, "strategy_id", ["symbol", "day"], "net_pips"
    ).toDF("strategy_a", "strategy_b", "shared_days", "correlation")


def _truncate_to_month(time_column: str) -> Column:
    return trunc(date_of(time_column), "month")
