"""Reports on stored trade journals. Trades are ordered by `trade_no` within each `run_id`."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    lit,
    max_by,
    stack,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wickwork.functions.clock import date_of, seconds_between
from wickwork.functions.metrics import profit_aggregates
from wickwork.functions.trading import (
    PIP_TOTAL_TYPE,
    any_null,
    lower_level,
    nominal_profit,
    upper_level,
)
from wickwork.operators.ordered import (
    OrderedGroups,
    Running,
    running_max,
    running_count,
    total,
)
from wickwork.operators.quantiles import sketch_quantiles
from wickwork.operators.statistics import summarize
from wickwork.plans.stored_trades import TRADE_ATTRIBUTES
from wickwork.sources.store import Store

TRADING_DAYS_PER_YEAR = 252


def order_trades_by_run(journals: DataFrame) -> OrderedGroups:
    """Group booked profits by run and order them by trade number for running aggregates."""
    profits = journals.select("run_id", "trade_no", "booked_pips")
    return OrderedGroups.of(profits, ["run_id"], ["trade_no"])


def write_run_statistics(journals: DataFrame, store: Store) -> DataFrame:
    """Overwrite the `run_statistics` table with the ten summary statistics for each run."""
    statistics = summarize(journals, ["run_id"], "trade_no", profit="booked_pips")
    return store.table("run_statistics").replace(statistics)


def compute_cumulative_profit(journals: DataFrame) -> DataFrame:
    """Compute each run's cumulative profit up to and including each trade."""
    return (
        order_trades_by_run(journals)
        .running(accumulated_profit=total(col("booked_pips")))
        .rows.withColumn(
            "accumulated_profit", col("accumulated_profit").cast(PIP_TOTAL_TYPE)
        )
    )


def compute_drawdowns(journals: DataFrame) -> DataFrame:
    """Compute each run's maximum drawdown and longest underwater period. Equity starts at 0."""
    drawdown = greatest("peak", lit(0)) - col("equity")
    trough = F.max(
        struct(drawdown.alias("depth"), (-col("trade_no")).alias("earliness"))
    )
    return (
        order_trades_by_run(journals)
        .running(place=running_count(), equity=total(zeroifnull("booked_pips")))
        .running(peak=running_max(col("equity")))
        .running(last_peak=_last_position_where(drawdown == 0))
        .rows.groupBy("run_id")
        .agg(
            trough["depth"].cast(PIP_TOTAL_TYPE).alias("max_drawdown"),
            when(trough["depth"] > 0, -trough["earliness"]).alias("trough_trade_no"),
            F.max(col("place") - col("last_peak")).alias("longest_underwater"),
            max_by("equity", "place").cast(PIP_TOTAL_TYPE).alias("final_pips"),
        )
    )


def compute_streaks(journals: DataFrame) -> DataFrame:
    """Compute the count and maximum length of each run's winning and losing streaks."""
    pips = zeroifnull("booked_pips")
    consecutive_wins = col("place") - col("last_without_win")
    consecutive_losses = col("place") - col("last_without_loss")
    return (
        order_trades_by_run(journals)
        .running(place=running_count())
        .running(
            last_without_win=_last_position_where(pips <= 0),
            last_without_loss=_last_position_where(pips >= 0),
        )
        .rows.groupBy("run_id")
        .agg(
            count_if(consecutive_wins == 1).alias("win_streaks"),
            count_if(consecutive_losses == 1).alias("loss_streaks"),
            F.max(consecutive_wins).alias("longest_win"),
            F.max(consecutive_losses).alias("longest_loss"),
        )
    )


def summarize_by_period(journals: DataFrame) -> DataFrame:
    """Aggregate each run by exit month, by exit year ('unknown' if null) and overall ('all')."""
    month = col("month")
    year = F.year(month).cast("string")
    year_month = concat(year, format_string("-%02d", F.month(month)))
    periods = array_compact(
        array(lit("all"), coalesce(year, lit("unknown")), year_month)
    )
    return (
        journals.groupBy("run_id", trunc(date_of("exit_time"), "month").alias("month"))
        .agg(*profit_aggregates(col("booked_pips")))
        .withColumn("period", explode(periods))
        .groupBy("run_id", "period")
        .agg(
            F.sum("total_trades").alias("trades"),
            F.sum("win_trades").alias("win_trades"),
            F.sum("loss_trades").alias("loss_trades"),
            zeroifnull(F.sum("pips_utility")).cast(PIP_TOTAL_TYPE).alias("net_pips"),
        )
    )


def compute_peak_exposure(journals: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently open trades and lots per symbol, across all runs."""
    position_changes = stack(lit(2), "entry_time", lit(1), "exit_time", lit(-1))
    events = journals.filter(col("exit_time") > col("entry_time")).select(
        "symbol", "lot_size", position_changes.alias("time", "change")
    )
    net_changes = events.groupBy("symbol", "time").agg(
        F.sum("change").alias("trades"),
        F.sum(col("change") * zeroifnull("lot_size")).alias("lots"),
        bool_or(col("change") > 0).alias("has_entry"),
    )
    first_peak = F.min(struct((-col("open_trades")).alias("fewness"), "time"))
    return (
        OrderedGroups.of(net_changes, ["symbol"], ["time"], sized_like=events)
        .running(open_trades=total(col("trades")), open_lots=total(col("lots")))
        .rows.filter("has_entry")
        .groupBy("symbol")
        .agg(
            F.max("open_trades").alias("peak_trades"),
            first_peak["time"].alias("peak_time"),
            F.max("open_lots").cast(PIP_TOTAL_TYPE).alias("peak_lots"),
        )
    )


def compute_risk_ratios(journals: DataFrame) -> DataFrame:
    """Compute each run's annualised Sharpe and Sortino ratios over days with a closed trade.

    Sums use exact decimals, so constant daily profits give a standard deviation of exactly zero.
    """
    pips = col("pips")
    num_days = col("trading_days")
    net_pips = col("net")
    run_totals = (
        journals.dropna(subset=["exit_time", "booked_pips"])
        .groupBy("run_id", date_of("exit_time"))
        .agg(F.sum("booked_pips").alias("pips"))
        .groupBy("run_id")
        .agg(
            count("*").alias("trading_days"),
            F.min(pips).cast(PIP_TOTAL_TYPE).alias("worst_day"),
            F.sum(pips).alias("net"),
            F.sum(pips * pips).alias("squares"),
            F.sum(when(pips < 0, pips * pips)).alias("losing_squares"),
        )
    )
    mean = net_pips.cast("double") / num_days
    variance_numerator = (num_days * col("squares") - net_pips * net_pips).cast(
        "double"
    )
    stddev = F.sqrt(try_divide(variance_numerator, num_days * (num_days - 1)))
    downside_deviation = F.sqrt(col("losing_squares").cast("double") / num_days)
    scaled_mean = sqrt(TRADING_DAYS_PER_YEAR) * mean
    return run_totals.select(
        "run_id",
        "trading_days",
        "worst_day",
        mean.alias("mean_pips"),
        stddev.alias("deviation"),
        try_divide(scaled_mean, stddev).alias("sharpe"),
        try_divide(scaled_mean, downside_deviation).alias("sortino"),
    )


def audit_journals(journals: DataFrame) -> DataFrame:
    """Check journal rows for missing values and trading rule violations, one row per failure."""
    close = col("close_price")
    violations = array(
        when(col("exit_time") < col("entry_time"), "exit_before_entry"),
        when((close > lower_level()) & (close < upper_level()), "level_not_reached"),
        when(col("booked_pips") != nominal_profit(), "wrong_profit"),
    )
    is_incomplete = any_null(
        [*TRADE_ATTRIBUTES, "exit_time", "close_price", "booked_pips"]
    )
    problems = when(is_incomplete, lit(["incomplete"])).otherwise(violations)
    checks = journals.select(
        "run_id", "trade_no", explode(problems).alias("problem"), "symbol"
    )
    return checks.filter(isnotnull("problem"))


def estimate_duration_quantiles(journals: DataFrame) -> DataFrame:
    """Estimate duration quantiles for winning, losing and flat trades per symbol."""
    pips = col("booked_pips")
    valid_trades = journals.filter(
        pips.isNotNull() & (col("exit_time") >= col("entry_time"))
    )
    outcome = when(pips > 0, "win").when(pips < 0, "loss").otherwise("flat")
    return sketch_quantiles(
        valid_trades.withColumn("outcome", outcome),
        ["symbol", "outcome"],
        seconds_between("entry_time", "exit_time"),
        {"p50_seconds": 0.5, "p95_seconds": 0.95},
        count="trades",
    )


def _last_position_where(condition: Column) -> Running:
    """Build a running aggregate for the position (`place`) of the last matching row, or 0."""
    return running_max(when(condition, col("place")).otherwise(0))
