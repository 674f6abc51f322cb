"""Data quality checks for price history issues that can distort a backtest."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    sort_array,
    when,
)

from wickwork.functions.clock import period_start
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.candles import (
    MINUTE_KEY,
    aggregate_minute_candles,
    get_latest_versions,
)
from wickwork.operators.filters import filter_without_pushdown
from wickwork.operators.ordered import OrderedGroups, running_max


def build_quality_report(candles: DataFrame) -> DataFrame:
    """Count duplicate, conflicting, out-of-order and invalid candles per symbol."""
    max_price = greatest(*PRICE_COLUMNS)
    min_price = least(*PRICE_COLUMNS)
    is_inconsistent = (col("bar_high") < max_price) | (col("bar_low") > min_price)
    validity_stats = (
        OrderedGroups.of(candles, ["symbol"], ["bar_id"])
        .running(latest_so_far=running_max(col("bar_time")))
        .rows.groupBy("symbol")
        .agg(
            count_if(col("bar_time") < col("latest_so_far")).alias("out_of_order"),
            count_if(is_inconsistent).alias("inconsistent"),
            count_if(min_price <= 0).alias("non_positive"),
        )
    )
    prices_differ = reduce(
        or_, (F.min(price) < F.max(price) for price in PRICE_COLUMNS)
    )
    duplicate_stats = (
        candles.groupBy(*MINUTE_KEY)
        .agg(count("*").alias("versions"), prices_differ.alias("conflicting"))
        .groupBy("symbol")
        .agg(
            F.sum("versions").alias("candle_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            F.sum(col("versions") - 1).alias("repeated"),
            count_if("conflicting").alias("conflicting_times"),
        )
    )
    return duplicate_stats.join(validity_stats, "symbol")


def find_spikes(
    candles: DataFrame, radius: int = 5, threshold_pct: int = 5
) -> DataFrame:
    """Find candles whose close deviates from the rolling median by over `threshold_pct` percent.

    The window spans `radius` candles on each side. For an even count, which can occur at the ends
    of a series, the lower median is used.
    """
    lags = {f"close_{lag + radius}": lag for lag in range(-radius, radius + 1) if lag}
    close_columns = ["bar_close", *lags]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("bar_close", lag).over(window) for name, lag in lags.items()
        }

    def deviates_from(price: Column) -> Column:
        return F.abs(col("bar_close") - price) * 100 > F.abs(price) * threshold_pct

    closes = candles.select("bar_id", "symbol", "bar_time", "bar_close")
    ordered_closes = OrderedGroups.of(closes, ["symbol"], ["bar_time", "bar_id"])
    # Prefilter to skip the sort for most rows: a close near both min and max is near the median.
    candidates = ordered_closes.with_neighbours(
        radius, radius, build_lag_columns
    ).filter(
        deviates_from(least(*close_columns)) | deviates_from(greatest(*close_columns))
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in close_columns)
    median = get(
        sort_array(array(*close_columns), asc=False), (non_null_count / 2).cast("int")
    )
    with_median = candidates.select(*closes.columns, median.alias("median_close"))
    return filter_without_pushdown(with_median, deviates_from(col("median_close")))


def reconcile_ticks(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Find traded minutes whose latest stored candle is missing or does not cover the tick range."""
    tick_ranges = aggregate_minute_candles(ticks).select(
        *MINUTE_KEY,
        "tick_count",
        col("bar_high").alias("tick_high"),
        col("bar_low").alias("tick_low"),
    )
    latest_candles = get_latest_versions(
        candles.withColumn("bar_time", period_start("bar_time")),
        bar_id=col("bar_id"),
        bar_high=col("bar_high"),
        bar_low=col("bar_low"),
    )
    is_out_of_range = (col("tick_high") > col("bar_high")) | (
        col("tick_low") < col("bar_low")
    )
    problem = when(isnull("bar_id"), "no_candle").when(is_out_of_range, "outside_range")
    return (
        tick_ranges.join(latest_candles, list(MINUTE_KEY), "left")
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .select(*MINUTE_KEY, "problem", "bar_id", "tick_count", "tick_high", "tick_low")
    )
