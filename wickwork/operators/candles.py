"""Aggregate ticks and finer-grained candles into candles, and deduplicate candle versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import DecimalType

from wickwork.functions.clock import (
    date_of,
    is_at_minute,
    minute_of_day,
    period_start,
    timestamp_ntz_literal,
)
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.session import get_shuffle_partitions

BY_SYMBOL = ("symbol",)
MINUTE_KEY = ("symbol", "bar_time")


def trade_price_type(candles: DataFrame) -> DecimalType:
    """Return the candle price type widened by one digit to fit price levels and differences."""
    price_type = candles.schema["bar_open"].dataType
    return DecimalType(price_type.precision + 1, price_type.scale)


def candle_order() -> Column:
    """Return the chronological sort key for candles, with ties broken by load order."""
    return struct("bar_time", "bar_id")


def clustered_by_time(candles: DataFrame) -> DataFrame:
    """Range-partition candles by time for evenly sized files, each sorted by time of day.

    Adds `bar_date` and `minute_of_day` because filters on them can use Parquet statistics to skip
    files and pages, whereas filters on a TIMESTAMP_NTZ column or its hour cannot.
    """
    pruning_columns = {
        "bar_date": date_of("bar_time"),
        "minute_of_day": minute_of_day("bar_time"),
    }
    partitioned = candles.repartitionByRange("bar_time", "bar_id").withColumns(
        pruning_columns
    )
    return partitioned.sortWithinPartitions("minute_of_day", "symbol", "bar_id")


def filter_candles_since(candles: DataFrame, start: datetime) -> DataFrame:
    """Return candles at or after `start`. A `clustered_by_time` layout prunes earlier files."""
    if "bar_date" in candles.columns:
        candles = candles.filter(col("bar_date") >= start.date())
    return candles.filter(col("bar_time") >= timestamp_ntz_literal(start))


def candles_between(candles: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return candles from `start` (inclusive) to `end` (exclusive)."""
    if "bar_date" in candles.columns:
        candles = candles.filter(col("bar_date") <= end.date())
    return filter_candles_since(candles, start).filter(
        col("bar_time") < timestamp_ntz_literal(end)
    )


def candles_at(candles: DataFrame, hour: int, minute: int) -> DataFrame:
    """Return candles at the given hour and minute of each day."""
    if "minute_of_day" in candles.columns:
        candles = candles.filter(col("minute_of_day") == 60 * hour + minute)
    return candles.filter(is_at_minute("bar_time", hour, minute))


def get_latest_versions(candles: DataFrame, **values: Column) -> DataFrame:
    """Return `values` from the candle with the highest `bar_id` per symbol and `bar_time`."""
    latest_values = [
        max_by(value, "bar_id").alias(name) for name, value in values.items()
    ]
    return candles.groupBy(*MINUTE_KEY).agg(*latest_values)


def deduplicate_by_minute(candles: DataFrame) -> DataFrame:
    """Keep the candle with the highest `bar_id` per symbol and minute, preserving `bar_time`."""
    latest_values = [
        max_by(name, "bar_id").alias(name) for name in ("bar_time", *PRICE_COLUMNS)
    ]
    return (
        candles.groupBy("symbol", period_start("bar_time").alias("_minute"))
        .agg(F.max("bar_id").alias("bar_id"), *latest_values)
        .drop("_minute")
    )


def get_last_prices(candles: DataFrame, keys: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Return the time (`last_time`) and close (`last_price`) of each group's latest candle."""
    return candles.groupBy(*keys).agg(
        F.max("bar_time").alias("last_time"),
        max_by("bar_close", candle_order()).alias("last_price"),
    )


def aggregate_daily_candles(candles: DataFrame) -> DataFrame:
    """Return the first open, last close, and max and min of all prices per symbol and date."""
    return candles.groupBy("symbol", date_of("bar_time").alias("bar_date")).agg(
        min_by("bar_open", candle_order()).alias("first_open"),
        max_by("bar_close", candle_order()).alias("last_close"),
        F.max(greatest(*PRICE_COLUMNS)).alias("top"),
        F.min(least(*PRICE_COLUMNS)).alias("bottom"),
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null time or price."""
    return ticks.filter(isnotnull("tick_time") & isnotnull("price"))


def ticks_to_partial_candles(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a partial candle that tracks its first and last tick."""
    tick = struct("tick_time", "tick_id", "price")
    return ticks.select(
        "symbol",
        period_start("tick_time").alias("bar_time"),
        tick.alias("first_tick"),
        tick.alias("last_tick"),
        col("price").alias("bar_high"),
        col("price").alias("bar_low"),
        lit(1).cast("long").alias("tick_count"),
        coalesce("quantity", lit(0)).cast("long").alias("volume"),
    )


def merge_unfinished(candles: DataFrame) -> DataFrame:
    """Merge partial candles into one per symbol and minute. Inputs must cover disjoint ticks."""
    return candles.groupBy(*MINUTE_KEY).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("bar_high").alias("bar_high"),
        F.min("bar_low").alias("bar_low"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("volume").alias("volume"),
    )


def finalize_candles(candles: DataFrame) -> DataFrame:
    """Replace the first and last tick of each partial candle with open and close prices."""
    return candles.select(
        *MINUTE_KEY,
        col("first_tick.price").alias("bar_open"),
        "bar_high",
        "bar_low",
        col("last_tick.price").alias("bar_close"),
        "tick_count",
        "volume",
    )


def aggregate_minute_candles(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and aggregate them into one candle per symbol and non-empty minute.

    Ticks are range-partitioned by symbol and time, so the same task deduplicates and pre-aggregates
    a minute, leaving about one row per candle to shuffle. `tick_id` lets a busy minute span tasks.
    """
    valid_ticks = filter_valid_ticks(ticks).drop("received_at")
    # Fix the partition count: ranges compress well, so coalescing by size would enlarge tasks.
    num_partitions = get_shuffle_partitions(ticks.sparkSession)
    partitioned = valid_ticks.repartitionByRange(
        num_partitions, "symbol", "tick_time", "tick_id"
    )
    # Deduplicate with one sort; `distinct` would build two hash tables in the same task.
    row_number = F.row_number().over(
        Window.partitionBy(*partitioned.columns).orderBy("tick_id")
    )
    deduplicated = partitioned.withColumn("_copy", row_number).filter(col("_copy") == 1)
    return finalize_candles(merge_unfinished(ticks_to_partial_candles(deduplicated)))


def roll_up_candles(candles: DataFrame, minutes: int, order: Column) -> DataFrame:
    """Resample candles into periods aligned to midnight. Requires a `candle_count` column."""
    return (
        candles.withColumn("_order", order)
        .groupBy("symbol", period_start("bar_time", minutes).alias("bar_time"))
        .agg(
            min_by("bar_open", "_order").alias("bar_open"),
            F.max("bar_high").alias("bar_high"),
            F.min("bar_low").alias("bar_low"),
            max_by("bar_close", "_order").alias("bar_close"),
            F.sum("candle_count").alias("candle_count"),
        )
    )
