"""Candle history jobs: time-clustered storage, resampling, deduplication and gap filling."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    next_day,
    sequence,
    struct,
    when,
    year,
)

from wickwork.functions.clock import (
    date_of,
    minute_interval,
    minutes_between,
    period_start,
)
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.candles import (
    candle_order,
    candles_at,
    candles_between,
    clustered_by_time,
    roll_up_candles,
)
from wickwork.operators.ordered import OrderedGroups, running_max, total
from wickwork.sources.store import Store

# Minutes per timeframe. Each is a multiple of the previous one, so it can be rolled up from it.
TIMEFRAMES = {"5m": 5, "1h": 60, "1d": 1440}


def write_clustered(candles: DataFrame, store: Store) -> None:
    """Overwrite `clustered_candles` with a layout optimized for time range and time-of-day queries.

    The table is partitioned by year, with files laid out by `clustered_by_time`.
    """
    clustered = clustered_by_time(candles).select(
        "bar_id",
        "symbol",
        "bar_time",
        "minute_of_day",
        *PRICE_COLUMNS,
        "bar_date",
        year("bar_time").alias("bar_year"),
    )
    store.table("clustered_candles").replace(
        clustered.sortWithinPartitions("bar_year", "minute_of_day"),
        partition_by=["bar_year"],
    )


def read_clustered(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Read the stored candles from `start` (inclusive) to `end` (exclusive)."""
    partition_filter = col("bar_year").between(
        start.year, (end - timedelta(microseconds=1)).year
    )
    candles = store.table("clustered_candles").read().filter(partition_filter)
    return candles_between(candles, start, end).drop("bar_date", "bar_year")


def read_time_of_day(store: Store, time_of_day: time) -> DataFrame:
    """Read the stored candles at the given hour and minute of every day."""
    candles = store.table("clustered_candles").read()
    return candles_at(candles, time_of_day.hour, time_of_day.minute).drop(
        "bar_date", "bar_year"
    )


def resample(candles: DataFrame, store: Store) -> DataFrame:
    """Resample to each of `TIMEFRAMES` and overwrite `resampled_candles`, partitioned by timeframe."""
    resampled = candles.withColumn("candle_count", lit(1))
    order_by = candle_order()
    combined_df = None
    for timeframe, minutes in TIMEFRAMES.items():
        resampled = roll_up_candles(resampled, minutes, order_by)
        order_by = col("bar_time")
        timeframe_df = resampled.select(
            "symbol",
            lit(timeframe).alias("timeframe"),
            col("bar_time").alias("period_start"),
            *PRICE_COLUMNS,
            "candle_count",
        )
        combined_df = (
            timeframe_df
            if combined_df is None
            else combined_df.unionByName(timeframe_df)
        )
    return store.table("resampled_candles").replace(
        combined_df, partition_by=["timeframe"]
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return every gap in each symbol's minute series, with its length and the price jump across it."""
    before_time = col("previous.bar_time")
    after_time = col("bar_time")
    first_day = date_of(before_time + minute_interval(1))
    last_day = date_of(after_time - minute_interval(1))
    return (
        _with_previous_minute(candles)
        .rows.filter(_missing_minutes() > 0)
        .select(
            "symbol",
            before_time.alias("before_time"),
            after_time.alias("after_time"),
            _missing_minutes().alias("missing_minutes"),
            (next_day(first_day - 1, "Saturday") <= last_day).alias("over_weekend"),
            (col("bar_open") - col("previous.bar_close")).alias("jump_pips"),
        )
    )


def deduplicate_and_fill_gaps(
    candles: DataFrame, store: Store, max_gap_minutes: int = 5
) -> DataFrame:
    """Overwrite `clean_candles` with the latest candle per minute, numbered chronologically.

    Gaps of up to `max_gap_minutes` are forward-filled with flat candles at the previous close.
    Longer gaps are left unfilled.
    """
    gap_minutes = _missing_minutes()
    output_count = when(gap_minutes <= max_gap_minutes, gap_minutes + 1).otherwise(1)
    offset = col("minutes_back")
    is_filled = col("minutes_back") > 0
    clean_candles = (
        _with_previous_minute(candles)
        .running(id=total(output_count))
        .rows.filter(output_count > 0)
        .withColumn("minutes_back", explode(sequence(output_count - 1, lit(0))))
        .select(
            "symbol",
            (col("bar_time") - minute_interval(offset)).alias("bar_time"),
            (col("id") - offset).alias("id"),
            *(
                coalesce(when(is_filled, col("previous.bar_close")), c).alias(c)
                for c in PRICE_COLUMNS
            ),
            is_filled.alias("filled"),
        )
    )
    return store.table("clean_candles").replace(clean_candles)


def _with_previous_minute(candles: DataFrame) -> OrderedGroups:
    """Sort by minute, latest version first, and add the latest preceding candle as `previous`.

    For the latest version of a minute, `previous` is from the prior available minute; for an older
    version, it is from the same minute. One sort therefore serves deduplication and gap detection.
    """
    minute_candles = candles.withColumns(
        {"bar_time": period_start("bar_time"), "newest_first": bitwise_not("bar_id")}
    )
    return OrderedGroups.of(
        minute_candles, ["symbol"], ["bar_time", "newest_first"]
    ).running(previous=running_max(struct("bar_time", "bar_id", "bar_close")).before())


def _missing_minutes() -> Column:
    """Count the minutes missing before a candle: -1 for an older version, null for a symbol's first."""
    return minutes_between("previous.bar_time", "bar_time") - 1
