"""Streaming jobs over a live tick feed with out-of-order, arbitrarily late or duplicate ticks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.clock import minute_interval, period_start
from wickwork.operators.candles import (
    finalize_candles,
    merge_unfinished,
    ticks_to_partial_candles,
    filter_valid_ticks,
)
from wickwork.operators.joins import materialize_lookup
from wickwork.operators.ordered import OrderedGroups, running_max
from wickwork.sources.scratch import checkpoint, materialize
from wickwork.sources.store import Store, Table
from wickwork.sources.timeline import Timeline
from wickwork.streaming.runner import upsert_minutes, for_each_batch, minute_table

_SESSION_TIMELINE = Timeline("first_time", "last_time")
_ARRIVAL_TIMELINE = Timeline("received_at")


def build_candles(
    ticks: DataFrame, store: Store, late_minutes: int = 10
) -> DataStreamWriter:
    """Aggregate ticks into minute candles for `read_candles`, including the in-progress minute.

    Ticks received more than `late_minutes` after their event time are appended to `late_ticks`
    instead. Lateness depends only on the tick, not on a watermark, so batching cannot affect it.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        is_late = col("received_at") > col("tick_time") + minute_interval(late_minutes)
        store.table("late_ticks").append(batch_df.filter(is_late), label=label)
        partial_candles_df = merge_unfinished(
            ticks_to_partial_candles(batch_df.filter(~is_late))
        )
        upsert_minutes(
            _candle_table(store), partial_candles_df, merge_unfinished, label
        )

    return _for_each_deduplicated_batch(ticks, store, "tick_candles", upsert_batch)


def read_candles(store: Store) -> DataFrame:
    """Return the candles written by `build_candles` so far."""
    return finalize_candles(_candle_table(store).read())


def track_sessions(
    ticks: DataFrame, store: Store, gap_minutes: int = 5
) -> DataStreamWriter:
    """Sessionize ticks by symbol, grouping consecutive ticks at most `gap_minutes` apart.

    An arbitrarily late tick can merge two sessions, which a watermark would prevent. Session state
    is therefore stored in a table, and each batch is merged with the adjacent stored sessions.
    """
    gap = minute_interval(gap_minutes)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table = _session_table(store)
        partials_df = checkpoint(_aggregate_partial_sessions(batch_df, gap_minutes))
        if table.exists():
            existing_df = _drop_session_tombstones(
                _SESSION_TIMELINE.read_near(table, partials_df, gap_minutes)
            )
            partials_df = partials_df.unionByName(
                _find_adjacent_sessions(partials_df, existing_df, gap)
            )
        table.upsert(_merge_partial_sessions(partials_df, gap), label=label)

    return _for_each_deduplicated_batch(ticks, store, "sessions", upsert_batch)


def read_sessions(store: Store) -> DataFrame:
    """Return the sessions written by `track_sessions` so far."""
    return _drop_session_tombstones(_SESSION_TIMELINE.read(_session_table(store)))


def _drop_session_tombstones(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.filter(col("tick_count") > 0)


def _candle_table(store: Store) -> Table:
    return minute_table(store, "tick_candles")


def _session_table(store: Store) -> Table:
    return store.table(
        "feed_sessions", key=["symbol", "first_time"], layout=_SESSION_TIMELINE.layout
    )


def _for_each_deduplicated_batch(
    ticks: DataFrame, store: Store, name: str, apply: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Wrap `for_each_batch` to deduplicate ticks, passing each valid tick to `apply` exactly once.

    A watermark would drop ticks from a lagging feed, so seen IDs are stored in a table instead.
    Duplicates share the same `received_at`, which limits the lookup to the files covering the
    batch's minutes.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        seen_table = store.table(f"{name}_seen_ticks", layout=_ARRIVAL_TIMELINE.layout)
        new_df = materialize(filter_valid_ticks(batch_df).distinct())
        if seen_table.exists():
            new_df = materialize(
                new_df.join(
                    _ARRIVAL_TIMELINE.read_near(seen_table, new_df),
                    "tick_id",
                    "left_anti",
                )
            )
            if new_df.isEmpty():
                return
        apply(new_df, label)
        seen_table.append(new_df.select("tick_id", "received_at"), label=label)

    return for_each_batch(ticks, store, name, process_batch)


def _aggregate_partial_sessions(ticks: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate ticks into partial sessions by symbol and tumbling window.

    Windows are `gap_minutes` long, so a symbol's ticks in one window always share a session.
    """
    return (
        ticks.groupBy("symbol", period_start("tick_time", gap_minutes).alias("period"))
        .agg(
            F.min("tick_time").alias("first_time"),
            F.max("tick_time").alias("last_time"),
            count("*").alias("tick_count"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            lit(False).alias("is_stored"),
        )
        .drop("period")
    )


def _find_adjacent_sessions(
    partials_df: DataFrame, sessions_df: DataFrame, gap: Column
) -> DataFrame:
    """Return stored sessions that could merge with `partials_df`, in the partial session schema."""
    bounds_df = partials_df.groupBy("symbol").agg(
        (F.min("first_time") - gap).alias("since"),
        (F.max("last_time") + gap).alias("until"),
    )
    overlaps_bounds = (col("last_time") >= col("since")) & (
        col("first_time") <= col("until")
    )
    adjacent_df = (
        sessions_df.join(materialize_lookup(bounds_df), "symbol")
        .filter(overlaps_bounds)
        .drop("since", "until")
    )
    return checkpoint(adjacent_df.withColumn("is_stored", lit(True)))


def _merge_partial_sessions(partials_df: DataFrame, gap: Column) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart.

    A stored session that is merged into an earlier one becomes a tombstone with `tick_count` 0.
    It retains its time range, so any lookup that finds the old version also finds the tombstone.
    """
    first_time = col("first_time")
    session_start = col("session_start")
    is_new_session = coalesce(first_time > col("covered_until") + gap, lit(True))
    needs_tombstone = col("is_stored") & (first_time != session_start)
    row_keys = when(needs_tombstone, array(session_start, first_time)).otherwise(
        array(session_start)
    )

    def null_if_tombstone(name: str) -> Column:
        return when(col("row_key") == session_start, col(name))

    return (
        OrderedGroups.of(partials_df, ["symbol"], ["first_time", "is_stored"])
        .running(covered_until=running_max(col("last_time")).before())
        .running(session_start=running_max(when(is_new_session, first_time)))
        .rows.withColumn("row_key", explode(row_keys))
        .groupBy("symbol", col("row_key").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            zeroifnull(F.sum(null_if_tombstone("tick_count"))).alias("tick_count"),
            F.max(null_if_tombstone("high_price")).alias("high_price"),
            F.min(null_if_tombstone("low_price")).alias("low_price"),
        )
    )
