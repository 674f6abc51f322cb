"""Join daily trades to the candles after their entry, pruning with day and period aggregates.

A trade is joined to the 128-day periods (`seasons`) of its series, then to the days of the few
periods that the aggregates cannot resolve, and finally to the candles of the few unresolved days.
The cost is therefore nearly independent of how long a trade stays open. Candles are joined by day,
which distributes a high-volume series across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
    zeroifnull,
)

from wickwork.functions.clock import date_of
from wickwork.operators.candles import BY_SYMBOL
from wickwork.operators.joins import broadcast_if_small, materialize_lookup
from wickwork.operators.ordered import OrderedGroups, running_max, running_min, total
from wickwork.operators.reach import join_first_hit
from wickwork.session import get_shuffle_partitions
from wickwork.sources.scratch import checkpoint

_PERIOD_DAYS = 128
_MAX_ID = 2**63 - 1
_PATH_AGGREGATES = ("candles", "bar_high", "bar_low")


@dataclass(frozen=True)
class ExitDays:
    """Candidate exit days per distinct `band` key. Joining their candles would yield `pairs` rows."""

    rows: DataFrame
    band: Sequence[str]
    since: str | None
    count: int
    pairs: int


@dataclass(frozen=True)
class Spans:
    """Candle data at period, day and single-candle granularity.

    All three tiers share the same columns. A row's `parent` references a `span` in the tier above.
    """

    series: Sequence[str]
    seasons: DataFrame
    days: DataFrame
    singles: DataFrame
    candle_count: int

    @classmethod
    def of(cls, candles: DataFrame, series: Sequence[str] = BY_SYMBOL) -> "Spans":
        """Build the aggregate tiers. This scans the candles eagerly but does not shuffle them."""
        candle_spans = candles.withColumns(
            {
                "parent": unix_date(date_of("bar_time")),
                **dict.fromkeys(["first_time", "last_time"], col("bar_time")),
                **dict.fromkeys(["span", "first_id", "last_id"], col("bar_id")),
                **dict.fromkeys(["high_id", "low_id"], col("bar_id")),
                "candles": lit(1),
            }
        )
        period_id = floor(col("span") / _PERIOD_DAYS).cast("int")
        day_spans = checkpoint(
            _aggregate_parent_spans(candle_spans, series).withColumn(
                "parent", period_id
            )
        )
        period_spans = _aggregate_parent_spans(day_spans, series).withColumn(
            "parent", lit(0)
        )
        day_count, candle_count = _count_rows_and_candles(day_spans)
        summaries = (
            broadcast_if_small(tier, at_most=day_count)
            for tier in (period_spans, day_spans)
        )
        return cls(series, *summaries, candle_spans, candle_count)

    def path_totals(self, trades: DataFrame, until: str) -> DataFrame:
        """Add `path_candles`, `path_high` and `path_low`, which are null for an empty path.

        A trade's path consists of the candles at or after `entry_time` whose `bar_id` is at most
        its `until` column. `trades` is read several times, so it should be materialized.
        """
        path_keys = [*self.series, "entry_time", until]
        entry_time = col("entry_time")
        until_id = col(until)
        overlaps_path = (col("last_time") >= entry_time) & (col("first_id") <= until_id)
        within_path = (col("first_time") >= entry_time) & (col("last_id") <= until_id)

        unresolved_df = self._spread(trades, path_keys).withColumn("parent", lit(0))
        partial_totals = []
        for tier in (self.seasons, self.days):
            overlapping_df = unresolved_df.join(tier, [*self.series, "parent"]).filter(
                overlaps_path
            )
            partial_totals.append(overlapping_df.filter(within_path))
            unresolved_df = overlapping_df.filter(~within_path).select(
                *path_keys, col("span").alias("parent")
            )
        partial_totals.append(
            self._partial_day_totals(checkpoint(unresolved_df), until)
        )

        combined_df = reduce(
            DataFrame.union,
            (df.select(*path_keys, *_PATH_AGGREGATES) for df in partial_totals),
        )
        totals = combined_df.groupBy(*path_keys).agg(
            F.sum("candles").alias("path_candles"),
            F.max("bar_high").alias("path_high"),
            F.min("bar_low").alias("path_low"),
        )
        return trades.join(totals, path_keys, "left")

    def exit_days(self, trades: DataFrame, since: str | None = None) -> ExitDays:
        """Find each trade's candidate exit days, typically its entry day and one other.

        `trades` must have `entry_time` and the levels `upper` and `lower`. If `since` is given, a
        candle whose `bar_id` is below that column of a trade cannot close it.
        """
        band_keys = [
            *self.series,
            "entry_time",
            "upper",
            "lower",
            *filter(None, [since]),
        ]
        extreme_hit_id = least(
            when(col("bar_high") >= col("upper"), col("high_id")),
            when(col("bar_low") <= col("lower"), col("low_id")),
        )
        exit_id_bound = when(
            _is_eligible("first_time", "first_id", since), extreme_hit_id
        )

        initial_columns = {"parent": lit(0), "closed_by": lit(_MAX_ID)}
        probes = self._spread(trades, band_keys).withColumns(initial_columns)
        for tier in (self.seasons, self.days):
            bounded_df = (
                self._may_close(probes, tier, since)
                .groupBy(*band_keys, "parent")
                .agg(F.min(least("closed_by", exit_id_bound)).alias("closed_by"))
                .withColumn(
                    "closed_by", F.min("closed_by").over(Window.partitionBy(*band_keys))
                )
            )
            candidates = self._may_close(bounded_df, tier, since).select(
                *band_keys, col("span").alias("parent"), "closed_by", "candles"
            )
            probes = candidates.drop("candles")

        candidates = checkpoint(candidates)
        row_count, pair_count = _count_rows_and_candles(candidates)
        return ExitDays(
            candidates.drop("candles"), band_keys, since, row_count, pair_count
        )

    def exit_candles(self, days: ExitDays, columns: Sequence[str]) -> DataFrame:
        """Return each band that exits, with the given `columns` of its exit candle."""
        bands = broadcast_if_small(days.rows, at_most=days.count)
        return (
            self._may_close(bands, self.singles, days.since)
            .groupBy(*days.band)
            .agg(*(min_by(name, "bar_id").alias(name) for name in columns))
        )

    def exit_candles_by_sorting(
        self, days: ExitDays, columns: Sequence[str]
    ) -> DataFrame:
        """Compute `exit_candles` by sorting, which avoids join fan-out. Requires `days.since`."""
        segment_keys, probes, candles = self._stretches(days.rows, until="closed_by")
        points = candles.select(
            *segment_keys, *columns, "bar_id", "bar_high", "bar_low"
        )
        hits = join_first_hit(
            probes,
            points.toDF(*segment_keys, *columns, "position", "high", "low"),
            segment_keys,
            start=days.since,
            upper=col("upper"),
            lower=col("lower"),
            rank_by=["position"],
        )
        first_hit_aggs = [
            min_by(f"hit_{name}", "hit_position").alias(name) for name in columns
        ]
        return hits.groupBy(*days.band).agg(*first_hit_aggs)

    def _partial_day_totals(self, days: DataFrame, until: str) -> DataFrame:
        """Add totals for the part of each day that a path covers, using running aggregates."""
        segment_keys, endpoints, candles = self._stretches(days, until)
        candle_values = candles.select(
            *segment_keys, col("bar_id").alias(until), *_PATH_AGGREGATES
        )
        combined_df = candle_values.unionByName(
            endpoints, allowMissingColumns=True
        ).withColumn("is_end", isnotnull("entry_time"))
        return (
            OrderedGroups.of(combined_df, segment_keys, [until, "is_end"])
            .running(
                candles=total(col("candles")),
                bar_high=running_max(col("bar_high")),
                bar_low=running_min(col("bar_low")),
            )
            .rows.filter("is_end")
        )

    def _stretches(
        self, days: DataFrame, until: str
    ) -> tuple[list[str], DataFrame, DataFrame]:
        """Return the segment key columns, along with `days` and the candles keyed by segment.

        A segment is the part of a day that follows an entry. Trades share segments, within which
        only ids need comparing. A day typically has two: one for the whole day and one starting
        at its entry minute.
        """
        day_keys = [*self.series, "parent"]
        midnight = date_from_unix_date("parent").cast("timestamp_ntz")
        days = days.withColumn("from_time", greatest("entry_time", midnight))
        bounds = materialize_lookup(
            days.groupBy(*day_keys, "from_time").agg(F.max(until).alias("until_id"))
        )
        in_segment = (col("bar_time") >= col("from_time")) & (
            col("bar_id") <= col("until_id")
        )
        return (
            [*day_keys, "from_time"],
            days,
            self.singles.join(bounds, day_keys).filter(in_segment),
        )

    def _spread(self, trades: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select and deduplicate `columns`, then repartition across all shuffle partitions.

        The rows are few but expensive to process, and Spark would size partitions by bytes.
        """
        num_partitions = get_shuffle_partitions(trades.sparkSession)
        return (
            trades.select(*columns)
            .distinct()
            .repartition(num_partitions, *self.series, "entry_time")
        )

    def _may_close(
        self, bands: DataFrame, tier: DataFrame, since: str | None
    ) -> DataFrame:
        """Return the spans that may contain a band's exit, whose id is at most `closed_by`."""
        hits_level = (col("bar_high") >= col("upper")) | (
            col("bar_low") <= col("lower")
        )
        within_bound = col("first_id") <= col("closed_by")
        joined_df = bands.join(tier, [*self.series, "parent"])
        return joined_df.filter(
            _is_eligible("last_time", "last_id", since) & within_bound & hits_level
        )


def _is_eligible(time_col: str, id_col: str, since: str | None) -> Column:
    after_entry = col(time_col) >= col("entry_time")
    return after_entry if since is None else after_entry & (col(id_col) >= col(since))


def _aggregate_parent_spans(spans: DataFrame, series: Sequence[str]) -> DataFrame:
    return spans.groupBy(*series, col("parent").alias("span")).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.max("bar_high").alias("bar_high"),
        F.min("bar_low").alias("bar_low"),
        max_by("high_id", "bar_high").alias("high_id"),
        min_by("low_id", "bar_low").alias("low_id"),
        F.sum("candles").alias("candles"),
    )


def _count_rows_and_candles(spans: DataFrame) -> tuple[int, int]:
    return tuple(spans.agg(F.count("*"), zeroifnull(F.sum("candles"))).first())
