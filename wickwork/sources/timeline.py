"""A time-partitioned layout for tables queried by time range, such as streaming state.

Filters on TIMESTAMP_NTZ columns cannot use Parquet statistics for data skipping. Each row therefore
also stores an integer minute. Files are clustered by minute and partitioned by month, so a lookup
lists only the relevant partitions and reads only the overlapping pages.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from wickwork.functions.clock import minute_number, month_number, month_of_minute
from wickwork.sources.store import FolderFilter, Layout, Table

_MONTH_COLUMN = "month"
_MONTH_PARTITION_PATTERN = re.compile(rf"{_MONTH_COLUMN}=(-?\d+)")
_MINUTES_PER_DAY = 1440
_MAX_RANGES = 16


@dataclass(frozen=True)
class Timeline:
    """A layout for rows with a timestamp column `start`, or an interval from `start` to `end`.

    In a keyed table, `start` must be part of the key, and `end` must never decrease for a key.
    """

    start: str
    end: str | None = None

    @property
    def layout(self) -> Layout:
        return Layout(self._arrange, partition_by=[_MONTH_COLUMN])

    def read(self, table: Table) -> DataFrame:
        """Read a table and drop the helper columns added by this layout."""
        return table.read().drop(*self._lookups())

    def read_near(
        self, table: Table, batch: DataFrame, margin_minutes: int = 0
    ) -> DataFrame:
        """Read a superset of the stored rows within `margin_minutes` of any row in `batch`.

        `batch` must have the same time columns. It is evaluated eagerly, so it should already be
        materialized. A few late-arriving rows add only their own time ranges to the lookup, not
        the gaps between them and the rest of the batch.
        """
        ranges = [
            (lo - margin_minutes, hi + margin_minutes)
            for lo, hi in self._busy_ranges(batch)
        ]
        overlaps = (
            (self._last >= first) & (self._first <= last) for first, last in ranges
        )
        candidate_rows = table.read(
            reduce(or_, overlaps, lit(False)), self._months_of(ranges)
        )
        return candidate_rows.drop(*self._lookups())

    @property
    def _first(self) -> Column:
        return col(f"{self.start}_minute")

    @property
    def _last(self) -> Column:
        return col(f"{self.end or self.start}_minute")

    def _lookups(self) -> dict[str, Column]:
        time_cols = [self.start, self.end or self.start]
        return {f"{c}_minute": minute_number(c) for c in time_cols} | {
            _MONTH_COLUMN: month_number(time_cols[-1])
        }

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by minute, salting with a row hash to spread skewed minutes."""
        salt = F.hash(*df.columns)
        partitioned_df = df.withColumns(self._lookups()).repartitionByRange(
            self._last, salt
        )
        return partitioned_df.sortWithinPartitions(_MONTH_COLUMN, self._last)

    def _months_of(self, ranges: list[tuple[int, int]]) -> FolderFilter:
        """Build a filter for the month partitions that may overlap the given minute ranges.

        Intervals are partitioned by end month, so later partitions cannot be pruned for them.
        """
        months = [
            (month_of_minute(first), month_of_minute(last)) for first, last in ranges
        ]

        def may_overlap(folder: str) -> bool:
            if not (match := _MONTH_PARTITION_PATTERN.fullmatch(folder)):
                return False
            month = int(match[1])
            is_interval = self.end is not None
            return any(
                first <= month and (is_interval or month <= last)
                for first, last in months
            )

        return may_overlap

    def _busy_ranges(self, batch: DataFrame) -> list[tuple[int, int]]:
        """Return up to `_MAX_RANGES` minute ranges covering `batch`, built from per-day bounds."""
        daily_bounds = (
            batch.withColumns(self._lookups())
            .dropna(subset=self.start)
            .groupBy(floor(self._first / _MINUTES_PER_DAY))
            .agg(F.min(self._first).alias("first"), F.max(self._last).alias("last"))
            .toArrow()
            .sort_by("first")
        )
        if not daily_bounds.num_rows:
            return []
        day_starts = daily_bounds["first"].to_numpy()
        day_ends = np.maximum.accumulate(daily_bounds["last"].to_numpy())
        widest_gaps = np.sort(
            np.argsort(day_ends[:-1] - day_starts[1:])[: _MAX_RANGES - 1]
        )
        starts = day_starts[np.r_[0, widest_gaps + 1]]
        ends = day_ends[np.r_[widest_gaps, -1]]
        return list(zip(starts.tolist(), ends.tolist()))
