"""Skew-tolerant running aggregates, row numbers and lag/lead over ordered groups.

A window processes each group in one task, and one symbol or run may hold a third of a table. Large
groups are therefore split into contiguous slices at sampled sort-key boundaries. Windows run per
slice, and each slice receives either one summary row or a few overlapping rows from the others.
Results do not depend on the boundaries, and a table without large groups uses a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wickwork.session import get_shuffle_partitions
from wickwork.sources.scratch import checkpoint, checkpoint_compacted, materialize

SLICE = "_slice"
UNSLICED = -1

MIN_SLICE_ROWS_SETTING = "spark.wickwork.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "25000"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_RANGES_PER_JOIN = 16


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the session's configured minimum number of rows per slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS))


@dataclass(frozen=True)
class Running:
    """A running aggregate that can be computed per slice and then merged across slices.

    `over_window` aggregates `value` in order. `over_slice` aggregates a whole slice without
    sorting, using `value` and the row's sort key. `combine` merges an earlier and a later result.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Running":
        """Return the same aggregate over preceding rows only, excluding the current row."""
        return replace(self, last_row=-1)


def total(value: Column) -> Running:
    """Return a running sum, which is null until the first non-null value."""
    return Running(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def running_count() -> Running:
    """Return a running count, equal to the 1-based row number within the group."""
    return total(lit(1))


def running_max(value: Column) -> Running:
    """Return a running maximum."""
    return Running(value, F.max, lambda v, _: F.max(v), greatest)


def running_min(value: Column) -> Running:
    """Return a running minimum."""
    return Running(value, F.min, lambda v, _: F.min(v), least)


def running_last(value: Column) -> Running:
    """Return a running aggregate that forward-fills the last non-null value."""
    return Running(
        value,
        over_window=lambda v: last(v, ignorenulls=True),
        over_slice=lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        combine=lambda previous, current: coalesce(current, previous),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, with each row's slice in `sliced[SLICE]`.

    Slices of a large group are numbered from 0 to at most `last_slice`; other rows have `UNSLICED`.
    `worthwhile_tasks` estimates useful parallelism: the number of minimum-size slices in the data.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    last_slice: int
    worthwhile_tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Split large groups into slices, eagerly sampling the input to choose the boundaries.

        If `df` is expensive, pass as `sized_like` a cheap table with a similar distribution of keys
        and order values, such as its upstream input. `df` is then computed only once.
        """
        sizing_df = df if sized_like is None else sized_like
        min_rows = get_min_slice_rows(df.sparkSession)
        unsliced = df.withColumn(SLICE, lit(UNSLICED))
        if sizing_df.offset(min_rows * _SLICES_PER_PARTITION).isEmpty():
            return cls(unsliced, keys, order, last_slice=0, worthwhile_tasks=1)

        fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
        sample = checkpoint_compacted(
            sizing_df.select(*keys, *order).sample(fraction, seed=0).dropna()
        )
        num_tasks = sample.count() // _SAMPLES_PER_SLICE + 1
        boundaries, last_slice = _compute_slice_boundaries(
            sample, keys, order, finest_slices=num_tasks
        )
        if last_slice == 0:
            return cls(unsliced, keys, order, last_slice, num_tasks)
        if sized_like is not None:
            df = materialize(df)
        sliced = _assign_slices(df, boundaries, keys, order, last_slice)
        return cls(sliced, keys, order, last_slice, num_tasks)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    @property
    def is_cut(self) -> bool:
        return self.last_slice > 0

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition `df`, which must use these slices, so that each slice is in one partition.

        Slices vary in size, so each core gets several tasks when there are enough rows.
        """
        spark = df.sparkSession
        target_tasks = _SLICES_PER_PARTITION * spark.sparkContext.defaultParallelism
        num_tasks = min(
            self.worthwhile_tasks, max(get_shuffle_partitions(spark), target_tasks)
        )
        return df.repartition(num_tasks, *self.keys, SLICE)

    def running(self, **columns: Running) -> "OrderedGroups":
        """Add running aggregates.

        Chained calls share one shuffle and one sort. If groups are sliced, each call first makes
        one pass over the large groups to compute the aggregates carried between slices.
        """
        window = self.within_slice
        start = Window.unboundedPreceding
        local_aggs = {
            name: agg.over_window(agg.value).over(
                window.rowsBetween(start, agg.last_row)
            )
            for name, agg in columns.items()
        }
        sliced = self.sliced.withColumns(local_aggs)
        if self.is_cut:
            merged_aggs = {
                name: agg.combine(col(f"_earlier_{name}"), col(name))
                for name, agg in columns.items()
            }
            sliced = (
                sliced.join(self._earlier_slices(columns), [*self.keys, SLICE], "left")
                .withColumns(merged_aggs)
                .select(*sliced.columns)
            )
        return replace(self, sliced=sliced)

    def with_neighbours(
        self,
        preceding: int,
        following: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add `columns(window)`, which may read up to `preceding` rows back and `following` ahead.

        The sort key must be unique, and the boundaries must have been sampled from these same rows.
        This ensures every interior slice is long enough to supply the overlap its neighbours need.
        """
        if max(preceding, following) > _SAMPLES_PER_SLICE:
            raise ValueError(
                f"a neighbourhood reaches at most {_SAMPLES_PER_SLICE} rows each way"
            )
        padded = self.sliced.withColumn("_lent", lit(False))
        for count, direction, offset in ((preceding, desc, 1), (following, asc, -1)):
            if self.is_cut and count:
                padded = padded.unionByName(self._edge_rows(count, direction, offset))
        return (
            padded.withColumns(columns(self.within_slice))
            .filter(~col("_lent"))
            .drop("_lent", SLICE)
        )

    def _earlier_slices(self, columns: dict[str, Running]) -> DataFrame:
        """Aggregate the slices preceding each slice, returning at most two rows per boundary."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.filter(col(SLICE) != UNSLICED)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg.over_slice(agg.value, sort_key).alias(n)
                    for n, agg in columns.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg.over_window(col(name)).over(preceding_slices).alias(f"_earlier_{name}")
            for name, agg in columns.items()
        ]
        return broadcast(checkpoint(summaries.select(*self.keys, SLICE, *prefix_aggs)))

    def _edge_rows(
        self, count: int, direction: Callable[[str], Column], offset: int
    ) -> DataFrame:
        """Return `count` rows from one end of each slice, reassigned to the adjacent slice."""
        edge_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(direction, self.order)
        )
        return (
            self.sliced.filter(col(SLICE) != UNSLICED)
            .withColumn("_place", row_number().over(edge_window))
            .filter(col("_place") <= count)
            .drop("_place")
            .withColumns({SLICE: col(SLICE) + offset, "_lent": lit(True)})
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add `id`, a consecutive 1-based row number within each group."""
    return (
        OrderedGroups.of(df, keys, order, sized_like).running(id=running_count()).rows
    )


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str], finest_slices: int
) -> tuple[DataFrame, int]:
    """Return each large group's sorted slice boundaries and the maximum boundary count per group.

    A group is large if it would fill a shuffle partition by itself. Slices grow with the table, so
    the boundary count is limited by the partition count, not the data size. Boundaries are
    collected to the driver so that every plan branch and retried task sees the same values.
    """
    spark = sample.sparkSession
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    sort_keys = sort_array(collect_list(struct(*order)))
    split_points = F.filter(
        sort_keys, lambda _, i: (i > 0) & (i % _SAMPLES_PER_SLICE == 0)
    )
    boundaries = (
        sample.sample(min(1.0, max_slices / finest_slices), seed=1)
        .groupBy(*keys)
        .agg(split_points.alias("_cuts"))
        .filter(size("_cuts") >= _SLICES_PER_PARTITION)
    )
    collected = boundaries.toArrow()
    return spark.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"]), default=0
    )


def _assign_slices(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last_slice: int,
) -> DataFrame:
    """Assign each row a slice using broadcast joins on successively narrower ranges of slices."""
    widths = [1]
    while widths[0] * _RANGES_PER_JOIN <= last_slice:
        widths.insert(0, widths[0] * _RANGES_PER_JOIN)

    first_slice = col("_first")
    lower = col("_opening")
    upper = col("_closing")
    in_range = (lower.isNull() | _is_at_or_after(order, lower)) & ~_is_at_or_after(
        order, upper
    )
    sliced = df.withColumn(SLICE, lit(0))
    for width in widths:
        ranges = boundaries.withColumn(
            "_first", explode(sequence(lit(0), size("_cuts"), lit(width)))
        ).select(
            *(col(key).alias(f"_of_{key}") for key in keys),
            (first_slice - first_slice % (width * _RANGES_PER_JOIN)).alias(
                f"_of_{SLICE}"
            ),
            first_slice,
            get("_cuts", first_slice - 1).alias("_opening"),
            get("_cuts", first_slice + width - 1).alias("_closing"),
        )
        key_conditions = [col(name) == col(f"_of_{name}") for name in (*keys, SLICE)]
        sliced = sliced.join(
            broadcast(ranges), [*key_conditions, in_range], "left"
        ).select(*df.columns, first_slice.alias(SLICE))
    return sliced.fillna({SLICE: UNSLICED})


def _is_at_or_after(order: Sequence[str], boundary: Column) -> Column:
    """Check if a row sorts at or after `boundary`. Nulls sort first; boundaries contain none."""
    result = lit(True)
    for name in reversed(order):
        result = (col(name) > boundary[name]) | ((col(name) == boundary[name]) & result)
    return coalesce(result, lit(False))
