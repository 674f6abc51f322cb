"""Distributed row numbers and prefix sums that do not require a group to fit in one task.

Rows are range-partitioned and materialized, which keeps the partition boundaries stable across
reads and task retries. Each partition is then offset by the totals of the preceding partitions. The
offsets take at most one row per shuffle partition regardless of data size, so they are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wickwork.sources.scratch import materialize

_RANGE_COLUMN = "_range"


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global, 0-based `row_number` column."""
    partitioned = materialize(
        _partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    n_preceding = coalesce(
        F.sum(count("*")).over(_preceding_rows_window([], [_RANGE_COLUMN])), lit(0)
    )
    offsets = partitioned.groupBy(_RANGE_COLUMN).agg(
        (n_preceding - F.min("_place")).alias("_shift")
    )
    return partitioned.join(broadcast(offsets), _RANGE_COLUMN).select(
        *df.columns, (col("_place") + col("_shift")).alias("row_number")
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<column>_before` for each of `value_cols`: its sum over preceding rows with equal keys.

    Null is treated as a regular key value.
    """
    partitioned = materialize(_partition_by_range(df, [*keys, *order_by]))
    join_key = struct(*keys, _RANGE_COLUMN).alias("_part")
    preceding_ranges = _preceding_rows_window(keys, [_RANGE_COLUMN])
    offsets = (
        partitioned.groupBy(*keys, _RANGE_COLUMN)
        .agg(
            *(
                F.sum(F.sum(v)).over(preceding_ranges).alias(f"_carried_{v}")
                for v in value_cols
            )
        )
        .dropna("all", subset=[f"_carried_{v}" for v in value_cols])
        .select(join_key, *(f"_carried_{v}" for v in value_cols))
    )

    def build_prefix_sum(value: str) -> Column:
        local_sum = F.sum(value).over(
            _preceding_rows_window([*keys, _RANGE_COLUMN], order_by)
        )
        return (zeroifnull(local_sum) + zeroifnull(f"_carried_{value}")).alias(
            f"{value}_before"
        )

    return (
        partitioned.select("*", join_key)
        .join(broadcast(offsets), "_part", "left")
        .select(*df.columns, *map(build_prefix_sum, value_cols))
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by`, breaking ties by input partition id to split skewed keys."""
    return (
        df.withColumn(_RANGE_COLUMN, spark_partition_id())
        .repartitionByRange(*order_by, _RANGE_COLUMN)
        .withColumn(_RANGE_COLUMN, spark_partition_id())
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
