"""Rolling windows and exponential smoothing over series of any length.

Both require a consecutive, 1-based `id` within each series, as assigned by
`ordered.add_row_numbers`. Each series is split into blocks by id range and windows are partitioned
by block, so a long series is distributed across the cluster.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from wickwork.operators.ordered import get_min_slice_rows

_BLOCK = "_block"
_BLOCK_TO_OVERLAP_RATIO = 8
_MAX_SMOOTHING_BLOCK_ROWS = 4096
# On a natural log scale: the maximum weight decay per block, and where a double underflows to zero.
_FADING_IN_BLOCK, _FADING_TO_ZERO = 400, 745


def map_overlapping_blocks(
    df: DataFrame,
    keys: Sequence[str],
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply `add_columns(df, window)` over overlapping blocks of each series.

    Results may depend on up to `before` preceding and `after` following rows. Each block is padded
    with those rows from adjacent blocks, and the padding is dropped afterwards.
    """
    block_size = max(
        get_min_slice_rows(df.sparkSession), _BLOCK_TO_OVERLAP_RATIO * (before + after)
    )
    row_id = col("id")
    block_ids = sequence(
        _block_index(row_id - after, block_size),
        _block_index(row_id + before, block_size),
    )
    padded_df = df.withColumn(_BLOCK, explode(block_ids))
    return (
        add_columns(padded_df, Window.partitionBy(*keys, _BLOCK).orderBy("id"))
        .filter(col(_BLOCK) == _block_index(row_id, block_size))
        .drop(_BLOCK)
    )


@dataclass(frozen=True)
class ExponentialSmoothing:
    """The recurrence `weight * value + (1 - weight) * previous`, seeded by `value` at `first_id`."""

    value: Column
    weight: float
    first_id: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError(
                f"a smoothing weight lies between 0 and 1, not at {self.weight}"
            )

    @property
    def fading_per_row(self) -> float:
        return -math.log1p(-self.weight)

    def left_after(self, steps: Column) -> Column:
        return F.pow(lit(1 - self.weight), steps)

    def contribution(self) -> Column:
        row_id = col("id")
        row_weight = when(row_id == self.first_id, 1.0).when(
            row_id > self.first_id, self.weight
        )
        return row_weight * self.value.cast("double")


def with_exponential_smoothing(
    df: DataFrame, keys: Sequence[str], **columns: ExponentialSmoothing
) -> DataFrame:
    """Add exponentially smoothed columns, null before their `first_id`. `df` is read twice.

    The recurrence is linear, so each row's contribution can be decayed to the end of its block and
    summed, both as a running sum and as a block total. Block totals are carried forward to later
    blocks until their weight underflows to zero in double precision.
    """
    max_decay_rate = max(smoothing.fading_per_row for smoothing in columns.values())
    block_size = min(_MAX_SMOOTHING_BLOCK_ROWS, int(_FADING_IN_BLOCK / max_decay_rate))
    position = (col("id") - 1) % block_size + 1
    blocks_df = df.withColumn(_BLOCK, _block_index(col("id"), block_size))
    series_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy("id")

    def decay_to_block_end(smoothing: ExponentialSmoothing) -> Column:
        return smoothing.contribution() * smoothing.left_after(block_size - position)

    def compute_carryover(smoothing: ExponentialSmoothing) -> Column:
        lookback_blocks = math.ceil(
            _FADING_TO_ZERO / (smoothing.fading_per_row * block_size)
        )
        lookback_window = series_window.rowsBetween(-lookback_blocks, -1)
        block_totals = collect_list(F.sum(decay_to_block_end(smoothing))).over(
            lookback_window
        )
        block_decay = smoothing.left_after(lit(block_size))
        return aggregate(
            block_totals, lit(0.0), lambda acc, total: acc * block_decay + total
        )

    def build_smoothed_column(name: str, smoothing: ExponentialSmoothing) -> Column:
        local_sum = F.sum(decay_to_block_end(smoothing)).over(
            block_window
        ) / smoothing.left_after(block_size - position)
        return (
            local_sum + col(f"_before_{name}") * smoothing.left_after(position)
        ).alias(name)

    carryover_df = blocks_df.groupBy(*keys, _BLOCK).agg(
        *(
            compute_carryover(smoothing).alias(f"_before_{name}")
            for name, smoothing in columns.items()
        )
    )
    return blocks_df.join(carryover_df, [*keys, _BLOCK]).select(
        *df.columns,
        *(
            build_smoothed_column(name, smoothing)
            for name, smoothing in columns.items()
        ),
    )


def _block_index(row_id: Column, block_size: int) -> Column:
    return floor((row_id - 1) / block_size)
