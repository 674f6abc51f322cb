"""Blocked Bloom filters over 64-bit hashes, built by Spark.

Each hash maps to four bit positions in one 64-bit block, so a lookup reads a single block
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Neither
filter here has false negatives, so both can prefilter rows for an exact check.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
)

from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize

MAX_FILTER_BYTES_KEY = "spark.wickwork.maxSieveBytes"
_DEFAULT_MAX_FILTER_BYTES = str(32 << 20)

_BLOCK_PLACES, _BLOCK_BYTES = 64, 8
_PLACE_SHIFTS, _BLOCK_SHIFT = (0, 6, 12, 18), 24


def find_duplicate_candidates(
    df: DataFrame, hash_column: str, counters_per_row: float = 16
) -> DataFrame:
    """Return all rows with a duplicate `hash_column`, with a false positive rate under 1%.

    Each task builds a sparse counting Bloom filter, and the filters are merged by summing. A row
    with any counter equal to 1 is guaranteed to be unique. The merged filter is a DataFrame of
    blocks, so it scales with the data and need not fit on one machine. `df` is scanned three times.
    """
    hash_value = col(hash_column)
    block = _block_index(
        hash_value, max(1, math.ceil(df.count() * counters_per_row / _BLOCK_PLACES))
    )
    repeated_bits_df = materialize(
        df.select(
            block,
            explode(array_distinct(array(*_bit_positions(hash_value)))).alias("place"),
        )
        .groupBy("_block", "place")
        .count()
        .filter("count > 1")
        .groupBy("_block")
        .agg(bit_or(_single_bit_mask(col("place"))).alias("_above_one"))
    )
    return (
        df.select("*", block)
        .join(broadcast_if_small(repeated_bits_df), "_block")
        .filter(
            col("_above_one").bitwiseAND(_hash_bitmask(hash_value))
            == _hash_bitmask(hash_value)
        )
        .select(*df.columns)
    )


@dataclass(frozen=True)
class Sieve:
    """A broadcast Bloom filter that lets a scan drop rows that cannot match in a later join.

    Its size is capped by `spark.wickwork.maxSieveBytes`. At the default 32 MB, the false positive
    rate is under 0.1% with 4 million members and about 3.3% with 30 million.
    """

    blocks: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_column: str) -> "Sieve":
        """Build a filter from the `hash_column` values of a materialized DataFrame."""
        spark = df.sparkSession
        hash_value = col(hash_column)
        max_bytes = int(spark.conf.get(MAX_FILTER_BYTES_KEY, _DEFAULT_MAX_FILTER_BYTES))
        blocks = np.zeros(max(1, min(df.count(), max_bytes // _BLOCK_BYTES)), np.int64)
        block = _block_index(hash_value, len(blocks))
        masks = (
            df.groupBy(block)
            .agg(bit_or(_hash_bitmask(hash_value)).alias("bits"))
            .toArrow()
        )
        blocks[masks["_block"].to_numpy()] = masks["bits"].to_numpy()
        return cls(spark.sparkContext.broadcast(blocks.view(np.uint64)))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that might be in the filter. Runs inside a task."""
        blocks, hashes = self.blocks.value, hashes.view(np.uint64)
        bits = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _PLACE_SHIFTS)
        )
        return blocks[(hashes >> _BLOCK_SHIFT) % len(blocks)] & bits == bits

    def condition(self, hash_value: Column) -> Column:
        """Return `admits` as a column expression. Only the hashes are sent to Python."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.admits(hashes.to_numpy()))

        return arrow_udf(might_contain, "boolean")(hash_value)


def _block_index(hash_value: Column, num_blocks: int) -> Column:
    return (shiftrightunsigned(hash_value, _BLOCK_SHIFT) % num_blocks).alias("_block")


def _bit_positions(hash_value: Column) -> list[Column]:
    return [
        shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in _PLACE_SHIFTS
    ]


def _single_bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)


def _hash_bitmask(hash_value: Column) -> Column:
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(_single_bit_mask, _bit_positions(hash_value)),
    )
