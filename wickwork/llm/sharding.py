"""Deterministic shuffling into shards of equal row counts, using a Feistel permutation.

Rows are numbered in a given order, and a keyed permutation maps each row number to its shuffled
position. Shard and slot are computed arithmetically from the position, and the mapping is
invertible.

The Feistel network's domain is the smallest perfect square that covers all row numbers.
Out-of-range values are permuted again until they are in range, known as cycle walking (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Only built-in Spark expressions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from wickwork.llm.ordering import with_row_numbers
from wickwork.llm.rows import nest_rows, unnest_rows

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection on the integers 0 to `size - 1`, determined by `seed`."""

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        return self._walk(index, self._encipher)

    def backward(self, position: Column) -> Column:
        return self._walk(position, self._decipher)

    @property
    def _side(self) -> int:
        return math.isqrt(max(0, self.size - 1)) + 1

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply `permute` repeatedly until the result is in range (cycle walking).

        No value is visited twice, so the number of out-of-range values bounds the extra steps.
        Only about one in `sqrt(size)` rows needs an extra step.
        """
        initial = permute(value.cast("long"))
        max_steps = self._side**2 - self.size
        cycle_walked = aggregate(
            array_repeat(lit(True), max_steps),
            initial,
            lambda acc, _: when(acc < self.size, acc).otherwise(permute(acc)),
        )
        return when(initial < self.size, initial).otherwise(cycle_walked)

    def _encipher(self, value: Column) -> Column:
        left, right = self._halves(value)
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, pmod(
                left + self._scramble(right, round_index), self._side
            )
        return left * self._side + right

    def _decipher(self, value: Column) -> Column:
        left, right = self._halves(value)
        for round_index in reversed(range(_FEISTEL_ROUNDS)):
            left, right = (
                pmod(right - self._scramble(left, round_index), self._side),
                left,
            )
        return left * self._side + right

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _scramble(self, half: Column, round_index: int) -> Column:
        return xxhash64(lit(self.seed), lit(round_index), half) % self._side


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order: Sequence[Column] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `row_number`, `shard` and a zero-based `slot`. Shard sizes differ by at most one row.

    Rows are numbered by `order`, which defaults to `doc_id` (nulls first) and a hash of the text.
    Ties get consecutive numbers in arbitrary order; otherwise the result is independent of input
    order and partitioning. `Permutation(num_rows, seed).backward(slot * num_shards + shard)`
    recovers the row number.

    Null, empty and very long texts and duplicate rows get no special handling. Empty input gives
    empty output. The added columns overwrite any of the same name; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    order = order or [col("doc_id"), xxhash64("text")]
    sort_keys = {f"key_{index}": column for index, column in enumerate(order)}
    numbered = with_row_numbers(nest_rows(docs, **sort_keys), list(sort_keys))
    permutation = Permutation(numbered.count(), seed)
    position = col("position")
    sharded = numbered.withColumn(
        "position", permutation.forward(col("row_number"))
    ).withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": _integer_divide(position, num_shards),
        }
    )
    return unnest_rows(sharded, "row_number", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot in filename order.

    A large shard can be written by multiple tasks.
    """
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
