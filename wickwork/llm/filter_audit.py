"""Audit how a cleaning pipeline's filters overlap and what each removes in every possible order.

Each document is reduced to a bitmask of the filters it fails, and documents are counted per mask.
These few counts are additive and are enough to evaluate every order without rescanning the corpus.

Duplicate texts cannot be detected row by row. A counting Bloom filter first excludes the texts that
are definitely unique. Only the remaining candidates are shuffled, once per task and distinct text,
to find the minimum id for each full text.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from enum import Enum
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickwork.llm.bloom import Sieve, find_duplicate_candidates
from wickwork.llm.rows import utf8
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize, materialize_with_cleanup

MAX_FILTERS = 8

_STEPS_SCHEMA = "array<struct<filter_order array<string>, step int, filter string, own int, earlier int>>"
_VERSION_KEY = ["doc_id", "text_hash"]


class TableFilter(Enum):
    """A filter that depends on other rows in the table, including rows that are filtered out."""

    REPEATED_TEXT = "some row with a smaller id has exactly this text"


def count_failures(
    docs: DataFrame,
    filters: Mapping[str, Column | TableFilter],
    part: Column,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Count `documents` by `part` and bitmask of `failed` filters.

    `filters` maps names to failure conditions. The first filter takes the lowest bit, and a null
    condition counts as a pass. `classes` has `doc_id` and boolean columns, such as `toxic`, which
    are each counted separately. A document belongs to a class if any of its rows there is true.

    Every row is counted, and texts are compared in full. A null text equals an empty one. Rows tied
    for the minimum id of their text all pass `REPEATED_TEXT`, as do rows with a null id. A null
    `part` forms its own group, and empty input yields no rows. No column of `docs` is returned, so
    column names cannot collide.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    filters_by_bit = {1 << index: cond for index, cond in enumerate(filters.values())}
    row_filters = {
        bit: cond for bit, cond in filters_by_bit.items() if isinstance(cond, Column)
    }
    mask = sum(
        (when(cond, bit).otherwise(0) for bit, cond in row_filters.items()), lit(0)
    )

    def build() -> DataFrame:
        key_cols = "doc_id", xxhash64(utf8("text")).alias("text_hash")
        masks_df = materialize(
            docs.select(*key_cols, part.alias("part"), mask.alias("failed"))
        )
        if dup_bits := sum(filters_by_bit.keys() - row_filters.keys()):
            flags = _find_duplicate_texts(docs, masks_df).withColumn(
                "repeat_bits", lit(dup_bits)
            )
            masks_df = masks_df.join(
                broadcast_if_small(flags), _VERSION_KEY, "left"
            ).withColumn("failed", col("failed") + zeroifnull("repeat_bits"))
        return _count_by_failure_mask(masks_df, classes)

    return materialize_with_cleanup(docs.sparkSession, build)


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute filter metrics for each `part`, `filter_order` and `step`.

    `counts` is the output of `count_failures`, or a union of such outputs.

    `kept` counts the documents remaining after the step. Documents that fail its `filter` are
    either `removed` at this step or `redundant` (removed earlier); `unique_fails` counts those that
    fail no other filter. `<class>_lost` counts the removed documents in a class. `shapley` sums the
    filter's `removed` over all orders; divide it by the number of orders to get the Shapley value.
    """
    classes = [
        name for name in counts.columns if name not in ("part", "failed", "documents")
    ]
    step_bit = col("own")
    prior_bits = col("earlier")
    n_orders = math.factorial(len(names))

    def weighted_sum(
        weight: Callable[[Column], Column], count_col: str = "documents"
    ) -> Column:
        def add(acc: Column, entry: Column) -> Column:
            return acc + entry[count_col] * weight(entry["failed"]).cast("long")

        return aggregate("masks", lit(0).cast("long"), add)

    def fails_any(mask: Column, filter_bits: Column) -> Column:
        return mask.bitwiseAND(filter_bits) != 0

    def is_removed_at_step(mask: Column) -> Column:
        return fails_any(mask, step_bit) & ~fails_any(mask, prior_bits)

    def shapley_weight(mask: Column) -> Column:
        """Split the orders evenly among the failed filters, as each comes first equally often."""
        return when(fails_any(mask, step_bit), n_orders / bit_count(mask)).otherwise(0)

    sum_exprs = [F.sum(name).alias(name) for name in ("documents", *classes)]
    return (
        counts.groupBy("part", "failed")
        .agg(*sum_exprs)
        .groupBy("part")
        .agg(collect_list(struct("failed", "documents", *classes)).alias("masks"))
        .select(
            "*",
            inline(from_json(lit(json.dumps(list(_iter_steps(names)))), _STEPS_SCHEMA)),
        )
        .select(
            *("part", "filter_order", "step", "filter"),
            weighted_sum(lambda mask: ~fails_any(mask, prior_bits + step_bit)).alias(
                "kept"
            ),
            weighted_sum(is_removed_at_step).alias("removed"),
            weighted_sum(
                lambda mask: fails_any(mask, step_bit) & fails_any(mask, prior_bits)
            ).alias("redundant"),
            weighted_sum(lambda mask: mask == step_bit).alias("unique_fails"),
            *(
                weighted_sum(is_removed_at_step, name).alias(f"{name}_lost")
                for name in classes
            ),
            weighted_sum(shapley_weight).alias("shapley"),
        )
    )


def _iter_steps(names: Sequence[str]) -> Iterator[dict]:
    """Yield each step of each permutation, with bitmasks for its `own` and `earlier` filters."""
    for order in permutations(names):
        bits = [1 << names.index(name) for name in order]
        for index, name in enumerate(order):
            masks = {"own": bits[index], "earlier": sum(bits[:index])}
            yield {"filter_order": order, "step": index + 1, "filter": name, **masks}


def _find_duplicate_texts(docs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text_hash` of rows duplicating an earlier text, without skewed joins."""
    candidates = materialize(
        find_duplicate_candidates(
            hashed_docs.select(*_VERSION_KEY).dropna(), "text_hash"
        ).distinct()
    )
    is_candidate = Sieve.of(candidates, "text_hash").condition(xxhash64("text"))
    first_occurrences = (
        docs.select("doc_id", utf8("text").alias("text"))
        .filter(is_candidate)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", xxhash64("text").alias("text_hash"))
    )
    return materialize(candidates.join(first_occurrences, _VERSION_KEY, "left_anti"))


def _count_by_failure_mask(masks_df: DataFrame, classes: DataFrame | None) -> DataFrame:
    count_exprs = [count("*").alias("documents")]
    if classes is not None:
        class_names = classes.drop("doc_id").columns
        memberships = struct(*(bool_or(name).alias(name) for name in class_names))
        doc_classes = materialize(
            classes.groupBy("doc_id").agg(memberships.alias("classes"))
        )
        masks_df = masks_df.join(broadcast_if_small(doc_classes), "doc_id", "left")
        count_exprs += [
            count_if(col("classes")[name]).alias(name) for name in class_names
        ]
    return masks_df.groupBy("part", "failed").agg(*count_exprs)
