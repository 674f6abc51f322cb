"""Mix sources to target weights using quality-weighted sampling.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample without replacement: each document gets an exponential random key divided by its quality, and
documents are selected in ascending key order until the target is reached (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", 2006).

Only keys and sizes are sorted, with range partitioning to split large sources. The result is one
cutoff key per source, so texts are not shuffled unless there are too many sources to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wickwork.llm.ordering import with_row_numbers, with_exclusive_prefix_sums
from wickwork.llm.rows import ROW, nest_rows, map_rows, unnest_rows, utf8
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize

_WHITESPACE_MASK_TABLE = b"".join(
    b" " if bytes([byte]).isspace() else b"x" for byte in range(256)
)
_MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus size.

    Each document appears at most `max_epochs` times.
    """

    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Returns 0 for null.

    Spark's `regexp_count` allocates a string per word, which is several times slower than counting
    word starts. A text that is also scored in the same `select` is sent to Python only once.
    """
    return map_rows(_count_words, "long", utf8(text))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning the weights in `cycle` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit(list(map(float, cycle)))[col("row_number") % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    *,
    size: Column,
    quality: Column
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies`.

    The budget is allocated by `weights` (rows of `source` and `weight`). Any share that a source
    cannot fill within `max_epochs` is redistributed to the others. Documents are never split, so
    each source ends within half a document of its target. The result is deterministic for the same
    rows and seed.

    Null is treated as a regular source. Sources without a positive weight and rows without a
    positive size get zero copies. Rows without a positive quality are sampled last. Rows with the
    same source, id, size and quality all count towards the size but are sampled as one document.

    Texts of any length affect the result only through `size` and `quality`. Both are evaluated
    twice, so materialize them first if they are expensive. Empty input gives empty output. The
    added columns overwrite any of the same name, and all other columns are preserved.
    """
    planned = _with_copies(docs, weights, config, size, quality)
    return unnest_rows(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    *,
    size: Column,
    quality: Column
) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy that `plan_mix` assigns to it."""
    planned = _with_copies(docs, weights, config, size, quality)
    return unnest_rows(
        planned.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    )


def _count_words(text: bytes) -> int:
    return (b" " + text).translate(_WHITESPACE_MASK_TABLE).count(b" x")


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    size: Column,
    quality: Column,
) -> DataFrame:
    keyed = nest_rows(
        docs,
        source=_null_safe_source_key(),
        size=greatest(size.cast("long"), lit(0)),
        quality=greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)),
    ).withColumn("key", _exponential_draw(config.seed) / col("quality"))

    key_sizes = materialize(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    targets = materialize(_compute_source_targets(key_sizes, weights, config))
    n_sources = targets.count()
    remainder = col("target") - col("epochs") * col("source_size")
    cutoffs = (
        with_exclusive_prefix_sums(
            key_sizes.filter("size > 0"), ["source"], ["key"], ["size"]
        )
        .join(broadcast_if_small(targets, n_sources), "source")
        .filter(col("size_before") + col("size") / 2 <= remainder)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    rules = materialize(targets.join(cutoffs, "source", "left"))

    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return keyed.join(broadcast_if_small(rules, n_sources), "source").withColumn(
        "copies", copies
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return struct("source").alias("source")


def _exponential_draw(seed: int) -> Column:
    row_hash = xxhash64(lit(seed), col(ROW)["doc_id"], "size", "quality")
    return -log((shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52)


def _compute_source_targets(
    key_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's `source_size`, `target` size, and the number of full `epochs` in it."""
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        key_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", zeroifnull("weight").cast("double"))
        .withColumn("limit", col("source_size") * config.max_epochs)
    )
    target = least("limit", col("weight") * _size_per_weight(sources, config.budget))
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the size allocated per unit of weight after redistributing capped sources' excess.

    This is water-filling: sources saturate in order of limit / weight. Capping each prefix of that
    order gives a candidate level for the remaining sources, and the highest level is the solution.
    """
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", col("limit") / col("weight")
    )
    remaining_budget = budget * corpus_size - col("limit_before")
    level = try_divide(remaining_budget, total_weight - col("weight_before"))
    ordered = with_exclusive_prefix_sums(
        weighted, [], ["full_at", "source"], ["limit", "weight"]
    )
    return ordered.agg(F.max(level)).first()[0]
