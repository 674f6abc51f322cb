"""Benchmark decontamination: detect test-set passages in training documents using winnowing.

1. Test items and documents are winnowed the same way, so a shared window gives both the same
   fingerprint.
2. Document fingerprints are joined to item fingerprints. A size-bounded Bloom filter (`Sieve`) of
   the item fingerprints first drops nearly all non-matches on the map side.
3. Each hit is expanded to the full windows around it, on both sides, and windows with the same
   words are matched. This is an equi-join, so a phrase common to many items and documents produces
   no pairs unless they share a full window.
4. Each document's matched windows are merged into maximal passages.

Texts are read once and never shuffled, and the test set may be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from wickwork.llm.bloom import Sieve
from wickwork.llm.rows import nest_rows, document_key, evaluate_once, unnest_rows, utf8
from wickwork.llm.spans import prefix_scan
from wickwork.llm.winnowing import SEGMENT_TYPE, SelectorFn, winnow
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters for contamination detection.

    Every shared run of `window_words` words is detected, as is any shorter item that occurs in
    full. `gram_words` affects only performance: shorter k-grams produce fewer fingerprints, but
    more hits that do not expand to a matching window.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("windows and k-grams take at least one word")


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: Winnowing = Winnowing()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items` and `passages` for each row of `docs`.

    `items` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with only A-Z lowercased. A passage is a maximal run of words covered by
    matched windows, given as `start` and `end` code point offsets and a `words` count; `n_hit` is
    the sum of those counts. The output `items` column holds the sorted, distinct matching item ids.

    Null and empty texts have no words, and long texts are never truncated. Duplicate rows get the
    same result, and duplicate items count once. An item with a null id contributes to `n_hit` but
    is not listed. Empty `items` yields no matches, and empty `docs` yields no rows. Other columns
    are ignored, regardless of name.
    """
    contamination = _compute_contamination(docs, items, settings)
    return contamination.select("key.doc_id", "n_words", "n_hit", "items", "passages")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: Winnowing = Winnowing(),
    max_share: float = 0.0,
) -> DataFrame:
    """Drop the rows in which `find_contamination` matches more than `max_share` of the words."""
    is_contaminated = col("n_hit") > max_share * col("n_words")
    drop_keys = (
        _compute_contamination(docs, items, settings)
        .filter(is_contaminated)
        .select("key")
    )
    keyed_docs = nest_rows(docs, key=document_key())
    return unnest_rows(
        keyed_docs.join(broadcast_if_small(drop_keys), "key", "left_anti")
    )


def _compute_contamination(
    docs: DataFrame, items: DataFrame, settings: Winnowing
) -> DataFrame:
    def build() -> DataFrame:
        item_windows = materialize(_item_windows(items, settings))
        widths = [
            row.width for row in item_windows.select("width").distinct().collect()
        ]
        fingerprints = materialize(item_windows.select("fingerprint").distinct())
        bloom = Sieve.of(fingerprints, "fingerprint")
        winnowed_docs = materialize(
            _apply_winnowing(
                docs,
                document_key(),
                widths,
                settings,
                lambda _, hashes, __: bloom.admits(hashes),
            )
        )
        hits = _stretches(winnowed_docs).join(
            broadcast_if_small(fingerprints), "fingerprint"
        )
        item_lookup = item_windows.select(
            "fingerprint", "digest", col("key").alias("item_id")
        )
        matched = (
            _expand_to_windows(hits)
            .join(broadcast_if_small(item_lookup), ["fingerprint", "digest"])
            .groupBy("key")
            .agg(
                collect_set("item_id").alias("items"),
                collect_set("window").alias("windows"),
            )
            .select(
                "key",
                sort_array("items").alias("items"),
                _merge_windows(col("windows")),
            )
        )
        return (
            winnowed_docs.filter(isnotnull("n_words"))
            .select("key", "n_words")
            .join(matched, "key", "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("items", "passages")}
            )
            .withColumn("n_hit", _array_sum(col("passages.words")))
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _item_windows(items: DataFrame, settings: Winnowing) -> DataFrame:
    def is_item_width(width: int, _: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.minimum(n_words, settings.window_words) == width

    widths = range(1, settings.window_words + 1)
    segments = _stretches(
        _apply_winnowing(items, col("item_id"), widths, settings, is_item_width)
    )
    return _expand_to_windows(segments).drop("window").distinct()


def _apply_winnowing(
    df: DataFrame,
    key: Column,
    widths: Sequence[int],
    settings: Winnowing,
    choose: SelectorFn,
) -> DataFrame:
    texts = df.select(key.alias("key"), utf8("text").alias("text"))
    new_cols = {"n_words": "long", "stretch": from_arrow_type(SEGMENT_TYPE)}
    schema = texts.select(
        "key", *(lit(None).cast(t).alias(n) for n, t in new_cols.items())
    ).schema
    winnow_batches = partial(
        winnow, widths=widths, gram_words=settings.gram_words, choose=choose
    )
    return texts.mapInArrow(winnow_batches, schema)


def _stretches(winnowed: DataFrame) -> DataFrame:
    return winnowed.filter(isnull("n_words")).select("key", "stretch.*")


def _expand_to_windows(segments: DataFrame) -> DataFrame:
    """Explode segments into sliding windows, each with its bounds and a `digest` of its words."""
    offset, width = col("at"), col("width")

    def make_position(word_offset: Column, code_point: Column) -> Column:
        return struct(
            (col("first_word") + word_offset).alias("word"), code_point.alias("at")
        )

    window_text = array_join(
        F.slice("words", offset + 1, width).cast("array<string>"), " "
    )
    window = struct(
        make_position(offset, col("starts")[offset]).alias("opens"),
        make_position(offset + width, col("ends")[offset + width - 1]).alias("closes"),
    )
    digest = unhex(sha2(window_text, 256)).alias("digest")
    exploded = segments.withColumn(
        "at", explode(sequence(lit(0), size("words") - width))
    )
    return exploded.select(
        "key", "width", "fingerprint", digest, window.alias("window")
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows using a running maximum of their end positions."""

    def build_passages(intervals: Column, max_ends: Column) -> Column:
        def is_passage_start(index: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, index - 1)["word"], lit(-1))
            return intervals[index]["opens"]["word"] > prev_max_end

        def to_passage(index: Column, next_index: Column) -> Column:
            start = intervals[index]["opens"]
            end = max_ends[coalesce(next_index, count) - 1]
            n_words = (end["word"] - start["word"]).alias("words")
            return struct(start["at"].alias("start"), end["at"].alias("end"), n_words)

        count = size(intervals)
        starts = F.filter(sequence(lit(0), count - 1), is_passage_start)
        return evaluate_once(
            starts, lambda idx: zip_with(idx, F.slice(idx, 2, count), to_passage)
        )

    def merge_sorted(intervals: Column) -> Column:
        return evaluate_once(
            prefix_scan(intervals["closes"], greatest),
            lambda max_ends: build_passages(intervals, max_ends),
        )

    return evaluate_once(sort_array(windows), merge_sorted).alias("passages")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
