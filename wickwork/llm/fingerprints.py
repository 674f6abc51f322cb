"""Fixed-size fingerprints for recovering the paragraph-level diff between two document versions.

A fingerprint is a sketch of a text's distinct paragraphs, so order and duplicates are ignored and a
null text has the same fingerprint as an empty one. Paragraphs are stripped of surrounding
whitespace. A paragraph ends at the end of a line, or after a sentence whose byte sum modulo 200 is
less than its byte length. This content-defined chunking splits about every 200 bytes regardless of
line length, and an edit does not shift other boundaries.

A comparison is a struct of `removed` and `added` (paragraph digests), `likeness` (Jaccard
similarity, 1 if neither text has paragraphs) and the `width` of the sketches used.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wickwork.llm.rows import (
    slice_by_bytes,
    document_key,
    flatten_bytes,
    group_into_lists,
    map_slices,
    utf8,
)
from wickwork.llm.sketch import Sketches
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize

# Cells per sketch row. A sketch can usually decode up to about 1.5 * width differing paragraphs.
DEFAULT_WIDTH = 8

_TYPICAL_PARAGRAPH_BYTES = 200
_SPARK_HASH_SEED = 42
_COMPARISON_SCHEMA = (
    "removed array<long>, added array<long>, likeness double, width int"
)


def split_paragraphs(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Split texts into paragraphs, returning the source text indices and paragraphs in order."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    )

    ends_line = np.zeros(len(word_ends) + 1, bool)
    ends_line[np.searchsorted(word_starts, np.flatnonzero(data == ord("\n")))] = True
    last_words = np.flatnonzero(
        ends_line[1:] | np.isin(data[word_ends - 1], list(b".!?"))
    )
    starts, ends = word_starts[np.r_[0, last_words + 1][:-1]], word_ends[last_words]

    sums = np.add.reduceat(
        data, np.column_stack([starts, ends]).ravel(), dtype=np.int64
    )[::2]
    splits = np.flatnonzero(
        ends_line[last_words + 1] | (sums % _TYPICAL_PARAGRAPH_BYTES < ends - starts)
    )
    starts, ends, raw = starts[np.r_[0, splits + 1][:-1]], ends[splits], data.tobytes()
    paragraphs = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.searchsorted(offsets, starts, "right") - 1, paragraphs


def paragraph_digests(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct paragraph digests, which match Spark's `xxhash64`."""
    return pa.concat_arrays(
        [_distinct_digests(texts[rows]) for rows in slice_by_bytes(texts)]
    )


def list_paragraphs(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `paragraph` and `digest` per paragraph, to look up a comparison's digests.

    Null or blank texts yield no rows. Duplicate paragraphs yield one row per occurrence.
    """

    def split(texts: pa.Array) -> pa.Array:
        text_indices, paragraphs = split_paragraphs(texts)
        return group_into_lists(
            text_indices, pa.array(paragraphs, pa.binary()), len(texts)
        )

    parts = map_slices(split, "array<binary>", col("text"))
    exploded = docs.select(
        "doc_id", explode(parts.cast("array<string>")).alias("paragraph")
    )
    return exploded.withColumn("digest", xxhash64("paragraph"))


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a fingerprint of `64 * width` characters covering the full text, at any length."""
    return map_slices(
        lambda t: Sketches.of(paragraph_digests(t), width).to_texts(), "string", text
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two fingerprints without reading the source texts.

    Returns null if either is null or too many paragraphs differ. Comparing fingerprints of
    different widths raises an error.
    """

    def compare(*sides: pa.Array) -> pa.Array:
        lengths = np.stack(
            [pc.binary_length(side).to_numpy() for side in sides], axis=1
        )
        groups = [
            np.flatnonzero((lengths == pair).all(1))
            for pair in np.unique(lengths, axis=0)
        ]
        results = [
            _compare(
                *(Sketches.from_texts(side.take(rows).to_pylist()) for side in sides)
            )
            for rows in groups
        ]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(groups)))

    both_non_null = old.isNotNull() & new.isNotNull()
    sides = (
        when(both_non_null, side).otherwise(_empty_fingerprint(1))
        for side in (old, new)
    )
    return when(both_non_null, map_slices(compare, _COMPARISON_SCHEMA, *sides))


def compare_texts(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compare two texts by fingerprint, doubling the sketch width until decoding succeeds."""
    return compare_with_each(old, [new], width)["comparisons"][0]


def compare_with_each(
    text: Column, others: Sequence[Column], width: int = DEFAULT_WIDTH
) -> Column:
    """Like `compare_texts`, but against several versions, splitting and hashing each text once.

    Returns a struct of `fingerprints` (`text` first, then `others`) and the `comparisons` of `text`
    with each of `others`. Each batch is decoded together, since a peeling pass costs little more
    for many sketches than for a few.
    """

    def compare(*texts: pa.Array) -> pa.Array:
        old, *new = versions = list(map(paragraph_digests, texts))
        fingerprints = [Sketches.of(version, width).to_texts() for version in versions]
        comparisons = [_compare_with_retry(old, version, width) for version in new]
        fields = _stack_columns(fingerprints), _stack_columns(comparisons)
        return pa.StructArray.from_arrays(fields, ["fingerprints", "comparisons"])

    result_type = (
        f"fingerprints array<string>, comparisons array<struct<{_COMPARISON_SCHEMA}>>"
    )
    return arrow_udf(compare, result_type)(*map(utf8, [text, *others]))


def compare_versions(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two corpora, returning one row of comparison fields per `doc_id` in either.

    Only fingerprints are joined; texts are fetched only for documents that changed too much to
    decode. A missing version is treated as empty, and rows with a null id are dropped. Rows are
    deduplicated by id, keeping the text with the smallest hash. Two empty inputs yield no rows.
    Other columns are ignored, regardless of name.
    """
    compared = materialize(
        _compute_fingerprints(old, "old", width)
        .join(_compute_fingerprints(new, "new", width), "doc_id", "full")
        .fillna(_empty_fingerprint(width), ["old", "new"])
        .withColumn("comparison", compare_fingerprints(col("old"), col("new")))
        .drop("old", "new")
    )
    undecoded = compared.filter(isnull("comparison"))
    retried = (
        _fetch_texts(old, "old", undecoded)
        .join(_fetch_texts(new, "new", undecoded), "doc_id", "full")
        .select("doc_id", compare_texts(col("old"), col("new"), 2 * width))
    )
    decoded = compared.filter(isnotnull("comparison")).select("doc_id", "comparison")
    return decoded.union(retried).select("doc_id", "comparison.*")


def _distinct_digests(texts: pa.Array) -> pa.ListArray:
    text_indices, paragraphs = split_paragraphs(texts)
    hashes = (xxh64_intdigest(paragraph, _SPARK_HASH_SEED) for paragraph in paragraphs)
    pairs = np.stack(
        [np.fromiter(hashes, np.uint64, len(paragraphs)).view(np.int64), text_indices]
    )
    pairs = pairs[:, np.lexsort(pairs)]
    digests, text_indices = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
    return group_into_lists(text_indices, digests, len(texts))


def _empty_fingerprint(width: int) -> str:
    return (
        Sketches.of(pa.array([[]], pa.list_(pa.int64())), width).to_texts()[0].as_py()
    )


def _compare_with_retry(
    old: pa.ListArray, new: pa.ListArray, width: int
) -> pa.StructArray:
    results = _compare(Sketches.of(old, width), Sketches.of(new, width))
    if not results.null_count:
        return results
    needs_retry = results.is_null().to_numpy(zero_copy_only=False)
    indices = np.arange(len(results))
    retried = _compare_with_retry(
        old.filter(needs_retry), new.filter(needs_retry), 2 * width
    )
    indices[needs_retry] = len(results) + np.arange(len(retried))
    return pa.concat_arrays([results, retried]).take(indices)


def _compare(old: Sketches, new: Sketches) -> pa.StructArray:
    removed, added, is_decoded = old.difference(new)
    n_shared = old.sizes - removed.value_lengths().to_numpy()
    n_union = old.sizes + added.value_lengths().to_numpy()
    jaccard = np.divide(n_shared, n_union, out=np.ones(len(n_union)), where=n_union > 0)
    fields = removed, added, jaccard, np.full(len(n_union), old.width, np.int32)
    names = "removed", "added", "likeness", "width"
    return pa.StructArray.from_arrays(fields, names, mask=pa.array(~is_decoded))


def _stack_columns(columns: Sequence[pa.Array]) -> pa.ListArray:
    """Combine the columns into one list of values per row."""
    n_rows = len(columns[0])
    row, column = np.divmod(np.arange(n_rows * len(columns)), len(columns))
    return group_into_lists(
        row, pa.concat_arrays(columns).take(column * n_rows + row), n_rows
    )


def _compute_fingerprints(docs: DataFrame, side: str, width: int) -> DataFrame:
    version = struct(
        document_key().alias(f"{side}_key"), fingerprint(col("text"), width).alias(side)
    )
    return (
        docs.filter(isnotnull("doc_id"))
        .select("doc_id", version.alias("version"))
        .groupBy("doc_id")
        .agg(F.min("version").alias("version"))
        .select("doc_id", "version.*")
    )


def _fetch_texts(docs: DataFrame, side: str, undecoded: DataFrame) -> DataFrame:
    retry_keys = broadcast_if_small(undecoded.select(col(f"{side}_key").alias("key")))
    return (
        docs.select("doc_id", document_key().alias("key"), col("text").alias(side))
        .join(retry_keys, "key", "left_semi")
        .dropDuplicates(["doc_id"])
        .drop("key")
    )
