"""Helpers for preserving input columns through an operator and processing text in Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

UnpackFn = Callable[[pa.Array], Iterable]

ROW = "row"

_MAX_SLICE_ROWS = 256
_MAX_SLICE_BYTES = 1 << 19


def nest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in the `ROW` struct to avoid name collisions, and add `columns`."""
    return rows.select(
        struct("*").alias(ROW), *(c.alias(name) for name, c in columns.items())
    )


def unnest_rows(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the `ROW` struct and append `added_cols`, which replace fields of the same name."""
    input_cols = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *(col(ROW)[name].alias(name) for name in input_cols), *added_cols
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by id, with null ids last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, preventing Spark from re-evaluating `value` for each array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def slices[T: (pa.Array, pa.RecordBatch)](batch: T) -> Iterator[T]:
    """Slice a batch to limit how many documents are held as Python objects at a time."""
    return (
        batch.slice(start, _MAX_SLICE_ROWS)
        for start in range(0, len(batch), _MAX_SLICE_ROWS)
    )


def slice_by_bytes(*texts: pa.Array, size: int = _MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of roughly `size` bytes of text, to keep per-byte arrays small."""
    slice_ids = np.cumsum(sum(pc.binary_length(t).to_numpy() for t in texts)) // size
    return starmap(
        slice, pairwise([0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(slice_ids)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets plus the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_arange(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count: [2, 0, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` lists. The input must be sorted by ascending group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)), values
    )


def map_slices(
    function: Callable[..., pa.Array], result_type: str, *texts: Column
) -> Column:
    """Apply `function` to Arrow arrays of `texts`, split by `slice_by_bytes`. Nulls become b""."""

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = ([array[rows] for array in arrays] for rows in slice_by_bytes(*arrays))
        return pa.concat_arrays([function(*chunk) for chunk in chunks])

    return arrow_udf(apply, result_type)(*map(utf8, texts))


def python_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list of Python objects."""
    return array.to_pylist()


def map_rows(
    function: Callable,
    result_type: str,
    *columns: Column,
    unpack: UnpackFn = python_values,
) -> Column:
    """Apply `function` to each row's `columns` using an Arrow UDF.

    `unpack` converts a column slice to one argument per row, so it can share work across rows.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(list(map(function, *map(unpack, column_slices))), arrow_type)
            for column_slices in zip(*map(slices, arrays))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, result_type)(*columns)
