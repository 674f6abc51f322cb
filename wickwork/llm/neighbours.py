"""Exact k-nearest-neighbour search using a block matrix join with int8 quantisation.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a tile searched
by one task. Multiplying the two sides' int8 codes estimates every distance to within the known
quantisation error. Exact distances are computed only for pairs whose lower bound could still make
the top k, and a heap per query merges the tiles. The bounds always hold, so no neighbour is missed.

Blocks are assigned by id, so duplicate vectors cause no skew, and a tile returns at most k results
per query. The total work is O(queries * candidates). Each block is shuffled once per block of the
other side, so the block size grows with the input as far as task memory allows.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from wickwork.session import get_shuffle_partitions

_TILE_KEY = ("query_block", "candidate_block", "dimensions")
_INT8_MAX = 127
_MAX_BLOCK_ELEMENTS = 1 << 24
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 2048
_RESULT_BATCH_SIZE = 10_000
# Relative to the vector norm. Covers cancellation error in |a|^2 + |b|^2 - 2ab in double precision.
_ROUNDING_TOLERANCE = 1e-6

_TILE_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def search_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's `k` nearest candidates: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding`. The score is the Euclidean distance in double
    precision, with ties broken by the smaller id. A query never matches its own id or a vector of a
    different dimension. Rows with a null id are ignored, as are vectors that are null, empty, all
    zero or contain a null or non-finite element. Duplicate ids are deduplicated by keeping the
    lexicographically smallest vector.

    `block_rows` overrides `rows_per_block`; it affects the execution plan but not the result.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    n_queries, dimensions = queries.agg(
        count("*"), F.max(array_size("embedding"))
    ).first()
    counts = n_queries, candidates.count()
    tasks = get_shuffle_partitions(queries.sparkSession)
    block_rows = block_rows or rows_per_block(*counts, dimensions or 1, tasks)
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(n / block_rows)) for n in counts
    )
    left = _clean_vectors(queries).withColumns(
        {
            "query_block": _assign_block(n_query_blocks),
            "candidate_block": _explode_block_ids(n_candidate_blocks),
        }
    )
    right = _clean_vectors(
        candidates.filter(array_size("embedding") <= dimensions)
    ).withColumns(
        {
            "query_block": _explode_block_ids(n_query_blocks),
            "candidate_block": _assign_block(n_candidate_blocks),
        }
    )
    return (
        left.groupBy(*_TILE_KEY)
        .cogroup(right.groupBy(*_TILE_KEY))
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            "query_id long, scores array<double>, vec_ids array<long>",
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_tiles(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


def rows_per_block(
    n_queries: int, n_candidates: int, dimensions: int, tasks: int
) -> int:
    """Return the largest block size that gives each task a tile, capped at 64 MB of floats."""
    target_rows = max(
        _CANDIDATES_AT_ONCE, math.isqrt(n_queries * n_candidates // tasks)
    )
    return max(1, min(target_rows, _MAX_BLOCK_ELEMENTS // dimensions))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class QuantisedVectors(NamedTuple):
    """Vectors approximated as `scales * codes`.

    `squares` holds the approximations' squared norms, and `errors` bounds the quantisation error.
    """

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise vectors to int8 with a per-row scale.

    NumPy has no fast integer matrix multiplication, so the codes are returned in the narrowest
    float type that represents their dot products exactly.
    """
    scales = np.abs(vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    dtype = np.float32 if vectors.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    return QuantisedVectors(codes.astype(dtype), scales, squared_norms, errors)


def distance_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise distances, using the triangle inequality."""
    products = (left.codes @ right.codes.T) * np.outer(left.scales, right.scales)
    estimates = np.sqrt(
        np.maximum(left.squares[:, None] + right.squares - 2 * products, 0)
    )
    margins = left.errors[:, None] + right.errors
    return estimates - margins, estimates + margins


class _VectorBatch(NamedTuple):
    """A slice of a block for one matrix multiplication, in both original and quantised form."""

    ids: np.ndarray
    vectors: np.ndarray
    quantised: QuantisedVectors


def _iter_vector_batches(block: pa.Table, batch_size: int) -> Iterator[_VectorBatch]:
    for batch in block.to_batches(batch_size):
        vectors = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
        yield _VectorBatch(
            batch["vec_id"].to_numpy(), vectors, quantise(vectors.astype(np.float64))
        )


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    if not len(query_block) or not len(candidate_block):
        return _TILE_RESULT_SCHEMA.empty_table()
    candidates = list(_iter_vector_batches(candidate_block, _CANDIDATES_AT_ONCE))
    return pa.Table.from_batches(
        [
            _find_nearest(queries, candidates, k)
            for queries in _iter_vector_batches(query_block, _QUERIES_AT_ONCE)
        ]
    )


def _find_nearest(
    queries: _VectorBatch, candidates: list[_VectorBatch], k: int
) -> pa.RecordBatch:
    """Find each query's `k` nearest candidates, pruning those outside its search radius.

    `radius` is an upper bound on the k-th nearest distance, tightened by each candidate batch.
    """
    top_k = [[] for _ in queries.ids]
    radius = np.full(len(queries.ids), np.inf)
    query_vectors = queries.vectors.astype(np.float64)
    for ids, vectors, quantised in candidates:
        lower, upper = distance_bounds(queries.quantised, quantised)
        if len(ids) > k and np.isinf(radius).any():
            # Use the (k + 1)-th smallest bound, since the query itself may be among the candidates.
            radius = np.fmin(radius, np.partition(upper, k, axis=1)[:, k])
        in_radius = ~(lower > radius[:, None])
        for query in np.flatnonzero(in_radius.any(axis=1)):
            rows = np.flatnonzero(in_radius[query] & (ids != queries.ids[query]))
            distances = np.sqrt(
                np.square(vectors[rows] - query_vectors[query]).sum(axis=1)
            )
            nearest = np.lexsort((ids[rows], distances))[:k]
            matches = zip(distances[nearest].tolist(), ids[rows[nearest]].tolist())
            top_k[query] = list(islice(heapq.merge(top_k[query], matches), k))
            if len(top_k[query]) == k:
                radius[query] = top_k[query][-1][0]
    scores, neighbours = (
        [[pair[field] for pair in pairs] for pairs in top_k] for field in (0, 1)
    )
    return pa.record_batch(
        [queries.ids, scores, neighbours], schema=_TILE_RESULT_SCHEMA
    )


def _merge_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results, streaming them through a size-`k` heap to cap memory."""

    def iter_ranked_rows() -> Iterator[tuple]:
        tile_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, tiles in groupby(tile_results, itemgetter("query_id")):
            matches = (
                pair for tile in tiles for pair in zip(tile["scores"], tile["vec_ids"])
            )
            for rank, (score, vec_id) in enumerate(
                heapq.nsmallest(k, matches), start=1
            ):
                yield query_id, rank, vec_id, score

    for rows in batched(iter_ranked_rows(), _RESULT_BATCH_SIZE):
        yield pa.record_batch(list(zip(*rows)), schema=_RANKED_SCHEMA)
