import math

import numpy as np
import pytest

from tests.llm.corpus import make_df, with_conflicting_columns
from wickwork.llm.neighbours import (
    distance_bounds,
    quantise,
    rows_per_block,
    search_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_exact_distances_lie_within_bounds(dimensions):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(-8, 8, (60, 1))
    vectors = np.vstack([vectors, vectors * (1 + 1e-9)])
    lower, upper = distance_bounds(quantise(vectors), quantise(vectors))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()


def test_bounds_are_tight_enough_to_prune():
    vectors = np.random.default_rng(4).normal(size=(2000, 64))
    lower, upper = distance_bounds(quantise(vectors[:20]), quantise(vectors))
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.02


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_search_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    valid_vectors = dict(enumerate(rng.normal(size=(300, 8)).tolist()))
    valid_vectors |= {n: valid_vectors[0] for n in range(0, 300, 3)}
    valid_vectors |= {400: [1.0, 2.0], 401: [1.0, 3.0], 410: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([x] + [1.0] * 7 for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *valid_vectors.items(),
        *zip(range(500, 600, 10), invalid_vectors),
        (None, valid_vectors[0]),
    ]
    rows += [(10, valid_vectors[10]), (401, [9.0, 9.0])]

    vectors = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    neighbours = search_neighbours(
        vectors.filter("vec_id % 10 = 0"), vectors, 10, block_rows
    ).collect()

    expected = []
    for query_id in sorted(n for n in valid_vectors if n % 10 == 0):
        query = valid_vectors[query_id]
        candidates = [
            (n, v)
            for n, v in valid_vectors.items()
            if n != query_id and len(v) == len(query)
        ]
        nearest = sorted((math.dist(query, v), n) for n, v in candidates)[:10]
        for rank, (distance, n) in enumerate(nearest, start=1):
            expected.append((query_id, rank, n, pytest.approx(distance, 1e-12)))
    assert sorted(map(tuple, neighbours)) == expected


def test_large_tile_searched_in_batches_matches_brute_force(spark):
    points = np.random.default_rng(6).normal(size=(7000, 6)).astype(np.float32)
    points[::3] = points[0]
    vectors = make_df(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    neighbours = search_neighbours(
        vectors.filter("vec_id % 25 = 0"), vectors, 4, block_rows=7000
    )

    points_f64 = points.astype(np.float64)
    expected = []
    for query_id in range(0, 7000, 25):
        order = np.argsort(
            np.linalg.norm(points_f64 - points_f64[query_id], axis=1), stable=True
        )
        expected += [
            (query_id, *hit) for hit in enumerate(order[order != query_id][:4], start=1)
        ]
    assert sorted(row[:3] for row in neighbours.collect()) == expected


def test_block_size_grows_with_input_up_to_task_limit():
    sizes = [
        rows_per_block(n // 100, n, 64, tasks=1000) for n in (0, 10**7, 10**8, 10**10)
    ]
    assert sizes[0] < sizes[1] < sizes[2] == sizes[3] == 2**24 // 64
    assert rows_per_block(10**8, 10**10, 4096, tasks=1000) == 4096
