"""Per-task matrix product kernel for `operators.correlation.pairwise_correlation`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUM_TYPE = pa.decimal128(38, 0)

_OBSERVATIONS_PER_BLOCK = 4096
_FLOAT_EXACT_INT_LIMIT = 2.0**52


def pair_moments(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute exact sums over shared observations for each member pair in this group's tiles."""
    _, first_tile, second_tile = (key.as_py() for key in group)
    members = pc.unique(rows["member"]).sort()
    member_ids = pc.index_in(rows["member"], members).to_numpy()
    tile_ids = np.empty(len(members), dtype=int)
    tile_ids[member_ids] = rows["tile"].to_numpy()

    shared_counts, sums, squares, products = _moment_matrices(
        _index_observations(rows["observation"]),
        member_ids,
        rows["value"].to_numpy(),
        len(members),
    )
    in_tile_pair = (tile_ids[:, None] != tile_ids) | (first_tile == second_tile)
    a, b = np.nonzero(np.triu(in_tile_pair & (shared_counts > 0), k=1))

    def to_decimal_array(values: np.ndarray) -> pa.Array:
        return pa.array(map(int, values), SUM_TYPE)

    return pa.table(
        {
            "a": members.take(a),
            "b": members.take(b),
            "shared": shared_counts[a, b].astype(np.int64),
            "sum_a": to_decimal_array(sums[a, b]),
            "sum_b": to_decimal_array(sums[b, a]),
            "sum_aa": to_decimal_array(squares[a, b]),
            "sum_bb": to_decimal_array(squares[b, a]),
            "sum_ab": to_decimal_array(products[a, b]),
        }
    )


def _index_observations(observations: pa.ChunkedArray) -> np.ndarray:
    observation_ids = np.zeros(len(observations), dtype=np.int64)
    for field in observations.flatten():
        codes = pc.index_in(field, pc.unique(field)).to_numpy()
        observation_ids = np.unique(
            observation_ids * len(codes) + codes, return_inverse=True
        )[1]
    return observation_ids


def _moment_matrices(
    observation_ids: np.ndarray,
    member_ids: np.ndarray,
    values: np.ndarray,
    num_members: int,
) -> np.ndarray:
    # The sum of squares bounds every partial sum. Use Python ints if floats could lose precision.
    dtype = (
        float
        if np.square(values, dtype=float).sum() < _FLOAT_EXACT_INT_LIMIT
        else object
    )
    moments = np.zeros((4, num_members, num_members), dtype=dtype)
    block_ids, offsets = np.divmod(observation_ids, _OBSERVATIONS_PER_BLOCK)
    for block_id in range(block_ids.max() + 1):
        indices = np.flatnonzero(block_ids == block_id)
        mask, dense = np.zeros(
            (2, offsets[indices].max() + 1, num_members), dtype=dtype
        )
        mask[offsets[indices], member_ids[indices]] = 1
        dense[offsets[indices], member_ids[indices]] = values[indices].astype(dtype)
        moments += (
            mask.T @ mask,
            dense.T @ mask,
            (dense * dense).T @ mask,
            dense.T @ dense,
        )
    return moments
