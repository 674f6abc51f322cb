"""Per-task search kernel for `operators.reach.join_first_hit`.

Rows are sorted by group and descending position, so a probe's candidates are exactly the preceding
points in its group. A *record* is a point that sets a new running maximum in rank order. Only a
record can be the first to reach a level, so only records are carried over between chunks.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 8192

# Negate lows so that both sides search for a value at or above a level.
_SIGNS = {"high": 1, "low": -1}


def answer_probes(
    batches: Iterable[pa.RecordBatch],
    group_by: Sequence[str],
    rank_by: Sequence[str],
    probe_columns: Sequence[str],
    point_columns: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    with_records: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's columns with its first matching point as `hit`.

    If `with_records` is set, also yield each group's running-maximum points, each as its own `hit`.
    """

    def attach_hits(
        rows: pa.RecordBatch, probes: np.ndarray, hits: np.ndarray
    ) -> pa.RecordBatch:
        hit = (
            rows.select(point_columns)
            .to_struct_array()
            .take(pa.array(hits, mask=hits < 0))
        )
        return rows.select(probe_columns).take(probes).append_column("hit", hit)

    batches, carryover = iter(batches), []
    while new_batches := _take_batches(batches, chunk_rows + sum(map(len, carryover))):
        rows = pa.concat_batches(carryover + new_batches)
        probes, hits, completed_records, pending_records = _search_chunk(
            rows, group_by, rank_by
        )
        yield attach_hits(rows, probes, hits)
        if with_records:
            yield attach_hits(rows, completed_records, completed_records)
        carryover = [rows.take(pending_records)]
    for records in carryover if with_records else ():
        yield attach_hits(records, np.arange(len(records)), np.arange(len(records)))


def answer_probes_from_table(
    points: pa.Table,
    batches: Iterable[pa.RecordBatch],
    group_by: Sequence[str],
    **columns,
) -> Iterator[pa.RecordBatch]:
    """Run `answer_probes` on unsorted, probe-only batches against a table of all points."""
    sort_keys = [(name, "descending") for name in (*group_by, "position", "is_point")]
    batches = iter(batches)
    while probes := _take_batches(batches, CHUNK_ROWS + len(points)):
        rows = pa.Table.from_batches(
            probes + points.cast(probes[0].schema).to_batches()
        )
        yield from answer_probes(
            rows.sort_by(sort_keys).to_batches(), group_by, **columns
        )


def _take_batches(
    batches: Iterator[pa.RecordBatch], rows_needed: int
) -> list[pa.RecordBatch]:
    """Collect non-empty batches until `rows_needed` is reached or the iterator is exhausted."""
    collected = []
    for batch in filter(len, batches):
        collected.append(batch)
        if (rows_needed := rows_needed - len(batch)) <= 0:
            break
    return collected


def _search_chunk(
    rows: pa.RecordBatch, group_by: Sequence[str], rank_by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the first hit for each probe in a chunk.

    Return the row indices of the probes, their hits (-1 if none), the running-maximum points of
    completed groups, and those of the last group.
    """
    is_point = rows["is_point"].to_numpy(zero_copy_only=False)
    points, probes = np.flatnonzero(is_point), np.flatnonzero(~is_point)
    group_ids = _assign_group_ids(rows, group_by)
    rank_keys = [rows[name].take(points).to_numpy() for name in reversed(rank_by)]
    points = points[np.lexsort([*rank_keys, group_ids[points]])]
    # Points with no probe between them are visible to the same probes and form one segment.
    segments = np.cumsum(np.diff(is_point.astype(np.int8), prepend=0) < 0)

    first_hits = np.full(len(probes), len(points))
    is_record = np.zeros(len(points), dtype=bool)
    for name in _SIGNS.keys() & rows.column_names:
        prices = _SIGNS[name] * rows[name].to_numpy(zero_copy_only=False)
        prices = np.where(np.isnan(prices), np.where(is_point, -np.inf, np.inf), prices)
        # Offset each group's price ranks so that points in earlier groups cannot reach its levels.
        values = np.unique(prices, return_inverse=True)[1] + group_ids * rows.num_rows
        hits = find_first_reaching(
            segments[points], values[points], segments[probes], values[probes]
        )
        first_hits = np.minimum(first_hits, hits)
        is_record |= _is_new_running_max(values[points])
    records = points[is_record]
    in_last_group = group_ids[records] == group_ids[-1]
    return (
        probes,
        np.append(points, -1)[first_hits],
        records[~in_last_group],
        records[in_last_group],
    )


def find_first_reaching(
    segments: np.ndarray,
    values: np.ndarray,
    num_visible: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Return each probe's first point index where `segments < num_visible` and `values >= levels`.

    The visible segments decompose into aligned blocks, one per set bit of `num_visible`. A block's
    running maxima increase in both index and value, so one binary search per block finds its hit.
    Unmatched probes get the number of points as a sentinel.
    """
    num_points = len(values)
    first_hits = np.full(len(levels), num_points)
    stride = max(values.max(initial=0), levels.max(initial=0)) + 1
    blocks, indices = segments, np.arange(num_points)
    for bit in range(int(num_visible.max(initial=0)).bit_length()):
        sort_order = np.argsort(blocks * num_points + indices, kind="stable")
        maxima = sort_order[_is_new_running_max((blocks * stride + values)[sort_order])]
        blocks = blocks[maxima]
        indices = indices[maxima]
        values = values[maxima]

        active_probes = np.flatnonzero(num_visible & (1 << bit) != 0)
        target_blocks = (num_visible[active_probes] >> bit) - 1
        positions = np.searchsorted(
            blocks * stride + values, target_blocks * stride + levels[active_probes]
        )
        in_block = np.append(blocks, -1)[positions] == target_blocks
        matched = active_probes[in_block]
        first_hits[matched] = np.minimum(
            first_hits[matched], indices[positions[in_block]]
        )
        blocks = blocks >> 1
    return first_hits


def _is_new_running_max(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that exceed all earlier ones. Expects non-negative values."""
    return np.diff(np.maximum.accumulate(values), prepend=-1) > 0


def _assign_group_ids(rows: pa.RecordBatch, group_by: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(rows.num_rows, dtype=bool)
    for name in group_by:
        key_changed = pc.not_equal(rows[name][1:], rows[name][:-1]).fill_null(True)
        is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.cumsum(is_group_start)
