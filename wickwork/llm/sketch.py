"""Vectorized invertible Bloom lookup tables (IBLTs) over many sets of 64-bit digests.

Each digest is added to one cell in each of three rows. Subtracting two tables cancels all shared
digests. If few enough remain, some cell is pure (holds exactly one digest), and removing that
digest from its other cells exposes more pure cells. This decoding process is called peeling
(Eppstein et al., "What's the Difference?", 2011).
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickwork.llm.rows import group_into_lists

_SKETCH_DEPTH = 3
_CELL_DTYPE = np.dtype([("digest", "<i8"), ("count", "<i4"), ("check", "<u4")])
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class SetDifferences(NamedTuple):
    """Sorted digests unique to each side, per table pair. Complete only where `peeled` is true."""

    only_here: pa.ListArray
    only_there: pa.ListArray
    peeled: np.ndarray


@dataclass(frozen=True)
class Sketches:
    """A batch of IBLTs, with `cells` indexed by table, row and column.

    Each cell stores a digest count, the XOR of the digests and the XOR of their checksums.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListArray, width: int) -> "Sketches":
        """Build one table per list of distinct digests, with `width` cells in each row."""
        sketches = cls(np.zeros((len(sets), _SKETCH_DEPTH, width), _CELL_DTYPE))
        table_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())
        sketches._add(
            table_ids, sets.flatten().to_numpy(), np.ones(len(table_ids), np.int32)
        )
        return sketches

    @classmethod
    def from_texts(cls, texts: Sequence[str]) -> "Sketches":
        """Deserialize the output of `to_texts`. Requires one or more strings of equal length."""
        raw = b"".join(map(base64.b64decode, texts))
        return cls(
            np.frombuffer(raw, _CELL_DTYPE).reshape(len(texts), _SKETCH_DEPTH, -1)
        )

    def to_texts(self) -> pa.StringArray:
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in self.cells], pa.string()
        )

    @property
    def width(self) -> int:
        return self.cells.shape[2]

    @property
    def sizes(self) -> np.ndarray:
        """The number of digests in each table."""
        return self.cells["count"][:, 0].sum(axis=1)

    def difference(self, other: "Sketches") -> SetDifferences:
        """Subtract the tables pairwise and decode as many digests as their width allows."""
        if self.width != other.width:
            raise ValueError(
                f"sketches of widths {self.width} and {other.width} do not subtract"
            )
        diff = Sketches(self.cells.copy())
        diff.cells["count"] -= other.cells["count"]
        for name in ("digest", "check"):
            diff.cells[name] ^= other.cells[name]
        decoded = diff._peel()
        table_ids, digests, signs = decoded[:, np.lexsort(decoded[1::-1])]
        sides = (
            group_into_lists(
                table_ids[signs == s], digests[signs == s], len(self.cells)
            )
            for s in (1, -1)
        )
        return SetDifferences(*sides, ~diff.cells.view(np.uint64).any(axis=(1, 2)))

    def _peel(self) -> np.ndarray:
        """Repeatedly remove digests from pure cells; return their table indices, values and signs.

        Cells in the same row hold different digests, so a row is processed in one step. Each
        removal permanently empties a cell, which bounds the number of passes.
        """
        decoded = [np.zeros((3, 0), np.int64)]
        active = np.arange(len(self.cells))
        for _ in range(_SKETCH_DEPTH * self.width):
            for row in range(_SKETCH_DEPTH):
                indices, columns = np.nonzero(
                    np.abs(self.cells["count"][active, row]) == 1
                )
                cells = self.cells[active[indices], row, columns]
                checksums, expected_columns = self._hashes(cells["digest"])
                is_pure = (checksums == cells["check"]) & (
                    expected_columns[row] == columns
                )
                table_ids = active[indices[is_pure]]
                cells = cells[is_pure]
                self._add(table_ids, cells["digest"], -cells["count"])
                decoded.append(np.stack([table_ids, cells["digest"], cells["count"]]))
            if not len(active := np.unique(np.hstack(decoded[-_SKETCH_DEPTH:])[0])):
                break
        return np.hstack(decoded)

    def _add(
        self, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
    ) -> None:
        (checksums, columns), cells = self._hashes(digests), self.cells.reshape(-1)
        for row in range(_SKETCH_DEPTH):
            indices = (table_ids * _SKETCH_DEPTH + row) * self.width + columns[row]
            np.add.at(cells["count"], indices, signs)
            np.bitwise_xor.at(cells["digest"], indices, digests)
            np.bitwise_xor.at(cells["check"], indices, checksums)

    def _hashes(self, digests: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each digest's checksum and its column index in each row."""
        state, hashes = digests.view(np.uint64), []
        for _ in range(_SKETCH_DEPTH + 1):
            state = ((state ^ (state >> 32)) + 1) * _GOLDEN_RATIO
            hashes.append((state >> 32).astype(np.uint32))
        return hashes.pop(), [row_hash % self.width for row_hash in hashes]
