"""Winnowing fingerprints, computed within tasks for batches of texts.

Each sliding window of words is fingerprinted by its minimum k-gram hash. This depends only on the
window, so two texts that share a window share its fingerprint, and adjacent windows usually have
the same one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwork.llm.rows import slice_by_bytes, flatten_bytes, ragged_arange

# A segment is a run of consecutive `width`-word windows with the same `fingerprint`. It stores
# their `words`, the first word's index in its text, and each word's start and end in code points.
SEGMENT_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "fingerprint": pa.int64(),
        "first_word": pa.int32(),
        "words": pa.list_(pa.binary()),
        "starts": pa.list_(pa.int32()),
        "ends": pa.list_(pa.int32()),
    }
)

# Maps a window width, fingerprints and their texts' word counts to a mask of fingerprints to keep.
SelectorFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else _SPACE for n in range(256)
).lower()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 8


def winnow(
    batches: Iterable[pa.RecordBatch],
    widths: Iterable[int],
    gram_words: int,
    choose: SelectorFn,
) -> Iterator[pa.RecordBatch]:
    """Fingerprint batches of `key` and `text`.

    Each text yields one row with `n_words`, plus one `stretch` row per segment that `choose` keeps.
    """

    def make_batch(
        keys: pa.Array, n_words: pa.Array, segments: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "n_words": n_words, "stretch": segments})

    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words = TokenizedTexts(chunk["text"])
        yield make_batch(
            chunk["key"], pa.array(words.counts), pa.nulls(len(chunk), SEGMENT_TYPE)
        )
        for width in widths:
            fingerprints, starts, n_windows = words.fingerprints(
                width, min(width, gram_words)
            )
            mask = choose(width, fingerprints, words.counts[words.owners[starts]])
            if mask.any():
                selected = fingerprints[mask], starts[mask], n_windows[mask]
                keys = chunk["key"].take(words.owners[starts[mask]])
                yield make_batch(
                    keys,
                    pa.nulls(len(keys), pa.int64()),
                    words.stretches(width, *selected),
                )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. `owners` maps each word to its text."""

    def __init__(self, texts: pa.Array) -> None:
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, self._offsets = flatten_bytes(delimited)
        self._folded = (
            data.tobytes().translate(_NORMALIZATION_TABLE) + b" " * _CHUNK_BYTES
        )
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts, self._ends = self._edges[::2], self._edges[1::2]
        self._first_words = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self._first_words)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def fingerprints(
        self, width: int, gram_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's fingerprint, first word index and window count."""
        text_ids = self.owners
        count = max(0, len(text_ids) - width + 1)
        windows = np.flatnonzero(text_ids[:count] == text_ids[width - 1 :])
        gram_hashes = self._hashes
        for i in range(1, gram_words):
            gram_hashes = gram_hashes[:-1] * _GOLDEN_RATIO + self._hashes[i:]
        window_hashes = (
            gram_hashes[i : i + count] for i in range(width - gram_words + 1)
        )
        minima = reduce(np.minimum, window_hashes)[windows]
        window_text_ids = text_ids[windows]

        is_run_start = np.ones(len(windows), bool)
        is_run_start[1:] = (minima[1:] != minima[:-1]) | (
            window_text_ids[1:] != window_text_ids[:-1]
        )
        run_starts = np.flatnonzero(is_run_start)
        return (
            _mix_hash(minima[run_starts]),
            windows[run_starts],
            np.diff(run_starts, append=len(windows)),
        )

    def stretches(
        self,
        width: int,
        fingerprints: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> pa.StructArray:
        """Build `SEGMENT_TYPE` structs for a subset of the segments returned by `fingerprints`."""
        lengths = n_windows + width - 1
        indices = np.repeat(starts, lengths) + ragged_arange(lengths)
        offsets = np.r_[0, np.cumsum(lengths)]
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._folded)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        text_starts = self._code_points(self._offsets)[self.owners[indices]]
        per_word = (
            words_and_gaps.take(2 * indices),
            *(
                self._code_points(bounds[indices]) - text_starts
                for bounds in (self._starts, self._ends)
            ),
        )
        fields = (
            np.full(len(starts), width),
            fingerprints.view(np.int64),
            starts - self._first_words[self.owners[starts]],
            *(pa.ListArray.from_arrays(offsets, values) for values in per_word),
        )
        return pa.StructArray.from_arrays(fields, SEGMENT_TYPE.names).cast(SEGMENT_TYPE)

    @cached_property
    def _hashes(self) -> np.ndarray:
        """The hash of each word, computed by summing the hashes of its 8-byte chunks."""
        n_chunks = (self._ends - self._starts + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        chunk_indices = ragged_arange(n_chunks)
        offsets = np.repeat(self._starts, n_chunks) + _CHUNK_BYTES * chunk_indices
        excess = np.maximum(
            offsets + _CHUNK_BYTES - np.repeat(self._ends, n_chunks), 0
        ).astype(np.uint64)
        sliding_view = np.ndarray(
            len(self._folded) - _CHUNK_BYTES, "<u8", self._folded, 0, (1,)
        )
        values = sliding_view[offsets] << 8 * excess >> 8 * excess
        terms = _mix_hash(_mix_hash(values) + chunk_indices.astype(np.uint64))
        return np.diff(np.cumsum(terms)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._folded, np.uint8) & 0xC0 == 0x80)

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert UTF-8 byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    products = values * _GOLDEN_RATIO
    return products ^ (products >> 32)
