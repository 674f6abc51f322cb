"""Shingle sets, MinHash signatures, and the comparisons that tasks make between them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wickwork.llm.components import merge_labels

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = 56
_SHINGLE_BATCH_SIZE = 1024
_COORDINATE_BATCH_SIZE = 32


@dataclass(frozen=True)
class MinHash:
    """Texts are near duplicates if their sets of word shingles have this Jaccard `similarity`.

    Signatures have up to 256 `coordinates`. A pair that only just qualifies is overlooked with at
    most the probability `miss_rate`, and a closer pair far more rarely.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles take at least one word, and similarity lies in (0, 1]"
            )
        if not 1 <= self.min_collisions <= self.coordinates <= 1 << (64 - _VALUE_BITS):
            raise ValueError(
                f"{self.coordinates} coordinates cannot keep this miss rate"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The match threshold: the most equal coordinates that the miss rate lets us demand."""
        n, p = self.coordinates, self.similarity
        chances = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_rate for tail in accumulate(chances))

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator().as_integer_ratio()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", n) | 1 for n in range(self.coordinates)], np.uint64
        )

    def are_similar(self, shared, sizes):
        """The exact test, in integers, from two sets' intersection and their summed sizes."""
        numerator, denominator = self._ratio
        return shared * denominator >= (sizes - shared) * numerator

    def least_shared(self, size, smallest):
        """How many shingles a set must share with a similar one that has at least `smallest`.

        Like `are_similar`, this takes arrays or columns.
        """
        numerator, denominator = self._ratio
        with_smallest = numerator * (size + smallest) / (numerator + denominator)
        with_any = numerator * size / denominator
        if isinstance(size, Column):
            return ceil(greatest(with_smallest, with_any))
        return np.ceil(np.maximum(with_smallest, with_any)).astype(np.int64)

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted, distinct 64-bit hashes of a text's shingles.

        Words end at ASCII white space, and A to Z count as a to z. A text with too few words for a
        shingle is one shingle; one without words has none.
        """
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.int64)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = hashes
        for place in range(1, min(self.shingle_words, len(words))):
            mixed = shingles[:-1] * _GOLDEN_RATIO
            shingles = (mixed ^ (mixed >> 32)) + hashes[place:]
        shingles = np.sort(shingles.view(np.int64))
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def summary(self, text: bytes) -> tuple:
        """A text's number of shingles and, if it has any, their digest, signature and marks.

        Each signature entry is a coordinate and its least hash value, packed into one number. Marks
        are one byte of each value, which is enough to count collisions without missing any.
        """
        shingles = self.shingles(text).view(np.uint64)
        if not len(shingles):
            return 0, None, None, None
        least = np.full(self.coordinates, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None]
                * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(least, permuted.min(axis=1), out=least)
        values = least % (1 << _VALUE_BITS)
        signature = values | np.arange(self.coordinates, dtype=np.uint64) << _VALUE_BITS
        marks = (values >> 16).astype(np.uint8).tobytes()
        return len(shingles), xxh3_128_digest(shingles), signature.view(np.int64), marks

    def colliding(
        self, marks: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows that reach the match threshold.

        Counting skips straight to the pair's own entries under each coordinate, and leaves a pair
        as soon as the remaining coordinates can no longer carry it over the threshold.
        """
        spare = np.full(len(left), self.coordinates - self.min_collisions)
        for start in range(0, self.coordinates, _COORDINATE_BATCH_SIZE):
            stride = marks[:, start : start + _COORDINATE_BATCH_SIZE]
            spare -= (stride[left] != stride[right]).sum(axis=1)
            left = left[spare >= 0]
            right = right[spare >= 0]
            spare = spare[spare >= 0]
        return left, right


def cluster_posting_lists(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Group the members of each posting list that reach the match threshold with one another.

    The first member of a group is its `leader`, and every other `node` gets one row. Pairs that are
    in one group already are skipped.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        marks = marks_to_matrix(members.field("marks"))
        lengths = batch["members"].value_lengths().to_numpy()
        list_ends = np.repeat(np.cumsum(lengths), lengths)
        labels = np.arange(len(nodes))
        for left, right in iter_pairs_by_offset(np.arange(len(nodes)), list_ends):
            apart = labels[left] != labels[right]
            merge_labels(labels, *minhash.colliding(marks, left[apart], right[apart]))
        followers = labels != np.arange(len(nodes))
        yield pa.record_batch(
            {"leader": nodes[labels[followers]], "node": nodes[followers]}
        )


def iter_pairs_by_offset(
    probes: np.ndarray, list_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each probe with the later places of its list: the next ones, then those after, and so on."""
    for gap in count(1):
        probes = probes[probes + gap < list_ends[probes]]
        if not len(probes):
            return
        yield probes, probes + gap


def marks_to_matrix(marks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The marks of several signatures as a matrix."""
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), -1)
