"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. The chunks are hash-partitioned into groups, and
each group is packed longest chunk first, placing each chunk in the open sequence with the tightest
fit (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Groups have similar length
distributions, so together they need barely more sequences than a single global packing would.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from wickwork.llm.rows import ROW, nest_rows, evaluate_once, unnest_rows
from wickwork.llm.tokens import ID_BYTES, tokenize

DOCUMENTS_PER_GROUP = 32_768

_EPOCH_BATCH_SIZE = 4
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `capacity` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids`. The last chunk may be shorter. A null or empty text gives one chunk holding
    `end_id`, and long texts are never truncated. Duplicate rows are chunked separately, empty input
    gives empty output, and other columns are ignored.
    """
    return _chunk_tokens(tokenize(docs, tokenizer_path, end_id), capacity)


def chunk_distinct_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Like `chunk_documents`, but emit a repeated document's chunks once, with a `copies` count.

    Copies are rows with the same id (possibly null) and the same text. They are counted before the
    texts are shuffled, and tokenized only once.
    """
    distinct_docs = docs.groupBy("doc_id", "text").agg(
        F.count("*").cast("int").alias("copies")
    )
    return _chunk_tokens(
        tokenize(distinct_docs, tokenizer_path, end_id, keep=["copies"]), capacity
    )


def count_packing_groups(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups, based on the document count.

    Each document leaves at most one sequence partially filled, regardless of its length.
    """
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_chunks(chunks: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Chunks of equal `length` are ordered by `doc_id` (nulls first), `piece` and `ids`, so the result
    does not depend on the input's order or partitioning.

    Only lengths are sent to Python, but all columns are shuffled, so drop `ids` first if only the
    placements are needed. A length outside 1 to `capacity` is an error, and empty input gives empty
    output. The added columns overwrite any of the same name, and all other columns are preserved.
    """
    return unnest_rows(
        _pack_copies(chunks, lit(1), capacity, groups), *_PLACEMENT_COLUMNS
    )


def pack_epochs(chunks: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Like `pack_chunks`, but emit a row for each of a chunk's `copies`, with a 0-based `epoch`.

    Epochs never share a sequence, so a model cannot simply copy one from another. If each id
    identifies one text, (`doc_id`, `epoch`, `piece`) is a unique key. Chunks without a positive
    number of copies are dropped.

    A chunk is shuffled and sorted once per batch of four epochs, and replicated only afterwards. A
    typical mix therefore shuffles its token ids once, while the copies of a heavily repeated chunk
    are still spread across all groups.
    """
    packed = _pack_copies(chunks.filter("copies > 0"), col("copies"), capacity, groups)
    return unnest_rows(packed, "epoch", *_PLACEMENT_COLUMNS).drop("copies")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_tokens(tokenized: DataFrame, capacity: int) -> DataFrame:
    chunk_bytes = lit(capacity * ID_BYTES)
    other_cols = tokenized.drop("ids").columns

    def split_ids(ids: Column) -> Column:
        starts = sequence(lit(1), F.length(ids), chunk_bytes)
        return transform(starts, lambda start: substring(ids, start, chunk_bytes))

    chunks = tokenized.select(
        *other_cols,
        posexplode(evaluate_once(col("ids"), split_ids)).alias("piece", "ids"),
    )
    return chunks.select(
        *other_cols,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _pack_copies(
    chunks: DataFrame, copies: Column, capacity: int, groups: int
) -> DataFrame:
    """Return each chunk, nested under `ROW`, once per `epoch` with its placement.

    Epochs are shuffled in batches; the `run` column holds the first epoch of each batch.
    """
    batch_starts = sequence(lit(0), col("copies") - 1, lit(_EPOCH_BATCH_SIZE))
    epochs = sequence("run", least(col("run") + _EPOCH_BATCH_SIZE, "copies") - 1)
    chunk = col(ROW)
    partition_hash = xxhash64(chunk["doc_id"], chunk["piece"], "length", "run")
    tiebreakers = [
        chunk[name] for name in ("doc_id", "piece", "ids") if name in chunks.columns
    ]
    return (
        nest_rows(chunks, copies=copies, length=col("length"))
        .withColumn("run", explode(batch_starts))
        .withColumn("group", pmod(partition_hash, groups).cast("int"))
        .repartitionById(groups, "group")
        .sortWithinPartitions("group", "run", desc("length"), *tiebreakers, "copies")
        .withColumn("epoch", explode(epochs))
        .withColumn("place", _assign_placements(capacity, groups))
        .select(ROW, "epoch", "place.*")
    )


def _assign_placements(capacity: int, groups: int) -> Column:
    """Return a struct column with each chunk's `sequence_id` and `offset`.

    Rows must be sorted by `group`, epoch batch and descending `length`.
    """

    def place(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group = current_epoch_batch = None
        for batch in batches:
            placements = []
            for group, epoch, length in zip(*(column.to_pylist() for column in batch)):
                if group != current_group:
                    current_group = group
                    current_epoch_batch = None
                    bin_ids = count(group, groups)
                if epoch // _EPOCH_BATCH_SIZE != current_epoch_batch:
                    current_epoch_batch = epoch // _EPOCH_BATCH_SIZE
                    bins = {}
                if epoch not in bins:
                    bins[epoch] = BestFitBins(capacity, bin_ids)
                placements.append(bins[epoch].place(length))
            yield pa.StructArray.from_arrays(
                [*np.array(placements, np.int64).reshape(-1, 2).T], _PLACEMENT_COLUMNS
            )

    # Each placement depends on earlier chunks, so Spark must not move the UDF or drop the sort.
    placement_udf = arrow_udf(
        place, "sequence_id long, offset long"
    ).asNondeterministic()
    return placement_udf("group", "epoch", "length")


class BestFitBins:
    """Best-fit bin packer using a segment tree over free space for O(log capacity) placement.

    Leaf `r` holds `r` if some bin has exactly that much free space, and 0 otherwise. Each internal
    node holds the maximum of its subtree. New bins take their ids from `bin_ids`, which counts from
    0 by default.
    """

    def __init__(self, capacity: int, bin_ids: Iterator[int] | None = None) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._numbers = bin_ids or count()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin id and offset."""
        if length not in range(1, self._capacity + 1):
            raise ValueError(
                f"a piece takes 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            free_space = self._least_room(length)
            bin_id = self._bins_with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._bins_with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return self._tree[node]

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = free_space if self._bins_with_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
