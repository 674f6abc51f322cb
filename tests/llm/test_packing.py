import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickwork.llm.packing import (
    BestFitBins,
    assemble_sequences,
    chunk_distinct_documents,
    chunk_documents,
    pack_epochs,
    pack_chunks,
)
from wickwork.llm.tokens import default_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long, copies int"


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_tree_matches_linear_scan(case):
    capacity, lengths = case
    bins = BestFitBins(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_fit_load = max(
            (n for n in bin_loads.values() if n + length <= capacity), default=0
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_chunk_length_is_rejected(length):
    with pytest.raises(ValueError):
        BestFitBins(8).place(length)


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rng = random.Random(2)
    capacity = 64
    num_groups = 3
    rows = [
        (n, random_text(rng, rng.randint(1, 60))) for n in range(600)
    ] + make_edge_case_rows()
    rows += [(700, "a " * (capacity - 1)), (701, "a " * capacity)]
    chunks = chunk_documents(
        with_conflicting_columns(make_df(spark, rows)),
        default_tokenizer_path(),
        capacity,
        end_id=0,
    )
    packed = pack_chunks(chunks, capacity, num_groups)
    placements = packed.collect()
    assert packed.filter("doc_id = 5").collect() == [
        p for p in placements if p.doc_id == 5
    ]

    expected = Counter(
        (doc_id, start // capacity, start, ids[4 * start : 4 * (start + capacity)])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(ids) // 4, capacity)
    )
    assert (
        Counter((p.doc_id, p.piece, p.start, bytes(p.ids)) for p in placements)
        == expected
    )

    sequences = {s.sequence_id: s.ids for s in assemble_sequences(packed).collect()}
    assert max(map(len, sequences.values())) == 4 * capacity
    for p in placements:
        assert (
            sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        )

    partial_chunks = [p for p in placements if p.length < capacity]
    min_sequences = math.ceil(sum(p.length for p in partial_chunks) / capacity)
    assert (
        len({p.sequence_id for p in partial_chunks})
        <= 1.05 * min_sequences + num_groups
    )


def test_packing_is_unchanged_when_groups_share_a_partition(spark):
    rows = [(n, 0, 1 + n % 8) for n in range(100)]
    packed = pack_chunks(
        make_df(spark, rows, "doc_id long, piece int, length long"), 8, groups=3
    )
    assert sorted(packed.coalesce(1).collect()) == sorted(packed.collect())


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(3)
    schema = "doc_id long, piece int, length long, ids binary, offset int"
    rows = [
        (rng.choice([n, None]), 0, rng.randint(1, 64), b"%d" % n, -1)
        for n in range(2000)
    ]
    input_dfs = make_df(spark, rows, schema), make_df(
        spark, rows[::-1], schema
    ).repartition(7)
    baseline, repartitioned = (
        pack_chunks(chunks, 64, groups=5).collect() for chunks in input_dfs
    )
    assert (
        set(baseline) == set(repartitioned) and min(row.offset for row in baseline) == 0
    )
    assert max(Counter(row.sequence_id % 5 for row in baseline).values()) < 600


def test_duplicate_documents_become_epochs_with_disjoint_sequences(spark):
    rng = random.Random(4)
    distinct_rows = [(n, random_text(rng, rng.randint(1, 30))) for n in range(200)]
    docs = with_conflicting_columns(
        make_df(
            spark, distinct_rows * 2 + distinct_rows[:3] * 20 + make_edge_case_rows()
        )
    )
    chunks = chunk_distinct_documents(docs, default_tokenizer_path(), 64, end_id=0)
    packed = pack_epochs(chunks, 64, groups=2).collect()
    expected_chunks = chunk_documents(
        docs, default_tokenizer_path(), 64, end_id=0
    ).collect()
    assert Counter(row[:5] for row in packed) == Counter(map(tuple, expected_chunks))

    key_counts = Counter((row.doc_id, row.epoch, row.piece) for row in packed)
    assert {key[0] for key, count in key_counts.items() if count > 1} == {9008, None}
    assert {epoch for doc_id, epoch, _ in key_counts if doc_id == 2} == set(range(22))
    sequence_ids = {row.sequence_id for row in packed}
    assert len({(row.sequence_id, row.epoch) for row in packed}) == len(sequence_ids)
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)


def test_each_epoch_matches_independent_best_fit_decreasing(spark):
    rng, capacity = random.Random(5), 64
    rows = [
        (n, 0, rng.randint(1, capacity), rng.choice([1, 2, 2, 5, 9]))
        for n in range(300)
    ]
    packed = pack_epochs(
        make_df(spark, rows, PIECES_SCHEMA), capacity, groups=1
    ).collect()

    expected = Counter()
    for epoch in range(9):
        bin_loads = []
        for doc_id, _, length, copies in sorted(
            rows, key=lambda row: (-row[2], row[0])
        ):
            if epoch < copies:
                best_fit_load = max(
                    (n for n in bin_loads if n + length <= capacity), default=0
                )
                if best_fit_load:
                    bin_loads.remove(best_fit_load)
                bin_loads.append(best_fit_load + length)
                expected[doc_id, epoch, best_fit_load] += 1
    assert Counter((row.doc_id, row.epoch, row.offset) for row in packed) == expected

    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length


def test_heavily_repeated_chunk_is_spread_across_groups_for_any_partitioning(spark):
    rows = [(n, 0, 1 + n % 8, 2) for n in range(200)] + [(200, 0, 3, 2000)]
    input_dfs = make_df(spark, rows, PIECES_SCHEMA), make_df(
        spark, rows[::-1], PIECES_SCHEMA
    ).repartition(7)
    baseline, repartitioned = (pack_epochs(chunks, 8, groups=5) for chunks in input_dfs)
    placements = baseline.collect()
    assert (
        sorted(placements) == sorted(repartitioned.coalesce(1).collect())
        and len(placements) == 2400
    )
    assert max(Counter(row.sequence_id % 5 for row in placements).values()) < 600


def test_drops_chunks_without_copies_and_overwrites_conflicting_columns(spark):
    rows = [
        (None, 0, 3, 2, "old", "mine"),
        (1, 0, 3, 0, "old", ""),
        (2, 0, 3, None, "old", ""),
    ]
    chunks = make_df(spark, rows, f"{PIECES_SCHEMA}, epoch string, run string")
    packed = pack_epochs(chunks, 8, groups=1).select(
        "doc_id", "epoch", "run", "sequence_id"
    )
    assert set(packed.collect()) == {(None, 0, "mine", 0), (None, 1, "mine", 1)}
    assert pack_epochs(chunks.limit(0), 8, groups=1).collect() == []
