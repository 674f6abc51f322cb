import random
import re

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickwork.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    compare_with_each,
    fingerprint,
    list_paragraphs,
    split_paragraphs,
)
from wickwork.llm.sketch import Sketches

DIGESTS = st.sets(st.integers(-(2**63), 2**63 - 1), max_size=40)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {n}" for n in numbers)


def reference_paragraphs(text):
    for line in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        start = 0
        for sentence in re.finditer(rb"(?=\S).*?(?:[.!?](?=\s)|\Z)", line, re.DOTALL):
            if sentence.end() == len(line) or sum(sentence[0]) % 200 < len(sentence[0]):
                yield line[start : sentence.end()].strip()
                start = sentence.end()


def reference_digests(text):
    digests = (
        xxhash.xxh64_digest(paragraph, 42) for paragraph in reference_paragraphs(text)
    )
    return {int.from_bytes(digest, signed=True) for digest in digests}


def make_sketches(digest_sets, width):
    return Sketches.of(pa.array(map(list, digest_sets), pa.list_(pa.int64())), width)


@given(st.lists(st.tuples(DIGESTS, DIGESTS, DIGESTS), min_size=1, max_size=4))
@settings(deadline=None)
def test_sketch_decoding_is_exact_or_reports_failure_until_wide_enough(cases):
    old, new = ([case[0] | case[side] for case in cases] for side in (1, 2))
    expected = [(sorted(a - b), sorted(b - a)) for a, b in zip(old, new)]
    for width in (1, 4, 16, 64, 4096):
        removed, added, decoded = make_sketches(old, width).difference(
            make_sketches(new, width)
        )
        actual = zip(removed.to_pylist(), added.to_pylist())
        assert all(
            diff == expected_diff
            for diff, expected_diff, ok in zip(actual, expected, decoded)
            if ok
        )
    assert decoded.all()
    sketches = make_sketches(old, 5)
    assert (
        Sketches.from_texts(sketches.to_texts().to_pylist()).cells == sketches.cells
    ).all()


def test_fingerprint_width_may_vary_by_row_but_must_match_within_pair(spark):
    narrow, wide = (
        make_sketches([{1, 2}, {2}], width).to_texts().to_pylist() for width in (2, 16)
    )
    pairs = [wide, narrow[::-1], (None, wide[0]), wide[::-1], (narrow[0], wide[0])]
    comparison_col = compare_fingerprints(col("old"), col("new"))
    actual = (
        make_df(spark, pairs[:4], "old string, new string")
        .coalesce(1)
        .select(comparison_col)
        .collect()
    )
    expected = [([1], [], 0.5, 16), ([], [1], 0.5, 2), None, ([], [1], 0.5, 16)]
    assert [row[0] and tuple(row[0]) for row in actual] == expected
    with pytest.raises(Exception, match="do not subtract"):
        make_df(spark, pairs, "old string, new string").select(comparison_col).collect()


def test_fixed_size_fingerprints_identify_changed_paragraph_in_long_text(spark):
    pairs = [
        (make_paragraphs(range(20_000)), make_paragraphs(range(1, 20_000))),
        (" a\r\n\nb\na", "b\na"),
        (None, ""),
        (make_paragraphs(range(100)), make_paragraphs(range(100, 200))),
    ]
    old = fingerprint(col("old"))
    new = fingerprint(col("new"))
    columns = old, new, compare_fingerprints(old, new), xxhash64(lit("paragraph 0"))
    versions_df = make_df(spark, pairs, "old string, new string")
    long, same, empty, unrelated = versions_df.select(*columns).collect()
    assert len(long[0]) == len(empty[0]) == 64 * DEFAULT_WIDTH
    assert tuple(long[2]) == ([long[3]], [], 19_999 / 20_000, DEFAULT_WIDTH)
    assert same[0] == same[1] != empty[0] == empty[1]
    assert same[2].likeness == empty[2].likeness == 1
    assert unrelated[2] is None


def test_compare_with_each_adapts_width_per_comparison(spark):
    texts = (
        make_paragraphs(range(100)),
        make_paragraphs(range(99)),
        make_paragraphs(range(50, 200)),
        None,
    )
    versions_df = make_df(spark, [texts], "a string, b string, c string, d string")
    text_col, *other_cols = columns = list(map(col, versions_df.columns))
    comparison_col = compare_with_each(text_col, other_cols)
    actual, *expected_fingerprints = versions_df.select(
        comparison_col, *map(fingerprint, columns)
    ).first()
    assert actual.fingerprints == expected_fingerprints
    assert [c.likeness for c in actual.comparisons] == [0.99, 0.25, 0]
    assert [c.width > DEFAULT_WIDTH for c in actual.comparisons] == [False, True, True]


def test_large_batch_comparison_matches_pairwise_reference(spark):
    rng = random.Random(5)
    texts = [
        make_paragraphs(range(rng.randrange(50), rng.choice([0, 60, 3000])))
        for _ in range(120)
    ]
    pairs = list(zip(texts, [*texts[1:], None]))
    comparison_col = compare_with_each(col("old"), [col("new")])["comparisons"][0]
    rows = (
        make_df(spark, pairs, "old string, new string")
        .coalesce(1)
        .select("*", comparison_col)
        .collect()
    )
    assert len(rows) == len(pairs) and sum(map(len, texts)) > 2**20
    for old, new, diff in rows:
        a = reference_digests(old)
        b = reference_digests(new)
        assert (diff.removed, diff.added) == (sorted(a - b), sorted(b - a))


def test_compare_versions_matches_paragraph_set_difference(spark):
    old = {n: make_paragraphs(range(300)) for n in range(0, 400, 5)} | {
        -1: make_paragraphs(range(50))
    }
    new = {n: make_paragraphs(range(n, 300 + n // 2)) for n in range(0, 400, 5)} | {
        -2: "new",
        -3: None,
    }
    version_dfs = (
        with_conflicting_columns(
            make_df(spark, [*version.items(), *make_edge_case_rows()])
        )
        for version in (old, new)
    )
    rows = compare_versions(*version_dfs).collect()

    assert sorted(row.doc_id for row in rows) == sorted(
        {*old, *new, *dict(make_edge_case_rows())} - {None}
    )
    for row in rows:
        a, b = (reference_digests(version.get(row.doc_id)) for version in (old, new))
        jaccard = len(a & b) / len(a | b) if a | b else 1
        assert (row.removed, row.added, row.likeness) == (
            sorted(a - b),
            sorted(b - a),
            jaccard,
        )
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH} <= {row.width for row in rows}


FRAGMENTS = st.sampled_from(["word", "é" * 50, ". ", "?\t ", "...", " ", "\n", "\r\n"])


@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_split_paragraphs_matches_reference_and_preserves_words(texts):
    text_indices, paragraphs = split_paragraphs(pa.array(texts, pa.binary()))
    expected = [
        (i, paragraph)
        for i, text in enumerate(texts)
        for paragraph in reference_paragraphs(text)
    ]
    assert list(zip(text_indices, paragraphs)) == expected
    assert b" ".join(paragraphs).split() == " ".join(texts).encode().split()
    assert all(paragraph and paragraph == paragraph.strip() for paragraph in paragraphs)


def test_appending_to_line_preserves_earlier_paragraph_boundaries():
    rng = random.Random(4)
    line = " ".join(
        random_text(rng, rng.randint(4, 12)) + "." for _ in range(25)
    ).encode()
    _, paragraphs = split_paragraphs(pa.array([line]))
    assert len(line) > 1000 and len(paragraphs[0]) < 390
    for length in range(1, len(line)):
        _, (*complete, last) = split_paragraphs(pa.array([line[:length]]))
        assert complete == paragraphs[: len(complete)] and paragraphs[
            len(complete)
        ].startswith(last)


def test_locates_insertion_in_text_without_line_breaks(spark):
    rng = random.Random(3)
    sentences = [random_text(rng, rng.randint(4, 20)) + "." for _ in range(500)]
    old_df = make_df(spark, [(1, " ".join(sentences)), *make_edge_case_rows()])
    sentences.insert(100, "This one is new.")
    new_df = with_conflicting_columns(
        make_df(spark, [(1, " ".join(sentences)), *make_edge_case_rows()])
    )

    [change] = compare_versions(old_df, new_df).filter("likeness < 1").collect()
    assert change.likeness > 0.97 and change.width == DEFAULT_WIDTH
    added_rows = (
        list_paragraphs(new_df).filter(col("digest").isin(change.added)).collect()
    )
    passage = " ".join(row.paragraph for row in added_rows)
    assert "This one is new." in passage and len(passage) < 1000
