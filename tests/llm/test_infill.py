import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.comparing import get_physical_plan
from tests.llm.corpus import make_df, make_edge_case_rows, with_conflicting_columns
from wickwork.llm.infill import (
    InfillConfig,
    SentinelTokens,
    fill_in_middle,
    locate_cuts,
    restore_text,
)
from wickwork.llm.wavelet import WaveletMatrix

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s|\S+",
    "character": r"(?s).",
}
ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
FRAGMENTS = [*"ab \t\r\n\né😀<>PS \x00", "<P", "M>"]


@given(
    st.lists(st.integers(0, 7), max_size=200),
    st.sets(st.integers(0, 7), min_size=1),
    st.data(),
)
def test_wavelet_count_and_select_match_linear_scan(symbols, targets, data):
    start, end = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    match_ends = [i + 1 for i in range(start, end) if symbols[i] in targets]
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 3)
    counts = np.arange(len(match_ends) + 2)
    starts = np.full_like(counts, start)
    ends = np.full_like(counts, end)
    assert set(matrix.count(targets, starts, ends)) == {len(match_ends)}
    assert list(matrix.select(targets, starts, ends, counts)) == [
        start,
        *match_ends,
        end,
    ]


@pytest.mark.parametrize("length", [63, 64, 65, 4096])
def test_wavelet_rank_is_correct_at_64_bit_word_boundaries(length):
    symbols = np.random.default_rng(1).integers(0, 4, length)
    ends = np.arange(length + 1)
    counts = WaveletMatrix(symbols, 2).count([2], 0 * ends, ends)
    assert list(counts) == [0, *np.cumsum(symbols == 2)]


def reference_split(text, unit, draws):
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return len(units), *map("".join, (units[:start], units[start:end], units[end:]))


TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(
    st.lists(TEXT, min_size=1), st.sampled_from(list(UNIT_PATTERNS)), st.integers(0, 99)
)
def test_batch_split_points_match_per_text_reference(texts, unit, seed):
    draws = np.random.default_rng(seed).integers(0, 2**32, (2, len(texts)))
    actual = locate_cuts(
        pa.array(["sliced\noff", *texts], pa.binary())[1:], draws, unit
    )
    for text, text_draws, cuts in zip(texts, draws.T, actual.T, strict=True):
        n_units, *parts, _ = reference_split(text, unit, text_draws)
        assert list(cuts) == [
            n_units,
            *(len(part.encode()) for part in parts),
            *map(len, parts),
        ]


def reference_infill(doc_id, text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    *draws, sample_draw, order_draw = (
        int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)
    )
    n_units, prefix, middle, suffix = reference_split(text or "", config.unit, draws)
    if (
        not text
        or any(m in text for m in config.markers)
        or sample_draw % 100 >= config.percent
    ):
        return n_units, "plain", None, None, text or ""
    form = "spm" if order_draw % 100 < config.suffix_first_percent else "psm"
    segments = dict(
        zip("psm", map(str.__add__, config.markers, (prefix, suffix, middle)))
    )
    return (
        n_units,
        form,
        len(prefix),
        len(middle),
        "".join(segments[part] for part in form),
    )


@pytest.mark.parametrize(
    "settings",
    [
        InfillConfig(seed=7),
        InfillConfig("word", percent=60, suffix_first_percent=20),
        InfillConfig("character", markers=SentinelTokens("«é»", "<|suffix|>", "😀a")),
    ],
)
def test_infill_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(21)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "é line\n" * 200_000, "\n", "a <S> b"]),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    result_df = fill_in_middle(docs_df.withColumn("Form", lit("replaced")), settings)
    assert result_df.columns == [*docs_df.columns, *ADDED_COLUMNS]
    assert result_df.select(docs_df.columns).collect() == docs_df.collect()

    restored_col = restore_text(col("output"), col("form"), settings.markers)
    actual = list(map(tuple, result_df.select(*ADDED_COLUMNS, restored_col).collect()))
    assert actual == [(*reference_infill(*row, settings), row[1] or "") for row in rows]
    assert {row[1] for row in actual} == {"plain", "psm", "spm"}


def test_infill_preserves_invalid_utf8_and_does_not_shuffle(spark):
    # Synthetic text that is deliberately corrupted.
    invalid_utf8 = b"\x80a\n\xe2\x82\n\x80b\xf0"
    docs_df = spark.range(50).select(
        col("id").alias("doc_id"), lit(invalid_utf8).cast("string")
    )
    result_df = fill_in_middle(
        docs_df.toDF("doc_id", "text"), InfillConfig("character")
    )
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    restored_df = result_df.select(
        restore_text(col("output"), col("form")).cast("binary")
    )
    assert {bytes(row[0]) for row in restored_df.collect()} == {invalid_utf8}


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"percent": 101},
        *(
            {"markers": SentinelTokens(prefix)}
            for prefix in ("", "<S>", "##", "a<", "[<M>]")
        ),
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillConfig(**wrong)
