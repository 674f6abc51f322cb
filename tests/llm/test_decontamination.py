import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import settings
from tests.comparing import measured_work
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wickwork.llm.bloom import MAX_FILTER_BYTES_KEY
from wickwork.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from wickwork.llm.winnowing import TokenizedTexts

ITEMS_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def find_word_matches(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def get_word_windows(text, width):
    words = [match[0] for match in find_word_matches(text)]
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def brute_force_contamination(rows, items, width):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in get_word_windows(
            text, max(1, min(width, len(find_word_matches(text))))
        ):
            item_ids_by_window[window].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, item_ids = find_word_matches(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(get_word_windows(text, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window] - {None}
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        passages = tuple(
            (words[run[0]].start(), words[run[-1]].end(), len(run)) for run in runs
        )
        yield doc_id, len(words), len(hit_positions), tuple(sorted(item_ids)), passages


def collect_contamination(spark, rows, items, winnowing=Winnowing()):
    input_dfs = with_conflicting_columns(
        make_df(spark, rows)
    ), with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    results = find_contamination(*input_dfs, winnowing).collect()
    return Counter(
        (*row[:3], tuple(row[3]), tuple(map(tuple, row[4]))) for row in results
    )


TEXT = st.lists(
    st.sampled_from([*"aAbé  _\n", "longer-than-eight", "averyveryverylongword"])
)


@given(st.lists(TEXT.map("".join), min_size=1), st.integers(1, 5), st.integers(1, 5))
def test_window_fingerprint_depends_only_on_its_words(texts, size_a, size_b):
    gram_words, width = sorted([size_a, size_b])
    batch = TokenizedTexts(
        pa.array(["sliced off", *texts, *texts[::-1]], pa.binary())[1:]
    )
    fingerprints, _, counts = batch.fingerprints(width, gram_words)
    windows = [
        window
        for text in texts + texts[::-1]
        for window in get_word_windows(text, width)
    ]
    distinct_pairs = set(zip(windows, np.repeat(fingerprints, counts), strict=True))
    assert len(distinct_pairs) == len(set(windows))
    assert gram_words < width or len(set(fingerprints)) == len(distinct_pairs)


def test_winnowing_matches_theoretical_density():
    batch = TokenizedTexts(
        pa.array([random_text(random.Random(1), 50_000)], pa.binary())
    )
    grams_per_window = 10 - 6 + 1
    density = len(batch.fingerprints(10, 6)[0]) / 50_000
    assert density == pytest.approx(2 / (grams_per_window + 1), rel=0.03)


@pytest.fixture(scope="module")
def leaks():
    """Return documents and the variable-length items they excerpt with altered case and punctuation."""
    rng = random.Random(22)
    items = [random_words(rng, length) for length in [*range(1, 14), 40, 40, 90]]
    items += [
        items[-1][20:45],
        ["echo"] * 12,
        "école 😀 ÉCOLE x9 a b c d e f g".split(),
    ]

    def sample_excerpt():
        item = rng.choice(items)
        start = rng.choice([0, rng.randrange(len(item))])
        return item[start : start + rng.choice([9, 10, 11, 100])] + random_words(
            rng, rng.randint(0, 2)
        )

    def perturb_word(word):
        return rng.choice([word, word, word.upper()]) + rng.choice(
            [" ", " ", ",\n", "_", "\x00"]
        )

    texts = [
        [word for _ in range(rng.randint(0, 4)) for word in sample_excerpt()]
        for _ in range(400)
    ]
    texts += [
        ["echo"] * 3000,
        random_words(rng, 100_000) + items[13],
        items[14][:5],
        items[14][5:10],
    ]
    rows = [
        *enumerate("".join(map(perturb_word, text)) for text in texts),
        *make_edge_case_rows(),
    ]
    edge_case_items = [
        (None, "comes twice"),
        (50, None),
        (51, "..."),
        (3, "ONE"),
        (3, "one"),
    ]
    return rows, [*enumerate(map(" ".join, items)), *edge_case_items]


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(4, 1), Winnowing(13, 20)])
def test_contamination_matches_brute_force(spark, leaks, winnowing):
    expected = Counter(brute_force_contamination(*leaks, winnowing.window_words))
    assert 200 < sum(n_hit > 0 for _, _, n_hit, *_ in expected) < 380
    assert collect_contamination(spark, *leaks, winnowing) == expected


def test_contamination_is_unchanged_with_saturated_bloom_filter_and_no_broadcast(
    spark, leaks, as_if_large
):
    rows, items = leaks[0][:400], leaks[1]
    with settings(
        spark, {MAX_FILTER_BYTES_KEY: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert collect_contamination(spark, rows, items) == Counter(
            brute_force_contamination(rows, items, 10)
        )


def test_finds_no_contamination_without_items(spark):
    assert collect_contamination(spark, make_edge_case_rows(), []) == Counter(
        brute_force_contamination(make_edge_case_rows(), [], 10)
    )


def test_common_phrase_does_not_cause_join_explosion(spark, as_if_large):
    phrase = "which of the following is the best possible answer"
    items, rows = (
        [(i, f"{prefix}{i} {phrase} {prefix}{i}") for i in range(2000)]
        for prefix in "qd"
    )
    with measured_work() as metrics:
        assert all(
            n_hit == 0 for _, _, n_hit, *_ in collect_contamination(spark, rows, items)
        )
    assert metrics.shuffled_rows < 10 * (len(items) + len(rows))


def test_drops_only_rows_above_contamination_threshold(spark):
    rows = [
        (1, "the answer is blue"),
        (2, "well the answer is blue as you may know"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    items_df = make_df(spark, [(7, "The answer is blue")], ITEMS_SCHEMA)
    for max_share, n_dropped in ((0.0, 2), (0.5, 1)):
        clean_df = drop_contaminated(docs_df, items_df, max_share=max_share)
        assert Counter(clean_df.collect()) == Counter(docs_df.collect()[n_dropped:])
