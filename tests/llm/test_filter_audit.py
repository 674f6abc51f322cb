import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit

from tests.building import settings
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickwork.llm.bloom import MAX_FILTER_BYTES_KEY, Sieve, find_duplicate_candidates
from wickwork.llm.filter_audit import TableFilter, audit_orders, count_failures

FILTER_NAMES = ["short", "repeat", "has_ba", "odd_id"]


def make_filters():
    return {
        "short": length("text") < 9,
        "repeat": TableFilter.REPEATED_TEXT,
        "has_ba": col("text").contains("ba"),
        "odd_id": col("doc_id") % 2 != 0,
    }


def brute_force_audit(rows, labels):
    """Apply the filters sequentially, in every order, to the row indices of each group."""
    docs_with_id = [
        (doc_id, text or "") for doc_id, text, _ in rows if doc_id is not None
    ]
    predicates = {
        "short": lambda doc_id, text: text is not None and len(text) < 9,
        "repeat": lambda doc_id, text: doc_id is not None
        and any(
            other_id < doc_id and other_text == (text or "")
            for other_id, other_text in docs_with_id
        ),
        "has_ba": lambda doc_id, text: "ba" in (text or ""),
        "odd_id": lambda doc_id, text: (doc_id or 0) % 2,
    }
    failures = {
        f: {i for i, row in enumerate(rows) if predicates[f](*row[:2])}
        for f in FILTER_NAMES
    }
    good_ids = {doc_id for doc_id, is_good in labels if is_good} - {None}
    for group in {row[2] for row in rows}:
        indices, steps, shapley = (
            {i for i, row in enumerate(rows) if row[2] == group},
            [],
            Counter(),
        )
        for order in permutations(FILTER_NAMES):
            remaining = set(indices)
            for step, name in enumerate(order, start=1):
                removed, redundant = (
                    remaining & failures[name],
                    (indices - remaining) & failures[name],
                )
                unique = (indices & failures[name]).difference(
                    *(failures[f] for f in FILTER_NAMES if f != name)
                )
                remaining -= removed
                shapley[name] += len(removed)
                good_removed = [i for i in removed if rows[i][0] in good_ids]
                counts = map(len, (remaining, removed, redundant, unique, good_removed))
                steps.append((order, step, name, *counts))
        yield from ((group, *step, shapley[step[2]]) for step in steps)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(23)
    texts = [random_text(rng, rng.randint(1, 3)) for _ in range(300)] + [
        "a hot text"
    ] * 200
    texts += [*texts[:50], None, "", "one"]
    rng.shuffle(texts)
    rows = [
        (*row, rng.choice(["en", "de", None]))
        for row in [*enumerate(texts), *make_edge_case_rows()]
    ]
    labels = [(rng.randrange(600), rng.choice([True, False, None])) for _ in range(500)]
    return rows, [*labels, (None, True)]


def get_failure_counts(spark, rows, labels):
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, lang string")
    ).repartition(3)
    labels_df = make_df(spark, labels, "doc_id long, good boolean")
    return count_failures(
        docs_df.withColumn("part", lit(0)), make_filters(), col("lang"), labels_df
    )


def collect_audit(counts_df):
    return Counter(
        (r[0], tuple(r[1]), *r[2:])
        for r in audit_orders(counts_df, FILTER_NAMES).collect()
    )


def test_audit_matches_brute_force_and_counts_are_additive(spark, corpus):
    counts_df = get_failure_counts(spark, *corpus)
    expected = list(brute_force_audit(*corpus))
    assert collect_audit(counts_df) == Counter(expected)
    doubled = [(*row[:4], *(2 * count for count in row[4:])) for row in expected]
    assert collect_audit(counts_df.union(counts_df)) == Counter(doubled)


def test_audit_is_unchanged_with_hash_collisions_and_saturated_bloom_filter(
    spark, corpus, as_if_large, monkeypatch
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: xxhash64(*columns) % 3)
    with settings(
        spark, {MAX_FILTER_BYTES_KEY: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert collect_audit(get_failure_counts(spark, *corpus)) == Counter(
            brute_force_audit(*corpus)
        )


def test_audits_single_row_filter_without_labels_and_rejects_empty_filters(spark):
    counts_df = count_failures(
        make_df(spark, make_edge_case_rows()), {"null": isnull("text")}, lit("all")
    )
    [row] = audit_orders(counts_df, ["null"]).collect()
    assert tuple(row) == ("all", ["null"], 1, "null", 11, 2, 0, 2, 2)
    with pytest.raises(ValueError, match="1 to 8 filters"):
        count_failures(make_df(spark, []), {}, lit("all"))


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(spark):
    # The two rows sharing a hash are processed by different tasks, so the counters must be merged.
    df = spark.range(0, 51_000, 1, 6).withColumn("hash", F.xxhash64(col("id") % 50_000))
    candidate_ids = {row.id for row in find_duplicate_candidates(df, "hash").collect()}
    duplicate_ids = {*range(1000), *range(50_000, 51_000)}
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 490


def test_bloom_filter_fits_size_limit_with_no_false_negatives_and_few_false_positives(
    spark,
):
    df = spark.range(40_000).withColumn("hash", F.xxhash64("id"))
    hashes = df.toArrow()["hash"].to_numpy()
    for max_bytes, max_false_positive_rate in ((1 << 20, 0.001), (10_000, 0.05)):
        with settings(spark, {MAX_FILTER_BYTES_KEY: str(max_bytes)}):
            bloom_filter = Sieve.of(df.filter("id < 10000"), "hash")
        matches = bloom_filter.admits(hashes)
        assert bloom_filter.blocks.value.nbytes <= max_bytes
        assert (
            matches[:10_000].all()
            and np.mean(matches[10_000:]) < max_false_positive_rate
        )
        assert df.filter(bloom_filter.condition(col("hash"))).count() == matches.sum()
