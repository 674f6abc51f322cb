import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, regexp_count, zeroifnull

from tests.building import settings
from tests.llm.corpus import make_df, make_edge_case_rows, with_conflicting_columns
from wickwork.llm.linear_models import LinearModel
from wickwork.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from wickwork.llm.quality import quality_weight

SCORED_DOCS_SCHEMA = "doc_id long, source string, n long, q double"
WEIGHTS_SCHEMA = "source string, weight double"


def collect_mix_plan(docs_df, weights_df, config):
    return plan_mix(
        docs_df, weights_df, config, size=col("n"), quality=col("q")
    ).collect()


def reference_targets(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        allocations = {
            s: remaining_budget * weights[s] / sum(weights[t] for t in unallocated)
            for s in unallocated
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if allocations[s] > max_epochs * sizes[s]
        }
        targets |= capped or allocations
        unallocated -= set(targets)
    return targets


def test_word_count_splits_on_ascii_whitespace(spark):
    # Synthetic texts, many of which are deliberately invalid UTF-8.
    texts = [b"%c a%cb %c%c" % (byte, byte, byte, byte) for byte in range(256)]
    texts += ["a\u00a0b\u2003c\u0085d".encode(), b"\xe2 \xf0\x9f\t\xe2 ", b"x x  x\r\n"]
    raw_df = make_df(spark, enumerate(texts), "doc_id long, text binary")
    docs_df = raw_df.withColumn("text", col("text").cast("string")).union(
        make_df(spark, make_edge_case_rows())
    )
    regex_count = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
    counts_df = docs_df.select(
        word_count(col("text")).alias("found"), regex_count.alias("expected")
    )
    actual, expected = zip(*counts_df.collect())
    assert actual == expected and counts_df.dtypes[0] == ("found", "bigint")
    assert docs_df.limit(0).select(word_count(col("text"))).collect() == []


def test_word_count_and_quality_udfs_share_one_arrow_eval_node(spark, capsys):
    model = LinearModel(np.zeros(1 << 17), np.zeros(1))
    text_col = col("text")
    make_df(spark, make_edge_case_rows()).select(
        word_count(text_col), quality_weight(text_col, model, 1)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "regexp" not in plan


def test_each_source_is_within_half_a_document_of_target_size(spark, as_if_large):
    rng = random.Random(12)
    sources = ["B", "a", "empty", "hot", "é", "￮", "😀", None]
    rows = [
        (n, source, 0 if source == "empty" else rng.randint(0, 100), rng.random())
        for n, source in enumerate(
            rng.choices(sources, [1, 3, 1, 12, 9, 5, 2, 4], k=3000)
        )
    ]
    docs_df = make_df(spark, rows, SCORED_DOCS_SCHEMA)
    config = MixConfig(budget=1.5, max_epochs=2)
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = collect_mix_plan(docs_df, weights_df, config)
    assert sorted(row[:4] for row in plan) == rows
    assert Counter(
        collect_mix_plan(docs_df.repartition(3), weights_df, config)
    ) == Counter(plan)

    sizes = {s: sum(n for _, source, n, _ in rows if source == s) for s in sources}
    targets = reference_targets(sizes, dict(zip(sources, (5, 2, 1) * 3)), 1.5, 2)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 50
        for copies in {row.copies for row in source_rows if row.size}:
            assert (
                math.floor(target / sizes[source])
                <= copies
                <= math.ceil(target / sizes[source])
            )


def test_exclusion_probability_decays_exponentially_with_quality(spark):
    qualities = [1.0, 3.0, None, math.nan, -1.0]
    rows = [(n, "web", 1, qualities[n % 5]) for n in range(20_000)] + [
        (0, "unweighted", 1, 1.0)
    ]
    plan = collect_mix_plan(
        make_df(spark, rows, SCORED_DOCS_SCHEMA),
        make_df(spark, [("web", 1)], WEIGHTS_SCHEMA),
        MixConfig(0.2),
    )
    sampled_counts = Counter((row.source, row.q) for row in plan if row.copies)
    assert set(sampled_counts) == {("web", 1.0), ("web", 3.0)}
    base_drop_rate, high_quality_drop_rate = (
        1 - sampled_counts["web", quality] / 4000 for quality in (1.0, 3.0)
    )
    assert high_quality_drop_rate == pytest.approx(base_drop_rate**3, abs=0.03)


def test_full_epochs_repeat_edge_case_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows())
    ).withColumn("source", lit(None).cast("string"))
    size = word_count(col("text"))
    quality = length("text")
    mixed_df = mix_sources(
        docs_df,
        cyclic_weights(docs_df, [1]),
        MixConfig(9, 2),
        size=size,
        quality=quality,
    )
    non_blank_rows = [row for row in docs_df.collect() if (row.text or "").strip()]
    assert Counter(mixed_df.collect()) == Counter(non_blank_rows * 2)
