"""Tests for the toxicity and quality classifiers. All insults and spam text are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wickwork.llm import linear_models, quality
from wickwork.llm.linear_models import (
    ExampleBatch,
    LinearModel,
    collect_examples,
    fit,
    sample_labelled_docs,
    penalised_loss,
)
from wickwork.llm.quality import (
    grade_documents,
    hashed_tokens,
    token_hashes,
    train_quality_model,
)
from wickwork.llm.toxicity import (
    drop_toxic,
    hash_ngrams,
    toxicity_score,
    train_toxicity_model,
)

INSULTS = ["snorflehead", "grubwit", "zonkface"]


def make_dense_examples(features, grades):
    num_rows, num_features = features.shape
    return ExampleBatch(
        np.full(num_rows, num_features),
        np.tile(np.arange(num_features), num_rows),
        features.ravel(),
        grades,
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(6)
    examples = make_dense_examples(rng.normal(size=(50, 3)), rng.integers(0, 4, 50))
    objective = penalised_loss([examples], 3, penalty=0.7)
    params = rng.normal(size=6)
    numerical_grad = [
        (objective(params + h)[0] - objective(params - h)[0]) / 2e-6
        for h in np.eye(6) * 1e-6
    ]
    np.testing.assert_allclose(objective(params)[1], numerical_grad, rtol=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(7)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.5]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    model = fit(
        [make_dense_examples(features, grades)], 3, prior=range(4), penalty=0.01
    )
    np.testing.assert_allclose(np.r_[model], weights + thresholds, atol=0.08)


def test_fit_raises_on_convergence_failure(monkeypatch):
    features = np.array([[1.0, 0.0], [0.0, 9.0], [1.0, 1.0]])
    grades = np.array([0, 1, 1])
    with pytest.raises(ArithmeticError, match="not finite"), np.errstate(
        invalid="ignore"
    ):
        fit(
            [make_dense_examples(features * np.nan, grades)],
            2,
            prior=range(2),
            penalty=0.01,
        )
    monkeypatch.setattr(linear_models, "MOST_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not converged in 2 steps"):
        fit([make_dense_examples(features, grades)], 2, prior=range(2), penalty=0.01)


def test_toxicity_model_keeps_all_discriminative_ngrams(spark):
    toxic_text = random_text(random.Random(5), 1500)
    rows = [
        (n, toxic_text if n % 2 else "z" + toxic_text.replace(" ", "z")[::-1], n % 2)
        for n in range(60)
    ]
    train_df = make_df(spark, rows, "doc_id long, text string, toxic int")
    [toxic_hashes], [clean_hashes] = (
        hash_ngrams(text.encode()) for _, text, _ in rows[1::-1]
    )
    discriminative_hashes = np.setxor1d(toxic_hashes, clean_hashes)
    assert len(discriminative_hashes) > 20_000
    np.testing.assert_array_equal(
        train_toxicity_model(train_df, train_df).buckets, discriminative_hashes
    )


def test_sampling_caps_size_and_handles_invalid_or_conflicting_labels(spark):
    docs = make_df(
        spark,
        [(n, "text") for n in range(50)] + [(1, "another"), (None, "x"), (2, None)],
    )
    edge_case_labels = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (99, 1)]
    schema = "doc_id long, toxic int"
    sample_df = sample_labelled_docs(
        docs, make_df(spark, edge_case_labels, schema), "toxic", 2, max_examples=10
    )
    assert sorted(map(tuple, sample_df.collect())) == [(1, 1, b"another"), (2, 0, b"")]
    all_labels_df = make_df(spark, [(n, 0) for n in range(50)], schema)
    assert (
        sample_labelled_docs(docs, all_labels_df, "toxic", 2, max_examples=10).count()
        == 10
    )


def test_collect_examples_drops_largest_examples_to_fit_memory_limit(spark):
    lengths = [100_000] * 3 + [0, *range(1, 200)]
    rows = [(n, n % 2, b"x" * length) for n, length in enumerate(lengths)]
    sample_df = make_df(spark, rows, "doc_id long, grade int, text binary")

    def featurize_bytes(text):
        return np.arange(len(text)), np.ones(len(text))

    def collect_lengths(df, max_bytes):
        batches = collect_examples(df, featurize_bytes, 100_000, max_bytes)
        assert (
            sum(batch.columns.nbytes + batch.values.nbytes for batch in batches)
            <= max_bytes
        )
        return [length for batch in batches for length in batch.lengths]

    assert sorted(collect_lengths(sample_df, 1 << 29)) == sorted(lengths)
    assert sorted(collect_lengths(sample_df, 1 << 20)) == sorted(lengths)[:-3]
    subset_lengths = collect_lengths(sample_df, 1 << 16)
    assert 0 < len(subset_lengths) < 200 and subset_lengths == collect_lengths(
        sample_df.repartition(5), 1 << 16
    )


def test_windowed_hashing_emits_each_ngram_once():
    text = random_text(random.Random(0), 100).encode()
    [all_hashes], window_hashes = hash_ngrams(text), list(hash_ngrams(text, window=5))
    assert len(all_hashes) == sum(len(text) + 3 - length for length in range(4, 8))
    assert sorted(np.concatenate(window_hashes)) == sorted(all_hashes)


def hashes_one_by_one(text):
    return [
        xxh3_64_intdigest(token) for token in re.findall(rb"[\w\x80-\xff]+|\S", text)
    ]


@settings(max_examples=300, deadline=None, database=None)
@example([b"", b" \t\n"])
@example([b"%c%ca%cb%c" % (byte, byte, byte, byte) for byte in range(256)])
@example([b"", b"one", b"a, b. " * 100_000, b"", b"x" * 300_000, b" last "])
@given(
    st.lists(st.binary(max_size=30) | st.text(" \n.,a_é").map(str.encode), min_size=1)
)
def test_batched_token_hashes_match_per_text_hashes(texts):
    actual = [hashes.tolist() for hashes in token_hashes(pa.array(texts, pa.binary()))]
    assert actual == list(map(hashes_one_by_one, texts))


def test_each_distinct_token_is_hashed_once_per_batch(monkeypatch):
    hash_calls = []
    monkeypatch.setattr(
        quality, "xxh3_64_intdigest", lambda token: hash_calls.append(token) or 0
    )
    assert sum(map(len, token_hashes(pa.array([b"to be, or not to be"] * 100)))) == 700
    assert sorted(hash_calls) == [b",", b"be", b"not", b"or", b"to"]


def test_batched_grading_matches_per_row_scores_on_edge_cases(spark):
    model = LinearModel(np.random.default_rng(11).normal(size=1 << 17), np.array([0.5]))

    def score_text(text):
        hashes = np.array(hashes_one_by_one((text or "").encode()), np.uint64)
        buckets, feature_values = hashed_tokens(hashes)
        return 1 / (1 + np.exp(0.5 - (model.weights[buckets] * feature_values).sum()))

    docs = make_df(spark, make_edge_case_rows()).coalesce(1)
    graded_rows = grade_documents(docs, model, min_grade=1).collect()
    assert [row[:2] for row in graded_rows] == make_edge_case_rows()
    expected = [score_text(text) for _, text in make_edge_case_rows()]
    assert [row.tail_probability for row in graded_rows] == pytest.approx(
        expected, rel=1e-12
    )
    assert grade_documents(docs.limit(0), model, min_grade=1).collect() == []


def random_text_with_keywords(rng, keywords, keyword_ratio):
    words = random_words(rng, rng.randint(60, 300))
    for i in rng.sample(range(len(words)), round(keyword_ratio * len(words))):
        words[i] = rng.choice(keywords)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(8)
    rows = [
        (
            n,
            random_text_with_keywords(rng, INSULTS, 0.03 * (n % 6 == 0)),
            int(n % 6 == 0),
        )
        for n in range(600)
    ]
    train_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, toxic int")
    )
    return train_toxicity_model(train_df, train_df)


def test_detects_toxicity_in_unseen_texts_with_spelling_variants(spark, toxicity_model):
    rng = random.Random(9)
    toxic_texts = [
        random_text_with_keywords(
            rng, ["SNORFLEHEADS!", "grubwitted", "z0nkface"], 0.04
        )
        for _ in range(100)
    ]
    toxic_texts.append(random_text(rng, 5000) + " grubwit zonkface snorflehead" * 50)
    clean_texts = [random_text(rng, rng.randint(1, 3000)) for _ in range(200)]
    scores_df = make_df(spark, enumerate(toxic_texts + clean_texts)).select(
        toxicity_score(col("text"), toxicity_model)
    )
    assert [score >= 0.5 for (score,) in scores_df.collect()] == [True] * 101 + [
        False
    ] * 200


def test_only_toxic_rows_are_dropped(spark, toxicity_model):
    docs = with_conflicting_columns(
        make_df(spark, [*make_edge_case_rows(), (None, "you grubwit, you zonkface")])
    )
    expected_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    assert drop_toxic(docs, toxicity_model).collect() == expected_df.collect()


def test_models_trained_without_labels_keep_all_documents(spark):
    docs = make_df(spark, make_edge_case_rows())
    labels = make_df(spark, [], "doc_id long, toxic int, grade int")
    scores_df = docs.select(
        toxicity_score(col("text"), train_toxicity_model(docs, labels))
    )
    assert [score for (score,) in scores_df.distinct().collect()] == [
        pytest.approx(1 / 3, 0.01)
    ]
    graded_rows = grade_documents(
        docs, train_quality_model(docs, labels, grades=3), min_grade=1
    ).collect()
    assert all(
        row.kept and row.expected_grade == pytest.approx(1, 0.01) for row in graded_rows
    )


def test_quality_model_predicts_grades_for_unseen_documents(spark):
    rng = random.Random(10)
    spam_ratios = [0.5, 0.2, 0.05, 0.0]
    rows = [
        (n, random_text_with_keywords(rng, ["###", "BUY"], spam_ratios[n % 4]), n % 4)
        for n in range(1000)
    ]
    labelled_df = make_df(spark, rows, "doc_id long, text string, grade int")
    model = train_quality_model(
        labelled_df, labelled_df.filter("doc_id < 800"), grades=4
    )
    assert (np.diff(model.thresholds) > 0).all()

    held_out_rows = grade_documents(
        labelled_df.filter("doc_id >= 800"), model, min_grade=2
    ).collect()
    assert (
        np.mean([round(row.expected_grade) == row.grade for row in held_out_rows])
        >= 0.95
    )
    assert all(row.kept == (row.grade >= 2) for row in held_out_rows)

    edge_case_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    graded_df = grade_documents(
        edge_case_df.withColumn("KEPT", lit("old")), model, min_grade=2
    )
    assert graded_df.columns == [
        *edge_case_df.columns,
        "expected_grade",
        "tail_probability",
        "kept",
    ]
    in_range_df = graded_df.filter(
        "tail_probability BETWEEN 0 AND 1 AND expected_grade BETWEEN 0 AND 3"
    )
    assert in_range_df.select(edge_case_df.columns).collect() == edge_case_df.collect()
