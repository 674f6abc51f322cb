"""Test the built-in jobs against independent pure-Python reference implementations.

All insults, spam and phone numbers are synthetic test data.
"""

import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    reference_token_ids,
    make_edge_case_rows,
    random_words,
    write_tables,
)
from tests.llm.test_mixing import reference_targets
from wickwork.llm import queries


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the data directory, its (doc_id, text, source) rows and the training split's grades."""
    rng, rows, grades = random.Random(31), [], {}
    vocabulary = random_words(rng, 25)
    for doc_id in range(400):
        grade = rng.choice([0, 1, 2, 2])
        grade_tokens = [["###", "BUY"] * 4, ["grubwit"] * 2, []][grade]
        rows.append(
            (
                doc_id,
                " ".join(rng.choices(vocabulary + grade_tokens, k=rng.randint(5, 90))),
            )
        )
        grades[doc_id] = grade
    rows = [
        (*row, rng.choice(["a", "b", "b", "é", None]))
        for row in rows + make_edge_case_rows()
    ]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, None, source, None) for doc_id, text, source in rows],
        labels=[(n, int(grade > 0), int(grade == 1)) for n, grade in grades.items()],
    )
    return (
        data_dir,
        rows,
        {n: grade for n, grade in grades.items() if zlib.crc32(b"%d" % n) % 5},
    )


def spark_hash(format_codes, *values):
    """Hash each non-null value, using the running hash as the seed."""
    state = 42
    for code, value in zip(format_codes, values):
        state = (
            state
            if value is None
            else xxh64_intdigest(struct.pack(f"<{code}", value), state)
        )
    return state


def sigmoid(x):
    return (1 + np.tanh(x / 2)) / 2


def minimise_bfgs(objective, point):
    """Minimise the objective using BFGS with finite-difference gradients."""

    def estimate_gradient(x):
        steps = 1e-5 * np.eye(len(x))
        return (
            np.array([objective(x + step) - objective(x - step) for step in steps])
            / 2e-5
        )

    inv_hessian = np.eye(len(point)) / 100
    gradient = estimate_gradient(point)
    while np.abs(gradient).max() > 1e-4:
        step = -inv_hessian @ gradient
        while not objective(point + step) < objective(point):
            step /= 2
        point, grad_delta = point + step, estimate_gradient(point + step) - gradient
        projection = np.eye(len(point)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        gradient = gradient + grad_delta
    return point


def fit_tail_probabilities(features, rows, grades, prior, penalty):
    """Fit an ordinal logistic regression and return each row's P(grade >= k) for every k >= 1."""
    train_indices = [i for i, row in enumerate(rows) if row[0] in grades]
    feature_names = sorted({name for i in train_indices for name in features[i]})
    matrix = np.array(
        [
            [row_features.get(name, 0.0) for name in feature_names]
            for row_features in features
        ]
    )
    x_train = np.vstack(
        [matrix[train_indices], np.zeros((len(prior), len(feature_names)))]
    )
    y_train = [*(grades[rows[i][0]] for i in train_indices), *prior]

    def predict_tail_probs(x, params):
        return sigmoid(
            (x @ params[: len(feature_names)])[:, None] - params[len(feature_names) :]
        )

    def loss(params):
        class_probs = -np.diff(predict_tail_probs(x_train, params), prepend=1, append=0)
        likelihoods = class_probs[range(len(y_train)), y_train]
        weights = params[: len(feature_names)]
        return (
            penalty / 2 * weights @ weights - np.log(likelihoods).sum()
            if likelihoods.min() > 0
            else np.inf
        )

    return predict_tail_probs(
        matrix,
        minimise_bfgs(loss, np.r_[np.zeros(len(feature_names)), range(max(prior))]),
    )


def assert_close_by_id(actual, rows, expected, tolerance):
    def sort_values_by_id(pairs):
        return [
            value
            for _, value in sorted((str(doc_id), value) for doc_id, value in pairs)
        ]

    sorted_expected = sort_values_by_id(zip((row[0] for row in rows), expected))
    np.testing.assert_allclose(
        sort_values_by_id(actual), sorted_expected, atol=tolerance
    )


def test_toxicity_scores(spark, corpus):
    data_dir, rows, grades = corpus
    labels = {n: int(grade == 1) for n, grade in grades.items()}
    doc_ngrams = []
    for _, text, _ in rows:
        normalised = " ".join(["", *(text or "").lower().split(), ""])
        spans = (
            (start, start + n)
            for n in range(4, 8)
            for start in range(len(normalised) - n + 1)
        )
        doc_ngrams.append(Counter(normalised[start:end] for start, end in spans))
    class_counts = [
        Counter(g for n in labels if labels[n] == label for g in doc_ngrams[n])
        for label in (0, 1)
    ]
    shares = [
        counts.total() / (class_counts[0].total() + class_counts[1].total())
        for counts in class_counts
    ]
    log_ratios = {}
    for ngram, total in (class_counts[0] + class_counts[1]).items():
        class_stats = [
            (counts[ngram], share) for counts, share in zip(class_counts, shares)
        ]
        if sum(n * math.log(n / (total * share)) for n, share in class_stats if n) >= 6:
            clean, toxic = (math.log(n / share + 2) for n, share in class_stats)
            log_ratios[ngram] = toxic - clean

    def build_features(ngram_counts, text):
        length_scale = 1000 / (len((text or "").encode()) + 200)
        return {
            ngram: ratio * math.log1p(ngram_counts[ngram] * length_scale)
            for ngram, ratio in log_ratios.items()
        }

    features = [
        build_features(ngram_counts, row[1])
        for ngram_counts, row in zip(doc_ngrams, rows)
    ]
    scores = fit_tail_probabilities(features, rows, labels, prior=(0, 0, 1), penalty=1)[
        :, 0
    ]
    actual = queries.toxicity_scores(spark, data_dir).collect()
    # The job hashes its n-grams, so the tolerance allows for a few collisions.
    assert_close_by_id([(row.doc_id, row.score) for row in actual], rows, scores, 0.02)
    assert all(row.predicted == (row.score >= 0.5) for row in actual)


def test_quality_grades(spark, corpus):
    def build_features(text):
        tokens = re.findall(rb"[\w\x80-\xff]+|\S", (text or "").encode())
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        tokens += [b"a repeat"] * (len(trigrams) - len(set(trigrams)))
        return {
            token: math.sqrt(n / len(tokens)) for token, n in Counter(tokens).items()
        }

    data_dir, rows, grades = corpus
    tail_probs = fit_tail_probabilities(
        [build_features(row[1]) for row in rows], rows, grades, (0, 1, 2), penalty=0.01
    )
    actual = queries.quality_grades(spark, data_dir).collect()
    for column, expected in (
        ("tail_probability", tail_probs[:, 0]),
        ("expected_grade", tail_probs.sum(1)),
    ):
        assert_close_by_id(
            [(row.doc_id, row[column]) for row in actual], rows, expected, 0.02
        )


def test_shuffled_shards(spark, corpus):
    data_dir, rows, _ = corpus
    radix = math.ceil(math.sqrt(len(rows)))
    encoded_docs = [(n, (t or "").encode()) for n, t, _ in rows]

    def feistel_permute(index):
        left, right = divmod(index, radix)
        for round_index in range(6):
            round_hash = spark_hash("iiq", 0, round_index, right)
            left, right = right, (left + round_hash - (round_hash >> 63 << 64)) % radix
        position = left * radix + right
        return position if position < len(rows) else feistel_permute(position)

    doc_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    doc_metadata.sort(
        key=lambda row: (-math.inf if row[0] is None else row[0], *row[1:])
    )
    assignments = (divmod(feistel_permute(index), 16) for index in range(len(rows)))
    expected = [
        (*row, "rows", shard, slot, None)
        for row, (slot, shard) in zip(doc_metadata, assignments)
    ]
    actual = queries.shuffled_shards(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_source_mix(spark, corpus):
    data_dir, rows, _ = corpus
    actual = queries.source_mix(spark, data_dir).collect()
    doc_sizes = [
        (n, len((text or "").encode().split()), source) for n, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        doc_sizes
    )
    graded_rows = queries.quality_grades(spark, data_dir).collect()
    tail_probs = [row.tail_probability for row in graded_rows]
    assert_close_by_id(
        [(row.doc_id, row.quality) for row in actual], graded_rows, tail_probs, 1e-6
    )

    def get_sampling_key(row):
        quality = max(row.quality, 1e-12)
        row_hash = spark_hash("iqqd", 0, row.doc_id, row.size, quality)
        return -math.log(((row_hash >> 12) + 0.5) / 2**52) / quality

    weights = {"a": 5, "b": 2, "é": 1, None: 5}
    sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in weights
    }
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        epochs, remaining = divmod(target, sizes[source])
        ranked_rows = sorted(
            (row for row in actual if row.source == source), key=get_sampling_key
        )
        for tied_rows in (
            list(group) for _, group in groupby(ranked_rows, get_sampling_key)
        ):
            size = sum(row.size for row in tied_rows)
            copies = epochs + (size / 2 <= remaining)
            remaining = remaining - size
            for row in tied_rows:
                assert row[2:5] == (
                    sizes[source],
                    pytest.approx(target),
                    copies * row.size,
                )


def test_packed_sequences(spark, corpus):
    data_dir, rows, _ = corpus
    chunks = [
        (
            doc_id,
            start // 8192,
            start // 4,
            len(chunk_bytes) // 4,
            zlib.crc32(chunk_bytes),
        )
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text, 0)) for doc_id, text, _ in rows
        )
        for start, chunk_bytes in (
            (i, token_ids[i : i + 8192]) for i in range(0, len(token_ids), 8192)
        )
    ]
    chunks.sort(
        key=lambda chunk: (-chunk[3], -math.inf if chunk[0] is None else chunk[0])
    )

    def count_tokens(sequence):
        return sum(chunk[3] for chunk in sequence)

    # Break ties between equally full sequences in favour of the most recently updated one.
    sequences = []
    for chunk in chunks:
        best_fit = max(
            (s for s in sequences if count_tokens(s) + chunk[3] <= 2048),
            key=count_tokens,
            default=[],
        )
        sequences = [
            [*best_fit, (*chunk, count_tokens(best_fit))],
            *(s for s in sequences if s is not best_fit),
        ]

    actual = defaultdict(set)
    for *chunk, sequence_id, offset in queries.packed_sequences(
        spark, data_dir
    ).collect():
        actual[sequence_id].add((*chunk, offset))
    assert Counter(map(frozenset, actual.values())) == Counter(
        map(frozenset, sequences)
    )


def test_nearest_neighbours(spark, small_data):
    table = pq.read_table(f"{small_data}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = []
    for query_id in sorted(n for n in vectors if n % 100 == 0):
        neighbours = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (distance, n) in enumerate(neighbours[:10], start=1):
            expected.append((query_id, rank, n, pytest.approx(distance, 1e-12)))
    assert (
        sorted(map(tuple, queries.nearest_neighbours(spark, small_data).collect()))
        == expected
    )


def test_discovered_personal_data(spark, tmp_path):
    rng = random.Random(32)
    seed_values = [f"+1 202 555 01{n:02}" for n in range(20)]
    values = seed_values + [f"555-{n:04}" for n in range(150)]
    # Contexts sample overlapping slices of the values, so confidence propagates from one to the next.
    mentions = [
        (rng.choice(["my", "our"]), context, value, rng.choice(["now", "today"]))
        for i, context in enumerate(random_words(rng, 16))
        for value in rng.sample(values[9 * i : 9 * i + 30], 26 - i)
    ]
    values_by_pattern = defaultdict(set)
    for first, second, value, after in mentions:
        for pattern in (f"{second} _", f"{first} {second} _", f"{second} _ {after}"):
            values_by_pattern[pattern].add(value)

    def score_pattern(matches):
        confidences = [known[value] for value in matches if value in known]
        return round(
            sum(confidences)
            / (len(confidences) + (len(matches) - len(confidences)) / 4 + 2),
            9,
        )

    known, discovered, iterations = {}, dict.fromkeys(seed_values, 1.0), 0
    while discovered:
        known, iterations, error_probs = (
            known | discovered,
            iterations + 1,
            defaultdict(lambda: 1.0),
        )
        for matches in values_by_pattern.values():
            for value in (
                matches - known.keys() if score_pattern(matches) >= 0.6 else ()
            ):
                error_probs[value] *= 1 - score_pattern(matches)
        discovered = {
            value: 1 - prob
            for value, prob in error_probs.items()
            if round(prob, 9) <= 0.15
        }
    assert (
        iterations > 4 and len(known) < len({mention[2] for mention in mentions}) - 20
    )

    expected = []
    for first, second, value, _ in mentions:
        start = len(first) + len(second) + 2
        expected.append(f"phone:{start}:{start + len(value)}" if value in known else "")
    documents = [
        (n, " ".join(mention), None, None, None) for n, mention in enumerate(mentions)
    ]
    spans_df = queries.personal_data_spans(
        spark, write_tables(spark, tmp_path, documents=documents)
    )
    assert [row.spans for row in sorted(spans_df.collect())] == expected
