"""Fit cumulative-link (ordinal) models on sparse features from a bounded sample of labelled texts.

A text's score is the weighted sum of its features, and the probability that its grade is at least g
is `sigmoid(score - thresholds[g - 1])`. With two grades this is logistic regression.
"""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, length, pmod, xxhash64

from wickwork.llm.rows import UnpackFn, map_rows, python_values, utf8
from wickwork.sources.scratch import materialize

# Maps one text (raw bytes or the output of an `UnpackFn`) to sparse feature indices and values.
FeatureExtractor = Callable[[Any], tuple[np.ndarray, np.ndarray]]
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

MOST_STEPS = 10_000
FEATURE_BYTES = 1 << 29

_FETCHED_PARTS = 32
_BLOCK_ROWS = 128
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-6
_USUAL_GAP = 10


class LinearModel(NamedTuple):
    """One weight per feature, and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


class ExampleBatch(NamedTuple):
    """A batch of sparse rows, where row i has `lengths[i]` entries in `columns` and `values`."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, grades: int, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash, returning `doc_id`, `grade` and `text`.

    Labels that are null, fall outside 0 to `grades - 1` or have no matching document are ignored.
    Ids are deduplicated, keeping the maximum label and the lexicographically smallest text.
    """
    sampled_labels = (
        labels.select("doc_id", col(label).cast("int").alias("grade"))
        .filter(isnotnull("doc_id") & col("grade").between(0, grades - 1))
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min(utf8("text")).alias("text"))
    )


def collect_examples(
    sample: DataFrame,
    features: FeatureExtractor,
    width: int,
    max_bytes: int,
    unpack: UnpackFn = python_values,
) -> list[ExampleBatch]:
    """Extract `features` on the executors and collect at most `max_bytes` to the driver.

    `sample` is the output of `sample_labelled_docs`. Examples are packed as binary and collected in
    a deterministic order from 32 partitions, hash-partitioned by id. A partition that exceeds its
    share of the byte budget drops its largest examples; no example is ever truncated.
    """
    index_dtype = np.min_scalar_type(width)

    def encode_features(text: Any) -> tuple[bytes, bytes]:
        columns, values = features(text)
        return (
            columns.astype(index_dtype).tobytes(),
            values.astype(np.float32).tobytes(),
        )

    sparse = map_rows(
        encode_features, "columns binary, values binary", col("text"), unpack=unpack
    )
    size_bytes = length("sparse.columns") + length("sparse.values")
    size_window = Window.partitionBy("part").orderBy(size_bytes, "doc_id")
    rows = (
        sample.select("doc_id", "grade", sparse.alias("sparse"))
        .withColumn("part", pmod(F.hash("doc_id"), _FETCHED_PARTS))
        .repartitionById(_FETCHED_PARTS, "part")
        .withColumn("bytes_so_far", F.sum(size_bytes).over(size_window))
        .filter(col("bytes_so_far") <= max_bytes // _FETCHED_PARTS)
        .sortWithinPartitions("doc_id")
        .select("sparse.*", "grade")
        .toLocalIterator()
    )
    return [
        _decode_examples(batch, index_dtype) for batch in batched(rows, _BLOCK_ROWS)
    ]


def fit(
    batches: Sequence[ExampleBatch], width: int, prior: Sequence[int], penalty: float
) -> LinearModel:
    """Fit a model by maximum likelihood, with an L2 penalty of `penalty / 2 * ||weights||^2`.

    `prior` lists the grades of featureless pseudo-examples. It must include every grade, which
    keeps the thresholds finite when a grade has no real examples. Raises `ArithmeticError` if the
    fit does not converge.
    """
    empty = np.zeros(0, np.int32)
    batches = [
        *batches,
        ExampleBatch(np.zeros(len(prior), np.int32), empty, empty, np.array(prior)),
    ]
    objective = penalised_loss(batches, width, penalty)
    scales = _parameter_scales(batches, width, max(prior))

    def scaled_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params * scales)
        return loss, gradient * scales

    solution = _minimise_lbfgs(scaled_objective, np.zeros(len(scales))) * scales
    return LinearModel(solution[:width], _decode_thresholds(solution[width:]))


def predict_tail_probabilities(
    text: Column,
    features: FeatureExtractor,
    model: LinearModel,
    unpack: UnpackFn = python_values,
) -> Column:
    """Predict `P(grade >= g)` for each grade g, starting from 1."""

    def predict(raw: Any) -> np.ndarray:
        columns, values = features(raw)
        return _sigmoid((model.weights[columns] * values).sum() - model.thresholds)

    return map_rows(predict, "array<double>", utf8(text), unpack=unpack)


def penalised_loss(
    batches: Sequence[ExampleBatch], width: int, penalty: float
) -> Objective:
    """Build an objective that returns the L2-penalised negative log-likelihood and its gradient.

    The parameter vector holds the weights, the first threshold and the log gaps between thresholds.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        cutpoints = np.r_[-np.inf, _decode_thresholds(params[width:]), np.inf]
        loss = penalty / 2 * _dot(weights, weights)
        weight_grad = penalty * weights
        cutpoint_grad = np.zeros(len(cutpoints))
        for lengths, columns, values, grades in batches:
            terms = np.append(weights.take(columns) * values, 0)
            starts = lengths.cumsum() - lengths
            scores = np.where(lengths > 0, np.add.reduceat(terms, starts), 0)
            # A grade's probability is sigmoid(-lower) * sigmoid(-upper) * gap_factor.
            lower = cutpoints[grades] - scores
            upper = scores - cutpoints[grades + 1]
            gap_factor = -np.expm1(cutpoints[grades] - cutpoints[grades + 1])
            loss += (
                np.logaddexp(0, lower) + np.logaddexp(0, upper) - np.log(gap_factor)
            ).sum()

            lower_grad = _sigmoid(lower)
            upper_grad = _sigmoid(upper)
            gap_term = 1 / gap_factor - 1
            np.add.at(
                weight_grad,
                columns,
                np.repeat(upper_grad - lower_grad, lengths) * values,
            )
            cutpoint_grad += np.bincount(grades, lower_grad + gap_term, len(cutpoints))
            cutpoint_grad -= np.bincount(
                grades + 1, upper_grad + gap_term, len(cutpoints)
            )
        threshold_grad = (
            np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
            * np.r_[1, np.exp(params[width + 1 :])]
        )
        return loss, np.r_[weight_grad, threshold_grad]

    return objective


def _parameter_scales(
    batches: Sequence[ExampleBatch], width: int, n_thresholds: int
) -> np.ndarray:
    """Compute a diagonal preconditioner that scales down parameters affecting many examples.

    Convergence is very slow without it. A threshold affects every example, and a log gap does so
    in proportion to the size of the gap.
    """
    sum_squares = sum(
        np.bincount(batch.columns, batch.values**2, width) for batch in batches
    )
    threshold_scale = sum(len(batch.grades) for batch in batches) ** -0.25
    gap_scales = np.full(n_thresholds - 1, threshold_scale / _USUAL_GAP)
    return np.r_[(1 + sum_squares) ** -0.25, threshold_scale, gap_scales]


def _decode_thresholds(params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[params[0], np.exp(params[1:])])


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    """Compute a single-threaded dot product; with `@`, rounding would vary by thread count."""
    return np.einsum("i,i", one, other)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _decode_examples(
    rows: Sequence[tuple[bytes, bytes, int]], index_dtype: np.dtype
) -> ExampleBatch:
    columns, values, grades = zip(*rows)
    return ExampleBatch(
        np.array([len(buffer) // index_dtype.itemsize for buffer in columns]),
        np.frombuffer(b"".join(columns), index_dtype),
        np.frombuffer(b"".join(values), np.float32),
        np.array(grades),
    )


def _minimise_lbfgs(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss plateaus over recent iterations."""
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = objective(params)
    for _ in range(MOST_STEPS):
        if not np.isfinite(gradient).all():
            raise ArithmeticError(
                "the fit cannot converge, as some feature is not finite"
            )
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        losses.append(loss)
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if losses[0] - loss <= _TOLERANCE * loss:
            return params
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
    raise ArithmeticError(
        f"the fit has not converged in {MOST_STEPS} steps; raise the penalty"
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _dot(grad_diff, grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step
    return direction
