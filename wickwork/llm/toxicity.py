"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Spark computes each hashed n-gram's document frequency in the toxic and clean examples. The
discriminative n-grams are multiplied by their log-count ratios and used as features in a logistic
regression (Wang and Manning, "Baselines and Bigrams", 2012). Scoring is one scan with no shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from wickwork.llm.linear_models import (
    FEATURE_BYTES,
    LinearModel,
    collect_examples,
    fit,
    sample_labelled_docs,
    predict_tail_probabilities,
)
from wickwork.llm.rows import slices
from wickwork.sources.scratch import materialize

_SHORTEST_GRAM, _LONGEST_GRAM = 4, 7
_BUCKET_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_CHARS = 1 << 18
_COUNT_PARTITIONS = 8
_BUCKETS_PER_BATCH = 1 << 16
# Minimum log-likelihood ratio, relative to chance, for an n-gram to be selected as a feature.
_MIN_EVIDENCE = 6.0
_SMOOTHING = 2.0
# N-gram rates are per thousand bytes, smoothed as if every text had this many extra neutral bytes.
_PADDING_BYTES = 200


class ToxicityModel(NamedTuple):
    """The selected n-grams' ascending `buckets`, their log-count `ratios`, and the fitted model."""

    buckets: np.ndarray
    ratios: np.ndarray
    linear: LinearModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_feature_bytes: int = FEATURE_BYTES,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train the classifier on the full text of at most `max_examples` documents.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and an id with both labels
    counts as toxic. If either class is missing, every text gets the same score (1/3 if both are).
    Every discriminative n-gram becomes a feature, limited only by the 2**22 hash buckets.
    The weights are trained on as many examples as fit in `max_feature_bytes` of memory.
    """
    sample = sample_labelled_docs(
        docs, labels, "toxic", grades=2, max_examples=max_examples
    )
    buckets, ratios = _log_count_ratios(sample)
    featurizer = _NgramFeaturizer(buckets, ratios)
    examples = collect_examples(sample, featurizer, len(buckets), max_feature_bytes)
    linear = fit(examples, len(buckets), prior=(0, 0, 1), penalty=penalty)
    return ToxicityModel(buckets, ratios, linear)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, scoring it without truncation.

    Null or empty text has no n-gram features. Identical texts get identical scores.
    """
    return predict_tail_probabilities(
        text, _NgramFeaturizer(model.buckets, model.ratios), model.linear
    )[0]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is strictly below `threshold`, unchanged.

    Duplicate rows are kept or dropped together, and empty input gives empty output. No column is
    added, so column names cannot collide.
    """
    return docs.filter(toxicity_score(col("text"), model) < threshold)


def hash_ngrams(text: bytes, window: int = _WINDOW_CHARS) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every character n-gram, after normalizing case and whitespace.

    Each yielded array covers up to `window` start positions.
    """
    normalized = " ".join(["", *text.decode(errors="replace").lower().split(), ""])
    for start in range(0, len(normalized), window):
        chunk = normalized[start : start + window + _LONGEST_GRAM - 1].encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(chunk, "<u4").astype(np.uint64)
        hashes, buckets = code_points * _GOLDEN_RATIO, []
        for length in range(2, _LONGEST_GRAM + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _GOLDEN_RATIO
            if length >= _SHORTEST_GRAM:
                buckets.append(hashes[:window] >> (64 - _BUCKET_BITS))
        yield np.concatenate(buckets).view(np.int64)


class _NgramFeaturizer:
    """Compute sparse features: each selected n-gram's log-scaled rate times its log-count ratio."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray) -> None:
        self._buckets, self._ratios = buckets, ratios
        self._is_telling = np.zeros(1 << _BUCKET_BITS, bool)
        self._is_telling[buckets] = True

    def __reduce__(self) -> tuple:
        """Pickle without the lookup table, which is far larger than the model; tasks rebuild it."""
        return type(self), (self._buckets, self._ratios)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        matches = [ngrams[self._is_telling[ngrams]] for ngrams in hash_ngrams(text)]
        buckets, counts = np.unique(np.concatenate(matches), return_counts=True)
        columns = np.searchsorted(self._buckets, buckets).astype(np.int32)
        rates = np.log1p(counts * 1000 / (len(text) + _PADDING_BYTES))
        return columns, (rates * self._ratios[columns]).astype(np.float32)


def _log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = materialize(
        sample.repartition(_COUNT_PARTITIONS)
        .mapInArrow(_count_document_frequencies, "bucket int, clean int, toxic int")
        # Counts are already summed per task, so a partial aggregation would only waste memory.
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_share = total_toxic / (total_clean + total_toxic)
    class_shares = {"clean": 1 - toxic_share, "toxic": toxic_share}

    def log_likelihood_term(label: str) -> Column:
        expected = (col("clean") + col("toxic")) * class_shares[label]
        return zeroifnull(col(label) * log(col(label) / expected))

    def log_rate(label: str) -> Column:
        return log(col(label) / class_shares[label] + _SMOOTHING)

    selected = (
        counts.filter(
            log_likelihood_term("clean") + log_likelihood_term("toxic") >= _MIN_EVIDENCE
        )
        .select("bucket", (log_rate("toxic") - log_rate("clean")).alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy().astype(np.int64), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples in a partition that contain each hash bucket."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for chunk in slices(batch):
            for label, text in zip(
                chunk["grade"].to_pylist(), chunk["text"].to_pylist()
            ):
                # NumPy increments a repeated index only once, so each document counts once.
                counts[label][reduce(np.union1d, hash_ngrams(text))] += 1
    for start in range(0, 1 << _BUCKET_BITS, _BUCKETS_PER_BATCH):
        seen = start + np.flatnonzero(
            counts[:, start : start + _BUCKETS_PER_BATCH].any(axis=0)
        )
        clean, toxic = counts.take(seen, axis=1)
        yield pa.record_batch(
            {"bucket": seen.astype(np.int32), "clean": clean, "toxic": toxic}
        )
