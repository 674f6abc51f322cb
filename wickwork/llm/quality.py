"""Document quality grading by ordinal regression on hashed text features.

All grades share one weight per hashed token, and ordered thresholds divide the resulting score into
grades (McCullagh, "Regression Models for Ordinal Data", 1980). The model therefore treats a rating
of 2 as closer to 3 than to 5, and supports any cut-off. Grading is one scan with no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from wickwork.llm.linear_models import (
    FEATURE_BYTES,
    LinearModel,
    collect_examples,
    fit,
    sample_labelled_docs,
    predict_tail_probabilities,
)
from wickwork.llm.rows import nest_rows, slice_by_bytes, unnest_rows

_BUCKETS = 1 << 17
_NOT_MARKS = b"".join(re.findall(rb"[\w\x80-\xff\s]", bytes(range(256))))
_REPEAT_BUCKET = xxh3_64_intdigest(b"repeated trigram") % _BUCKETS
_BYTES_AT_ONCE = 1 << 17


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    *,
    max_examples: int = 15_000,
    max_feature_bytes: int = FEATURE_BYTES,
    penalty: float = 0.01,
) -> LinearModel:
    """Train a quality model on the full text of at most `max_examples` rated documents.

    `ratings` has `doc_id` and `grade`, from 0 (worst) to `grades - 1`. Null and out-of-range grades
    are ignored, and duplicate ids take their highest grade. With no ratings, all grades are equally
    likely. The training set is also capped at `max_feature_bytes` of memory.
    """
    if grades < 2:
        raise ValueError(f"a scale has at least two grades, not {grades}")
    sample = sample_labelled_docs(docs, ratings, "grade", grades, max_examples)
    examples = collect_examples(
        sample, hashed_tokens, _BUCKETS, max_feature_bytes, token_hashes
    )
    return fit(examples, _BUCKETS, prior=range(grades), penalty=penalty)


def grade_documents(
    docs: DataFrame, model: LinearModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept`.

    `kept` is true if `tail_probability` is at least `min_probability`. Null and empty texts have no
    tokens and are graded by the thresholds alone. Long texts are not truncated. Identical texts get
    identical grades, so duplicate rows share the same `kept` value. Empty input gives empty output.
    The added columns overwrite any of the same name; all other columns are preserved.
    """
    tail_probability = col("tails")[_tail_index(model, min_grade)]
    output_columns = {
        "expected_grade": sum(
            col("tails")[grade] for grade in range(len(model.thresholds))
        ),
        "tail_probability": tail_probability,
        "kept": tail_probability >= min_probability,
    }
    graded = nest_rows(docs, tails=_grade_tail_probabilities(col("text"), model))
    return unnest_rows(graded.withColumns(output_columns), *output_columns)


def quality_weight(text: Column, model: LinearModel, min_grade: int) -> Column:
    """Return the probability of `min_grade` or higher, for use as a sampling weight.

    Rounded to six decimals so that floating-point differences across machines do not alter samples.
    """
    return F.round(
        _grade_tail_probabilities(text, model)[_tail_index(model, min_grade)], 6
    )


def token_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's word and punctuation tokens, in order.

    A word is a run of ASCII letters, digits, underscores and non-ASCII bytes. Every other
    non-whitespace byte is a punctuation token.
    """
    for row_slice in slice_by_bytes(texts, size=_BYTES_AT_ONCE):
        yield from _hash_token_batch(texts[row_slice])


def hashed_tokens(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map a text's `token_hashes` to buckets and the square roots of their relative frequencies.

    Each repeated trigram also counts towards a dedicated bucket, since unigram features cannot
    capture repetitive text.
    """
    trigrams = np.sort(hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])
    repeats = np.full(
        np.count_nonzero(trigrams[1:] == trigrams[:-1]), _REPEAT_BUCKET, np.int32
    )
    all_buckets = np.concatenate([(hashes % _BUCKETS).astype(np.int32), repeats])
    buckets, counts = np.unique(all_buckets, return_counts=True)
    return buckets, np.sqrt(counts / max(1, len(all_buckets))).astype(np.float32)


def _hash_token_batch(texts: pa.Array) -> list[np.ndarray]:
    """Tokenize and hash a batch. Only distinct tokens are converted to Python and hashed."""
    # Map empty texts to null: an empty text splits into one empty token, a null into none.
    spaced = pa.array(
        (_separate_tokens(text) or None for text in texts.to_pylist()), pa.binary()
    )
    # Use a view because a cast would reject invalid UTF-8.
    tokens = pc.ascii_split_whitespace(spaced.view(pa.string()))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    indices = encoded.indices.to_numpy()
    return [
        hashes[indices[start:end]] for start, end in pairwise(tokens.offsets.to_numpy())
    ]


def _separate_tokens(text: bytes) -> bytes:
    """Pad punctuation tokens with spaces and strip leading and trailing whitespace."""
    for symbol in set(text.translate(None, delete=_NOT_MARKS)):
        text = text.replace(b"%c" % symbol, b" %c " % symbol)
    return text.strip()


def _grade_tail_probabilities(text: Column, model: LinearModel) -> Column:
    return predict_tail_probabilities(text, hashed_tokens, model, token_hashes)


def _tail_index(model: LinearModel, min_grade: int) -> int:
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"min_grade must lie in 1 to {len(model.thresholds)}, not {min_grade}"
        )
    return min_grade - 1
