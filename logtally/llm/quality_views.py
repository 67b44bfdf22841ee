"""Feature extraction and learners for the quality classifier's two co-training views.

The text view uses only the text, and the metadata view only the source, language and size.
A learner takes a view's feature column and binary labels, and returns a function that maps such
a column to log-odds.
"""

import math
import operator
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    floor,
    lit,
    log2,
)

Scorer = Callable[[pa.Array], np.ndarray]
Learner = Callable[[pa.Array, np.ndarray], Scorer]

_NUM_TEXT_FEATURES = 10
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_WHITESPACE = string.whitespace.encode()
_NOT_LETTERS = bytes(set(range(256)) - set(_LETTERS + _WHITESPACE))
_PROSE_CHARS = _LETTERS + string.digits.encode() + b".,'-"
_NOT_DIGITS = bytes(set(range(256)) - set(string.digits.encode() + _WHITESPACE))
# Added to the denominator of each ratio, because ratios from short texts are noisy.
_SMOOTHING_WORDS = 8
# Each metadata value is smoothed with a pseudo-count of this many average-quality documents.
_PRIOR_DOCUMENTS = 20
# Widen the intercept's prior by this factor, so the coefficients do not absorb the base rate.
_INTERCEPT_PRIOR_SCALE = 10


def extract_text_features(text: Column) -> Column:
    """Compute full-text statistics that distinguish prose from spam, lists and noise."""

    @arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float32()),
        )

    return compute_statistics(coalesce(text, lit("")).cast("binary"))


def extract_metadata_features(source: Column, lang: Column, n_chars: Column) -> Column:
    """Build categorical features such as ``lang=en``. Null is treated as a separate category."""
    features = {"source": source, "lang": lang, "size": floor(log2(n_chars))}
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def learn_statistics(statistics: pa.Array, labels: np.ndarray) -> Scorer:
    """Fit a logistic regression on the standardised text features."""

    def to_matrix(features: pa.Array) -> np.ndarray:
        return (
            features.flatten().to_numpy().astype(float).reshape(-1, _NUM_TEXT_FEATURES)
        )

    train_matrix = to_matrix(statistics)
    mean = train_matrix.mean(axis=0)
    scale = train_matrix.std(axis=0) + 0.05
    model = fit_logistic((train_matrix - mean) / scale, labels)
    return lambda features: model((to_matrix(features) - mean) / scale)


def learn_facts(facts: pa.Array, labels: np.ndarray) -> Scorer:
    """Fit naive Bayes on the metadata features. Unseen categories do not affect the score."""
    encoded = facts.flatten().dictionary_encode()
    categories = encoded.dictionary
    codes = encoded.indices.to_numpy()
    positives = np.bincount(codes, labels[pc.list_parent_indices(facts)])
    negatives = np.bincount(codes) - positives
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    prior = math.log(base_rate / (1 - base_rate))
    odds = (positives + _PRIOR_DOCUMENTS * base_rate) / (
        negatives + _PRIOR_DOCUMENTS * (1 - base_rate)
    )
    weights = np.append(np.log(odds) - prior, 0.0)

    def predict_log_odds(features: pa.Array) -> np.ndarray:
        indices = pc.index_in(features.flatten(), categories).fill_null(-1).to_numpy()
        return prior + np.bincount(
            pc.list_parent_indices(features), weights[indices], len(features)
        )

    return predict_log_odds


def fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a logistic regression with unit Gaussian priors on the slopes; return a log-odds scorer."""
    design = np.column_stack([features, np.full(len(features), _INTERCEPT_PRIOR_SCALE)])
    weights = np.zeros(design.shape[1])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).sum()
            + coefs @ coefs / 2
        )

    for _ in range(100):
        probs = probability(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return lambda rows: rows @ weights[:-1] + _INTERCEPT_PRIOR_SCALE * weights[-1]


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_text_statistics(text: bytes) -> list[float]:
    words, lines = text.split(), text.splitlines()
    alpha_words = text.translate(None, _NOT_LETTERS).split()
    lengths = np.fromiter(map(len, alpha_words), np.int64, len(alpha_words))
    word_counts = {
        "in capitals": sum(map(bytes.isupper, words)),
        "with symbols": len(text.translate(None, _PROSE_CHARS).split()),
        "with digits": len(text.translate(None, _NOT_DIGITS).split()),
        "without letters": len(words) - len(alpha_words),
        "stuttered": sum(map(operator.eq, words, words[1:])),
        "alternating": sum(map(operator.eq, words, words[2:])),
        "seen before": len(words) - len(set(words)),
        "short": np.count_nonzero(lengths <= 3),
        "very long": np.count_nonzero(lengths > 20),
    }
    duplicate_line_ratio = (len(lines) - len(set(lines))) / (
        len(lines) + _SMOOTHING_WORDS
    )
    return [
        duplicate_line_ratio,
        *(n / (len(words) + _SMOOTHING_WORDS) for n in word_counts.values()),
    ]
