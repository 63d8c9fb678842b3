"""Content and metadata feature views for co-training, and a linear classifier that works on either view.

A view is a set of hashed features, packed as 16-bit indices. The few categorical and binned numeric features use a
reserved low index range, so they never collide with the many word stems in the high range.
"""

import math
import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from reeltally.llm.batches import flatten_bytes, find_runs

_SLOTS, _TRAIT_SLOTS = 1 << 16, 1 << 13
_STEM_BYTES = (5, 8)
_CHARACTER_CLASSES = {
    "upper": string.ascii_uppercase,
    "digits": string.digits,
    "marks": string.punctuation,
}

_STEPS, _STEP_SIZE = 200, 0.3

# A feature is selected if its positive rate is more than _MIN_EVIDENCE standard deviations from the base rate.
# Its counts are smoothed with _DAMPING pseudo-documents at the base rate, which regularizes rare features.
_MIN_EVIDENCE = 3.0
_DAMPING = 4


def extract_content_features(text: str) -> bytes:
    """Extract hashed word stems, lexical diversity, and the ratios of uppercase, digit and punctuation characters."""
    data = text.encode()
    words = text.lower().encode().split()
    distinct_words = set(words)
    char_ratios = {
        name: 1 - len(data.translate(None, chars.encode())) / max(len(data), 1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    lexical_diversity = math.log1p(len(distinct_words)) / math.log(len(words) + 2)
    stems = {word[:length] for length in _STEM_BYTES for word in distinct_words}
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, stems), np.uint32, len(stems))
    stem_indices = np.sort(_TRAIT_SLOTS + hashes % (_SLOTS - _TRAIT_SLOTS)).astype(
        np.uint16
    )
    binned_features = [
        f"{name}={int(30 * ratio)}"
        for name, ratio in {**char_ratios, "variety": lexical_diversity}.items()
    ]
    return (
        _hash_features(binned_features)
        + stem_indices[find_runs(stem_indices)[0]].tobytes()
    )


def extract_metadata_features(text: str, fields: Mapping[str, object]) -> bytes:
    """Extract hashed features from a document's metadata `fields`, layout statistics and compression ratio."""
    data = text.encode()
    layout = {
        "line length": len(text) / (text.count("\n") + 1),
        "spacing": len(text) / (text.count(" ") + 1),
        "compression": len(data) / len(pa.compress(data, "zstd")),
    }
    return _hash_features(
        f"{name}={_bin_value(value)}"
        for name, value in [*fields.items(), *layout.items()]
    )


def _bin_value(value: object) -> object:
    is_finite_positive = isinstance(value, int | float) and 0 < value < math.inf
    return math.floor(6 * math.log2(value)) if is_finite_positive else repr(value)


def _hash_features(features: Iterable[str]) -> bytes:
    return np.array(
        [
            xxhash.xxh32_intdigest(feature.encode()) % _TRAIT_SLOTS
            for feature in features
        ],
        np.uint16,
    ).tobytes()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling from `scores` to calibrated log-odds. Return one weight per column, then the intercept."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(labels))])
    ridge = np.diag([*np.ones(scores.shape[1]), 1e-6])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T @ (inputs * (probabilities * (1 - probabilities))[:, None]) + ridge
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + ridge @ weights
        )
    return weights


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression over the hashed features of one view."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, views: pa.Array, labels: np.ndarray) -> "ViewClassifier":
        """Fit with AdaGrad (per-feature learning rates), regularizing weaker features more strongly."""
        base_rate, (feature_indices, sizes) = (labels.sum() + 1) / (
            len(labels) + 2
        ), _unpack_features(views)
        intercept = math.log(base_rate / (1 - base_rate))
        counts = np.bincount(feature_indices, minlength=_SLOTS) + _DAMPING
        positive_counts = (
            np.bincount(feature_indices[labels.repeat(sizes)], minlength=_SLOTS)
            + _DAMPING * base_rate
        )
        is_significant = np.abs(
            positive_counts - base_rate * counts
        ) > _MIN_EVIDENCE * np.sqrt(base_rate * (1 - base_rate) * counts)
        selected_features = np.flatnonzero(is_significant)
        entries = np.flatnonzero(is_significant[feature_indices])
        rows = np.searchsorted(sizes.cumsum(), entries, "right")
        columns = is_significant.cumsum()[feature_indices[entries]] - 1
        scales = np.abs(
            np.log(positive_counts / (counts - positive_counts)) - intercept
        )[selected_features]

        # The last coefficient is the intercept.
        coefficients = np.append(np.zeros(len(selected_features)), intercept)
        squared_gradient_sum = 1.0
        for _ in range(_STEPS):
            residuals = labels - sigmoid(
                coefficients[-1] + np.bincount(rows, coefficients[columns], len(labels))
            )
            weight_gradient = (
                np.bincount(columns, residuals[rows], len(selected_features))
                - _DAMPING * coefficients[:-1] / scales**2
            )
            gradient = np.append(weight_gradient, residuals.sum())
            squared_gradient_sum = squared_gradient_sum + gradient**2
            coefficients += (
                _STEP_SIZE
                * np.append(scales, 2)
                * gradient
                / np.sqrt(squared_gradient_sum)
            )
        return cls(
            np.bincount(selected_features, coefficients[:-1], _SLOTS), coefficients[-1]
        )

    def log_odds(self, views: pa.Array) -> np.ndarray:
        feature_indices, sizes = _unpack_features(views)
        return self.intercept + np.bincount(
            np.arange(len(views)).repeat(sizes),
            self.weights[feature_indices],
            len(views),
        )

    def calibrated(self, views: pa.Array, labels: np.ndarray) -> "ViewClassifier":
        """Return a copy of this classifier calibrated on held-out rows."""
        scale, shift = calibrate(self.log_odds(views)[:, None], labels)
        return ViewClassifier(
            (scale * self.weights).astype(np.float32), scale * self.intercept + shift
        )


def _unpack_features(views: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated feature indices of all views and the number of features in each view."""
    data, offsets = flatten_bytes(views)
    return data.view(np.uint16), np.diff(offsets) // 2
