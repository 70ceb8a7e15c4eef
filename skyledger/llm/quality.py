"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Each task accumulates the normal equations for its partition, so all labelled rows are used
and only fixed-size matrices are collected. Accumulating per fold gives every row an out-of-fold
score, and isotonic regression on those scores calibrates them to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    VECTOR_SCHEMA,
    arrow_batch_column,
    sum_vectors,
    vector_to_batch,
)
from skyledger.llm.text_statistics import STATISTIC_NAMES, text_statistics
from skyledger.session import materialize, scratch_scope

THRESHOLD = 0.5

_FOLDS = 4
_ROWS_PER_BATCH = 2048
# Z-scores are clipped to this magnitude to limit the influence of outliers.
_MAX_Z_SCORE = 6.0
# Histogram bin edges for calibration. Ridge scores fall roughly between 0 and 1.
_SCORE_BINS = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by an intercept column."""
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the text alone. Null is scored as empty text."""
        return arrow_batch_column(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        scores = self.features(text_statistics(texts)) @ self.weights
        return pa.array(
            np.interp(scores, self.curve_scores, self.curve_probabilities).round(9)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    frequencies: int = 192,
    bandwidth: float = 6.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations. Null ids and null labels are ignored,
    labels are deduplicated, and conflicting labels are both used. With a single class, every text
    is assigned that class. With no labels, every text scores 0.5.
    """
    with scratch_scope():
        examples = materialize(_build_training_examples(docs, labels))
        samples = np.random.default_rng(seed).normal(
            size=(len(STATISTIC_NAMES), frequencies)
        )
        features = FourierFeatures(*_moments(examples), samples / bandwidth)
        fold_equations = _normal_equations(examples, features)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.stack(
            [_solve_ridge(total_equations - fold, penalty) for fold in fold_equations]
        )
        curve = isotonic_curve(
            *_score_histogram(examples, features, out_of_fold_weights)
        )
    return QualityModel(features, _solve_ridge(total_equations, penalty), *curve)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least ``THRESHOLD``. Preserves all columns and does not shuffle."""
    return docs.filter(model.score() >= THRESHOLD)


def isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on the bins and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, scores, labels = np.array(pools or [[1, 0, THRESHOLD]]).T
    return scores / count, labels / count


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = text_statistics(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES), values
        )

    # Assign folds by text hash so that duplicate documents cannot leak across folds.
    doc_statistics = docs.select(
        "doc_id",
        F.pmod(F.hash("text"), F.lit(_FOLDS)).alias("fold"),
        arrow_batch_column(compute_statistics, "array<double>", "text").alias(
            "statistics"
        ),
    )
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    return doc_statistics.join(valid_labels.distinct(), "doc_id").select(
        "fold", "statistics", "quality"
    )


def _moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[n] for n in range(len(STATISTIC_NAMES))]
    row = examples.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    means, deviations = np.array([value or 0.0 for value in row]).reshape(2, -1)
    # Set a minimum standard deviation so that a near-constant statistic cannot dominate.
    return means, np.maximum(deviations, 0.02)


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
            )
            yield chunk["fold"].to_numpy(), features(statistics), chunk[
                "quality"
            ].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[X'X | X'y]`` for each fold."""
    shape = (_FOLDS, features.size, features.size + 1)

    def aggregate_partition(batches):
        sums = np.zeros(shape)
        for folds, inputs, labels in _iter_feature_batches(batches, features):
            for fold in np.unique(folds):
                mask = folds == fold
                sums[fold] += inputs[mask].T @ np.column_stack(
                    [inputs[mask], labels[mask]]
                )
        if sums.any():
            yield vector_to_batch(sums)

    # A task's output is as large as tens of thousands of examples, so give each task that many.
    coalesced = examples.coalesce(examples.count() // 25_000 + 1)
    return sum_vectors(
        coalesced.mapInArrow(aggregate_partition, VECTOR_SCHEMA), np.prod(shape)
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Return the example count, score sum and label sum for each out-of-fold score bin."""
    num_bins = len(_SCORE_BINS) + 1

    def aggregate_partition(batches):
        sums = np.zeros((3, num_bins))
        for folds, inputs, labels in _iter_feature_batches(batches, features):
            scores = np.einsum("ij,ij->i", inputs, out_of_fold_weights[folds])
            bin_ids = np.searchsorted(_SCORE_BINS, scores)
            sums += [
                np.bincount(bin_ids, weights, num_bins)
                for weights in (None, scores, labels)
            ]
        yield vector_to_batch(sums)

    return sum_vectors(
        examples.mapInArrow(aggregate_partition, VECTOR_SCHEMA), 3 * num_bins
    ).reshape(3, num_bins)
