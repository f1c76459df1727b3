"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which makes
the fit linear. Each partition accumulates its normal equations, Spark sums them, and the driver
solves one small system. A second pass computes each example's leave-one-out score, and isotonic
regression maps those scores to the fraction of positive labels. Both steps use all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, floor, stddev_pop

from skyledger.llm import arrays
from skyledger.llm.statistics import FEATURE_NAMES, compute_statistics, statistics
from skyledger.sources.scratch import materialized

# Scores are binned at this width before calibration, so at most 3,001 rows are collected.
_BIN_WIDTH, _LOWEST, _HIGHEST = 0.001, -1.0, 2.0
_ROWS_PER_STEP = 2048
_MIN_SCALE = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose dot products approximate a Gaussian kernel."""

    center: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        directions = (
            rng.standard_normal((len(center), n_features)) / length_scales[:, None]
        )
        return cls(center, directions, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return the features of each point, with an intercept column appended."""
        cosines = np.cos((points - self.center) @ self.directions + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(points))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and calibrated ``probabilities`` at ascending ridge scores (``knots``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text, treating null as empty."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(compute_statistics(chunk)) @ self.weights
                for chunk in arrays.slices(texts)
            ]
            return pa.array(
                np.interp(np.concatenate(raw_scores), self.knots, self.probabilities)
            )

        return predict_proba(text)


def fit_isotonic(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    ``bins`` holds (count, sum of scores, sum of labels) tuples in ascending score order. Returns
    each pool's mean score and mean label. The mean labels are strictly increasing.
    """
    pools = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _design_matrices(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            chunk = batch.slice(start, _ROWS_PER_STEP)
            points = chunk["point"].flatten().to_numpy().reshape(len(chunk), -1)
            yield features(points), chunk["label"].to_numpy()


def _normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (features, label) in a partition and yield the upper triangle."""
    augmented = map(np.column_stack, _design_matrices(features, batches))
    gram = sum(matrix.T @ matrix for matrix in augmented)
    if np.ndim(gram):
        upper = gram[np.triu_indices_from(gram)]
        yield pa.record_batch({"cell": np.arange(len(upper)), "value": upper})


def _fit_ridge(
    examples: DataFrame, features: FourierFeatures, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge weights and the inverse of the regularised Gram matrix."""
    partial_sums = examples.mapInArrow(
        partial(_normal_equations, features), "cell long, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    n_weights = len(features.phases) + 1
    gram = np.zeros((n_weights + 1, n_weights + 1))
    gram[np.triu_indices_from(gram)] = cells["value"].to_numpy()
    gram += np.triu(gram, 1).T
    inverse = np.linalg.inv(gram[:n_weights, :n_weights] + penalty * np.eye(n_weights))
    return inverse @ gram[:n_weights, n_weights], inverse


def _leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for design, labels in _design_matrices(features, batches):
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (design @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch(
            {"score": scores.clip(_LOWEST, _HIGHEST), "label": labels}
        )


def train_quality_model(
    labelled: DataFrame,
    label: str = "quality",
    n_features: int = 384,
    bandwidth: float = 1.5,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on ``text`` and the binary (0 or 1) ``label`` column, dropping rows with null labels.

    The kernel's length scale is ``bandwidth`` times the typical distance of a text from the mean
    after standardising each statistic. Null text is treated as empty, and duplicate rows are kept.
    With a single class, every score equals that label; with no examples, every score is 0.5.
    """
    training_df = labelled.select("text", col(label).cast("double").alias("label"))
    points = training_df.dropna(subset="label").select(
        statistics("text").alias("point"), "label"
    )
    with materialized(points, "quality-examples") as examples:
        feature_cols = [col("point")[i] for i in range(len(FEATURE_NAMES))]
        moments = (array(*map(moment, feature_cols)) for moment in (avg, stddev_pop))
        count, *moment_values = examples.agg(F.count("*"), *moments).first()
        center, stddev = np.nan_to_num(np.array(moment_values, float))
        scales = (
            np.maximum(stddev, _MIN_SCALE) * bandwidth * np.sqrt(len(FEATURE_NAMES))
        )
        features = FourierFeatures.draw(center, scales, n_features, seed)
        if not count:
            return QualityModel(
                features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
            )

        weights, inverse = _fit_ridge(examples, features, penalty)
        scored = examples.mapInArrow(
            partial(_leave_one_out_scores, features, weights, inverse),
            "score double, label double",
        )
        binned = scored.groupBy(floor(col("score") / _BIN_WIDTH))
        bins = sorted(
            binned.agg(F.count("*"), F.sum("score"), F.sum("label")).collect()
        )
    return QualityModel(
        features, weights, *fit_isotonic([totals[1:] for totals in bins])
    )
