"""A calibrated quality classifier using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to a single aggregation of the normal equations over all labelled documents. Isotonic regression
then calibrates ridge scores into probabilities. It is fitted on leave-one-out scores, which avoids
label leakage without needing a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, floor, stddev_pop

from deckwash.llm.arrays import lists_to_matrix
from deckwash.llm.tables import skew_safe_left_join, binary_labels, store
from deckwash.llm.text_statistics import FEATURES, document_statistics
from deckwash.workspace import release_scratch_tables

# Ridge scores are grouped into this many bins between 0 and 1 before calibration.
CALIBRATION_STEPS = 500

# Floor on a feature's standard deviation, so scaling does not amplify near-constant features.
MIN_FEATURE_SCALE = 0.02

# Target rows per task, so that each partial sum is small relative to the task's input.
ROWS_PER_PARTIAL_SUM = 20_000


@dataclass(frozen=True)
class KernelSettings:
    """``bandwidth`` is the kernel width in standard deviations; ``ridge`` is the L2 penalty."""

    fourier_features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """A random Fourier feature map approximating a Gaussian kernel, with an intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelSettings) -> FourierMap:
        """Sample a random map for features with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        directions = rng.normal(size=(len(stddevs), settings.fourier_features))
        phases = rng.uniform(0, 2 * np.pi, settings.fourier_features)
        return cls(directions / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, features: pa.Array) -> np.ndarray:
        angles = (
            lists_to_matrix(features, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(angles, out=angles)
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. ``knots`` and ``probabilities`` define the calibration curve."""

    fourier_map: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, features: Column) -> Column:
        """Predict the probability of label 1 from the ``features`` column of `text_statistics`."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            ridge_scores = self.fourier_map(batch) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(features)


def fit_quality_classifier(
    stats_df: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityClassifier:
    """Fit on `document_statistics` and `binary_labels`. Without labels, every score is 0.5."""
    labels = store(labels)
    train_df = store(
        skew_safe_left_join(stats_df, labels, "doc_id")
        .select("features", "label")
        .dropna()
    )
    stddev_exprs = [
        stddev_pop(col("features")[index]) for index in range(len(FEATURES))
    ]
    n_rows, *stddevs = train_df.agg(count("*"), *stddev_exprs).first()
    stddevs = np.array([max(stddev or 0, MIN_FEATURE_SCALE) for stddev in stddevs])
    fourier_map = FourierMap.draw(stddevs, settings)
    gram, moments = _normal_equations(
        train_df.coalesce(n_rows // ROWS_PER_PARTIAL_SUM + 1), fourier_map
    )
    inverse = np.linalg.inv(gram + settings.ridge * np.eye(len(gram)))
    weights = inverse @ moments
    curve = isotonic_curve(
        _leave_one_out_score_bins(train_df, fourier_map, inverse, weights)
    )
    release_scratch_tables(labels, train_df)
    return QualityClassifier(fourier_map, weights, *curve)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: KernelSettings = KernelSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Fit a classifier and return each row's ``doc_id`` and ``score``, the probability of label 1.

    A score depends only on the full text, so duplicate texts get the same score and rows with a
    null id are scored too. Null text is treated as empty. Other columns are ignored, and empty
    input gives an empty result.
    """
    stats_df = document_statistics(docs, id_column, text_column).select(
        "doc_id", "features"
    )
    stats_df = store(stats_df)
    labels = binary_labels(labels, id_column, label_column)
    classifier = fit_quality_classifier(stats_df, labels, settings)
    return stats_df.select("doc_id", classifier.score(col("features")).alias("score"))


def isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (count, score sum, label sum) bins sorted by score."""
    pools: list[np.ndarray] = []
    for score_bin in bins or [(1, 0.0, 0.5)]:
        pool = np.array(score_bin, float)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, positives = np.transpose(pools)
    return score_sums / counts, positives / counts


def _normal_equations(
    train_df: DataFrame, fourier_map: FourierMap
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y per partition, then sum the partial results element-wise."""
    size = len(fourier_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            design = fourier_map(batch["features"])
            total[:, :-1] += design.T @ design
            total[:, -1] += design.T @ batch["label"].to_numpy()
        cells = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums_df = train_df.mapInArrow(sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros((size, size + 1))
    total.ravel()[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total[:, :-1] + np.triu(total[:, :-1], 1).T, total[:, -1]


def _leave_one_out_score_bins(
    train_df: DataFrame,
    fourier_map: FourierMap,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[int, float, float]]:
    """Bin documents by leave-one-out score and return (count, score sum, label sum) per bin."""

    @arrow_udf("double")
    def predict_leave_one_out(features: pa.Array, labels: pa.Array) -> pa.Array:
        design = fourier_map(features)
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(scores.clip(0, 1))

    bins_df = (
        train_df.select(
            "label", predict_leave_one_out("features", "label").alias("score")
        )
        .groupBy(floor(col("score") * CALIBRATION_STEPS))
        .agg(count("*"), F.sum("score"), F.sum("label"))
    )
    return [tuple(row[1:]) for row in sorted(bins_df.collect())]
