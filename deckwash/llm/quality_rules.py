"""Quality filtering with two fixed limits followed by an isolation forest on document statistics.

The forest is trained on a bounded sample of the documents labelled good. Its anomaly score
threshold is chosen to minimise misclassifications across all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col

from deckwash.functions.names import column
from deckwash.llm.arrays import lists_to_matrix
from deckwash.llm.isolation_forest import IsolationForest
from deckwash.llm.tables import skew_safe_left_join, binary_labels, uniform_hash, store
from deckwash.llm.text_statistics import (
    COUNTS,
    FEATURES,
    RATIOS,
    document_statistics,
    compute_batch_statistics,
)
from deckwash.workspace import release_scratch_tables

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 1000

# Minimum threshold: a document with an average isolation path length is never an anomaly.
NEUTRAL_ANOMALY_SCORE = 0.5


@dataclass(frozen=True)
class RuleSettings:
    """Fixed limits and forest settings. Training samples at most ``trees * rows_per_tree`` rows.

    ``resolution`` is the tolerance within which a difference between two ratios is insignificant.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    trees: int = 100
    rows_per_tree: int = 256
    resolution: float = 0.05
    seed: int = 0

    def breaks_limits[Counts: (Column, np.ndarray)](
        self, words: Counts, repeats: Counts
    ) -> Counts:
        """Check whether a text has too few words, or too many of them in repeated n-grams."""
        return (words < self.min_words) | (
            100 * repeats > self.max_repeat_percent * words
        )


@dataclass(frozen=True)
class QualityRules:
    """Fitted rules. Each result depends only on the text, so applying them needs no shuffle."""

    settings: RuleSettings
    forest: IsolationForest
    threshold: float = 1.0

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept`` to `document_statistics` output."""

        @arrow_udf("double")
        def score_anomalies(features: pa.Array) -> pa.Array:
            return pa.array(self.forest.anomaly_scores(_ratio_features(features)))

        failed = self.settings.breaks_limits(col("n_words"), col("n_repeat_words"))
        scored_df = stats_df.withColumns(
            {"base_failed": failed, "anomaly_score": score_anomalies("features")}
        )
        return scored_df.withColumn(
            "kept", ~failed & (col("anomaly_score") <= self.threshold)
        )

    def filter(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass the rules, preserving all columns."""

        @arrow_udf("boolean")
        def passes_rules(texts: pa.Array) -> pa.Array:
            stats = compute_batch_statistics(texts)
            counts = (
                stats.field(name).to_numpy() for name in ("n_words", "n_repeat_words")
            )
            scores = self.forest.anomaly_scores(
                _ratio_features(stats.field("features"))
            )
            return pa.array(
                ~self.settings.breaks_limits(*counts) & (scores <= self.threshold)
            )

        return docs.filter(passes_rules(column(text_column).cast("string")))


def fit_quality_rules(
    stats_df: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> QualityRules:
    """Fit rules on `document_statistics` and `binary_labels`, where label 1 means good.

    Only documents within the fixed limits are used. With fewer than two good documents, no forest
    is trained and only the limits apply.
    """
    labels = store(labels)
    within_limits = ~settings.breaks_limits(col("n_words"), col("n_repeat_words"))
    train_df = store(
        skew_safe_left_join(stats_df.filter(within_limits), labels, "doc_id").dropna()
    )
    forest = IsolationForest.grow(
        _sample_ratio_features(train_df.filter("label = 1"), settings),
        settings.trees,
        settings.rows_per_tree,
        settings.resolution,
        settings.seed,
    )
    rules = QualityRules(settings, forest)
    threshold = _best_threshold(rules.judge(train_df))
    release_scratch_tables(labels, train_df)
    return replace(rules, threshold=threshold)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``anomaly_score`` for each row.

    Null and empty texts have no words and fail the limits. Texts are never truncated. Duplicate
    rows and rows with a null id are evaluated like any other, and a score equal to the threshold
    passes. Other columns are ignored, and empty input gives an empty result.
    """
    stats_df = store(document_statistics(docs, id_column, text_column))
    rules = fit_quality_rules(
        stats_df, binary_labels(labels, id_column, label_column), settings
    )
    return rules.judge(stats_df).select(
        "doc_id", *COUNTS, "base_failed", "kept", "anomaly_score"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleSettings = RuleSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged. Texts are never shuffled."""
    stats_df = store(document_statistics(docs, id_column, text_column))
    rules = fit_quality_rules(
        stats_df, binary_labels(labels, id_column, label_column), settings
    )
    release_scratch_tables(stats_df)
    return rules.filter(docs, text_column)


def _sample_ratio_features(
    positive_df: DataFrame, settings: RuleSettings
) -> np.ndarray:
    """Sample ratio features from the lowest-hash documents, prefiltering to limit data transfer."""
    sample_size = settings.trees * settings.rows_per_tree
    sample_key = uniform_hash(settings.seed)
    candidates_df = positive_df.filter(
        sample_key * positive_df.count() < 2 * sample_size
    )
    sample_df = (
        candidates_df.orderBy(sample_key, "features")
        .select("features")
        .limit(sample_size)
    )
    return _ratio_features(sample_df.toArrow()["features"])


def _ratio_features(features: pa.Array) -> np.ndarray:
    """Select the ratio features, excluding lengths so long documents are not seen as anomalies."""
    return lists_to_matrix(features, len(FEATURES))[:, : len(RATIOS)]


def _best_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    score_bin = ceil(col("anomaly_score") * THRESHOLD_STEPS).alias("step")
    histogram = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    for label, bin_index, n_docs in (
        scored_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[int(label), bin_index] = n_docs
    false_positives, true_positives = histogram.cumsum(axis=1)
    min_bin = int(NEUTRAL_ANOMALY_SCORE * THRESHOLD_STEPS)
    errors = (false_positives + true_positives[-1] - true_positives)[min_bin:]
    best_indices = np.flatnonzero(errors == errors.min())
    return float(min_bin + best_indices[len(best_indices) // 2]) / THRESHOLD_STEPS
