"""Tests for text statistics, quality rules and the quality classifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckwash.llm.arrays import matrix_to_lists
from deckwash.llm.isolation_forest import IsolationForest
from deckwash.llm.quality_classifier import (
    FourierMap,
    KernelSettings,
    classify_quality,
    isotonic_curve,
)
from deckwash.llm.quality_rules import drop_low_quality, judge_quality
from deckwash.llm.text_statistics import COUNTS, compute_batch_statistics
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, split

LABELS_SCHEMA = "doc_id long, quality int"
PIECES = st.lists(
    st.sampled_from(["a ", "a ", "a ", "A ", "é#\n", "\n", "\r\n", "<"]), max_size=60
)


def plain_counts(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_good(doc_id):
    return doc_id % 5 != 0


@pytest.fixture(scope="module")
def rows():
    """Return documents where IDs 0 to 599 are prose or junk and the rest are edge cases."""
    texts = [(prose if is_good(n) else junk)(40 + n % 7 * 50, n) for n in range(600)]
    return [
        *enumerate([*texts, prose(50_000, 0), *EDGE_CASE_TEXTS]),
        (1, texts[1]),
        (None, texts[2]),
    ]


@pytest.fixture(scope="module")
def labels(table):
    """Return labels for documents 0 to 299 only, plus duplicate, null and unmatched rows."""
    edge_cases = [(1, 1), (2, None), (None, 0), (10**6, 0)]
    return table(LABELS_SCHEMA, [(n, int(is_good(n))) for n in range(300)] + edge_cases)


@given(st.lists(PIECES.map("".join) | st.sampled_from(EDGE_CASE_TEXTS), max_size=6))
def test_counts_match_reference_implementation(texts):
    actual = compute_batch_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in COUNTS) for row in actual] == list(
        map(plain_counts, texts)
    )
    assert all(np.isfinite(row["features"]).all() for row in actual)


def test_isolation_forest_detects_single_feature_outliers():
    sample = np.random.default_rng(0).normal(size=(2000, 4)) * [1, 1, 1, 0]
    forest = IsolationForest.grow(
        sample, trees=100, rows_per_tree=256, resolution=0.05, seed=0
    )
    points = np.array(
        [[0, 0, 0, 0], [0, 0, 0, 0.001], [2, 0, 0, 0], [9, 0, 0, 0], [0, 0, 0, 1]]
    )
    center, near_center, tail, outlier, novelty = forest.anomaly_scores(points)
    assert center <= near_center < tail < 0.55 < min(outlier, novelty)


def test_rules_reject_unlabelled_junk_and_keep_prose(documents, rows, labels):
    docs_df = documents(rows)
    actual = judge_quality(docs_df, labels).collect()
    counts = [(doc_id, *plain_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_same_rows([row[:7] for row in actual], expected)
    kept_by_id = {row.doc_id: row.kept for row in actual}
    assert sum(kept_by_id[n] != is_good(n) for n in range(300, 600)) <= 3
    assert (
        kept_by_id[600]
        and kept_by_id[None]
        and not any(row.kept and row.base_failed for row in actual)
    )
    filtered_df = drop_low_quality(docs_df, labels)
    assert filtered_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [row[:1] for row in actual if row.kept]
    )


def test_rules_apply_only_base_thresholds_without_labels(documents, table):
    unique_tokens = [f"w{n}" for n in range(70)]
    boundary_text = " ".join(unique_tokens + [f"r{n}" for n in range(15)] * 2)
    texts = [
        " ".join(unique_tokens[:19]),
        " ".join(unique_tokens[:20]),
        boundary_text,
        boundary_text[3:],
    ]
    result_df = judge_quality(
        documents(enumerate(texts)), table(LABELS_SCHEMA, [])
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [False, True, True, False]


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    settings = KernelSettings(fourier_features=20_000, bandwidth=2)
    features = FourierMap.draw(np.ones(3), settings)(matrix_to_lists(points))[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = isotonic_curve(
        [(2, 0.2, 0), (1, 0.4, 1), (3, 1.6, 1), (4, 3.6, 4)]
    )
    assert knots == pytest.approx([0.1, 0.5, 0.9]) and probabilities.tolist() == [
        0,
        0.5,
        1,
    ]


def test_classifier_generalizes_to_unlabelled_documents(documents, rows, labels):
    actual = classify_quality(documents(rows), labels).collect()
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert sum((scores[n] >= 0.5) != is_good(n) for n in range(300, 600)) <= 3
    assert np.mean([(scores[n] - is_good(n)) ** 2 for n in range(300, 600)]) < 0.02
    assert (scores[None], scores[601]) == pytest.approx((scores[2], scores[602]))


def test_classifier_returns_neutral_score_without_labels(documents, table):
    assert classify_quality(
        documents([(1, "a")]), table(LABELS_SCHEMA, [])
    ).collect() == [(1, 0.5)]


@pytest.mark.parametrize("operator", [judge_quality, classify_quality])
def test_empty_input_returns_no_rows(documents, labels, operator):
    assert operator(documents([]), labels).collect() == []
