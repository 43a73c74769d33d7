"""Tests for embedding deduplication against brute-force cosine similarity."""

import numpy as np
import pytest

from deckwash.llm.embedding_dedup import Hyperplanes, embedding_classes
from tests.helpers import NAN, assert_same_rows
from tests.llm.corpus import brute_force_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, threshold):
    def normalize(vector):
        values = np.array(vector or [0], float)
        if not np.isfinite(values).all() or not values.any():
            return None
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    ids, vectors, labels = zip(*rows)
    unit_vecs = list(map(normalize, vectors))

    def is_similar(a, b):
        if (
            unit_vecs[a] is None
            or unit_vecs[b] is None
            or len(unit_vecs[a]) != len(unit_vecs[b])
        ):
            return False
        return (
            labels[a] is not None
            and labels[a] == labels[b]
            and unit_vecs[a] @ unit_vecs[b] >= threshold
        )

    return [
        (i, degree, root, i == root)
        for i, (degree, root) in zip(ids, brute_force_components(ids, is_similar))
    ]


def test_clusters_match_brute_force(documents):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    dense_cluster = centroids[0] + rng.normal(scale=0.13, size=(120, 16))
    perturbed = centroids + rng.normal(scale=0.2, size=centroids.shape)
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.15)]
    vectors = (
        np.vstack([centroids, dense_cluster, perturbed]).tolist()
        + arc
        + [[1.0, 2.0, 3.0]] * 30
    )
    rows = [(900 - index, vector, 1) for index, vector in enumerate(vectors)]
    rows += [
        (1, vectors[0], 2),
        (2, vectors[0], None),
        (3, vectors[0], None),
        (None, arc[0], 1),
    ]
    rows += [rows[5], (4, [1e300, 2e300, 3e300], 1), (5, [1e-300, 2e-300, 3e-300], 1)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ]
    rows += [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    result_df = embedding_classes(
        documents(rows, SCHEMA), within="label", block_size=25
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows, 0.98))


def test_cosine_threshold_is_inclusive(table):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.001])]
    result_df = embedding_classes(
        table("vec_id long, embedding array<float>", rows), 0.8
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input_returns_no_clusters(documents):
    assert embedding_classes(documents([], SCHEMA), within="label").collect() == []


@pytest.mark.parametrize("rows", [0, 500, 10**6, 10**11])
def test_lsh_false_negative_rate_is_bounded_for_any_row_count(rows):
    planes = Hyperplanes.plan(rows, 0.98, 1e-6, seed=0)
    collision_prob = (1 - np.arccos(0.98) / np.pi) ** planes.bits
    assert (1 - collision_prob) ** planes.tables <= 1e-6
