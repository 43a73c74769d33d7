"""Tests for pairwise correlations, using NumPy as the reference."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from deckwash.operators import correlations
from deckwash.operators.correlations import pairwise_correlations
from tests.helpers import NAN


@pytest.mark.parametrize("block", [4, correlations.COLUMNS_PER_BLOCK])
def test_uses_pairwise_complete_observations(table, monkeypatch, block):
    monkeypatch.setattr(correlations, "COLUMNS_PER_BLOCK", block)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [0, 1e7, 0, 0, 0, 0]
    x[rng.random(x.shape) < 0.2] = NAN
    # Column 3 is constant wherever column 4 is non-null, and column 5 is all null.
    x[:150, 3], x[150:, 4], x[:, 5] = 0.1, NAN, NAN
    df = table(
        "cells array<double>", [[None if v != v else v for v in r] for r in x.tolist()]
    )
    actual = sorted(pairwise_correlations(df, col("cells"), 6).collect())
    for row, (a, b) in zip(actual, combinations(range(6), 2), strict=True):
        complete_rows = x[~np.isnan(x[:, a] + x[:, b])][:, [a, b]]
        has_variance = len(complete_rows) and np.ptp(complete_rows, axis=0).all()
        expected = (
            pytest.approx(np.corrcoef(complete_rows.T)[0, 1], abs=1e-8)
            if has_variance
            else None
        )
        assert row == (a + 1, b + 1, len(complete_rows), expected)


def test_empty_input_returns_pairs_with_null_correlation(table):
    result_df = pairwise_correlations(table("cells array<double>", []), col("cells"), 2)
    assert result_df.collect() == [(1, 2, 0, None)]
