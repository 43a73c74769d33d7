"""Test exact quantiles against NumPy."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deckwash import workspace
from deckwash.operators import quantiles
from deckwash.operators.quantiles import compute_quantiles
from tests.helpers import NAN, assert_same_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


@pytest.fixture(params=["known to be small", "of unknown size"])
def table(request, table):
    """Exercise the small-table and unknown-size code paths, which must give identical results."""
    if request.param == "known to be small":
        return table
    return lambda schema, rows: workspace.stage(table(schema, rows))


def make_edge_case_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "continuous": rng.lognormal(3, 1, 20_000),
        "around zero": np.append(rng.normal(0, 1e-3, 5_000), [0.0, -0.0] * 300),
        "far from zero": 1.7e9 + rng.random(5_000),
        "adjacent doubles": np.append(
            1 + np.arange(4_000) * 2.0**-52, [1 + 1e-9, 1.0004]
        ),
        "all magnitudes": rng.choice([-1, 1], 5_000)
        * 10 ** rng.uniform(-320, 300, 5_000),
        "one heavy value": np.append(
            np.full(6_000, 7.25), 7.25 + rng.normal(0, 1e-3, 3_000)
        ),
        "constant": np.full(10, 0.1),
        "single": np.array([-3.0]),
    }


def assert_matches_numpy(spark, groups: dict) -> None:
    keys = [str(name) for name, samples in groups.items() for _ in samples]
    df = spark.createDataFrame(
        pa.table({"key": keys, "x": np.concatenate([*groups.values()])})
    )
    actual = compute_quantiles(
        workspace.stage(df), ["x"], PROBABILITIES, ["key"]
    ).collect()
    actual = {row.key: row for row in actual}
    assert len(actual) == len(groups)
    for name, samples in groups.items():
        row, expected = actual[str(name)], np.quantile(samples, PROBABILITIES)
        neighbours = [
            np.quantile(samples, PROBABILITIES, method=m) for m in ("lower", "higher")
        ]
        ulp = np.spacing(np.max(np.abs(neighbours), axis=0))
        assert row.value_count == len(samples)
        assert np.all(np.abs(row.quantiles - expected) <= 4 * ulp), name


def test_quantiles_are_interpolated(table):
    result = compute_quantiles(
        table("x bigint", [4, 1, 3, 2]), ["x"], [0.25, 0.5, 0.75]
    )
    assert result.first().quantiles == [1.75, 2.5, 3.25]


def test_edge_case_distributions_converge_in_four_passes(
    spark, monkeypatch, any_table_size
):
    pin_spy = Mock(wraps=workspace.pin)
    monkeypatch.setattr(quantiles, "pin", pin_spy)
    assert_matches_numpy(spark, make_edge_case_distributions())
    assert pin_spy.call_count == 4


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.floats(-1e300, 1e300), min_size=1), min_size=20, max_size=40)
)
def test_arbitrary_groups_match_numpy(spark, groups):
    assert_matches_numpy(spark, dict(enumerate(groups)))


def test_missing_values_are_counted_and_null_keys_are_excluded(table):
    rows = [("a", 1.0), ("a", NAN), ("a", None), ("a", 2.0), ("b", None), (None, 9.0)]
    result = compute_quantiles(
        table("key string, x double", rows), ["x"], [0.5], ["key"]
    )
    assert_same_rows(
        result.collect(), [("a", "x", 2, 2, [1.5]), ("b", "x", 0, 1, [None])]
    )


def test_weights_are_equivalent_to_repeated_rows(table):
    weighted_df = table(
        "x double, n bigint", [(1.0, 3), (2.0, 0), (5.0, 1), (None, 4), (9.0, 2)]
    )
    row = compute_quantiles(weighted_df, ["x"], PROBABILITIES, weight="n").first()
    assert row.quantiles == pytest.approx(
        np.quantile([1, 1, 1, 5, 9, 9], PROBABILITIES)
    )
    assert (row.value_count, row.missing_count) == (6, 4)


def test_having_filters_groups(table):
    df = table("value string, x double", [("a", 1.0), ("b", 2.0), ("b", None)])
    result = compute_quantiles(
        df, ["x"], [0.5], ["value"], having=col("missing_count") > 0
    )
    assert result.collect() == [("b", "x", 1, 1, [2.0])]


def test_empty_table_has_no_quantiles(table):
    assert compute_quantiles(table("x double", []), ["x"], [0.5]).isEmpty()


def test_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_quantiles(spark.range(3), ["id"], [25])
