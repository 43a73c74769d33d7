"""Tests for imputation, outlier detection, scaling, encoding and data quality checks."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deckwash.operators import checks, encoding, impute, outliers, scaling
from deckwash.operators.impute_studies import cross_validate_imputation
from deckwash.operators.outlier_studies import trim_until_stable
from deckwash.sources.model_tables import write_model_table
from tests.helpers import NAN, assert_same_rows, values


def test_fallback_median_is_computed_after_group_imputation(table, any_table_size):
    rows = [
        ("a", 10.0),
        ("a", None),
        ("a", NAN),
        ("b", 40.0),
        ("c", None),
        (None, None),
    ]
    df = table("k string, x double", [*rows, (None, 50.0)])
    imputed_df = impute.fit_median_fill(df, "x", ["k"]).apply(df, "source")
    observed_rows = [("a", 10.0, "given"), ("b", 40.0, "given"), (None, 50.0, "given")]
    fallback_rows = [("c", 10.0, "overall"), (None, 10.0, "overall")]
    assert_same_rows(
        imputed_df.collect(), observed_rows + [("a", 10.0, "group")] * 2 + fallback_rows
    )


def test_all_missing_column_is_not_imputed(table):
    df = table("k string, x double", [("a", None), ("a", NAN)])
    imputed_df = impute.fit_median_fill(df, "x", ["k"]).apply(df, "source")
    assert imputed_df.collect() == [("a", None, "none")] * 2
    assert impute.fit_medians(df, ["x"]) == impute.fit_modes(df, ["x"]) == {"x": None}


def test_mode_breaks_ties_by_smallest_value(table):
    df = table("s string, n bigint", [("S", 10), ("C", 9), (None, None), (None, None)])
    modes = impute.fit_modes(df, ["s", "n"])
    assert modes == {"s": "C", "n": 9}
    imputed_df = impute.fill_values(df, modes, "filled")
    assert imputed_df.collect() == [("S", 10, 0), ("C", 9, 0), ("C", 9, 2), ("C", 9, 2)]


def test_cross_validation_error_is_null_when_all_rows_share_one_fold(table):
    df = table("k string, x double", [("a", 1.0), ("a", 2.0), ("a", None)])
    errors_df = cross_validate_imputation(
        df, "x", ["k"], lit(3).cast("bigint"), folds=5
    )
    expected = [("group_median", 3, 2, None), ("overall_median", 3, 2, None)]
    assert_same_rows(errors_df.collect(), expected)


def test_fences_extend_quartiles_by_iqr_multiple(table):
    (quartiles,) = outliers.fit_quartiles(
        table("x bigint", [1, 2, 3, 4]), ["x"]
    ).values()
    assert quartiles.fence(outliers.STANDARD_IQR_MULTIPLIER) == outliers.Fence(
        -0.5, 5.5
    )
    assert quartiles.fence(None) == outliers.Quartiles().fence(3.0) == outliers.Fence()


def test_removes_only_values_strictly_outside_fences(table):
    inliers = [(0.0, 10.0), (None, None), (5.0, NAN)]
    df = table(
        "a double, b double", [*inliers, (10.1, None), (5.0, -0.1), (11.0, 11.0)]
    )
    fences = {"a": outliers.Fence(0.0, 10.0), "b": outliers.Fence(0.0, 10.0)}
    assert values(outliers.drop_outliers(df, fences)) == [0.0, None, 5.0]
    assert values(outliers.audit_outliers(df, fences), "outlier_reason") == [
        "a",
        "b",
        "a, b",
    ]
    assert (
        values(outliers.flag_outliers(df, fences), "any_outlier")
        == [False] * 3 + [True] * 3
    )


def test_any_deviation_is_an_outlier_when_iqr_is_zero(table):
    df = table(
        "x double, nothing double", [(x, None) for x in (5.0, 5.0, 5.0, 5.0, 6.0)]
    )
    summary_df = outliers.outlier_summary(
        df, outliers.fit_quartiles(df, df.columns), [3.0]
    )
    assert summary_df.collect() == [
        ("x", 3.0, 5, 5.0, 5.0, 5.0, 5.0, 1),
        ("nothing", 3.0, 0, None, None, None, None, 0),
    ]


def test_trimming_repeats_until_no_rows_are_removed(table):
    samples = np.random.default_rng(3).pareto(1.0, 200)
    result = trim_until_stable(table("x double", [*samples, None]), ["x"])
    expected_history, removed_count = [], None
    while removed_count != 0:
        q1, q3 = np.quantile(samples, [0.25, 0.75]).tolist()
        lower = q1 - 3 * (q3 - q1)
        upper = q3 + 3 * (q3 - q1)
        inliers = samples[(samples >= lower) & (samples <= upper)]
        removed_count = len(samples) - len(inliers)
        expected_history.append(
            (len(expected_history) + 1, len(samples) + 1, removed_count, lower, upper)
        )
        samples = inliers
    assert len(expected_history) > 2
    assert_same_rows(result.history.collect(), expected_history)
    assert result.kept.count() == len(samples) + 1


def test_scaling_uses_population_stddev_and_is_invertible(table):
    df = table("x double", [1.0, 2.0, 3.0, 4.0, NAN])
    scalers = scaling.fit_scalers(df, ["x"])
    assert (scalers["x"].mean, scalers["x"].scale) == pytest.approx((2.5, 1.118034))
    restored_df = scaling.unstandardize(scaling.standardize(df, scalers), scalers)
    assert values(restored_df) == pytest.approx([1.0, 2.0, 3.0, 4.0, None])


def test_constant_column_standardizes_to_exactly_zero(table):
    df = table("x double, nothing double", [(0.1, None)] * 3 + [(None, None)])
    scalers = scaling.fit_scalers(df, df.columns)
    assert scalers == {
        "x": scaling.ScalerParams(0.1, 1.0),
        "nothing": scaling.ScalerParams(),
    }
    assert scaling.standardize(df, scalers).collect() == [(0.0, None)] * 3 + [
        (None, None)
    ]


def test_merged_moments_are_numerically_stable_with_large_mean(table):
    samples = 1e9 + np.random.default_rng(0).random(90)
    df = table(
        "part bigint, x double",
        [(i % 4, x) for i, x in enumerate(samples)] + [(9, None)],
    )
    merged = scaling.merge_moments(
        scaling.compute_moments(df, ["x"], by=["part"])
    ).first()
    assert merged.value_count == 90
    assert merged.mean == pytest.approx(samples.mean(), rel=1e-14)
    assert merged.variance == pytest.approx(samples.var(), rel=1e-5)


@pytest.mark.parametrize("few_levels", [2, encoding.FEW_LEVELS])
def test_levels_sort_by_code_point_and_null_or_unseen_values_encode_as_zeros(
    table, any_table_size, monkeypatch, few_levels
):
    monkeypatch.setattr(encoding, "FEW_LEVELS", few_levels)
    schema = "n bigint, s string"
    levels = encoding.fit_levels(
        table(schema, [(2, "b"), (10, "B"), (None, "")]), ["n", "s"]
    )
    assert levels.names == ["n_10", "n_2", "s_", "s_B", "s_b"]
    df = table(schema, [(2, "B"), (7, None)])
    encoded_df = encoding.one_hot(df, levels)
    assert sorted(values(encoded_df)) == [[0, 0, 0, 0, 0], [0, 1, 0, 1, 0]]
    assert_same_rows(
        encoding.decode(encoded_df, levels).collect(), [("2", "B"), (None, None)]
    )
    sparse_df = encoding.hot_indicators(df, levels)
    assert_same_rows(sparse_df.collect(), [(5, ["n_2", "s_B"], [2, 4]), (5, [], [])])


def test_indicator_columns_stay_distinct_for_case_variants_and_special_chars(
    spark, table, out
):
    df = table(
        "n bigint, s string", list(enumerate(["a", "A", "a.b", "`", " ", "\n", None]))
    )
    levels = encoding.fit_levels(df, ["s"])
    encoded_df = encoding.one_hot(df, levels)
    assert_same_rows(
        write_model_table(encoded_df, levels, out).collect(), encoded_df.collect()
    )
    assert spark.read.parquet(out).columns == [
        "n",
        "s_\n",
        "s_ ",
        "s_A",
        "s_`",
        "s_a__2",
        "s_a.b",
    ]


def test_all_null_categorical_column_has_no_indicators(table, out):
    df = table("n bigint, s string", [(1, None)])
    levels = encoding.fit_levels(df, ["s"])
    assert write_model_table(encoding.one_hot(df, levels), levels, out).collect() == [
        (1, [])
    ]


def test_validation_error_lists_failed_checks(table):
    schema = "k bigint, x double"
    checks.enforce(checks.run_checks(table(schema, [(1, 1.0), (2, 1.0)]), "k"))
    invalid_df = table(schema, [(1, 1.0), (1, 2.0), (1, NAN), (None, 1.0), (None, 2.0)])
    with pytest.raises(
        checks.ValidationError, match="no_missing.*unique_id"
    ) as exc_info:
        checks.enforce(checks.run_checks(invalid_df, "k"))
    assert exc_info.value.failures == {"no_missing": 3, "unique_id": 2}
