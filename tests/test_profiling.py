"""Tests for missing values, duplicates, the quality report, chart data and drift."""

import numpy as np
import pytest

from deckwash.operators import charts, drift, duplicates, missing
from deckwash.operators.quality import quality_report
from deckwash.operators.reshape import preview
from tests.helpers import NAN, assert_same_rows, values


def test_nan_is_missing_and_empty_string_is_not(table):
    df = table("x double, s string", [(1.0, ""), (NAN, "NA"), (None, None)])
    assert missing.missing_report(df).collect() == [
        (1, "x", "double", 3, 2, 66.67),
        (2, "s", "string", 3, 1, 33.33),
    ]
    assert missing.table_shape(df).collect() == [(3, 2, 3)]
    assert values(df, missing.count_missing_per_row(df)) == [0, 1, 2]


def test_columns_rank_by_missing_count_then_schema_order(table):
    df = table(
        "z int, full int, a int, worst int", [(None, 1, None, None), (1, 1, 1, None)]
    )
    ranked_df = missing.rank_incomplete_columns(missing.missing_report(df))
    assert ranked_df.collect() == [
        (1, "worst", 2, 1.0),
        (2, "z", 1, 0.5),
        (3, "a", 1, 0.5),
    ]
    assert missing.rank_incomplete_columns(
        missing.missing_report(df.select("full"))
    ).isEmpty()


def test_empty_table_still_reports_its_columns(table):
    empty_df = table("x double", [])
    assert missing.missing_report(empty_df).collect() == [
        (1, "x", "double", 0, 0, None)
    ]
    assert quality_report(empty_df).collect() == [
        (1, "x", "double", 0, 0, 0, None, 0, "")
    ]
    assert duplicates.duplicate_count(empty_df).collect() == [(0,)]


def test_quality_report_has_exact_distinct_counts_and_first_non_missing_value(table):
    df = table(
        "n bigint, `a.b` string, x double, nothing string",
        [
            (3, "a", 0.0, None),
            (1, None, NAN, None),
            (2, "b", 1e7, None),
            (4, "a ", -0.0, None),
        ],
    )
    report = quality_report(df, "n").select(
        "column_name", "unique_values", "example_value"
    )
    expected = [
        ("n", 4, "1"),
        ("a.b", 3, "b"),
        ("x", 2, "10000000.0"),
        ("nothing", 0, ""),
    ]
    assert_same_rows(report.collect(), expected)


def test_quality_report_supports_nested_types(spark):
    df = spark.range(4).selectExpr(
        "array(id % 2) a", "map('k', id % 3) m", "struct(id) s"
    )
    report = quality_report(df).select("column_name", "unique_values")
    assert_same_rows(report.collect(), [("a", 2), ("m", 3), ("s", 4)])


def test_deduplication_treats_null_and_nan_as_equal(table):
    df = table(
        "n int, s string, x double", [(7, "a", None), (5, "a", NAN), (6, "a", None)]
    )
    df = df.union(table("n int, s string, x double", [(8, "A", None)]))
    assert duplicates.duplicate_count(df.drop("n")).collect() == [(2,)]
    assert duplicates.drop_duplicates(df.drop("n")).count() == 2
    duplicate_counts = duplicates.count_copies(df, ["s", "x"], first_of="n")
    assert_same_rows(duplicate_counts.collect(), [(5, "a", None, 2), (8, "A", None, 0)])


def test_repeated_keys_reports_conflicting_columns(table):
    rows = [(1, "", NAN), (1, "", None), (2, "", 1.0), (2, None, 1.0), (3, "", 1.0)]
    rows += [(None, "a", 1.0), (None, "b", 1.0)]
    report = duplicates.repeated_keys(table("k int, s string, x double", rows), "k")
    assert_same_rows(report.collect(), [(1, 2, 1, []), (2, 2, 2, ["s"])])


def test_latest_per_key_returns_entire_row_including_nulls(table):
    rows = [
        (1, None, 9, "oldest"),
        (1, 5, 1, "tied"),
        (1, 5, 2, None),
        (2, None, None, "only"),
    ]
    versions_df = table("k int, at int, serial int, s string", rows)
    latest_df = duplicates.latest_per_key(versions_df, ["k"], ["at", "serial"])
    assert_same_rows(latest_df.collect(), [(1, 5, 2, None), (2, None, None, "only")])


def test_preview_sorts_by_given_column(table):
    assert values(preview(table("n int", [9, 3, 7, 1]), "n", rows=2)) == [1, 3]


def test_class_balance_includes_empty_classes_and_skips_invalid_labels(table):
    balance = charts.class_balance(table("y bigint", [0, 0, 9, None]), "y")
    assert balance.collect() == [(0, 2, 3.0), (1, 0, 3.0)]


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1.0, 2.0, 3.0, 4.0, 100.0, NAN], (1.0, 2.0, 3.0, 4.0, 4.0, 1)),
        ([0.0, 0.0, 0.0, 100.0], (0.0, 0.0, 0.0, 25.0, 25.0, 1)),
        ([None], (None, None, None, None, None, 0)),
    ],
)
def test_boxplot_whiskers_end_at_data_points_or_clamp_to_quartiles(
    table, numbers, expected
):
    assert charts.boxplot_stats(table("x double", numbers), ["x"]).collect() == [
        ("x", *expected)
    ]


def test_histogram_matches_numpy_for_values_on_bin_edges(table):
    numbers = [step / 10 for step in range(3, 79)]
    counts, edges = np.histogram(numbers, 25)
    actual = charts.histogram(table("x double", [*numbers, None, NAN]), ["x"]).orderBy(
        "bin"
    )
    assert values(actual, "row_count") == counts.tolist()
    assert values(actual, "bin_low") == edges[:-1].tolist()


def test_histograms_handle_constant_and_all_null_columns(table):
    df = table("x double, nothing double", [(7.0, None), (7.0, None)])
    assert_same_rows(
        charts.scaling_histograms(df, ["x", "nothing"], bins=2).collect(),
        [
            ("readable", "x", 1, 6.5, 7.0, 0),
            ("readable", "x", 2, 7.0, 7.5, 2),
            ("processed", "x", 1, -0.5, 0.0, 0),
            ("processed", "x", 2, 0.0, 0.5, 2),
        ],
    )
    assert charts.histogram(df, ["nothing"]).isEmpty()


def test_numeric_drift_uses_baseline_outlier_bounds(table):
    baseline_df = table("x double", [1.0, 3.0])
    new_df = table("x double", [4.0, 100.0, NAN, None])
    report = drift.numeric_drift(baseline_df, new_df, ["x"])
    assert report.collect() == [("x", 0.0, 0.5, 0.0, 0.5, 2.0, 4.0, 1.0, 2.0)]


def test_unseen_levels_uses_exact_matching(table):
    new_df = table(
        "n int, s string", [(1, "a"), (3, "A"), (2, "A"), (4, ""), (5, None)]
    )
    unseen_df = drift.unseen_levels(table("s string", ["a"]), new_df, ["s"], "n")
    assert_same_rows(unseen_df.collect(), [("s", "A", 2, 2), ("s", "", 1, 4)])
