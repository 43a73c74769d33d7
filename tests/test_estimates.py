"""Tests that approximate statistics match exact values within their stated error bounds."""

from math import ceil, floor

import pandas as pd
import pytest

from deckwash.operators import estimates as operators
from deckwash.operators.outliers import Quartiles
from deckwash.queries import estimates
from deckwash.queries.cleaning_sql import FEATURED_SQL
from deckwash.queries.common_sql import PASSENGERS, derive_features_sql
from tests.helpers import NAN, assert_same_rows, connect_duckdb


def assert_near_rank(estimate, column, probability, relative_error):
    sorted_values = sorted(column.dropna())
    n = len(sorted_values)
    tolerance = relative_error * n + 1
    min_rank = max(floor(probability * n - tolerance), 1)
    max_rank = min(ceil(probability * n + tolerance), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_near_distinct(estimate, column):
    assert estimate == pytest.approx(column.nunique(), rel=0.05, abs=2)


def test_approx_distinct_counts(spark, medium_data):
    exact = pd.read_parquet(f"{medium_data}/passengers.parquet")
    report = estimates.approx_quality_report(spark, medium_data).collect()
    assert [row.column_name for row in report] == list(exact)
    for name, row_count, missing_count, distinct_count in report:
        assert (row_count, missing_count) == (len(exact), exact[name].isna().sum())
        assert distinct_count <= row_count - missing_count
        assert_near_distinct(distinct_count, exact[name])


def test_approx_quartiles_and_outlier_counts(spark, medium_data):
    exact = connect_duckdb(medium_data).sql(FEATURED_SQL).df()
    report = estimates.approx_outlier_summary(spark, medium_data).collect()
    assert len(report) == 6
    for row in report:
        column = exact[row.feature].dropna()
        assert_near_rank(row.q1, column, 0.25, 0.001)
        assert_near_rank(row.q3, column, 0.75, 0.001)
        assert row.upper_bound == row.q3 + row.iqr_multiplier * (row.q3 - row.q1)
        in_bounds = column.between(row.lower_bound, row.upper_bound)
        assert (row.value_count, row.outlier_rows) == (len(column), (~in_bounds).sum())


def test_approx_group_medians(spark, medium_data):
    exact = (
        connect_duckdb(medium_data)
        .sql(f"WITH {derive_features_sql(PASSENGERS)} FROM derived")
        .df()
    )
    groups = exact.groupby(["sex", "pclass", "title"])
    report = estimates.approx_group_medians(spark, medium_data).collect()
    assert len(report) == (groups[["age", "fare"]].count() > 0).to_numpy().sum()
    for row in report:
        column = groups.get_group(row[:3])[row.feature]
        assert (row.value_count, row.missing_count) == (
            column.count(),
            column.isna().sum(),
        )
        assert_near_rank(row.median_estimate, column, 0.5, 0.001)


def test_approx_large_ticket_groups(spark, data_root):
    ticket_counts = pd.read_parquet(
        f"{data_root}/sf0.1/passengers.parquet"
    ).ticket.value_counts()
    total = ticket_counts.sum()
    report = estimates.approx_large_ticket_groups(spark, f"{data_root}/sf0.1").collect()
    assert set(ticket_counts[ticket_counts >= 0.01 * total].index) <= {
        row.ticket for row in report
    }
    for ticket, estimate, total_rows in report:
        assert total_rows == total and ticket_counts[ticket] >= 0.005 * total
        assert abs(estimate - ticket_counts[ticket]) <= 0.002 * total


def test_approx_merged_profiles(spark, medium_data):
    feed = pd.read_parquet(f"{medium_data}/passenger_feed.parquet").drop_duplicates(
        "feed_id"
    )
    periods = dict(list(feed.groupby(feed.received_at.dt.strftime("%Y-%m")))) | {
        "all": feed
    }
    report = estimates.approx_merged_profiles(spark, medium_data).collect()
    assert sorted(row.period_name for row in report) == sorted(periods)
    for row in report:
        exact = periods[row.period_name]
        assert (row.message_count, row.fare_count) == (len(exact), exact.fare.count())
        assert_near_distinct(row.passenger_estimate, exact.passenger_id)
        assert_near_distinct(row.ticket_estimate, exact.ticket)
        assert_near_rank(row.fare_q1, exact.fare, 0.25, 0.02)
        assert_near_rank(row.fare_q3, exact.fare, 0.75, 0.02)


def test_empty_string_counts_as_value_and_nan_as_missing(table):
    df = table("s string, x double", [("", NAN), ("", None), (None, None)])
    assert operators.estimate_quality(df).collect() == [("s", 3, 1, 1), ("x", 3, 3, 0)]
    assert operators.estimate_large_groups(df, "s").collect() == [("", 2, 2)]
    assert operators.estimate_quartiles(df, ["x"]) == {"x": Quartiles()}
    profiles = operators.sketch_profiles(df, ["s"], {"text": "s"}, ["x"])
    merged = operators.merge_profiles(profiles, [], ["text"], ["x"])
    assert_same_rows(merged.collect(), [(3, 0, 1, None, None)])
