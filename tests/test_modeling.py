"""Test the models against the exact optimum found by Newton's method in NumPy."""

import numpy as np
import pandas as pd
import pytest

from deckwash import prepare
from deckwash.queries import common_sql
from deckwash.session import METHOD_SIZE_SETTING, short_methods
from deckwash.sources.files import read_table
from tests.helpers import connect_duckdb

LABELLED_FILTER = "survived IN (0, 1)"


@pytest.fixture(scope="module")
def data_dir(small_data, tmp_path_factory):
    """Copy the small passenger tables, injecting null and invalid labels and null features."""
    directory = tmp_path_factory.mktemp("untidy")
    conn = connect_duckdb(small_data)
    dirty_sql = """SELECT * REPLACE (
        CASE passenger_id % 53 WHEN 0 THEN NULL WHEN 1 THEN 9 ELSE survived END AS survived,
        CASE WHEN passenger_id % 59 > 0 THEN fare END AS fare,
        CASE WHEN passenger_id % 61 > 0 THEN sex END AS sex) FROM passengers"""
    conn.sql(dirty_sql).write_parquet(f"{directory}/passengers.parquet")
    conn.table("new_passengers").write_parquet(f"{directory}/new_passengers.parquet")
    return str(directory)


def build_design_matrix(pdf):
    numeric_features = pdf[common_sql.NUMERIC_COLUMNS[2:]].astype(float).fillna(0)
    return np.column_stack(
        [np.ones(len(pdf)), numeric_features, np.stack(pdf.indicators)]
    )


def probabilities(pdf, weights):
    return 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def brier_and_auc(p, labels):
    y = labels.to_numpy(float)
    pairwise_signs = np.sign(np.subtract.outer(p[y == 1], p[y == 0]))
    return np.square(p - y).mean(), (pairwise_signs.mean() + 1) / 2


def test_method_size_limit_is_temporary_and_respects_explicit_setting(spark):
    with short_methods(spark):
        assert spark.conf.get(METHOD_SIZE_SETTING) == "8000"
        spark.conf.set(METHOD_SIZE_SETTING, "9000")
        with short_methods(spark):
            assert spark.conf.get(METHOD_SIZE_SETTING) == "9000"
        assert spark.conf.get(METHOD_SIZE_SETTING) == "9000"
    assert spark.conf.get(METHOD_SIZE_SETTING, None) is None
