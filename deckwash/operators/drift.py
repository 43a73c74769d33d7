"""Drift detection against the baseline data used for fitting, to decide whether to refit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, try_divide, when

from deckwash.functions.names import column
from deckwash.operators.encoding import level_cells
from deckwash.operators.missing import nan_to_null
from deckwash.operators.outliers import (
    EXTREME_IQR_MULTIPLIER,
    Fence,
    compute_fences,
    fit_quartiles,
)
from deckwash.operators.reshape import aggregate_rows
from deckwash.operators.scaling import population_stddev


def numeric_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    multiplier: float = EXTREME_IQR_MULTIPLIER,
) -> DataFrame:
    """Compare each column's missing rate, outlier rate and mean between the two DataFrames.

    Outlier fences are fitted on ``old_df`` and applied to both. Means exclude outliers, and
    ``mean_shift`` is expressed in units of ``old_scale``.
    """
    fences = compute_fences(fit_quartiles(old_df, columns), multiplier)
    return (
        _profile_columns(old_df, fences)
        .alias("old")
        .join(_profile_columns(new_df, fences).alias("new"), "feature")
        .selectExpr(
            "feature",
            "old.missing_share AS old_missing_share",
            "new.missing_share AS new_missing_share",
            "old.outlier_share AS old_outlier_share",
            "new.outlier_share AS new_outlier_share",
            "old.mean AS old_mean",
            "new.mean AS new_mean",
            "old.scale AS old_scale",
            "try_divide(new.mean - old.mean, old.scale) AS mean_shift",
        )
    )


def unseen_levels(
    old_df: DataFrame, new_df: DataFrame, categories: Sequence[str], id_column: str
) -> DataFrame:
    """Return the levels in ``new_df`` but not ``old_df``, with their row count and minimum ID."""
    return (
        level_cells(new_df, categories, keep=[id_column])
        .groupBy("feature", "level_name")
        .agg(
            expr("count(1) AS row_count"),
            F.min(column(id_column)).alias(f"first_{id_column}"),
        )
        .join(
            level_cells(old_df, categories).distinct(),
            ["feature", "level_name"],
            "left_anti",
        )
    )


def _profile_columns(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    def build_row_spec(name: str) -> tuple:
        value = column(name)
        is_outlier = fences[name].excludes(value)
        inliers = when(~is_outlier, value)
        missing_rate = avg(value.isNull().cast("int"))
        outlier_rate = try_divide(count_if(is_outlier), count(value))
        return (
            name,
            missing_rate,
            outlier_rate,
            avg(inliers),
            population_stddev(inliers, 1.0),
        )

    schema = "feature string, missing_share double, outlier_share double, mean double, scale double"
    return aggregate_rows(nan_to_null(df), schema, map(build_row_spec, fences))
