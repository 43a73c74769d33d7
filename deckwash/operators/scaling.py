"""Z-score standardization using the population standard deviation.

MLlib's scaler is not used because it operates on vectors and uses the sample standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, map_from_arrays, stddev_pop, when

from deckwash.functions import sql_text
from deckwash.functions.names import column, columns_named, quoted
from deckwash.functions.numbers import weighted_mean
from deckwash.operators.missing import nan_to_null
from deckwash.operators.reshape import aggregate_rows
from deckwash.workspace import create_local_table

PARAMETER_SCHEMA = (
    "feature string, mean_used_by_scaler double, scale_used_by_scaler double"
)


@dataclass(frozen=True)
class ScalerParams:
    """A column's mean and scale; both None if it had no values, which makes every z-score null."""

    mean: float | None = None
    scale: float | None = None

    def z_score(self, value: Column | float) -> Column | float:
        """Standardize a value by subtracting the mean and dividing by the scale."""
        return (value - self.mean) / self.scale

    def restore(self, z_score: Column) -> Column:
        """Convert a z-score back to its original value."""
        return z_score * self.scale + self.mean


@dataclass(frozen=True)
class ScalingStats:
    """A column's scaler parameters and, if it has values, its minimum and maximum."""

    scaler: ScalerParams
    ends: tuple[float, float] | None


def population_stddev(value: Column, if_constant: float = 0.0) -> Column:
    """Return an aggregate for the population standard deviation.

    Constant columns yield ``if_constant``. They are detected by min == max, which is exact.
    """
    return when(F.min(value) == F.max(value), if_constant).otherwise(stddev_pop(value))


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per ``feature`` (and per group, with ``by``).

    The statistics are ``value_count``, ``mean``, ``variance``, ``low`` and ``high``.
    """
    summaries = ", ".join(
        f"struct(count({value}) AS value_count, avg({value}) AS mean, "
        f"var_pop({value}) AS variance, min({value}) AS low, max({value}) AS high)"
        for value in map(sql_text.number, columns)
    )
    by_feature = map_from_arrays(lit(list(columns)), expr(f"array({summaries})"))
    return (
        df.groupBy(*columns_named(by))
        .agg(by_feature.alias("_by_feature"))
        .selectExpr(*map(quoted, by), "explode(_by_feature) AS (feature, _summary)")
        .selectExpr(*map(quoted, by), "feature", "_summary.*")
    )


def merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge ``compute_moments`` results for a few disjoint subsets into the moments of their union.

    Total variance is the within-subset variance plus the variance between subset means. Unlike a
    sum of squares, this is numerically stable when the mean is large relative to the spread.
    """
    feature_window = "OVER (PARTITION BY feature)"
    share = f"try_divide(value_count, sum(value_count) {feature_window}) AS share"
    return (
        partial_moments.selectExpr("*", share)
        .selectExpr("*", f"sum(share * mean) {feature_window} AS joint_mean")
        .groupBy("feature")
        .agg(
            expr("sum(value_count) AS value_count"),
            expr("max(joint_mean) AS mean"),
            expr("sum(share * (variance + pow(mean - joint_mean, 2))) AS variance"),
            expr("min(low) AS low"),
            expr("max(high) AS high"),
        )
    )


def with_scaler_parameters(moments_df: DataFrame) -> DataFrame:
    """Add the mean and scale for standardization. Constant columns get scale 1 and map to 0."""
    return moments_df.selectExpr(
        "*",
        "if(low = high, low, mean) AS mean_used_by_scaler",
        "if(low = high OR variance = 0, 1D, sqrt(variance)) AS scale_used_by_scaler",
    )


def compute_scaler_parameters(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's mean and scale (per group, with ``by``) in a single pass."""
    return with_scaler_parameters(compute_moments(df, columns, by)).selectExpr(
        *map(quoted, by), "feature", "mean_used_by_scaler", "scale_used_by_scaler"
    )


def fit_scaling_stats(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, ScalingStats]:
    """Fit each column's scaler parameters and range. ``weight`` names a frequency weight column."""
    if not columns:
        return {}
    moments_df = (
        _compute_weighted_moments(df, columns, weight)
        if weight
        else compute_moments(df, columns)
    )
    return {
        row.feature: ScalingStats(
            ScalerParams(row.mean_used_by_scaler, row.scale_used_by_scaler),
            None if row.low is None else (row.low, row.high),
        )
        for row in with_scaler_parameters(moments_df).collect()
    }


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit a scaler for each column."""
    return {
        name: stats.scaler for name, stats in fit_scaling_stats(df, columns).items()
    }


def describe_scalers(
    spark: SparkSession, scalers: Mapping[str, ScalerParams]
) -> DataFrame:
    """Return fitted scalers as a DataFrame with the ``compute_scaler_parameters`` schema."""
    rows = [(name, scaler.mean, scaler.scale) for name, scaler in scalers.items()]
    return create_local_table(spark, rows, PARAMETER_SCHEMA)


def standardize(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Replace each column in ``scalers`` with its z-scores. Missing values remain missing."""
    z_scores = {name: scaler.z_score(column(name)) for name, scaler in scalers.items()}
    return nan_to_null(df).withColumns(z_scores)


def unstandardize(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Apply the inverse of ``standardize``."""
    return df.withColumns(
        {name: scaler.restore(column(name)) for name, scaler in scalers.items()}
    )


def _compute_weighted_moments(
    df: DataFrame, columns: Sequence[str], weight: str
) -> DataFrame:
    """Compute weighted moments in two passes, since Spark has no weighted variance aggregate.

    The first pass computes the means and the second averages the squared deviations.
    """
    values = [expr(sql_text.number(name)) for name in columns]
    means = df.agg(*(weighted_mean(value, weight) for value in values)).first()
    rows = [
        (
            name,
            mean,
            weighted_mean((value - mean) ** 2, weight),
            F.min(value),
            F.max(value),
        )
        for name, value, mean in zip(columns, values, means, strict=True)
    ]
    schema = "feature string, mean double, variance double, low double, high double"
    return aggregate_rows(df, schema, rows)
