"""Outlier detection, removal and impact analysis of the IQR thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckwash.functions.missing import finite_or_null
from deckwash.functions.numbers import per_member_share, round_statistic
from deckwash.operators import outliers
from deckwash.operators.charts import target_rate
from deckwash.operators.outlier_studies import compute_group_fences, trim_until_stable
from deckwash.queries.common import (
    RECIPE,
    load_distinct_passengers,
    resolve_output_dir,
    load_passengers,
    load_prepared_passengers,
    save_report,
)
from deckwash.sources.files import read_table, write_csv, write_parquet
from deckwash.workspace import stage, tidy


def cleaned_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the unencoded features, without extreme ages or fares or raw text."""
    cleaned_df = load_prepared_passengers(spark, data_dir).cleaned
    write_csv(cleaned_df, f"{resolve_output_dir(spark, output)}/cleaned")
    return cleaned_df


def removed_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the removed outliers with all columns and removal reasons, for auditing."""
    removed_df = load_prepared_passengers(spark, data_dir, columns=None).removed
    write_csv(removed_df, f"{resolve_output_dir(spark, output)}/removed")
    return removed_df


@tidy
def outlier_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the age and fare fences and outlier counts for both IQR multipliers."""
    screening = load_prepared_passengers(spark, data_dir, RECIPE.screened).screening
    return save_report(screening.summary(), output, "outlier_summary")


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag standard and extreme outliers per passenger, without imputation or outlier removal."""
    flagged_df = stage(
        load_distinct_passengers(spark, data_dir).select(
            "passenger_id", *RECIPE.screened
        )
    )
    quartiles = outliers.fit_quartiles(flagged_df, RECIPE.screened)
    for suffix, multiplier in {
        "outlier": outliers.STANDARD_IQR_MULTIPLIER,
        "extreme": outliers.EXTREME_IQR_MULTIPLIER,
    }.items():
        flagged_df = outliers.flag_outliers(
            flagged_df, outliers.compute_fences(quartiles, multiplier), suffix
        )
    return flagged_df.drop(*RECIPE.screened)


def outlier_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each IQR multiplier would remove and the resulting survival rate."""
    return _compute_removal_impact(spark, data_dir, segments=[]).select(
        "iqr_multiplier",
        "rows_removed",
        "rows_kept",
        round_statistic(col("rate_kept")).alias("target_rate"),
        target_rate(load_passengers(spark, data_dir), "survived")
        .scalar()
        .alias("target_rate_before"),
    )


def outlier_impact_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal counts and survival rates by class and sex for each IQR multiplier."""
    impact_df = _compute_removal_impact(spark, data_dir, segments=["pclass", "sex"])
    return impact_df.select("iqr_multiplier", *impact_df.drop("iqr_multiplier").columns)


def fences_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare fences per class to distinguish overall outliers from within-class outliers."""
    fares_df = stage(load_distinct_passengers(spark, data_dir).select("pclass", "fare"))
    return compute_group_fences(fares_df, "fare", ["pclass"]).selectExpr(
        "pclass",
        "value_count AS fare_count",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "group_outliers AS class_outliers",
        "overall_outliers",
        "both_outliers",
    )


@tidy
def trim_outliers_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit fences and remove outliers until convergence; write the inliers, return the history."""
    features_df = load_prepared_passengers(spark, data_dir, columns=None).featured
    trim_result = trim_until_stable(features_df, RECIPE.screened)
    write_parquet(trim_result.kept, f"{resolve_output_dir(spark, output)}/trimmed")
    return trim_result.history


def lineitem_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fences and outlier counts for line items, whose prices are high-cardinality."""
    quantity = finite_or_null(col("l_quantity"))
    price = finite_or_null(col("l_extendedprice"))
    measures_df = read_table(spark, data_dir, "lineitem").select(
        quantity.alias("l_quantity"),
        price.alias("l_extendedprice"),
        finite_or_null(per_member_share(price, quantity)).alias("unit_price"),
    )
    return outliers.outlier_summary(
        measures_df, outliers.fit_quartiles(measures_df, measures_df.columns)
    )


def _compute_removal_impact(
    spark: SparkSession, data_dir: str, segments: list[str]
) -> DataFrame:
    screening = load_prepared_passengers(
        spark, data_dir, ["survived", *segments]
    ).screening
    return outliers.compute_removal_impact(
        screening.featured, screening.quartiles, "survived", by=segments
    )
