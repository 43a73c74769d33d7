"""Approximate, lower-cost alternatives to the exact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit

from deckwash.functions.dates import utc_day
from deckwash.operators import estimates
from deckwash.operators.outliers import outlier_summary
from deckwash.queries.common import (
    RECIPE,
    load_distinct_passengers,
    load_feed,
    resolve_output_dir,
    load_passengers,
    load_prepared_passengers,
)
from deckwash.sources.files import write_parquet


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with exact counts of values outside them."""
    features = [*RECIPE.screened, "fare_per_person"]
    features_df = load_prepared_passengers(spark, data_dir, features).featured
    return outlier_summary(
        features_df, estimates.estimate_quartiles(features_df, features)
    )


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact missing counts and approximate distinct counts for the raw passenger table."""
    return estimates.estimate_quality(load_passengers(spark, data_dir))


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median age and fare by sex, class and title."""
    passengers_df = load_distinct_passengers(spark, data_dir)
    return estimates.estimate_group_medians(
        passengers_df, RECIPE.screened, RECIPE.median_keys
    )


def approx_large_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tickets, which cover at least 1% of rows and distort fare per person."""
    return estimates.estimate_large_groups(
        load_passengers(spark, data_dir), "ticket", share=0.01
    )


def approx_merged_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write feed sketches per day received, then merge them into monthly and overall profiles."""
    distinct_columns = {"passenger": "passenger_id", "ticket": "ticket"}
    numeric_columns = ["fare"]
    feed_df = load_feed(spark, data_dir).dropDuplicates(["feed_id"])
    feed_df = feed_df.withColumn("day", utc_day(col("received_at")))
    daily_df = estimates.sketch_profiles(
        feed_df, ["day"], distinct_columns, numeric_columns
    )
    daily_df = write_parquet(
        daily_df, f"{resolve_output_dir(spark, output)}/daily_profiles"
    )

    with_month_df = daily_df.withColumn("period_name", date_format("day", "yyyy-MM"))
    monthly_df = estimates.merge_profiles(
        with_month_df, ["period_name"], list(distinct_columns), numeric_columns
    )
    overall_df = estimates.merge_profiles(
        daily_df, [], list(distinct_columns), numeric_columns
    )
    profiles_df = monthly_df.unionByName(
        overall_df.withColumn("period_name", lit("all"))
    )
    return profiles_df.withColumnRenamed("row_count", "message_count")
