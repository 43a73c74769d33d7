"""Data profiling and quality reports, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deckwash.concurrency import run_concurrently
from deckwash.operators import charts
from deckwash.operators.duplicates import duplicate_count
from deckwash.operators.missing import (
    rank_incomplete_columns,
    missing_report,
    rank_missing,
)
from deckwash.operators.quality import quality_report
from deckwash.operators.reshape import union_with_labels
from deckwash.plans.passengers import PASSENGER_COLUMNS
from deckwash.plans.reports import MISSING_REPORT_COLUMNS, RunReport
from deckwash.queries.common import (
    RECIPE,
    new_passengers,
    resolve_output_dir,
    load_passengers,
    load_prepared_passengers,
    save_report,
)
from deckwash.queries.ingestion import parse_manifests
from deckwash.sources.csv_lines import get_accepted_records
from deckwash.sources.files import read_table
from deckwash.workspace import tidy

SHARED_TABLES = ("customer", "orders", "lineitem", "events")


def inspect_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw passenger table: shape, data types, duplicates and missing values."""
    raw_df = load_passengers(spark, data_dir)
    # Rows sharing an ID are exact duplicates here, so only the ID column needs to be shuffled.
    duplicate_count_df = duplicate_count(raw_df.select(RECIPE.id_column))
    return rank_missing(missing_report(raw_df)).select(
        "column_name",
        "ordinal",
        "dtype",
        "missing_count",
        "missing_percent",
        "missing_rank",
        "row_count",
        lit(len(raw_df.columns)).cast("bigint").alias("column_count"),
        duplicate_count_df.scalar().alias("duplicate_rows"),
    )


def quality_report_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the quality report for the raw passenger table."""
    report_df = quality_report(load_passengers(spark, data_dir), RECIPE.id_column)
    return save_report(
        report_df.orderBy("ordinal").drop("ordinal"), output, "quality_before"
    )


@tidy
def quality_report_after(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the quality report for the cleaned table, before encoding."""
    report = RunReport(load_passengers(spark, data_dir), RECIPE, RECIPE.cleaned_columns)
    return save_report(report.cleaned_profile.drop("ordinal"), output, "quality_after")


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quality report per voyage export to identify voyages with poor data quality."""
    accepted_df = get_accepted_records(parse_manifests(spark, data_dir))
    report_df = quality_report(
        accepted_df, "line_no", by=["file_name"], columns=PASSENGER_COLUMNS
    )
    return report_df.selectExpr(
        "file_name",
        "column_name",
        "row_count",
        "missing_count",
        "missing_count / row_count AS missing_share",
        "unique_values",
        "example_value",
    )


def profile_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined quality report for the four shared, non-passenger tables."""
    reports = {
        name: quality_report(read_table(spark, data_dir, name))
        for name in SHARED_TABLES
    }
    return union_with_labels(reports, "table_name").drop("ordinal")


@tidy
def missing_values_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return per-column missing-value counts for the raw and final model tables."""
    report = RunReport(load_passengers(spark, data_dir), RECIPE, RECIPE.cleaned_columns)
    output_dir = resolve_output_dir(spark, output)
    columns = ("ordinal", *MISSING_REPORT_COLUMNS)
    before_df, after_df = run_concurrently(
        spark,
        lambda: save_report(
            report.raw_profile.select(*columns), output_dir, "missing_before"
        ),
        lambda: save_report(
            report.model_profile.select(*columns), output_dir, "missing_after"
        ),
    )
    return union_with_labels({"before": before_df, "after": after_df}, "stage")


def missing_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the new passenger table's incomplete columns for charting, most missing values first."""
    return rank_incomplete_columns(missing_report(new_passengers(spark, data_dir)))


@tidy
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival class counts before and after cleaning to detect a shift in the target."""
    return RunReport(
        load_passengers(spark, data_dir), RECIPE, [RECIPE.target]
    ).class_balance


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age and fare in the raw and cleaned tables."""
    return RunReport(load_passengers(spark, data_dir), RECIPE, RECIPE.screened).boxplots


@tidy
def scaling_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of cleaned age and fare and their z-scores, which have the same shape."""
    return RunReport(
        load_passengers(spark, data_dir), RECIPE, RECIPE.screened
    ).scaling_histograms


def survival_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and survival rate per level of each cleaned categorical or flag column."""
    features = [*RECIPE.categories, "cabin_known", "is_alone"]
    inliers_df = load_prepared_passengers(
        spark, data_dir, [RECIPE.target, *features]
    ).kept
    return charts.target_by_level(inliers_df, features, RECIPE.target).toDF(
        "feature", "level_name", "passenger_count", "survivor_count", "survival_rate"
    )
