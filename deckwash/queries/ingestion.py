"""CSV ingestion and export jobs for passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckwash.plans.passengers import PASSENGER_SCHEMA
from deckwash.queries.common import resolve_output_dir, load_passengers
from deckwash.sources import csv_documents, csv_lines, csv_profiles
from deckwash.sources.files import (
    repartition_to_cores,
    read_csv,
    read_table,
    write_csv,
    write_parquet,
)
from deckwash.workspace import stage


def load_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported voyage manifests, one row per CSV line."""
    return repartition_to_cores(read_table(spark, data_dir, "manifest_lines"))


def parse_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest lines, skipping headers and blank lines."""
    return csv_lines.parse_lines(load_manifest_lines(spark, data_dir), PASSENGER_SCHEMA)


def load_agency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files submitted by agencies, one row per file."""
    return read_table(spark, data_dir, "manifest_files")


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the manifests into typed records and quarantine malformed lines."""
    lines_df = load_manifest_lines(spark, data_dir)
    return csv_lines.load_lines(
        lines_df, PASSENGER_SCHEMA, f"{resolve_output_dir(spark, output)}/rejected"
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their location and rejection reason so they can be fixed."""
    rejected_df = csv_lines.get_rejected_lines(parse_manifests(spark, data_dir))
    return write_parquet(rejected_df, f"{resolve_output_dir(spark, output)}/rejected")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each agency file from all of its values."""
    parsed_df = csv_documents.split_documents(
        load_agency_files(spark, data_dir).drop("file_name")
    )
    return csv_profiles.infer_column_types(parsed_df)


def profile_any_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a data quality report for each agency file, regardless of its schema."""
    parsed_df = csv_documents.split_documents(
        load_agency_files(spark, data_dir).drop("file_name")
    )
    report_df = stage(csv_profiles.profile_columns(parsed_df))
    write_csv(report_df, f"{resolve_output_dir(spark, output)}/quality")
    return report_df


def csv_read_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all agency files into one typed table by header name, quarantining malformed files."""
    quarantine_path = f"{resolve_output_dir(spark, output)}/unreadable"
    files_df = load_agency_files(spark, data_dir).drop("file_name")
    return csv_documents.load_documents(files_df, PASSENGER_SCHEMA, quarantine_path)


def csv_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed agency files that must be resubmitted, with the reason for each."""
    files_df = load_agency_files(spark, data_dir)
    return csv_documents.get_invalid_documents(csv_documents.split_documents(files_df))


def csv_write_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled passengers as CSV and read them back.

    NaN, empty strings and strings matching a null token become null. Other values are unchanged.
    """
    path = f"{resolve_output_dir(spark, output)}/passengers"
    write_csv(load_passengers(spark, data_dir), path)
    return read_csv(spark, path, PASSENGER_SCHEMA)
