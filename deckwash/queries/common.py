"""Input loaders and output helpers shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deckwash.plans.passengers import KEYED_PASSENGER_RECIPE, PASSENGER_COLUMNS
from deckwash.plans.preparation import Preparation, prepare
from deckwash.plans.stages import deduplicate_records
from deckwash.sources.files import read_table, write_csv
from deckwash.workspace import new_scratch_path, pin_report

# In the `passengers` and `new_passengers` tables, rows with the same ID are exact duplicates.
RECIPE = KEYED_PASSENGER_RECIPE


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw labelled passenger table."""
    return read_table(spark, data_dir, "passengers")


def new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table of new, unlabelled passengers."""
    return read_table(spark, data_dir, "new_passengers")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger change feed from the booking desks."""
    return read_table(spark, data_dir, "passenger_feed")


def load_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's passenger columns. IDs may be duplicated or null."""
    return load_feed(spark, data_dir).select(*PASSENGER_COLUMNS)


def load_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated labelled passengers with row-level features, before imputation."""
    return deduplicate_records(load_passengers(spark, data_dir), RECIPE)


def load_distinct_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated new passengers with row-level features, before imputation."""
    return deduplicate_records(new_passengers(spark, data_dir), RECIPE)


def load_prepared_passengers(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str] | None = RECIPE.cleaned_columns,
) -> Preparation:
    """Preprocess the labelled passengers, keeping only ``columns`` (all columns if None)."""
    return prepare(load_passengers(spark, data_dir), RECIPE, columns)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def save_report(report_df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Materialize a small report (a few rows per column), write it as CSV and return it."""
    report_df = pin_report(report_df)
    write_csv(report_df, f"{resolve_output_dir(report_df.sparkSession, output)}/{name}")
    return report_df
