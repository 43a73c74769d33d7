"""Streaming jobs for the booking desks' message feed.

Each call processes all available messages and returns the stored result. Calling it again with
the same ``output`` resumes from where the previous run finished or was interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from deckwash.concurrency import run_concurrently
from deckwash.functions.dates import utc_day
from deckwash.operators.joins import count_by_key
from deckwash.operators.missing import count_missing_per_row
from deckwash.plans.passengers import (
    FEED_SCHEMA,
    PASSENGER_COLUMNS,
    PASSENGER_SCHEMA,
    VERSION_ORDER,
    family_size,
)
from deckwash.plans.rules import FittedRules
from deckwash.queries.common import (
    RECIPE,
    load_distinct_passengers,
    resolve_output_dir,
    load_passengers,
)
from deckwash.queries.encoding import save_passenger_rules
from deckwash.sources import folders
from deckwash.sources.files import table_path
from deckwash.streaming.features import FeatureUpdates
from deckwash.streaming.ingest import CsvIngest, DistinctRecords, RegisterUpdates
from deckwash.streaming.job import read_file_stream
from deckwash.streaming.routing import CleanAndRoute, get_multi_member_group_sizes
from deckwash.streaming.statistics import (
    DailyMissing,
    RunningGroupSizes,
    RunningScalers,
)


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message feed as a Parquet file stream."""
    return read_file_stream(
        spark, table_path(data_dir, "passenger_feed"), "parquet", FEED_SCHEMA
    )


def ingest_passenger_files(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest CSV exports from a landing directory; return the accepted and quarantined records."""
    job = CsvIngest(
        spark, landing_dir, PASSENGER_SCHEMA, resolve_output_dir(spark, output)
    )
    job.catch_up()
    return job.records.read(), job.quarantine.read()


def build_ingestion_report(
    records_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Report accepted and rejected line counts, missing values and mean fare per ingested file."""
    accepted_stats_df = records_df.groupBy("file_name").agg(
        count("*").alias("accepted_lines"),
        F.sum(count_missing_per_row(records_df, PASSENGER_COLUMNS)).alias(
            "missing_cells"
        ),
        avg("fare").alias("mean_fare"),
    )
    rejected_counts_df = count_by_key(quarantine_df, ["file_name"], "rejected_lines")
    count_columns = ["accepted_lines", "rejected_lines", "missing_cells"]
    report_df = accepted_stats_df.join(rejected_counts_df, "file_name", "full").fillna(
        0, count_columns
    )
    return report_df.select("file_name", *count_columns, "mean_fare")


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate passenger records, regardless of how often or how late they are redelivered."""
    records_df = read_feed_stream(spark, data_dir).select(*PASSENGER_COLUMNS)
    job = DistinctRecords(records_df, resolve_output_dir(spark, output))
    job.catch_up()
    return job.records.read()


def stream_daily_missing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values per column and UTC event date, falling back to the arrival date."""
    event_date = utc_day(coalesce("recorded_at", "received_at"))
    output_dir = resolve_output_dir(spark, output)
    job = DailyMissing(
        read_feed_stream(spark, data_dir),
        output_dir,
        "feed_id",
        event_date,
        PASSENGER_COLUMNS,
    )
    job.catch_up()
    return job.report.read()


def stream_clean_and_route(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each message and route it as clean, outlier or incomplete.

    Uses the saved rules fitted on the labelled passenger table.
    """
    output_dir = resolve_output_dir(spark, output)

    def load_or_fit_rules() -> FittedRules:
        if not folders.has_success_marker(spark, f"{output_dir}/rules"):
            save_passenger_rules(spark, data_dir, output_dir)
        return FittedRules.load(spark, f"{output_dir}/rules", RECIPE)

    passengers_df = load_distinct_passengers(spark, data_dir)
    rules, ticket_group_sizes = run_concurrently(
        spark,
        load_or_fit_rules,
        lambda: get_multi_member_group_sizes(passengers_df, RECIPE.group_size),
    )
    job = CleanAndRoute(
        read_feed_stream(spark, data_dir),
        output_dir,
        "feed_id",
        rules,
        ticket_group_sizes,
    )
    job.catch_up()
    return job.routed()


def stream_ticket_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the size of each ticket group as passengers are added or change tickets."""
    messages_df = read_feed_stream(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = RunningGroupSizes(
        messages_df, output_dir, "passenger_id", "ticket", VERSION_ORDER
    )
    job.catch_up()
    return job.sizes.read().withColumnRenamed("group_size", "ticket_group_size")


def stream_scaler_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update running scaler means and scales without rereading earlier messages."""
    messages_df = read_feed_stream(spark, data_dir).withColumn(
        "family_size", family_size()
    )
    features = ["age", "sibsp", "parch", "fare", "family_size"]
    job = RunningScalers(
        messages_df, resolve_output_dir(spark, output), "feed_id", features
    )
    job.catch_up()
    return job.parameters.read().select(
        "feature", "value_count", "mean_used_by_scaler", "scale_used_by_scaler"
    )


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest record per passenger, handling late, duplicate and corrected messages."""
    job = RegisterUpdates(
        read_feed_stream(spark, data_dir), resolve_output_dir(spark, output)
    )
    job.catch_up()
    return job.register.current()


def stream_refresh_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the labelled feature table as corrections arrive, matching a full rebuild."""
    output_dir = resolve_output_dir(spark, output)
    job = FeatureUpdates(
        read_feed_stream(spark, data_dir), output_dir, load_passengers(spark, data_dir)
    )
    job.catch_up()
    return (
        job.features.read()
        .withColumn("last_feed_id", col("feed_id"))
        .drop(*VERSION_ORDER)
    )
