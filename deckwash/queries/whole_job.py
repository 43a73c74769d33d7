"""End-to-end pipeline queries: CSV input, per-file runs, other schemas, recovery and validation."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deckwash.concurrency import map_concurrently, run_concurrently
from deckwash.functions.missing import finite_or_null
from deckwash.operators.checks import enforce, run_checks
from deckwash.operators.missing import table_shape
from deckwash.operators.reshape import union_with_labels
from deckwash.operators.scaling import describe_scalers
from deckwash.plans import stages
from deckwash.plans.job import PreprocessingJob, read_output_shapes
from deckwash.plans.lineage import trace_lines
from deckwash.plans.passenger_job import Source, preprocess_passengers
from deckwash.plans.passengers import (
    PASSENGER_COLUMNS,
    PASSENGER_RECIPE,
    PASSENGER_SCHEMA,
)
from deckwash.plans.per_source import prepare_each
from deckwash.plans.preparation import prepare
from deckwash.plans.quarantine import clean_and_quarantine
from deckwash.plans.recipe import GroupSize, Recipe
from deckwash.plans.reports import RunReport
from deckwash.queries.common import (
    RECIPE,
    load_feed,
    load_feed_records,
    resolve_output_dir,
    load_passengers,
)
from deckwash.queries.ingestion import load_manifest_lines, parse_manifests
from deckwash.sources.csv_lines import get_accepted_records
from deckwash.sources.files import (
    read_table,
    table_path,
    write_csv,
    write_json,
    write_parquet,
)
from deckwash.sources.model_tables import write_model_table
from deckwash.workspace import pin_report, stage, tidy

EVENT_RECIPE = Recipe(
    id_column="event_id",
    row_features=lambda: {"value": finite_or_null(col("value"))},
    group_size=GroupSize("user_id", "user_events"),
    median_fills={"value": ("event_type",)},
    mode_fills=("event_type",),
    screened=("value",),
    features=("value", "user_events", "event_type"),
    categories=("event_type",),
    scaled=("value", "user_events"),
)


def preprocess_csv_to_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the combined voyage exports and return the written model table."""
    exports = Source(table_path(data_dir, "manifest_lines"), "line-table", headers=None)
    result = preprocess_passengers(spark, [exports], resolve_output_dir(spark, output))
    return result.model_table.withColumn("run_valid", lit(result.valid))


def preprocess_csv_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on exports and agency files, mapping columns by each file's header."""
    exports = Source(table_path(data_dir, "manifest_lines"), "line-table")
    agency_files = Source(table_path(data_dir, "manifest_files"), "file-table")
    result = preprocess_passengers(
        spark, [exports, agency_files], resolve_output_dir(spark, output)
    )
    return result.model_table.withColumn("run_valid", lit(result.valid))


def trace_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline outcome and its reason for every line of the voyage exports."""
    return trace_lines(
        load_manifest_lines(spark, data_dir), PASSENGER_SCHEMA, PASSENGER_RECIPE
    )


@tidy
def preprocess_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess each voyage export with its own statistics and return one summary row per file."""
    records = stage(
        get_accepted_records(parse_manifests(spark, data_dir)).drop("line_no")
    )
    run = prepare_each(records, PASSENGER_RECIPE, "file_name")
    output_dir = resolve_output_dir(spark, output)
    summary, scalers, *_ = run_concurrently(
        spark,
        lambda: write_parquet(run.summary(), f"{output_dir}/summary"),
        lambda: write_parquet(run.scalers, f"{output_dir}/scaler_parameters"),
        lambda: write_parquet(run.cleaned, f"{output_dir}/cleaned"),
        lambda: write_parquet(run.removed, f"{output_dir}/removed"),
    )
    return summary.join(
        scalers.filter("feature = 'age'"), "file_name", "left"
    ).selectExpr(
        "file_name",
        "input_rows",
        "duplicate_rows_found",
        "age_lower",
        "age_upper",
        "fare_lower",
        "fare_upper",
        "rows_removed",
        "final_rows",
        "final_columns",
        "mean_used_by_scaler AS age_mean",
        "scale_used_by_scaler AS age_scale",
        "target_rate_after AS survival_rate_after",
        "run_valid",
    )


@tidy
def preprocess_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare an event log, which takes nothing but another recipe, and write the results."""
    prepared = prepare(read_table(spark, data_dir, "events"), EVENT_RECIPE)
    encoder = prepared.encoder
    output_dir = resolve_output_dir(spark, output)
    model_table, *_ = run_concurrently(
        spark,
        lambda: write_model_table(
            prepared.model_table, encoder.levels, f"{output_dir}/model"
        ),
        lambda: write_parquet(prepared.removed, f"{output_dir}/removed"),
        lambda: write_csv(
            describe_scalers(spark, encoder.scalers), f"{output_dir}/scaler_parameters"
        ),
    )
    return model_table.withColumnsRenamed(
        {name: f"{name}_z" for name in EVENT_RECIPE.scaled}
    )


@tidy
def run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the passenger run summary as one JSON record, then read it back and flatten it."""
    report = RunReport(load_passengers(spark, data_dir), RECIPE, RECIPE.cleaned_columns)
    summary = write_json(
        report.summary("passengers"), f"{resolve_output_dir(spark, output)}/summary"
    )
    bound_exprs = [
        f"selected_outlier_bounds['{name}'].{bound} AS {name}_{bound}"
        for name in RECIPE.screened
        for bound in ("lower", "upper")
    ]
    return summary.selectExpr(
        "input_rows",
        "input_columns",
        "duplicate_rows_found",
        "rows_after_duplicate_removal",
        *bound_exprs,
        "extreme_outlier_rows_removed",
        "final_rows",
        "final_columns",
        "map_values(missing_values_before) AS missing_values_before",
        "missing_values_after_total",
        "target_rate_before AS survival_rate_before",
        "target_rate_after AS survival_rate_after",
        "output_feature_columns",
    )


def rerun_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = "missing_before",
) -> DataFrame:
    """Simulate a failure after ``stop_at`` is written, rerun the job and return output shapes."""
    raw = load_passengers(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    settings = {"input_name": "passengers", "run_id": uuid.uuid4().hex}

    def interrupt_after_write(output_name: str) -> None:
        if output_name == stop_at:
            raise InterruptedError(f"Stopped after {output_name}.")

    with suppress(InterruptedError):
        PreprocessingJob(
            raw, RECIPE, output_dir, **settings, on_written=interrupt_after_write
        ).run()
    PreprocessingJob(raw, RECIPE, output_dir, **settings).run()
    return read_output_shapes(spark, output_dir)


def staged_walkthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages individually and report the shape and missing value count of each."""
    raw = load_passengers(spark, data_dir)
    derived = stages.derive_features(raw, RECIPE).persist()
    try:
        imputed = stages.fit_fills(derived, RECIPE).apply(derived)
        screening = stages.screen_outliers(imputed, RECIPE)
        cleaned = stages.select_features(screening.kept, RECIPE)
        model_table, encoder = stages.encode_and_standardize(cleaned, RECIPE)
        tables = {
            "raw": raw,
            "featured": imputed,
            "removed": screening.removed,
            "filtered": screening.kept,
            "readable": cleaned,
            "processed": encoder.spread(model_table),
        }
        shapes = {name: table_shape(df) for name, df in tables.items()}
        return pin_report(union_with_labels(shapes, "stage"))
    finally:
        derived.unpersist()


def validate_model_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the final checks on a clean and a dirty dataset, before and after preprocessing.

    With ``strict``, an invalid model table raises an error naming the failed check.
    """
    sources = {
        "passengers": (load_passengers(spark, data_dir), RECIPE),
        "passenger_feed": (load_feed_records(spark, data_dir), PASSENGER_RECIPE),
    }

    def validate_source(source: str) -> DataFrame:
        raw, recipe = sources[source]
        model_table = prepare(raw, recipe, recipe.cleaned_columns).wide_model_table
        raw_checks, model_checks = (
            run_checks(df, recipe.id_column) for df in (raw, model_table)
        )
        if strict:
            enforce(model_checks)
        return union_with_labels(
            {"raw": raw_checks, "processed": model_checks}, "stage"
        )

    results = dict(
        zip(sources, map_concurrently(spark, validate_source, sources), strict=True)
    )
    return union_with_labels(results, "source_table")


@tidy
def validation_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid feed records to a cleaned table, and quarantine and return the invalid ones."""
    raw = load_feed(spark, data_dir).select("feed_id", *PASSENGER_COLUMNS)
    result = clean_and_quarantine(raw, PASSENGER_RECIPE, trace="feed_id")
    output_dir = resolve_output_dir(spark, output)
    quarantined, _ = run_concurrently(
        spark,
        lambda: write_parquet(result.failing, f"{output_dir}/quarantine"),
        lambda: write_parquet(result.passing, f"{output_dir}/cleaned"),
    )
    return quarantined.select(
        "first_feed_id", "passenger_id", "missing_columns", "repeated_id"
    )
