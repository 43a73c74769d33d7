"""The end-to-end job: profile, clean and encode a table, then write all tables and reports.

Each output is a subdirectory of the job's output directory, and each run overwrites all of them.
The exception is an interrupted run restarted with the same ``run_id``, rows and recipe, which reuses
its completed outputs and rules. Readers can check ``run_status.is_complete`` for completion.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deckwash.concurrency import map_concurrently, run_concurrently
from deckwash.operators.checks import ValidationError, failed_checks, run_checks
from deckwash.operators.encoding import gather_indicators
from deckwash.operators.missing import rank_incomplete_columns
from deckwash.operators.reshape import union_with_labels
from deckwash.operators.scaling import describe_scalers
from deckwash.plans.recipe import Recipe
from deckwash.plans.reports import MISSING_REPORT_COLUMNS, FullReport
from deckwash.plans.rules import FittedRules
from deckwash.plans.run_status import (
    RunStatus,
    compute_run_fingerprint,
    start_or_resume,
)
from deckwash.sources import folders
from deckwash.sources.files import (
    LINE_END,
    read_csv_text,
    read_written_csv,
    write_csv,
    write_json,
)
from deckwash.workspace import pin_report, tidy

logger = logging.getLogger(__name__)

CSV_OUTPUTS = (
    "cleaned",
    "model",
    "removed",
    "outlier_summary",
    "scaler_parameters",
    "quality_before",
    "quality_after",
    "missing_before",
    "missing_after",
)

Writer = Callable[[str], object]


@dataclass(frozen=True)
class JobResult:
    """A completed run's summary, its persisted model table, and the checks that table failed."""

    summary: Mapping[str, Any]
    model_table: DataFrame
    failures: Mapping[str, int]

    @property
    def valid(self) -> bool:
        """Whether the persisted model table has no missing values and no duplicate ids."""
        return not self.failures

    def enforce(self) -> None:
        """Raise a ``ValidationError`` if the model table is not valid."""
        if self.failures:
            raise ValidationError(self.failures)


class PreprocessingJob:
    """A single run of the end-to-end preprocessing job.

    Args:
        raw: The table to preprocess.
        recipe: The configuration that assigns each column its role.
        output: The output directory.
        input_name: The name of the input in the summary.
        run_id: Makes the run resumable under this id, at the cost of one extra pass.
        on_written: Called with each output's name as soon as it has been written.
    """

    def __init__(
        self,
        raw: DataFrame,
        recipe: Recipe,
        output: str,
        *,
        input_name: str = "",
        run_id: str | None = None,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark = raw.sparkSession
        self.raw = raw
        self.recipe = recipe
        self.output = output
        self.input_name = input_name
        self.run_id = run_id
        self.on_written = on_written

    @tidy
    def run(self) -> JobResult:
        """Write all outputs. A table that fails validation is still written, for inspection."""
        spark = self.spark
        labels = (self.run_id, self.input_name)
        fingerprint = (
            compute_run_fingerprint(self.raw, self.recipe, *labels)
            if self.run_id
            else None
        )
        status = start_or_resume(spark, self.output, fingerprint)
        has_saved_rules = self._is_written(status, "rules")
        rules = (
            FittedRules.load(spark, f"{self.output}/rules", self.recipe)
            if has_saved_rules
            else None
        )
        needs_raw_quality = not self._is_written(status, "quality_before")
        report = FullReport(self.raw, self.recipe, rules, raw_quality=needs_raw_quality)

        # The raw data reports are written even if fitting fails, to help diagnose the failure.
        rules_writers = {"rules": lambda path: report.rules.save(spark, path)}
        if self.run_id:
            # Write the reports first: they survive an interruption, and the derived table does not.
            self._publish(status, _raw_report_writers(report))
        self._publish(status, _raw_report_writers(report) | rules_writers)
        (model_table, checks), summary, _ = run_concurrently(
            spark,
            lambda: self._write_and_check_model(status, report),
            lambda: report.summary(self.input_name),
            lambda: self._publish(status, _remaining_output_writers(report)),
        )
        final_writers = {
            "checks": _report_writer(lambda: checks),
            "summary": lambda path: write_json(summary, path),
        }
        self._publish(status, final_writers)
        summary_dict = summary.first().asDict(recursive=True)
        result = JobResult(summary_dict, model_table, failed_checks(checks))
        replace(status, complete=True, valid=result.valid).save(spark, self.output)
        _log_outcome(result, self.output)
        return result

    def _write_and_check_model(
        self, status: RunStatus, report: FullReport
    ) -> tuple[DataFrame, DataFrame]:
        """Write the model table, read it back, and return that copy with its validation results."""
        encoder = report.rules.encoder
        wide_df = encoder.spread(encoder.apply(report.prepared.cleaned))
        self._publish(status, {"model": _table_writer(lambda: wide_df)})
        stored = read_written_csv(self.spark, f"{self.output}/model", wide_df.schema)
        indicator_count = encoder.levels.total
        model_table = gather_indicators(
            stored, len(wide_df.columns) - indicator_count, indicator_count
        )
        return model_table, pin_report(run_checks(stored, self.recipe.id_column))

    def _publish(self, status: RunStatus, writers: Mapping[str, Writer]) -> None:
        def write_output(name: str) -> None:
            writers[name](f"{self.output}/{name}")
            folders.touch(self.spark, self._receipt(status, name))
            if self.on_written:
                self.on_written(name)

        map_concurrently(
            self.spark,
            write_output,
            [n for n in writers if not self._is_written(status, n)],
        )

    def _is_written(self, status: RunStatus, name: str) -> bool:
        return folders.exists(self.spark, self._receipt(status, name))

    def _receipt(self, status: RunStatus, name: str) -> str:
        """Return the success marker path. Overwriting the output's directory removes the marker."""
        return f"{self.output}/{name}/_RUN_{status.receipt}"


def read_output_shapes(spark: SparkSession, output: str) -> DataFrame:
    """Return the row and column counts of a completed run's tables, reports and summary."""

    def read_shape(name: str) -> DataFrame:
        stored = read_csv_text(spark, f"{output}/{name}", line_end=LINE_END)
        return stored.selectExpr(
            "count(1) AS row_count", f"{len(stored.columns)}L AS column_count"
        )

    shapes = dict(
        zip(CSV_OUTPUTS, map_concurrently(spark, read_shape, CSV_OUTPUTS), strict=True)
    )
    summary = spark.read.schema("input_rows bigint").json(f"{output}/summary")
    shapes["summary"] = summary.selectExpr(
        "count(1) AS row_count", "bigint(NULL) AS column_count"
    )
    return union_with_labels(shapes, "output_name")


def _raw_report_writers(report: FullReport) -> dict[str, Writer]:
    return {
        "quality_before": _report_writer(lambda: report.raw_profile.drop("ordinal")),
        "missing_before": _report_writer(
            lambda: report.raw_profile.select(*MISSING_REPORT_COLUMNS)
        ),
        "charts/missing_values": _report_writer(
            lambda: rank_incomplete_columns(report.raw_profile)
        ),
    }


def _remaining_output_writers(report: FullReport) -> dict[str, Writer]:
    """Return the remaining writers. Empty reports are still written, to overwrite stale output."""
    spark = report.spark
    return {
        "charts/boxplots": _report_writer(lambda: report.boxplots),
        "cleaned": _table_writer(lambda: report.prepared.cleaned),
        "removed": _table_writer(lambda: report.prepared.removed),
        "charts/scaling": _report_writer(lambda: report.scaling_histograms),
        "outlier_summary": _report_writer(lambda: report.prepared.outlier_summary()),
        "quality_after": _report_writer(lambda: report.cleaned_profile.drop("ordinal")),
        "charts/class_balance": _report_writer(lambda: report.class_balance),
        "missing_after": _report_writer(
            lambda: report.model_profile.select(*MISSING_REPORT_COLUMNS)
        ),
        "scaler_parameters": _report_writer(
            lambda: describe_scalers(spark, report.rules.encoder.scalers)
        ),
    }


def _log_outcome(result: JobResult, output: str) -> None:
    logger.info(
        "%(input_rows)d rows read, %(duplicate_rows_found)d duplicates and "
        "%(extreme_outlier_rows_removed)d outliers removed; the model table has %(final_rows)d "
        "rows, %(final_columns)d columns and %(missing_values_after_total)d missing cells",
        result.summary,
    )
    if result.valid:
        logger.info("The model table in %s passed its checks.", output)
    else:
        logger.error(
            "The model table in %s failed its checks: %s", output, result.failures
        )


def _table_writer(get_df: Callable[[], DataFrame]) -> Writer:
    return lambda path: write_csv(get_df(), path)


def _report_writer(get_df: Callable[[], DataFrame]) -> Writer:
    """Return a single-file CSV writer, since a report has only a few rows per input column."""
    return lambda path: write_csv(get_df().coalesce(1), path)
