"""Command-line interface: ``python -m deckwash <command> --input ... --output ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deckwash.modeling.logistic import LogisticModel, train_logistic
from deckwash.operators.quality import quality_report
from deckwash.plans.passenger_job import (
    INPUT_FORMATS,
    Source,
    preprocess_passengers,
    read_passengers,
)
from deckwash.plans.passengers import PASSENGER_RECIPE
from deckwash.plans.preparation import prepare
from deckwash.plans.rules import FittedRules
from deckwash.session import build_session, configure_shuffle_partitions
from deckwash.sources import csv_documents, csv_lines, folders
from deckwash.sources.csv_headers import HeaderRule
from deckwash.sources.csv_profiles import profile_columns
from deckwash.sources.files import write_csv, write_parquet
from deckwash.sources.model_tables import write_model_table
from deckwash.workspace import stage, tidy

logger = logging.getLogger(__name__)

PROFILE_INPUT_FORMATS = ("csv", "csv-multiline", "parquet")
MAX_DISPLAY_ROWS = 100


def run_prepare(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean and encode passenger data, write all tables and reports, and validate the result."""
    result = preprocess_passengers(
        spark, [_build_source(args)], args.output, args.run_id
    )
    if not result.summary["input_rows"]:
        logger.error("No record could be read; see %s/rejected.", args.output)
        return False
    return result.valid


def run_profile(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write and preview a data quality report for any table, or per file for CSV input."""
    if args.format == "parquet":
        _show_profile(
            quality_report(spark.read.parquet(args.input)), ["ordinal"], args.output
        )
        return True
    if args.format == "csv":
        records = csv_lines.split_files(spark, args.input)
    else:
        records = csv_documents.split_documents(
            csv_documents.read_documents(spark, args.input)
        )
    _show_profile(profile_columns(records), ["file_name", "ordinal"], args.output)
    errors_path = f"{args.output}/unreadable"
    if count := write_parquet(
        csv_documents.get_invalid_documents(records), errors_path
    ).count():
        logger.error(
            "%d files cannot be read as %s; see %s.", count, args.format, errors_path
        )
    return not count


def run_apply(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Transform passenger data into model features using the rules saved by prepare or train."""
    rules = FittedRules.load(spark, f"{args.fitted}/rules", PASSENGER_RECIPE)
    transformed = rules.apply(_read(spark, args))
    write_model_table(transformed, rules.encoder.levels, f"{args.output}/transformed")
    return True


def run_train(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fit and save preprocessing rules and a logistic regression model on labelled passengers."""
    prepared = prepare(
        _read(spark, args), PASSENGER_RECIPE, PASSENGER_RECIPE.cleaned_columns
    )
    model = train_logistic(prepared.model_table, prepared.rules)
    if not model.weights:
        logger.error("Training needs both survivors and others; nothing was saved.")
        return False
    model.save(spark, args.output)
    return True


def run_score(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Predict each passenger's survival probability using the model saved by train."""
    model = LogisticModel.load(spark, args.fitted, PASSENGER_RECIPE)
    write_parquet(model.score_raw(_read(spark, args)), f"{args.output}/scores")
    return True


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="deckwash", description="Prepare passenger lists."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler in (run_prepare, run_profile, run_apply, run_train, run_score):
        command = subparsers.add_parser(
            handler.__name__.removeprefix("run_"), help=handler.__doc__
        )
        command.set_defaults(run=handler, unlabelled=False)
        command.add_argument("--input", required=True, help="a file, folder or pattern")
        formats = (
            PROFILE_INPUT_FORMATS if handler is run_profile else tuple(INPUT_FORMATS)
        )
        format_help = "; ".join(f"{name}: {INPUT_FORMATS[name]}" for name in formats)
        command.add_argument(
            "--format", choices=formats, default="csv", help=format_help
        )
        command.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        if handler is not run_profile:
            _add_header_options(command)
        if handler is run_prepare:
            command.add_argument(
                "--run-id", help="a name under which a stopped run resumes"
            )
        if handler in (run_apply, run_score):
            command.add_argument(
                "--fitted", required=True, help="an earlier command's output"
            )
            command.set_defaults(unlabelled=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 if the result is unusable."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deckwash").setLevel(logging.INFO)
    spark = spark or build_session()
    configure_shuffle_partitions(spark, folders.get_total_bytes(spark, args.input))
    return 0 if tidy(args.run)(spark, args) else 1


def _add_header_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="read the field with this header as that passenger column; may be repeated",
    )
    group.add_argument(
        "--by-position",
        action="store_true",
        help="take a line's fields in the usual order",
    )


def _build_source(args: argparse.Namespace) -> Source:
    rule = HeaderRule(
        dict(args.column), [PASSENGER_RECIPE.target] if args.unlabelled else []
    )
    return Source(args.input, args.format, None if args.by_position else rule)


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_passengers(
        spark, [_build_source(args)], quarantine=f"{args.output}/rejected"
    )


def _show_profile(
    report_df: DataFrame, sort_columns: list[str], output_dir: str
) -> None:
    sorted_df = stage(report_df).orderBy(*sort_columns)
    write_csv(sorted_df, f"{output_dir}/quality")
    sorted_df.show(MAX_DISPLAY_ROWS, truncate=40)
