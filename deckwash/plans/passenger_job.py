"""The end-to-end preprocessing job for passenger data, from input paths to an output directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckwash.concurrency import map_concurrently
from deckwash.plans.job import JobResult, PreprocessingJob
from deckwash.plans.passengers import (
    PASSENGER_COLUMNS,
    PASSENGER_RECIPE,
    PASSENGER_SCHEMA,
)
from deckwash.plans.run_status import mark_incomplete
from deckwash.sources import csv_documents, csv_lines, folders
from deckwash.sources.csv_headers import HeaderRule
from deckwash.sources.files import repartition_to_cores, write_parquet
from deckwash.workspace import create_local_table, tidy

INPUT_FORMATS = {
    "csv": "CSV files of any size, read by their headers, with one record per line",
    "csv-multiline": "CSV files whose quoted fields may span lines, each read whole",
    "line-table": "as csv, from a Parquet table of file_name, line_no and line_text",
    "file-table": "as csv-multiline, from a Parquet table of file_name and csv_text",
    "parquet": "a typed Parquet table",
}
REJECTED_SCHEMA = StructType([*csv_lines.LOCATION_FIELDS, *csv_lines.ERROR_FIELDS])


@dataclass(frozen=True)
class Source:
    """The path and read options of a passenger dataset.

    If ``headers`` is None, line-based formats map columns by position and whole-file formats map
    them by exact header name.
    """

    path: str
    input_format: str = "csv"
    headers: HeaderRule | None = field(default_factory=HeaderRule)


def read_passengers(
    spark: SparkSession, sources: Sequence[Source], quarantine: str
) -> DataFrame:
    """Read all sources into one typed DataFrame.

    Unparseable input is written to ``quarantine`` with the rejection reason. File-level rejections
    have no line number.
    """
    records, rejected = zip(
        *map_concurrently(spark, lambda source: _read(spark, source), sources),
        strict=True,
    )
    write_parquet(
        _union_by_name([create_local_table(spark, [], REJECTED_SCHEMA), *rejected]),
        quarantine,
    )
    passengers = _union_by_name(records)
    return passengers.select(
        *(name for name in PASSENGER_COLUMNS if name in passengers.columns)
    )


@tidy
def preprocess_passengers(
    spark: SparkSession,
    sources: Sequence[Source],
    output: str,
    run_id: str | None = None,
) -> JobResult:
    """Run the preprocessing job and log its final counts."""
    for source in sources:
        if not folders.glob_exists(spark, source.path):
            raise FileNotFoundError(f"There is no input at {source.path}.")
    mark_incomplete(spark, output)
    raw = read_passengers(spark, sources, quarantine=f"{output}/rejected")
    input_name = ", ".join(source.path for source in sources)
    return PreprocessingJob(
        raw, PASSENGER_RECIPE, output, input_name=input_name, run_id=run_id
    ).run()


def _read(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    """Read one source and return its accepted records and rejected input."""
    path, header_rule = source.path, source.headers
    match source.input_format:
        case "csv":
            return _split_parsed_lines(
                csv_lines.materialize_parsed_files(
                    spark, path, PASSENGER_SCHEMA, header_rule
                )
            )
        case "line-table":
            lines = repartition_to_cores(spark.read.parquet(path))
            return _split_parsed_lines(
                csv_lines.materialize_parsed_lines(lines, PASSENGER_SCHEMA, header_rule)
            )
        case "csv-multiline":
            return _split_parsed_files(
                csv_documents.read_documents(spark, path), header_rule
            )
        case "file-table":
            return _split_parsed_files(spark.read.parquet(path), header_rule)
        case "parquet":
            return spark.read.parquet(path), create_local_table(
                spark, [], REJECTED_SCHEMA
            )
    raise ValueError(
        f"Unknown input format {source.input_format!r}; use {list(INPUT_FORMATS)}."
    )


def _split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return csv_lines.get_accepted_records(parsed), csv_lines.get_rejected_lines(parsed)


def _split_parsed_files(
    documents: DataFrame, header_rule: HeaderRule | None
) -> tuple[DataFrame, DataFrame]:
    records, rejected_files = csv_documents.parse_documents(
        documents, PASSENGER_SCHEMA, header_rule
    )
    return records, rejected_files.selectExpr("file_name", "fault AS reason")


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
