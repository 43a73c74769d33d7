"""Strict whole-file reader for CSV files with differing headers and line endings.

The input has one row per file, with its content in ``csv_text``. All other columns form the file
key, must be non-null, and are passed through. Quoted fields may span lines, so one parse error
makes the remaining records unreliable and invalidates the whole file. For files too large to fit
in a row, see ``csv_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit, min_by, transform
from pyspark.sql.types import StructType

from deckwash.functions import csv_fields
from deckwash.functions.names import quoted
from deckwash.operators.joins import join_lookup
from deckwash.operators.reshape import with_column_no_pushdown
from deckwash.sources.csv_headers import HeaderRule, with_column_mapping
from deckwash.sources.csv_records import (
    RECORD_COLUMNS,
    get_file_key_columns,
    with_parse_error,
    with_typed_values,
)
from deckwash.sources.files import write_parquet
from deckwash.workspace import pin, stage

# File-level errors in priority order. Only the first that applies is reported.
ERROR_TYPES = (
    "no_record",
    "bad_quoting",
    "too_many_fields",
    "repeated_header",
    "bad_header",
    "missing_column",
    "repeated_column",
)

# Files are shuffled in chunks of this many records to distribute parsing across all tasks.
RECORDS_PER_PIECE = 500


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files at ``path`` as ``file_name`` and ``csv_text``. Spark skips zero-byte files."""
    text_df = spark.read.text(path, wholetext=True)
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS csv_text")


def split_documents(documents: DataFrame) -> DataFrame:
    """Return one row per record, with its ``fields``, ``fault`` (if any) and file ``header``.

    The header is record 0. A file with no records produces one row that reports the error.
    """
    key_columns = get_file_key_columns(documents.drop("csv_text"))
    return _records(_split_records_and_header(documents), key_columns).select(
        *key_columns, *RECORD_COLUMNS
    )


def get_invalid_documents(records: DataFrame) -> DataFrame:
    """Return one row per invalid file, with its highest-priority error in ``fault``."""
    first_error = min_by("fault", array_position(lit(list(ERROR_TYPES)), col("fault")))
    invalid_records = records.filter("fault IS NOT NULL")
    return invalid_records.groupBy(*get_file_key_columns(records)).agg(
        first_error.alias("fault")
    )


def parse_documents(
    documents: DataFrame, schema: StructType, rule: HeaderRule | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records of all valid files, and the invalid files with their errors.

    Without a ``rule``, fields are matched to ``schema`` by exact name and missing columns are null.
    Fields that fail type conversion are also null and are counted in ``unreadable_fields``.
    """
    key_columns = get_file_key_columns(documents.drop("csv_text"))
    records = _records(
        with_column_mapping(_split_records_and_header(documents), schema, rule),
        key_columns,
    )
    typed = with_typed_values(
        records, schema, [f"_places[{i}]" for i in range(len(schema))]
    )
    output_columns = [
        *key_columns,
        "record_no",
        *map(quoted, schema.names),
        "unreadable_fields",
    ]
    parsed = stage(
        typed.selectExpr(*output_columns, "coalesce(fault, _header_fault) AS fault")
    )
    invalid_files = pin(get_invalid_documents(parsed.select(*key_columns, "fault")))
    data_rows = parsed.filter("record_no > 0").drop("fault")
    flagged = join_lookup(data_rows, invalid_files, invalid_files.drop("fault").columns)
    return flagged.filter("fault IS NULL").drop("fault"), invalid_files


def load_documents(
    documents: DataFrame,
    schema: StructType,
    quarantine: str,
    rule: HeaderRule | None = None,
) -> DataFrame:
    """Return the records from ``parse_documents`` and list invalid files in ``quarantine``."""
    records, invalid_files = parse_documents(documents, schema, rule)
    write_parquet(invalid_files, quarantine)
    return records


def _split_records_and_header(documents: DataFrame) -> DataFrame:
    """Split each file into records and parse its header.

    Finding record boundaries is the only step that needs the whole file in one task.
    """
    split_df = with_column_no_pushdown(
        documents, "_records", csv_fields.split_records(col("csv_text"))
    )
    header = transform(csv_fields.split_fields(get("_records", 0)), csv_fields.unescape)
    return split_df.withColumn("header", header).drop("csv_text")


def _records(files: DataFrame, key_columns: list[str]) -> DataFrame:
    spark = files.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offsets = f"sequence(0, greatest(size(_records) - 1, 0), {RECORDS_PER_PIECE})"
    chunks = f"transform({offsets}, n -> struct(n, slice(_records, n + 1, {RECORDS_PER_PIECE})))"
    records = (
        files.selectExpr("*", f"inline({chunks}) AS (_first, _piece)")
        .drop("_records")
        .repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism),
            *key_columns,
            "_first",
        )
        .selectExpr("*", "posexplode_outer(_piece) AS (_position, _record)")
        .withColumn("record_no", expr("bigint(_first + nvl(_position, 0))"))
        .drop("_first", "_piece", "_position")
    )
    return with_parse_error(records, col("_record"))
