"""Strict reader for CSV files with one record per line.

Each line is independently skipped (header or blank), accepted or rejected. Files of any size can
therefore be split across tasks, and a malformed line never affects other lines. The input is either
text files or a table of ``file_name``, ``line_no`` and ``line_text``.

Fields map to schema columns by position or, given a ``HeaderRule``, by each file's header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from deckwash.functions import csv_fields
from deckwash.functions.names import columns_named
from deckwash.operators.joins import join_lookup
from deckwash.operators.reshape import select_columns, with_column_no_pushdown
from deckwash.sources.csv_headers import LAYOUT_COLUMNS, HeaderRule, with_column_mapping
from deckwash.sources.csv_records import (
    with_parse_error,
    with_fields,
    with_typed_values,
)
from deckwash.sources.files import write_parquet
from deckwash.workspace import pin, stage

LOCATION_COLUMNS = ("file_name", "line_no")
LOCATION_FIELDS = (
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
)
ERROR_COLUMNS = ("line_text", "reason", "bad_column")
ERROR_FIELDS = tuple(StructField(name, StringType()) for name in ERROR_COLUMNS)


def load_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    quarantine: str,
    rule: HeaderRule | None = None,
) -> DataFrame:
    """Load accepted records from the files at ``path``, writing rejected lines to ``quarantine``."""
    return _quarantine_rejected(
        materialize_parsed_files(spark, path, schema, rule), quarantine
    )


def load_lines(
    lines: DataFrame,
    schema: StructType,
    quarantine: str,
    rule: HeaderRule | None = None,
) -> DataFrame:
    """Load accepted records from a table of lines, writing rejected lines to ``quarantine``."""
    return _quarantine_rejected(
        materialize_parsed_lines(lines, schema, rule), quarantine
    )


def materialize_parsed_files(
    spark: SparkSession, path: str, schema: StructType, rule: HeaderRule | None = None
) -> DataFrame:
    """Parse the files at ``path`` once and materialize the result in the ``parse_lines`` format."""
    lines = with_file_metadata(spark.read.text(path))
    layouts = _resolve_layouts(_get_first_lines(lines), schema, rule)
    return number_lines(
        _materialize_parsed(parse_in_read_order(lines, schema, layouts))
    )


def materialize_parsed_lines(
    lines: DataFrame, schema: StructType, rule: HeaderRule | None = None
) -> DataFrame:
    """Run ``parse_lines`` once and materialize the result."""
    return _materialize_parsed(parse_lines(lines, schema, rule))


def parse_lines(
    lines: DataFrame, schema: StructType, rule: HeaderRule | None = None
) -> DataFrame:
    """Return the location, typed values and error (if any) of each line that is not skipped.

    Only rejected lines keep their raw text and have a ``reason``: the first that applies of
    ``bad_quoting``, ``too_many_fields`` and ``bad_number``. For ``bad_number``, ``bad_column``
    names the first unparseable column. Omitted trailing fields are null and are not an error.

    If a header violates ``rule``, all lines in that file are rejected with the header error,
    including the header itself.
    """
    return _drop_skipped(classify_lines(lines, schema, rule))


def classify_lines(
    lines: DataFrame, schema: StructType, rule: HeaderRule | None = None
) -> DataFrame:
    """Parse like ``parse_lines``, but keep headers and blank lines, flagged as ``skipped``."""
    lines = lines.select(*LOCATION_COLUMNS, "line_text")
    return _mark_skipped(
        _parse(
            lines, schema, _resolve_layouts(lines.filter("line_no = 1"), schema, rule)
        )
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the location and values of each accepted line."""
    return parsed.filter("reason IS NULL").drop(*ERROR_COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, raw text and error of each rejected line."""
    return parsed.filter("reason IS NOT NULL").select(*LOCATION_COLUMNS, *ERROR_COLUMNS)


def split_files(spark: SparkSession, path: str) -> DataFrame:
    """Split files of any schema into records in the ``csv_documents.split_documents`` format."""
    lines = _with_line_numbers(
        stage(_with_read_order(with_file_metadata(spark.read.text(path))))
    )
    lines_with_header = join_lookup(
        lines, pin(_parse_headers(lines.filter("line_no = 1"))), ["file_name"]
    )
    line = col("line_text")
    records = lines_with_header.filter(
        (col("line_no") == 1) | ~csv_fields.is_blank(line)
    )
    validated = with_parse_error(
        records.withColumn("record_no", expr("line_no - 1")), line
    )
    return validated.select("file_name", "header", "record_no", "fields", "fault")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def parse_in_read_order(
    lines: DataFrame, schema: StructType, layouts: DataFrame | None = None
) -> DataFrame:
    """Parse unnumbered lines. Materialize or cache the result before calling ``number_lines``."""
    return _parse(_with_read_order(lines), schema, layouts)


def number_lines(parsed: DataFrame) -> DataFrame:
    """Convert ``parse_in_read_order`` output to the ``parse_lines`` format without sorting files."""
    return _drop_skipped(_mark_skipped(_with_line_numbers(parsed)))


def _with_read_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("read_order", monotonically_increasing_id())


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the position within a split plus the line count of the file's prior splits."""
    split_keys = ["file_name", "split_start"]
    preceding_count = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines"
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(expr("count(1) AS lines"), expr("min(read_order) AS first_read"))
        .selectExpr(*split_keys, f"{preceding_count} - first_read + 1 AS _shift")
    )
    joined = join_lookup(lines, pin(offsets), split_keys)
    data_columns = lines.drop(*split_keys, "read_order").columns
    numbered = joined.withColumn("line_no", expr("read_order + _shift"))
    return select_columns(numbered, [*LOCATION_COLUMNS, *data_columns])


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file.

    Only each file's first split is aggregated, and each task shuffles one line per file.
    """
    first_line = min_by("line_text", "read_order").alias("line_text")
    return (
        _with_read_order(lines.filter("split_start = 0"))
        .groupBy("file_name")
        .agg(first_line)
    )


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    text = csv_fields.strip_byte_order_mark(col("line_text"))
    header = transform("fields", csv_fields.unescape).alias("header")
    return with_fields(first_lines, text).select("file_name", header)


def _resolve_layouts(
    first_lines: DataFrame, schema: StructType, rule: HeaderRule | None
) -> DataFrame | None:
    """Return each file's field count and column positions, or None if there is no rule."""
    if rule is None:
        return None
    files = with_column_mapping(_parse_headers(first_lines), schema, rule)
    return pin(files.selectExpr("file_name", "size(header) AS _width", *LAYOUT_COLUMNS))


def _parse(
    lines: DataFrame, schema: StructType, layouts: DataFrame | None
) -> DataFrame:
    output_columns = [*lines.drop("line_text").columns, *schema.names]
    positions = range(len(schema))
    max_fields = lit(len(schema))
    header_error = lit(None)
    header_error_column = lit(None)
    if layouts is not None:
        lines, positions = join_lookup(lines, layouts, ["file_name"]), [
            f"_places[{i}]" for i in positions
        ]
        max_fields = col("_width")
        header_error_column = col("_header_column")
        header_error = expr("if(_places IS NULL, 'no_header', _header_fault)")
    line = col("line_text")
    first_unparseable = col("_leftmost")
    parsed = with_typed_values(with_fields(lines, line), schema, positions)
    reason = (
        when(header_error.isNotNull(), header_error)
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") > max_fields, "too_many_fields")
        .when(first_unparseable.isNotNull(), "bad_number")
    )
    return with_column_no_pushdown(parsed, "_leftmost", col("first_unreadable")).select(
        *columns_named(output_columns),
        when(reason.isNotNull(), line).alias("line_text"),
        reason.alias("reason"),
        when(reason == "bad_number", first_unparseable)
        .otherwise(header_error_column)
        .alias("bad_column"),
        csv_fields.is_blank(line).alias("_blank"),
        header_error.isNull().alias("_file_counts"),
    )


def _mark_skipped(parsed: DataFrame) -> DataFrame:
    is_skipped = expr("if(line_no = 1, _file_counts, _blank)")
    return parsed.withColumn("skipped", is_skipped).drop("_blank", "_file_counts")


def _drop_skipped(classified: DataFrame) -> DataFrame:
    return classified.filter("NOT skipped").drop("skipped")


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize partitioned by ``reason``, so the quarantine write scans only rejected lines."""
    return stage(parsed, partition_by=["reason"])


def _quarantine_rejected(parsed: DataFrame, quarantine: str) -> DataFrame:
    write_parquet(get_rejected_lines(parsed), quarantine)
    return get_accepted_records(parsed)
