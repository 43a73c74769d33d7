"""Parse record text into fields and typed values. Shared by both strict CSV readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when
from pyspark.sql.types import StringType, StructType

from deckwash.functions import csv_fields
from deckwash.functions.names import column, numbered_names, quoted
from deckwash.operators.reshape import with_column_no_pushdown

RECORD_COLUMNS = ("header", "record_no", "fields", "fault")


def get_file_key_columns(records: DataFrame) -> list[str]:
    """Return the quoted names of the columns that identify a record's source file."""
    return [quoted(name) for name in records.columns if name not in RECORD_COLUMNS]


def with_fields(records: DataFrame, text: Column) -> DataFrame:
    """Add the ``fields`` array, which is null if the record's quoting is malformed."""
    fields = when(csv_fields.is_well_quoted(text), csv_fields.split_fields(text))
    return with_column_no_pushdown(records, "fields", fields)


def with_parse_error(records: DataFrame, text: Column) -> DataFrame:
    """Add ``fields`` and ``fault``. Requires the ``record_no`` and ``header`` columns."""
    error_sql = """CASE
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN size(fields) > size(header) THEN 'too_many_fields'
        WHEN record_no = 0 AND size(array_distinct(header)) < size(header) THEN 'repeated_header'
    END"""
    error = when(text.isNull(), "no_record").otherwise(expr(error_sql))
    return with_fields(records, text).withColumn("fault", error)


def with_typed_values(
    records: DataFrame, schema: StructType, positions: Iterable[int | str]
) -> DataFrame:
    """Add the typed ``schema`` columns, ``unreadable_fields`` and ``first_unreadable``.

    The last two hold the number of unparseable fields and the name of the first one.
    ``positions`` gives each column's index in ``fields``, as an integer or a SQL expression.
    An out-of-range index yields null.
    """
    text_columns = dict(zip(numbered_names("_text", len(schema)), schema, strict=True))
    raw_values = [
        csv_fields.unescape(expr(f"get(fields, {position})")) for position in positions
    ]
    typed_values = {
        f.name: csv_fields.parse_value(column(text), f.dataType)
        for text, f in text_columns.items()
    }
    error_flags = {
        field.name: csv_fields.is_unparseable(column(text), column(field.name))
        for text, field in text_columns.items()
        if not isinstance(field.dataType, StringType)
    }
    first_unparseable = coalesce(
        *(when(error_flags[name], name) for name in error_flags), expr("string(NULL)")
    )
    error_count = sum(
        (flag.cast("bigint") for flag in error_flags.values()), expr("0L")
    )
    return (
        records.withColumns(dict(zip(text_columns, raw_values, strict=True)))
        .withColumns(typed_values)
        .withColumns(
            {"unreadable_fields": error_count, "first_unreadable": first_unparseable}
        )
        .drop(*text_columns)
    )
