"""Per-file type inference and column profiling for CSV files with unknown schemas.

The input is one row per record, from ``csv_documents.split_documents`` or
``csv_lines.split_files``. Files with any parse error are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from deckwash.functions.csv_fields import (
    infer_column_type,
    null_if_missing,
    parse_value,
    unescape,
)
from deckwash.functions.numbers import percent, format_plain_decimal
from deckwash.sources.csv_records import get_file_key_columns

COLUMN = ("ordinal", "column_name")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return each column's 1-based ordinal, name, type, row count and null count per valid file."""
    key_columns = get_file_key_columns(records)
    return _columns(_explode_fields(records), key_columns).selectExpr(
        *key_columns, *COLUMN, "dtype AS inferred_type", "row_count", "missing_count"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Return a data quality report for every valid file, using each column's inferred type.

    The type determines which strings represent the same value, so distinct strings, integers and
    doubles are all counted in one pass and the inferred type selects the count. Fields are
    aggregated first by raw string and then by parsed value, so that no task holds a separate row
    for each distinct count.
    """
    key_columns = get_file_key_columns(records)
    column_stats = _columns(
        _values(_explode_fields(records), key_columns),
        key_columns,
        F.sum("spellings").alias("distinct_texts"),
        count("integer").alias("distinct_integers"),
        count_distinct(col("number") + 0.0).alias("distinct_numbers"),
        expr("min_by(text, if(text IS NULL, NULL, record_no)) AS first_text"),
    )

    def select_by_type(
        if_integer: Column, if_double: Column, if_string: Column
    ) -> Column:
        dtype = col("dtype")
        return (
            when(dtype == "bigint", if_integer)
            .when(dtype == "double", if_double)
            .otherwise(if_string)
        )

    first_text = unescape(col("first_text"))
    as_integer, as_double = (
        parse_value(first_text, dtype) for dtype in (LongType(), DoubleType())
    )
    example = select_by_type(
        as_integer.cast("string"), format_plain_decimal(col("first_number")), first_text
    )
    distinct_counts = (
        col(f"distinct_{kind}") for kind in ("integers", "numbers", "texts")
    )
    return column_stats.withColumn("first_number", as_double).select(
        *key_columns,
        *COLUMN,
        "dtype",
        "row_count",
        "non_null_count",
        "missing_count",
        percent(col("missing_count"), col("row_count")).alias("missing_percent"),
        select_by_type(*distinct_counts).alias("unique_values"),
        coalesce(example, lit("")).alias("example_value"),
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    """Return one row per field. Header fields are not counted, but ensure every column appears."""
    is_data_row = col("record_no") > 0
    return records.selectExpr(
        "*", "posexplode_outer(fields) AS (position, field)"
    ).select(
        *get_file_key_columns(records),
        expr("bigint(position + 1) AS ordinal"),
        expr("get(header, position) AS column_name"),
        when(is_data_row, null_if_missing(col("field"))).alias("text"),
        is_data_row.cast("bigint").alias("cells"),
        expr("fault IS NOT NULL AS faulty"),
        "record_no",
    )


def _values(cells: DataFrame, key_columns: list[str]) -> DataFrame:
    """Group each column into one row per numeric value, one for other strings and one for nulls.

    ``spellings`` counts the distinct raw strings in each group, and ``text`` holds the earliest.
    """
    text = col("text")
    aggs = (
        F.sum("cells").alias("cells"),
        F.max("faulty").alias("faulty"),
        F.min("record_no").alias("record_no"),
    )
    value_keys = {
        "_is_gap": text.isNull(),
        "_integer": parse_value(text, LongType()),
        "_number": parse_value(text, DoubleType()) + 0.0,
    }
    return (
        cells.groupBy(*key_columns, *COLUMN, "text")
        .agg(*aggs)
        .withColumns(value_keys)
        .groupBy(*key_columns, *COLUMN, *value_keys)
        .agg(
            *aggs,
            count(text).alias("spellings"),
            min_by(text, "record_no").alias("text"),
        )
    )


def _columns(
    cells: DataFrame, key_columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute counts and the inferred type for each column of each valid file.

    Every record has a first field, so a file's row count is its largest per-column cell count.
    """
    text = col("text")
    file_window = Window.partitionBy(*key_columns)
    parsed = {
        "integer": parse_value(text, LongType()),
        "number": parse_value(text, DoubleType()),
    }
    count_aliases = {
        "text": "non_null_count",
        "integer": "integers",
        "number": "numbers",
    }
    counts = [
        expr(f"sum(if({name} IS NULL, 0, cells)) AS {alias}")
        for name, alias in count_aliases.items()
    ]
    return (
        cells.withColumns(parsed)
        .groupBy(*key_columns, *COLUMN)
        .agg(
            F.sum("cells").alias("cells"),
            F.max("faulty").alias("faulty"),
            *counts,
            *extra_aggs,
        )
        .withColumn("row_count", F.max("cells").over(file_window))
        .withColumn("faulty", F.max("faulty").over(file_window))
        .filter("NOT faulty")
        .withColumn(
            "dtype",
            infer_column_type(*map(col, ["row_count", *count_aliases.values()])),
        )
        .withColumn("missing_count", expr("row_count - non_null_count"))
    )
