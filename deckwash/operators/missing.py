"""Missing value counts. Each report takes a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, lit

from deckwash.functions import sql_text
from deckwash.functions.names import columns_named, numbered_names, quoted
from deckwash.functions.numbers import percent
from deckwash.operators.reshape import aggregate_rows
from deckwash.workspace import coalesce_if_small

FLOATING_TYPES = ("double", "float")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a value greater than any number."""
    return df.selectExpr(
        *(f"{_value_sql(name, dtype)} AS {quoted(name)}" for name, dtype in df.dtypes)
    )


def count_missing_per_row(
    df: DataFrame, columns: Sequence[str] | None = None
) -> Column:
    """Count the missing values in each row across ``columns`` (all columns by default)."""
    dtypes = dict(df.dtypes)
    flags = [
        f"bigint({_value_sql(name, dtypes[name])} IS NULL)"
        for name in columns or df.columns
    ]
    return expr(sql_text.total(flags))


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ordinal, name and type, with the table's row and column counts.

    No column values are read.
    """
    schema = """ordinal bigint, column_name string, dtype string, row_count bigint,
        column_count bigint"""
    shape = count("*"), len(df.columns)
    rows = [
        (ordinal, *field, *shape) for ordinal, field in enumerate(df.dtypes, start=1)
    ]
    return aggregate_rows(df, schema, rows)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and ``missing_cells``."""
    return _missing_counts(df).selectExpr(
        "row_count",
        "bigint(size(counts)) AS column_count",
        "aggregate(counts, 0L, (total, n) -> total + n) AS missing_cells",
    )


def missing_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each column's 1-based ordinal, name, type, and missing count and percentage.

    With ``by``, the report has one row per group and column.
    """
    names, dtypes = zip(
        *(field for field in df.dtypes if field[0] not in by), strict=True
    )
    return (
        _missing_counts(df, by)
        .selectExpr("*", "posexplode(counts) AS (position, missing_count)")
        .select(
            *columns_named(by),
            expr("bigint(position + 1) AS ordinal"),
            get(lit(list(names)), "position").alias("column_name"),
            get(lit(list(dtypes)), "position").alias("dtype"),
            "row_count",
            "missing_count",
            percent(col("missing_count"), col("row_count")).alias("missing_percent"),
        )
    )


def rank_missing(report: DataFrame) -> DataFrame:
    """Add ``missing_rank`` to a missing report by descending missing count, then schema order."""
    sorted_rows_sql = "sort_array(collect_list(struct(-missing_count, ordinal, struct(*) AS line))).line"
    return (
        coalesce_if_small(report)
        .selectExpr(f"{sorted_rows_sql} AS lines")
        .selectExpr("posexplode(lines) AS (place, line)")
        .selectExpr("line.*", "bigint(place + 1) AS missing_rank")
    )


def rank_incomplete_columns(report: DataFrame) -> DataFrame:
    """Rank the report's columns that have missing values, and include the missing fraction."""
    return rank_missing(report.filter("missing_count > 0")).selectExpr(
        "missing_rank",
        "column_name",
        "missing_count",
        "missing_count / row_count AS missing_share",
    )


def _missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and each column's missing values, optionally per group.

    Columns are referenced by position because indicator column names may differ only in case.
    """
    renamed_df = df.toDF(*numbered_names("cell", len(df.columns)))
    keys = [renamed_df.columns[df.columns.index(name)] for name in by]
    counts = [
        f"count(1) - count({_value_sql(*field)})"
        for field in renamed_df.dtypes
        if field[0] not in keys
    ]
    totals = renamed_df.groupBy(*keys).agg(
        expr("count(1)"), expr(f"array({', '.join(counts)})")
    )
    return totals.toDF(*by, "row_count", "counts")


def _value_sql(name: str, dtype: str) -> str:
    if dtype in FLOATING_TYPES:
        return f"nanvl({quoted(name)}, {dtype}(NULL))"
    return quoted(name)
