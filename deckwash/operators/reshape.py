"""DataFrame reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, lit, struct

from deckwash.functions.names import columns_named, quoted


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def preview(df: DataFrame, order_by: str, rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, a proxy for file order as DataFrames are unordered."""
    return df.orderBy(quoted(order_by)).limit(rows)


def union_with_labels(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union reports with the same schema, prepending a column that identifies each row's source."""
    labeled_dfs = [
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def aggregate_rows(
    df: DataFrame, schema: str, rows: Iterable[Sequence[Any]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a multi-row report (per group, with ``by``) in a single pass.

    Each field in ``rows`` is a literal or an aggregate. ``schema`` gives the field names and types.
    """
    row_type = f"struct<{schema}>"
    row_structs = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    grouped = df.groupBy(*columns_named(by)).agg(
        row_structs.cast(f"array<{row_type}>").alias("_rows")
    )
    return grouped.selectExpr(*map(quoted, by), "inline(_rows)")


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown through a projection inlines the projected expression at every reference in
    the filter. Spark cannot push a filter below the generator that produces its input.
    """
    return df.withColumn(name, explode_outer(array(expr)))
