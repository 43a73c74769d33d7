"""Deduplication and reporting of duplicate rows and keys.

Missing values compare equal, and strings must match exactly. Every operation is an aggregation, so
duplicates are combined before the shuffle and heavily duplicated records do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, when

from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.missing import nan_to_null
from deckwash.operators.reshape import select_columns


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns."""
    return nan_to_null(df).distinct()


def count_copies(
    df: DataFrame, columns: Sequence[str] | None = None, first_of: str | None = None
) -> DataFrame:
    """Return the distinct records over ``columns`` with their duplicate count, ``surplus_copies``.

    If ``first_of`` is set, prepend ``first_<name>`` with that column's minimum value per record,
    so each record can be traced to its first occurrence.
    """
    columns = list(columns or df.columns)
    first_seen_columns = [f"first_{first_of}"] if first_of else []
    counts_df = (
        nan_to_null(df)
        .groupBy(*columns_named(columns))
        .agg(
            expr("count(1) - 1 AS surplus_copies"),
            *(F.min(column(first_of)).alias(name) for name in first_seen_columns),
        )
    )
    return select_columns(counts_df, [*first_seen_columns, *columns, "surplus_copies"])


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with the total ``duplicate_rows``. Three identical rows count as two."""
    return count_copies(df).selectExpr(
        "coalesce(sum(surplus_copies), 0) AS duplicate_rows"
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Report the row count and conflicting columns for each duplicate non-null key.

    ``version_count`` is the key's distinct row count. If it is 1, deduplicating makes it unique.
    """
    conflicts = [
        when(expr(f"min(struct({quoted(name)})) != max(struct({quoted(name)}))"), name)
        for name in df.columns
        if name != key
    ]
    return (
        count_copies(df.filter(column(key).isNotNull()))
        .groupBy(column(key))
        .agg(
            expr("sum(surplus_copies + 1) AS row_count"),
            expr("count(1) AS version_count"),
            array_compact(array(*conflicts).cast("array<string>")).alias(
                "differing_columns"
            ),
        )
        .filter("row_count > 1")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire latest row per key, ordered by ``order_by``. Nulls sort as oldest."""
    fields = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_sql = f"max_by(struct({fields}), struct({', '.join(map(quoted, order_by))})) AS _winner"
    latest_df = df.groupBy(*columns_named(keys)).agg(expr(latest_sql))
    return select_columns(
        latest_df.selectExpr(*map(quoted, keys), "_winner.*"), df.columns
    )
