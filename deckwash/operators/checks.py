"""Data quality checks for a model table: no missing values and no duplicate IDs.

Each check returns one row with ``check_name``, ``violations`` and ``passed``, so it can be stored
with the other reports. ``enforce`` raises an error if any check failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, lit, when

from deckwash.functions.names import column, numbered_names
from deckwash.operators.joins import count_by_key, with_group_size
from deckwash.operators.missing import count_missing_per_row, nan_to_null, table_shape
from deckwash.operators.reshape import aggregate_rows


class ValidationError(ValueError):
    """A table failed one or more checks. ``failures`` maps check names to violation counts."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{name} ({count} violations)" for name, count in failures.items()
        )
        super().__init__(f"Failed checks: {details}")


def check_no_missing(df: DataFrame) -> DataFrame:
    """Count the missing values across all columns."""
    return _build_check_result(
        "no_missing", table_shape(df).selectExpr("missing_cells AS violations")
    )


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Count the ``key`` values that appear in more than one row, treating nulls as equal."""
    duplicates_df = count_by_key(df, [key], "_rows").filter("_rows > 1")
    return _build_check_result(
        "unique_id", duplicates_df.selectExpr("count(1) AS violations")
    )


def run_checks(df: DataFrame, key: str) -> DataFrame:
    """Run both checks in one pass. Uses column positions, as names may differ only in case."""
    renamed_df = df.toDF(*numbered_names("cell", len(df.columns)))
    key_stats_df = renamed_df.groupBy(renamed_df.columns[df.columns.index(key)]).agg(
        F.count("*").alias("n"), F.sum(count_missing_per_row(renamed_df)).alias("gaps")
    )
    checks = {"no_missing": "coalesce(sum(gaps), 0)", "unique_id": "count_if(n > 1)"}
    row_specs = [(name, expr(sql), expr(f"{sql} = 0")) for name, sql in checks.items()]
    return aggregate_rows(
        key_stats_df, "check_name string, violations bigint, passed boolean", row_specs
    )


def failed_checks(results_df: DataFrame) -> dict[str, int]:
    """Return the violation count of each failed check, keyed by check name."""
    return {
        row.check_name: row.violations
        for row in results_df.filter("NOT passed").collect()
    }


def enforce(results_df: DataFrame) -> None:
    """Raise a ``ValidationError`` listing the failed checks, if there are any."""
    if failures := failed_checks(results_df):
        raise ValidationError(failures)


def mark_violations(
    df: DataFrame, key: str, required_columns: Sequence[str]
) -> DataFrame:
    """Annotate each row with its ``missing_columns`` and a ``repeated_id`` duplicate key flag."""
    missing_names = [when(column(name).isNull(), name) for name in required_columns]
    return (
        with_group_size(nan_to_null(df), [key], "_rows", null_is_group=True)
        .withColumn("missing_columns", array_compact(array(*missing_names)))
        .withColumn("repeated_id", expr("_rows > 1"))
        .drop("_rows")
    )


def _build_check_result(name: str, violations_df: DataFrame) -> DataFrame:
    passed = expr("violations = 0 AS passed")
    return violations_df.select(lit(name).alias("check_name"), "violations", passed)
