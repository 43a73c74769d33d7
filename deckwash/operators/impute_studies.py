"""Median imputation diagnostics: per-group impact and cross-validated error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from deckwash.concurrency import run_concurrently
from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.impute import MedianFill, compute_group_medians
from deckwash.operators.joins import count_by_key, join_lookup
from deckwash.operators.missing import nan_to_null
from deckwash.operators.reshape import aggregate_rows
from deckwash.operators.scaling import population_stddev
from deckwash.workspace import stage


def audit_imputation(unfilled_df: DataFrame, imputer: MedianFill) -> DataFrame:
    """Report each group's non-null and missing counts, fill value, and stddev before and after.

    Rows with a null key are also reported; they match no group and therefore use the fallback.
    """
    value = column(imputer.feature)
    median = col("group_median")
    fill_value = coalesce(median, lit(imputer.fallback))
    return (
        join_lookup(nan_to_null(unfilled_df), imputer.medians, imputer.keys)
        .groupBy(*columns_named(imputer.keys))
        .agg(
            count(value).alias("known_values"),
            count_if(value.isNull()).alias("missing_values"),
            F.max(fill_value).alias("fill_value"),
            F.max(median).isNull().alias("uses_fallback"),
            population_stddev(value).alias("spread_before"),
            population_stddev(coalesce(value, fill_value)).alias("spread_after"),
        )
    )


def cross_validate_imputation(
    df: DataFrame, feature: str, keys: Sequence[str], fold: Column, folds: int
) -> DataFrame:
    """Compute the out-of-fold mean absolute error of group and overall median imputation.

    ``fold`` assigns each row a fold from 0 to ``folds - 1``. The input is scanned once to count
    rows per fold, group and value; all medians and errors are aggregates weighted by those counts.
    """
    observed_df = (
        nan_to_null(df).filter(column(feature).isNotNull()).withColumn("fold", fold)
    )
    counts_df = stage(count_by_key(observed_df, ["fold", *keys, feature], "_copies"))
    other_folds = expr(
        f"explode(array_remove(sequence(0L, {folds - 1}L), bigint(fold)))"
    )
    train_df = counts_df.withColumn("fold", other_folds)

    def fit_fold_medians(by: Sequence[str], strategy: str) -> DataFrame:
        medians_df = compute_group_medians(train_df, feature, by, weight="_copies")
        return medians_df.selectExpr(*map(quoted, by), f"group_median AS {strategy}")

    group_df, overall_df = run_concurrently(
        df.sparkSession,
        lambda: fit_fold_medians(["fold", *keys], "group_median"),
        lambda: fit_fold_medians(["fold"], "overall_median"),
    )
    predictions_df = join_lookup(
        join_lookup(counts_df, group_df, ["fold", *keys]), overall_df, ["fold"]
    )

    def build_row_spec(strategy: str) -> tuple:
        error = f"abs(coalesce({strategy}, overall_median) - {quoted(feature)})"
        return (
            strategy,
            expr("sum(_copies)"),
            expr(f"sum({error} * _copies) / sum(_copies)"),
        )

    schema = "fill_rule string, value_count bigint, mean_abs_error double"
    row_specs = [build_row_spec("group_median"), build_row_spec("overall_median")]
    report_df = aggregate_rows(predictions_df, schema, row_specs, by=["fold"])
    return report_df.select("fill_rule", "fold", "value_count", "mean_abs_error")
