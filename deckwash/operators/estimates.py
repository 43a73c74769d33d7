"""Single-pass approximate statistics for profiling very large tables.

Each estimate uses a bounded-size sketch per task, so raw values are never shuffled. Row counts and
missing-value counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    when,
)

from deckwash.functions import sql_text
from deckwash.functions.missing import all_present
from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.missing import nan_to_null
from deckwash.operators.outliers import QUARTILES, Quartiles
from deckwash.operators.reshape import aggregate_rows

# Approximate quantiles have a rank error of at most n / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# A stored KLL sketch of this size has a rank error of about 0.3 percent.
QUANTILE_SKETCH_SIZE = 1_000
# Estimated group sizes are off by at most 3.5 * n / MAX_TRACKED_KEYS.
MAX_TRACKED_KEYS = 10_000
# Partial sketches are merged in a single task, so on huge tables each task reads several splits.
MAX_SKETCHING_TASKS = 20_000


def estimate_quality(df: DataFrame) -> DataFrame:
    """Return exact row and missing counts and an approximate distinct count for each column."""
    row_count = expr("count(1)")

    def build_row_spec(name: str) -> tuple:
        non_null_count = count(column(name))
        distinct_count = least(
            hll_sketch_estimate(_distinct_sketch(name)), non_null_count
        )
        return name, row_count, row_count - non_null_count, distinct_count

    schema = "column_name string, row_count bigint, missing_count bigint, unique_estimate bigint"
    return aggregate_rows(
        _prepare_sketch_input(df), schema, map(build_row_spec, df.columns)
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Approximate ``outliers.fit_quartiles``, always in a single pass."""
    aggs = [
        percentile_approx(_numeric_column(name), QUARTILES, RANK_ACCURACY)
        for name in columns
    ]
    row = _prepare_sketch_input(df).agg(*aggs).first()
    return {
        name: Quartiles(*pair or ()) for name, pair in zip(columns, row, strict=True)
    }


def estimate_group_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return exact counts and an approximate median per group and column with non-null values."""

    def build_row_spec(name: str) -> tuple:
        value = _numeric_column(name)
        median = percentile_approx(value, 0.5, RANK_ACCURACY)
        return name, count(value), count_if(value.isNull()), median

    schema = "feature string, value_count bigint, missing_count bigint, median_estimate double"
    keyed_df = _prepare_sketch_input(df).filter(all_present(keys))
    return aggregate_rows(keyed_df, schema, map(build_row_spec, columns), keys).filter(
        "value_count > 0"
    )


def estimate_large_groups(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find all hot keys with at least ``share`` of non-null-key rows, and none below half that."""
    top_k = ceil(2 / share)
    capacity = max(MAX_TRACKED_KEYS, 10 * top_k)
    return (
        _prepare_sketch_input(df)
        .filter(all_present([key]))
        .selectExpr(
            f"approx_top_k({quoted(key)}, {top_k}, {capacity}) AS top",
            "count(1) AS total",
        )
        .selectExpr("inline(top)", "total")
        .filter(col("count") >= col("total") * (0.75 * share))
        .toDF(key, "row_estimate", "total_rows")
    )


def sketch_profiles(
    df: DataFrame,
    by: Sequence[str],
    distinct_columns: Mapping[str, str],
    numeric_columns: Sequence[str],
) -> DataFrame:
    """Build one compact row of sketches per group, to store and combine with ``merge_profiles``.

    ``distinct_columns`` maps labels to the columns that get a distinct-count sketch.
    ``numeric_columns`` lists the columns that get a quantile sketch.
    """
    aggs = [expr("count(1) AS row_count")]
    aggs += [
        _distinct_sketch(name).alias(f"{label}_values")
        for label, name in distinct_columns.items()
    ]
    for name in numeric_columns:
        sketch = kll_sketch_agg_double(_numeric_column(name), QUANTILE_SKETCH_SIZE)
        aggs += [
            count(_numeric_column(name)).alias(f"{name}_count"),
            sketch.alias(f"{name}_ranks"),
        ]
    return _prepare_sketch_input(df).groupBy(*columns_named(by)).agg(*aggs)


def merge_profiles(
    profiles_df: DataFrame,
    by: Sequence[str],
    distinct_labels: Sequence[str],
    numeric_columns: Sequence[str],
) -> DataFrame:
    """Roll up stored profiles to coarser groups without double-counting distinct values."""

    def sum_or_zero(name: str) -> Column:
        return expr(f"coalesce(sum({quoted(name)}), 0)")

    count_columns = ["row_count", *(f"{name}_count" for name in numeric_columns)]
    aggs = [sum_or_zero(name).alias(name) for name in count_columns]
    for label in distinct_labels:
        estimate = hll_sketch_estimate(hll_union_agg(column(f"{label}_values")))
        aggs.append(estimate.alias(f"{label}_estimate"))
    for name in numeric_columns:
        sketch = kll_merge_agg_double(column(f"{name}_ranks"), QUANTILE_SKETCH_SIZE)
        for label, probability in zip(("q1", "q3"), QUARTILES, strict=True):
            quartile = kll_sketch_get_quantile_double(sketch, lit(probability))
            aggs.append(
                when(sum_or_zero(f"{name}_count") > 0, quartile).alias(
                    f"{name}_{label}"
                )
            )
    return profiles_df.groupBy(*columns_named(by)).agg(*aggs)


def _prepare_sketch_input(df: DataFrame) -> DataFrame:
    return nan_to_null(df).coalesce(MAX_SKETCHING_TASKS)


def _numeric_column(name: str) -> Column:
    return expr(sql_text.number(name))


def _distinct_sketch(name: str) -> Column:
    """Build an HLL sketch, hashing values first as it rejects doubles and skips empty strings."""
    hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
    return expr(f"hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS})")
