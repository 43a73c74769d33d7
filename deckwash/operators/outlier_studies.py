"""Outlier rule diagnostics: per-group versus overall fences, and iterative trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from deckwash.concurrency import run_concurrently
from deckwash.functions.missing import all_present
from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.joins import join_lookup
from deckwash.operators.missing import nan_to_null
from deckwash.operators.outliers import (
    EXTREME_IQR_MULTIPLIER,
    QUARTILES,
    Fence,
    Quartiles,
    drop_outliers,
    fit_quartiles,
)
from deckwash.operators.quantiles import compute_quantiles
from deckwash.operators.reshape import select_columns
from deckwash.workspace import create_local_table, stage


def compute_group_fences(
    df: DataFrame,
    feature: str,
    keys: Sequence[str],
    multiplier: float = EXTREME_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute each group's fence and count outliers under that fence, the overall fence and both.

    Groups whose values are all missing are omitted.
    """
    per_group, overall = run_concurrently(
        df.sparkSession,
        lambda: compute_quantiles(df, [feature], QUARTILES, keys),
        lambda: fit_quartiles(df, [feature])[feature],
    )
    quartiles = per_group.selectExpr(
        *map(quoted, keys), "quantiles[0] AS q1", "quantiles[1] AS q3"
    )
    group_fence = Quartiles(col("q1"), col("q3")).fence(multiplier)
    is_group_outlier = group_fence.excludes(column(feature))
    is_overall_outlier = overall.fence(multiplier).excludes(column(feature))
    return (
        join_lookup(
            nan_to_null(df).filter(all_present([*keys, feature])), quartiles, keys
        )
        .groupBy(*columns_named(keys), "q1", "q3")
        .agg(
            group_fence.lower.alias("lower_bound"),
            group_fence.upper.alias("upper_bound"),
            expr("count(1) AS value_count"),
            count_if(is_group_outlier).alias("group_outliers"),
            count_if(is_overall_outlier).alias("overall_outliers"),
            count_if(is_group_outlier & is_overall_outlier).alias("both_outliers"),
        )
    )


@dataclass(frozen=True)
class TrimResult:
    """The rows remaining after iterative trimming, and one ``history`` row per iteration."""

    kept: DataFrame
    history: DataFrame


def trim_until_stable(
    df: DataFrame, columns: Sequence[str], multiplier: float = EXTREME_IQR_MULTIPLIER
) -> TrimResult:
    """Iteratively remove outliers and refit the fences until no outliers remain.

    The remaining rows are always those within the tightest fences so far. Each iteration is
    therefore a single filter on a staged copy of ``columns``, and the query plan does not grow.
    The fit also returns the row count and each column's min and max, which show whether any
    outliers remain.
    """
    staged_df = stage(select_columns(df, columns))
    tightest_fences = {name: Fence() for name in columns}
    row_counts, fence_history = [], []
    converged = False
    while not converged:
        remaining_df = drop_outliers(staged_df, tightest_fences)
        stats = compute_quantiles(remaining_df, columns, [0, *QUARTILES, 1]).collect()
        fences = {name: Fence() for name in columns}
        converged = True
        for row in stats:
            min_value, q1, q3, max_value = row.quantiles
            fence = fences[row.feature] = Quartiles(q1, q3).fence(multiplier)
            if row.value_count and (min_value < fence.lower or max_value > fence.upper):
                tightest_fences[row.feature] = _intersect_fences(
                    tightest_fences[row.feature], fence
                )
                converged = False
        row_counts.append(stats[0].value_count + stats[0].missing_count if stats else 0)
        fence_history.append(fences)
    return TrimResult(
        drop_outliers(df, tightest_fences),
        _build_trim_history(df, row_counts, fence_history),
    )


def _intersect_fences(old: Fence, new: Fence) -> Fence:
    if old.lower is None:
        return new
    return Fence(max(old.lower, new.lower), min(old.upper, new.upper))


def _build_trim_history(
    df: DataFrame,
    row_counts: Sequence[int],
    fence_history: Sequence[Mapping[str, Fence]],
) -> DataFrame:
    removed_counts = [before - after for before, after in pairwise(row_counts)] + [0]
    rows = [
        (index + 1, row_counts[index], removed_counts[index])
        + tuple(
            bound for fence in fences.values() for bound in (fence.lower, fence.upper)
        )
        for index, fences in enumerate(fence_history)
    ]
    bound_fields = [
        quoted(f"{name}_{bound}") + " double"
        for name in fence_history[0]
        for bound in ("lower", "upper")
    ]
    schema = ", ".join(
        ["round_no bigint", "rows_in bigint", "rows_removed bigint", *bound_fields]
    )
    return create_local_table(df.sparkSession, rows, schema)
