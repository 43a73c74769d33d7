"""Chart data for box plots, histograms and class balance, independent of the plotting library.

The optional ``weight`` argument names a frequency weight column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, expr, greatest, least, lit, stack, when

from deckwash.functions import sql_text
from deckwash.functions.names import column, quoted
from deckwash.functions.numbers import count_rows, weighted_mean, round_statistic
from deckwash.operators.encoding import level_cells
from deckwash.operators.missing import nan_to_null
from deckwash.operators.outliers import STANDARD_IQR_MULTIPLIER, Quartiles
from deckwash.operators.quantiles import compute_quantiles
from deckwash.operators.reshape import aggregate_rows
from deckwash.operators.scaling import ScalingStats, fit_scaling_stats
from deckwash.workspace import create_local_table

HISTOGRAM_BINS = 25
BALANCE_SCHEMA = "label bigint, row_count bigint, target_rate double"

Range = tuple[float, float]


def target_rate(df: DataFrame, target: str) -> DataFrame:
    """Return one row with ``target_rate``, the rounded mean of the non-missing target values."""
    return nan_to_null(df).agg(
        round_statistic(avg(column(target))).alias("target_rate")
    )


def class_balance(
    df: DataFrame,
    target: str,
    labels: Sequence[int] = (0, 1),
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return the row count for each label (0 if absent) along with the overall target rate."""
    target_col = column(target)
    rate = round_statistic(weighted_mean(target_col, weight))
    row_specs = [
        (label, count_rows(target_col == label, weight), rate) for label in labels
    ]
    return aggregate_rows(nan_to_null(df), BALANCE_SCHEMA, row_specs)


def target_by_level(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """Return the row count, positive count (target = 1) and target mean per categorical level."""
    target_col = column(target)
    return (
        level_cells(df, categories, keep=[target])
        .groupBy("feature", "level_name")
        .agg(
            expr("count(1) AS row_count"),
            count_if(target_col == 1).alias("positive_count"),
            avg(target_col).alias("target_rate"),
        )
    )


def boxplot_stats(
    df: DataFrame, columns: Sequence[str], *, weight: str | None = None
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each column.

    Whiskers extend to the most extreme values within the standard IQR fence, but never end inside
    the box.
    """
    schema = """feature string, whisker_low double, q1 double, median double, q3 double,
        whisker_high double, flier_count bigint"""
    if not columns:
        return create_local_table(df.sparkSession, [], schema)
    quantile_rows = compute_quantiles(
        df, columns, [0.25, 0.5, 0.75], weight=weight
    ).collect()
    quartiles_by_feature = {row.feature: row.quantiles for row in quantile_rows}

    def build_row_spec(name: str) -> tuple[Any, ...]:
        q1, median, q3 = quartiles_by_feature.get(name, (None, None, None))
        is_outlier = (
            Quartiles(q1, q3).fence(STANDARD_IQR_MULTIPLIER).excludes(column(name))
        )
        inliers = when(~is_outlier, column(name))
        low = least(F.min(inliers), lit(q1))
        high = greatest(F.max(inliers), lit(q3))
        return name, low, q1, median, q3, high, count_rows(is_outlier, weight)

    return aggregate_rows(nan_to_null(df), schema, map(build_row_spec, columns))


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. A constant column
    uses its value +/- 0.5 as the range, and a column with no values produces no bins.
    """
    return (
        scaling_histograms(df, columns, bins).filter("stage = 'readable'").drop("stage")
    )


def scaling_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    *,
    weight: str | None = None,
    fitted: Mapping[str, ScalingStats] | None = None,
) -> DataFrame:
    """Compute histograms of the unscaled (``readable``) values and their ``processed`` z-scores.

    Scaling changes the bin edges but not bin membership, so rows are counted only once. Pass
    ``fitted`` to skip the scan that computes the scaling statistics.
    """
    stats = fit_scaling_stats(df, columns, weight) if fitted is None else fitted
    ranges = {name: stats[name].ends for name in columns if stats[name].ends}
    z_ranges = {
        name: (*map(stats[name].scaler.z_score, ranges[name]),) for name in ranges
    }
    counts = _bin_counts(df, ranges, bins, weight) if ranges else {}
    rows = [
        (stage, name, bin_number, *edges, counts.get((name, bin_number), 0))
        for stage, stage_ranges in (("readable", ranges), ("processed", z_ranges))
        for name in ranges
        for bin_number, edges in enumerate(
            pairwise(_bin_edges(stage_ranges[name], bins)), start=1
        )
    ]
    schema = """stage string, feature string, bin bigint, bin_low double, bin_high double,
        row_count bigint"""
    return create_local_table(df.sparkSession, rows, schema)


def _bin_edges(bounds: Range, bins: int) -> list[float]:
    low, high = bounds if bounds[0] < bounds[1] else (bounds[0] - 0.5, bounds[1] + 0.5)
    width = (high - low) / bins
    return [low + step * width for step in range(bins + 1)]


def _bin_number(name: str, bounds: Range, bins: int) -> Column:
    """Assign bins by binary search, since dividing by the width can misplace values on an edge."""
    edges = _bin_edges(bounds, bins)

    def build_search_sql(first: int, last: int) -> str:
        if first == last:
            return f"{first}L"
        mid = (first + last) // 2
        is_below = f"{quoted(name)} < {sql_text.double(edges[mid])}"
        return f"if({is_below}, {build_search_sql(first, mid)}, {build_search_sql(mid + 1, last)})"

    return expr(f"if({quoted(name)} IS NULL, NULL, {build_search_sql(1, bins)})")


def _bin_counts(
    df: DataFrame, ranges: Mapping[str, Range], bins: int, weight: str | None
) -> dict[tuple[str, int], int]:
    exprs = [
        c for name in ranges for c in (lit(name), _bin_number(name, ranges[name], bins))
    ]
    stacked = stack(lit(len(ranges)), *exprs).alias("feature", "bin")
    binned_df = nan_to_null(df).select(
        stacked, expr(f"{sql_text.weight(weight)} AS copies")
    )
    totals = binned_df.groupBy("feature", "bin").sum("copies").collect()
    return {(name, bin_number): row_count for name, bin_number, row_count in totals}
