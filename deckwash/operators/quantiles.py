"""Exact quantiles for columns and groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, so it is used only for
tables known to be small. Other tables use histogram refinement, which avoids shuffling the values.
Each pass counts values into ordered buckets with map-side aggregation, then uses cumulative counts
to find the buckets containing the target ranks. A rank is resolved once it is the first or last in
its bucket, or the bucket has a single distinct value. Otherwise the next pass splits only those
buckets.

The initial buckets are logarithmic, so the value range need not be known, and each spans fewer than
2**44 doubles. Each later pass divides that span by 2**16. Columns such as ages resolve in one pass,
prices in two, and no column needs more than four.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from deckwash.functions import sql_text
from deckwash.functions.missing import all_present
from deckwash.functions.names import numbered_names, quoted
from deckwash.operators.joins import join_lookup
from deckwash.workspace import is_small, pin, pin_report

BUCKETS_PER_LOG_UNIT = 1024
SPLIT_FACTOR = 65_536
MAX_PASSES = 4


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Compute quantiles, interpolating at 0-based position ``(n - 1) * p`` of the sorted values.

    Returns the ``by`` columns, ``feature``, ``value_count``, ``missing_count`` and ``quantiles``,
    an array in the order of ``probabilities`` that contains nulls if there are no values. Null and
    NaN values are ignored, and rows with a null key are excluded. ``weight`` names a frequency
    weight column. ``having`` is a predicate on the two counts, used to skip the computation for
    groups that are not needed.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Probabilities lie from 0 to 1, unlike {list(probabilities)}."
        )
    keys = numbered_names("key", len(by))
    series = [*keys, "feature"]
    values = _unpivot_values(df, columns, by, weight).toDF(*series, "value", "weight")
    quantile_fn = _quantiles_by_percentile if is_small(df) else _quantiles_by_histogram
    quantiles_df = quantile_fn(
        values, series, probabilities, lit(True) if having is None else having
    )
    result_cols = ["value_count", "missing_count", "quantiles"]
    feature = get(lit(list(columns)), "feature")
    return quantiles_df.select(*keys, feature, *result_cols).toDF(
        *by, "feature", *result_cols
    )


def _quantiles_by_percentile(
    values: DataFrame,
    series: Sequence[str],
    probabilities: Sequence[float],
    having: Column,
) -> DataFrame:
    """For a table that is known to be small, ``percentile`` is safe and quicker."""
    probabilities_sql = f"array({', '.join(map(sql_text.double, probabilities))})"
    null_array_sql = f"array_repeat(double(NULL), {len(probabilities)})"
    agg_exprs = (
        "sum(if(value IS NULL, 0, weight)) AS value_count",
        "sum(if(value IS NULL, weight, 0)) AS missing_count",
        f"coalesce(percentile(value, {probabilities_sql}, weight), {null_array_sql}) AS quantiles",
    )
    return pin_report(
        values.coalesce(1).groupBy(*series).agg(*map(expr, agg_exprs)).filter(having)
    )


def _quantiles_by_histogram(
    values: DataFrame,
    series: Sequence[str],
    probabilities: Sequence[float],
    having: Column,
) -> DataFrame:
    buckets = _build_coarse_buckets(values, series).filter(having)
    # Without group keys, the result has only one row per column.
    materialize = pin if len(series) > 1 else pin_report
    passes = [materialize(_locate_ranks(buckets, series, probabilities))]
    while not (unresolved_df := passes[-1].filter("NOT settled")).isEmpty():
        if len(passes) == MAX_PASSES:
            raise RuntimeError("The table changed between passes. Store it first.")
        refined_df = _locate_ranks(
            _split_buckets(values, unresolved_df, series), series, probabilities
        )
        passes.append(materialize(refined_df))
    return reduce(DataFrame.union, passes).filter("settled")


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot to one row per cell, with the group keys, column position, value and row weight."""
    values_sql = ", ".join(map(sql_text.number, columns))
    weight_sql = sql_text.weight(weight)
    return df.filter(all_present(by) & expr(f"{weight_sql} > 0")).selectExpr(
        *map(quoted, by), f"posexplode(array({values_sql}))", weight_sql
    )


def _bucket_aggregates() -> list[Column]:
    return [
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight) AS n"),
    ]


def _build_coarse_buckets(values: DataFrame, series: Sequence[str]) -> DataFrame:
    """Build the initial log-scale histogram. Zeros and missing values each get their own bucket."""
    bucket_keys = [
        expr("signum(value)"),
        expr(f"rint(ln(abs(value)) * {BUCKETS_PER_LOG_UNIT})"),
    ]
    window_prefix = f"PARTITION BY {', '.join(series)} ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING"
    value_count_sql = "sum(if(low IS NULL, 0, n))"
    missing_count_sql = "sum(if(low IS NULL, n, 0))"
    return (
        values.groupBy(*series, *bucket_keys)
        .agg(*_bucket_aggregates())
        .selectExpr(
            "*",
            f"{value_count_sql} OVER ({window_prefix} AND CURRENT ROW) - n AS first_rank",
            f"{value_count_sql} OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS value_count",
            f"{missing_count_sql} OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS missing_count",
        )
    )


def _split_buckets(
    values: DataFrame, unresolved_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Build a finer histogram of the values in the buckets selected by the previous pass."""
    candidates = join_lookup(values, unresolved_df.drop("quantiles", "settled"), series)
    bucket = expr(
        f"floor((value - lowest) / nullif(highest - lowest, 0) * {SPLIT_FACTOR})"
    )
    window_sql = f"PARTITION BY {', '.join(series)}, skipped ORDER BY low"
    return (
        candidates.selectExpr("*", "inline(buckets) AS (skipped, lowest, highest)")
        .filter("value BETWEEN lowest AND highest")
        .groupBy(*series, "value_count", "missing_count", "skipped", bucket)
        .agg(*_bucket_aggregates())
        .repartition(*series)
        .selectExpr("*", f"skipped + sum(n) OVER ({window_sql}) - n AS first_rank")
    )


def _locate_ranks(
    buckets: DataFrame, series: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the buckets containing a target rank and the resolved quantiles for each series.

    Each quantile needs at most two buckets.
    """
    positions = [f"((value_count - 1) * {sql_text.double(p)})" for p in probabilities]
    has_target_rank = " OR ".join(
        f"({pos} > first_rank - 1 AND {pos} < first_rank + n)" for pos in positions
    )
    return (
        buckets.filter(f"value_count = 0 OR (low IS NOT NULL AND ({has_target_rank}))")
        .groupBy(*series, "value_count", "missing_count")
        .agg(
            expr("collect_list(struct(first_rank, low, high)) AS buckets"),
            expr(f"array({', '.join(map(_interpolate_sql, positions))}) AS quantiles"),
        )
        .selectExpr(
            "*", "value_count = 0 OR forall(quantiles, q -> q IS NOT NULL) AS settled"
        )
    )


def _interpolate_sql(position: str) -> str:
    """Build a SQL aggregate that interpolates the value at a fractional rank.

    The aggregate is null while either adjacent rank is unresolved.
    """
    lower = _value_at_rank_sql(f"floor({position})")
    upper = _value_at_rank_sql(f"ceil({position})")
    fraction = f"({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _value_at_rank_sql(rank: str) -> str:
    return f"""max(CASE
        WHEN {rank} = first_rank THEN low
        WHEN {rank} = first_rank + n - 1 THEN high
        WHEN {rank} > first_rank AND {rank} < first_rank + n AND low = high THEN low
    END)"""
