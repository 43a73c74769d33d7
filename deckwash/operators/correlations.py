"""Pearson correlations between all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Each pass processes two blocks of this many columns, which bounds the matrix size per task.
COLUMNS_PER_BLOCK = 512

SIDE_FIELDS = ("mean", "squares", "low", "high")
PARTIAL_SCHEMA = (
    "ordinal_a long, ordinal_b long, n long, products double, "
    + ", ".join(f"{field}_{side} double" for field in SIDE_FIELDS for side in "ab")
)


def pairwise_correlations(df: DataFrame, values: Column, width: int) -> DataFrame:
    """Return ``row_count`` and ``correlation`` per pair ``ordinal_a`` < ``ordinal_b`` (1-based).

    ``values`` is an array column of ``width`` numbers, where null and NaN count as missing. The
    correlation is null if a pair has no complete rows or either column is constant over them.
    """
    values_df = df.select(values.cast("array<double>").alias("cells"))
    # Add an all-null row so empty input still yields every pair. It does not affect the counts.
    dummy_df = df.sparkSession.range(0, 1, numPartitions=1)
    values_df = values_df.union(
        dummy_df.selectExpr(f"array_repeat(double(NULL), {width})")
    )
    blocks = np.split(
        np.arange(width), range(COLUMNS_PER_BLOCK, width, COLUMNS_PER_BLOCK)
    )
    partial_dfs = (
        values_df.mapInArrow(
            partial(_summarise_partition, width, *block_pair), PARTIAL_SCHEMA
        )
        for block_pair in combinations_with_replacement(blocks, 2)
    )
    return _merge_partitions(reduce(DataFrame.union, partial_dfs))


@dataclass(frozen=True)
class _Moments:
    """Pairwise moments with centered sums. Entry [a, b] describes column a where b is present."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> _Moments:
        """Compute the moments of rows that share the same missing-value pattern."""
        has_both = np.outer(~np.isnan(rows[0]), ~np.isnan(rows[0]))
        mean = rows.mean(axis=0)
        products = (rows - mean).T @ (rows - mean)
        return cls(
            len(rows) * has_both,
            np.where(has_both, products, 0),
            np.where(has_both, mean[:, None], 0),
            np.where(has_both, products.diagonal()[:, None], 0),
            np.where(has_both, rows.min(axis=0)[:, None], np.inf),
            np.where(has_both, rows.max(axis=0)[:, None], -np.inf),
        )

    def merge(self, other: _Moments) -> _Moments:
        """Combine two sets of moments, correcting for the difference between their means."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return _Moments(
            n,
            self.products + other.products + self.n * other_weight * delta * delta.T,
            self.mean + other_weight * delta,
            self.squares + other.squares + self.n * other_weight * delta * delta,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _summarise_partition(
    width: int, left: np.ndarray, right: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns, acc = np.union1d(left, right), None
    for batch in filter(len, batches):
        flat_values = batch["cells"].flatten().to_numpy(zero_copy_only=False)
        rows = flat_values.reshape(-1, width).take(columns, axis=1)
        nan_masks = np.packbits(np.isnan(rows), axis=1)
        order = np.lexsort(nan_masks.T)
        boundaries = (
            np.flatnonzero((nan_masks[order[1:]] != nan_masks[order[:-1]]).any(axis=1))
            + 1
        )
        for moments in map(_Moments.of, np.split(rows[order], boundaries)):
            acc = moments if acc is None else acc.merge(moments)
    if acc is not None:
        a, b = np.nonzero(
            np.triu(np.outer(np.isin(columns, left), np.isin(columns, right)), 1)
        )
        pair_stats = {"ordinal_a": columns[a] + 1, "ordinal_b": columns[b] + 1}
        pair_stats |= {"n": acc.n[a, b], "products": acc.products[a, b]}
        for field in SIDE_FIELDS:
            matrix = getattr(acc, field)
            pair_stats |= {f"{field}_a": matrix[a, b], f"{field}_b": matrix[b, a]}
        yield pa.record_batch(pair_stats)


def _merge_partitions(partials_df: DataFrame) -> DataFrame:
    """Merge each pair's per-partition moments, as in `_Moments.merge`, into a correlation."""
    window = "OVER (PARTITION BY ordinal_a, ordinal_b)"
    mean_deltas = (
        f"mean_{side} - try_divide(sum(n * mean_{side}) {window}, sum(n) {window}) AS gap_{side}"
        for side in "ab"
    )
    pearson_sql = """try_divide(sum(products + n * gap_a * gap_b),
        sqrt(sum(squares_a + n * gap_a * gap_a)) * sqrt(sum(squares_b + n * gap_b * gap_b)))"""
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return (
        partials_df.selectExpr("*", *mean_deltas)
        .groupBy("ordinal_a", "ordinal_b")
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"if({both_vary}, {pearson_sql}, NULL) AS r"),
        )
        .withColumn("correlation", expr("if(abs(r) > 1, signum(r), r)"))
        .drop("r")
    )
