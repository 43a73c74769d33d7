"""Missing-value imputation by group median, overall median or mode.

Fitting and filling are separate steps, so values fitted on one table can be applied to another.
Existing values are never changed, and nulls remain if no fill value is available. The optional
``weight`` argument names a frequency weight column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from deckwash.concurrency import map_concurrently
from deckwash.functions import sql_text
from deckwash.functions.missing import all_present, fill_constant
from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.joins import join_lookup
from deckwash.operators.missing import nan_to_null
from deckwash.operators.quantiles import compute_quantiles
from deckwash.workspace import is_small

MEDIAN = [0.5]

# Maximum number of group medians to inline in the query plan as literals.
MAX_INLINE_GROUPS = 64


@dataclass(frozen=True)
class MedianFill:
    """Fitted medians of ``feature`` grouped by ``keys``, with a fallback for unmatched rows.

    ``medians`` holds the keys and ``group_median`` for groups with at least one non-null value.
    """

    feature: str
    keys: tuple[str, ...]
    medians: DataFrame
    fallback: float | None

    def apply(self, df: DataFrame, source_column: str | None = None) -> DataFrame:
        """Impute the feature. ``source_column`` labels each row given, group, overall or none."""
        df = nan_to_null(df)
        value = column(self.feature)
        median = col("group_median")
        if not self.keys:
            joined_df = df.withColumn("group_median", expr("double(NULL)"))
        elif self._as_map and set(self.medians.dtypes[:-1]) <= set(df.dtypes):
            joined_df = df.withColumn("group_median", expr(self._as_map))
        elif is_small(self.medians):
            joined_df = join_lookup(df, self.medians, self.keys)
        else:
            # The join may require a shuffle, so join only the rows that need imputation.
            nulls_df = join_lookup(df.filter(value.isNull()), self.medians, self.keys)
            joined_df = nulls_df.unionByName(
                df.filter(value.isNotNull()), allowMissingColumns=True
            )
        updates = {self.feature: coalesce(value, median, lit(self.fallback))}
        if source_column:
            updates[source_column] = (
                when(value.isNotNull(), "given")
                .when(median.isNotNull(), "group")
                .otherwise("none" if self.fallback is None else "overall")
            )
        return joined_df.withColumns(updates).drop("group_median")

    @cached_property
    def _as_map(self) -> str | None:
        """Map lookup SQL that avoids a join, if there are few groups and string or integer keys."""
        dtypes = [dtype for _, dtype in self.medians.dtypes[:-1]]
        if not (is_small(self.medians) and set(dtypes) <= {"string", "int", "bigint"}):
            return None
        groups = self.medians.head(MAX_INLINE_GROUPS + 1)
        if not 0 < len(groups) <= MAX_INLINE_GROUPS:
            return None

        def to_struct(fields: Iterable[str]) -> str:
            return f"struct({', '.join(f'{field} AS key{i}' for i, field in enumerate(fields))})"

        def to_literal(value: object, dtype: str) -> str:
            return (
                sql_text.string(value) if dtype == "string" else f"{dtype}({value:d})"
            )

        entries = (
            f"{to_struct(map(to_literal, key_values, dtypes))}, {sql_text.double(median)}"
            for *key_values, median in groups
        )
        return f"try_element_at(map({', '.join(entries)}), {to_struct(map(quoted, self.keys))})"


def fit_median_fill(
    df: DataFrame,
    feature: str,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    gaps_only: bool = False,
) -> MedianFill:
    """Fit exact group medians, using the overall median after group imputation as the fallback.

    ``gaps_only`` skips groups with no missing values. Use it for high-cardinality keys when the
    result will be applied to ``df`` itself.
    """
    medians_df = compute_group_medians(
        df, feature, keys, weight=weight, gaps_only=gaps_only
    )
    overall_row = compute_medians_after_fill(
        df, feature, medians_df, weight=weight
    ).first()
    fallback = overall_row.overall_median if overall_row else None
    return MedianFill(feature, tuple(keys), medians_df.drop("missing_count"), fallback)


def compute_group_medians(
    df: DataFrame,
    feature: str,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    gaps_only: bool = False,
) -> DataFrame:
    """Return ``group_median`` and ``missing_count`` for each group with a non-null value."""
    predicate = (
        "value_count > 0 AND missing_count > 0" if gaps_only else "value_count > 0"
    )
    result_df = compute_quantiles(
        df, [feature], MEDIAN, keys, weight=weight, having=expr(predicate)
    )
    return result_df.selectExpr(
        *map(quoted, keys), "quantiles[0] AS group_median", "missing_count"
    )


def compute_medians_after_fill(
    df: DataFrame,
    feature: str,
    medians_df: DataFrame,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
) -> DataFrame:
    """Compute the ``overall_median`` the column would have after imputing from ``medians_df``.

    The imputed column equals the observed values plus each group's median weighted by its missing
    count, so neither the imputation itself nor a join is needed.
    """
    observed_df = df.selectExpr(
        *map(quoted, by), sql_text.number(feature), sql_text.weight(weight)
    )
    imputed_df = medians_df.selectExpr(
        *map(quoted, by), "group_median", "missing_count"
    )
    values_df = observed_df.union(imputed_df).toDF(*by, "_value", "_copies")
    result_df = compute_quantiles(values_df, ["_value"], MEDIAN, by, weight="_copies")
    return result_df.selectExpr(*map(quoted, by), "quantiles[0] AS overall_median")


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    medians = {
        row.feature: row.quantiles[0]
        for row in compute_quantiles(df, columns, MEDIAN).collect()
    }
    return {name: medians.get(name) for name in columns}


def compute_modes(
    df: DataFrame, feature: str, by: Sequence[str] = (), *, weight: str | None = None
) -> DataFrame:
    """Return the most frequent value as ``mode``, optionally per group. Ties use the smallest.

    Values are counted in a shuffle, because Spark's ``mode`` keeps them all in one task's memory.
    """
    return (
        nan_to_null(df)
        .filter(all_present([*by, feature]))
        .groupBy(*columns_named([*by, feature]))
        .agg(expr(f"sum({sql_text.weight(weight)}) AS _rows"))
        .groupBy(*columns_named(by))
        .agg(expr(f"min(struct(-_rows, {quoted(feature)} AS value)).value AS mode"))
    )


def fit_modes(
    df: DataFrame, columns: Sequence[str], *, weight: str | None = None
) -> dict[str, Any]:
    """Return the mode of each column, or None for a column with no values."""

    def fit_mode(name: str) -> Any:
        return compute_modes(df, name, weight=weight).first().mode

    return dict(
        zip(columns, map_concurrently(df.sparkSession, fit_mode, columns), strict=True)
    )


def fill_values(
    df: DataFrame, values: Mapping[str, Any], count_column: str | None = None
) -> DataFrame:
    """Fill missing values with per-column constants. ``count_column`` counts the fills per row."""
    fills = {name: value for name, value in values.items() if value is not None}
    updates = {
        name: fill_constant(column(name), value) for name, value in fills.items()
    }
    if count_column:
        null_flags = [f"bigint({quoted(name)} IS NULL)" for name in fills]
        updates[count_column] = expr(sql_text.total(null_flags))
    return nan_to_null(df).withColumns(updates)
