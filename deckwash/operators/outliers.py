"""Interquartile range (IQR) outlier detection, with fences at ``q1 - k * iqr`` and ``q3 + k * iqr``.

Only values strictly outside the unrounded fences are outliers. Missing values are never outliers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, concat_ws, count_if, isnan, lit, when

from deckwash.functions.names import column
from deckwash.functions.numbers import count_rows
from deckwash.operators.missing import nan_to_null
from deckwash.operators.quantiles import compute_quantiles
from deckwash.operators.reshape import aggregate_rows

# The multiplier k for the standard rule and for the rule that flags only extreme values.
STANDARD_IQR_MULTIPLIER = 1.5
EXTREME_IQR_MULTIPLIER = 3.0
IQR_MULTIPLIERS = (STANDARD_IQR_MULTIPLIER, EXTREME_IQR_MULTIPLIER)

QUARTILES = [0.25, 0.75]


@dataclass(frozen=True)
class Fence:
    """Outlier bounds, given as numbers, columns of per-group bounds, or None if unbounded."""

    lower: float | Column | None = None
    upper: float | Column | None = None

    def excludes(self, value: Column) -> Column:
        """Return whether the value is an outlier. The result is never null."""
        out_of_bounds = (value < self.lower) | ((value > self.upper) & ~isnan(value))
        return out_of_bounds.eqNullSafe(True)


@dataclass(frozen=True)
class Quartiles:
    """A column's first and third quartiles; both None if it has no values."""

    q1: float | Column | None = None
    q3: float | Column | None = None

    def fence(self, multiplier: float | None) -> Fence:
        """Return the fence for ``multiplier``, unbounded if it or the quartiles are None."""
        if multiplier is None or self.q1 is None:
            return Fence()
        margin = (self.q3 - self.q1) * multiplier
        return Fence(self.q1 - margin, self.q3 + margin)


def fit_quartiles(
    df: DataFrame, columns: Sequence[str], *, weight: str | None = None
) -> dict[str, Quartiles]:
    """Compute exact quartiles for each column. See ``compute_quantiles`` for ``weight``."""
    rows = (
        compute_quantiles(df, columns, QUARTILES, weight=weight).collect()
        if columns
        else []
    )
    quartiles = {row.feature: Quartiles(*row.quantiles) for row in rows}
    return {name: quartiles.get(name, Quartiles()) for name in columns}


def compute_fences(
    quartiles: Mapping[str, Quartiles], multiplier: float | None
) -> dict[str, Fence]:
    """Compute each column's fence for the given IQR multiplier."""
    return {
        name: col_quartiles.fence(multiplier)
        for name, col_quartiles in quartiles.items()
    }


def is_outlier(fences: Mapping[str, Fence]) -> Column:
    """Return a predicate matching rows with an outlier in any of the columns in ``fences``."""
    return reduce(or_, _outlier_flags(fences).values(), lit(False))


def outlier_reason(fences: Mapping[str, Fence]) -> Column:
    """Return the comma-separated names of a row's outlier columns, or an empty string if none."""
    return concat_ws(
        ", ", *(when(flag, name) for name, flag in _outlier_flags(fences).items())
    )


def flag_outliers(
    df: DataFrame, fences: Mapping[str, Fence], suffix: str = "outlier"
) -> DataFrame:
    """Add a ``<column>_<suffix>`` flag for each column in ``fences``, plus ``any_<suffix>``."""
    flags = {f"{name}_{suffix}": flag for name, flag in _outlier_flags(fences).items()}
    return df.withColumns({**flags, f"any_{suffix}": is_outlier(fences)})


def drop_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Drop rows that contain an outlier."""
    return df.filter(~is_outlier(fences))


def audit_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Return the rows ``drop_outliers`` drops, with their outlier columns in ``outlier_reason``."""
    return df.filter(is_outlier(fences)).withColumn(
        "outlier_reason", outlier_reason(fences)
    )


def outlier_summary(
    df: DataFrame,
    quartiles: Mapping[str, Quartiles],
    multipliers: Sequence[float] = IQR_MULTIPLIERS,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Report the quartiles, fences and outlier count for each multiplier and column."""
    schema = """feature string, iqr_multiplier double, value_count bigint, q1 double, q3 double,
        lower_bound double, upper_bound double, outlier_rows bigint"""

    def build_row(name: str, multiplier: float) -> tuple:
        value = column(name)
        col_quartiles = quartiles[name]
        fence = col_quartiles.fence(multiplier)
        bounds = (col_quartiles.q1, col_quartiles.q3, fence.lower, fence.upper)
        value_count = count_rows(value.isNotNull(), weight)
        return (
            name,
            multiplier,
            value_count,
            *bounds,
            count_rows(fence.excludes(value), weight),
        )

    rows = [
        build_row(name, multiplier) for multiplier in multipliers for name in quartiles
    ]
    return aggregate_rows(nan_to_null(df), schema, rows)


def compute_removal_impact(
    df: DataFrame,
    quartiles: Mapping[str, Quartiles],
    target: str,
    multipliers: Sequence[float] = IQR_MULTIPLIERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report the count and target mean of removed and kept rows per multiplier (and segment)."""
    schema = """iqr_multiplier double, rows_removed bigint, rows_kept bigint,
        rate_removed double, rate_kept double"""

    def build_row(multiplier: float) -> tuple:
        is_removed = is_outlier(compute_fences(quartiles, multiplier))
        predicates = (is_removed, ~is_removed)
        rates = [avg(when(predicate, column(target))) for predicate in predicates]
        return multiplier, *map(count_if, predicates), *rates

    return aggregate_rows(nan_to_null(df), schema, map(build_row, multipliers), by)


def _outlier_flags(fences: Mapping[str, Fence]) -> dict[str, Column]:
    return {name: fence.excludes(column(name)) for name, fence in fences.items()}
