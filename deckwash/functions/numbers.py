"""Arithmetic feature expressions, plus rounding and number formatting for reports."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bround,
    coalesce,
    concat,
    count_if,
    format_string,
    length,
    lit,
    overlay,
    printf,
    repeat,
    rpad,
    sequence,
    substring_index,
    translate,
    try_add,
    try_divide,
    when,
)

from deckwash.functions.names import column

# Decimal places used in reports, with half-even rounding.
PERCENT_PLACES = 2
STATISTIC_PLACES = 4

MAX_DOUBLE_DIGITS = 17


def row_sum(*terms: Column, plus: int = 0) -> Column:
    """Sum the terms and a constant, returning null if any term is null or the sum overflows."""
    return reduce(try_add, [*terms, lit(plus)])


def equals_flag(value: Column, expected: Any) -> Column:
    """Return 1 if the value equals ``expected``, otherwise 0. The comparison is null-safe."""
    return value.eqNullSafe(expected).cast("bigint")


def per_member_share(total: Column, group_size: Column) -> Column:
    """Divide a group's total by its size, returning null if either is null or the size is 0."""
    return try_divide(total, group_size)


def count_rows(condition: Column, weight: str | None = None) -> Column:
    """Count the rows matching ``condition``, optionally weighted by the ``weight`` column."""
    if weight is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, column(weight))), lit(0))


def weighted_mean(value: Column, weight: str | None = None) -> Column:
    """Average the non-null values, optionally weighted by the ``weight`` column."""
    if weight is None:
        return avg(value)
    weighted_sum = F.sum(value.cast("double") * column(weight))
    return try_divide(weighted_sum, count_rows(value.isNotNull(), weight))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return bround(try_divide(part * 100, total), PERCENT_PLACES)


def round_statistic(statistic: Column) -> Column:
    """Round a statistic, such as a rate or outlier bound, to report precision."""
    return bround(statistic, STATISTIC_PLACES)


def format_plain_decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip string with no exponent and at least one decimal.

    A cast would format ten million as ``1.0E7`` and sometimes adds unnecessary digits. This tries
    each precision in turn, so use it for report values rather than full tables.
    """
    magnitude = F.abs(value)
    sign = when(value.cast("string").startswith("-"), "-").otherwise("")

    def increase_precision(scientific: Column, precision: Column) -> Column:
        candidate = printf(format_string("%%.%de", precision), magnitude)
        return when(scientific.try_cast("double") == magnitude, scientific).otherwise(
            candidate
        )

    precisions = sequence(lit(0), lit(MAX_DOUBLE_DIGITS - 1))
    digits = aggregate(
        precisions, lit(""), increase_precision, _expand_scientific_notation
    )
    return when(magnitude < float("inf"), concat(sign, digits)).otherwise(
        value.cast("string")
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert to plain decimal notation: ``1.25e+02`` to ``125.0``, ``1.25e-02`` to ``0.0125``."""
    digits = translate(substring_index(scientific, "e", 1), ".", "")
    point_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    return (
        when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(
            point_pos >= length(digits), concat(rpad(digits, point_pos, "0"), lit(".0"))
        )
        .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
    )
