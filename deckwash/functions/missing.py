"""Missing-value expressions. Null and NaN count as missing; the empty string does not."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nanvl

from deckwash.functions.names import quoted


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Only these values yield NaN when multiplied by 0."""
    return nanvl(value * 0 + value, lit(None))


def presence_flag(value: Column) -> Column:
    """Return 1 if the value is not null, otherwise 0."""
    return value.isNotNull().cast("bigint")


def fill_constant(value: Column, fill_value: Any) -> Column:
    """Replace nulls with ``fill_value``."""
    return coalesce(value, lit(fill_value))


def all_present(columns: Iterable[str]) -> Column:
    """Return true if all ``columns`` are non-null, as required for a valid group key."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )
