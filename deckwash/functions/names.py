"""Helpers for data-derived column names, which may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def columns_named(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [column(name) for name in names]


def numbered_names(prefix: str, count: int) -> list[str]:
    """Generate distinct temporary column names: ``prefix0``, ``prefix1`` and so on."""
    return [f"{prefix}{index}" for index in range(count)]


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix case-insensitive duplicates: ``deck_A, deck_a`` become ``deck_A, deck_a__2``."""
    seen: set[str] = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().casefold() in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen.add(candidate.upper().casefold())
        result.append(candidate)
    return result
