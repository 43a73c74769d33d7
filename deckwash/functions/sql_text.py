"""SQL fragment builders for expressions with one term per column or fitted value."""

from __future__ import annotations

from collections.abc import Sequence

from deckwash.functions.names import quoted


def number(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def weight(name: str | None) -> str:
    """Return SQL for the row weight: the named column, or 1 if none is given."""
    return f"bigint({quoted(name)})" if name else "1L"


def double(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Return a hex-encoded SQL string literal, safe for any character or parser setting."""
    return f"string(X'{value.encode().hex()}')"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, since a long chain would overflow the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0L"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
