"""Map CSV header names to schema columns."""

from __future__ import annotations

import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, isnull, lit, when
from pyspark.sql.types import StructType

from deckwash.functions import sql_text

LAYOUT_COLUMNS = ("_places", "_header_fault", "_header_column")


@dataclass(frozen=True)
class HeaderRule:
    """Header matching that ignores ASCII case and underscores. Each column must match exactly once.

    ``renames`` maps header aliases, normalized in the same way, to schema columns. The ``optional``
    columns may be absent. Columns not in the schema are ignored.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    optional: Collection[str] = ()


def with_column_mapping(
    files: DataFrame, schema: StructType, rule: HeaderRule | None
) -> DataFrame:
    """Add each schema column's zero-based index in ``header`` (-1 if absent) and any header error.

    The error is ``bad_header`` for a null header, or ``missing_column`` or ``repeated_column`` with
    the first offending column. Without a rule, names match exactly and no errors are reported.
    """
    header_names = col("header")
    expected_names = schema.names
    if rule:
        if unknown := sorted(set(rule.renames.values()) - set(schema.names)):
            raise ValueError(
                f"Headers cannot be mapped to {unknown}; use {schema.names}."
            )
        header_names = expr(f"transform(header, name -> {_normalized_name_sql(rule)})")
        expected_names = map(_normalize_name, expected_names)
    literals = dict(
        zip(schema.names, map(sql_text.string, expected_names), strict=True)
    )
    positions = ", ".join(
        f"int(array_position(_names, {name})) - 1" for name in literals.values()
    )
    error = when(isnull("header") & lit(bool(rule)), lit(["bad_header"]))
    for name, literal in literals.items() if rule else ():
        match_count = expr(f"size(_names) - size(array_remove(_names, {literal}))")
        error = error.when(match_count > 1, lit(["repeated_column", name]))
        if name not in rule.optional:
            error = error.when(match_count == 0, lit(["missing_column", name]))
    layout = expr(f"array({positions})"), get("_verdict", 0), get("_verdict", 1)
    return (
        files.withColumn("_names", header_names)
        .withColumn("_verdict", error)
        .withColumns(dict(zip(LAYOUT_COLUMNS, layout, strict=True)))
        .drop("_names", "_verdict")
    )


def _normalize_name(name: str) -> str:
    return name.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase, "_")
    )


def _normalized_name_sql(rule: HeaderRule) -> str:
    """Build SQL that normalizes ``name`` like `_normalize_name` and applies the rule's renames."""
    normalized = (
        f"translate(name, '{string.ascii_uppercase}_', '{string.ascii_lowercase}')"
    )
    pairs = [
        [sql_text.string(_normalize_name(name)) for name in pair]
        for pair in rule.renames.items()
    ]
    cases = " ".join(f"WHEN {alias} THEN {target}" for alias, target in pairs)
    return f"CASE {normalized} {cases} ELSE {normalized} END" if cases else normalized
