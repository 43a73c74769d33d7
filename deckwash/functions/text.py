"""Expressions that convert free text and codes into categorical labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    get,
    lit,
    nullif,
    regexp_extract_all,
    substring,
    try_element_at,
)

# Characters with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def extract_stripped(text: Column, pattern: str) -> Column:
    """Extract the first capture group and trim whitespace, returning null if there is no match.

    ``regexp_extract`` would return an empty string for both no match and an empty group.
    """
    first_match = get(regexp_extract_all(text, lit(pattern), 1), 0)
    return btrim(first_match, lit(WHITE_SPACE))


def recode(label: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches using ``replacements``, leaving unmapped values unchanged."""
    return coalesce(_lookup_label(label, replacements), label)


def collapse_rare(
    label: Column,
    allowed: Collection[str],
    default: str,
    synonyms: Mapping[str, str] | None = None,
) -> Column:
    """Replace every label not in ``allowed``, including null, with ``default``.

    ``synonyms`` are recoded first. Both steps share one lookup, so ``label`` is evaluated once.
    """
    mapping = {name: name for name in allowed}
    for synonym, canonical in (synonyms or {}).items():
        mapping[synonym] = canonical if canonical in allowed else default
    return coalesce(_lookup_label(label, mapping), lit(default))


def first_character(text: Column) -> Column:
    """Return the first code point without trimming or case folding; null for null or empty text."""
    return nullif(substring(text, 1, 1), lit(""))


def as_label(code: Column) -> Column:
    """Cast a numeric code to a string label, preserving nulls."""
    return code.cast("string")


def _lookup_label(label: Column, mapping: Mapping[str, str]) -> Column:
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries).cast("map<string,string>"), label)
