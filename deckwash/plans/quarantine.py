"""Clean a dataset and quarantine the records that fail final validation."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from deckwash.operators.checks import mark_violations
from deckwash.operators.duplicates import count_copies
from deckwash.plans.preparation import prepare
from deckwash.plans.recipe import Duplicates, Recipe
from deckwash.plans.stages import select_features
from deckwash.workspace import stage


@dataclass(frozen=True)
class QuarantineResult:
    """The cleaned records that pass validation, and the failing records with their violations."""

    passing: DataFrame
    failing: DataFrame


def clean_and_quarantine(
    raw: DataFrame, recipe: Recipe, trace: str
) -> QuarantineResult:
    """Clean a dataset and quarantine records with duplicate ids or missing values.

    Outliers are removed before validation. ``trace`` names a column that locates a row in its
    source and is ignored during deduplication. A failing record includes its minimum ``trace``
    value. Missing categorical values are allowed because they encode to all zeros.
    """
    records = stage(count_copies(raw, raw.drop(trace).columns, first_of=trace))
    origin_column = f"first_{trace}"
    recipe = replace(recipe, duplicates=Duplicates.NONE)
    prepared = prepare(records, recipe, [origin_column, *recipe.cleaned_columns])
    cleaned = select_features(prepared.screening.kept, recipe, origin_column)
    required_columns = [
        name for name in recipe.cleaned_columns if name not in recipe.categories
    ]
    flagged = stage(mark_violations(cleaned, recipe.id_column, required_columns))
    is_invalid = "repeated_id OR size(missing_columns) > 0"
    return QuarantineResult(
        select_features(flagged.filter(f"NOT ({is_invalid})"), recipe),
        flagged.filter(is_invalid),
    )
