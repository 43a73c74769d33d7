"""Row-level lineage: an audit trail of the outcome of each input line in a run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deckwash.functions.digests import record_digest
from deckwash.functions.names import column, numbered_names
from deckwash.operators.duplicates import count_copies
from deckwash.operators.joins import join_lookup
from deckwash.operators.outliers import outlier_reason
from deckwash.plans.preparation import prepare
from deckwash.plans.recipe import Duplicates, Recipe
from deckwash.sources.csv_lines import LOCATION_COLUMNS, classify_lines
from deckwash.workspace import stage, tidy


@tidy
def trace_lines(lines: DataFrame, schema: StructType, recipe: Recipe) -> DataFrame:
    """Return each line's location and ``fate``: skipped, rejected, duplicate, outlier or kept.

    Accepted lines also include the record id, the location of the record's first occurrence, the
    imputed columns, and the outlier reason, if any. Each record carries its first location, so
    only records with duplicates need a lookup.
    """
    parsed = stage(classify_lines(lines, schema))
    is_accepted = expr("NOT skipped AND reason IS NULL")
    accepted = parsed.filter(is_accepted).withColumn("place", struct(*LOCATION_COLUMNS))
    records = stage(count_copies(accepted, schema.names, first_of="place"))
    join_key = when(col("surplus_copies") > 0, record_digest(records, schema.names))
    outcomes = _trace_record_outcomes(records.withColumn("_record", join_key), recipe)
    outcome_columns = outcomes.drop("_record").columns

    first_occurrences = outcomes.select(
        *(col(f"first_{name}").alias(name) for name in LOCATION_COLUMNS),
        expr("if(outlier_reason IS NULL, 'kept', 'outlier') AS fate"),
        *map(column, outcome_columns),
    )
    keyed_lines = accepted.select(
        *LOCATION_COLUMNS, record_digest(accepted, schema.names).alias("_record")
    )
    duplicates = (
        join_lookup(
            keyed_lines, stage(outcomes.filter("_record IS NOT NULL")), ["_record"]
        )
        .filter("file_name != first_file_name OR line_no != first_line_no")
        .select(*LOCATION_COLUMNS, lit("duplicate"), *map(column, outcome_columns))
    )
    excluded_outcome = expr("if(skipped, 'skipped', 'rejected') AS fate")
    excluded_lines = parsed.filter(~is_accepted).select(
        *LOCATION_COLUMNS, excluded_outcome
    )
    return first_occurrences.union(duplicates).unionByName(
        excluded_lines, allowMissingColumns=True
    )


def _trace_record_outcomes(records: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply the recipe to distinct records and report their imputed columns and outlier reasons."""
    required_columns = ["_record", "first_place", recipe.id_column, *recipe.filled]
    prepared = prepare(
        records, replace(recipe, duplicates=Duplicates.NONE), required_columns
    )
    fences = prepared.fences
    flag_names = dict(
        zip(recipe.filled, numbered_names("_gap", len(recipe.filled)), strict=True)
    )
    null_flags = {flag: column(name).isNull() for name, flag in flag_names.items()}
    imputed_names = [
        when(col(flag) & column(name).isNotNull(), name)
        for name, flag in flag_names.items()
    ]
    return prepared.fills.apply(prepared.derived.withColumns(null_flags)).select(
        "_record",
        column(recipe.id_column),
        *(
            col(f"first_place.{name}").alias(f"first_{name}")
            for name in LOCATION_COLUMNS
        ),
        array_compact(array(*imputed_names).cast("array<string>")).alias(
            "filled_columns"
        ),
        nullif(outlier_reason(fences), lit("")).alias("outlier_reason"),
    )
