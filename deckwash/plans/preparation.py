"""Fit a recipe on one table and expose each preprocessing stage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from deckwash.concurrency import locked_cached_property, run_concurrently
from deckwash.operators import outliers
from deckwash.operators.joins import count_by_grouping_sets
from deckwash.plans import stages
from deckwash.plans.recipe import Recipe
from deckwash.plans.rules import FittedRules
from deckwash.workspace import coalesce_if_small, is_small, pin, stage, tidy

# The column of a frequency table that holds the number of records each row represents.
RECORD_COUNT_COLUMN = "_records"


class Preparation:
    """The stages downstream of a derived table. Each statistic is fitted once, on first use.

    All full-row shuffles happen upstream of the derived table. After that, each fit aggregates a
    few columns, and each stage is a filter and a projection using the fitted values.

    If the recipe fits its imputation values from frequency tables, ``tally_screened`` counts the
    values of the outlier-screened columns in the same pass. Quartiles and outlier counts then need
    no extra pass, at the cost of shuffling the distinct values.
    """

    def __init__(
        self, derived: DataFrame, recipe: Recipe, tally_screened: bool = False
    ):
        self.derived = derived
        self.recipe = recipe
        imputation_columns = (
            {*recipe.median_keys, *recipe.filled} if recipe.tally_fills else ()
        )
        self._tallied = [name for name in derived.columns if name in imputation_columns]
        self._tally_screened = tally_screened and bool(self._tallied)

    @locked_cached_property
    def fills(self) -> stages.ImputationValues:
        """The medians and modes used for imputation."""
        df, weight_column = self.fill_evidence
        return stages.fit_fills(df, self.recipe, weight_column)

    @locked_cached_property
    def featured(self) -> DataFrame:
        """The deduplicated records with features added and missing values imputed."""
        return self.fills.apply(self.derived)

    @locked_cached_property
    def quartiles(self) -> dict[str, outliers.Quartiles]:
        """The screened columns' quartiles. Non-imputed columns need not wait for imputation."""
        screened = self.recipe.screened
        deferred = [
            name
            for name in screened
            if self._tally_screened or name in self.recipe.filled
        ]
        immediate = [name for name in screened if name not in deferred]

        def fit_deferred() -> dict[str, outliers.Quartiles]:
            df, weight_column = self._filled_evidence
            return outliers.fit_quartiles(df, deferred, weight=weight_column)

        spark = self.derived.sparkSession
        results = run_concurrently(
            spark, fit_deferred, lambda: outliers.fit_quartiles(self.derived, immediate)
        )
        return {name: (results[0] | results[1])[name] for name in screened}

    @locked_cached_property
    def screening(self) -> stages.OutlierScreening:
        """The feature table and its quartiles, for evaluating alternative outlier rules."""
        quartiles = self.quartiles
        return stages.OutlierScreening(
            self.featured, quartiles, self.recipe.outlier_multiplier
        )

    @locked_cached_property
    def fences(self) -> Mapping[str, outliers.Fence]:
        """The lower and upper bounds used to remove outliers."""
        return self.screening.fences

    @locked_cached_property
    def kept(self) -> DataFrame:
        """The feature rows within all outlier fences."""
        fences = self.fences
        return outliers.drop_outliers(self.featured, fences)

    @locked_cached_property
    def removed(self) -> DataFrame:
        """The rows removed as outliers, each with its reason."""
        fences = self.fences
        return outliers.audit_outliers(self.featured, fences)

    @locked_cached_property
    def cleaned(self) -> DataFrame:
        """The non-outlier rows, before encoding and scaling."""
        return stages.select_features(self.kept, self.recipe)

    @locked_cached_property
    def encoder(self) -> stages.Encoder:
        """The encoder with its fitted category levels, means and scales."""
        return stages.fit_encoder(self.cleaned, self.recipe)

    @locked_cached_property
    def model_table(self) -> DataFrame:
        """The encoded and scaled rows, with the one-hot indicators in a single array."""
        return self.encoder.apply(self.cleaned)

    @locked_cached_property
    def wide_model_table(self) -> DataFrame:
        """The model table with one named column per indicator."""
        return self.encoder.spread(self.model_table)

    @locked_cached_property
    def rules(self) -> FittedRules:
        """All fitted parameters, ready to save or apply to another table."""
        encoder = self.encoder
        return FittedRules(self.recipe, self.fills, self.fences, encoder)

    @property
    def fill_evidence(self) -> tuple[DataFrame, str | None]:
        """The rows used to fit imputation values, and the name of their weight column, if any."""
        return (
            (self._tallies[0], RECORD_COUNT_COLUMN)
            if self._tallied
            else (self.derived, None)
        )

    def outlier_summary(self) -> DataFrame:
        """Return the outlier summary, using frequency tables if they cover the screened columns."""
        if not self._tally_screened:
            return self.screening.summary()
        df, weight_column = self._filled_evidence
        return replace(self.screening, featured=df).summary(weight_column)

    def with_outlier_multiplier(self, multiplier: float | None) -> Preparation:
        """Return a copy with a new outlier multiplier, reusing imputation values and quartiles."""
        updated = Preparation(
            self.derived, replace(self.recipe, outlier_multiplier=multiplier)
        )
        updated.quartiles, updated.fills = self.quartiles, self.fills
        return updated

    @locked_cached_property
    def _tallies(self) -> list[DataFrame]:
        """Frequency tables: one for the imputation inputs, then one per other screened column."""
        screened = self.recipe.screened if self._tally_screened else ()
        screened_sets = [[name] for name in screened if name not in self._tallied]
        joint_counts, *value_counts = count_by_grouping_sets(
            self.derived, [self._tallied, *screened_sets], RECORD_COUNT_COLUMN
        )
        if value_counts and not is_small(joint_counts):
            # The joint counts are read often, and the value counts stored with them may be large.
            joint_counts = coalesce_if_small(pin(joint_counts))
        return [joint_counts, *value_counts]

    @locked_cached_property
    def _filled_evidence(self) -> tuple[DataFrame, str | None]:
        df, weight_column = self.fill_evidence
        imputed = self.fills.apply(df)
        for value_counts in self._tallies[1:] if weight_column else ():
            imputed = imputed.unionByName(value_counts, allowMissingColumns=True)
        return imputed, weight_column


def prepare(
    raw: DataFrame,
    recipe: Recipe,
    columns: Iterable[str] | None = None,
    *,
    tally_screened: bool = False,
) -> Preparation:
    """Deduplicate, derive features, and materialize the result for downstream stages.

    ``columns`` lists the columns the caller needs; those required for imputation and outlier fences
    are added. Omitting raw text columns makes the shuffles and the materialized table much smaller.
    """
    return Preparation(
        _materialize_derived(raw, recipe, columns), recipe, tally_screened
    )


@tidy
def _materialize_derived(
    raw: DataFrame, recipe: Recipe, columns: Iterable[str] | None
) -> DataFrame:
    requested_columns = (
        stages.derived_column_names(raw, recipe) if columns is None else columns
    )
    required_columns = {*requested_columns, *recipe.screened, *recipe.median_keys}
    if recipe.group_size and required_columns.isdisjoint(recipe.group_size.outputs):
        recipe = replace(recipe, group_size=None)
    return stage(stages.derive_features(raw, recipe, stored=required_columns))
