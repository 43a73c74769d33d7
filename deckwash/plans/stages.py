"""Preprocessing stages from raw table to model table. Each can run alone, and none writes output.

    raw -> derived -> featured -> kept (and removed) -> cleaned -> model table

Stage order affects the result. Group sizes and imputation values are computed on the deduplicated
records, including outliers. Outlier fences are fitted after imputation, and category levels and
scaler parameters after outlier removal.

A stage that fits statistics scans its input several times. Cache that input, or use
``preparation.prepare``, which materializes the derived table once for all downstream stages.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deckwash.concurrency import run_concurrently
from deckwash.functions.names import column
from deckwash.functions.numbers import per_member_share, round_statistic
from deckwash.operators import outliers
from deckwash.operators.encoding import (
    Levels,
    decode,
    fit_levels,
    one_hot,
    spread_indicators,
)
from deckwash.operators.impute import (
    MedianFill,
    fill_values,
    fit_median_fill,
    fit_modes,
)
from deckwash.operators.joins import with_group_size
from deckwash.operators.missing import nan_to_null
from deckwash.operators.reshape import select_columns
from deckwash.operators.scaling import (
    ScalerParams,
    fit_scalers,
    standardize,
    unstandardize,
)
from deckwash.plans.recipe import Duplicates, GroupSize, Recipe


def with_row_features(raw: DataFrame, recipe: Recipe) -> DataFrame:
    """Convert NaN to null and add the row-level features."""
    return nan_to_null(raw).withColumns(dict(recipe.row_features()))


def deduplicate_records(
    raw: DataFrame, recipe: Recipe, by: Sequence[str] = ()
) -> DataFrame:
    """Add row-level features and deduplicate, within each ``by`` group if given."""
    df = with_row_features(raw, recipe)
    dedup_keys = _identity(df, recipe)
    return df if dedup_keys is None else df.dropDuplicates([*by, *dedup_keys])


def derive_features(
    raw: DataFrame,
    recipe: Recipe,
    by: Sequence[str] = (),
    stored: Collection[str] | None = None,
) -> DataFrame:
    """Return the deduplicated records with all derived columns, before imputation.

    If ``by`` is given, deduplication and group sizes are scoped to each ``by`` group.
    ``stored`` lists the columns that the caller will materialize. Only those are returned, and a
    staging table may be used to compute them.
    """
    if group := recipe.group_size:
        df = with_row_features(raw, recipe)
        group_keys = [*by, group.key]
        dedup_keys = _identity(df, recipe)
        if stored is not None:
            required_cols = {
                *stored,
                *group_keys,
                *(dedup_keys or ()),
                *group.shares.values(),
            }
            df = df.drop(*set(df.columns) - required_cols)
        may_store = bool(stored and dedup_keys)
        sized_df = with_group_size(
            df, group_keys, group.name, distinct_on=dedup_keys, may_store=may_store
        )
        derived = with_per_member_values(sized_df, group)
    else:
        derived = deduplicate_records(raw, recipe, by)
    base_cols = [name for name in derived.columns if name not in recipe.derived_order]
    columns = [*base_cols, *recipe.derived_order]
    return select_columns(
        derived, (name for name in columns if stored is None or name in stored)
    )


def derived_column_names(raw: DataFrame, recipe: Recipe) -> set[str]:
    """Return the names of all columns that ``derive_features`` can produce."""
    group_cols = recipe.group_size.outputs if recipe.group_size else ()
    return {*raw.columns, *recipe.row_features(), *group_cols}


def with_per_member_values(df: DataFrame, group: GroupSize) -> DataFrame:
    """Divide group totals by the group size column, which must already exist in ``df``."""
    size = column(group.name)
    shares = {
        name: per_member_share(column(total), size)
        for name, total in group.shares.items()
    }
    return df.withColumns(shares)


def _identity(rows: DataFrame, recipe: Recipe) -> list[str] | None:
    keys_by_strategy = {
        Duplicates.EQUAL_ROWS: rows.columns,
        Duplicates.SAME_ID: [recipe.id_column],
    }
    return keys_by_strategy.get(recipe.duplicates)


@dataclass(frozen=True)
class ImputationValues:
    """Fitted medians and modes for imputing missing values."""

    medians: Sequence[MedianFill]
    modes: Mapping[str, Any]

    def apply(self, derived: DataFrame) -> DataFrame:
        """Impute medians before modes, so imputed categories are never used as group keys."""
        for imputer in self.medians:
            derived = imputer.apply(derived)
        dtypes = dict(derived.dtypes)
        mode_cols = [name for name, mode in self.modes.items() if mode is not None]
        return fill_values(
            derived, {c: lit(self.modes[c]).cast(dtypes[c]) for c in mode_cols}
        )


def fit_fills(
    derived: DataFrame, recipe: Recipe, weight: str | None = None
) -> ImputationValues:
    """Fit the recipe's imputation medians and modes, skipping columns absent from the table.

    ``weight`` names an optional frequency weight column.
    """
    available_cols = set(derived.columns)
    categorical_cols = [name for name in recipe.mode_fills if name in available_cols]
    modes, *medians = run_concurrently(
        derived.sparkSession,
        partial(fit_modes, derived, categorical_cols, weight=weight),
        *(
            partial(fit_median_fill, derived, name, keys, weight=weight)
            for name, keys in recipe.median_fills.items()
            if name in available_cols
        ),
    )
    return ImputationValues(medians, modes)


def build_features(
    raw: DataFrame, recipe: Recipe
) -> tuple[DataFrame, ImputationValues]:
    """Return the deduplicated, imputed feature table and its fitted imputation values."""
    derived = derive_features(raw, recipe)
    imputation_values = fit_fills(derived, recipe)
    return imputation_values.apply(derived), imputation_values


@dataclass(frozen=True)
class OutlierScreening:
    """Splits a feature table into inliers and outliers, using fences fitted before any filtering."""

    featured: DataFrame
    quartiles: Mapping[str, outliers.Quartiles]
    multiplier: float | None

    @property
    def fences(self) -> dict[str, outliers.Fence]:
        """The IQR fences used for outlier removal."""
        return outliers.compute_fences(self.quartiles, self.multiplier)

    @property
    def kept(self) -> DataFrame:
        """The rows that remain after outlier removal."""
        return outliers.drop_outliers(self.featured, self.fences)

    @property
    def removed(self) -> DataFrame:
        """The outlier rows, each with the reason for its removal."""
        return outliers.audit_outliers(self.featured, self.fences)

    def summary(self, weight: str | None = None) -> DataFrame:
        """Return rounded quartiles and fences with outlier counts per IQR multiplier.

        Covers the standard multipliers and the one used for removal.
        """
        multipliers = sorted({*outliers.IQR_MULTIPLIERS, self.multiplier} - {None})
        statistics = ("q1", "q3", "iqr", "lower_bound", "upper_bound")
        return (
            outliers.outlier_summary(
                self.featured, self.quartiles, multipliers, weight=weight
            )
            .selectExpr("*", "q3 - q1 AS iqr")
            .select(
                "feature",
                "iqr_multiplier",
                *(round_statistic(column(name)).alias(name) for name in statistics),
                "outlier_rows",
                col("iqr_multiplier")
                .eqNullSafe(self.multiplier)
                .alias("used_for_removal"),
            )
        )


def screen_outliers(featured: DataFrame, recipe: Recipe) -> OutlierScreening:
    """Fit outlier fences for the columns in ``recipe.screened``."""
    quartiles = outliers.fit_quartiles(featured, recipe.screened)
    return OutlierScreening(featured, quartiles, recipe.outlier_multiplier)


def select_features(featured: DataFrame, recipe: Recipe, *extra_cols: str) -> DataFrame:
    """Select the id, target (if present), unencoded features and ``extra_cols``, dropping raw text."""
    unlabelled = recipe.target not in featured.columns
    columns = [
        name
        for name in recipe.cleaned_columns
        if not (unlabelled and name == recipe.target)
    ]
    return select_columns(featured, [*columns, *extra_cols])


@dataclass(frozen=True)
class Encoder:
    """Fitted scalers and category levels that convert a cleaned table to numeric features."""

    scalers: Mapping[str, ScalerParams]
    levels: Levels

    def apply(self, cleaned: DataFrame) -> DataFrame:
        """Standardize and one-hot encode, storing the indicators in a single array column."""
        return one_hot(standardize(cleaned, self.scalers), self.levels)

    def restore(self, model_table: DataFrame) -> DataFrame:
        """Invert ``apply``, restoring original numeric units and decoding categories to strings."""
        return decode(unstandardize(model_table, self.scalers), self.levels)

    def spread(self, model_table: DataFrame) -> DataFrame:
        """Expand the indicator array into one named column per indicator."""
        return spread_indicators(model_table, self.levels)


def fit_encoder(cleaned: DataFrame, recipe: Recipe) -> Encoder:
    """Fit the scalers and category levels."""
    scalers, levels = run_concurrently(
        cleaned.sparkSession,
        partial(fit_scalers, cleaned, recipe.scaled),
        partial(fit_levels, cleaned, recipe.categories),
    )
    return Encoder(scalers, levels)


def encode_and_standardize(
    cleaned: DataFrame, recipe: Recipe
) -> tuple[DataFrame, Encoder]:
    """Fit and apply an encoder, returning the model table and the encoder."""
    encoder = fit_encoder(cleaned, recipe)
    return encoder.apply(cleaned), encoder
