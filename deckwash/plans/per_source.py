"""The recipe applied to each of many sources on its own, such as the files of a delivery.

There is no loop over sources. Every statistic is fitted for all of them at once, grouped by
source, and put back on the rows by a lookup. The number of jobs does not grow with the number of
sources, and a source that holds much of the data is still spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count_if, expr, when

from deckwash.concurrency import run_concurrently
from deckwash.functions.missing import all_present
from deckwash.functions.names import column, numbered_names
from deckwash.operators import outliers
from deckwash.operators.encoding import level_cells
from deckwash.operators.impute import (
    compute_group_medians,
    compute_medians_after_fill,
    compute_modes,
)
from deckwash.operators.joins import count_by_key, join_lookup
from deckwash.operators.missing import count_missing_per_row
from deckwash.operators.quantiles import compute_quantiles
from deckwash.operators.reshape import select_columns
from deckwash.operators.scaling import compute_scaler_parameters
from deckwash.plans.recipe import Recipe
from deckwash.plans.stages import derive_features, derived_column_names
from deckwash.workspace import pin, stage


@dataclass(frozen=True)
class PerSourceRun:
    """The results for all sources. Every table starts with the ``source`` column.

    ``screened`` holds the featured records with their source's fences.
    """

    raw: DataFrame
    screened: DataFrame
    recipe: Recipe
    source: str

    @property
    def cleaned(self) -> DataFrame:
        """The kept rows in readable form."""
        kept = outliers.drop_outliers(self.screened, self._fences)
        return select_columns(kept, [self.source, *self.recipe.cleaned_columns])

    @property
    def removed(self) -> DataFrame:
        """The rows removed as outliers, each with its reason."""
        audit = outliers.audit_outliers(self.screened, self._fences)
        return audit.drop(*_fence_columns(self.recipe))

    @property
    def scalers(self) -> DataFrame:
        """The mean and scale of each scaled feature."""
        return compute_scaler_parameters(
            self.cleaned, self.recipe.scaled, by=[self.source]
        )

    def summary(self) -> DataFrame:
        """Per source: its row counts, fences, model columns, target rate and verdict."""
        recipe = self.recipe
        source = column(self.source)
        cleaned = self.cleaned
        plain = [
            name for name in recipe.cleaned_columns if name not in recipe.categories
        ]
        kept = ~outliers.is_outlier(self._fences)
        target = column(recipe.target) if recipe.target else expr("double(NULL)")
        counts = self.screened.groupBy(source).agg(
            *(F.max(column(name)).alias(name) for name in _fence_columns(recipe)),
            count_if(~kept).alias("rows_removed"),
            count_if(kept).alias("final_rows"),
            avg(when(kept, target)).alias("target_rate_after"),
            bool_or(kept & (count_missing_per_row(cleaned, plain) > 0)).alias(
                "_has_gaps"
            ),
        )
        levels = level_cells(cleaned, recipe.categories, keep=[self.source]).distinct()
        repeats = count_by_key(cleaned, [self.source, recipe.id_column], "_n").filter(
            "_n > 1"
        )
        parts = [
            count_by_key(self.raw, [self.source], "input_rows"),
            counts,
            count_by_key(levels, [self.source], "_indicators"),
            count_by_key(repeats, [self.source], "_repeated_ids"),
        ]
        return (
            _join_on_source(parts, self.source)
            .withColumn(
                "duplicate_rows_found", expr("input_rows - rows_removed - final_rows")
            )
            .withColumn(
                "final_columns", expr(f"{len(plain)} + coalesce(_indicators, 0)")
            )
            .withColumn("run_valid", expr("NOT _has_gaps AND _repeated_ids IS NULL"))
            .drop("_has_gaps", "_indicators", "_repeated_ids")
        )

    @property
    def _fences(self) -> dict[str, outliers.Fence]:
        return {
            name: outliers.Fence(column(f"{name}_lower"), column(f"{name}_upper"))
            for name in self.recipe.screened
        }


def prepare_each(raw: DataFrame, recipe: Recipe, source: str) -> PerSourceRun:
    """Fit and apply the recipe within each value of the ``source`` column, which is never null.

    ``raw`` is read several times, so it should be a stored table.
    """
    raw = select_columns(raw, dict.fromkeys([source, *raw.columns]))
    derived = stage(
        derive_features(raw, recipe, [source], derived_column_names(raw, recipe))
    )

    def quartiles(rows: DataFrame, filled: bool) -> list[DataFrame]:
        names = [name for name in recipe.screened if (name in recipe.filled) == filled]
        return (
            [compute_quantiles(rows, names, outliers.QUARTILES, [source])]
            if names
            else []
        )

    featured, tables = run_concurrently(
        raw.sparkSession,
        lambda: _impute_per_source(derived, recipe, source),
        lambda: quartiles(derived, filled=False),
    )
    if tables := tables + quartiles(featured, filled=True):
        fences = _build_fence_table(reduce(DataFrame.union, tables), recipe, source)
        featured = join_lookup(featured, fences, [source])
    return PerSourceRun(raw, featured, recipe, source)


def _impute_per_source(derived: DataFrame, recipe: Recipe, source: str) -> DataFrame:
    """Fill by group medians, and then by each source's fallbacks and modes.

    Only the rows that have a gap take part in the lookups.
    """
    if not recipe.filled:
        return derived
    complete = all_present(recipe.filled)
    gaps, per_source = derived.filter(~complete), []
    for name, keys in recipe.median_fills.items():
        groups = compute_group_medians(derived, name, [source, *keys], gaps_only=True)
        gaps = _fill_from_lookup(gaps, [name], groups.drop("missing_count"))
        per_source.append(compute_medians_after_fill(derived, name, groups, [source]))
    per_source += [compute_modes(derived, name, [source]) for name in recipe.mode_fills]
    defaults = pin(_join_on_source(per_source, source))
    return derived.filter(complete).unionByName(
        stage(_fill_from_lookup(gaps, recipe.filled, defaults))
    )


def _fill_from_lookup(
    df: DataFrame, names: Sequence[str], table: DataFrame
) -> DataFrame:
    """Fill columns from a table that holds a key and then one fill per column."""
    keys = table.columns[: -len(names)]
    fills = numbered_names("_fill", len(names))
    filled = {
        name: coalesce(column(name), fill)
        for name, fill in zip(names, fills, strict=True)
    }
    return (
        join_lookup(df, table.toDF(*keys, *fills), keys)
        .withColumns(filled)
        .drop(*fills)
    )


def _join_on_source(tables: Sequence[DataFrame], source: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, [source], "full"), tables)


def _build_fence_table(table: DataFrame, recipe: Recipe, source: str) -> DataFrame:
    """One row of fences per source, from a quantile table of quartiles."""
    quartiles = outliers.Quartiles(expr("quantiles[0]"), expr("quantiles[1]"))
    fence = quartiles.fence(recipe.outlier_multiplier)
    ends = [
        F.max(when(col("feature") == name, end).cast("double"))
        for name in recipe.screened
        for end in (fence.lower, fence.upper)
    ]
    return pin(
        table.groupBy(column(source)).agg(*ends).toDF(source, *_fence_columns(recipe))
    )


def _fence_columns(recipe: Recipe) -> list[str]:
    return [f"{name}_{end}" for name in recipe.screened for end in ("lower", "upper")]
