"""Fitted preprocessing rules that can be saved, loaded and applied consistently to new data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from deckwash.functions.names import column, columns_named
from deckwash.operators.encoding import INDICATORS, Levels
from deckwash.operators.impute import MedianFill
from deckwash.operators.outliers import Fence, is_outlier
from deckwash.operators.reshape import select_columns
from deckwash.operators.scaling import ScalerParams
from deckwash.plans.recipe import Recipe
from deckwash.plans.stages import (
    Encoder,
    ImputationValues,
    derive_features,
    select_features,
)
from deckwash.sources import folders
from deckwash.sources.files import write_parquet
from deckwash.workspace import create_local_table, localize_if_small

VALUE_COLUMNS = ("kind", "feature", "label", "fitted_value")
VALUE_SCHEMA = "kind string, feature string, label string, fitted_value double"
GROUP_KEY_PREFIX = "group_"


@dataclass(frozen=True)
class FittedRules:
    """A recipe and its fitted parameters."""

    recipe: Recipe
    fills: ImputationValues
    fences: Mapping[str, Fence]
    encoder: Encoder

    @property
    def model_features(self) -> list[str]:
        """The model's input names: numeric features followed by one-hot indicators."""
        return [*self.recipe.numeric_features, *self.encoder.levels.names]

    def apply(self, raw: DataFrame) -> DataFrame:
        """Transform a new raw table with the fitted parameters. Only group sizes are recomputed."""
        return self.transform(derive_features(raw, self.recipe))

    def transform(self, derived: DataFrame, *extra_cols: str) -> DataFrame:
        """Impute, scale and encode derived rows. Outliers are kept and flagged in ``is_outlier``.

        ``extra_cols`` are passed through and appear first in the output.
        """
        featured = self.fills.apply(derived).withColumn(
            "is_outlier", is_outlier(self.fences)
        )
        encoded = self.encoder.apply(
            select_features(featured, self.recipe, "is_outlier", *extra_cols)
        )
        base_cols = encoded.columns[: encoded.columns.index("is_outlier")]
        return select_columns(
            encoded, [*extra_cols, *base_cols, INDICATORS, "is_outlier"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per fitted value to a single table, so the save is all-or-nothing."""
        table = create_local_table(spark, self._single_values(), VALUE_SCHEMA)
        table = table.union(self.encoder.levels.table.selectExpr("'level'", "*"))
        for imputer in self.fills.medians:
            table = table.unionByName(
                _serialize_medians(imputer), allowMissingColumns=True
            )
        write_parquet(table.withMetadata("kind", _serialize_roles(self.recipe)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, recipe: Recipe) -> FittedRules:
        """Load rules written by ``save``. Their column roles must match those of ``recipe``."""
        if not folders.has_success_marker(spark, path):
            raise FileNotFoundError(f"There are no completely saved rules in {path}.")
        saved_df = spark.read.parquet(path)
        if saved_df.schema["kind"].metadata != _serialize_roles(recipe):
            raise ValueError(f"The rules in {path} were fitted for another recipe.")
        table = localize_if_small(saved_df)
        rows = (
            table.filter("kind NOT IN ('group_median', 'level')")
            .select(*VALUE_COLUMNS)
            .collect()
        )
        get_value = {(row.kind, row.feature): row.fitted_value for row in rows}.get
        get_label = {(row.kind, row.feature): row.label for row in rows}.get

        medians = [
            MedianFill(
                name,
                keys,
                _deserialize_medians(table, name, keys),
                get_value(("fallback_median", name)),
            )
            for name, keys in recipe.median_fills.items()
        ]
        modes = {name: get_label(("mode", name)) for name in recipe.mode_fills}
        fences = {
            name: Fence(
                get_value(("lower_fence", name)), get_value(("upper_fence", name))
            )
            for name in recipe.screened
        }
        scalers = {
            name: ScalerParams(get_value(("mean", name)), get_value(("scale", name)))
            for name in recipe.scaled
        }
        levels_df = table.filter("kind = 'level'").selectExpr(
            "feature", "label AS level_name"
        )
        levels = Levels.number(levels_df, recipe.categories)
        return cls(
            recipe, ImputationValues(medians, modes), fences, Encoder(scalers, levels)
        )

    def _single_values(self) -> Iterator[tuple[str, str, str, float | None]]:
        """Yield one row per scalar statistic, skipping any that had no data to fit on."""
        stats = [
            ("fallback_median", imputer.feature, imputer.fallback)
            for imputer in self.fills.medians
        ]
        for name, fence in self.fences.items():
            stats += [
                ("lower_fence", name, fence.lower),
                ("upper_fence", name, fence.upper),
            ]
        for name, scaler in self.encoder.scalers.items():
            stats += [("mean", name, scaler.mean), ("scale", name, scaler.scale)]
        yield from (
            (kind, name, "", value) for kind, name, value in stats if value is not None
        )

        for name, mode in self.fills.modes.items():
            if mode is not None:
                yield "mode", name, str(mode), None


def read_fitted_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``kind``, ``feature``, ``label`` and ``fitted_value`` from saved rules."""
    return spark.read.parquet(path).select(*VALUE_COLUMNS)


def _serialize_roles(recipe: Recipe) -> dict[str, str]:
    roles = (
        "median_fills",
        "mode_fills",
        "screened",
        "features",
        "categories",
        "scaled",
    )
    return {role: json.dumps(getattr(recipe, role), default=dict) for role in roles}


def _serialize_medians(imputer: MedianFill) -> DataFrame:
    """Convert group medians to rows of the rules table.

    ``label`` is for display only. Loading uses the group key columns, which keep their types.
    """
    return imputer.medians.select(
        lit("group_median").alias("kind"),
        lit(imputer.feature).alias("feature"),
        concat_ws("|", *columns_named(imputer.keys)).alias("label"),
        col("group_median").alias("fitted_value"),
        *(column(key).alias(GROUP_KEY_PREFIX + key) for key in imputer.keys),
    )


def _deserialize_medians(
    table: DataFrame, feature: str, keys: tuple[str, ...]
) -> DataFrame:
    medians = table.filter(
        (col("kind") == "group_median") & (col("feature") == feature)
    )
    stored_cols = [*(GROUP_KEY_PREFIX + key for key in keys), "fitted_value"]
    return select_columns(medians, stored_cols).toDF(*keys, "group_median")
