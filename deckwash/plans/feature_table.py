"""A persisted feature table that applies corrections incrementally, without a full rebuild.

A correction can affect other rows by changing group sizes, medians and modes. The table stores the
original value of each imputed column, so these statistics can be refitted from the table itself.
A refresh skips deduplication and feature derivation for stored rows, recomputes sizes only for
affected groups, shuffles only rows that may change, and writes only those that did.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deckwash.concurrency import run_concurrently
from deckwash.functions.names import column, columns_named, quoted
from deckwash.operators.duplicates import latest_per_key
from deckwash.operators.joins import (
    count_by_key,
    join_lookup,
    mark_possible_matches,
    split_by_possible_match,
)
from deckwash.operators.reshape import select_columns
from deckwash.plans import stages
from deckwash.plans.preparation import Preparation, prepare
from deckwash.plans.recipe import Recipe
from deckwash.sources.incremental import MergeTable
from deckwash.workspace import create_local_table, pin, stage, tidy


class FeatureTable:
    """A feature table for a dataset with unique, non-null ids. Always matches a full rebuild."""

    def __init__(
        self, spark: SparkSession, path: str, raw_schema: StructType, recipe: Recipe
    ):
        self.spark = spark
        self.recipe = recipe
        self.key = [recipe.id_column]
        self.fitted = [
            *recipe.filled,
            *(recipe.group_size.outputs if recipe.group_size else ()),
        ]
        self.given = {name: f"{name}_as_given" for name in recipe.filled}
        empty_df = stages.derive_features(
            create_local_table(spark, [], raw_schema), recipe
        )
        self.columns = empty_df.columns
        median_casts = {
            name: column(name).cast("double") for name in recipe.median_fills
        }
        schema = self._to_store(empty_df, revision=0).withColumns(median_casts).schema
        keep_latest = partial(latest_per_key, keys=self.key, order_by=["revision"])
        self.table = MergeTable(spark, path, schema, self.key, keep_latest)

    @tidy
    def build(self, raw: DataFrame) -> None:
        """Create the table from raw records if it does not exist yet."""
        if self.table.next_batch_id() == 0:
            prepared = prepare(raw, self.recipe)
            self.table.start_from(
                prepared.fills.apply(self._to_store(prepared.derived, 0))
            )

    def read(self) -> DataFrame:
        """Read the feature table without its internal columns."""
        return select_columns(self.table.read(), self.columns)

    def is_revised(self) -> Column:
        """Return a predicate for stored rows written by a refresh rather than the initial build."""
        return col("revision") > 0

    @tidy
    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Upsert raw records, one per id, and return the new or changed feature rows.

        ``change_kind`` is ``inserted``, ``corrected``, or ``refitted`` for a row that changed only
        because of its group size or an imputed value.
        """
        revision = self.table.next_batch_id()
        stored = self.table.read(may_store=True)
        group_spec = self.recipe.group_size
        corrections = stage(stages.with_row_features(corrections, self.recipe))
        records, corrected = self._corrected_list(stored, corrections)
        fills, group_sizes = run_concurrently(
            self.spark,
            lambda: Preparation(self._fill_inputs(records), self.recipe).fills,
            lambda: (
                self._touched_group_sizes(stored, corrected) if group_spec else None
            ),
        )

        is_changed = col("_edited") | ~self._fitted_values().eqNullSafe(col("_fitted"))
        if group_spec:
            imputed = fills.apply(
                self._to_store(self._mark_regrouped(records, group_sizes), revision)
            )
            affected = imputed.filter(
                is_changed | col("_corrected") | col("_regrouped")
            )
            records = self._resize(affected.withColumns(self._as_given()), group_sizes)
        change_kind_sql = (
            "if(_fitted IS NULL, 'inserted', if(_corrected, 'corrected', 'refitted'))"
        )
        changes = stage(
            fills.apply(self._to_store(records, revision))
            .filter(is_changed | col("_corrected"))
            .select(
                *columns_named(self.table.schema.names),
                when(is_changed, expr(change_kind_sql)).alias("change_kind"),
            )
        )
        self.table.merge(changes, revision, combined=True)
        changed_rows = changes.filter("change_kind IS NOT NULL")
        return select_columns(changed_rows, [*self.columns, "change_kind"])

    def _fitted_values(self) -> Column:
        """Return a struct of the key and the columns whose values depend on other rows."""
        return struct(*columns_named([*self.key, *self.fitted]))

    def _as_given(self) -> dict[str, Column]:
        return {name: column(backup_name) for name, backup_name in self.given.items()}

    def _to_store(self, derived: DataFrame, revision: int) -> DataFrame:
        original_values = {
            backup_name: column(name) for name, backup_name in self.given.items()
        }
        return derived.withColumns({**original_values, "revision": lit(revision)})

    def _corrected_list(
        self, stored: DataFrame, corrections: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return all current records before imputation, and the subset from ``corrections``.

        ``_corrected`` flags that subset, and ``_edited`` flags its rows whose own values changed.
        ``_fitted`` holds the previously stored fitted values, and ``_left_group`` holds a corrected
        record's previous group key. The join is materialized, so each pass over the records scans
        the table only once.
        """
        unimputed = stored.withColumn("_fitted", self._fitted_values()).withColumns(
            self._as_given()
        )
        candidates, unmatched = split_by_possible_match(
            unimputed, corrections, self.key
        )
        joined = stage(self._overlay(candidates, corrections))
        uncorrected = unmatched.withColumns(
            {"_corrected": lit(False), "_edited": lit(False)}
        )
        return uncorrected.unionByName(joined, allowMissingColumns=True), joined.filter(
            "_corrected"
        )

    def _overlay(self, records: DataFrame, corrections: DataFrame) -> DataFrame:
        """Upsert ``corrections`` into ``records`` with a full outer join on the key."""

        def old_value(name: str) -> Column:
            return col(f"_old.{quoted(name)}")

        def new_value(name: str) -> Column:
            return (
                col(f"_new.{quoted(name)}")
                if name in corrections.columns
                else lit(None)
            )

        incoming = corrections.withColumn("_corrected", lit(True)).alias("_new")
        joined = records.alias("_old").join(incoming, self.key, "full")
        is_corrected = isnotnull("_corrected")
        group_spec = self.recipe.group_size
        value_columns = [name for name in self.columns if name not in self.key]
        diffs = (
            ~new_value(name).eqNullSafe(old_value(name))
            for name in value_columns
            if name not in self.fitted
        )
        return joined.select(
            *columns_named([*self.key, "_fitted"]),
            *(
                when(is_corrected, new_value(name))
                .otherwise(old_value(name))
                .alias(name)
                for name in value_columns
            ),
            is_corrected.alias("_corrected"),
            (is_corrected & reduce(or_, diffs, isnull("_fitted"))).alias("_edited"),
            *([old_value(group_spec.key).alias("_left_group")] if group_spec else []),
        )

    def _fill_inputs(self, df: DataFrame) -> DataFrame:
        """Select the imputation inputs, materializing them unless a single-pass tally is used."""
        input_columns = dict.fromkeys([*self.recipe.filled, *self.recipe.median_keys])
        projected = select_columns(df, input_columns)
        return (
            stage(projected)
            if input_columns and not self.recipe.tally_fills
            else projected
        )

    def _touched_group_sizes(
        self, stored: DataFrame, corrected: DataFrame
    ) -> DataFrame:
        """Return the stored size plus net change of each group a corrected record left or joined."""
        key_name = self.recipe.group_size.key
        key = quoted(key_name)
        deltas = corrected.selectExpr(
            f"stack(2, {key}, 1, _left_group, -1) AS ({key}, _move)"
        )
        net_deltas = (
            deltas.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(F.sum("_move").alias("_net"))
        )
        members, _ = split_by_possible_match(stored, deltas, [key_name])
        group_sizes = net_deltas.join(
            count_by_key(members, [key_name], "_members"), [key_name], "left"
        )
        return pin(
            group_sizes.selectExpr(key, "nvl(_members, 0) + _net AS _size").filter(
                "_size > 0"
            )
        )

    def _mark_regrouped(self, df: DataFrame, group_sizes: DataFrame) -> DataFrame:
        return mark_possible_matches(
            df, group_sizes, [self.recipe.group_size.key], "_regrouped"
        )

    def _resize(self, df: DataFrame, group_sizes: DataFrame) -> DataFrame:
        group_spec = self.recipe.group_size
        joined = join_lookup(df, group_sizes, [group_spec.key])
        size = coalesce("_size", column(group_spec.name))
        return stages.with_per_member_values(
            joined.withColumn(group_spec.name, size), group_spec
        )
