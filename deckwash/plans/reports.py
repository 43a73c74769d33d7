"""Audit reports on a run's input data, transformations and output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from deckwash.concurrency import (
    locked_cached_property,
    map_concurrently,
    run_concurrently,
)
from deckwash.functions.names import column
from deckwash.functions.numbers import count_rows, percent, round_statistic
from deckwash.operators import charts, outliers
from deckwash.operators.encoding import fit_levels
from deckwash.operators.missing import missing_report
from deckwash.operators.quality import WEIGHT_COLUMN, QualityStats, quality_report
from deckwash.operators.reshape import select_columns, union_with_labels
from deckwash.operators.scaling import ScalingStats, fit_scaling_stats
from deckwash.plans import stages
from deckwash.plans.preparation import Preparation, prepare
from deckwash.plans.recipe import Recipe
from deckwash.plans.rules import FittedRules
from deckwash.workspace import create_local_table, pin_report

MISSING_REPORT_COLUMNS = ("column_name", "missing_count", "missing_percent")
STAGES = ("before", "after")

# Templates that describe each imputation strategy in the imputation details.
MEDIAN_RULE = "Median within {groups} groups; overall median fallback"
MODE_RULE = "Mode ({mode})"


def imputation_details(
    records: DataFrame,
    input_rows: int,
    modes: Mapping[str, object],
    recipe: Recipe,
    weight: str | None = None,
) -> DataFrame:
    """Return a one-row summary of duplicates removed, values imputed and strategies used.

    ``records`` must be deduplicated but not yet imputed.
    """
    rules: dict[str, str | None] = {}
    for name, keys in recipe.median_fills.items():
        group_label = " x ".join(key.capitalize() for key in keys)
        rules[name] = (
            MEDIAN_RULE.format(groups=group_label) if keys else "Overall median"
        )
    for name, mode in modes.items():
        rules[name] = None if mode is None else MODE_RULE.format(mode=mode)

    agg_exprs = [
        (input_rows - count_rows(lit(True), weight)).alias("duplicate_rows_removed")
    ]
    for name, rule in rules.items():
        agg_exprs.append(
            count_rows(column(name).isNull(), weight).alias(f"{name}_values_imputed")
        )
        agg_exprs.append(lit(rule).cast("string").alias(f"{name}_imputation"))
    return records.agg(
        *agg_exprs, *(lit(text).alias(name) for name, text in recipe.notes.items())
    )


class RunReport:
    """Reports that compare a table before and after preprocessing.

    Each report is computed lazily from only the columns it needs. Use this class for one or two
    reports and ``FullReport`` for all of them. ``columns`` is passed to ``prepare``.
    """

    # The frequency weight column in the output of `_values`, or None if rows are unweighted.
    _weight: str | None = None

    def __init__(
        self, raw: DataFrame, recipe: Recipe, columns: Iterable[str] | None = None
    ):
        self.spark = raw.sparkSession
        self.raw = raw
        self.recipe = recipe
        self._columns = columns

    @locked_cached_property
    def prepared(self) -> Preparation:
        """The preprocessing stages of the run."""
        return prepare(self.raw, self.recipe, self._columns)

    @locked_cached_property
    def rules(self) -> FittedRules:
        """The fitted preprocessing rules."""
        return self.prepared.rules

    @locked_cached_property
    def raw_profile(self) -> DataFrame:
        """The missing-value report for the raw table."""
        return pin_report(missing_report(self.raw))

    @locked_cached_property
    def cleaned_profile(self) -> DataFrame:
        """The data quality report for the cleaned table."""
        return _collect_in_column_order(
            quality_report(self.prepared.cleaned, self.recipe.id_column)
        )

    @locked_cached_property
    def model_profile(self) -> DataFrame:
        """The missing-value report for the model table.

        Counts come from the cleaned table, as scaling preserves nulls and indicators are never null.
        """
        cleaned_stats, rules = run_concurrently(
            self.spark, lambda: self._cleaned_gaps().collect(), lambda: self.rules
        )
        non_categorical = [
            row
            for row in cleaned_stats
            if row.column_name not in self.recipe.categories
        ]
        null_counts = [(row.column_name, row.missing_count) for row in non_categorical]
        null_counts += [(name, 0) for name in rules.encoder.levels.names]
        rows = [
            (i, *entry, cleaned_stats[0].row_count)
            for i, entry in enumerate(null_counts, start=1)
        ]
        schema = (
            "ordinal bigint, column_name string, missing_count bigint, row_count bigint"
        )
        missing_pct = percent(col("missing_count"), col("row_count"))
        return create_local_table(self.spark, rows, schema).withColumn(
            "missing_percent", missing_pct
        )

    @locked_cached_property
    def class_balance(self) -> DataFrame:
        """The class distribution and target rate before and after cleaning; empty if unlabelled."""
        target = self.recipe.target
        if target not in self.raw.columns:
            return create_local_table(
                self.spark, [], f"stage string, {charts.BALANCE_SCHEMA}"
            )
        return pin_report(self._by_stage(charts.class_balance, target))

    @locked_cached_property
    def boxplots(self) -> DataFrame:
        """Box plot statistics for the outlier-screened columns before and after cleaning."""
        return self._by_stage(charts.boxplot_stats, self.recipe.screened)

    @locked_cached_property
    def scaling_histograms(self) -> DataFrame:
        """Histograms of the outlier-screened columns before and after standardization."""
        return charts.scaling_histograms(self.prepared.kept, self.recipe.screened)

    def summary(self, input_name: str) -> DataFrame:
        """Return one nested row of counts, outlier fences, rates, settings and output columns."""
        spark, recipe = self.spark, self.recipe
        before, after, balance_rows = run_concurrently(
            spark,
            lambda: self.raw_profile.collect(),
            lambda: self.model_profile.collect(),
            lambda: self.class_balance.collect(),
        )
        input_rows = before[0].row_count
        modes = self.rules.fills.modes
        records, weight = self.prepared.fill_evidence
        details = pin_report(
            imputation_details(records, input_rows, modes, recipe, weight)
        )
        target_rates = {row.stage: row.target_rate for row in balance_rows}
        distinct_count = input_rows - col("duplicate_rows_removed")
        fields = {
            "input_name": lit(input_name),
            "input_rows": _count(input_rows),
            "input_columns": _count(len(before)),
            "duplicate_rows_found": col("duplicate_rows_removed"),
            "rows_after_duplicate_removal": distinct_count,
            "outlier_policy": lit(_describe_outlier_policy(recipe)),
            "selected_outlier_bounds": _fence_bounds_map(self.rules.fences),
            "extreme_outlier_rows_removed": distinct_count - after[0].row_count,
            "final_rows": _count(after[0].row_count),
            "final_columns": _count(len(after)),
            "missing_values_before": map_from_arrays(
                lit(self.raw.columns),
                array(*(_count(row.missing_count) for row in before)),
            ),
            "missing_values_after_total": _count(
                sum(row.missing_count for row in after)
            ),
            "target_rate_before": lit(target_rates.get("before")).cast("double"),
            "target_rate_after": lit(target_rates.get("after")).cast("double"),
            "imputation_details": struct("*"),
            "encoding": lit(
                f"One indicator per level of {', '.join(recipe.categories)}"
            ),
            "scaling": lit(
                f"Z-scores by population deviation of {', '.join(recipe.scaled)}"
            ),
            "output_feature_columns": lit([row.column_name for row in after]),
        }
        return details.select(*fields.values()).toDF(*fields)

    def _values(self, stage: str, columns: Sequence[str]) -> DataFrame:
        """Return the input data for charting ``columns`` at the given stage."""
        return self.raw if stage == "before" else self.prepared.kept

    def _cleaned_gaps(self) -> DataFrame:
        return missing_report(self.prepared.cleaned.drop(*self.recipe.categories))

    def _by_stage(
        self, chart_fn: Callable[..., DataFrame], cols: str | Sequence[str]
    ) -> DataFrame:
        column_names = [cols] if isinstance(cols, str) else cols

        def compute_chart_data(stage: str) -> DataFrame:
            return chart_fn(
                self._values(stage, column_names), cols, weight=self._weight
            )

        stage_dfs = map_concurrently(self.spark, compute_chart_data, STAGES)
        return union_with_labels(dict(zip(STAGES, stage_dfs, strict=True)), "stage")


class FullReport(RunReport):
    """All reports for a run, from one pass each over the raw, derived and outlier-filtered rows.

    The quality reports already need value counts, so these are reused for charts, category levels
    and scaler parameters. If ``rules`` is given, its parameters are not refitted. If
    ``raw_quality`` is False, only missing and charted values are counted in the raw table.
    """

    _weight = WEIGHT_COLUMN

    def __init__(
        self,
        raw: DataFrame,
        recipe: Recipe,
        rules: FittedRules | None = None,
        *,
        raw_quality: bool = True,
    ):
        super().__init__(raw, recipe)
        self._raw_quality = raw_quality
        self._saved_rules = rules
        self._charted = [*recipe.screened, *{recipe.target}.intersection(raw.columns)]

    @locked_cached_property
    def prepared(self) -> Preparation:
        prepared = prepare(self.raw, self.recipe, tally_screened=True)
        if rules := self._saved_rules:
            prepared.fills, prepared.fences = rules.fills, rules.fences
        return prepared

    @locked_cached_property
    def rules(self) -> FittedRules:
        if self._saved_rules:
            return self._saved_rules
        categories = self.recipe.categories
        scaling_stats, levels = run_concurrently(
            self.spark,
            lambda: self._spreads,
            lambda: fit_levels(self._values("after", categories), categories),
        )
        scalers = {name: scaling_stats[name].scaler for name in self.recipe.scaled}
        encoder = stages.Encoder(scalers, levels)
        return FittedRules(
            self.recipe, self.prepared.fills, self.prepared.fences, encoder
        )

    @locked_cached_property
    def raw_profile(self) -> DataFrame:
        """The raw table's quality report if ``raw_quality`` is set, else its missing-value report."""
        if not self._raw_quality:
            return _collect_in_column_order(missing_report(self.raw))
        return _collect_in_column_order(self._raw_tally.quality_report())

    @locked_cached_property
    def cleaned_profile(self) -> DataFrame:
        num_columns = len(self.prepared.cleaned.columns)
        return _collect_in_column_order(
            self._kept_tally.quality_report().filter(col("ordinal") <= num_columns)
        )

    @locked_cached_property
    def scaling_histograms(self) -> DataFrame:
        columns = self.recipe.screened
        counts = self._values("after", columns)
        return charts.scaling_histograms(
            counts, columns, weight=WEIGHT_COLUMN, fitted=self._spreads
        )

    @locked_cached_property
    def _spreads(self) -> dict[str, ScalingStats]:
        numeric_cols = list(dict.fromkeys([*self.recipe.scaled, *self.recipe.screened]))
        return fit_scaling_stats(
            self._values("after", numeric_cols), numeric_cols, WEIGHT_COLUMN
        )

    @locked_cached_property
    def _raw_tally(self) -> QualityStats:
        if self._raw_quality:
            return QualityStats.of(self.raw, self.recipe.id_column, self._charted)
        profiled_cols = dict.fromkeys(self._charted or self.raw.columns[:1])
        return QualityStats.of(
            select_columns(self.raw, profiled_cols), None, self._charted
        )

    @locked_cached_property
    def _kept_tally(self) -> QualityStats:
        recipe = self.recipe
        extra_cols = [
            name for name in recipe.screened if name not in recipe.cleaned_columns
        ]
        inliers = stages.select_features(self.prepared.kept, recipe, *extra_cols)
        value_count_cols = [*self._charted, *recipe.categories, *recipe.scaled]
        return QualityStats.of(inliers, recipe.id_column, value_count_cols)

    def _values(self, stage: str, columns: Sequence[str]) -> DataFrame:
        return (self._raw_tally if stage == "before" else self._kept_tally).values(
            columns
        )

    def _cleaned_gaps(self) -> DataFrame:
        return self.cleaned_profile


def _collect_in_column_order(report: DataFrame) -> DataFrame:
    """Collect a per-column report into a local DataFrame sorted by column position."""
    return report.sparkSession.createDataFrame(
        report.toArrow().sort_by("ordinal"), report.schema
    )


def _fence_bounds_map(fences: Mapping[str, outliers.Fence]) -> Column:
    entries = []
    for name, fence in fences.items():
        bounds = (
            round_statistic(lit(bound).cast("double"))
            for bound in (fence.lower, fence.upper)
        )
        entries += [lit(name), struct(*bounds)]
    return create_map(*entries).cast(
        "map<string, struct<lower: double, upper: double>>"
    )


def _count(value: int) -> Column:
    return expr(f"{value:d}L")


def _describe_outlier_policy(recipe: Recipe) -> str:
    if recipe.outlier_multiplier is None or not recipe.screened:
        return "No rows are removed"
    return (
        f"Rows with {' or '.join(recipe.screened)} more than {recipe.outlier_multiplier} "
        "interquartile ranges beyond a quartile are removed; other rules are only reported"
    )
