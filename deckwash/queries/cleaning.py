"""Deduplication, feature engineering and imputation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from deckwash.concurrency import run_concurrently
from deckwash.functions.text import as_label
from deckwash.operators.duplicates import count_copies, repeated_keys
from deckwash.operators.impute import fill_values, fit_median_fill, fit_modes
from deckwash.operators.impute_studies import (
    audit_imputation,
    cross_validate_imputation,
)
from deckwash.operators.joins import count_by_key
from deckwash.operators.reshape import preview
from deckwash.plans import reports, stages
from deckwash.plans.holdout import FOLDS, fold_of
from deckwash.plans.passengers import (
    PASSENGER_COLUMNS,
    UNKNOWN,
    extract_title,
    normalize_title,
)
from deckwash.queries.common import (
    RECIPE,
    load_distinct_new_passengers,
    load_distinct_passengers,
    load_feed,
    load_feed_records,
    new_passengers,
    load_passengers,
    load_prepared_passengers,
)
from deckwash.workspace import stage

# The columns that an analyst checks once the features are built.
PREVIEW_COLUMNS = (
    "passenger_id",
    "sex",
    "pclass",
    "title",
    "age",
    "embarked",
    "deck",
    "cabin_known",
    "family_size",
    "ticket_group_size",
    "fare_per_person",
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passengers, add title, family, ticket and cabin features, and impute age and port."""
    return load_prepared_passengers(spark, data_dir, columns=None).featured


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five feature rows. Group sizes and imputation use the full dataset."""
    featured = load_prepared_passengers(spark, data_dir, PREVIEW_COLUMNS).featured
    return preview(featured.select(*PREVIEW_COLUMNS), RECIPE.id_column)


def drop_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed records, each with its first message id and duplicate count."""
    return count_copies(
        load_feed(spark, data_dir), PASSENGER_COLUMNS, first_of="feed_id"
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate passenger ids in the feed and the columns with conflicting values."""
    return repeated_keys(load_feed_records(spark, data_dir), RECIPE.id_column)


def title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw title with its normalized form and passenger count, to spot missing synonyms."""
    raw_title = extract_title(col("name")).alias("spelling")
    titles = (
        load_passengers(spark, data_dir).select(RECIPE.id_column, raw_title).distinct()
    )
    return count_by_key(titles, ["spelling"], "passenger_count").select(
        expr("spelling IS NOT NULL AS has_match"),
        expr("coalesce(spelling, '') AS raw_title"),
        normalize_title(col("spelling")).alias("title"),
        "passenger_count",
    )


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level features for every row of the unvalidated new passenger data."""
    return stages.with_row_features(new_passengers(spark, data_dir), RECIPE).select(
        "passenger_id",
        "title",
        "family_size",
        "is_alone",
        "cabin_known",
        "deck",
        as_label(col("pclass")).alias("pclass_label"),
    )


def ticket_group_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's ticket group size and per-person fare, including block bookings."""
    derived = stages.derive_features(load_passengers(spark, data_dir), RECIPE)
    return derived.select("passenger_id", "ticket", *RECIPE.group_size.outputs)


def impute_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new passengers' fares with the per-ticket median, falling back to the global median."""
    fares = stage(
        load_distinct_new_passengers(spark, data_dir).select(
            "passenger_id", "ticket", "fare"
        )
    )
    imputer = fit_median_fill(fares, "fare", ["ticket"], gaps_only=True)
    return imputer.apply(fares, source_column="fill_source").drop("ticket")


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new passengers' class, sex and port with the mode, and cabin with a placeholder."""
    categorical_cols = ["pclass", "sex", "embarked"]
    records = load_distinct_new_passengers(spark, data_dir)
    records = stage(records.select("passenger_id", *categorical_cols, "cabin"))
    imputation_values = {**fit_modes(records, categorical_cols), "cabin": UNKNOWN}
    return fill_values(records, imputation_values, count_column="filled_cells")


def imputation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates removed, values imputed and strategies used for the labelled dataset."""
    records, input_rows = run_concurrently(
        spark,
        lambda: stage(load_distinct_passengers(spark, data_dir).select(*RECIPE.filled)),
        lambda: load_passengers(spark, data_dir).count(),
    )
    modes = fit_modes(records, RECIPE.mode_fills)
    return reports.imputation_details(records, input_rows, modes, RECIPE)


def age_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed age counts, values and the reduction in spread by sex, class and title."""
    prepared = load_prepared_passengers(spark, data_dir, ["age"])
    (age_imputer,) = prepared.fills.medians
    rename_map = {"known_values": "known_ages", "missing_values": "missing_ages"}
    return audit_imputation(prepared.derived, age_imputer).withColumnsRenamed(
        rename_map
    )


def age_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate group-median against global-median imputation on known ages, per fold."""
    records = load_distinct_passengers(spark, data_dir)
    group_keys = RECIPE.median_fills["age"]
    errors = cross_validate_imputation(
        records, "age", group_keys, fold_of(RECIPE), FOLDS
    )
    return errors.withColumnRenamed("value_count", "age_count")
