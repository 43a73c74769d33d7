"""Jobs that encode and scale features using newly fitted or previously saved parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from deckwash.concurrency import run_concurrently
from deckwash.functions.missing import finite_or_null
from deckwash.operators import drift
from deckwash.operators.correlations import pairwise_correlations
from deckwash.operators.encoding import INDICATORS, fit_levels, hot_indicators, one_hot
from deckwash.operators.joins import join_lookup
from deckwash.operators.scaling import (
    describe_scalers,
    fit_scalers,
    compute_scaler_parameters,
    standardize,
)
from deckwash.plans import holdout
from deckwash.plans.rules import FittedRules, read_fitted_values
from deckwash.plans.stages import select_features
from deckwash.queries.common import (
    RECIPE,
    load_distinct_new_passengers,
    load_distinct_passengers,
    new_passengers,
    resolve_output_dir,
    load_passengers,
    load_prepared_passengers,
    save_report,
)
from deckwash.sources.files import read_table, write_csv
from deckwash.sources.model_tables import write_model_table
from deckwash.workspace import create_local_table, stage, tidy

DRIFT_FEATURES = ("age", "sibsp", "parch", "fare")
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


@tidy
def encode_and_standardize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the labelled passengers' model table, and write its scaler parameters."""
    prepared = load_prepared_passengers(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    encoder = prepared.encoder
    model_df, _ = run_concurrently(
        spark,
        lambda: write_model_table(
            prepared.model_table, encoder.levels, f"{output_dir}/model"
        ),
        lambda: write_csv(
            describe_scalers(spark, encoder.scalers), f"{output_dir}/scaler_parameters"
        ),
    )
    return model_df


@tidy
def scaler_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each feature's mean and scale so scaling can be reapplied or inverted."""
    inliers_df = load_prepared_passengers(spark, data_dir, RECIPE.scaled).kept
    return save_report(
        compute_scaler_parameters(inliers_df, RECIPE.scaled),
        output,
        "scaler_parameters",
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the new passengers, write the result and return the active indicators.

    Every observed level is encoded, including unexpected ones.
    """
    categorical_columns = ["pclass", "sex", "embarked", "deck"]
    df = stage(
        load_distinct_new_passengers(spark, data_dir).select(
            "passenger_id", *categorical_columns
        )
    )
    levels = fit_levels(df, categorical_columns)
    write_model_table(
        one_hot(df, levels), levels, f"{resolve_output_dir(spark, output)}/encoded"
    )
    return hot_indicators(df, levels)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the target and model features to find redundant features."""
    prepared = load_prepared_passengers(spark, data_dir)
    names = [RECIPE.target, *prepared.rules.model_features]
    values = concat(array(RECIPE.target, *RECIPE.numeric_features), INDICATORS)
    pairs_df = pairwise_correlations(prepared.model_table, values, len(names))
    ordinal_columns = ["ordinal_a", "ordinal_b"]
    label_columns = ["column_a", "column_b"]
    for ordinal, label in zip(ordinal_columns, label_columns, strict=True):
        lookup_df = create_local_table(
            spark, enumerate(names, start=1), f"{ordinal} bigint, {label} string"
        )
        pairs_df = join_lookup(pairs_df, lookup_df, [ordinal])
    return pairs_df.select(*ordinal_columns, *label_columns, "row_count", "correlation")


def standardize_lineitem(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ``lineitem`` measures as z-scores and write the scaler parameters."""
    measures = [finite_or_null(col(name)).alias(name) for name in LINEITEM_MEASURES]
    lineitem_df = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *measures
    )
    scalers = fit_scalers(lineitem_df, LINEITEM_MEASURES)
    write_csv(
        describe_scalers(spark, scalers),
        f"{resolve_output_dir(spark, output)}/scaler_parameters",
    )
    return standardize(lineitem_df, scalers)


@tidy
def save_passenger_rules(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Fit all rules on the labelled passengers, save them under ``folder`` and return the path."""
    path = f"{folder}/rules"
    load_prepared_passengers(spark, data_dir).rules.save(spark, path)
    return path


def fit_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save all preprocessing parameters, then read them back."""
    return read_fitted_values(
        spark, save_passenger_rules(spark, data_dir, resolve_output_dir(spark, output))
    )


@tidy
def apply_fitted_to_new(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the new passengers transformed by the saved rules. No rows are dropped."""
    output_dir = resolve_output_dir(spark, output)
    rules = FittedRules.load(
        spark, save_passenger_rules(spark, data_dir, output_dir), RECIPE
    )
    transformed_df = rules.apply(new_passengers(spark, data_dir))
    return write_model_table(
        transformed_df, rules.encoder.levels, f"{output_dir}/transformed"
    )


def restore_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-transform the model table to inspect the model's inputs as readable values."""
    prepared = load_prepared_passengers(spark, data_dir)
    return select_features(prepared.encoder.restore(prepared.model_table), RECIPE)


@tidy
def fit_train_apply_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit rules on the training split, then write the rules and both transformed splits."""
    split = holdout.hold_out(load_passengers(spark, data_dir), RECIPE)
    rules = split.training.rules
    output_dir = resolve_output_dir(spark, output)

    def write_split(split_name: str, df: DataFrame) -> DataFrame:
        stored_df = write_model_table(
            df, rules.encoder.levels, f"{output_dir}/{split_name}"
        )
        return stored_df.select(
            *split.train.columns, lit(split_name).alias("side"), "is_outlier"
        )

    train_df, test_df, _ = run_concurrently(
        spark,
        lambda: write_split("train", split.train.withColumn("is_outlier", lit(False))),
        lambda: write_split("test", split.test),
        lambda: rules.save(spark, f"{output_dir}/rules"),
    )
    return train_df.unionByName(test_df)


def leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data leakage caused by fitting the scalers before the train/test split."""
    return holdout.leakage_gap(load_passengers(spark, data_dir), RECIPE)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new passengers' levels not seen during fitting, which encode as all zeros."""
    reference_df = load_prepared_passengers(spark, data_dir, RECIPE.categories).kept
    new_df = load_distinct_new_passengers(spark, data_dir)
    unseen_df = drift.unseen_levels(
        reference_df, new_df, RECIPE.categories, RECIPE.id_column
    )
    return unseen_df.withColumnRenamed("row_count", "passenger_count")


def new_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates, outlier rates and means between the new and labelled passengers."""
    reference_df = stage(
        load_distinct_passengers(spark, data_dir).select(*DRIFT_FEATURES)
    )
    return drift.numeric_drift(
        reference_df, load_distinct_new_passengers(spark, data_dir), DRIFT_FEATURES
    )
