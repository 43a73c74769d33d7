"""Individual pipeline steps, each applied in isolation to the raw datasets.

The full recipe only exposes the combined result of its steps. These jobs show the effect of one
step on otherwise unprocessed data, which helps when developing a recipe for a new source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from deckwash.functions import missing, numbers, text
from deckwash.operators import (
    charts,
    checks,
    duplicates,
    encoding,
    impute,
    outliers,
    scaling,
)
from deckwash.operators.joins import with_group_size
from deckwash.operators.missing import (
    missing_report,
    nan_to_null,
    table_overview,
    table_shape,
)
from deckwash.operators.quality import quality_report
from deckwash.operators.reshape import preview
from deckwash.plans import passengers, stages
from deckwash.queries.common import (
    RECIPE,
    load_distinct_new_passengers,
    load_feed,
    load_feed_records,
    new_passengers,
    resolve_output_dir,
)
from deckwash.sources.files import read_csv, write_csv, write_json
from deckwash.workspace import stage

NUMERIC_FEATURES = ("age", "sibsp", "parch", "fare")


def export_new_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated new passengers to CSV and read them back."""
    deduplicated_df = duplicates.drop_duplicates(new_passengers(spark, data_dir))
    path = f"{resolve_output_dir(spark, output)}/new_passengers"
    write_csv(deduplicated_df, path)
    return read_csv(spark, path, deduplicated_df.schema)


def export_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the messages to JSON with a nested passenger struct and read them back."""
    passenger_struct = struct(*passengers.PASSENGER_COLUMNS).alias("passenger")
    messages_df = nan_to_null(load_feed(spark, data_dir)).select(
        "feed_id", passenger_struct
    )
    stored_df = write_json(messages_df, f"{resolve_output_dir(spark, output)}/messages")
    return stored_df.select("feed_id", "passenger.*")


def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's column names and types, with its row and column counts."""
    return table_overview(load_feed(spark, data_dir))


def first_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the raw new passenger table, ordered by ID."""
    return preview(nan_to_null(new_passengers(spark, data_dir)), "passenger_id")


def new_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality report for the new passenger table."""
    return quality_report(new_passengers(spark, data_dir), "passenger_id").drop(
        "ordinal"
    )


def feed_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value count and percentage for each feed column."""
    report_df = missing_report(load_feed(spark, data_dir))
    return report_df.select("column_name", "missing_count", "missing_percent")


def feed_missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's shape and total missing-value count."""
    return table_shape(load_feed(spark, data_dir))


def feed_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate passenger records in the feed."""
    return duplicates.duplicate_count(load_feed_records(spark, data_dir))


def feed_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the passenger records in the feed."""
    return duplicates.drop_duplicates(load_feed_records(spark, data_dir))


def feed_survival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the feed's survival labels, including invalid codes."""
    return charts.target_rate(load_feed(spark, data_dir), "survived")


def new_list_is_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the new passenger table for missing values."""
    return checks.check_no_missing(new_passengers(spark, data_dir))


def new_list_ids_are_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the new passenger table for duplicate IDs."""
    return checks.check_unique_key(new_passengers(spark, data_dir), "passenger_id")


def new_list_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of new passengers' numeric features, exposing sentinels such as 999."""
    return charts.histogram(new_passengers(spark, data_dir), NUMERIC_FEATURES)


def new_list_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and standard IQR fences for new passengers' numeric features."""
    raw_df = new_passengers(spark, data_dir)
    return outliers.outlier_summary(
        raw_df,
        outliers.fit_quartiles(raw_df, NUMERIC_FEATURES),
        [outliers.STANDARD_IQR_MULTIPLIER],
    )


def new_list_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop extreme age and fare outliers from the new passenger table, using its own fences."""
    return stages.screen_outliers(
        nan_to_null(new_passengers(spark, data_dir)), RECIPE
    ).kept


def new_list_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new passengers outside that table's extreme age or fare fences, with the reason."""
    return stages.screen_outliers(
        nan_to_null(new_passengers(spark, data_dir)), RECIPE
    ).removed


def new_list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform new passengers to the cleaned schema, without imputation or outlier removal."""
    features_df = stages.derive_features(new_passengers(spark, data_dir), RECIPE)
    return stages.select_features(features_df, RECIPE)


def messages_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with the message count for its ticket, including redeliveries."""
    tickets_df = load_feed(spark, data_dir).select("feed_id", "ticket")
    return with_group_size(tickets_df, ["ticket"], "group_size")


def title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw title from each name, or null if the name has no title."""
    raw_title = passengers.extract_title(col("name")).alias("title")
    return new_passengers(spark, data_dir).select("passenger_id", raw_title)


def recoded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map title synonyms to their canonical form, leaving other titles unchanged."""
    title = text.recode(col("title"), passengers.TITLE_SYNONYMS)
    return title_spellings(spark, data_dir).withColumn("title", title)


def collapsed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rare recoded titles into a single category."""
    title = text.collapse_rare(
        col("title"), passengers.COMMON_TITLES, passengers.RARE_TITLE
    )
    return recoded_titles(spark, data_dir).withColumn("title", title)


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the family size for each message."""
    return load_feed(spark, data_dir).select(
        "feed_id", passengers.family_size().alias("family_size")
    )


def lone_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message's passenger travels without family."""
    is_alone = numbers.equals_flag(passengers.family_size(), 1)
    return load_feed(spark, data_dir).select("feed_id", is_alone.alias("is_alone"))


def fares_per_family_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each message's fare by family size; null if invalid counts make the size zero."""
    fare_per_member = numbers.per_member_share(col("fare"), passengers.family_size())
    return nan_to_null(load_feed(spark, data_dir)).select(
        "feed_id", fare_per_member.alias("fare_per_member")
    )


def known_cabins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message has a cabin value."""
    cabin_known = missing.presence_flag(col("cabin"))
    return load_feed(spark, data_dir).select(
        "feed_id", cabin_known.alias("cabin_known")
    )


def cabin_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deck letter for each message, or null if the cabin is missing."""
    deck = text.first_character(col("cabin"))
    return load_feed(spark, data_dir).select("feed_id", deck.alias("deck"))


def filled_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing deck letters with the ``UNKNOWN`` placeholder."""
    return impute.fill_values(
        cabin_decks(spark, data_dir), {"deck": passengers.UNKNOWN}
    )


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's ticket class to a categorical label."""
    return load_feed(spark, data_dir).select(
        "feed_id", text.as_label(col("pclass")).alias("pclass")
    )


def group_filled_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new passengers' ages with that table's group medians and record each age's source."""
    group_keys = RECIPE.median_fills["age"]
    ages_df = stage(
        load_distinct_new_passengers(spark, data_dir).select(
            "passenger_id", *group_keys, "age"
        )
    )
    return (
        impute.fit_median_fill(ages_df, "age", group_keys)
        .apply(ages_df, "fill_source")
        .drop(*group_keys)
    )


def median_filled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new passengers' missing ages and fares with the overall medians."""
    df = new_passengers(spark, data_dir).select("passenger_id", *RECIPE.screened)
    return impute.fill_values(df, impute.fit_medians(df, RECIPE.screened))


def mode_filled_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing embarkation ports with the mode."""
    df = load_feed(spark, data_dir).select("feed_id", "embarked")
    return impute.fill_values(df, impute.fit_modes(df, ["embarked"]))


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the sex and embarkation port in each message."""
    df = load_feed(spark, data_dir).select("feed_id", "sex", "embarked")
    return encoding.one_hot(df, encoding.fit_levels(df, ["sex", "embarked"]))


def standardized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each message's numeric features to z-scores."""
    df = load_feed(spark, data_dir).select("feed_id", *NUMERIC_FEATURES)
    return scaling.standardize(df, scaling.fit_scalers(df, NUMERIC_FEATURES))
