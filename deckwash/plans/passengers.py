"""Passenger data schemas and the recipe that prepares the data for a survival model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from deckwash.functions.missing import fill_constant, presence_flag
from deckwash.functions.numbers import equals_flag, row_sum
from deckwash.functions.text import collapse_rare, extract_stripped, first_character
from deckwash.plans.recipe import Duplicates, GroupSize, Recipe

PASSENGER_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("survived", LongType()),
        StructField("pclass", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", LongType()),
        StructField("parch", LongType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
    ]
)
PASSENGER_COLUMNS = tuple(PASSENGER_SCHEMA.names)

# Each message in the booking desk feed contains a full passenger record.
FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("recorded_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *PASSENGER_SCHEMA,
    ]
)
# Sort keys for a passenger's messages; the last message is the current version.
VERSION_ORDER = ("recorded_at", "feed_id")

# Names have the format "Surname, Title. Given names". These constants define the title regex,
# the title synonyms, the titles to keep, and the label for all other titles.
TITLE_PATTERN = r"\A[^,]*+,([^.]*+)\."
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")
RARE_TITLE = "Rare"

# The label for a missing cabin or deck.
UNKNOWN = "Unknown"


def extract_title(name: Column) -> Column:
    """Extract the title as spelled in the name, or null if there is none."""
    return extract_stripped(name, TITLE_PATTERN)


def normalize_title(raw_title: Column) -> Column:
    """Map a title to one of the common titles or ``Rare``. Matching is case-sensitive."""
    return collapse_rare(raw_title, COMMON_TITLES, RARE_TITLE, TITLE_SYNONYMS)


def family_size() -> Column:
    """Return the number of relatives aboard, plus one for the passenger."""
    return row_sum(col("sibsp"), col("parch"), plus=1)


def passenger_features() -> dict[str, Column]:
    """Return the row-level feature expressions, keyed by column name."""
    family_count = family_size()
    cabin = col("cabin")
    return {
        "title": normalize_title(extract_title(col("name"))),
        "family_size": family_count,
        "is_alone": equals_flag(family_count, 1),
        "cabin_known": presence_flag(cabin),
        "deck": fill_constant(first_character(cabin), UNKNOWN),
    }


# The role of each passenger column and the column order of the output tables. Safe for any
# passenger dataset, because only rows that match in every column count as duplicates.
PASSENGER_RECIPE = Recipe(
    id_column="passenger_id",
    target="survived",
    row_features=passenger_features,
    group_size=GroupSize(
        "ticket", "ticket_group_size", shares={"fare_per_person": "fare"}
    ),
    derived_order=(
        "title",
        "family_size",
        "is_alone",
        "ticket_group_size",
        "fare_per_person",
        "cabin_known",
        "deck",
    ),
    median_fills={"age": ("sex", "pclass", "title")},
    mode_fills=("embarked",),
    tally_fills=True,
    screened=("age", "fare"),
    features=(
        "pclass",
        "sex",
        "age",
        "sibsp",
        "parch",
        "fare",
        "embarked",
        "title",
        "deck",
        "cabin_known",
        "family_size",
        "is_alone",
        "ticket_group_size",
        "fare_per_person",
    ),
    categories=("pclass", "sex", "embarked", "title", "deck"),
    scaled=(
        "age",
        "sibsp",
        "parch",
        "fare",
        "family_size",
        "ticket_group_size",
        "fare_per_person",
    ),
    # The description of the cabin column in the imputation details.
    notes={
        "cabin_handling": "Converted to Deck and CabinKnown; missing decks marked Unknown"
    },
)

# For datasets where rows with the same passenger_id are guaranteed to be exact duplicates.
KEYED_PASSENGER_RECIPE = replace(PASSENGER_RECIPE, duplicates=Duplicates.SAME_ID)
