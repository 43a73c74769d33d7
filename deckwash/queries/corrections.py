"""Jobs that upsert new and corrected passengers from the change feed into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckwash.operators.duplicates import latest_per_key
from deckwash.plans.feature_table import FeatureTable
from deckwash.plans.passengers import PASSENGER_COLUMNS, PASSENGER_SCHEMA, VERSION_ORDER
from deckwash.plans.register import PassengerRegister
from deckwash.queries.common import (
    RECIPE,
    load_feed,
    resolve_output_dir,
    load_passengers,
)


def upsert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the labelled passengers, upsert the feed and return one row per passenger."""
    register = PassengerRegister(spark, resolve_output_dir(spark, output))
    register.start_from(load_passengers(spark, data_dir))
    register.merge(load_feed(spark, data_dir))
    return register.current()


def refresh_after_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the feature table, upsert the feed and return the rows that changed."""
    table = FeatureTable(
        spark, resolve_output_dir(spark, output), PASSENGER_SCHEMA, RECIPE
    )
    table.build(load_passengers(spark, data_dir))
    keyed_df = load_feed(spark, data_dir).filter("passenger_id IS NOT NULL")
    latest_df = latest_per_key(keyed_df, ["passenger_id"], VERSION_ORDER)
    return table.refresh(latest_df.select(*PASSENGER_COLUMNS)).select(
        "passenger_id", "change_kind", *RECIPE.filled, *RECIPE.group_size.outputs
    )
