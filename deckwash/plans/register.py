"""The persisted passenger table, updated incrementally from the booking desks' message feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deckwash.concurrency import run_concurrently
from deckwash.operators.duplicates import latest_per_key
from deckwash.operators.missing import nan_to_null
from deckwash.plans.passengers import FEED_SCHEMA, PASSENGER_COLUMNS, VERSION_ORDER
from deckwash.sources.incremental import MergeTable

KEY_COLUMNS = ["passenger_id"]
VERSIONED_SCHEMA = StructType(
    [FEED_SCHEMA[name] for name in (*PASSENGER_COLUMNS, *VERSION_ORDER)]
)


def with_null_version(passengers: DataFrame) -> DataFrame:
    """Add null version columns so that any feed message supersedes these records."""
    null_columns = {
        name: lit(None).cast(FEED_SCHEMA[name].dataType) for name in VERSION_ORDER
    }
    return passengers.withColumns(null_columns)


def unidentified_messages_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table under ``path`` that stores deduplicated messages with no passenger id."""
    return MergeTable(
        spark, f"{path}/unidentified", FEED_SCHEMA, ["feed_id"], DataFrame.distinct
    )


class PassengerRegister:
    """Stores the latest record per passenger and quarantines messages with no passenger id.

    Records are versioned and only the latest version is kept, so merges are idempotent and
    independent of message order and batching.
    """

    def __init__(self, spark: SparkSession, path: str):
        keep_latest = partial(latest_per_key, keys=KEY_COLUMNS, order_by=VERSION_ORDER)
        self.spark = spark
        self.records = MergeTable(
            spark, f"{path}/records", VERSIONED_SCHEMA, KEY_COLUMNS, keep_latest
        )
        self.unidentified = unidentified_messages_table(spark, path)

    def start_from(self, passengers: DataFrame) -> None:
        """Initialize the register from a snapshot, whose records any feed message supersedes.

        Rows with the same passenger id are assumed to be exact duplicates.
        """
        self.records.start_from(
            with_null_version(nan_to_null(passengers).dropDuplicates(KEY_COLUMNS))
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert passenger records and quarantine messages with no passenger id."""
        messages = nan_to_null(messages)
        run_concurrently(
            self.spark,
            lambda: self.records.merge(messages.filter("passenger_id IS NOT NULL")),
            lambda: self.unidentified.merge(messages.filter("passenger_id IS NULL")),
        )

    def current(self) -> DataFrame:
        """Return each passenger's latest record, with its source message id as ``last_feed_id``."""
        return self.records.read().selectExpr(
            *PASSENGER_COLUMNS, "feed_id AS last_feed_id"
        )
