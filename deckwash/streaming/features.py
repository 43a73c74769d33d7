"""Streaming job that incrementally updates the passenger feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from deckwash.concurrency import run_concurrently
from deckwash.operators.duplicates import latest_per_key
from deckwash.operators.missing import nan_to_null
from deckwash.plans.feature_table import FeatureTable
from deckwash.plans.passengers import KEYED_PASSENGER_RECIPE, VERSION_ORDER
from deckwash.plans.register import (
    KEY_COLUMNS,
    VERSIONED_SCHEMA,
    unidentified_messages_table,
    with_null_version,
)
from deckwash.streaming.job import StreamJob, reused
from deckwash.workspace import stage


class FeatureUpdates(StreamJob):
    """Upsert passenger messages into ``features``, which matches a full rebuild after each batch.

    Stored rows are versioned and only replaced by a newer version, so stale, duplicate or replayed
    messages have no effect. Messages without a passenger ID go to ``unidentified``.
    """

    def __init__(self, stream: DataFrame, path: str, passengers: DataFrame):
        """``passengers`` is the initial snapshot, read only if the table does not exist yet."""
        super().__init__(nan_to_null(stream), path)
        self.features = FeatureTable(
            self.spark, f"{path}/features", VERSIONED_SCHEMA, KEYED_PASSENGER_RECIPE
        )
        self.features.build(with_null_version(passengers))
        self.unidentified = unidentified_messages_table(self.spark, path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            run_concurrently(
                self.spark,
                lambda: self._correct(batch.filter("passenger_id IS NOT NULL")),
                lambda: self.unidentified.merge(batch.filter("passenger_id IS NULL")),
            )

    def _correct(self, messages: DataFrame) -> None:
        latest_df = stage(
            latest_per_key(
                messages.select(*VERSIONED_SCHEMA.names), KEY_COLUMNS, VERSION_ORDER
            )
        )
        version = struct(*VERSION_ORDER)
        stored_df = self._rivals(latest_df).select(
            *KEY_COLUMNS, version.alias("_stored")
        )
        is_newer = isnull("_stored") | (version > col("_stored"))
        self.features.refresh(
            latest_df.join(stored_df, KEY_COLUMNS, "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def _rivals(self, messages: DataFrame) -> DataFrame:
        """Return the stored records that may take precedence over ``messages``.

        Any versioned message supersedes the initial snapshot, so its rows are read only when some
        messages are unversioned.
        """
        unversioned_df = messages.filter(
            " AND ".join(f"{name} IS NULL" for name in VERSION_ORDER)
        )
        predicate = self.features.is_revised() if unversioned_df.isEmpty() else None
        return self.features.table.read_keys(messages, among=predicate)
