"""Streaming jobs for CSV ingestion, deduplication and passenger register upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckwash.concurrency import run_concurrently
from deckwash.operators.missing import nan_to_null
from deckwash.plans.register import PassengerRegister
from deckwash.sources import csv_lines
from deckwash.sources.incremental import AppendTable
from deckwash.streaming.job import (
    StreamJob,
    read_file_stream,
    deduplicate_stream,
    reused,
)


class CsvIngest(StreamJob):
    """Ingest each CSV file in a landing directory exactly once.

    Valid rows go to ``records`` and rejected lines to ``quarantine``. Files must arrive atomically,
    for example via a rename. See ``sources.csv_lines`` for the parsing rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        schema: StructType,
        path: str,
        files_per_batch: int | None = None,
    ):
        lines_df = read_file_stream(
            spark, landing_path, "text", "value string", files_per_batch
        )
        super().__init__(csv_lines.with_file_metadata(lines_df), path)
        self.schema = schema
        location_fields = csv_lines.LOCATION_FIELDS
        error_fields = csv_lines.ERROR_FIELDS
        self.records = AppendTable(
            spark, f"{path}/records", StructType([*location_fields, *schema])
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", StructType([*location_fields, *error_fields])
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(csv_lines.parse_in_read_order(batch, self.schema)) as ordered_df:
            parsed_df = csv_lines.number_lines(ordered_df)
            run_concurrently(
                self.spark,
                lambda: self.records.append(
                    csv_lines.get_accepted_records(parsed_df), batch_id
                ),
                lambda: self.quarantine.append(
                    csv_lines.get_rejected_lines(parsed_df), batch_id
                ),
            )


class DistinctRecords(StreamJob):
    """Deduplicate a stream across batches and append the distinct rows to ``records``."""

    def __init__(self, stream: DataFrame, path: str):
        super().__init__(deduplicate_stream(nan_to_null(stream)), path)
        self.records = AppendTable(self.spark, f"{path}/records", stream.schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append(batch, batch_id)


class RegisterUpdates(StreamJob):
    """Upsert passenger messages into ``register``, which may be seeded with an initial snapshot."""

    def __init__(self, stream: DataFrame, path: str):
        super().__init__(stream, path)
        self.register = PassengerRegister(self.spark, path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.register.merge(batch)
