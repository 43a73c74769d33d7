"""Base class and helpers for checkpointed streaming jobs with idempotent batch writes.

Spark logs each micro-batch's offsets before running it and replays it with the same batch ID after
an interruption. The tables in ``sources.incremental`` key their writes by batch ID, which gives
exactly-once semantics. No job uses a watermark, so late data is never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deckwash.functions.digests import record_digest
from deckwash.session import set_if_unset
from deckwash.sources import folders
from deckwash.workspace import tidy

# Process large backlogs in batches of this size to limit the work lost to an interruption.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# Streaming state holds every message key, which is too much to keep on the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint under ``path``. Reuse the path to resume."""

    def __init__(self, stream: DataFrame, path: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.path = path

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if it is omitted.

        Uses the RocksDB state store unless the session configures another provider.
        """
        set_if_unset(self.spark, STREAM_SETTINGS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(tidy(self.store))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all input received since the last run and block until done."""
        self.start().awaitTermination()


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving at ``path`` as a stream, regardless of modification time."""
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        path = f"{folders.escape_pattern(path[:-1])}[{path[-1]}]"
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).load(path)


def deduplicate_stream(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate by ``key`` or by all columns, emitting each row in the first batch that has it.

    State holds only the key or a 256-bit row digest. Streaming ``dropDuplicates`` shuffles all
    duplicates of a key to one task, so each Arrow batch is deduplicated first to reduce skew.
    """
    if key is None:
        keyed_df = stream.withColumn("_record", record_digest(stream, stream.columns))
        return deduplicate_stream(keyed_df, "_record").drop("_record")

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch across multiple writes so its input is read and its state updated only once."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()
