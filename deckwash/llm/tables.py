"""Shared DataFrame helpers for preparing operator inputs and joining results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    unhex,
    xxhash64,
    zeroifnull,
)

from deckwash.functions.names import column
from deckwash.operators.joins import join_lookup
from deckwash.session import set_if_unset
from deckwash.workspace import stage

# Tables that grow with the corpus are broadcast only if their measured size is below this limit.
BROADCAST_BYTES = 8 * 1024**2

# Rows are replicated in chunks of at most this many copies.
COPIES_PER_RUN = 1000

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Arrow batches can reach 64 MB by default, and the JVM and Python worker each buffer several.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )


def estimate_row_bytes() -> Column:
    """Estimate the in-memory size of a `select_id_and_text` row, in bytes."""
    return zeroifnull(octet_length("text")).cast("long") + 64


def row_digest(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Return a 16-byte digest of id and text that distinguishes rows with null or duplicate ids."""
    doc_id = column(id_column).cast("long")
    text = column(text_column).cast("string")
    parts = coalesce(doc_id, lit(0)), xxhash64(text, doc_id.isNull(), text.isNull())
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in parts)))


def uniform_hash(seed: int, key: str = "doc_id") -> Column:
    """Hash the ``key`` column to a uniform value in [0, 1) that is deterministic across retries."""
    return pmod(xxhash64(key, lit(seed)), lit(2**52)) / 2**52


def binary_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` row per document with consistent 0/1 labels.

    Null ids, non-binary labels and documents with conflicting labels are dropped.
    """
    return (
        labels.select(
            column(id_column).cast("long").alias("doc_id"),
            column(label_column).cast("double").alias("label"),
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def skew_safe_left_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left-join a materialized lookup table with unique keys, avoiding skew from hot keys."""
    return join_lookup(rows, lookup_df, keys, BROADCAST_BYTES)


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row by its ``copies`` value, exploding in chunks to bound the array size."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1, copies, {COPIES_PER_RUN})) AS run"
    )
    chunk_end = f"least(run + {COPIES_PER_RUN - 1}, copies)"
    replicated = chunks.selectExpr("*", f"explode(sequence(run, {chunk_end})) AS copy")
    return replicated.drop("copies", "run", "copy")


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Apply BATCH_SETTINGS to the DataFrame's session unless a batch size is already configured."""
    set_if_unset(df.sparkSession, BATCH_SETTINGS)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in shared storage and clean up its shuffle files.

    Downstream stages recover from that table after executor loss, so the shuffle files would only
    waste disk space until the driver's next garbage collection.
    """
    limit_arrow_batch_size(df)
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
