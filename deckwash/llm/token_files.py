"""Write a corpus as token id files and read it back in full or by document id.

A dataset directory contains ``frames/`` (see `seekable_frames` for the file format) and a Parquet
``manifest/`` that records the file order. Each task attempt writes to unique file names and Spark
commits the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from deckwash.functions.names import column
from deckwash.llm.arrays import list_array, list_values, lengths_to_offsets, run_offsets
from deckwash.llm.seekable_frames import FrameReader, FrameWriter
from deckwash.llm.tables import select_id_and_text, store
from deckwash.llm.text_encoder import TextEncoder
from deckwash.llm.words import binary_array, iter_slices
from deckwash.sources import folders
from deckwash.workspace import release_scratch_tables

TEXT_BYTES_PER_TASK = 160 * 1024**2
MAX_WRITING_TASKS = 100_000
DOCUMENTS_PER_FILE = 250_000
TOKENS_PER_BATCH = 1_000_000

FILES_SCHEMA = "file string, sequence long, first_id long, last_id long, documents long, tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    tokens_per_file: int = 128 * 1024**2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write in id order and return the manifest.

    ``folder`` must be accessible to Arrow on every executor and must not contain a committed
    dataset. Null or empty text is stored as just ``end_id``. Null ids sort first. Rows with
    duplicate ids are all kept, ordered by text hash, and large groups of identical rows are spread
    across tasks. A document is never split across files. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id.")
    spark = docs.sparkSession
    if folders.has_success_marker(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    frames_uri = folders.qualify_path(spark, f"{folder}/frames")
    encoder = TextEncoder.load(tokenizer_path)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _assign_file_numbers(
            _encode(batches, encoder, end_id), tokens_per_file
        )
        for sequence, file_docs in groupby(documents, itemgetter(0)):
            yield _write_file(frames_uri, sequence, file_docs, id_bytes)

    sorted_docs = _range_partition_by_id(
        select_id_and_text(docs, id_column, text_column)
    )
    file_metadata = sorted_docs.mapInArrow(write_partition, FILES_SCHEMA)
    files = store(file_metadata.withColumn("task", spark_partition_id()))
    _with_start_offsets(files).write.parquet(f"{folder}/manifest")
    release_scratch_tables(files)
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (the global token offset) and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    requests = manifest.select(
        "file", "start", lit(None).cast("array<long>").alias("wanted")
    )
    return _read(requests.repartition(max(manifest.count(), 1)), folder, packed)


def read_documents(
    ids_df: DataFrame, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Like `read_token_files`, but read only the frames for the document ids in ``ids_df``.

    Requested ids are deduplicated; null and unknown ids are ignored.
    """
    manifest = ids_df.sparkSession.read.parquet(f"{folder}/manifest").filter(
        "last_id IS NOT NULL"
    )
    # Safe to collect: one row per write task, bounded by MAX_WRITING_TASKS.
    bounds = manifest.groupBy("task").agg(F.min("first_id"), F.max("last_id")).toArrow()
    tasks, mins, maxes = (
        values.to_numpy() for values in bounds.sort_by("task").columns
    )

    @arrow_udf("array<int>")
    def find_candidate_tasks(doc_ids: pa.Array) -> pa.Array:
        values = doc_ids.to_numpy()
        spans = zip(
            maxes.searchsorted(values), mins.searchsorted(values, "right"), strict=True
        )
        return pa.array(
            [tasks[begin:end] for begin, end in spans], pa.list_(pa.int32())
        )

    ids = (
        ids_df.select(column(id_column).cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    requests = (
        ids.withColumn("task", explode(find_candidate_tasks("doc_id")))
        .join(manifest, "task")
        .filter("doc_id BETWEEN first_id AND last_id")
        .groupBy("file", "start")
        .agg(collect_list("doc_id").alias("wanted"))
    )
    return _read(requests, folder, packed=False)


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by id, salting by source partition to spread identical rows."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = min(
        max(math.ceil(text_bytes / TEXT_BYTES_PER_TASK), 2), MAX_WRITING_TASKS
    )
    sort_keys = col("doc_id"), xxhash64("text")
    salted = texts.withColumn("origin", spark_partition_id())
    partitioned = salted.repartitionByRange(n_partitions, *sort_keys, "origin").drop(
        "origin"
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    encode = None
    for batch in batches:
        encode = encode or encoder.start()
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_slices(batch["text"]):
            ids, offsets = list_values(encode(texts))
            for begin, end in pairwise(offsets.tolist()):
                yield next(doc_ids), np.append(ids[begin:end], np.int32(end_id))


def _assign_file_numbers(
    documents: Iterator[tuple[int | None, np.ndarray]], tokens_per_file: int
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Tag each document with a file number, rolling over at the token or document limit."""
    sequence = n_tokens = n_docs = 0
    for doc_id, ids in documents:
        if n_tokens >= tokens_per_file or n_docs >= DOCUMENTS_PER_FILE:
            sequence, n_tokens, n_docs = sequence + 1, 0, 0
        n_tokens, n_docs = n_tokens + len(ids), n_docs + 1
        yield sequence, doc_id, ids


def _write_file(
    frames_uri: str,
    sequence: int,
    docs: Iterable[tuple[int, int | None, np.ndarray]],
    id_bytes: int,
) -> pa.RecordBatch:
    fs, path = _resolve_filesystem(frames_uri)
    fs.create_dir(path)
    name = f"tokens-{uuid.uuid4().hex}.zst"
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    ) as out:
        writer = FrameWriter(out, id_bytes)
        for _, doc_id, ids in docs:
            writer.append(doc_id, ids)
            doc_ids.append(doc_id)
            n_tokens += len(ids)
        writer.finish()
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    metadata = {
        "sequence": sequence,
        "first_id": first_id,
        "last_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": n_tokens,
    }
    row = {field: pa.array([value], pa.int64()) for field, value in metadata.items()}
    return pa.record_batch({"file": [name], **row})


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global token offset, using cumulative sums across and within tasks."""
    totals = files.groupBy("task").agg(F.sum("tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    offset = F.sum("tokens").over(Window.partitionBy("task").orderBy("sequence")) - col(
        "tokens"
    )
    # The single-partition window and the broadcast are bounded by MAX_WRITING_TASKS rows.
    task_starts = broadcast(totals.select("task", task_offset.alias("start")))
    return files.join(task_starts, "task").withColumn("start", col("start") + offset)


def _read(requests: DataFrame, folder: str, packed: bool) -> DataFrame:
    frames_uri = folders.qualify_path(requests.sparkSession, f"{folder}/frames")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(frames_uri)
        for request in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{request['file']}") as file:
                reader = FrameReader(file)
                yield from _read_file(
                    reader, request["start"], request["wanted"], packed
                )

    ids_type = "binary" if packed else "array<int>"
    return requests.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def _read_file(
    reader: FrameReader, start: int, requested_ids: list[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        positions = np.flatnonzero(
            pc.is_in(reader.doc_ids, pa.array(requested_ids, pa.int64()))
        )
    lengths = np.diff(reader.token_offsets)[positions]
    for begin, end in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // TOKENS_PER_BATCH)
    ):
        selected = positions[begin:end]
        ids = np.concatenate(
            [reader.document(position) for position in selected]
        ).astype("<i4")
        offsets = lengths_to_offsets(lengths[begin:end])
        packed_ids = binary_array(ids.view(np.uint8), ids.itemsize * offsets).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(selected),
                "start": start + reader.token_offsets[selected],
                "ids": packed_ids if packed else list_array(ids, offsets),
            }
        )


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping ``s3a`` to Arrow's ``s3``."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
