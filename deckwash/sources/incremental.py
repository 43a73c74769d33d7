"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to a directory named after its ID and becomes visible only once the write
commits. Rewriting a batch ID overwrites the previous attempt, so replays are idempotent.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deckwash.functions.names import column, columns_named
from deckwash.operators.joins import split_by_possible_match
from deckwash.operators.reshape import select_columns
from deckwash.sources import folders
from deckwash.sources.files import write_parquet
from deckwash.workspace import is_small, create_local_table, pin, stage

BATCH_PREFIX = "batch="

# Up to this many lookup keys are pushed down so the Parquet reader can skip non-matching pages.
MAX_PUSHED_KEYS = 1_000
ROWS_PER_PAGE = 2_000

# Longer IN lists are pushed down only as a min/max range.
KEYS_PER_LIST = 10

# Rewrite the snapshot once accumulated changes reach this fraction of its size.
SNAPSHOT_THRESHOLD_RATIO = 0.25


class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(
        self, rows: DataFrame, batch_id: int, options: Mapping | None = None
    ) -> None:
        """Write ``rows`` as batch ``batch_id`` with the given Parquet options."""
        if self.has(batch_id + 1):
            raise _out_of_order_error(self.path, batch_id)
        write_parquet(
            select_columns(rows, self.schema.names), self.folder(batch_id), options
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/{BATCH_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.has_success_marker(self.spark, self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = folders.list_completed_subfolders(self.spark, self.path)
        return sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _scan(self.spark, self.schema, [*map(self.folder, self.batch_ids())])


class MergeTable:
    """A merge-on-read table with one row per key, updated by consecutive batches of upserts.

    ``combine`` reduces rows to one per key, for example by taking the latest version or a sum. Its
    result must not depend on how the rows are batched. Keys must not be null.

    A merge writes only its own changes. Every ``compact_every`` batches, all changes since the last
    snapshot are compacted, which bounds the number of directories per read. The snapshot is only
    rewritten once the changes reach ``SNAPSHOT_THRESHOLD_RATIO`` of its size, so merge cost scales
    with change volume rather than table size. Files are sorted by key for cheap point lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine
        self.compact_every = compact_every
        level_names = ("changes", "folds", "snapshots")
        self._levels = [
            AppendTable(spark, f"{path}/{name}", schema) for name in level_names
        ]
        self.changes, self.folds, self.snapshots = self._levels

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if the table does not exist yet."""
        batch_id = self._last_seen
        while self._level_of(batch_id):
            self._last_seen, batch_id = batch_id, batch_id + 1
        return batch_id

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from rows with unique keys. No-op if the table already exists."""
        if self.next_batch_id() == 0:
            self._write(self.snapshots, rows, 0)

    def merge(
        self, rows: DataFrame, batch_id: int | None = None, combined: bool = False
    ) -> None:
        """Upsert ``rows`` as the next batch or as a replay of the last batch.

        Pass ``batch_id`` unless merging the same rows twice is idempotent. Set ``combined`` to skip
        a shuffle if the input already has one row per key.
        """
        next_id = self.next_batch_id()
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id - 1:
            raise _out_of_order_error(self.path, batch_id)
        if batch_id > next_id:
            raise ValueError(f"{self.path} lacks the batches before {batch_id}.")
        rows = select_columns(rows, self.schema.names)
        paths = self._parts(batch_id)
        level = self._level_of(batch_id) or self._choose_level(batch_id, paths)
        to_compact = {self.snapshots: paths, self.folds: paths[1:], self.changes: []}[
            level
        ]
        if to_compact:
            rows = self._scan(to_compact).union(rows)
        self._write(
            level, rows if combined and not to_compact else self.combine(rows), batch_id
        )

    def read(self, before: int | None = None, *, may_store: bool = False) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``.

        Regardless of change volume, only snapshot rows that may match a change are shuffled. Set
        ``may_store`` to materialize the merged rows in a scratch table for multi-pass callers.
        """
        paths = self._parts(before)
        snapshot_df = self._scan(paths[:1])
        if len(paths) <= 1:
            return snapshot_df
        changes_df = self._scan(paths[1:])
        candidates_df, unchanged_df = split_by_possible_match(
            snapshot_df, changes_df, self.keys
        )
        merged_df = self.combine(changes_df.unionByName(candidates_df))
        merged_df = stage(merged_df) if may_store else merged_df
        return select_columns(unchanged_df.unionByName(merged_df), self.schema.names)

    def read_keys(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        *,
        among: Column | None = None,
    ) -> DataFrame:
        """Like ``read``, but return only the rows whose keys appear in ``lookup_df``.

        Small lookups read one page per key; large ones scan the table. ``among`` filters the stored
        rows before they are combined and is pushed down to skip non-matching pages.
        """
        paths = self._parts(before)
        stored_df = (
            self._scan(paths) if among is None else self._scan(paths).filter(among)
        )
        if not paths:
            return stored_df
        keys = pin(select_columns(lookup_df, self.keys))
        if (
            is_small(keys)
            and len(key_rows := keys.head(MAX_PUSHED_KEYS + 1)) <= MAX_PUSHED_KEYS
        ):
            key_chunks = batched((row[0] for row in key_rows), KEYS_PER_LIST)
            predicates = (column(self.keys[0]).isin(*chunk) for chunk in key_chunks)
            stored_df = stored_df.filter(reduce(or_, predicates, lit(False)))
        else:
            stored_df, _ = split_by_possible_match(stored_df, keys, self.keys)
        return self.combine(stored_df.join(keys, self.keys, "left_semi"))

    def superseded_folders(self) -> list[str]:
        """List directories no longer needed by reads or replays, for a retention job to delete."""
        next_id = self.next_batch_id()
        active_paths = {*self._parts(next_id), *self._parts(next_id - 1)}
        all_paths = [
            level.folder(n)
            for level in reversed(self._levels)
            for n in level.batch_ids()
        ]
        return [path for path in all_paths if path not in active_paths]

    @cached_property
    def _last_seen(self) -> int:
        """Latest batch ID from a one-time listing. Newer batches are found by probing forward."""
        return max((n for level in self._levels for n in level.batch_ids()), default=0)

    def _level_of(self, batch_id: int) -> AppendTable | None:
        return next((level for level in self._levels if level.has(batch_id)), None)

    def _parts(self, before: int | None) -> list[str]:
        """Return the snapshot path, then the change paths, for the state prior to ``before``."""
        paths, batch_id = [], (self.next_batch_id() if before is None else before) - 1
        while batch_id >= 0 and self.changes.has(batch_id):
            paths, batch_id = [self.changes.folder(batch_id), *paths], batch_id - 1
        if batch_id >= 0 and self.folds.has(batch_id):
            paths.insert(0, self.folds.folder(batch_id))
            batch_id = max(n for n in self.snapshots.batch_ids() if n < batch_id)
        return [self.snapshots.folder(batch_id), *paths] if batch_id >= 0 else []

    def _choose_level(self, batch_id: int, paths: list[str]) -> AppendTable:
        if batch_id % self.compact_every:
            return self.changes
        sizes = [
            folders.get_total_bytes(self.spark, folders.escape_pattern(path))
            for path in paths
        ]
        is_below_threshold = (
            0 < sum(sizes[1:]) < SNAPSHOT_THRESHOLD_RATIO * sum(sizes[:1])
        )
        return self.folds if is_below_threshold else self.snapshots

    def _write(self, level: AppendTable, rows: DataFrame, batch_id: int) -> None:
        sorted_df = rows.sortWithinPartitions(*columns_named(self.keys))
        level.append(
            sorted_df, batch_id, {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return _scan(self.spark, self.schema, paths)


def _scan(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_table(spark, [], schema)
    )


def _out_of_order_error(path: str, batch_id: int) -> ValueError:
    return ValueError(
        f"{path} is already past batch {batch_id}. Was its stream's checkpoint lost?"
    )
