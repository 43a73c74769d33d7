"""Shared similarity join helpers: blocked pairwise comparison and connected component labelling.

Exact duplicates are collapsed into one member with a ``key``, the minimum ``id`` and a ``copies``
count. Members are compared within cells, each a pair of blocks of bounded size, and every similar
pair belongs to exactly one cell. A cell emits only each member's link count and the minimum id in
its local component. Pairs never leave a task, so a very large group costs time but not memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, zeroifnull

from deckwash.llm.arrays import run_offsets, sum_by_group
from deckwash.llm.components import connected_components, local_component_labels
from deckwash.llm.tables import skew_safe_left_join, store
from deckwash.workspace import release_scratch_tables

# Takes a batch of complete cells and their offsets, and yields the row indices of matching pairs
# for one group of consecutive cells at a time.
type PairFinder = Callable[
    [pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def compare_in_cells(
    members: DataFrame, cell: Sequence[str], find: PairFinder
) -> DataFrame:
    """Return ``key``, ``id``, ``n_links`` and ``root`` for each matched member of each cell."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_cell(batches, cell):
            yield _summarise_links(batch, find(batch, offsets))

    partitioned = members.repartition(*cell).sortWithinPartitions(*cell)
    return store(
        partitioned.mapInArrow(
            compare_partition, "key binary, id long, n_links long, root long"
        )
    )


def assign_components(
    df: DataFrame, members: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to a DataFrame with ``id`` and ``key`` columns.

    Rows with a null key become singleton components.
    """
    components = connected_components(summaries.select("id", "root"))
    link_counts = summaries.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    labelled = skew_safe_left_join(
        members.select("key", "id", "copies"), components.toDF("id", "root"), "id"
    )
    assignments = store(
        labelled.join(link_counts, "key", "left")
        .selectExpr(
            "key", "nvl(n_links, 0) + copies - 1 AS n_links", "nvl(root, id) AS root"
        )
        .filter("n_links > 0 OR root != id")
    )
    release_scratch_tables(components, summaries)
    defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("root", "id"),
    }
    return (
        skew_safe_left_join(df, assignments, "key")
        .withColumns(defaults)
        .drop("key", "root")
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], cell: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches on cell boundaries so that no cell spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(rows[name].to_numpy() for name in cell))[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _summarise_links(
    batch: pa.RecordBatch, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in pairs:
        if len(left):
            start = min(left.min(), right.min())
            size = max(left.max(), right.max()) + 1 - start
            link_counts[start : start + size] += sum_by_group(
                left - start, copies[right], size
            )
            link_counts[start : start + size] += sum_by_group(
                right - start, copies[left], size
            )
            roots[start : start + size] = start + local_component_labels(
                left - start, right - start, size
            )
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    summary = {
        "key": batch["key"],
        "id": ids,
        "n_links": link_counts,
        "root": min_ids[roots],
    }
    return pa.record_batch(summary).filter(link_counts > 0)
