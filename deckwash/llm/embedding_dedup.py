"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

In each hash table, a vector's signature encodes which side of each random hyperplane it lies on.
Vectors that share a signature are compared by exact cosine similarity, and the resulting links are
grouped into connected components. A pair is counted only in the first table where it collides.
A large group of near-duplicates collides in almost every table, so its pairs are compared only in
its largest bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from deckwash.functions.names import column
from deckwash.llm.arrays import (
    list_values,
    concat_ranges,
    matrix_to_lists,
    run_offsets,
    segment_sums,
)
from deckwash.llm.links import compare_in_cells, assign_components
from deckwash.llm.tables import skew_safe_left_join, store
from deckwash.workspace import tidy

VECTORS_PER_BLOCK = 512

# Small cells (block pairs) are batched into one matrix multiplication of about this many rows.
ROWS_PER_TILE = 64

# Signatures are shortened until the target recall needs at most this many hash tables.
PREFERRED_MAX_TABLES = 128

BUCKET = ("scope", "table", "signature")
CELL = (*BUCKET, "low", "high")


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with ``tables`` hash tables and signatures of ``bits`` bits.

    The hyperplanes are determined by the seed and the vector dimension.
    """

    tables: int
    bits: int
    seed: int

    @classmethod
    def plan(
        cls, rows: int, threshold: float, miss_rate: float, seed: int
    ) -> Hyperplanes:
        """Choose enough bits to separate unrelated vectors and enough tables for ``miss_rate``."""
        collision_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        for num_bits in range(min(rows.bit_length() + 2, 62), 0, -1):
            num_tables = math.ceil(
                math.log(miss_rate) / math.log1p(-(collision_prob**num_bits))
            )
            if num_tables <= PREFERRED_MAX_TABLES:
                break
        return cls(num_tables, num_bits, seed)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one signature per vector and hash table."""
        rng = np.random.default_rng(self.seed)
        planes = rng.normal(size=(self.tables, vectors.shape[1], self.bits))
        bit_weights = 1 << np.arange(self.bits)
        return np.column_stack(
            [(vectors @ normals > 0) @ bit_weights for normals in planes]
        )


@tidy
def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    miss_rate: float = 1e-6,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same dimension are linked if their cosine similarity, in double precision, is
    at least ``threshold``. If ``within`` names a column, they must also have the same non-null
    value in it. There are no false positives. A pair at the threshold is missed with probability
    ``miss_rate``, and more similar pairs are missed less often.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are rows with a null id, which are kept with a null ``component_id``. Duplicate rows are
    linked to each other. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1).")
    vector = column(vector_column)
    group = column(within) if within else lit(0)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = embeddings.select(
        column(id_column).cast("long").alias("id"),
        when(group.isNotNull(), xxhash64(group, size(vector))).alias("scope"),
        vector.alias("vector"),
    )
    rows = store(
        vectors.withColumn(
            "key", arrow_udf(_vector_digests, "binary")("id", "scope", "vector")
        )
    )
    planes = Hyperplanes.plan(rows.count(), threshold, miss_rate, seed)
    distinct_vectors = _with_hot_bucket(
        store(_distinct_signed_vectors(rows, planes)), block_size
    )
    cells = _assign_block_pairs(distinct_vectors, block_size)
    link_summaries = compare_in_cells(cells, CELL, partial(_similar_pairs, threshold))
    return assign_components(
        rows.select("id", "key"), distinct_vectors, link_summaries
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _vector_digests(ids: pa.Array, scopes: pa.Array, vectors: pa.Array) -> pa.Array:
    """Return a 128-bit digest of each row's scope and vector, or null if the row is invalid."""
    values, offsets = list_values(vectors)
    is_valid = (segment_sums(~np.isfinite(values), offsets) == 0) & (
        segment_sums(values != 0, offsets) > 0
    )
    is_valid &= np.array(ids.is_valid()) & np.array(scopes.is_valid())
    seeds = scopes.fill_null(0).to_numpy().view(np.uint64).tolist()
    digests = [
        xxhash.xxh3_128_digest(values[start:end], seed)
        for seed, (start, end) in zip(seeds, pairwise(offsets), strict=True)
    ]
    return pa.array(digests, pa.binary(), mask=~is_valid)


def _distinct_signed_vectors(rows: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Deduplicate the valid vectors and add their LSH signatures."""

    @arrow_udf("array<long>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        values, offsets = list_values(vectors)
        dims = np.diff(offsets)
        signatures = np.zeros((len(vectors), planes.tables), np.int64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            matrix = values[concat_ranges(offsets[indices], dims[indices])].reshape(
                -1, dim
            )
            signatures[indices] = planes.signatures(_rescale_vectors(matrix))
        return matrix_to_lists(signatures)

    value_aggs = (any_value(name).alias(name) for name in ("scope", "vector"))
    grouped = rows.filter("key IS NOT NULL").groupBy("key")
    distinct_vectors = grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *value_aggs
    )
    return distinct_vectors.withColumn("signatures", compute_signatures("vector"))


def _explode_buckets(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per vector and hash table, with the bucket key and its hash, ``name``."""
    signatures = posexplode("signatures").alias("table", "signature")
    return vectors.select(*columns, "scope", signatures).withColumn(
        "name", xxhash64(*BUCKET)
    )


def _with_hot_bucket(vectors: DataFrame, block_size: int) -> DataFrame:
    """Add ``crowd``, the hash of each vector's largest bucket above ``block_size`` (0 if none)."""
    entries = _explode_buckets(vectors, "key")
    hot_buckets = store(
        entries.groupBy("name").count().filter(col("count") > block_size)
    )
    if hot_buckets.isEmpty():
        return vectors.withColumn("crowd", lit(0).cast("long"))
    largest_bucket = F.max(struct("count", "name"))["name"].alias("crowd")
    hot_bucket_by_key = (
        skew_safe_left_join(entries, hot_buckets, "name")
        .filter("count IS NOT NULL")
        .groupBy("key")
        .agg(largest_bucket)
    )
    return skew_safe_left_join(vectors, store(hot_bucket_by_key), "key").fillna(
        0, "crowd"
    )


def _assign_block_pairs(vectors: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into blocks and replicate each vector to the block pairs that include its own.

    Vectors assigned to the same hot bucket (``crowd``) are compared in that bucket. In any other
    bucket, the largest such group (``guests``) gets separate blocks, which are paired with the
    remaining blocks but not with each other.
    """
    entries = _explode_buckets(vectors, "key", "crowd")
    largest_hot_group = F.max(
        when(expr("crowd NOT IN (0, name)"), struct("count", "crowd"))
    )
    buckets = store(
        entries.groupBy(*BUCKET, "name", "crowd")
        .count()
        .groupBy(*BUCKET)
        .agg(F.sum("count").alias("size"), largest_hot_group.alias("most"))
        .selectExpr("*", "most.crowd AS guests", "size - nvl(most.count, 0) AS others")
        .filter("size > 1 AND others > 0")
        .selectExpr(
            *BUCKET,
            "guests",
            f"ceil(others / {block_size}) AS blocks",
            f"ceil((size - others) / {block_size}) AS guest_blocks",
        )
    )
    block_expr = "if(crowd = guests, blocks + pmod(hash(key), guest_blocks), pmod(hash(key), blocks))"
    other_blocks_expr = (
        "explode(sequence(0, blocks - 1 + if(crowd = guests, 0, guest_blocks)))"
    )
    return (
        skew_safe_left_join(entries, buckets, *BUCKET)
        .filter("blocks IS NOT NULL")
        .join(vectors.drop("scope", "crowd"), "key")
        .selectExpr("*", f"{block_expr} AS block", f"{other_blocks_expr} AS other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("guests", "blocks", "guest_blocks", "other")
    )


def _similar_pairs(
    threshold: float, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    values, value_offsets = list_values(rows["vector"])
    signatures = list_values(rows["signatures"])[0].reshape(len(rows), -1)
    table, bucket, hot_bucket, block, low_block, high_block = (
        rows[field].to_numpy()
        for field in ("table", "name", "crowd", "block", "low", "high")
    )
    cell_starts = np.repeat(offsets[:-1], np.diff(offsets))
    for start, end in pairwise(
        run_offsets(cell_starts // ROWS_PER_TILE, np.diff(value_offsets))
    ):
        tile = values[value_offsets[start] : value_offsets[end]].reshape(
            end - start, -1
        )
        tile = _rescale_vectors(tile)
        dot_products = tile @ tile.T
        cosines = dot_products / np.sqrt(
            np.outer(dot_products.diagonal(), dot_products.diagonal())
        )
        left, right = start + np.array(np.nonzero(np.triu(cosines >= threshold, 1)))
        emit_mask = (block[left] != block[right]) | (
            low_block[left] == high_block[left]
        )
        emit_mask &= cell_starts[left] == cell_starts[right]
        same_hot_bucket = (hot_bucket[left] == hot_bucket[right]) & (
            hot_bucket[left] != 0
        )
        candidates = np.flatnonzero(emit_mask & ~same_hot_bucket)
        emit_mask &= same_hot_bucket & (hot_bucket[left] == bucket[left])
        for prior_table in range(table[start:end].max()):
            if not len(candidates):
                break
            collided = (
                signatures[left[candidates], prior_table]
                == signatures[right[candidates], prior_table]
            )
            candidates = candidates[
                ~collided | (table[left[candidates]] <= prior_table)
            ]
        emit_mask[candidates] = True
        yield left[emit_mask], right[emit_mask]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, as float64, to avoid overflow or underflow on squaring."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)
