"""Skew-aware joins that add per-group values to rows.

A shuffle join, like a window, sends all rows with the same key to one task. To handle skew, rows
are split into two paths. Rows with one of the few hot keys use a size-bounded broadcast join and
are never partitioned by key. The remaining rows belong to small groups, which shuffle efficiently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lag, struct, when

from deckwash.functions.missing import all_present
from deckwash.functions.names import column, columns_named, numbered_names, quoted
from deckwash.operators.reshape import select_columns
from deckwash.workspace import coalesce_if_small, is_small, measure_bytes, pin, stage

# A non-hot key has fewer than roughly HOT_KEY_ROWS rows, or under 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01

MAX_BROADCAST_BYTES = 128 * 1024**2

# Maximum Bloom filter size in 64-bit words. Each key sets its bits within a single word.
FILTER_WORDS = 2**20
FILTER_BITS_PER_KEY = 2


def count_by_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return one row per key, including null keys, with the row count in column ``name``."""
    return df.groupBy(*columns_named(keys)).agg(expr(f"count(1) AS {quoted(name)}"))


def count_by_grouping_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], name: str
) -> list[DataFrame]:
    """Compute and materialize ``count_by_key`` for several distinct key sets in a single pass."""
    all_keys = list(dict.fromkeys(key for keys in key_sets for key in keys))
    grouped = df.groupingSets([*map(columns_named, key_sets)], *columns_named(all_keys))
    counts = pin(
        grouped.agg(F.grouping_id().alias("_left_out"), count("*").alias(name))
    )

    def select_counts(keys: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(all_keys)) if key not in keys
        )
        key_counts = select_columns(
            counts.filter(col("_left_out") == grouping_id), [*keys, name]
        )
        return coalesce_if_small(key_counts)

    return [*map(select_counts, key_sets)]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching rows with the most frequent keys, which may include null.

    Hot keys are detected from a sample. Sampling only affects which path a row takes: both paths
    are exact, and every row takes one of them.
    """
    return _key_hash_in(keys, _find_hot_key_hashes(df, keys))


def with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    null_is_group: bool = False,
    distinct_on: Sequence[str] | None = None,
    may_store: bool = False,
) -> DataFrame:
    """Add the number of rows that share each row's key. Null keys get a null count by default.

    With ``distinct_on``, rows are deduplicated on those columns and the key before counting.
    Deduplication and counting share a shuffle, so each row is shuffled only once. The deduplicated
    hot-key rows are read twice, so ``may_store`` stages them in a scratch table.
    """
    hot_key_hashes = _find_hot_key_hashes(df, keys)
    is_hot = _key_hash_in(keys, hot_key_hashes)
    counted_df = _count_small_groups(df.filter(~is_hot), keys, distinct_on)
    if hot_key_hashes:
        hot_df = df.filter(is_hot)
        if distinct_on:
            # A heavily duplicated record makes its key hot. Duplicates are combined map-side.
            hot_df = hot_df.dropDuplicates(list(dict.fromkeys([*distinct_on, *keys])))
        counted_df = counted_df.unionByName(
            _count_hot_groups(stage(hot_df) if may_store else hot_df, keys)
        )
    size = (
        column("_size") if null_is_group else when(all_present(keys), column("_size"))
    )
    return counted_df.withColumn(name, size).drop("_size")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Rows with a null or unmatched key get nulls. ``lookup_df`` should be stored or materialized. It
    is broadcast if its measured size is within ``broadcast_bytes`` (default: MAX_BROADCAST_BYTES).
    Otherwise only its hot-key rows are broadcast.
    """
    keys = list(keys)
    threshold = MAX_BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    if is_small(lookup_df) or measure_bytes(lookup_df) <= threshold:
        joined = df.join(broadcast(lookup_df), keys, "left")
    else:
        is_hot = find_hot_keys(df, keys)
        hot_df = df.filter(is_hot).join(
            broadcast(lookup_df.filter(is_hot)), keys, "left"
        )
        joined = df.filter(~is_hot).join(lookup_df, keys, "left").union(hot_df)
    return select_columns(
        joined, df.columns + [name for name in lookup_df.columns if name not in keys]
    )


def mark_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag rows whose key may be in ``lookup_df``, with false positives but no false negatives.

    Only a size-bounded Bloom filter is broadcast, so ``df`` is never shuffled. False positives
    become common once ``lookup_df`` has tens of millions of keys.
    """
    cast_keys = [
        column(key).try_cast(df.schema[key].dataType).alias(key) for key in keys
    ]
    key_hash = _digest(keys)
    word_index = expr(f"pmod(shiftright({key_hash}, 32), {FILTER_WORDS})")
    offsets = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(FILTER_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {offset})" for offset in offsets)
    bloom_filter = (
        lookup_df.select(*cast_keys)
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({mask}) _bits"))
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(name, expr(f"(({mask}) & ~nvl(_bits, 0L)) = 0"))
        .drop("_word", "_bits")
    )


def split_by_possible_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows flagged by `mark_possible_matches` and rows that can skip the join."""
    marked = mark_possible_matches(df, lookup_df, keys, "_may_match")
    return tuple(
        marked.filter(predicate).drop("_may_match")
        for predicate in ("_may_match", "NOT _may_match")
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    hot_key_counts = (
        df.selectExpr(f"{_digest(keys)} AS digest")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("digest")
        .count()
        .filter(f"count >= {HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION}")
        .orderBy(desc("count"))
    )
    return [row.digest for row in hot_key_counts.take(MAX_HOT_KEYS)]


def _key_hash_in(keys: Sequence[str], key_hashes: Sequence[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in key_hashes)
    return expr(f"{_digest(keys)} IN ({hash_literals})" if key_hashes else "false")


def _count_small_groups(
    rows: DataFrame, keys: Sequence[str], distinct_on: Sequence[str] | None
) -> DataFrame:
    """Add each row's group size using a window, optionally deduplicating first.

    Both windows share one shuffle and one sort. Leading with the key hash makes the sort much
    faster.
    """
    key_window = Window.partitionBy("_digest", *columns_named(keys))
    rows = rows.selectExpr("*", f"{_digest(keys)} AS _digest")
    if distinct_on:
        dedup_cols = columns_named(distinct_on)
        record = struct(*dedup_cols)
        is_duplicate = record.eqNullSafe(
            lag(record).over(key_window.orderBy(*dedup_cols))
        )
        rows = rows.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy")
    return rows.withColumn("_size", count("*").over(key_window)).drop(
        "_digest", "_is_copy"
    )


def _count_hot_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_aliases = numbered_names("_key", len(keys))
    counts = count_by_key(rows, keys, "_size").toDF(*key_aliases, "_size")
    join_conditions = [
        expr(f"{quoted(a)} <=> {b}") for a, b in zip(keys, key_aliases, strict=True)
    ]
    # Safe to broadcast: the counts cover at most MAX_HOT_KEYS keys.
    return rows.join(broadcast(counts), join_conditions).drop(*key_aliases)


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"
