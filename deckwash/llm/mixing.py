"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target output size divided by its input size. Each document's
copy count is drawn from a Poisson distribution with that mean. Sampling evaluates the inverse CDF
at a hash of the document, so it is deterministic across runs and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from deckwash.functions.names import column, columns_named
from deckwash.llm.arrays import run_offsets
from deckwash.llm.tables import (
    COPIES_PER_RUN,
    skew_safe_left_join,
    store,
    unused_column_name,
)
from deckwash.workspace import create_local_table, release_scratch_tables


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return one row per source: ``source``, ``size``, target ``weight`` and repetition ``rate``.

    ``size`` is a document's size, such as its token or character count. It defaults to one, and a
    null or negative size counts as zero. The expected output size is ``epochs`` times the input's.
    If ``weights`` is omitted, a source's weight is its size to the power of 1 / ``temperature``.
    Otherwise, unlisted sources have weight zero. Weights are normalised to sum to one over the
    sources with a positive size. Null is treated as a separate source.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(
        0 <= value < math.inf for value in values_to_check
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative; temperature above 0."
        )
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    source = column(source_column).cast("string").alias("source")
    sizes = docs.select(source, doc_size.alias("size")).groupBy("source")
    sizes = sizes.agg(F.sum("size").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = broadcast(
            create_local_table(docs.sparkSession, rows, "listed string, weight double")
        )
        weighted = sizes.join(weight_lookup, expr("source <=> listed"), "left")
    effective_weight = expr("if(size > 0, coalesce(weight, 0), 0) AS weight")
    weighted = store(weighted.select("source", "size", effective_weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(try_divide(share * epochs * (total_size or 0.0), "size"))
    rates = store(
        weighted.select("source", "size", share.alias("weight"), rate.alias("rate"))
    )
    release_scratch_tables(weighted)
    return rates


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    copy_column: str = "copy",
    order_column: str = "shuffle_key",
) -> DataFrame:
    """Replicate documents at their sources' `repetition_rates` and return them in random order.

    Adds or replaces two columns: the zero-based copy index and the random sort key. Sampling is
    seeded by id and text, either of which may be null. A row that occurs n times is sampled once
    at n times the rate, so its copies are numbered consecutively and shuffled like any others.
    Sources without a rate are dropped. Texts are unchanged, and empty input returns an empty
    result.
    """
    temp_names = ("_key", "_rate", "_count", "_run", "_identity")
    key_col, rate_col, count_col, offset_col, hash_col = (
        unused_column_name(docs, name) for name in temp_names
    )
    hashed = docs.withColumn(
        hash_col, xxhash64(lit(seed), column(id_column), column(text_column))
    )
    deduplicated, max_occurrences = _combine_repeats(
        hashed, id_column, hash_col, count_col
    )
    keyed_rates = rates.select(
        _null_safe_join_key(col("source")).alias(key_col), col("rate").alias(rate_col)
    )
    with_rates = skew_safe_left_join(
        deduplicated.withColumn(key_col, _null_safe_join_key(column(source_column))),
        keyed_rates,
        key_col,
    )
    uniform = (shiftrightunsigned(hash_col, 12) + 0.5) / 2**52

    @arrow_udf("long")
    def sample_copy_counts(means: pa.Array, probabilities: pa.Array) -> pa.Array:
        return pa.array(
            poisson_quantiles(means.fill_null(0).to_numpy(), probabilities.to_numpy())
        )

    chunks = with_rates.withColumn(
        count_col, sample_copy_counts(col(rate_col) * col(count_col), uniform)
    ).withColumn(
        offset_col, explode(sequence(lit(0), col(count_col), lit(COPIES_PER_RUN)))
    )
    chunks = chunks.filter(col(offset_col) < col(count_col))
    if (rates.agg(F.max("rate")).first()[0] or 0) * max_occurrences > COPIES_PER_RUN:
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, hash_col, offset_col
        )
    last_copy = least(col(offset_col) + COPIES_PER_RUN, col(count_col)) - 1
    return (
        chunks.withColumn(copy_column, explode(sequence(col(offset_col), last_copy)))
        .withColumn(order_column, xxhash64(hash_col, column(copy_column)))
        .drop(key_col, rate_col, count_col, offset_col, hash_col)
        .orderBy(column(order_column))
    )


def poisson_quantiles(means: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """For each mean, return the smallest count whose Poisson CDF reaches the given probability."""
    counts = np.zeros(len(means), np.int64)
    order = np.flatnonzero(means > 0)
    order = order[np.argsort(means[order])]
    for start, end in pairwise(run_offsets(means[order])):
        rows = order[start:end]
        mean = means[rows[0]]
        # The tail probability beyond this distance from the mean is below double precision.
        half_width = 10 * math.sqrt(mean) + 20
        support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
        log_mass = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        counts[rows] = support[
            np.searchsorted(cumulative / cumulative[-1], probabilities[rows])
        ]
    return counts


def _combine_repeats(
    docs: DataFrame, id_column: str, hash_col: str, count_col: str
) -> tuple[DataFrame, int]:
    """Return deduplicated rows with their counts in ``count_col``, and an upper bound on the count.

    Only rows with duplicate ids are compared. Their ``hash_col`` is recomputed from all columns.
    """
    key_col = unused_column_name(docs, "_key")
    keyed = docs.withColumn(key_col, _null_safe_join_key(column(id_column)))
    duplicate_ids = store(
        keyed.groupBy(key_col)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )
    max_occurrences = duplicate_ids.agg(F.max(count_col)).first()[0]
    if max_occurrences is None:
        release_scratch_tables(duplicate_ids)
        return docs.withColumn(count_col, lit(1)), 1
    with_counts = skew_safe_left_join(keyed, duplicate_ids, key_col).drop(key_col)
    columns = columns_named(docs.columns)
    deduplicated = (
        with_counts.filter(col(count_col).isNotNull())
        .groupBy(*columns)
        .agg(count("*").alias(count_col))
        .withColumn(hash_col, xxhash64(struct(*columns).cast("string")))
    )
    unique_id_docs = with_counts.filter(col(count_col).isNull()).withColumn(
        count_col, lit(1)
    )
    return unique_id_docs.unionByName(deduplicated), max_occurrences


def _null_safe_join_key(value: Column) -> Column:
    """Build a join key that treats null as a distinct value."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))
