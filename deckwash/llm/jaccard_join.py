"""Exact Jaccard similarity self-join on documents' word n-grams, using prefix trees.

1. Count every n-gram in the corpus to give all sets the same ordering, rarest n-gram first.
   Drop n-grams that occur only once, then prune sets that can no longer reach the threshold.
2. Deduplicate identical sets and link similar ones with the prefix trees of `SimilarSetSearch`.
3. Compute the connected components of the links.

Boilerplate sorts last, so it generates no candidate pairs no matter how many documents share it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col

from deckwash.llm.arrays import (
    list_array,
    factorize_keys,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sum_by_group,
)
from deckwash.llm.exchange import (
    SHARD_BYTES,
    Exchange,
    Inbox,
    assign_shards,
    read_replies,
    get_unit_id,
)
from deckwash.llm.links import assign_components
from deckwash.llm.similar_sets import TOKENS_PER_BLOCK, SimilarSetSearch
from deckwash.llm.tables import (
    expand_copies,
    select_id_and_text,
    row_digest,
    store,
    unused_column_name,
)
from deckwash.llm.words import hash_windows, lowered_word_hashes
from deckwash.workspace import release_scratch_tables, tidy

# A token is an n-gram's hash prefixed with a frequency byte, so the rarest tokens sort first.
HASH_BITS = 56
EXACT_FREQUENCIES = 64

SETS_SCHEMA = (
    "id long, row binary, copies long, size long, key binary, tokens array<long>"
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking ``width``-word n-gram sets with Jaccard similarity >= ``threshold``.

    ``shard_bytes`` and ``block_ngrams`` limit memory per task and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    shard_bytes: int = SHARD_BYTES
    block_ngrams: int = TOKENS_PER_BLOCK

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as a fraction, so ties avoid floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_by_jaccard(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row, with ``doc_id``, ``n_shingles`` and ``component_id``.

    Each document is represented by the distinct n-grams of its full text, with A-Z lowercased. A
    text shorter than ``settings.width`` words is a single n-gram. The threshold is inclusive.
    ``component_id`` is the smallest id in the connected component. Null texts and texts without
    words are never linked. Neither are rows with a null id, which get a null ``component_id``.
    Other columns are ignored, and empty input returns an empty result.

    ``count_links`` adds ``n_links``, the number of other directly linked rows, including duplicates
    of the row. The clusters are the same, but the cost becomes quadratic in the size of each
    near-duplicate group.
    """
    clusters = _cluster_texts(
        select_id_and_text(docs, id_column, text_column), settings, count_links
    )
    columns = ["id AS doc_id", "size AS n_shingles", "component_id"] + [
        "n_links"
    ] * count_links
    return expand_copies(clusters).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_jaccard` cluster.

    All columns are preserved. Rows with the same id and text are deduplicated. Distinct texts that
    share the smallest id are all kept, as are null texts, texts without words and null-id rows.
    """
    clusters = _cluster_texts(
        select_id_and_text(docs, id_column, text_column), settings, count_links=False
    )
    digest_column = unused_column_name(docs, "_row")
    digests_to_keep = (
        clusters.filter("id <=> component_id")
        .select(col("row").alias(digest_column))
        .distinct()
    )
    distinct_docs = docs.withColumn(
        digest_column, row_digest(id_column, text_column)
    ).dropDuplicates([digest_column])
    return distinct_docs.join(digests_to_keep, digest_column, "left_semi").drop(
        digest_column
    )


@tidy
def _cluster_texts(
    texts: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    shards, exchange = assign_shards(texts, settings.shard_bytes)
    send_counts = partial(_send_ngram_counts, settings, exchange)
    build_sets = partial(_build_ordered_sets, settings, exchange)
    token_sets = store(
        exchange.consult(shards, send_counts, _count_ngrams, build_sets, SETS_SCHEMA)
    )
    rows = store(token_sets.drop("tokens"))
    value_aggs = (any_value(name).alias(name) for name in ("size", "tokens"))
    grouped = token_sets.filter("key IS NOT NULL").groupBy("key")
    distinct_sets = store(
        grouped.agg(
            F.min("id").alias("id"), F.sum("copies").alias("copies"), *value_aggs
        )
    )
    release_scratch_tables(token_sets)
    search = SimilarSetSearch(distinct_sets, settings.ratio, settings.block_ngrams)
    return assign_components(rows, distinct_sets, search.links(every_link=count_links))


def _ngram_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct n-gram hashes and (text, n-gram) index pairs, sorted by text."""
    word_hashes, offsets = lowered_word_hashes(texts)
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, width), ngram_counts)
    hashes = hash_windows(
        word_hashes, concat_ranges(offsets[:-1], ngram_counts), widths
    )
    ngrams, ngram_indices = factorize_keys(hashes)
    pairs = np.unique(
        segment_ids(ngram_counts) << 32 | ngram_indices, return_counts=True
    )[0]
    return ngrams, pairs >> 32, pairs & 0xFFFFFFFF


def _send_ngram_counts(
    settings: JoinSettings, exchange: Exchange, shard: pa.Table
) -> pa.Table:
    """Send a shard's n-gram counts to their buckets, keyed by a 32-bit hash within each bucket.

    A hash collision inflates both frequencies equally for all shards. This is safe because any
    consistent ordering finds all links.
    """
    ngrams, text_indices, ngram_indices = _ngram_sets(shard["text"], settings.width)
    counts = sum_by_group(ngram_indices, shard["copies"].to_numpy()[text_indices]).clip(
        max=2**31
    )
    short_hashes = ngrams.astype(np.uint32)
    counts = counts.astype(np.uint32)
    return exchange.send(
        get_unit_id(shard), exchange.bucket_of(ngrams), short_hashes, counts
    )


def _count_ngrams(inbox: Inbox) -> list[np.ndarray]:
    ngrams, counts = inbox.columns
    ngram_indices = factorize_keys(ngrams.astype(np.int64))[1]
    totals = sum_by_group(ngram_indices, counts)
    ranks = np.minimum(totals, EXACT_FREQUENCIES + np.log2(totals))
    return [ranks.astype(np.uint8)[ngram_indices]]


def _build_ordered_sets(
    settings: JoinSettings, exchange: Exchange, shard: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return each document's set size, plus sorted shared tokens and a dedup key for candidates."""
    ngrams, text_indices, ngram_indices = _ngram_sets(shard["text"], settings.width)
    (ranks,) = read_replies(replies, exchange.bucket_of(ngrams), 1)
    tokens = ranks.astype(np.int64) << HASH_BITS | (ngrams >> 64 - HASH_BITS).view(
        np.int64
    )
    is_shared = ranks[ngram_indices] > 1
    set_sizes = np.bincount(text_indices, minlength=len(shard))
    shared_counts = np.bincount(text_indices[is_shared], minlength=len(shard))
    numerator, denominator = settings.ratio.as_integer_ratio()
    is_candidate = (shared_counts * denominator >= set_sizes * numerator) & (
        set_sizes > 0
    )
    is_candidate &= shard["doc_id"].is_valid().to_numpy()
    values = tokens[ngram_indices[is_shared & is_candidate[text_indices]]]
    offsets = lengths_to_offsets(shared_counts * is_candidate)
    keys = [None] * len(shard)
    for text_index in np.flatnonzero(is_candidate):
        doc_tokens = values[offsets[text_index] : offsets[text_index + 1]]
        doc_tokens.sort()
        # A set with a unique n-gram cannot be an exact duplicate, even if its shared tokens match.
        all_shared = shared_counts[text_index] == set_sizes[text_index]
        keys[text_index] = (
            xxhash.xxh3_128_digest(doc_tokens)
            if all_shared
            else shard["row"][text_index].as_py()
        )
    return pa.table(
        {
            "id": shard["doc_id"],
            "row": shard["row"],
            "copies": shard["copies"],
            "size": set_sizes,
            "key": pa.array(keys, pa.binary()),
            "tokens": list_array(values, offsets),
        }
    )
