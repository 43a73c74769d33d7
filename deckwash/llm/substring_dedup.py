"""Substring deduplication: remove exact and near-duplicate passages of earlier documents.

1. `CompactWindows` computes the min-hashes of every passage's word shingles under several hash
   functions, and each min-hash is looked up across the corpus.
2. Regions where the shared windows of enough hash functions overlap become candidates.
3. All candidates are compared by digest, which finds every exact duplicate.
4. A passage is unresolved if it has words not yet marked for removal even though earlier documents
   collectively contain enough of its shingles. It is aligned with the first source (smallest id)
   of each of its min-hashes and then, if still unresolved, with every distinct earlier source that
   could remove another word.

A passage that a million documents copy from its first source costs a million comparisons, not a
quadratic number. Only passages that stay unresolved cost more, in proportion to the distinct
sources of their rarest shingles. Those comparisons and the per-word key lookups run in sequential
waves, so disk usage stays proportional to the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    min_by,
    struct,
)

from deckwash.functions.names import column
from deckwash.llm.arrays import (
    list_array,
    list_values,
    merge_intervals,
    factorize_keys,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from deckwash.llm.compact_windows import CompactWindows
from deckwash.llm.exchange import (
    MIN_SHARDS,
    SHARD_BYTES,
    Exchange,
    Inbox,
    consult_in_waves,
    assign_shards,
    pair_up,
    apply_per_unit,
    read_replies,
    get_unit_id,
)
from deckwash.llm.tables import (
    skew_safe_left_join,
    select_id_and_text,
    row_digest,
    store,
    unused_column_name,
)
from deckwash.llm.words import (
    hash_windows,
    lowered_word_hashes,
    iter_slices,
    split_words,
    window_starts,
)
from deckwash.workspace import create_local_table, release_scratch_tables, tidy

# Heavily copied sources are salted so that a task aligns at most about this many copies with each.
COPIES_PER_SALT = 200

# Sizes source blocks to about as many shingles as a shard has words at this average word size.
TEXT_BYTES_PER_WORD = 6

# Approximate shuffle size of one key and its document id range.
BYTES_PER_KEY_RANGE = 12

# Sources that copy the same document are co-located as a family. A block fits this many families.
FAMILIES_PER_BLOCK = 8

# Unresolved passages probe a block in groups, each with as many words as this many blocks.
BLOCKS_PER_PROBE_GROUP = 8

# Number of probe-side passages whose shingles a task hashes at a time.
PASSAGES_PER_BATCH = 500

# `bounds` alternates the start and end word of each candidate region; `words` has the word hashes.
# `signatures` are the shared min-hashes, and `signed_at` the start words of their windows.
CANDIDATES_SCHEMA = (
    "unit long, doc_id long, row binary, bounds array<int>, words array<int>, sources array<long>, "
    "signatures array<long>, signed_at array<int>"
)
# A passage's regions are its runs of shingles shared with other documents. An unresolved passage
# has `uncut` words (not yet marked for removal) and a sequential id. A passage without any is a
# source, identified by its content hash. An origin is a key for shingles with the same first source
# and a similar frequency. A source lists all its `origins`; an unresolved passage lists those of
# the shingles from `_select_probe_shingles`. `family` is the first source of the longest run of
# these shingles.
PASSAGES_SCHEMA = (
    "passage long, doc_id long, row binary, signatures array<long>, bounds array<int>, "
    "words array<int>, uncut array<int>, origins array<long>, family long"
)
SPANS_SCHEMA = "row binary, first long, end long"


@dataclass(frozen=True)
class PassageSettings:
    """Settings for passage deduplication.

    A passage has at least ``min_words`` words, and duplicates another if the Jaccard similarity of
    their shingles is at least ``threshold``.

    A candidate must share ``min_hashes`` of its ``hashes`` min-hashes with other text. An exact
    duplicate shares all of them. With the defaults, an isolated passage of ``min_words`` words at
    the threshold qualifies with probability 0.97. Recall is higher for longer or more similar ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    min_hashes: int = 2
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage needs a whole shingle, and min_hashes at most all hashes."
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie in (0, 1].")

    @property
    def min_shingles(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_matches(self) -> int:
        """The minimum number of shingles that a duplicate shares with its source."""
        return math.ceil(
            Fraction(*_threshold_as_fraction(self.threshold)) * self.min_shingles
        )


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "removed_spans",
    count_column: str = "n_removed_words",
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller id.

    All rows are kept, and two columns are added or replaced: the ``start`` and ``end`` of each
    removed span, in code points of the original text, and the number of words removed. Words are
    compared with A-Z lowercased. Whitespace after a span is removed with it. Texts with nothing to
    remove, including null and empty ones, are unchanged.

    Duplicates within a document or between rows with the same id are kept. If different texts share
    an id, later documents are deduplicated against all of them. Rows with a null id are neither
    modified nor used as sources. Empty input gives empty output.
    """
    spans = _find_repeated_spans(
        select_id_and_text(docs, id_column, text_column).dropna(), settings
    )
    join_key = unused_column_name(docs, "_row")
    result_column = unused_column_name(docs, "_found")
    keyed_docs = docs.withColumn(join_key, row_digest(id_column, text_column))
    schema = "text string, spans array<struct<start long, end long>>, words long"
    removal_expr = arrow_udf(_remove_spans, schema)(
        column(text_column).cast("string"), result_column
    )
    result = col(result_column)
    return (
        skew_safe_left_join(keyed_docs, spans.toDF(join_key, result_column), join_key)
        .withColumn(result_column, removal_expr)
        .withColumn(text_column, result["text"])
        .withColumns({spans_column: result["spans"], count_column: result["words"]})
        .drop(join_key, result_column)
    )


def _find_repeated_spans(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return start and end words of the duplicate spans per affected row. Spans may overlap."""
    shards, exchange = assign_shards(texts, settings.shard_bytes)
    search = _CandidateSearch(settings, exchange)
    candidates = store(
        exchange.consult(
            shards, search.ask, _resolve_key_sources, search.conclude, CANDIDATES_SCHEMA
        )
    )
    regions = candidates.select("unit", "doc_id", "row", "bounds", "words")
    shuffle_ratio = (
        _word_count(regions)
        * BYTES_PER_KEY_RANGE
        / (exchange.units * settings.shard_bytes)
    )

    def run_search(
        step: _ExactMatchSearch | _PassageSearch, rows: DataFrame, schema: str
    ) -> DataFrame:
        requests = apply_per_unit(regions, step.ask)
        return consult_in_waves(
            exchange,
            rows,
            requests,
            _resolve_key_sources,
            step.conclude,
            schema,
            shuffle_ratio,
        )

    exact_spans = run_search(
        _ExactMatchSearch(settings, exchange), regions, f"unit long, {SPANS_SCHEMA}"
    )
    exact_by_row = _group_spans(exact_spans, "unit", "row")
    search_input = candidates.drop("sources").unionByName(
        exact_by_row, allowMissingColumns=True
    )
    passages = run_search(
        _PassageSearch(settings, exchange), search_input, PASSAGES_SCHEMA
    )
    unresolved = passages.filter("size(uncut) > 0")
    sources = passages.filter("size(uncut) = 0")
    near_spans = _align_with_first_sources(
        candidates, unresolved.select("row"), settings
    )
    release_scratch_tables(candidates)
    still_unresolved = store(_filter_unresolved_passages(unresolved, near_spans))
    distinct_sources = store(
        _distinct_candidate_sources(sources, still_unresolved, settings)
    )
    release_scratch_tables(passages)
    extra_spans = _align_unresolved_passages(
        still_unresolved, distinct_sources, settings, exchange.units
    )
    all_spans = reduce(
        DataFrame.unionByName, [exact_spans.drop("unit"), near_spans, *extra_spans]
    )
    spans = store(_group_spans(all_spans, "row"))
    release_scratch_tables(
        exact_spans, near_spans, still_unresolved, distinct_sources, *extra_spans
    )
    return spans


def _group_spans(spans: DataFrame, *keys: str) -> DataFrame:
    bounds = flatten(collect_list(F.array("first", "end")))
    return spans.distinct().groupBy(*keys).agg(bounds.alias("spans"))


@dataclass(frozen=True)
class _KeyIdRanges:
    """A shard's distinct keys, each looked up with its min and max document id in that shard."""

    keys: np.ndarray
    numbers: np.ndarray
    exchange: Exchange

    @classmethod
    def of(cls, keys: np.ndarray, exchange: Exchange) -> _KeyIdRanges:
        return cls(*factorize_keys(keys), exchange)

    def ask(self, unit: int, doc_ids: np.ndarray) -> pa.Table:
        min_ids, max_ids = _id_range_by_group(
            self.numbers, doc_ids, doc_ids, len(self.keys)
        )
        buckets = self.exchange.bucket_of(self.keys)
        return self.exchange.send(unit, buckets, self.keys, min_ids, max_ids - min_ids)

    def outcome(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per input key, whether it occurs under multiple ids and, if so, the smallest.

        The third array is the key's frequency level: floor(log2(number of shards containing it)).
        """
        is_shared, min_ids, levels = read_replies(
            replies, self.exchange.bucket_of(self.keys), 3
        )
        return (
            is_shared.astype(bool)[self.numbers],
            min_ids[self.numbers],
            levels[self.numbers],
        )


def _resolve_key_sources(inbox: Inbox) -> list[np.ndarray]:
    keys, shard_min_ids, id_deltas = inbox.columns
    distinct_keys, codes = factorize_keys(keys)
    min_ids, max_ids = _id_range_by_group(
        codes, shard_min_ids, shard_min_ids + id_deltas, len(distinct_keys)
    )
    is_shared = min_ids != max_ids
    levels = np.log2(np.bincount(codes)).astype(np.uint8)
    return [is_shared[codes], (min_ids * is_shared)[codes], levels[codes]]


def _id_range_by_group(
    groups: np.ndarray, lower_ids: np.ndarray, upper_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    limits = np.iinfo(np.int64)
    min_ids = np.full(size, limits.max)
    max_ids = np.full(size, limits.min)
    np.minimum.at(min_ids, groups, lower_ids)
    np.maximum.at(max_ids, groups, upper_ids)
    return min_ids, max_ids


@dataclass(frozen=True)
class _CandidateSearch:
    """Finds the regions of each text that share min-hashes with other documents."""

    settings: PassageSettings
    exchange: Exchange

    def ask(self, shard: pa.Table) -> pa.Table:
        windows, _, row_idx = self._windows(*lowered_word_hashes(shard["text"]))
        doc_ids = shard["doc_id"].to_numpy()[row_idx[windows.first]]
        return _KeyIdRanges.of(windows.signature, self.exchange).ask(
            get_unit_id(shard), doc_ids
        )

    def conclude(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        min_hashes = self.settings.min_hashes
        words, offsets = lowered_word_hashes(shard["text"])
        windows, word_idx, row_idx = self._windows(words, offsets)
        is_shared, source_ids, _ = _KeyIdRanges.of(
            windows.signature, self.exchange
        ).outcome(replies)

        candidate_idx = np.flatnonzero(
            windows.depth(is_shared, len(row_idx)) >= min_hashes
        )
        positions = word_idx[candidate_idx] - offsets[row_idx[candidate_idx]]
        region_rows, starts, ends = _merge_passages(
            row_idx[candidate_idx], positions, self.settings.min_words
        )
        region_offsets = lengths_to_offsets(
            np.bincount(region_rows, minlength=len(shard))
        )
        bounds = np.column_stack([starts, ends]).ravel().astype(np.int32)
        region_words = words[
            concat_ranges(offsets[region_rows] + starts, ends - starts)
        ].astype(np.int32)

        window_rows = row_idx[windows.first]
        copied_idx = np.flatnonzero(
            is_shared & (source_ids < shard["doc_id"].to_numpy()[window_rows])
        )
        overlapping = windows.overlapping(
            copied_idx, source_ids[copied_idx], min_hashes
        )
        copy_rows, sources = np.unique(
            [window_rows[overlapping], source_ids[overlapping]], axis=1
        )

        shared_idx = np.flatnonzero(is_shared)
        shared_idx = shared_idx[np.argsort(windows.first[shared_idx], kind="stable")]
        signature_starts = (
            word_idx[windows.first[shared_idx]] - offsets[window_rows[shared_idx]]
        )
        signature_offsets = lengths_to_offsets(
            np.bincount(window_rows[shared_idx], minlength=len(shard))
        )

        columns = {name: shard[name] for name in ("unit", "doc_id", "row")} | {
            "bounds": list_array(bounds, 2 * region_offsets),
            "words": list_array(
                region_words, lengths_to_offsets(ends - starts)[region_offsets]
            ),
            "sources": list_array(
                sources,
                lengths_to_offsets(np.bincount(copy_rows, minlength=len(shard))),
            ),
            "signatures": list_array(
                windows.signature[shared_idx].view(np.int64), signature_offsets
            ),
            "signed_at": list_array(
                signature_starts.astype(np.int32), signature_offsets
            ),
        }
        return pa.table(columns).filter(np.diff(region_offsets) > 0)

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[CompactWindows, np.ndarray, np.ndarray]:
        """Return the windows over all shingles, and each shingle's start word and row index."""
        settings = self.settings
        word_idx, counts = window_starts(offsets, settings.shingle_words)
        shingles = hash_windows(words, word_idx, settings.shingle_words)
        width = settings.min_shingles
        num_hashes = settings.hashes
        windows = CompactWindows.of(
            shingles, lengths_to_offsets(counts), width, num_hashes
        )
        return windows, word_idx, segment_ids(counts)


@dataclass(frozen=True)
class _ExactMatchSearch:
    """Finds the candidate passages with an exact match in a document with a smaller id."""

    settings: PassageSettings
    exchange: Exchange

    def ask(self, rows: pa.Table) -> pa.Table:
        digests, row_idx, _ = _hash_word_windows(
            rows["bounds"], rows["words"], self.settings.min_words
        )
        doc_ids = rows["doc_id"].to_numpy()[row_idx]
        return _KeyIdRanges.of(digests, self.exchange).ask(get_unit_id(rows), doc_ids)

    def conclude(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        length = self.settings.min_words
        digests, row_idx, starts = _hash_word_windows(
            rows["bounds"], rows["words"], length
        )
        is_shared, source_ids, _ = _KeyIdRanges.of(digests, self.exchange).outcome(
            replies
        )
        is_copied = is_shared & (source_ids < rows["doc_id"].to_numpy()[row_idx])
        span_rows, span_starts, span_ends = _merge_passages(
            row_idx[is_copied], starts[is_copied], length
        )
        keys = {name: rows[name].take(span_rows) for name in ("unit", "row")}
        return pa.table(keys | {"first": span_starts, "end": span_ends})


@dataclass(frozen=True)
class _PassageSearch:
    """Finds unresolved passages, and passages with enough shared shingles to be their sources."""

    settings: PassageSettings
    exchange: Exchange

    def ask(self, rows: pa.Table) -> pa.Table:
        hashes, row_idx, _ = _hash_word_windows(
            rows["bounds"], rows["words"], self.settings.shingle_words
        )
        doc_ids = rows["doc_id"].to_numpy()[row_idx]
        return _KeyIdRanges.of(hashes, self.exchange).ask(get_unit_id(rows), doc_ids)

    def conclude(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Build passages from ``rows``, a union of candidate rows and exact ``spans`` rows."""
        settings = self.settings
        rows, exact_matches = rows.filter(rows["spans"].is_null()), rows.filter(
            rows["spans"].is_valid()
        )
        spans = exact_matches["spans"].take(
            pc.index_in(rows["row"], exact_matches["row"])
        )
        hashes, row_idx, starts = _hash_word_windows(
            rows["bounds"], rows["words"], settings.shingle_words
        )
        is_shared, source_ids, levels = _KeyIdRanges.of(hashes, self.exchange).outcome(
            replies
        )
        is_copied = is_shared & (source_ids < rows["doc_id"].to_numpy()[row_idx])
        positions = row_idx << 32 | starts
        signatures = list_values(rows["signatures"])[0]
        signature_positions = _places(rows["signed_at"])
        words = list_values(rows["words"])[0]
        region_bounds = list_values(rows["bounds"])[0]
        word_idx, _ = window_starts(
            lengths_to_offsets(region_bounds[1::2] - region_bounds[::2]),
            settings.shingle_words,
        )

        def build_passages(
            region_mask: np.ndarray,
            origin_mask: np.ndarray,
            span_starts: np.ndarray,
            span_ends: np.ndarray,
            uncut: np.ndarray,
        ) -> pa.Table:
            def group_by_span(
                values: np.ndarray, value_positions: np.ndarray, lookback: int = 0
            ) -> pa.ListArray:
                low = value_positions.searchsorted(span_starts - lookback)
                high = value_positions.searchsorted(span_ends)
                return list_array(
                    values[concat_ranges(low, high - low)],
                    lengths_to_offsets(high - low),
                )

            shingle_idx, offsets = list_values(
                group_by_span(np.flatnonzero(region_mask), positions[region_mask])
            )
            runs = run_offsets(
                segment_ids(np.diff(offsets)),
                starts[shingle_idx] - np.arange(offsets[-1]),
            )
            first_idx = shingle_idx[runs[:-1]]
            lengths = np.diff(runs) + settings.shingle_words - 1
            bounds = np.column_stack(
                [starts[first_idx], starts[first_idx] + lengths]
            ).astype(np.int32)
            region_offsets = runs.searchsorted(offsets)
            run_words = words[concat_ranges(word_idx[first_idx], lengths)]
            columns = {
                name: rows[name].take(span_starts >> 32) for name in ("doc_id", "row")
            } | {
                "signatures": group_by_span(
                    signatures, signature_positions, settings.min_shingles - 1
                ),
                "bounds": list_array(bounds.ravel(), 2 * region_offsets),
                "words": list_array(
                    run_words, lengths_to_offsets(lengths)[region_offsets]
                ),
                "uncut": group_by_span(uncut.astype(np.int32), uncut),
            }
            shingle_idx, offsets = list_values(
                group_by_span(np.flatnonzero(origin_mask), positions[origin_mask])
            )
            return pa.table(
                columns
                | _passage_origins(
                    source_ids[shingle_idx], levels[shingle_idx], offsets
                )
            )

        span_starts, span_ends = _candidate_spans(
            positions[is_copied], settings.min_shingles, settings
        )
        removed_spans = merge_intervals(*_places(spans).reshape(-1, 2).T)
        uncut = _positions_outside_spans(
            concat_ranges(span_starts, span_ends - span_starts), *removed_spans
        )
        is_unresolved = _spans_contain_any(span_starts, span_ends, uncut)
        is_probe = _select_probe_shingles(positions, is_copied, levels, uncut, settings)
        unresolved = build_passages(
            is_copied,
            is_probe,
            span_starts[is_unresolved],
            span_ends[is_unresolved],
            uncut,
        )
        unresolved_ids = get_unit_id(rows) << 32 | np.arange(len(unresolved))

        span_starts, span_ends = _candidate_spans(
            positions[is_shared], settings.min_matches, settings
        )
        sources = build_passages(
            is_shared, is_shared, span_starts, span_ends, uncut[:0]
        )
        passage_ids = pa.array(
            np.concatenate([unresolved_ids, _content_hashes(sources, settings)])
        )
        return pa.concat_tables([unresolved, sources]).add_column(
            0, "passage", passage_ids
        )


def _select_probe_shingles(
    positions: np.ndarray,
    is_copied: np.ndarray,
    levels: np.ndarray,
    uncut: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Return a mask of rare shingles, one of which a source must contain to remove another word.

    Shingles are dropped by frequency level, rarest first. A level's shingles are selected only
    where the remaining shingles could still form a similar span, so a common line surrounded by
    rarer text is not selected.
    """
    is_probe = np.zeros(len(positions), bool)
    remaining = np.flatnonzero(is_copied)
    for level in np.flatnonzero(np.bincount(levels[remaining])):
        starts, ends = _candidate_spans(
            positions[remaining], settings.min_shingles, settings
        )
        is_unresolved = _spans_contain_any(starts, ends, uncut)
        low, high = positions[remaining].searchsorted(
            [starts[is_unresolved], ends[is_unresolved]]
        )
        remaining = remaining[concat_ranges(low, high - low)]
        is_probe[remaining[levels[remaining] == level]] = True
        remaining = remaining[levels[remaining] > level]
    return is_probe


def _passage_origins(
    sources: np.ndarray, levels: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Derive each passage's ``origins`` and ``family`` from shingle first sources and levels."""
    passage_idx = segment_ids(np.diff(offsets))
    origins = mix64(sources) + levels
    run_starts = run_offsets(passage_idx, origins)[:-1]
    distinct_origins, codes = factorize_keys(origins[run_starts])
    packed_pairs = np.unique(passage_idx[run_starts] << 32 | codes)
    origin_offsets = packed_pairs.searchsorted(np.arange(len(offsets)) << 32)
    runs = run_offsets(passage_idx, sources)
    runs_by_length = runs[np.lexsort((-np.diff(runs), passage_idx[runs[:-1]]))]
    return {
        "origins": list_array(
            distinct_origins[packed_pairs & 0xFFFFFFFF].view(np.int64), origin_offsets
        ),
        "family": sources[runs_by_length[runs.searchsorted(offsets[:-1])]],
    }


def _places(positions: pa.ChunkedArray) -> np.ndarray:
    """Return packed positions: the row index in the high 32 bits, the word position in the low."""
    values, offsets = list_values(positions)
    return segment_ids(np.diff(offsets)) << 32 | values


def _content_hashes(passages: pa.Table, settings: PassageSettings) -> np.ndarray:
    """Hash each passage's shingles together with their positions relative to its start."""
    shingles, starts, offsets = _hash_shingles(passages, settings)
    relative_starts = starts - np.repeat(starts[offsets[:-1]], np.diff(offsets))
    return segment_sums(mix64(shingles + relative_starts).view(np.int64), offsets)


def _hash_shingles(
    passages: pa.Table | pa.RecordBatch, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's hash and start word, and the passage offsets into those arrays."""
    hashes, row_idx, starts = _hash_word_windows(
        passages["bounds"], passages["words"], settings.shingle_words
    )
    return (
        hashes.view(np.int64),
        starts,
        lengths_to_offsets(np.bincount(row_idx, minlength=len(passages))),
    )


def _candidate_spans(
    positions: np.ndarray, min_length: int, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of at least ``min_length`` shingles that could meet the threshold.

    ``positions`` locates the matching shingles, packed as in `_places`. The upper bound on a span's
    similarity comes from a text that contains its matches with no gaps between them.
    """
    row_idx = positions >> 32
    starts = positions & 0xFFFFFFFF
    gapless_starts = np.arange(len(positions))
    first, last = _longest_similar_runs(
        row_idx, starts, gapless_starts, min_length, settings.threshold
    )
    return merge_intervals(positions[first], positions[last] + settings.shingle_words)


def _positions_outside_spans(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the positions not covered by any of the sorted spans."""
    return positions[
        starts.searchsorted(positions, "right") == ends.searchsorted(positions, "right")
    ]


def _spans_contain_any(
    starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return whether each span contains any of the sorted positions."""
    return positions.searchsorted(starts) < positions.searchsorted(ends)


def _merge_passages(
    texts: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Merge the passages at ``starts`` and return each span's row index, start and end word."""
    positions = texts << 32 | starts
    span_starts, span_ends = merge_intervals(positions, positions + length)
    return span_starts >> 32, span_starts & 0xFFFFFFFF, span_ends & 0xFFFFFFFF


def _hash_word_windows(
    bounds: pa.Array, words: pa.Array, length: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, row index and start word of every ``length``-word window in the regions."""
    flat_bounds, bound_offsets = list_values(bounds)
    region_starts = flat_bounds[::2]
    region_ends = flat_bounds[1::2]
    starts, counts = window_starts(
        lengths_to_offsets(region_ends - region_starts), length
    )
    hashes = hash_windows(list_values(words)[0].astype(np.uint64), starts, length)
    return (
        hashes,
        np.repeat(segment_ids(np.diff(bound_offsets) // 2), counts),
        concat_ranges(region_starts, counts),
    )


@tidy
def _align_with_first_sources(
    candidates: DataFrame, rows: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find near-duplicate spans by aligning ``rows`` with the first sources of their min-hashes.

    A source whose shared min-hashes are far apart is not a candidate, so it has no region to align.
    """
    selected = candidates.join(rows, "row", "left_semi")
    copies = selected.select(
        "row", "bounds", "words", explode("sources").alias("doc_id")
    )
    num_salts = ceil(count("*") / COPIES_PER_SALT).alias("salts")
    salt_counts = store(copies.groupBy("doc_id").agg(num_salts))
    sources = (
        candidates.join(salt_counts, "doc_id")
        .groupBy("doc_id", "salts")
        .agg(min_by(struct("bounds", "words"), "row").alias("source"))
        .selectExpr("doc_id", "source", "explode(sequence(0, salts - 1)) AS salt")
    )
    salt = expr("pmod(hash(row), nvl(salts, 1))")
    salted_copies = skew_safe_left_join(
        copies, salt_counts.filter("salts > 1"), "doc_id"
    ).withColumn("salt", salt)
    pairs = salted_copies.join(sources, ["doc_id", "salt"])
    return store(pairs.mapInArrow(partial(_align_batches, settings), SPANS_SCHEMA))


def _align_batches(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_shingles(
        bounds: pa.Array, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, starts = _hash_word_windows(bounds, words, settings.shingle_words)
        return hashes, starts

    for batch in filter(len, batches):
        sides = (batch["bounds"], batch["words"]), batch["source"].flatten()
        spans_by_row = []
        for row in range(len(batch)):
            copy, source = (
                extract_shingles(*(array[row : row + 1] for array in side))
                for side in sides
            )
            spans_by_row.append(find_similar_spans(*copy, *source, settings))
        span_starts, span_ends = (
            np.concatenate(arrays) for arrays in zip(*spans_by_row, strict=True)
        )
        row_keys = batch["row"].take(
            segment_ids([len(spans[0]) for spans in spans_by_row])
        )
        yield pa.record_batch({"row": row_keys, "first": span_starts, "end": span_ends})


def _filter_unresolved_passages(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Drop the ``uncut`` words covered by ``spans`` and keep the passages that have any left."""
    spans_by_row = spans.groupBy("row").agg(
        collect_set(struct("first", "end")).alias("cuts")
    )
    is_removed = "exists(cuts, cut -> cut.first <= word AND word < cut.end)"
    uncut = expr(f"filter(uncut, word -> cuts IS NULL OR NOT {is_removed})")
    remaining = passages.join(spans_by_row, "row", "left").withColumn("uncut", uncut)
    return remaining.filter("size(uncut) > 0").drop("cuts")


def _align_unresolved_passages(
    passages: DataFrame, sources: DataFrame, settings: PassageSettings, shards: int
) -> list[DataFrame]:
    """Find near-duplicate spans of unresolved passages in any earlier source of their min-hashes.

    Sources are partitioned into blocks, and the passages routed to each block into probe groups,
    both of bounded size. A work unit pairs one probe group with its block. A wave of units has at
    most about as many words as the corpus of ``shards`` shards, and its shuffle data is released
    before the next wave starts. Returns one materialized table per wave.
    """
    spark = passages.sparkSession
    words_per_block = settings.shard_bytes / TEXT_BYTES_PER_WORD
    if not (num_words := _word_count(sources)):
        return []
    num_blocks = max(math.ceil(num_words / words_per_block), MIN_SHARDS)
    num_parts = ceil(
        F.sum(F.size("words")) * (FAMILIES_PER_BLOCK * num_blocks / num_words)
    ).alias("parts")
    split_families = store(sources.groupBy("family").agg(num_parts).filter("parts > 1"))
    block_id = expr(f"int(pmod(xxhash64(family, pmod(passage, parts)), {num_blocks}))")
    sources = skew_safe_left_join(sources, split_families, "family").withColumn(
        "block", block_id
    )
    blocks_by_origin = store(
        sources.select("block", "doc_id", explode("origins").alias("origin"))
        .groupBy("origin", "block")
        .agg(F.min("doc_id").alias("earliest"))
        .groupBy("origin")
        .agg(collect_list(struct("block", "earliest")).alias("held"))
    )
    routed_passages = store(
        passages.drop("origins").join(
            _route_to_blocks(passages, blocks_by_origin), "passage"
        )
    )
    group_counts = _count_probe_groups(
        routed_passages, BLOCKS_PER_PROBE_GROUP * words_per_block
    )
    *unit_offsets, num_units = lengths_to_offsets(list(group_counts.values())).tolist()
    layout = zip(group_counts, group_counts.values(), unit_offsets, strict=True)
    unit_ranges = broadcast(
        create_local_table(spark, layout, "block int, parties long, start long")
    )
    probe_side = (
        routed_passages.withColumn("block", explode("blocks"))
        .join(unit_ranges, "block")
        .withColumn("unit", expr("start + pmod(xxhash64(passage), parties)"))
        .select("unit", "doc_id", "row", "signatures", "bounds", "words", "uncut")
    )
    build_side = (
        sources.join(unit_ranges, "block")
        .withColumn("unit", expr("explode(sequence(start, start + parties - 1))"))
        .select("unit", "doc_id", "signatures", "bounds", "words")
    )
    align = partial(_align_with_source_block, settings)

    def run_wave(first_unit: int, last_unit: int) -> DataFrame:
        in_wave = col("unit").between(first_unit, last_unit)
        return store(
            pair_up(
                probe_side.filter(in_wave),
                build_side.filter(in_wave),
                align,
                SPANS_SCHEMA,
            )
        )

    parallelism = spark.sparkContext.defaultParallelism
    waves = batched(
        range(num_units), max(shards // BLOCKS_PER_PROBE_GROUP, parallelism, MIN_SHARDS)
    )
    spans = [run_wave(units[0], units[-1]) for units in waves]
    release_scratch_tables(split_families, blocks_by_origin, routed_passages)
    return spans


def _count_probe_groups(
    routed_passages: DataFrame, words_per_group: float
) -> dict[int, int]:
    """Return the number of probe groups per probed block. A min-hash counts as two words."""
    weight = expr("size(words) + size(uncut) + size(bounds) + 2 * size(signatures)")
    probes = routed_passages.select(
        weight.alias("weight"), explode("blocks").alias("block")
    )
    counts = probes.groupBy("block").agg(ceil(F.sum("weight") / words_per_group))
    return dict(sorted(counts.collect()))


def _word_count(passages: DataFrame) -> int:
    return passages.agg(F.sum(F.size("words"))).first()[0] or 0


def _explode_signatures(passages: DataFrame) -> DataFrame:
    signature = explode(array_distinct("signatures")).alias("signature")
    return passages.select("passage", "doc_id", signature)


def _route_to_blocks(passages: DataFrame, blocks_by_origin: DataFrame) -> DataFrame:
    """Map each passage to the ``blocks`` where an earlier source shares one of its origins."""
    origins = passages.select("passage", "doc_id", explode("origins").alias("origin"))
    earlier_blocks = expr("filter(held, entry -> entry.earliest < doc_id).block")
    return (
        skew_safe_left_join(origins, blocks_by_origin, "origin")
        .select("passage", earlier_blocks.alias("blocks"))
        .repartition("passage")
        .select("passage", explode("blocks").alias("block"))
        .groupBy("passage")
        .agg(collect_set("block").alias("blocks"))
    )


def _distinct_candidate_sources(
    sources: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the sources that share enough min-hashes with later passages.

    Identical sources are deduplicated, keeping the earliest.
    """
    latest_by_signature = (
        _explode_signatures(passages)
        .groupBy("signature")
        .agg(F.max("doc_id").alias("latest"))
    )
    matching_sources = (
        sources.select("passage", "doc_id", explode("signatures").alias("signature"))
        .groupBy("passage", "signature")
        .agg(F.min("doc_id").alias("earliest"))
        .join(latest_by_signature, "signature")
        .filter("earliest < latest")
        .groupBy("passage")
        .agg(
            F.min("earliest").alias("doc_id"),
            collect_list("signature").alias("signatures"),
        )
        .filter(F.size("signatures") >= settings.min_hashes)
    )
    join_keys = ["passage", "doc_id"]
    contents = sources.select(*join_keys, "bounds", "words", "origins", "family")
    return contents.join(matching_sources, join_keys).dropDuplicates(join_keys)


def _align_with_source_block(
    settings: PassageSettings, passages: pa.Table, rows: pa.Table
) -> pa.Table:
    span_chunks = [np.zeros((3, 0), np.int64)]
    if len(passages):
        source_index = _SourceIndex(rows, settings)
        for i, passage in enumerate(_iter_passages(passages, settings)):
            for starts, ends in source_index.spans_of(*passage):
                span_chunks.append(np.array([np.full(len(starts), i), starts, ends]))
    passage_idx, starts, ends = np.hstack(span_chunks)
    return pa.table(
        {"row": passages["row"].take(passage_idx), "first": starts, "end": ends}
    )


def _iter_passages(passages: pa.Table, settings: PassageSettings) -> Iterator[tuple]:
    """Yield each passage's doc id, min-hashes, shingles, shingle starts and ``uncut`` words."""
    for batch in passages.to_batches(PASSAGES_PER_BATCH):
        shingles, starts, offsets = _hash_shingles(batch, settings)
        signatures = list_values(batch["signatures"])
        uncut = list_values(batch["uncut"])
        list_columns = signatures, (shingles, offsets), (starts, offsets), uncut
        split_columns = (
            np.split(values, list_offsets[1:-1])
            for values, list_offsets in list_columns
        )
        yield from zip(batch["doc_id"].to_numpy(), *split_columns, strict=False)


class _Postings:
    """An inverted index with one posting per distinct (key, text) pair.

    ``firsts`` is the index of each posting's first occurrence in the input keys, and
    ``is_repeated`` whether it occurs more than once. Each text's keys must be contiguous.
    """

    def __init__(self, keys: np.ndarray, texts: np.ndarray) -> None:
        self.keys, codes = factorize_keys(keys.view(np.uint64))
        order = np.sort(codes << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        runs = run_offsets(codes[order], texts[order])
        self.firsts = order[runs[:-1]]
        self.is_repeated = np.diff(runs) > 1
        self.texts, self.offsets = texts[self.firsts], run_offsets(codes[self.firsts])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of postings for each key, and the indices of those postings."""
        keys = keys.view(np.uint64)
        key_idx = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        counts = (self.offsets[key_idx + 1] - self.offsets[key_idx]) * (
            self.keys[key_idx] == keys
        )
        return counts, concat_ranges(self.offsets[key_idx], counts)


class _SourceIndex:
    """A block of sources, indexed by min-hash and by shingle."""

    def __init__(self, rows: pa.Table, settings: PassageSettings) -> None:
        self.settings = settings
        self.doc_ids = rows["doc_id"].to_numpy()
        self.shingles, self.starts, self.offsets = _hash_shingles(rows, settings)
        signatures, signature_offsets = list_values(rows["signatures"])
        self.by_shingle = _Postings(self.shingles, segment_ids(np.diff(self.offsets)))
        self.by_signature = _Postings(
            signatures, segment_ids(np.diff(signature_offsets))
        )

    def spans_of(
        self,
        doc_id: int,
        signatures: np.ndarray,
        shingles: np.ndarray,
        starts: np.ndarray,
        uncut: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a passage's spans that are similar to an earlier source and cover ``uncut`` words.

        Sources that contain each matching shingle only once are aligned in one vectorized pass.
        """
        settings = self.settings
        index = self.by_shingle
        num_sources = len(self.doc_ids)
        _, signature_postings = self.by_signature.find(np.unique(signatures))
        hits = np.bincount(
            self.by_signature.texts[signature_postings], minlength=num_sources
        )
        is_source = (hits >= settings.min_hashes) & (self.doc_ids < doc_id)
        if not is_source.any():
            return
        counts, postings = index.find(shingles)
        source_idx = index.texts[postings]
        is_source &= (
            np.bincount(source_idx, minlength=num_sources) >= settings.min_matches
        )
        if not is_source.any():
            return
        selected = np.flatnonzero(is_source[source_idx])
        selected = np.sort(source_idx[selected] << 32 | selected) & 0xFFFFFFFF
        source_idx = source_idx[selected]
        postings = postings[selected]
        text_pos = np.repeat(starts, counts)[selected]
        is_unambiguous = (
            np.bincount(source_idx[index.is_repeated[postings]], minlength=num_sources)
            == 0
        )[source_idx]
        source_pos = self.starts[index.firsts[postings[is_unambiguous]]]
        span_starts, span_ends = _chained_spans(
            text_pos[is_unambiguous], source_pos, settings, source_idx[is_unambiguous]
        )
        if (is_new := _spans_contain_any(span_starts, span_ends, uncut)).any():
            uncut = _positions_outside_spans(uncut, span_starts, span_ends)
            yield span_starts[is_new], span_ends[is_new]
        if not is_unambiguous.all():
            positions = (source_idx << 32 | text_pos)[~is_unambiguous]
            yield from self._spans_across_refrains(shingles, starts, positions, uncut)

    def _spans_across_refrains(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
        uncut: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Align the sources that repeat a matching shingle, one at a time.

        A source is skipped unless its matches, at ``positions``, could remove another word.
        """
        settings = self.settings
        span_starts, span_ends = _candidate_spans(
            positions, settings.min_shingles, settings
        )
        sources = span_starts >> 32
        span_starts = span_starts & 0xFFFFFFFF
        span_ends = span_ends & 0xFFFFFFFF
        is_pending = np.ones(len(sources), bool)
        while (
            is_candidate := is_pending
            & _spans_contain_any(span_starts, span_ends, uncut)
        ).any():
            source = sources[is_candidate.argmax()]
            source_slice = slice(*self.offsets[source : source + 2])
            spans = find_similar_spans(
                shingles,
                starts,
                self.shingles[source_slice],
                self.starts[source_slice],
                settings,
            )
            is_pending = is_candidate & (sources != source)
            if _spans_contain_any(*spans, uncut).any():
                uncut = _positions_outside_spans(uncut, *spans)
                yield spans


def find_similar_spans(
    shingles: np.ndarray,
    starts: np.ndarray,
    source_shingles: np.ndarray,
    source_starts: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end words of the spans that are near duplicates of a source span.

    Matching shingles are chained while their positions increase in both texts. Every run in a chain
    that is at least one passage long is verified by dividing its match count by the size of the
    union of its two spans.
    """
    text_pos, source_pos = _match_shingles(
        shingles, starts, source_shingles, source_starts
    )
    return _chained_spans(text_pos, source_pos, settings)


def _chained_spans(
    text_pos: np.ndarray,
    source_pos: np.ndarray,
    settings: PassageSettings,
    sources: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Chain shingle matches into similar spans. The matches must be sorted by source."""
    chain_ids = np.cumsum(np.diff(source_pos - (sources << 32), prepend=-1) <= 0)
    first, last = _longest_similar_runs(
        chain_ids, text_pos, source_pos, settings.min_shingles, settings.threshold
    )
    return merge_intervals(text_pos[first], text_pos[last] + settings.shingle_words)


def _longest_similar_runs(
    chain_ids: np.ndarray,
    text_pos: np.ndarray,
    source_pos: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of the longest similar run ending at each match.

    Runs shorter than ``min_length`` are dropped. ``common >= threshold * union`` holds from match i
    to match j if and only if ``loss[i] >= loss[j] - slack``, so the running maximum of the loss
    gives the earliest such i.
    """
    numerator, denominator = _threshold_as_fraction(threshold)
    loss = numerator * (text_pos + source_pos) - (numerator + denominator) * np.arange(
        len(text_pos)
    )
    slack = denominator - numerator

    # Offset each chain's loss above all previous chains so that no run crosses a chain boundary.
    chain_offsets = run_offsets(chain_ids)
    min_loss = np.minimum.reduceat(loss, chain_offsets[:-1])
    max_loss = np.maximum.reduceat(loss, chain_offsets[:-1])
    loss += np.repeat(
        lengths_to_offsets(max_loss - min_loss + slack + 1)[:-1] - min_loss,
        np.diff(chain_offsets),
    )

    first = np.maximum.accumulate(loss).searchsorted(loss - slack)
    last = np.flatnonzero(text_pos - text_pos[first] + 1 >= min_length)
    return first[last], last


@cache
def _threshold_as_fraction(threshold: float) -> tuple[int, int]:
    """Return the threshold as an integer ratio, so rounding cannot reject a borderline passage."""
    return Fraction(threshold).limit_denominator().as_integer_ratio()


def _match_shingles(
    shingles: np.ndarray,
    starts: np.ndarray,
    source_shingles: np.ndarray,
    source_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start words, in the text and in the source, of the shingles common to both.

    If a shingle occurs more than once in the source, the nearest match that is unique in the source
    serves as an anchor to choose the occurrence.
    """
    order = np.argsort(source_shingles, kind="stable")
    sorted_shingles = source_shingles[order]
    sorted_starts = source_starts[order]
    low = np.minimum(sorted_shingles.searchsorted(shingles), len(sorted_shingles) - 1)
    is_match = sorted_shingles[low] == shingles
    text_pos, low = starts[is_match], low[is_match]
    source_pos = sorted_starts[low]
    is_repeated = np.append(sorted_shingles[1:] == sorted_shingles[:-1], False)[low]
    anchors = np.flatnonzero(~is_repeated)
    ambiguous = np.flatnonzero(is_repeated)
    if len(anchors) and len(ambiguous):
        midpoints = (text_pos[anchors[:-1]] + text_pos[anchors[1:]]) / 2
        nearest = anchors[midpoints.searchsorted(text_pos[ambiguous])]
        expected_pos = text_pos[ambiguous] + source_pos[nearest] - text_pos[nearest]
        low, high = low[ambiguous], sorted_shingles.searchsorted(
            sorted_shingles[low[ambiguous]], "right"
        )
        occurrences = (
            sorted_shingles.searchsorted(sorted_shingles) << 32 | sorted_starts
        )
        next_idx = occurrences.searchsorted((low << 32) + expected_pos).clip(
            low, high - 1
        )
        prev_pos = sorted_starts[np.maximum(next_idx - 1, low)]
        next_pos = sorted_starts[next_idx]
        source_pos[ambiguous] = np.where(
            expected_pos - prev_pos < next_pos - expected_pos, prev_pos, next_pos
        )
    return text_pos, source_pos


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    bounds, offsets = list_values(spans)
    has_spans = np.diff(offsets) > 0
    affected_rows = iter(np.flatnonzero(has_spans))
    cleaned_texts = []
    removed_spans = [[]] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for words in map(split_words, iter_slices(texts.filter(has_spans))):
        for i, (low, high) in enumerate(pairwise(words.byte_offsets)):
            row = next(affected_rows)
            word_slice = slice(words.offsets[i], words.offsets[i + 1])
            starts, ends = merge_intervals(
                *bounds[offsets[row] : offsets[row + 1]].reshape(-1, 2).T
            )
            word_starts = np.append(words.starts[word_slice], high) - low
            cleaned_text, removed_spans[row] = _remove_byte_ranges(
                words.data[low:high], word_starts[starts], word_starts[ends]
            )
            cleaned_texts.append(cleaned_text)
            removed_counts[row] = (ends - starts).sum()
    all_texts = pa.concat_arrays([texts, pa.array(cleaned_texts, texts.type)])
    output_idx = np.where(
        has_spans, len(texts) + np.cumsum(has_spans) - 1, np.arange(len(texts))
    )
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [
        all_texts.take(output_idx),
        pa.array(removed_spans, span_type),
        removed_counts,
    ]
    return pa.StructArray.from_arrays(fields, ["text", "spans", "words"])


def _remove_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with the byte ranges removed, and those ranges as code point offsets."""
    retained_ranges = zip([0, *ends], [*starts, len(data)], strict=True)
    cleaned_text = b"".join(
        data[start:end].tobytes() for start, end in retained_ranges
    ).decode(errors="replace")
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    return cleaned_text, list(
        zip(char_offsets[starts].tolist(), char_offsets[ends].tolist(), strict=True)
    )
