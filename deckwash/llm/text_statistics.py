"""Per-document counts and ratios for distinguishing prose from boilerplate, spam and noise."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from deckwash.llm.arrays import (
    interval_coverage,
    segment_ids,
    matrix_to_lists,
    run_offsets,
    mix64,
    segment_sums,
)
from deckwash.llm.tables import select_id_and_text
from deckwash.llm.words import (
    LINE_FEED,
    Words,
    hash_spans,
    hash_windows,
    iter_slices,
    split_words,
    window_starts,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = (
    "symbol_chars",
    "upper_chars",
    "digit_chars",
    "punctuation_chars",
    "letter_chars",
    "words_opened_by_letter",
    "words_closed_by_letter",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeat_words",
    "dup_lines",
    "words_per_char",
)
FEATURES = (*RATIOS, "log_words", "log_words_per_line")
SCHEMA = ", ".join(f"{name} long" for name in COUNTS) + ", features array<double>"

OTHER, LOWER, UPPER, DIGIT, SYMBOL, PUNCTUATION, BLANK, CONTINUATION = KINDS = range(8)


def text_statistics(text: Column) -> Column:
    """Return a struct with the COUNTS fields and a ``features`` array in FEATURES order.

    ``word_chars`` counts code points in words, ``n_symbols`` counts SYMBOLS, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by
    a repeated 8-gram. All values are zero for null or empty text.
    """

    @arrow_udf(SCHEMA)
    def statistics(texts: pa.Array) -> pa.Array:
        return compute_batch_statistics(texts)

    return statistics(text)


def document_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id`` and the `text_statistics` fields for each row."""
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select("doc_id", text_statistics(col("text")).alias("s")).select(
        "doc_id", "s.*"
    )


def compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for each text in an Arrow batch."""
    return pa.concat_arrays(
        [_compute_slice_statistics(split_words(part)) for part in iter_slices(texts)]
    )


def _compute_slice_statistics(words: Words) -> pa.StructArray:
    n_words = words.counts
    hashes = words.hashes()
    text_idx = segment_ids(words.counts)
    classes = _build_byte_classes().take(words.data)
    bins = (
        np.repeat(np.arange(len(n_words)) * len(KINDS), np.diff(words.byte_offsets))
        + classes
    )
    char_counts = (
        np.bincount(bins, minlength=len(n_words) * len(KINDS)).reshape(-1, len(KINDS)).T
    )
    word_chars = char_counts[:BLANK].sum(axis=0)
    n_lines, n_dup_lines = _line_counts(words)
    n_repeat_words = _count_repeated_words(words, hashes)
    n_distinct, max_word_freq = _word_frequencies(hashes, text_idx, len(n_words))
    is_letter = np.isin(KINDS, (LOWER, UPPER, CONTINUATION))
    starts_alpha = is_letter[classes[words.starts]]
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    per_char, per_word, per_line = (
        1 / np.maximum(n, 1) for n in (word_chars, n_words, n_lines)
    )

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.offsets) * per_word

    features = {
        "symbol_chars": char_counts[SYMBOL] * per_char,
        "upper_chars": char_counts[UPPER] * per_char,
        "digit_chars": char_counts[DIGIT] * per_char,
        "punctuation_chars": (char_counts[PUNCTUATION] + char_counts[SYMBOL])
        * per_char,
        "letter_chars": (char_counts[LOWER] + char_counts[UPPER]) * per_char,
        "words_opened_by_letter": word_ratio(starts_alpha),
        "words_closed_by_letter": word_ratio(is_letter[classes[words.ends - 1]]),
        "short_words": word_ratio(
            starts_alpha & (words.ends - words.starts <= SHORT_WORD_BYTES)
        ),
        "distinct_words": n_distinct * per_word,
        "commonest_word": max_word_freq * per_word,
        "stuttered_words": word_ratio(repeats_previous),
        "repeat_words": n_repeat_words * per_word,
        "dup_lines": n_dup_lines * per_line,
        "words_per_char": n_words * per_char,
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(n_words * per_line),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    counts = [n_words, word_chars, char_counts[SYMBOL], n_dup_lines, n_repeat_words]
    return pa.StructArray.from_arrays(
        [*counts, matrix_to_lists(matrix)], [*COUNTS, "features"]
    )


def _build_byte_classes() -> np.ndarray:
    """Map each byte value to a character class. Non-ASCII characters count as lowercase letters."""
    classes = np.full(256, OTHER, np.uint8)
    classes[0x80:0xC0], classes[0xC0:] = CONTINUATION, LOWER
    for char_class, chars in (
        (LOWER, string.ascii_lowercase),
        (UPPER, string.ascii_uppercase),
        (DIGIT, string.digits),
        (BLANK, string.whitespace),
        (PUNCTUATION, string.punctuation),
        (SYMBOL, SYMBOLS),
    ):
        classes[list(chars.encode())] = char_class
    return classes


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_offsets = np.union1d(
        np.flatnonzero(words.data == LINE_FEED) + 1, words.byte_offsets
    )
    has_words = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    starts = line_offsets[:-1][has_words]
    ends = line_offsets[1:][has_words]
    ends = ends - (words.data[ends - 1] == LINE_FEED)
    text_idx = np.searchsorted(words.byte_offsets, starts, side="right") - 1
    keys = hash_spans(words.data, starts, ends) + mix64(text_idx)
    first_idx = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(text_idx, minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(text_idx[first_idx], minlength=len(n_lines))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts, counts = window_starts(words.offsets, REPEAT_WINDOW)
    salts = np.repeat(mix64(np.arange(len(counts))), counts)
    keys = hash_windows(hashes, starts, REPEAT_WINDOW) + salts
    order = np.argsort(keys)
    ngram_freqs = np.diff(run_offsets(keys[order]))
    repeated = starts[order[np.repeat(ngram_freqs > 1, ngram_freqs)]]
    return segment_sums(
        interval_coverage(repeated, repeated + REPEAT_WINDOW, len(hashes)) > 0,
        words.offsets,
    )


def _word_frequencies(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the maximum word frequency for each text."""
    runs = run_offsets(np.sort(text_idx.view(np.uint64) << 40 | hashes >> 24))
    run_text_idx = text_idx[runs[:-1]]
    max_word_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_freq, run_text_idx, np.diff(runs))
    return np.bincount(run_text_idx, minlength=n_texts), max_word_freq
