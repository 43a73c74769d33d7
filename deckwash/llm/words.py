"""Vectorized word splitting and hashing for batches of texts, with no per-word Python objects.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words. Words and word sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckwash.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)

SPACE, TAB, LINE_FEED, CARRIAGE_RETURN = b" \t\n\r"

# Process texts in slices of about this size to keep temporary arrays in the CPU cache.
SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``size`` bytes, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for begin, end in pairwise(run_offsets(starts // size) if len(texts) else (0, 0)):
        yield texts[begin:end]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (((data - np.uint8(ord("A"))) < 26).view(np.uint8) * np.uint8(32))


def split_words(texts: pa.Array | pa.ChunkedArray, *, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    data, byte_offsets = text_bytes(texts)
    in_word = (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        lower_ascii(data) if lower else data, byte_offsets, starts, ends, offsets
    )


def lowered_word_hashes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the per-text offsets into them."""
    hashes, counts = [], []
    for part in iter_slices(texts):
        words = split_words(part, lower=True)
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    windows = uint64_windows(data)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content_hash = mix64(windows[positions] & masks[np.minimum(remaining, 8)])
        return mix64(content_hash + remaining.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_tail_blocks) + 8 * concat_ranges(
        1, n_tail_blocks
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], n_tail_blocks) - positions
    )
    hashes[long_spans] += segment_sums(
        tail_hashes, lengths_to_offsets(n_tail_blocks), np.uint64
    )
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and count of sliding windows of size ``width`` in each sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of each ``hashes[start:start + width]`` in O(1) time per window."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), inverse))
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
