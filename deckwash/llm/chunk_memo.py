"""Per-task cache that avoids re-tokenizing repeated chunks of text.

If a tokenizer never merges characters across a boundary, such as the end of a word, the chunks
between those boundaries can be encoded independently. Most chunks in a corpus are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckwash.llm.arrays import list_array, list_values
from deckwash.llm.words import binary_array, hash_spans, iter_slices, text_bytes

SLOT_BITS = 22

# The cache is cleared once it exceeds this size.
MEMO_BYTES = 64 * 1024**2


class ChunkCache:
    """Caching wrapper around ``encode``, which maps a binary array of chunks to token id lists.

    ``find_boundaries`` flags the bytes at which a chunk may start. A lookup probes up to two hash
    slots and compares their bytes with the chunk, so collisions affect only performance.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        return pa.concat_arrays(
            [self._encode_slice(batch) for batch in iter_slices(texts)]
        )

    def _forget(self) -> None:
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._chunks, self._ids = _SequenceBuffer(np.uint8), _SequenceBuffer(np.int32)

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        data, text_offsets = text_bytes(texts)
        is_boundary = np.append(self._find_cuts(data), True)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        dict_encoded = binary_array(data, bounds).dictionary_encode()
        entries = self._entries_of(dict_encoded.dictionary)
        cached_ids = pa.LargeListArray.from_arrays(self._ids.offsets, self._ids.values)
        ids = cached_ids.take(entries).take(dict_encoded.indices)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, text_offsets)]
        )

    def _entries_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and inserting cache misses."""
        data, offsets = text_bytes(chunks)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) >> 64 - SLOT_BITS).view(
            np.int64
        )
        cached_chunks = binary_array(self._chunks.values, self._chunks.offsets)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(cached_chunks.take(entries), chunks))
        slots[misses] ^= entries[misses] > 0
        entries[misses] = self._slots[slots[misses]]
        misses = misses[
            pc.not_equal(cached_chunks.take(entries[misses]), chunks.take(misses))
        ]
        new_chunks = chunks.take(misses)
        self._slots[slots[misses]] = entries[misses] = self._chunks.extend(
            *text_bytes(new_chunks)
        )
        self._ids.extend(*list_values(self._encode(new_chunks)))
        return entries


class _SequenceBuffer:
    """Append-only buffer of sequences. Index 0 holds an empty sequence."""

    def __init__(self, dtype: type) -> None:
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int64)
        self._count = 1

    @property
    def offsets(self) -> np.ndarray:
        return self._offsets[: self._count + 1]

    @property
    def values(self) -> np.ndarray:
        return self._values[: self.offsets[-1]]

    @property
    def nbytes(self) -> int:
        return self.values.nbytes + self.offsets.nbytes

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append sequences and return their indices."""
        first_index = self._count
        base_offset = self.offsets[-1]
        self._values = _write_to_buffer(self._values, base_offset, values)
        self._offsets = _write_to_buffer(
            self._offsets, first_index, base_offset + offsets
        )
        self._count += len(offsets) - 1
        return np.arange(first_index, self._count)


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the buffer.

    If the values don't fit, the buffer is reallocated at twice the required size.
    """
    end = offset + len(values)
    if end > len(buffer):
        buffer, old_buffer = np.empty(2 * end, buffer.dtype), buffer
        buffer[:offset] = old_buffer[:offset]
    buffer[offset:end] = values
    return buffer
