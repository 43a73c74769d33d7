"""SentencePiece normalization rules, such as NFKC, implemented as a deterministic transducer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deckwash.llm.arrays import leftmost_matches, lengths_to_offsets, concat_ranges
from deckwash.llm.words import binary_array, iter_slices, text_bytes

# Bit fields of a cell in the double-array trie that model files use to store the rules.
LABEL_MASK, VALUE_MASK = 0x800000FF, 0x7FFFFFFF
IS_FINAL, IS_FAR = 1 << 8, 1 << 9
JUMP_SHIFT, FAR_JUMP_SHIFT = 10, 8

# Sentinel output offset for a match that is copied unchanged.
VERBATIM = -1

# Takes the bytes and offsets of texts and returns the start and end positions of the matches.
type Matcher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CharacterMap:
    """Trie-based normalizer in which state ``s`` transitions on byte ``b`` via cell ``s ^ b``.

    Final states point into ``outputs``. Spans matched by ``protected`` are left unchanged and take
    precedence over any rule starting at the same position.
    """

    cells: np.ndarray
    outputs: np.ndarray
    protected: Matcher | None

    @classmethod
    def compile(cls, rules: bytes, protected: Matcher | None = None) -> CharacterMap:
        """Deserialize rules stored as the trie size, the trie, and the null-terminated outputs."""
        trie_size = int.from_bytes(rules[:4], "little")
        cells = np.frombuffer(rules, "<u4", trie_size // 4, offset=4).astype(np.int64)
        return cls(
            cells, np.frombuffer(rules, np.uint8, offset=4 + trie_size), protected
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalize each text using leftmost-longest matching. Nulls become empty values."""
        batches = [self._rewrite(*text_bytes(batch)) for batch in iter_slices(texts)]
        return pa.concat_arrays(batches).cast(pa.binary())

    def _rewrite(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        starts, ends, output_offsets = self._longest_matches(data, offsets)
        selected = leftmost_matches(starts, ends) & (output_offsets != VERBATIM)
        starts = starts[selected]
        ends = ends[selected]
        output_offsets = output_offsets[selected]
        terminators = np.flatnonzero(self.outputs == 0)
        output_sizes = (
            terminators[terminators.searchsorted(output_offsets)] - output_offsets
        )

        # Interleave unchanged spans with replacements, which follow the text in a combined buffer.
        span_starts, sizes = np.zeros((2, 2 * len(starts) + 1), np.int64)
        span_starts[2::2], span_starts[1::2] = ends, len(data) + output_offsets
        sizes[::2], sizes[1::2] = (
            np.append(starts, len(data)) - span_starts[::2],
            output_sizes,
        )
        normalized = np.concatenate([data, self.outputs])[
            concat_ranges(span_starts, sizes)
        ]
        offset_shifts = lengths_to_offsets(output_sizes - (ends - starts))
        return binary_array(
            normalized, offsets + offset_shifts[starts.searchsorted(offsets)]
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and output offset of each character's longest match, if any."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        match_ends, output_offsets = np.zeros((2, len(data)), np.int64)
        starts = ends = np.flatnonzero(data & 0xC0 != 0x80)
        states = np.repeat(_decode_jumps(self.cells[:1]), len(starts))
        while len(starts):
            cell_indices = states ^ data[ends]
            cells = self.cells[cell_indices]
            has_transition = cells & LABEL_MASK == data[ends]
            states = cell_indices ^ _decode_jumps(cells)
            ends = ends + 1
            is_final = has_transition & (cells & IS_FINAL > 0)
            match_ends[starts[is_final]] = ends[is_final]
            output_offsets[starts[is_final]] = self.cells[states[is_final]] & VALUE_MASK
            is_active = has_transition & ~is_boundary[ends]
            starts = starts[is_active]
            ends = ends[is_active]
            states = states[is_active]
        if self.protected:
            starts, ends = self.protected(data, offsets)
            match_ends[starts], output_offsets[starts] = ends, VERBATIM
        match_starts = np.flatnonzero(match_ends)
        return match_starts, match_ends[match_starts], output_offsets[match_starts]


def _decode_jumps(cells: np.ndarray) -> np.ndarray:
    return cells >> JUMP_SHIFT << np.where(cells & IS_FAR, FAR_JUMP_SHIFT, 0)
