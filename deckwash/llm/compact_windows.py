"""Compact windows (Peng, Wang and Deng, 2023): space-efficient MinHash over all subsequences.

In the Cartesian tree of a text's token hashes, each node is the minimum hash of an interval. Every
subsequence of that interval containing the node has it as its MinHash, so one window represents
them all. Only intervals of at least ``width`` tokens are needed, and there are about
2n / (width + 1) of those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from deckwash.llm.arrays import GOLDEN_GAMMA, interval_coverage, mix64

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1

# Ties between equal hashes are broken by position times this constant, so a text that repeats
# a single token does not produce a degenerate tree.
TIE_BREAKER = int(GOLDEN_GAMMA) >> 64 - POSITION_BITS


@dataclass(frozen=True)
class CompactWindows:
    """Windows whose ``width``-token subsequences starting in [first, end) share ``signature``."""

    signature: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, width: int, hash_count: int
    ) -> CompactWindows:
        """Build the windows of all texts for each of ``hash_count`` hash functions."""
        salts = mix64(np.arange(1, hash_count + 1))
        parts = []
        for hashes in (mix64(tokens + salt) for salt in salts):
            left, min_pos, right = cartesian_nodes(hashes, offsets, width)
            first = np.maximum(left, min_pos - width + 1)
            last = np.minimum(min_pos, right - width)
            parts.append((hashes[min_pos], first, last + 1))
        # MinHash values skew small, so rehash them to restore a uniform distribution.
        signature, first, end = (
            np.concatenate(part) for part in zip(*parts, strict=True)
        )
        return cls(mix64(signature), first, end)

    def depth(self, selected: np.ndarray, size: int) -> np.ndarray:
        """For each start position, count the hash functions with a selected window covering it."""
        return interval_coverage(self.first[selected], self.end[selected], size)

    def overlapping(
        self, selected: np.ndarray, groups: np.ndarray, min_overlap: int
    ) -> np.ndarray:
        """Filter the selected windows with a sweep-line interval join.

        Returns the windows at whose start at least ``min_overlap`` windows of one group overlap.
        """
        positions = np.concatenate([self.end[selected], self.first[selected]])
        order = np.lexsort((positions, np.tile(groups, 2)))
        is_start = order >= len(selected)
        active_counts = np.cumsum(np.where(is_start, 1, -1))
        return selected[
            order[is_start & (active_counts >= min_overlap)] - len(selected)
        ]


def cartesian_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left bound, argmin and right bound of each node spanning at least ``width``.

    The Cartesian trees of all texts are built together, top-down and one level at a time.
    """
    tie_keys = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(TIE_BREAKER)
    keys = np.append(hashes, np.uint64(0)) >> POSITION_BITS << POSITION_BITS | tie_keys
    mod_inverse = np.uint64(pow(TIE_BREAKER, -1, 1 << POSITION_BITS))
    left, right = offsets[:-1], offsets[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (has_min_width := right - left >= width).any():
        left = left[has_min_width]
        right = right[has_min_width]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], _interleave(left, right))[
            ::2
        ]
        min_pos = (min_keys * mod_inverse & POSITION_MASK).view(np.int64)
        levels.append(np.array([left, min_pos, right]))
        left = _interleave(left, min_pos + 1)
        right = _interleave(min_pos, right)
    return tuple(np.hstack(levels))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
