"""A prefix tree of sorted token sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from deckwash.llm.arrays import segment_ids


@dataclass
class Node:
    """A run of tokens shared by all sets in a subtree, with bounds used for pruning.

    ``ending`` lists the ids of the sets that end here, ``smallest`` is the minimum set size in the
    subtree, and ``deepest`` is the maximum number of tokens that any set has after this node.
    """

    tokens: np.ndarray
    smallest: int
    deepest: int = 0
    ending: list[int] = field(default_factory=list)
    children: dict[int, Node] = field(default_factory=dict)

    def split(self, length: int) -> None:
        """Keep the first ``length`` tokens and move the rest into a new child node."""
        child = Node(
            self.tokens[length:],
            self.smallest,
            self.deepest,
            self.ending,
            self.children,
        )
        self.tokens, self.deepest = self.tokens[:length], self.deepest + len(
            child.tokens
        )
        self.ending, self.children = [], {int(child.tokens[0]): child}


class PrefixTree:
    """A path-compressed trie of sets, each an ascending array of tokens.

    A set's size may exceed its number of tokens, since tokens unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._alphabet = np.unique(np.concatenate(sets), return_counts=True)[0]
        self._root = Node(np.zeros(0, np.int64), int(sizes.min()))
        for set_id, tokens in enumerate(sets):
            self._insert(set_id, self._alphabet.searchsorted(tokens))

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set id, indices of the probes with Jaccard similarity at least ``threshold``).

        The overlap with a node's tokens is computed once for all sets below it. A subtree is pruned
        for a probe when the upper bound on their overlap is too low to reach the threshold.
        """
        membership, count_remaining = self._tabulate(probes)
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlaps: np.ndarray, probe_sizes: np.ndarray, size: int
        ) -> np.ndarray:
            return overlaps * (numerator + denominator) >= numerator * (
                probe_sizes + size
            )

        all_probes = np.arange(len(probes))
        zero_overlaps = np.zeros(len(probes), np.int64)
        stack = [
            (child, all_probes, zero_overlaps) for child in self._root.children.values()
        ]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = overlaps + membership[np.ix_(node.tokens, active)].sum(axis=0)
            max_overlaps = overlaps + np.minimum(
                count_remaining(node.tokens[-1], active), node.deepest
            )
            is_candidate = meets_threshold(max_overlaps, sizes[active], node.smallest)
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(overlaps, sizes[active], self._sizes[set_id])
                    ]
                stack.extend(
                    (child, active, overlaps) for child in node.children.values()
                )

    def _insert(self, set_id: int, tokens: np.ndarray) -> None:
        node, size = self._root, int(self._sizes[set_id])
        while len(tokens):
            node.deepest = max(node.deepest, len(tokens))
            node = node.children.setdefault(int(tokens[0]), Node(tokens, size))
            length = min(len(tokens), len(node.tokens))
            mismatches = np.flatnonzero(tokens[:length] != node.tokens[:length])
            prefix_length = int(mismatches[0]) if len(mismatches) else length
            if prefix_length < len(node.tokens):
                node.split(prefix_length)
            node.smallest, tokens = min(node.smallest, size), tokens[prefix_length:]
        node.ending.append(set_id)

    def _tabulate(self, probes: Sequence[np.ndarray]):
        """Return a token-by-probe membership matrix and a function counting tokens after a rank."""
        vocab_size = len(self._alphabet)
        tokens = np.concatenate(probes)
        probe_ids = segment_ids([len(probe) for probe in probes])
        ranks = np.minimum(self._alphabet.searchsorted(tokens), vocab_size - 1)
        in_vocab = self._alphabet[ranks] == tokens
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[ranks[in_vocab], probe_ids[in_vocab]] = True
        keys = probe_ids[in_vocab] * vocab_size + ranks[in_vocab]
        ends = keys.searchsorted(np.arange(1, len(probes) + 1) * vocab_size)

        def count_remaining(rank: int, active: np.ndarray) -> np.ndarray:
            return ends[active] - keys.searchsorted(active * vocab_size + rank, "right")

        return membership, count_remaining
