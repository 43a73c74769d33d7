"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The transducer is the composition of three parts:

* the normaliser, which applies the model's `CharacterMap`, replaces the space marker with a space,
  and optionally collapses repeated spaces and adds a prefix;
* the lexicon, a trie that emits a piece's id after consuming its bytes, with fallback arcs that
  encode an out-of-vocabulary character as byte pieces or, if the model has none, as unknown;
* for BPE models, a bigram acceptor whose state is the last piece emitted.

Composing it with a text gives a lattice, whose shortest path in the tropical (min, +) semiring is
the encoding. A unigram piece's weight is its negative log probability. BPE scores are merge ranks
and cannot be summed. However, a sequence is the BPE encoding of its text if and only if each
adjacent pair is (Berglund, Martens and van der Merwe, 2024), so the acceptor gives all other pairs
infinite weight. User-defined pieces are never merged, so arcs that overlap one are removed. The
lattices of a batch of chunks are built and searched together, as arrays of arcs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from deckwash.llm.arrays import (
    interval_coverage,
    leftmost_matches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from deckwash.llm.character_map import CharacterMap
from deckwash.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    USER_DEFINED,
    PieceModel,
)
from deckwash.llm.words import SPACE, text_bytes

# The output label of a fallback arc, and the acceptor's state at the start of a chunk.
NO_PIECE = -1

# Extra cost of an unknown character in a unigram model, relative to the least likely piece.
UNKNOWN_PENALTY = 10.0

# Maximum depth in bytes for vectorised relaxation. Too few lattice segments are longer to benefit.
MAX_DEPTH_IN_STEP = 128

# The acceptor clears its arc weight cache once it exceeds this many entries.
MAX_KNOWN_ARCS = 2_000_000


@dataclass(frozen=True)
class Lexicon:
    """A byte trie. ``arcs[i]``, encoded as ``256 * source + byte``, leads to state ``i + 1``."""

    arcs: pd.Index
    outputs: np.ndarray

    @classmethod
    def compile(cls, pieces: dict[str, int]) -> Lexicon:
        """Build a trie from a mapping of pieces to ids."""
        transitions: dict[int, int] = {}
        final_states = {}
        for piece, piece_id in pieces.items():
            state = 0
            for byte in piece.encode():
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            final_states[state] = piece_id
        outputs = np.full(len(transitions) + 1, NO_PIECE)
        outputs[list(final_states)] = list(final_states.values())
        return cls(pd.Index(list(transitions)), outputs)

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Build the chunks' lattice and return each arc's start byte, end byte and piece id."""
        is_chunk_boundary = np.zeros(len(data) + 1, bool)
        is_chunk_boundary[offsets] = True
        is_char_boundary = is_chunk_boundary | np.append(data & 0xC0 != 0x80, True)
        char_offsets = np.flatnonzero(is_char_boundary)
        starts = ends = char_offsets[:-1]
        states = np.zeros(len(starts), np.int64)
        min_ends = np.full(len(data), len(data) + 1)
        arc_batches = []
        while len(starts):
            states = self.arcs.get_indexer(256 * states + data[ends]) + 1
            ends, pieces = ends + 1, self.outputs[states]
            matched = np.flatnonzero(pieces != NO_PIECE)
            matched = matched[is_char_boundary[ends[matched]]]
            arc_batches.append((starts[matched], ends[matched], pieces[matched]))
            np.minimum.at(min_ends, starts[matched], ends[matched])
            active = np.flatnonzero((states > 0) & ~is_chunk_boundary[ends])
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        unknown = np.flatnonzero(min_ends[char_offsets[:-1]] != char_offsets[1:])
        fallback = np.full_like(unknown, NO_PIECE)
        arc_batches.append((char_offsets[unknown], char_offsets[unknown + 1], fallback))
        return [np.concatenate(part) for part in zip(*arc_batches, strict=True)]

    def longest(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest match at each matching position, in order."""
        starts, ends, pieces = self.compose(data, offsets)
        max_ends = np.zeros(len(data), np.int64)
        np.maximum.at(max_ends, starts, ends * (pieces != NO_PIECE))
        return np.flatnonzero(max_ends), max_ends[max_ends > 0]


@dataclass
class MergeAcceptor:
    """Accepts two adjacent pieces if BPE would not merge anything across their boundary.

    ``first_step`` holds the offset of each piece's merge history. Each step records the current
    leftmost and rightmost symbols and the score of the next merge. There are around a billion
    possible arcs, so their weights are computed lazily and cached.
    """

    first_step: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray
    merges: pd.Index
    merge_scores: np.ndarray
    known_pairs: pd.Index
    known_weights: np.ndarray

    @classmethod
    def compile(cls, model: PieceModel) -> tuple[MergeAcceptor, dict[str, int]]:
        """Build the acceptor and return it with the pieces reachable through BPE merges."""
        ids = model.ids_of(NORMAL)
        vocab_size = len(model.pieces)
        scores = {piece: float(model.scores[index]) for piece, index in ids.items()}
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        first_step = np.zeros(vocab_size, np.int64)
        steps = []
        merges = {}
        reachable = {}
        for piece, piece_id in ids.items():
            first_step[piece_id] = len(steps)
            symbols = list(piece)
            while True:
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-np.inf)
                steps.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                reachable[piece] = piece_id
            for pos in range(1, len(piece)):
                if piece[:pos] in ids and piece[pos:] in ids:
                    merges[ids[piece[:pos]] * vocab_size + ids[piece[pos:]]] = scores[
                        piece
                    ]
        history = [np.array(values) for values in zip(*steps, strict=True)]
        table = pd.Index(list(merges), np.int64), np.array([*merges.values(), -np.inf])
        return (
            cls(first_step, *history, *table, pd.Index([], np.int64), np.zeros(0)),
            reachable,
        )

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return each arc's weight: zero if the pair is accepted, otherwise infinity."""
        if len(self.known_pairs) > MAX_KNOWN_ARCS:
            self.known_pairs, self.known_weights = pd.Index([], np.int64), np.zeros(0)
        pairs = prev_ids * len(self.first_step) + next_ids
        cache_indices = self.known_pairs.get_indexer(pairs)
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            cache_indices[cache_misses] = len(self.known_pairs) + inverse
            self.known_pairs = self.known_pairs.append(pd.Index(new_pairs))
            self.known_weights = np.append(self.known_weights, self._replay(new_pairs))
        return self.known_weights[cache_indices]

    def weight(self, prev_id: int, next_id: int) -> float:
        """Compute the weight of a single arc."""
        return self._replay(np.array([prev_id * len(self.first_step) + next_id])).item()

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Compute pair weights by replaying both merge histories, best first, leftmost on ties."""
        vocab_size = len(self.first_step)
        left = self.first_step[pairs // vocab_size]
        right = self.first_step[pairs % vocab_size]
        weights = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        while len(pending):
            boundary = self.rightmost[left] * vocab_size + self.leftmost[right]
            boundary_scores = self.merge_scores[self.merges.get_indexer(boundary)]
            left_scores = self.next_score[left]
            right_scores = self.next_score[right]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            weights[pending[crosses_boundary]] = np.inf
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return weights


@dataclass(frozen=True)
class PieceTransducer:
    """A compiled SentencePiece model. ``piece_weights[-1]`` is the weight of a fallback arc."""

    character_map: CharacterMap | None
    adds_prefix: bool
    squeezes_spaces: bool
    words_are_apart: bool
    lexicon: Lexicon
    user_defined: Lexicon | None
    acceptor: MergeAcceptor | None
    piece_weights: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int

    @classmethod
    def compile(cls, model: PieceModel) -> PieceTransducer:
        """Compile a SentencePiece model into a transducer."""
        if model.algorithm == BPE:
            acceptor, pieces = MergeAcceptor.compile(model)
            weights = np.ones(len(model.pieces) + 1)
        else:
            acceptor, pieces = None, model.ids_of(NORMAL)
            min_score = model.scores[model.kinds == NORMAL].min()
            weights = np.append(-model.scores, UNKNOWN_PENALTY - min_score)
        user_symbols = model.ids_of(USER_DEFINED)
        rules = model.character_map
        pieces |= user_symbols
        # The character map runs before spaces are escaped, so it only sees literal space markers.
        escaped = {
            piece.replace(" ", SPACE_MARK): index
            for piece, index in user_symbols.items()
        }
        find_protected_spans = (
            Lexicon.compile(escaped).longest if user_symbols else None
        )
        return cls(
            character_map=(
                CharacterMap.compile(rules, find_protected_spans) if rules else None
            ),
            adds_prefix=model.adds_prefix,
            squeezes_spaces=model.squeezes_spaces,
            words_are_apart=" " in pieces
            and not any(" " in piece.lstrip(" ") for piece in pieces),
            lexicon=Lexicon.compile(pieces),
            user_defined=Lexicon.compile(user_symbols) if user_symbols else None,
            acceptor=acceptor,
            piece_weights=weights,
            byte_ids=np.array(
                sorted(np.flatnonzero(model.kinds == BYTE), key=model.surface)
            ),
            unknown_id=model.unknown_id,
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts. This step is deterministic, so it runs before the path search."""
        raw_texts = texts.cast(pa.binary())
        texts = self.character_map(raw_texts) if self.character_map else raw_texts
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(texts, "^ +|( ) +", r"\1")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(texts, " +$", "")
        if not self.adds_prefix:
            return texts
        # A text emptied by the character map still gets a prefix, unless spaces are collapsed.
        is_empty = pc.equal(
            pc.binary_length(texts if self.squeezes_spaces else raw_texts), 0
        )
        return pc.binary_join_element_wise(pc.if_else(is_empty, b"", b" "), texts, b"")

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: word ends, or none if pieces can span two words."""
        is_split_point = np.zeros(len(data), bool)
        if self.words_are_apart:
            is_split_point[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        return is_split_point

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each normalised chunk as the piece ids along its shortest path."""
        data, offsets = text_bytes(chunks)
        starts, ends, pieces = self._shortest_paths(
            *self._lattice(data, offsets), len(data)
        )
        is_unknown = pieces == NO_PIECE
        if len(self.byte_ids):
            id_counts = np.where(is_unknown, ends - starts, 1)
            ids = np.repeat(pieces, id_counts)
            is_fallback = ids == NO_PIECE
            ids[is_fallback] = self.byte_ids[
                data[concat_ranges(starts, id_counts)[is_fallback]]
            ]
        else:
            # Collapse each run of unknown characters into a single id.
            id_counts = ~(is_unknown & np.roll(is_unknown, 1)) | np.isin(
                starts, offsets
            )
            ids = np.where(is_unknown, self.unknown_id, pieces)[id_counts]
        return list_array(
            ids.astype(np.int32),
            lengths_to_offsets(id_counts)[starts.searchsorted(offsets)],
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Build the lattice, forcing all paths through leftmost-longest user-defined matches."""
        starts, ends, _ = arcs = self.lexicon.compose(data, offsets)
        if not self.user_defined:
            return arcs
        user_starts, user_ends = self.user_defined.longest(data, offsets)
        selected = leftmost_matches(user_starts, user_ends)
        reserved_before = lengths_to_offsets(
            interval_coverage(user_starts[selected], user_ends[selected], len(data))
        )
        match_ends = np.zeros(len(data), np.int64)
        match_ends[user_starts[selected]] = user_ends[selected]
        allowed = (reserved_before[starts] == reserved_before[ends]) | (
            match_ends[starts] == ends
        )
        return [part[allowed] for part in arcs]

    def _shortest_paths(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a Viterbi search and return the arcs of the shortest path, in order.

        Positions that no arc spans split the lattice into independent segments, which are
        relaxed together, one depth at a time. One path per position suffices: unigram weights do
        not depend on earlier pieces, and the BPE acceptor allows only one path to any position.
        """
        is_boundary = interval_coverage(starts + 1, ends, size + 1) == 0
        boundaries = np.flatnonzero(is_boundary)
        depth = starts - boundaries[np.cumsum(is_boundary)[starts] - 1]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        distance = np.full(size + 1, np.inf)
        best_arc = np.zeros(size + 1, np.int64)
        n_vectorised = np.count_nonzero(depth < MAX_DEPTH_IN_STEP)
        for first, stop in pairwise(run_offsets(depth[order[:n_vectorised]]).tolist()):
            sources = starts[first:stop]
            targets = ends[first:stop]
            labels = pieces[first:stop]
            cost = self.piece_weights[labels]
            if first:
                cost += distance[sources] + self._pair_weights(
                    pieces[best_arc[sources]], labels
                )
            better = np.flatnonzero(cost < distance[targets])
            distance[targets[better]], best_arc[targets[better]] = (
                cost[better],
                first + better,
            )
        pair_weight = cache(self.acceptor.weight) if self.acceptor else lambda *_: 0.0
        for arc in range(n_vectorised, len(starts)):
            source = starts.item(arc)
            target = ends.item(arc)
            label = pieces.item(arc)
            cost = distance.item(source) + self.piece_weights.item(label)
            cost += pair_weight(pieces.item(best_arc.item(source)), label)
            if cost < distance.item(target):
                distance[target], best_arc[target] = cost, arc
        on_path = np.zeros(size + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = starts[best_arc[positions]]
            positions = positions[~is_boundary[positions]]
        path = best_arc[on_path]
        return starts[path], ends[path], pieces[path]

    def _pair_weights(
        self, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> np.ndarray | float:
        """Return pair weights. No BPE piece spans a fallback arc, so each is its own segment."""
        return self.acceptor.weights(prev_ids, next_ids) if self.acceptor else 0.0
