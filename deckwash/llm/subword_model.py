"""A fastText-style binary text classifier (Joulin et al., 2017), implemented in NumPy.

Each word is a bag of subwords: the word itself and its byte n-grams, including boundary markers.
Subwords are hashed into embedding buckets, the embeddings are mean-pooled per text, and a linear
softmax layer classifies the result. Shared n-grams make the model robust to obfuscated spellings.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from deckwash.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    segment_sums,
)
from deckwash.llm.words import (
    SPACE,
    binary_array,
    uint64_windows,
    split_words,
    text_bytes,
)

NGRAM_SIZES = range(3, 9)

# Scale factor for pooled embeddings, since each subword has a tiny weight in a text's mean.
GAIN = 1000.0

# Decay rates for the moving averages of the gradient and the squared gradient.
MOMENTUM, SMOOTHING = 0.8, 0.9


@dataclass(frozen=True)
class SubwordSettings:
    """Model size and training hyperparameters.

    An embedding becomes nonzero only if the mean error of the texts containing its subword exceeds
    ``sparsity`` times that of the minority class. Each subword is smoothed with a pseudocount of
    zero-error occurrences, sized so that the log probability of all of them falling in the
    minority class is ``-evidence``. This prevents overfitting to rare words.
    """

    bucket_bits: int = 22
    dimensions: int = 8
    steps: int = 80
    learning_rate: float = 0.2
    sparsity: float = 0.35
    evidence: float = 21.0
    min_count: int = 3
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """Bag-of-subwords features stored as two sparse matrices: text-by-word and word-by-subword."""

    text_offsets: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    word_offsets: np.ndarray
    subwords: np.ndarray
    text_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, bucket_bits: int) -> SubwordBags:
        """Featurize full texts, lowercasing and splitting on whitespace and ASCII punctuation."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lowered = pa.array(
            [text.decode(errors="replace").lower() for text in raw], pa.string()
        )
        data, offsets = text_bytes(lowered)
        byte_map = np.arange(256, dtype=np.uint8)
        byte_map[list(string.punctuation.encode())] = SPACE
        tokens = split_words(binary_array(byte_map.take(data), offsets))
        hashes, word_ids = np.unique(tokens.hashes(), return_inverse=True)
        occurrence_idx = np.zeros(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        spans = tokens.starts[occurrence_idx], tokens.ends[occurrence_idx]
        subwords, sizes = _hash_subwords(tokens.data, *spans, hashes, bucket_bits)
        keys, counts = np.unique(
            segment_ids(tokens.counts) << 32 | word_ids, return_counts=True
        )
        text_idx, words = keys >> 32, keys & 0xFFFFFFFF
        text_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        text_sizes = segment_sums(counts * sizes[words], text_offsets)
        weights = counts / text_sizes[text_idx]
        return cls(
            text_offsets,
            words,
            weights,
            lengths_to_offsets(sizes),
            subwords,
            text_sizes,
        )

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value for each text, or zero for texts with no subwords."""
        word_sums = segment_sums(
            subword_values.take(self.subwords), self.word_offsets, np.float64
        )
        return segment_sums(
            word_sums[self.words] * self.shares, self.text_offsets, np.float64
        )

    def distribute(self, text_grads: np.ndarray, size: int) -> np.ndarray:
        """Backpropagate per-text gradients to the subwords (the transpose of `average`)."""
        weighted_grads = np.repeat(text_grads, np.diff(self.text_offsets)) * self.shares
        word_grads = np.bincount(self.words, weighted_grads, len(self.word_offsets) - 1)
        return np.bincount(
            self.subwords, np.repeat(word_grads, np.diff(self.word_offsets)), size
        )


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters: the nonzero embeddings, keyed by ``buckets``, and the softmax layer."""

    bucket_bits: int
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def subword_margins(self) -> np.ndarray:
        """Return each bucket's contribution to the margin (class 1 logit minus class 0 logit)."""
        margins = np.zeros(1 << self.bucket_bits, np.float32)
        margins[self.buckets] = _margins(self.embeddings, self.weights)
        return margins

    def probabilities(self, texts: pa.Array, margins: np.ndarray) -> np.ndarray:
        """Return the class 1 probability for each text, using precomputed `subword_margins`."""
        return _softmax(
            SubwordBags.of(texts, self.bucket_bits).average(margins), self.biases
        )


def train_subword_model(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, settings: SubwordSettings
) -> SubwordModel:
    """Jointly fit the embeddings and softmax by proximal gradient descent on cross-entropy loss."""
    bags, buckets = _frequent_subwords(
        SubwordBags.of(texts, settings.bucket_bits), settings
    )
    vocab_size = len(buckets) + 1
    lr = settings.learning_rate
    class_counts = np.bincount(labels, minlength=2) + 0.5
    pseudocount = settings.evidence / np.log(class_counts.sum() / class_counts.min())
    median_size = np.median(np.append(bags.text_sizes[bags.text_sizes > 0], 1))
    smoothed_freqs = (
        bags.distribute(np.ones(len(labels)), vocab_size) + pseudocount / median_size
    )
    smoothed_freqs[-1] = np.inf

    embeddings, velocity = np.zeros((2, vocab_size, settings.dimensions), np.float32)
    weights = np.random.default_rng(settings.seed).normal(size=(settings.dimensions, 2))
    weights /= np.linalg.norm(np.diff(weights))
    biases = np.log(class_counts)
    weight_optimizer = _Adam(lr / 32)
    bias_optimizer = _Adam(lr / 8)
    for _ in range(settings.steps if len(labels) else 0):
        errors = _softmax(bags.average(_margins(embeddings, weights)), biases) - labels
        # Center the errors: the biases absorb the mean, which would otherwise shift all embeddings.
        gradient = bags.distribute(errors - errors.mean(), vocab_size)
        direction = weights[:, 1] - weights[:, 0]
        weights -= weight_optimizer(
            np.outer(gradient.astype(np.float32) @ embeddings, (-1, 1))
        )
        biases -= bias_optimizer(errors.sum() * np.array((-1, 1)))
        minority_error = max(np.abs(errors).sum() / 2 / class_counts.min(), 1e-12)
        update = (1 - MOMENTUM) * gradient / smoothed_freqs / minority_error
        velocity *= MOMENTUM
        velocity += np.outer(
            np.float32(update), np.float32(direction / np.linalg.norm(direction))
        )
        embeddings -= lr * velocity
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
        embeddings *= np.maximum(1 - lr * settings.sparsity / (norms + 1e-12), 0)[
            :, None
        ]
    used = embeddings[:-1].any(axis=1)
    return SubwordModel(
        settings.bucket_bits, buckets[used], embeddings[:-1][used], weights, biases
    )


@dataclass
class _Adam:
    rate: float
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.mean = MOMENTUM * self.mean + (1 - MOMENTUM) * gradient
        self.square = SMOOTHING * self.square + (1 - SMOOTHING) * gradient**2
        return self.rate * self.mean / (np.sqrt(self.square) + 1e-12)


def _margins(embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Project each embedding to a scalar margin. The layer is linear, so it can precede pooling."""
    return embeddings @ np.float32(GAIN * (weights[:, 1] - weights[:, 0]))


def _softmax(margins: np.ndarray, biases: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, biases[0] - biases[1] - margins))


def _hash_subwords(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
    bucket_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword bucket ids and the number of subwords per word."""
    lengths = ends - starts + 2
    offsets = lengths_to_offsets(lengths)
    padded = np.append(data, np.uint8(SPACE))[concat_ranges(starts - 1, lengths)]
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = SPACE
    windows = uint64_windows(padded)[:-1].copy()
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(padded))
    buckets = np.empty((len(padded), len(NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    for index, size in enumerate(NGRAM_SIZES):
        buckets[:, index] = mix64(windows << 64 - 8 * size) >> 64 - bucket_bits
        is_valid[:, index] = remaining >= size
    buckets[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        hashes >> 64 - bucket_bits,
        True,
    )
    return buckets[is_valid], 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES
    )


def _frequent_subwords(
    bags: SubwordBags, settings: SubwordSettings
) -> tuple[SubwordBags, np.ndarray]:
    """Reindex subwords that reach ``min_count``; map the rest to a final out-of-vocabulary id."""
    presence = replace(bags, shares=np.ones(len(bags.shares)))
    counts = presence.distribute(
        np.ones(len(bags.text_sizes)), 1 << settings.bucket_bits
    )
    buckets = np.flatnonzero(counts >= settings.min_count)
    bucket_to_index = np.full(len(counts), len(buckets))
    bucket_to_index[buckets] = np.arange(len(buckets))
    return replace(bags, subwords=bucket_to_index[bags.subwords]), buckets
