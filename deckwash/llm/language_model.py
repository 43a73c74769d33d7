"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

The model uses the Chinese restaurant franchise representation. Each context word is a restaurant,
the tokens that follow it are its customers, and their word types are the dishes. Every table adds
a customer to a shared parent (unigram) restaurant with a uniform base distribution. Table counts
are Gibbs sampled, and a token's probability is its predictive probability averaged over samples.

Nothing is pruned and no part of the model is broadcast or collected. Bigrams are grouped by context
into logical partitions of bounded size, with skewed contexts split across several, and the parent
is bucketed by word. Each iteration resamples the partitions' table counts and then the parent's.
A partition sees the rest of the model as of the previous iteration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deckwash.functions.names import column
from deckwash.llm.arrays import (
    list_array,
    factorize_keys,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    mix64,
    segment_sums,
    sum_by_group,
)
from deckwash.llm.exchange import (
    MESSAGE_SCHEMA,
    SHARD_BYTES,
    Exchange,
    Inbox,
    assign_shards,
    pair_up,
    apply_per_unit,
    read_replies,
    get_unit_id,
)
from deckwash.llm.packing import narrow, pack, unpack
from deckwash.llm.seating import TableSampler
from deckwash.llm.tables import expand_copies, store
from deckwash.llm.words import lowered_word_hashes
from deckwash.workspace import release_scratch_tables, tidy

# Hash of the end-of-text token, which is also the context of a text's first word.
END_TOKEN_HASH = np.uint64(0)

# A skewed context is split across partitions until each part has under one token per this many
# shard bytes. The low bits of a word id store how many times its context is halved.
SHARD_BYTES_PER_PART = 32
HALVING_BITS = 8

# Sentinel sender id for the message that carries a partition's own table counts.
OWN_SEATING = -2

DOCUMENT_FIELDS = "doc_id long, copies long, held_out boolean, n_tokens long, n_known long, log_counts double"
CORPUS_SCHEMA = f"unit long, words long, tokens long, data binary, documents array<struct<{DOCUMENT_FIELDS}>>"
SCORES_SCHEMA = f"{DOCUMENT_FIELDS}, score double"
PARENT_SCHEMA = f"{MESSAGE_SCHEMA}, customers long, tables long"


@dataclass(frozen=True)
class ModelSettings:
    """Pitman-Yor hyperparameters for the bigram and parent levels, and the sampling schedule.

    After ``burn_in`` iterations, each of the next ``samples`` iterations yields one sample. An
    iteration runs ``sweeps`` Gibbs sweeps within each bigram partition. Scores are deterministic
    for the same settings and data, regardless of how the input is partitioned.
    """

    discount: float = 0.85
    strength: float = 50.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in: int = 1
    samples: int = 3
    sweeps: int = 2
    seed: int = 0
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        positive = (
            self.strength,
            self.parent_strength,
            self.samples,
            self.sweeps,
            self.burn_in + 1,
        )
        if not discounts_valid or min(positive) <= 0:
            raise ValueError(
                "Discounts must lie in (0, 1); strengths and counts must be positive."
            )


@tidy
def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    Each text is tokenised into words with A-Z lowercased, followed by an end-of-text token.
    Returns one row per input row with:

    * ``doc_id`` and ``held_out``;
    * ``n_tokens``, the token count, and ``n_known``, how many of those occur in the training set;
    * ``train_tokens``, the total number of tokens in the training set;
    * ``base_score``, the log10 probability under a unigram baseline with add-one smoothing;
    * ``score``, the log10 probability under the Pitman-Yor model, and its ``perplexity``.

    All out-of-vocabulary words count as one extra vocabulary entry. A null or empty text has only
    the end-of-text token. Duplicate rows count once per occurrence in training, and ids may be
    null. Other columns are ignored, and empty input returns an empty result.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
        is_held_out.alias("held_out"),
    )
    shards, exchange = assign_shards(texts, settings.shard_bytes)
    indexer = _VocabularyIndexer(
        exchange, max(settings.shard_bytes // SHARD_BYTES_PER_PART, 1)
    )
    corpus = store(
        exchange.consult(
            shards, indexer.ask, indexer.answer, indexer.conclude, CORPUS_SCHEMA
        )
    )
    vocab_size, train_tokens = (
        total or 0 for total in corpus.agg(F.sum("words"), F.sum("tokens")).first()
    )

    franchise = _FranchiseSampler(settings, exchange, vocab_size)
    requests = exchange.deliver(
        apply_per_unit(corpus.select("unit", "data"), franchise.order)
    )
    predictions = exchange.deliver(_sample_predictions(franchise, requests))
    scores = store(pair_up(corpus, predictions, franchise.score, SCORES_SCHEMA))

    base_score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return expand_copies(scores).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


@tidy
def _sample_predictions(franchise: _FranchiseSampler, orders: DataFrame) -> DataFrame:
    """Run the Gibbs sampler and return predictions for the bigram requests in ``orders``."""
    settings = franchise.settings
    exchange = franchise.exchange
    partitions = store(
        apply_per_unit(orders, _BigramPartition.build, "unit long, data binary")
    )
    states = [partitions.limit(0)]
    for iteration in range(1 + settings.burn_in + settings.samples):
        resampled = store(
            pair_up(partitions, states[-1], partial(franchise.reseat, iteration))
        )
        table_counts = store(resampled.filter(col("sender") == OWN_SEATING))
        word_totals = exchange.deliver(resampled.filter(col("sender") != OWN_SEATING))
        replies = store(
            apply_per_unit(
                word_totals, partial(franchise.reseat_parent, iteration), PARENT_SCHEMA
            )
        )
        release_scratch_tables(resampled)
        totals = replies.agg(F.sum("customers"), F.sum("tables")).first()
        franchise = replace(
            franchise, parent_totals=(*franchise.parent_totals, tuple(totals))
        )
        states.append(
            table_counts.union(exchange.deliver(replies)).withColumn(
                "sample", lit(iteration)
            )
        )
    release_scratch_tables(partitions)
    samples = reduce(DataFrame.union, states[-settings.samples :])
    return store(pair_up(orders, samples, franchise.predict))


@dataclass(frozen=True)
class _VocabularyIndexer:
    """Counts all words and encodes each shard as word ids, with smaller ids for frequent words."""

    exchange: Exchange
    tokens_per_part: int

    def ask(self, shard: pa.Table) -> pa.Table:
        words, tokens, lengths = self._tokens(shard)
        train_weights = np.repeat(self._training_copies(shard), lengths)
        counts = narrow(sum_by_group(tokens, train_weights)), narrow(
            np.bincount(tokens)
        )
        return self.exchange.send(
            get_unit_id(shard), self.exchange.bucket_of(words), words, *counts
        )

    def answer(self, inbox: Inbox) -> list[np.ndarray]:
        words, train_counts, occurrences = inbox.columns
        _, first_indices, word_indices = np.unique(
            words, return_index=True, return_inverse=True
        )
        train_counts = sum_by_group(word_indices, train_counts)
        occurrences = sum_by_group(word_indices, occurrences)
        ranks = np.argsort(np.argsort(-occurrences, kind="stable"))
        halvings = np.ceil(np.log2(np.maximum(occurrences / self.tokens_per_part, 1)))
        ids = (
            ranks * self.exchange.units + inbox.unit
        ) << HALVING_BITS | halvings.astype(np.int64)
        is_first = np.zeros(len(words), bool)
        is_first[first_indices] = True
        return [ids[word_indices], train_counts[word_indices], is_first]

    def conclude(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        words, tokens, lengths = self._tokens(shard)
        ids, counts, is_first = read_replies(replies, self.exchange.bucket_of(words), 3)
        offsets = lengths_to_offsets(lengths)
        train_weights = self._training_copies(shard)
        documents = {
            **{
                name: shard[name].combine_chunks()
                for name in ("doc_id", "copies", "held_out")
            },
            "n_tokens": lengths,
            "n_known": segment_sums((counts > 0)[tokens], offsets),
            "log_counts": segment_sums(
                np.log10(counts + 1.0)[tokens], offsets, np.float64
            ),
        }
        vocabulary, vocab_indices = factorize_keys(ids)
        id_deltas = np.diff(vocabulary, prepend=0)
        return pa.table(
            {
                "unit": [get_unit_id(shard)],
                "words": [int((is_first & (counts > 0)).sum())],
                "tokens": [int(lengths @ train_weights)],
                "data": [
                    pack(
                        id_deltas, narrow(vocab_indices[tokens]), lengths, train_weights
                    )
                ],
                "documents": list_array(
                    pa.record_batch(documents).to_struct_array(),
                    np.array([0, len(shard)]),
                ),
            }
        )

    @staticmethod
    def _training_copies(shard: pa.Table) -> np.ndarray:
        return shard["copies"].to_numpy() * ~shard["held_out"].to_numpy()

    @staticmethod
    def _tokens(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct word hashes, each token's index into them, and tokens per text."""
        hashes, offsets = lowered_word_hashes(shard["text"])
        words, tokens = factorize_keys(np.insert(hashes, offsets[1:], END_TOKEN_HASH))
        return words, tokens, np.diff(offsets) + 1


@dataclass(frozen=True)
class _BigramPartition:
    """The distinct bigrams of one partition and their training counts (``customers``).

    ``contexts`` and ``dishes`` hold each bigram's context and target word as indices into
    ``words``. Bigrams seen only in held-out text have a count of zero and are kept for prediction.
    """

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(cls, orders: Inbox) -> tuple[_BigramPartition, np.ndarray]:
        """Aggregate bigram requests into a partition; also return each request's bigram index."""
        contexts, targets, counts = orders.columns
        words, word_indices = factorize_keys(np.concatenate([contexts, targets]))
        contexts, targets, bigram_indices = _distinct_pairs(
            *word_indices.reshape(2, -1), len(words)
        )
        return (
            cls(words, contexts, targets, sum_by_group(bigram_indices, counts)),
            bigram_indices,
        )

    @classmethod
    def build(cls, orders: pa.Table) -> pa.Table:
        """Build a partition from bigram requests and serialise it as a single row."""
        partition, _ = cls.of(Inbox.open(orders))
        id_deltas = np.diff(partition.words, prepend=0)
        arrays = np.bincount(partition.contexts), partition.dishes, partition.customers
        return pa.table(
            {
                "unit": [get_unit_id(orders)],
                "data": [pack(id_deltas, *map(narrow, arrays))],
            }
        )

    @classmethod
    def load(cls, row: pa.Table) -> _BigramPartition:
        """Deserialise a partition from a row produced by `build`."""
        id_deltas, run_lengths, *bigram_arrays = (
            part.astype(np.int64) for part in unpack(row["data"][0].as_py())
        )
        return cls(np.cumsum(id_deltas), segment_ids(run_lengths), *bigram_arrays)

    def per_context(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-bigram counts by context word."""
        return sum_by_group(self.contexts, counts, len(self.words))


@dataclass(frozen=True)
class _PartitionSample:
    """One Gibbs sample for a partition: local table counts and corpus-wide statistics per word."""

    tables: np.ndarray
    parent_probabilities: np.ndarray
    context_tables: np.ndarray
    context_customers: np.ndarray


@dataclass(frozen=True)
class _FranchiseSampler:
    """The steps of the distributed Gibbs sampler.

    ``parent_totals`` holds the parent's total customer and table counts for each iteration.
    """

    settings: ModelSettings
    exchange: Exchange
    vocabulary: int
    parent_totals: tuple[tuple[int, int], ...] = ()

    def order(self, shard: pa.Table) -> pa.Table:
        """Send a shard's distinct bigrams, with their training counts, to their partitions."""
        contexts, targets, bigram_indices, lengths, train_weights = self._pairs(shard)
        counts = narrow(sum_by_group(bigram_indices, np.repeat(train_weights, lengths)))
        partition_ids = self._halls(contexts, targets)
        return self.exchange.send(
            get_unit_id(shard), partition_ids, contexts, targets, counts
        )

    def reseat(self, iteration: int, row: pa.Table, state: pa.Table) -> pa.Table:
        """Resample a partition's table counts and send its per-word totals to the parent."""
        settings = self.settings
        partition = _BigramPartition.load(row)
        unit = get_unit_id(row)
        tables = np.ceil(partition.customers**settings.discount).astype(np.int64)
        if iteration:
            previous = self._view(partition, state, iteration - 1)
            rng = np.random.default_rng([settings.seed, iteration, 1, unit])
            sampler = TableSampler(settings.discount, settings.strength, rng)
            tables = previous.tables
            to_resample = np.flatnonzero(partition.customers > 1)
            remote_tables = previous.context_tables - partition.per_context(tables)
            parent_probabilities = previous.parent_probabilities[
                partition.dishes[to_resample]
            ]
            for _ in range(settings.sweeps):
                auxiliary = sampler.draw_openness(
                    remote_tables + partition.per_context(tables)
                )
                table_weights = (
                    auxiliary[partition.contexts[to_resample]] * parent_probabilities
                )
                tables[to_resample] = sampler.draw_tables(
                    partition.customers[to_resample], table_weights
                )
        totals = (
            sum_by_group(partition.dishes, tables, len(partition.words)),
            partition.per_context(tables),
            partition.per_context(partition.customers),
            np.bincount(partition.contexts, minlength=len(partition.words)) > 0,
        )
        buckets = self._buckets(partition.words)
        word_totals = self.exchange.send(
            unit, buckets, partition.words, *map(narrow, totals)
        )
        local_state = pa.table(
            {"unit": [unit], "sender": [OWN_SEATING], "data": [pack(narrow(tables))]}
        )
        return pa.concat_tables([word_totals, local_state])

    def reseat_parent(self, iteration: int, word_totals: pa.Table) -> pa.Table:
        """Resample the parent's table counts for one word bucket and reply with global totals."""
        settings = self.settings
        inbox = Inbox.open(word_totals)
        words, *counts, is_context = inbox.columns
        word_indices = factorize_keys(words)[1]
        customers, *context_totals = (
            sum_by_group(word_indices, values) for values in counts
        )
        prior = settings.parent_discount, settings.parent_strength
        # All buckets belong to one parent restaurant, so they must draw the same auxiliary value.
        shared_sampler = TableSampler(
            *prior, np.random.default_rng([settings.seed, iteration, 2])
        )
        auxiliary = shared_sampler.draw_openness(
            self.parent_totals[-1][1] if iteration else self.vocabulary
        )
        bucket_sampler = TableSampler(
            *prior, np.random.default_rng([settings.seed, iteration, 3, inbox.unit])
        )
        table_weights = np.full(len(customers), auxiliary / (self.vocabulary + 1))
        tables = bucket_sampler.draw_tables(customers, table_weights)
        context_totals = [
            values[word_indices] * is_context for values in context_totals
        ]
        word_stats = map(
            narrow, (customers[word_indices], tables[word_indices], *context_totals)
        )
        replies = self.exchange.reply(inbox, *word_stats)
        is_first_row = np.arange(len(replies)) == 0
        replies = replies.append_column("customers", [is_first_row * customers.sum()])
        return replies.append_column("tables", [is_first_row * tables.sum()])

    def predict(self, orders: pa.Table, states: pa.Table) -> pa.Table:
        """Reply to each bigram request with the log10 of its mean predictive probability."""
        discount = self.settings.discount
        strength = self.settings.strength
        inbox = Inbox.open(orders)
        partition, bigram_indices = _BigramPartition.of(inbox)
        total = np.zeros(len(partition.customers))
        for iteration in range(1 + self.settings.burn_in, len(self.parent_totals)):
            sample = self._view(partition, states, iteration)
            backoff = (strength + discount * sample.context_tables)[partition.contexts]
            weight = partition.customers - discount * sample.tables
            weight += backoff * sample.parent_probabilities[partition.dishes]
            total += weight / (strength + sample.context_customers)[partition.contexts]
        log_probabilities = np.log10(total / self.settings.samples).astype(np.float32)
        return self.exchange.reply(inbox, log_probabilities[bigram_indices])

    def score(self, shard: pa.Table, predictions: pa.Table) -> pa.Table:
        """Sum the token log probabilities for each document in a shard."""
        contexts, targets, bigram_indices, lengths, _ = self._pairs(shard)
        (log_probabilities,) = read_replies(
            predictions, self._halls(contexts, targets), 1
        )
        scores = segment_sums(
            log_probabilities[bigram_indices], lengths_to_offsets(lengths), np.float64
        )
        documents = pa.Table.from_struct_array(
            shard["documents"].combine_chunks().flatten()
        )
        return documents.append_column("score", [scores])

    def _view(
        self, partition: _BigramPartition, states: pa.Table, iteration: int
    ) -> _PartitionSample:
        messages = states.filter(pc.equal(states["sample"], iteration))
        is_local = pc.equal(messages["sender"], OWN_SEATING)
        (tables,) = unpack(messages.filter(is_local)["data"][0].as_py())
        replies = read_replies(
            messages.filter(pc.invert(is_local)), self._buckets(partition.words), 4
        )
        customers, parent_tables, *context_totals = (
            values.astype(np.int64) for values in replies
        )
        discount = self.settings.parent_discount
        strength = self.settings.parent_strength
        total_customers, total_tables = self.parent_totals[iteration]
        base_weight = (strength + discount * total_tables) / (self.vocabulary + 1)
        parent_probabilities = (customers - discount * parent_tables + base_weight) / (
            strength + total_customers
        )
        return _PartitionSample(
            tables.astype(np.int64), parent_probabilities, *context_totals
        )

    @staticmethod
    def _pairs(shard: pa.Table) -> tuple[np.ndarray, ...]:
        """Extract a shard's distinct bigrams.

        Returns their context and target word ids, each token's bigram index, and each text's
        length and training weight.
        """
        id_deltas, tokens, lengths, train_weights = unpack(shard["data"][0].as_py())
        ids = np.cumsum(id_deltas)
        tokens = tokens.astype(np.int64)
        contexts, targets, bigram_indices = _distinct_pairs(
            np.roll(tokens, 1), tokens, len(ids)
        )
        return ids[contexts], ids[targets], bigram_indices, lengths, train_weights

    def _halls(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the partition id of each bigram. Expects bigrams sorted by context."""
        offsets = run_offsets(contexts)
        partition_ids = np.repeat(
            self.exchange.bucket_of(mix64(contexts[offsets[:-1]])), np.diff(offsets)
        )
        halvings = contexts & (1 << HALVING_BITS) - 1
        skewed = np.flatnonzero(halvings)
        salt = mix64(targets[skewed]).view(np.int64) & (1 << halvings[skewed]) - 1
        partition_ids[skewed] = (partition_ids[skewed] + salt) % self.exchange.units
        return partition_ids

    def _buckets(self, words: np.ndarray) -> np.ndarray:
        return (words >> HALVING_BITS) % self.exchange.units


def _distinct_pairs(
    contexts: np.ndarray, targets: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate bigrams of word indices; return their contexts, targets and inverse indices."""
    bits = vocab_size.bit_length()
    bigrams, bigram_indices = factorize_keys(contexts << bits | targets)
    return bigrams >> bits, bigrams & (1 << bits) - 1, bigram_indices
