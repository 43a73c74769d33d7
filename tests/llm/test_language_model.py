"""Tests for the Pitman-Yor model: sampling, counts, normalization and held-out perplexity."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from deckwash.llm import seating
from deckwash.llm.language_model import ModelSettings, score_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split

HOLDOUT_FILTER = "doc_id % 5 = 0"
FAST_SAMPLING_PARAMS = {"burn_in": 0, "samples": 2}


def markov_text(length, seed):
    """Generate text from a Markov chain that resets or picks one of three successors per word."""
    rng, state, tokens = random.Random(seed), 0, []
    for _ in range(length):
        state = 0 if rng.random() < 0.3 else (7 * state + rng.randrange(1, 4)) % 200
        tokens.append(f"W{state}")
    return " ".join(tokens)


def table_count_weights(num_customers, discount, new_table_weight):
    """Compute the table count distribution of the Chinese restaurant process by enumeration."""
    seatings = {(): 1.0}
    for _ in range(num_customers):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[(*sizes, 1)] += weight * new_table_weight
            for i, size in enumerate(sizes):
                next_seatings[(*sizes[:i], size + 1, *sizes[i + 1 :])] += weight * (
                    size - discount
                )
        seatings = next_seatings
    weights = np.bincount(list(map(len, seatings)), list(seatings.values()))
    return weights / weights.sum()


@pytest.mark.parametrize("appeal", [0.05, 1.5])
def test_table_counts_follow_chinese_restaurant_process(appeal):
    sampler = seating.TableSampler(0.7, 1.0, np.random.default_rng(0))
    samples = sampler.draw_tables(np.full(40_000, 7), np.full(40_000, appeal))
    frequencies = np.bincount(samples, minlength=8) / len(samples)
    assert frequencies == pytest.approx(table_count_weights(7, 0.7, appeal), abs=0.01)


@pytest.mark.parametrize("appeal", [0.01, 0.7, 30.0, 2000.0])
def test_sampler_approximates_exact_mean_for_large_customer_counts(appeal):
    num_customers = 2 * seating.EXACT_CUSTOMERS
    table_counts = np.arange(num_customers + 1)
    log_weights = seating.log_stirling_numbers(num_customers, 0.85)[
        -1
    ] + table_counts * math.log(appeal)
    exact_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    sampler = seating.TableSampler(0.85, 1.0, np.random.default_rng(0))
    samples = sampler.draw_tables(np.full(5000, num_customers), np.full(5000, appeal))
    assert samples.mean() == pytest.approx(exact_mean, rel=0.03)


def test_counts_are_exact_and_context_lowers_held_out_perplexity(documents):
    texts = [markov_text(150, seed) for seed in range(200)] + [markov_text(30_000, 0)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS * 2, start=1),
        (1, texts[0]),
        (None, texts[1]),
    ]
    doc_tokens = [[*split(text, lower=True), None] for _, text in rows]
    holdout_mask = [doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, held_out in zip(doc_tokens, holdout_mask)
        if not held_out
        for t in tokens
    )
    total = counts.total()

    def score_unigrams(tokens):
        return math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )

    expected = [
        (
            row[0],
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            score_unigrams(tokens),
        )
        for row, tokens, held_out in zip(rows, doc_tokens, holdout_mask)
    ]
    settings = ModelSettings(shard_bytes=40_000, **FAST_SAMPLING_PARAMS)
    actual = score_documents(documents(rows), expr(HOLDOUT_FILTER), settings).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    holdout_rows = [row for row in actual if row.held_out and row.n_tokens > 100]
    assert all(
        row.score > 0.6 * row.base_score and 3 < row.perplexity < 7
        for row in holdout_rows
    )


def test_probabilities_sum_to_one_when_contexts_are_sharded(documents, relayed):
    rng = random.Random(0)
    train_texts = [
        " ".join(rng.choices("abcd", [9, 3, 1, 1], k=n % 6)) for n in range(300)
    ]
    vocabulary = [*"abcd", "unseen"]
    eval_texts = [
        "",
        *vocabulary,
        *(f"{a} {b}" for a in vocabulary for b in vocabulary),
    ]
    rows = [(5 * n + 1, text) for n, text in enumerate(train_texts)]
    rows += [(5 * n, text) for n, text in enumerate(eval_texts)]
    settings = ModelSettings(shard_bytes=3000, **FAST_SAMPLING_PARAMS)
    actual = (
        score_documents(documents(rows), expr(HOLDOUT_FILTER), settings)
        .filter("held_out")
        .collect()
    )
    p = {eval_texts[row.doc_id // 5]: 10**row.score for row in actual}
    # Appending b to a text that ends in a multiplies its probability by p["a b"] / p["a"].
    transitions = np.array(
        [[p[f"{a} {b}"] / p[a] for b in vocabulary] for a in vocabulary]
    )
    continuation_weights = np.linalg.inv(np.eye(len(vocabulary)) - transitions).sum(
        axis=1
    )
    total = p[""] + np.array([p[word] for word in vocabulary]) @ continuation_weights
    assert total == pytest.approx(1, abs=1e-5)


def test_all_tokens_are_out_of_vocabulary_without_training_data(documents):
    settings = ModelSettings(burn_in=0, samples=1)
    (row,) = score_documents(documents([(1, "a b")]), lit(True), settings).collect()
    assert row[2:] == (3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_scores(documents):
    assert (
        score_documents(
            documents([]), None, ModelSettings(burn_in=0, samples=1)
        ).collect()
        == []
    )
