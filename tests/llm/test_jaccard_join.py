"""Tests for the prefix-tree similarity join against brute-force Jaccard similarity."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckwash.llm import similar_sets
from deckwash.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from deckwash.llm.prefix_tree import PrefixTree
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, brute_force_components, split, words

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=10)


def brute_force_jaccard(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        tokens = split(text, lower=True)
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1]) for row in rows]

    def is_similar(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    components = brute_force_components(ids, is_similar)
    return [
        (i, len(shingles), root, degree)
        for i, shingles, (degree, root) in zip(ids, sets, components)
    ]


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(["x", "y", f"new{seed}"])
    return " ".join(edited)


@given(SETS, SETS, st.sampled_from(["1/3", "1/2", "4/5", "1"]), st.integers(0, 2))
def test_prefix_tree_matches_brute_force(indexed, probes, threshold, num_unindexed):
    def to_arrays(sets, extra_size):
        return [np.array(sorted(s)) for s in sets], np.array(
            [len(s) + extra_size for s in sets]
        )

    matches = PrefixTree(*to_arrays(indexed, num_unindexed)).matches(
        *to_arrays(probes, 0), Fraction(threshold)
    )
    expected = {
        (i, j)
        for i, a in enumerate(indexed)
        for j, b in enumerate(probes)
        if Fraction(len(a & b), len(a | b) + num_unindexed) >= Fraction(threshold)
    }
    assert {(i, j) for i, probe_indices in matches for j in probe_indices} == expected


@pytest.mark.parametrize(
    ("width", "percent", "block_ngrams", "count_links"),
    [(4, 85, 1500, True), (4, 85, 900, False), (2, 50, 200_000, True)],
)
def test_clusters_match_brute_force(
    documents, width, percent, block_ngrams, count_links
):
    sliding_tokens = words(260, 1)
    long_tokens = words(30_000, 2)
    unique_tokens = [f"w{index}" for index in range(23)]
    texts = [apply_random_edits(words(120, 0), seed % 5, seed) for seed in range(90)]
    texts += [
        " ".join(sliding_tokens[start : start + 100]) for start in range(0, 160, 6)
    ]
    texts += [" ".join(words(30, seed) + words(25, 3)) for seed in range(10, 50)]
    texts += [
        " ".join(long_tokens),
        apply_random_edits(long_tokens, 100, 0),
        " ".join(unique_tokens).upper(),
    ]
    texts += [
        " ".join(unique_tokens[:20]),
        " ".join(unique_tokens[4:]),
        "la " * 50,
        "la " * 9,
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[3], rows[130], (None, texts[0]), (None, texts[0])]
    settings = JoinSettings(
        width, percent / 100, shard_bytes=60_000, block_ngrams=block_ngrams
    )
    result_df = cluster_by_jaccard(documents(rows), settings, count_links=count_links)
    expected = [
        row[: 3 + count_links] for row in brute_force_jaccard(rows, width, percent)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, monkeypatch
):
    member_counts = []
    original_compare = similar_sets.compare_in_cells

    def compare_spy(members, *args):
        member_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(similar_sets, "compare_in_cells", compare_spy)
    rows = [(n, f"{' '.join(words(100, 0))} number{n}") for n in range(3000)]
    result_df = cluster_by_jaccard(documents(rows), JoinSettings(block_ngrams=12_000))
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(member_counts) == 3 * len(rows)


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(documents, relayed):
    tokens = words(200, 0)
    rows = [
        (5, apply_random_edits(tokens, 1, 1)),
        (3, apply_random_edits(tokens, 1, 2)),
        (9, "other"),
        (9, "other"),
    ]
    docs_df = documents([*rows, (4, None), (6, ""), (None, "other")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.collect(), docs_df.filter("NOT doc_id <=> 5").distinct().collect()
    )


def test_empty_input_returns_no_clusters(documents):
    assert cluster_by_jaccard(documents([])).collect() == []
