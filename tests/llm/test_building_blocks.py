"""Tests for word hashing, array serialization and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from deckwash.llm.arrays import merge_intervals, factorize_keys
from deckwash.llm.components import connected_components
from deckwash.llm.exchange import assign_shards
from deckwash.llm.packing import pack, unpack
from deckwash.llm.tables import binary_labels, expand_copies
from deckwash.llm.words import hash_windows, split_words
from tests.helpers import assert_same_rows
from tests.llm.corpus import split

TEXTS = st.lists(st.none() | st.text("abAé🙂 \t\n\x0b\x00 ", max_size=40), max_size=8)


@given(TEXTS, st.booleans())
def test_split_words_matches_reference_without_hash_collisions(texts, lower):
    result = split_words(pa.array(["cut off", *texts], pa.string())[1:], lower=lower)
    expected = [split(text, lower=lower) for text in texts]
    tokens = [
        result.data[a:b].tobytes().decode() for a, b in zip(result.starts, result.ends)
    ]
    assert tokens == sum(expected, [])
    assert result.counts.tolist() == list(map(len, expected))
    hashes = result.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(st.lists(st.sampled_from("abc"), min_size=4, max_size=60))
def test_window_hashes_match_only_for_equal_windows(letters):
    word_hashes = split_words(pa.array([" ".join(letters)])).hashes()
    windows = [tuple(letters[i : i + 4]) for i in range(len(letters) - 3)]
    window_hashes = hash_windows(word_hashes, np.arange(len(windows)), 4).tolist()
    assert (
        len(set(zip(windows, window_hashes)))
        == len(set(windows))
        == len(set(window_hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_intervals_cover_the_same_points(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = sorted(
        {start + offset for start, length in intervals for offset in range(length)}
    )
    assert [
        point for span in zip(merged_starts, merged_ends) for point in range(*span)
    ] == covered
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_factorize_distinguishes_keys_differing_only_in_low_bits(keys):
    uniques, codes = factorize_keys(np.array(keys, np.uint64))
    assert uniques.tolist() == sorted(set(keys)) and uniques[codes].tolist() == keys


def test_pack_round_trip_preserves_values_and_dtypes():
    arrays = [
        np.arange(-3, 9)[::2],
        np.zeros(0, np.uint32),
        np.float32([0.5]),
        np.array([True]),
    ]
    for restored, array in zip(unpack(pack(*arrays)), arrays, strict=True):
        assert restored.dtype == array.dtype and restored.tolist() == array.tolist()


def test_assign_shards_collapses_heavily_duplicated_rows(spark):
    docs_df = spark.range(9000).selectExpr(
        "if(id < 6000, 1, id) AS doc_id", "'same' AS text"
    )
    sharded_df, exchange = assign_shards(docs_df, 60_000)
    sizes = [row["count"] for row in sharded_df.groupBy("unit").count().collect()]
    assert len(sizes) == exchange.units and sum(sizes) == 3001 and max(sizes) < 400
    assert expand_copies(sharded_df).count() == 9000


def test_binary_labels_drops_conflicting_and_invalid_labels(table):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    labels_df = binary_labels(table("doc_id long, toxic int", rows), "doc_id", "toxic")
    assert_same_rows(labels_df.collect(), [(1, 1.0), (3, 0.0)])


def test_connected_components_handles_chain_and_star_graphs_across_tasks(table):
    chain = random.Random(0).sample(range(100, 160), 60)
    star_edges = [(-5, leaf) for leaf in range(1000, 1060)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges[:3], (7, 7), (8, None)]
    result_df = connected_components(table("a long, b long", edges), edges_per_task=30)
    expected = [(node, 100) for node in range(101, 160)] + [
        (leaf, -5) for _, leaf in star_edges
    ]
    assert_same_rows(result_df.collect(), expected)
