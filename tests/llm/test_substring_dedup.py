"""Tests for substring deduplication against a brute-force search of all 50-word n-grams."""

from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckwash.llm import substring_dedup, tables
from deckwash.llm.arrays import lengths_to_offsets, mix64
from deckwash.llm.compact_windows import CompactWindows
from deckwash.llm.substring_dedup import (
    PassageSettings,
    remove_repeated_passages,
    find_similar_spans,
)
from deckwash.llm.words import hash_windows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, split


def unique_words(prefix, count):
    return [f"{prefix}é{index}" for index in range(count)]


def replace_words(passage, prefix, *positions):
    return [
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def make_short_fragments(passage):
    """Return texts covering all of the passage's shingles in fragments too short to deduplicate."""
    return [
        passage[pos : pos + size]
        + unique_words(f"{passage[0]}-{size}-{pos}", 50 - size)
        for size in (20, 30)
        for pos in range(0, len(passage) - size + 1, 5)
    ]


def hash_shingles(tokens):
    starts = np.arange(len(tokens) - 4)
    return hash_windows(mix64(np.array(tokens)), starts, 5), starts


def brute_force_duplicate_positions(rows, length=50):
    """Return each row's word positions covered by an n-gram that also occurs under a lower ID."""
    ngrams, min_doc_ids = [], {}
    for doc_id, text in rows:
        tokens = split(text, lower=True) if doc_id is not None else []
        ngrams.append(
            [
                tuple(tokens[pos : pos + length])
                for pos in range(len(tokens) - length + 1)
            ]
        )
        for ngram in ngrams[-1]:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    return [
        {
            pos + k
            for pos, ngram in enumerate(row_ngrams)
            if min_doc_ids[ngram] < row[0]
            for k in range(length)
        }
        for row, row_ngrams in zip(rows, ngrams)
    ]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 7)
)
def test_each_subsequence_maps_to_one_window_with_matching_minhash(texts, width):
    tokens = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    windows = CompactWindows.of(tokens, offsets, width, hash_count=1)
    spans = zip(windows.first, windows.end, windows.signature)
    actual = [
        (pos, signature) for start, end, signature in spans for pos in range(start, end)
    ]
    hashes = mix64(tokens + mix64(np.array([1])))
    starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - width + 1)
    ]
    minhashes = np.array([hashes[pos : pos + width].min() for pos in starts], np.uint64)
    assert sorted(actual) == list(zip(starts, mix64(minhashes)))


def test_removes_only_exact_duplicate_passages(documents, relayed):
    passage = unique_words("p", 90)
    min_length_passage = unique_words("f", 50)
    # The first documents share the passage's MinHashes, but in fragments too short to deduplicate.
    texts = [
        " ".join(passage[pos : pos + 45] + unique_words(pos, 60))
        for pos in range(0, 50, 15)
    ]
    texts += [
        f"{prose(n, n)} {' '.join(passage)}\n{prose(70, 99 + n)}" for n in range(1, 40)
    ]
    texts += [
        " ".join(unique_words(f"a{n}", 9) + min_length_passage[n // 2 :]).upper()
        for n in range(4)
    ]
    texts += [
        prose(20_000, 7),
        prose(20_000, 7),
        "la " * 3000,
        "la " * 70,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [" ".join(unique_words("own", 60) * 2)]
    rows = [*enumerate(texts, start=-3), (None, texts[6]), (3, texts[6])]
    settings = PassageSettings(threshold=1.0, shard_bytes=50_000)
    docs_df = documents(rows)
    result_df = remove_repeated_passages(docs_df, settings)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "n_removed_words"]
    actual = result_df.collect()
    rows_by_id = {row.doc_id: row for row in actual}
    assert (
        len(actual) == len(rows)
        and sum(row.n_removed_words > 0 for row in actual) == 42
    )
    for (doc_id, text), duplicate_positions in zip(
        rows, brute_force_duplicate_positions(rows)
    ):
        row = rows_by_id[doc_id]
        assert split(row.text) == [
            word
            for pos, word in enumerate(split(text))
            if pos not in duplicate_positions
        ]
        assert row.n_removed_words == len(duplicate_positions)
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_removes_near_duplicates_and_keeps_passages_below_threshold(documents):
    def replace_every_nth_word(passage, step):
        return [
            f"edit{pos}" if pos % step == step - 1 else word
            for pos, word in enumerate(passage)
        ]

    similar, dissimilar, gapped = (unique_words(prefix, 220) for prefix in "nlg")
    shortened = [word for pos, word in enumerate(gapped) if pos % 48 != 47]
    passages = [
        similar + dissimilar + gapped,
        replace_every_nth_word(similar, 48),
        replace_every_nth_word(dissimilar, 12),
        shortened,
    ]
    rows = [
        (n, " ".join(unique_words(n, 30) + passage))
        for n, passage in enumerate(passages)
    ]
    assert not any(brute_force_duplicate_positions(rows))
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_passages(documents(rows)).collect()
    }
    assert (actual[0], actual[2]) == (rows[0][1], rows[2][1])
    assert (split(actual[1]), split(actual[3])) == (
        unique_words(1, 30),
        unique_words(3, 30),
    )


@pytest.mark.parametrize(
    "edit", [[], [1000], [1000, 1001]], ids=["gap", "swap", "insertion"]
)
def test_aligns_near_duplicate_containing_repeated_phrase(edit):
    source = [pos % 20 if pos % 20 < 8 else pos for pos in range(240)]
    candidate = [
        word
        for pos in range(240)
        for word in (edit if pos % 50 == 45 else [source[pos]])
    ]
    settings = PassageSettings(threshold=0.75)
    starts, ends = find_similar_spans(
        *hash_shingles(candidate), *hash_shingles(source), settings
    )
    assert (starts.tolist(), ends.tolist()) == ([0], [len(candidate)])


@pytest.mark.parametrize("length", [80, 98])
def test_long_passage_matches_when_no_minimum_length_span_does(length):
    source = list(range(length))
    candidate = source[: length // 2 - 1] + [1000, 1001] + source[length // 2 + 1 :]
    starts, ends = find_similar_spans(
        *hash_shingles(candidate), *hash_shingles(source), PassageSettings()
    )
    assert (starts.tolist(), ends.tolist()) == ([0], [length])


@pytest.mark.parametrize(("removed", "added"), [(2, 2), (3, 3), (0, 9), (9, 0)])
def test_similar_spans_match_brute_force_search(removed, added):
    def make_shingles(tokens):
        return [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]

    def find_similar_positions(shingles, source_shingles):
        matches = [
            (pos, source_shingles.index(shingle))
            for pos, shingle in enumerate(shingles)
            if shingle in source_shingles
        ]
        for (first, source_first), (last, source_last) in combinations(matches, 2):
            if last - first >= 45:
                candidate_set = set(shingles[first : last + 1])
                source_set = set(source_shingles[source_first : source_last + 1])
                if 5 * len(candidate_set & source_set) >= 4 * len(
                    candidate_set | source_set
                ):
                    yield from range(first, last + 5)

    for length in (57, 58, 60, 66, 67, 80, 100):
        source = list(range(length))
        for pos in range(0, length, 7):
            edited = (
                source[:pos] + list(range(1000, 1000 + added)) + source[pos + removed :]
            )
            for candidate in (edited, edited[20:] + edited[:20]):
                spans = find_similar_spans(
                    *hash_shingles(candidate), *hash_shingles(source), PassageSettings()
                )
                actual = {word_pos for span in zip(*spans) for word_pos in range(*span)}
                assert actual == set(
                    find_similar_positions(
                        make_shingles(candidate), make_shingles(source)
                    )
                )


@pytest.mark.parametrize("shard_bytes", [5_000, 500_000])
def test_finds_source_when_earlier_documents_share_its_minhashes(
    documents, shard_bytes
):
    quoted = unique_words("q", 60)
    varied = unique_words("v", 60)
    long = unique_words("l", 80)
    dissimilar = [
        replace_words(varied, f"loose{n}-", n, n + 15, n + 30) for n in (5, 12, 19)
    ]
    originals = [
        *make_short_fragments(quoted),
        *make_short_fragments(long),
        *dissimilar,
        quoted,
        varied,
        long,
    ]
    duplicates = [
        replace_words(quoted, "a", 30),
        replace_words(varied, "b", 30),
        replace_words(long, "c", 39, 40),
    ]
    duplicates += [quoted] * 5 + [
        replace_words(quoted, f"d{n}-", 30) for n in range(20)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(originals + duplicates)]
    result_df = remove_repeated_passages(
        documents(rows), PassageSettings(shard_bytes=shard_bytes)
    )
    removed_counts = [
        row.n_removed_words for row in result_df.orderBy("doc_id").collect()
    ]
    assert removed_counts == [0] * len(originals) + [
        len(duplicate) for duplicate in duplicates
    ]


def test_removes_chained_near_duplicates(documents):
    versions = [unique_words("v", 60)]
    for pos in (12, 19, 26, 33, 40, 47):
        versions.append(replace_words(versions[-1], "edit", pos))
    rows = [(n, " ".join(words)) for n, words in enumerate(versions)]
    assert not any(brute_force_duplicate_positions(rows))
    actual = remove_repeated_passages(documents(rows)).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in actual] == [0] + [60] * 6


def test_removes_near_duplicates_of_all_sources_sharing_an_id(documents):
    sources = [unique_words(prefix, 60) for prefix in "abc"]
    rows = [
        (0, " ".join(words))
        for words in [*sources, replace_words(sources[0], "own", 20)]
    ]
    rows += [(1, " ".join(replace_words(words, "edit", 30))) for words in sources]
    actual = remove_repeated_passages(documents(rows)).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in actual] == [0] * 4 + [60] * 3


def test_intermediate_tables_use_less_than_eight_bytes_per_word(documents, monkeypatch):
    original_store = substring_dedup.store
    table_sizes = []

    def store_spy(df):
        stored_df = original_store(df)
        table_sizes.append(
            sum(
                Path(urlparse(file).path).stat().st_size
                for file in stored_df.inputFiles()
            )
        )
        return stored_df

    monkeypatch.setattr(substring_dedup, "store", store_spy)
    rows = [(n, prose(50_000, n // 2)) for n in range(2)]
    actual = remove_repeated_passages(documents(rows)).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in actual] == [0, len(split(rows[1][1]))]
    assert max(table_sizes) < 8 * 100_000


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_template_variants_are_compared_with_sources_in_bounded_batches(
    documents, monkeypatch
):
    template = unique_words("t", 150)
    rng = np.random.default_rng(0)
    variants = [
        replace_words(template, f"v{n}-", *rng.choice(150, 9)) for n in range(200)
    ]
    docs_df = documents([(n, " ".join(words)) for n, words in enumerate(variants)])
    expected = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    original_pair_up = substring_dedup.pair_up
    counts_by_batch = []

    def pair_up_spy(lookups_df, *args):
        counts_by_batch.append(
            [row["count"] for row in lookups_df.groupBy("unit").count().collect()]
        )
        return original_pair_up(lookups_df, *args)

    monkeypatch.setattr(substring_dedup, "pair_up", pair_up_spy)
    monkeypatch.setattr(
        type(docs_df.sparkSession.sparkContext), "defaultParallelism", 8
    )
    batched_df = remove_repeated_passages(docs_df, PassageSettings(shard_bytes=15_000))
    assert batched_df.orderBy("doc_id").collect() == expected
    assert 0 < max(map(sum, counts_by_batch)) < 0.6 * sum(map(sum, counts_by_batch))
    assert max(sum(counts_by_batch, [])) < 0.7 * len(variants)


def test_common_line_does_not_fan_out_passage_to_every_block(documents, monkeypatch):
    line = unique_words("line", 30)
    texts = [
        unique_words(f"a{n}", 30) + line + unique_words(f"b{n}", 30) for n in range(150)
    ]
    # Two earlier variants together cover all of a text's shingles, but neither meets the threshold.
    edits = (4, 12, 20, 29, 60, 68, 76, 84), (34, 42, 50, 55)
    variants = [
        replace_words(text, f"v{n}-", *positions)
        for positions in edits
        for n, text in enumerate(texts)
    ]
    docs_df = documents(
        [(n, " ".join(words)) for n, words in enumerate(variants + texts)]
    )
    original_pair_up = substring_dedup.pair_up
    lookup_counts = []

    def pair_up_spy(lookups_df, *args):
        lookup_counts.append(lookups_df.count())
        return original_pair_up(lookups_df, *args)

    monkeypatch.setattr(substring_dedup, "pair_up", pair_up_spy)
    result_df = remove_repeated_passages(docs_df, PassageSettings(shard_bytes=8_000))
    assert result_df.filter("n_removed_words > 0").count() == 0
    assert 0 < sum(lookup_counts) <= 2 * len(texts)


@given(st.integers(0, 10_000))
def test_every_source_matching_a_remaining_word_contains_a_probe_shingle(seed):
    rng = np.random.default_rng(seed)
    settings = PassageSettings()
    shingles, positions = hash_shingles(range(200))
    levels = np.repeat(rng.integers(0, 5, 49), 4)
    remaining_positions = np.unique(rng.integers(0, 200, 3))
    is_probe = substring_dedup._select_probe_shingles(
        positions, positions >= 0, levels, remaining_positions, settings
    )
    is_non_probe = ~is_probe
    if is_non_probe.any():
        spans = find_similar_spans(
            shingles,
            positions,
            shingles[is_non_probe],
            positions[: is_non_probe.sum()],
            settings,
        )
        assert not any(
            start <= pos < end
            for start, end in zip(*spans)
            for pos in remaining_positions
        )


def test_keys_of_duplicate_text_are_not_all_shuffled_at_once(
    documents, relayed, shuffled_bytes, monkeypatch
):
    original_stage, shuffle_sizes = tables.stage, []

    def stage_spy(df):
        bytes_before = shuffled_bytes()
        staged_df = original_stage(df)
        shuffle_sizes.append(shuffled_bytes() - bytes_before)
        return staged_df

    monkeypatch.setattr(tables, "stage", stage_spy)
    rows = [(n, prose(4_000, n // 2)) for n in range(100)]
    result_df = remove_repeated_passages(
        documents(rows), PassageSettings(shard_bytes=100_000)
    )
    removed_counts = [
        row.n_removed_words for row in result_df.orderBy("doc_id").collect()
    ]
    assert removed_counts == [len(split(text)) * (n % 2) for n, text in rows]
    assert max(shuffle_sizes) < 18 * sum(len(split(text)) for _, text in rows)
