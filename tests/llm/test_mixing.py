"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from deckwash.llm.mixing import mix_sources, poisson_quantiles, repetition_rates
from tests.helpers import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("mean", [0.001, 0.7, 3.0, 900.0])
def test_quantiles_invert_poisson_cdf(mean):
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(1500)
    ]
    probabilities = np.linspace(1e-6, 1 - 1e-6, 999)
    actual = poisson_quantiles(np.full(len(probabilities), mean), probabilities)
    assert actual.tolist() == np.cumsum(pmf).searchsorted(probabilities).tolist()


def test_mix_matches_target_weights_and_shuffles_deterministically(documents):
    sources = (
        ["web"] * 3000 + ["books"] * 600 + [None] * 399 + ["unlisted"] * 1000 + ["tiny"]
    )
    docs_df = documents(
        [(n, f"text {n}", source) for n, source in enumerate(sources)], SCHEMA
    )
    rates_df = repetition_rates(
        docs_df, {"web": 2, "books": 4, None: 1, "tiny": 3, "absent": 5}
    )
    mixed_df = mix_sources(docs_df, rates_df)
    rows = mixed_df.collect()
    assert mixed_df.columns == [*docs_df.columns, "copy", "shuffle_key"]
    expected = {"web": 1000, "books": 2000, None: 500, "tiny": 1500}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.12)
    counts = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (doc_id, copy_index)
        for doc_id in sorted(counts)
        for copy_index in range(counts[doc_id])
    ]
    book_counts = [counts[doc_id] for doc_id in range(3000, 3600)]
    assert np.var(book_counts) == pytest.approx(np.mean(book_counts), rel=0.2)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert mix_sources(docs_df.repartition(7), rates_df).collect() == rows
    assert mix_sources(docs_df, rates_df, seed=1).collect() != rows


def test_temperature_weights_are_derived_from_source_sizes(documents):
    rows = [
        (1, "x" * 64, "a"),
        (None, "x" * 8, ""),
        (None, "x" * 8, ""),
        (4, None, None),
    ]
    docs_df = documents([*rows, (5, "", "a")], SCHEMA)
    rates_df = repetition_rates(docs_df, temperature=2, epochs=3, size=length("text"))
    expected = [("a", 64.0, 2 / 3, 2.5), ("", 16.0, 1 / 3, 5.0), (None, 0.0, 0.0, 0.0)]
    assert_same_rows(rates_df.collect(), expected)
    mixed_rows = mix_sources(docs_df, rates_df).collect()
    copy_indices = sorted(row.copy for row in mixed_rows if row.doc_id is None)
    assert copy_indices and copy_indices == list(range(len(copy_indices)))
    assert all(row.doc_id != 4 for row in mixed_rows)


def test_empty_input_returns_no_rows(documents):
    docs_df = documents([], SCHEMA)
    assert mix_sources(docs_df, repetition_rates(docs_df)).collect() == []


def test_rejects_negative_weights(documents):
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(documents([], SCHEMA), {"a": -1})


@pytest.mark.parametrize("hot_id", ["-1L", "bigint(NULL)"])
@pytest.mark.parametrize("note", ["map('seen', 0L)", "map('seen', id)"])
def test_hot_key_rows_keep_their_proportion_and_shuffle_uniformly(spark, hot_id, note):
    docs_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "if(id % 3 = 0, 'hot', 'other') AS text",
        "'web' AS source",
        f"{note} AS note",
    )
    rows = mix_sources(docs_df, repetition_rates(docs_df)).collect()
    assert len({row.shuffle_key for row in rows}) == len(rows)
    for chunk in np.array_split([row.text == "hot" for row in rows], 10):
        assert chunk.mean() == pytest.approx(1 / 3, abs=0.07)
