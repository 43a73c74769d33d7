"""Tests for the subword toxicity classifier on held-out documents and unseen misspellings."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from deckwash.llm.tables import binary_labels, estimate_row_bytes
from deckwash.llm.toxicity import TrainingSample, classify_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, words

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults, plus obfuscated spellings that never appear in the training data.
INSULTS = ["grumblewort", "snivelfitch", "wretchmoxy"]
MISSPELLINGS = ["grumblew0rt", "SNIVELFITCHH", "wretchhmoxy"]


def make_toxic_text(seed, vocabulary):
    rng = random.Random(seed)
    tokens = words(100, seed)
    for pos in rng.sample(range(len(tokens)), 3):
        tokens[pos] = rng.choice(vocabulary)
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("one_in", "sample"),
    [(2, TrainingSample()), (10, TrainingSample(2, shard_bytes=80_000))],
)
def test_detects_toxicity_in_unlabeled_and_misspelled_text(
    documents, table, one_in, sample
):
    is_toxic = [n % one_in == 0 for n in range(800)]
    texts = [
        make_toxic_text(n, INSULTS) if is_toxic[n] else prose(100, n)
        for n in range(800)
    ]
    texts += [make_toxic_text(n, MISSPELLINGS) for n in range(800, 820)]
    text_with_toxic_suffix = f"{prose(20_000, 0)} {' '.join(INSULTS * 300)}"
    texts += [text_with_toxic_suffix, prose(20_000, 0), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    labels_df = table(
        LABELS_SCHEMA,
        [(n, int(is_toxic[n])) for n in range(600)] + [(1, None), (None, 1)],
    )
    actual = classify_toxicity(documents(rows), labels_df, sample=sample).collect()
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.3 for n in range(600, 800)] == is_toxic[600:]
    assert all(scores[n] >= 0.3 for n in range(800, 821))
    assert all(scores[n] < 0.3 for n in range(821, len(texts)))
    assert scores[None] == pytest.approx(scores[0])


def test_shards_stay_near_target_size_with_skewed_ids(spark, table):
    docs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "md5(string(id)) text"
    )
    labels_df = table(LABELS_SCHEMA, [(n, int(n % 3 == 0)) for n in range(9000)])
    sample = TrainingSample(shards=4, shard_bytes=50_000)
    shards_df, sampling_rates = sample.draw(
        docs_df, binary_labels(labels_df, "doc_id", "toxic"), seed=0
    )
    sizes = (
        shards_df.groupBy(spark_partition_id())
        .agg(F.sum(estimate_row_bytes()))
        .collect()
    )
    assert [size for _, size in sizes] == pytest.approx([50_000] * 4, rel=0.2)
    assert shards_df.filter("doc_id = 0").count() == pytest.approx(
        3000 * sampling_rates[1], rel=0.2
    )


def test_score_is_one_half_without_labels(documents, table):
    assert classify_toxicity(
        documents([(1, "a")]), table(LABELS_SCHEMA, [])
    ).collect() == [(1, 0.5)]


def test_empty_input_returns_no_scores(documents, table):
    assert (
        classify_toxicity(documents([]), table(LABELS_SCHEMA, [(1, 1)])).collect() == []
    )
