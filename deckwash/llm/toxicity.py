"""Document toxicity scoring with a subword classifier.

A bounded sample of labelled documents is hash-partitioned into shards. One `SubwordModel` is
trained per shard from the same initialization, and the models are averaged. Scoring needs no
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, when

from deckwash.llm.packing import pack, unpack
from deckwash.llm.subword_model import (
    SubwordModel,
    SubwordSettings,
    train_subword_model,
)
from deckwash.llm.tables import (
    skew_safe_left_join,
    binary_labels,
    select_id_and_text,
    uniform_hash,
    estimate_row_bytes,
    row_digest,
    store,
)
from deckwash.llm.words import iter_slices
from deckwash.workspace import tidy


@dataclass(frozen=True)
class TrainingSample:
    """Stratified sampling of full labelled texts, up to about ``shards * shard_bytes`` bytes.

    Each class has a quota of at least a quarter of the budget, however rare it is. Rows are
    deduplicated and sampled by a hash of id and text, so the bounds hold even with skewed ids.
    """

    shards: int = 12
    shard_bytes: int = 4 * 1024**2

    def draw(
        self, texts: DataFrame, labels: DataFrame, seed: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the sampled examples, one shard per partition, and per-class sampling rates."""
        keyed = texts.withColumn("row", row_digest())
        sizes = keyed.select("doc_id", "row", estimate_row_bytes().alias("bytes"))
        labelled = store(
            skew_safe_left_join(sizes, store(labels), "doc_id").dropna().distinct()
        )
        class_bytes = dict(labelled.groupBy("label").sum("bytes").collect())
        available = np.array([class_bytes.get(label, 0) + 1.0 for label in (0, 1)])
        budget = self.shards * self.shard_bytes
        quotas = np.minimum(
            available, budget * (available / available.sum()).clip(0.25, 0.75)
        )
        sample_bytes = np.minimum(available, budget - quotas[::-1])
        rates = sample_bytes / available
        n_shards = min(math.ceil(sample_bytes.sum() / self.shard_bytes), self.shards)

        rate = when(col("label") == 1, rates[1]).otherwise(rates[0])
        sampled = store(
            labelled.filter(uniform_hash(seed, "row") < rate).select("row", "label")
        )
        examples = (
            skew_safe_left_join(keyed, sampled, "row")
            .filter("label IS NOT NULL")
            .distinct()
        )
        return (
            examples.repartitionById(n_shards, pmod(F.hash("row"), lit(n_shards))),
            rates,
        )


@tidy
def fit_toxicity_model(
    texts: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    sample: TrainingSample = TrainingSample(),
) -> SubwordModel:
    """Fit on `select_id_and_text` and `binary_labels` output. With no labels, scores are 0.5."""
    shards, rates = sample.draw(texts, labels, settings.seed)
    model_rows = shards.mapInArrow(
        partial(_train_shard, settings), "model binary"
    ).collect()
    models = [
        SubwordModel(settings.bucket_bits, *unpack(row.model)) for row in model_rows
    ]
    untrained = train_subword_model(
        pa.array([], pa.string()), np.zeros(0, np.int64), settings
    )
    return _average_models(models or [untrained], settings.dimensions, rates)


def toxicity_score(model: SubwordModel, text: Column) -> Column:
    """Return the probability of label 1 for each text, without truncating the text."""

    @arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margins = model.subword_margins()
        for texts in batches:
            probs = [
                model.probabilities(part, margins)
                for part in iter_slices(texts, 2 * 1024**2)
            ]
            yield pa.array(np.concatenate(probs))

    return probability(text)


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    sample: TrainingSample = TrainingSample(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Train a classifier and return ``doc_id`` and ``score`` (probability of label 1) per row.

    Scores depend only on the full text, so duplicate texts score the same and rows with null ids
    are scored too. A text that is null or has no words gets the baseline (bias-only) score. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    labels = binary_labels(labels, id_column, label_column)
    model = fit_toxicity_model(texts, labels, settings, sample)
    return texts.select("doc_id", toxicity_score(model, col("text")).alias("score"))


def _train_shard(
    settings: SubwordSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        shard = pa.Table.from_batches(shard_batches).sort_by("text").sort_by("doc_id")
        labels = shard["label"].to_numpy().astype(np.int64)
        model = train_subword_model(shard["text"], labels, settings)
        arrays = (
            model.buckets,
            model.embeddings.ravel(),
            model.weights.ravel(),
            model.biases,
        )
        yield pa.record_batch({"model": [pack(*arrays)]})


def _average_models(
    models: list[SubwordModel], dimensions: int, rates: np.ndarray
) -> SubwordModel:
    """Average the model parameters and correct the biases for the per-class sampling rates."""
    buckets = np.unique(np.concatenate([model.buckets for model in models]))
    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    for model in models:
        embeddings[buckets.searchsorted(model.buckets)] += model.embeddings.reshape(
            -1, dimensions
        )
    weights = np.mean(
        [model.weights.reshape(dimensions, 2) for model in models], axis=0
    )
    biases = np.mean([model.biases for model in models], axis=0) - np.log(rates)
    return SubwordModel(
        models[0].bucket_bits, buckets, embeddings / len(models), weights, biases
    )
