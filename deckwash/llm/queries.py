"""Predefined corpus jobs over a directory containing ``documents``, ``labels``, ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit

from deckwash.llm.embedding_dedup import embedding_classes
from deckwash.llm.jaccard_join import JoinSettings, cluster_by_jaccard
from deckwash.llm.language_model import score_documents
from deckwash.llm.mixing import mix_sources, repetition_rates
from deckwash.llm.quality_classifier import classify_quality
from deckwash.llm.quality_rules import judge_quality
from deckwash.llm.sentence_pieces import encode_documents
from deckwash.llm.substring_dedup import remove_repeated_passages
from deckwash.llm.token_files import read_token_files, write_token_files
from deckwash.llm.toxicity import classify_toxicity
from deckwash.sources.files import read_table
from deckwash.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Sources are weighted by the square root of their size, which upsamples small sources.
MIXING_TEMPERATURE = 2.0

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def temperature_rates(docs: DataFrame) -> DataFrame:
    """Compute one epoch's source sampling rates from character counts and MIXING_TEMPERATURE."""
    return repetition_rates(docs, temperature=MIXING_TEMPERATURE, size=length("text"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    return embedding_classes(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, JoinSettings(width=4, threshold=0.85))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights, then shuffle them."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, temperature_rates(docs))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether decoding restores its text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_documents(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a fifth of the labels."""
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores_df = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return _predictions(scores_df, held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out a seventh of them."""
    return score_documents(read_table(spark, data_dir, "documents"), in_fold(2, 7))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_spans", "n_removed_words")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels."""
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores_df = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    return _predictions(scores_df, held_out)


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's offset and CRC."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer, end_id=END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) DIV 4 AS n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, anomaly score and whether it passes the quality rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return judge_quality(docs, labels)


def _predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
