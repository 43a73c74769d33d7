"""Pipeline that turns raw documents into a shuffled, tokenized training set.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from deckwash.llm.jaccard_join import drop_near_duplicates
from deckwash.llm.mixing import mix_sources
from deckwash.llm.quality_rules import drop_low_quality
from deckwash.llm.queries import PIECE_MODEL, temperature_rates, tokenizer_path
from deckwash.llm.sentence_pieces import encode_documents
from deckwash.llm.substring_dedup import remove_repeated_passages
from deckwash.llm.tables import store, unused_column_name
from deckwash.sources.files import read_table
from deckwash.workspace import release_scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using a threshold calibrated on the ``labels`` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard similarity on 5-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the first document containing it.

    Updates ``n_chars`` for modified documents and drops those left without any words.
    """
    spans_col = unused_column_name(docs, "_spans")
    count_col = unused_column_name(docs, "_removed")
    deduped_df = remove_repeated_passages(
        docs, spans_column=spans_col, count_column=count_col
    )
    is_modified = col(count_col) > 0
    result_df = deduped_df.filter(~is_modified | col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = when(is_modified, length).otherwise(col("n_chars"))
        result_df = result_df.withColumn("n_chars", updated_n_chars)
    return result_df.drop(spans_col, count_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply temperature sampling to upweight small sources, then shuffle the documents."""
    copy_col = unused_column_name(docs, "_copy")
    order_col = unused_column_name(docs, "_order")
    mixed = mix_sources(
        docs, temperature_rates(docs), copy_column=copy_col, order_column=order_col
    )
    return mixed.drop(copy_col, order_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and a flag for whether they round-trip to the original text."""
    return encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = store(apply_stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs
