"""Tests for the predefined corpus queries on the sample datasets."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from deckwash.llm import queries
from deckwash.sources.files import read_table
from tests.helpers import assert_same_rows, arrow_to_rows
from tests.llm.corpus import split
from tests.llm.test_jaccard_join import brute_force_jaccard
from tests.llm.test_substring_dedup import brute_force_duplicate_positions


def read_rows(data_dir, table_name, columns):
    return sorted(
        arrow_to_rows(
            pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
        )
    )


def test_near_duplicate_documents_match_brute_force(spark, medium_data):
    rows = read_rows(medium_data, "documents", ["doc_id", "text"])
    result_df = queries.near_duplicate_documents(spark, medium_data)
    assert_same_rows(
        result_df.collect(), [row[:3] for row in brute_force_jaccard(rows, 4, 85)]
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, tmp_path, query, label, fold, folds
):
    predictions = query(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    true_labels = dict(read_rows(medium_data, "labels", ["doc_id", label]))
    holdout_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        > 0.94
    )

    flipped_label = when(queries.in_fold(fold, folds), 1 - col(label)).otherwise(
        col(label)
    )
    labels_df = read_table(spark, medium_data, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)).collect(), predictions)


def test_token_digests_match_reference_tokenizer(spark, small_data):
    doc_ids, texts = zip(*read_rows(small_data, "documents", ["doc_id", "text"]))
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    assert_same_rows(queries.token_file_digests(spark, small_data).collect(), expected)


def test_passage_dedup_removes_all_exact_duplicates_without_false_positives(
    spark, medium_data
):
    rows = read_rows(medium_data, "documents", ["doc_id", "text"])
    actual = sorted(queries.deduplicated_passages(spark, medium_data).collect())
    seen_shingles = set()
    for (_, text), row, duplicate_positions in zip(
        rows, actual, brute_force_duplicate_positions(rows), strict=True
    ):
        tokens = split(text, lower=True)
        shingles = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        spans = [
            [len(split(text[:offset])) for offset in span] for span in row.removed_spans
        ]
        assert duplicate_positions <= {i for span in spans for i in range(*span)}
        for start, end in spans:
            assert end - start >= 50
            assert (
                np.mean(
                    [shingle in seen_shingles for shingle in shingles[start : end - 4]]
                )
                >= 0.8
            )
        assert spans or row.text == text
        seen_shingles.update(shingles)
