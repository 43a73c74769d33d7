"""Tests for token files: encoding, file format, full scans and lookups by document ID."""

import io
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from deckwash.llm import token_files
from deckwash.llm.queries import WORD_TOKENIZER, tokenizer_path
from deckwash.llm.seekable_frames import FrameReader, FrameWriter
from deckwash.llm.text_encoder import TextEncoder
from deckwash.llm.token_files import read_documents, read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

EDGE_CASE_TEXT = st.text("asJİé'1., \n  ̌", max_size=30)
LATIN = st.text(st.characters(max_codepoint=0x260) | st.just(" "), max_size=12)


@cache
def encoders(name):
    return TextEncoder.load(tokenizer_path(name)).start(), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | EDGE_CASE_TEXT | LATIN | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=20,
    )
)
def test_per_word_encoding_matches_reference(name, texts):
    encode, tokenizer = encoders(name)
    actual = encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_unrecognized_tokenizer_encodes_full_texts_without_truncation(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokenizer.normalizer = normalizers.Replace("new york", "city")
    expected = reference_token_ids(tokenizer, "in new york today")
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "other.json"))
    encode = TextEncoder.load(str(tmp_path / "other.json")).start()
    assert encode(pa.array(["in new york today"])).to_pylist() == [expected]


def test_file_is_valid_zstandard_and_corruption_affects_only_one_frame():
    documents = [np.arange(300), np.array([70_000]), np.arange(5)]
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=4)
    for doc_id, ids in zip((None, 4, 9), documents):
        writer.append(doc_id, ids)
    writer.finish()
    content = bytearray(stream.getvalue())
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(content), read_across_frames=True
    )
    assert zstd_reader.read() == np.concatenate(documents).astype("<u4").tobytes()

    content[40] ^= 1
    reader = FrameReader(pa.BufferReader(bytes(content)))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.document(1).tolist() == [70_000]
    with pytest.raises(ValueError, match="Frame 0"):
        reader.document(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(bytes(content[:-1])))


def test_documents_round_trip_in_id_order_and_support_lookup_by_id(
    spark, documents, table, tmp_path
):
    output_dir = str(tmp_path / "token files")
    path = tokenizer_path(WORD_TOKENIZER)
    texts = [
        *(prose(40, seed) for seed in range(60)),
        prose(40_000, 0),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(None, "no id"), *((3 * n - 20, text) for n, text in enumerate(texts))]
    rows.insert(9, rows[9])
    docs_df = documents(rows[::-1]).repartition(3)
    manifest_df = write_token_files(
        docs_df, output_dir, path, end_id=2, tokens_per_file=1000
    )
    assert manifest_df.count() > 4
    (Path(output_dir) / "frames" / "left-by-a-lost-task.zst").write_bytes(b"unfinished")

    ids = [
        [*reference_token_ids(encoders(WORD_TOKENIZER)[1], text), 2] for _, text in rows
    ]
    expected = list(
        zip((row[0] for row in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert_same_rows(read_token_files(spark, output_dir).collect(), expected)
    lookup_ids_df = table("doc_id long", [-20, 4, 4, 5, None, 160, 10**9])
    expected_subset = [row for row in expected if row[0] in (-20, 4, 160)]
    assert_same_rows(
        read_documents(lookup_ids_df, output_dir).collect(), expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, path, end_id=2)


def test_heavily_duplicated_row_is_split_across_tasks(spark, table, out, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_TASK", 800)
    ids_df = spark.range(0, 1200, numPartitions=12)
    docs_df = ids_df.selectExpr("if(id % 2 = 0, 600, id) AS doc_id", "'same' AS text")
    manifest_df = write_token_files(
        docs_df, out, tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    assert max(file.documents for file in manifest_df.collect()) < 300
    actual = read_token_files(spark, out).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        [600] * 600 + list(range(1, 1200, 2))
    )
    assert [row.start for row in actual] == list(range(0, 2400, 2))
    assert read_documents(table("doc_id long", [600]), out).count() == 600


def test_empty_input_writes_empty_dataset(spark, documents, out):
    write_token_files(documents([]), out, tokenizer_path(WORD_TOKENIZER), end_id=2)
    assert read_token_files(spark, out).collect() == []
    assert read_documents(documents([(1, "")]), out).collect() == []
