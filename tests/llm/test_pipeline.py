"""Integration tests that run the corpus pipeline stages in order on synthetic data."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from deckwash.llm.queries import PIECE_MODEL, tokenizer_path
from deckwash.llm.tables import store
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(70, 1000)


@pytest.fixture
def data_dir(table, tmp_path) -> str:
    labels_df = table(
        "doc_id long, quality int", [(n, int(n < 100)) for n in range(0, 130, 3)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def with_metadata(rows):
    sources = ["web", "web", "web", "books", None]
    return [
        (n, text, None, sources[n % 5], text and len(text) or None) for n, text in rows
    ]


def test_each_stage_produces_expected_output(spark, documents, data_dir):
    texts = {n: (prose if n < 100 else junk)(100 + 2 * n, n) for n in range(130)}
    texts |= {n: f"{prose(150, n)}\n{PASSAGE}" for n in (130, 131, 132)}
    texts |= {
        133: texts[1],
        134: f"{texts[2]} more",
        **dict(enumerate(EDGE_CASE_TEXTS, start=140)),
    }
    docs_df = input_df = documents(
        with_metadata([*texts.items(), (3, texts[3])]), SCHEMA
    )
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(apply_stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduped, trimmed, mixed, encoded = stage_outputs

    assert sorted(row.doc_id for row in filtered) == sorted(
        [3, *range(100), *range(130, 135)]
    )
    assert sorted(row.doc_id for row in deduped) == [*range(100), 130, 131, 132]
    trimmed_texts = {row.doc_id: row.text for row in trimmed}
    changed_texts = {n: text for n, text in trimmed_texts.items() if text != texts[n]}
    assert changed_texts == {n: texts[n].removesuffix(PASSAGE) for n in (131, 132)}
    assert len(trimmed) == len(deduped) and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed) == len(encoded)
    tokenizer = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    assert all(
        row.ids == tokenizer.encode(trimmed_texts[row.doc_id]) for row in encoded
    )


def test_passage_dedup_drops_only_fully_duplicated_documents(spark, documents):
    texts = [PASSAGE, f" {PASSAGE}\n", *EDGE_CASE_TEXTS]
    docs_df = documents(with_metadata(enumerate(texts)), SCHEMA)
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert sorted(deduped_df.collect()) == docs_df.filter("doc_id != 1").collect()


def test_pipeline_handles_empty_corpus(spark, documents, data_dir):
    documents([], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert "ids" in result_df.columns and result_df.collect() == []
