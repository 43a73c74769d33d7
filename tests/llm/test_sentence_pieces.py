"""Parity tests for the transducer against the SentencePiece library."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from deckwash.llm import chunk_memo, piece_transducer
from deckwash.llm.piece_model import PieceModel
from deckwash.llm.piece_transducer import PieceTransducer
from deckwash.llm.queries import PIECE_MODEL, tokenizer_path
from deckwash.llm.sentence_pieces import PieceCodec, PieceDecoder, encode_documents
from tests.helpers import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

# Characters that NFKC composes, expands, turns into spaces or deletes.
NORMALIZATION_CHARS = (
    "aeA \u0301\u0302\u0323\u1100\u1161\u11a8ｶﾞﬁ½¨\u3000\u200b\t\x00\x01▁"
)

# User-defined pieces that overlap with each other, with normal pieces and with NFKC rules.
SYMBOLS = ["<Turn>", "<Turn>>", "n><", "\n", "\n\n", "▁<é", "=a=", "ﬁ½", "\u0302A"]

TEXT_WITH_SYMBOLS = st.lists(
    st.sampled_from([*SYMBOLS, *"=a <é>e", "Turn", "the"]), max_size=20
).map("".join)
PLAIN_TEXT = st.text("aehnrst.=  \n▁é語🙂", max_size=60)
TEXTS = st.lists(
    st.text()
    | PLAIN_TEXT
    | TEXT_WITH_SYMBOLS
    | st.text(NORMALIZATION_CHARS, max_size=20),
    max_size=12,
)

# Protobuf fields that override the model type and normalizer options when appended to a model file.
UNIGRAM_MODEL_TYPE = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_PREFIX = b"\x1a\x02\x18\x00"
KEEP_WHITESPACE_WITH_PREFIX = b"\x1a\x06\x18\x01\x20\x00\x28\x01"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
WITH_DECODING_MAP = b"\x2a\x03\x12\x01x"


def with_normalization_rule(rule_name: str) -> bytes:
    return (
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
        + KEEP_WHITESPACE_WITH_PREFIX
    )


def with_symbols(symbols: list[str]) -> bytes:
    entries = (
        b"\x0a%c%b\x18\x04" % (len(piece), piece) for piece in map(str.encode, symbols)
    )
    return b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)


VARIANTS = {
    "as is": b"",
    "tight": REMOVE_EXTRA_WHITESPACE,
    "bare": NO_PREFIX,
    "nfkc": with_normalization_rule("nmt_nfkc") + REMOVE_EXTRA_WHITESPACE,
    "case folding": with_normalization_rule("nmt_nfkc_cf"),
    "no byte fallback": NO_BYTE_FALLBACK,
    "symbols": with_symbols(SYMBOLS),
    "a symbol across words": with_symbols([*SYMBOLS, "e▁the"]),
    "symbols and rules": with_symbols(SYMBOLS)
    + with_normalization_rule("nmt_nfkc_cf")
    + REMOVE_EXTRA_WHITESPACE,
}


def write_patched_model(output_dir: Path, patch: bytes) -> str:
    path = output_dir / "altered.model"
    model = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    if patch == NO_BYTE_FALLBACK:
        # Byte pieces are invalid without byte fallback, so convert them to control pieces.
        model = re.sub(b"(?s)(?<=<0x..>\x15....\x18)\x06", b"\x03", model)
    path.write_bytes(model + patch)
    return str(path)


def make_encoder(path):
    transducer = PieceTransducer.compile(PieceModel.load(path))
    cache = chunk_memo.ChunkCache(transducer.find_cuts, transducer.encode)
    return lambda texts: cache(
        transducer.normalise(pa.array(texts, pa.string()))
    ).to_pylist()


@pytest.fixture(scope="module", params=list(VARIANTS))
def codec(request, tmp_path_factory):
    path = write_patched_model(
        tmp_path_factory.mktemp("model"), VARIANTS[request.param]
    )
    return (
        make_encoder(path),
        PieceDecoder(PieceModel.load(path)),
        SentencePieceProcessor(path),
    )


@settings(deadline=None)
@given(texts=TEXTS)
def test_encoding_matches_reference(codec, texts):
    encode, _, reference = codec
    assert encode(texts) == [reference.encode(text) for text in texts]


@settings(deadline=None)
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([1, 2, 28705, 198, 172]))
    )
)
def test_decoding_arbitrary_ids_matches_reference(codec, id_lists):
    _, decode, reference = codec
    actual = decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [reference.decode(ids) if ids else "" for ids in id_lists]


def test_repeated_chars_and_long_words_match_reference_on_cache_overflow(
    codec, monkeypatch
):
    monkeypatch.setattr(chunk_memo, "MEMO_BYTES", 1000)
    monkeypatch.setattr(piece_transducer, "MAX_KNOWN_ARCS", 100)
    encode, _, reference = codec
    runs = [
        f"a{char * length}b" for char in " =a" for length in (*range(70), 131, 30_001)
    ]
    for texts in (runs, [prose(800, 0).replace(" ", "")], runs):
        assert encode(texts) == reference.encode(texts)


def test_normalization_and_unknown_token_runs_stop_at_text_boundaries(codec):
    encode, _, reference = codec
    texts = [
        "e",
        "\u0301",
        "a\u0323\u0302\u0301",
        "\x01",
        "🜚🜚",
        "🜚 🜚x🜚",
        *EDGE_CASE_TEXTS,
    ]
    assert encode(texts) == [reference.encode(text or "") for text in texts]


def test_user_defined_pieces_match_reference_encoding_and_decoding(codec):
    encode, decode, reference = codec
    texts = [
        *SYMBOLS,
        "<é",
        "the<Turn>><Turn><Turn>",
        "a=a=a=\n\n\n",
        "e\u0302A ﬁ½ ﬁ",
        "the the",
    ]
    ids = encode(texts)
    assert ids == reference.encode(texts)
    assert decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == reference.decode(
        ids
    )


def test_unigram_model_selects_most_probable_segmentation(tmp_path):
    path = write_patched_model(tmp_path, UNIGRAM_MODEL_TYPE + NO_PREFIX)
    reference = SentencePieceProcessor(path)
    texts = [*prose(500, 1).split(), "x🜚y", "語🙂"]
    for ids, text in zip(make_encoder(path)(texts), texts, strict=True):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        (WITH_DECODING_MAP, "a character map for decoding"),
        (with_symbols(["<a b>"]), "with a plain space"),
        (with_symbols(["<Turn>"]) + UNIGRAM_MODEL_TYPE, "outside a BPE model"),
    ],
)
def test_rejects_unsupported_model(tmp_path, change, reason):
    with pytest.raises(ValueError, match=reason):
        PieceModel.load(write_patched_model(tmp_path, change))


def test_encodes_full_documents_without_shuffle(documents):
    path = tokenizer_path(PIECE_MODEL)
    texts = [*EDGE_CASE_TEXTS, prose(150_000, 2), "one", "a▁mark"]
    docs_df = documents(enumerate(texts)).withColumns(
        {"ids": lit(0), "n_tokens": lit("")}
    )
    encoded_df = encode_documents(docs_df, path)
    reference = SentencePieceProcessor(path)
    assert "Exchange" not in physical_plan(encoded_df)
    rows = encoded_df.collect()
    assert [row.ids for row in rows] == [reference.encode(text or "") for text in texts]
    assert [row.n_tokens for row in rows] == [len(row.ids) for row in rows]
    assert [row.text for row in rows if not row.round_trip] == ["a▁mark"]
    assert encoded_df.filter("doc_id < 0").collect() == []


def test_encode_and_decode_work_as_column_expressions(table):
    codec = PieceCodec(tokenizer_path(PIECE_MODEL))
    df = table("text string, ids array<long>", [("é 🙂", [10**6, None]), (None, None)])
    actual = df.select(
        codec.decode(codec.encode(df.text)), codec.decode(df.ids)
    ).collect()
    assert actual == [("é 🙂", " ⁇  ⁇ "), ("", "")]
