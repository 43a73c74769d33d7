"""SentencePiece encoding and decoding as column functions. Neither triggers a shuffle.

The model file is read and compiled on the driver, so executors need no access to it. The data
serialized to each task is bounded by the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from deckwash.functions.names import column
from deckwash.llm.arrays import list_values, lengths_to_offsets
from deckwash.llm.chunk_memo import ChunkCache
from deckwash.llm.piece_model import BYTE, CONTROL, NORMAL, USER_DEFINED, PieceModel
from deckwash.llm.piece_transducer import PieceTransducer
from deckwash.llm.tables import limit_arrow_batch_size
from deckwash.llm.words import text_bytes

DECODE_BATCH_SIZE = 256


class PieceCodec:
    """Encodes text to token ids and decodes them back, matching the SentencePiece library."""

    def __init__(self, model_path: str) -> None:
        model = PieceModel.load(model_path)
        self._transducer = PieceTransducer.compile(model)
        self._decoder = PieceDecoder(model)

    def encode(self, text: Column) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array."""
        transducer = self._transducer

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_encode = ChunkCache(transducer.find_cuts, transducer.encode)
            for texts in batches:
                yield cached_encode(transducer.normalise(texts))

        return encode_pieces(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. See `PieceDecoder` for special and invalid id handling."""
        decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(decoder, batches)

        return decode_pieces(ids)

    def encode_and_check(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip`` (whether they decode to the input text)."""
        transducer = self._transducer
        decoder = self._decoder

        @arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cached_encode = ChunkCache(transducer.find_cuts, transducer.encode)
            for texts in batches:
                ids = cached_encode(transducer.normalise(texts))
                round_trip = pc.equal(decoder(ids), texts.fill_null(""))
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

        return encode_and_decode(text.cast("string"))


class PieceDecoder:
    """Deterministic inverse of the transducer: maps each token id to its surface form.

    Control ids produce no output. Null and unknown ids decode to the model's unknown-piece marker,
    and each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD. A null list
    decodes to an empty string.
    """

    def __init__(self, model: PieceModel) -> None:
        surfaces = [model.surface(index) for index in range(len(model.pieces))]
        strip_space = model.adds_prefix or model.squeezes_spaces
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_space and kind in (NORMAL, USER_DEFINED)
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds, strict=True)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._kinds = model.kinds
        self._unknown = model.unknown_id
        is_empty = np.array([not surface for surface in leading_surfaces])
        self._opens_text = ~(
            is_empty if model.squeezes_spaces else model.kinds == CONTROL
        )

    def __call__(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        batch_starts = range(0, max(len(lists), 1), DECODE_BATCH_SIZE)
        batches = (lists.slice(start, DECODE_BATCH_SIZE) for start in batch_starts)
        return pa.concat_arrays(
            [self._decode(*list_values(batch)) for batch in batches]
        )

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        vocab_size = len(self._kinds)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int64
        )
        num_emitted = lengths_to_offsets(self._opens_text[ids])
        is_leading = num_emitted[:-1] == np.repeat(
            num_emitted[offsets[:-1]], np.diff(offsets)
        )
        data, byte_offsets = text_bytes(
            self._surfaces.take(ids + vocab_size * is_leading)
        )
        # A control piece ends a run of byte pieces, so decode each run separately.
        kinds = self._kinds[ids]
        run_breaks = np.flatnonzero((kinds[1:] == CONTROL) & (kinds[:-1] == BYTE)) + 1
        bounds = np.union1d(offsets, run_breaks)
        runs = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(byte_offsets[bounds])
        ]
        texts = [
            "".join(runs[start:end])
            for start, end in pairwise(bounds.searchsorted(offsets))
        ]
        return pa.array(texts, pa.string())


def encode_documents(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` columns, overwriting any that already exist.

    Null text is encoded as an empty string. ``round_trip`` is false only when normalisation changed
    the text (e.g. by converting a literal whitespace marker to a space), or when a model without
    byte fallback encountered an out-of-vocabulary character. Duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs)
    encoded = PieceCodec(model_path).encode_and_check(column(text_column))
    return docs.withColumn("ids", encoded).withColumns(
        {
            "ids": col("ids.ids"),
            "n_tokens": size("ids.ids").cast("long"),
            "round_trip": col("ids.round_trip"),
        }
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        return data.decode(errors="surrogateescape").translate(surrogate_replacements)
