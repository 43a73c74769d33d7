"""Text encoding with the ``tokenizers`` library, caching token ids per distinct word."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deckwash.llm.chunk_memo import ChunkCache
from deckwash.llm.words import SPACE, lower_ascii, iter_slices

# Tokenizer pipeline steps that are known never to cross a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}

# The first code point after the Latin blocks, whose letters never combine with one another.
LATIN_END = 0x250


@dataclass(frozen=True)
class TextEncoder:
    """A serialized tokenizer, shipped to executors so they do not need the tokenizer file."""

    definition: str
    largest_id: int
    works_by_word: bool

    @classmethod
    def load(cls, path: str) -> TextEncoder:
        """Load a tokenizer file with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        largest_id = max(tokenizer.get_vocab().values())
        return cls(
            definition, largest_id, _supports_word_chunking(json.loads(definition))
        )

    def start(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a batch encoder that adds no special tokens and maps null texts to empty lists."""
        tokenizer = Tokenizer.from_str(self.definition)
        if not self.works_by_word:
            return partial(_encode_each, partial(_encode_text, tokenizer))
        return ChunkCache(
            _word_ends, partial(_encode_each, _make_chunk_encoder(tokenizer))
        )


def _encode_each(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.ListArray:
    def encode_slice(part: pa.Array) -> pa.ListArray:
        raw = part.cast(pa.large_binary()).fill_null(b"").to_pylist()
        token_ids = [encode(text.decode(errors="replace")) for text in raw]
        return pa.array(token_ids, pa.list_(pa.int32()))

    return pa.concat_arrays([encode_slice(part) for part in iter_slices(texts)])


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _make_chunk_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder like `_encode_text` that is several times faster for a Latin-script word.

    Normalization and pre-tokenization dominate the library's runtime. They transform such words
    letter by letter, so a precomputed translation table lets us call the model directly.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    latin_letters = filter(str.isalpha, map(chr, range(LATIN_END)))
    letters = "".join(
        letter for letter in latin_letters if len(pre_tokenize(letter)) == 1
    )
    translation_table = {ord(letter): pre_tokenize(letter)[0] for letter in letters}
    translation_table[SPACE] = pre_tokenize(" a")[0].removesuffix("a")
    is_word = re.compile(f" ?[{letters}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(chunk: str) -> list[int]:
        if is_word(chunk):
            return [token.id for token in tokenize(chunk.translate(translation_table))]
        return _encode_text(tokenizer, chunk)

    return encode


def _supports_word_chunking(config: dict) -> bool:
    """Return whether splitting a text at `_word_ends` is guaranteed to preserve its token ids."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config[stage]
        return step.get(sequence_key, [step]) if step else []

    def matches(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches(step, LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches(splitter, WORD_SPLITTERS)
        and all(matches(step, (BYTE_MAPPER,)) for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" .,")
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces after a visible character, and periods and commas after an ASCII letter."""
    prev, curr = data[:-1], data[1:]
    visible = (prev > SPACE) & (prev < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = lower_ascii(prev) - np.uint8(ord("a")) < 26
    mask = np.zeros(len(data), bool)
    mask[1:] = (visible & (curr == SPACE)) | (
        is_letter & ((curr == ord(".")) | (curr == ord(",")))
    )
    return mask
