"""Synthetic text generators and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import accumulate, combinations, product

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba ko ri mu sen tal é po du lin ga vo ne shi ur ta".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

# Edge cases: null, blank, unusual whitespace and non-ASCII text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "  two  spaces \r\n and\ttabs ",
    "no break em\u0085next \x1c \x00 nul",
    "ÉCOLE école İstanbul ǅ ß é J̌, ſ.",
    "日本語のテキスト、絵文字 🙂🙂 𝔘 �",
    "it's 1234 5,6.7 a.b,c .. 'tis <|endoftext|> <s> x.'s",
]


def words(count: int, seed: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=count
    )


def prose(count: int, seed: int) -> str:
    """Generate ``count`` words of synthetic text, split into sentences and paragraphs."""
    rng = random.Random(-seed)
    parts = []
    starts_sentence = True
    for word in words(count, seed):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = separator[0] == "."
    return "".join(parts).rstrip()


def junk(count: int, seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns, selected by the seed."""
    tokens = words(count, seed)
    variants = (
        " ".join(word + "#$%&*"[index % 5] * 3 for index, word in enumerate(tokens)),
        " | ".join(tokens),
        " ".join(word.upper() + "!!" for word in tokens),
        " ".join(word for word in tokens[:4] for _ in range(count // 4)),
    )
    return variants[seed % len(variants)]


def split(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs to get each row's degree and its connected component's minimum ID."""
    nodes = [node for node, row_id in enumerate(ids) if row_id is not None]
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(nodes, 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        (n, min(ids[node] for node in component))
        for n, component in zip(degrees, components, strict=True)
    ]
