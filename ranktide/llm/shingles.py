"""Vectorized 64-bit hashing of words and word shingles over a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranktide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class WordRule(NamedTuple):
    """Tokenization rule: a lookup table of word bytes and a regex for non-ASCII separators."""

    word_bytes: np.ndarray
    other_separators: str


WHITESPACE_WORD_RULE = WordRule(
    np.array([byte > 127 or not chr(byte).isspace() for byte in range(256)]),
    r"[^\x00-\x7F\P{Z}]|\x85",
)
ALPHANUMERIC_WORD_RULE = WordRule(
    np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)]),
    r"[^\x00-\x7F\p{L}\p{M}\p{N}]",
)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts; those of text ``i`` start at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array, rule: WordRule) -> Hashes:
    """Hash the lowercased words of each text. ``texts`` must not contain nulls."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), rule.other_separators, " "
    )
    data, text_offsets = to_byte_buffer(
        pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
    )
    in_word = rule.word_bytes[data]
    starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))

    # Compute polynomial hash terms for the batch, then sum per word and rebase to the word's start.
    terms = np.cumprod(np.full(len(data), GOLDEN_RATIO_64))
    terms *= (mix64(np.arange(256, dtype=np.uint64)) * rule.word_bytes)[data]
    shifts = np.cumprod(
        _GOLDEN_RATIO_INVERSE ** np.diff(starts, prepend=0).astype(np.uint64)
    )
    return Hashes(
        mix64(np.add.reduceat(terms, starts) * shifts),
        np.searchsorted(starts, text_offsets),
    )


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash every shingle of ``width`` words. Shorter or empty texts produce a single shingle."""
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(words.values) + width * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.values

    combined = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset + len(combined)]
    n_shingles = np.maximum(n_words - width + 1, 1)
    return Hashes(
        mix64(combined[concat_ranges(starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )
