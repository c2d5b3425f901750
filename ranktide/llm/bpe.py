"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids to texts."""

import base64
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer, models, pre_tokenizers

from ranktide.llm.arrays import (
    bounded_slices,
    from_byte_buffer,
    lists,
    lengths_to_offsets,
    to_byte_buffer,
)
from ranktide.llm.columns import map_texts, sanitize_text, with_fields

SLICE_BYTES = 2**22
_WORDS_PER_CALL = 1000
_IDS_PER_BATCH = 2**17

# Byte-to-character table: printable bytes map to themselves, the rest to code points above U+00FF.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {b: b for b in _PRINTABLE_BYTES} | {
    b: 256 + n for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup tables for ASCII whitespace and the UTF-8 lead bytes of all other whitespace.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_BEGIN_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

_TOKEN_ID_FIELDS = [pa.field("token_ids", pa.list_(pa.int32()))]
_OFFSET_FIELDS = [
    pa.field(name, pa.list_(pa.int32())) for name in ("token_starts", "token_ends")
]
_DECODED_BYTES_FIELDS = [pa.field("decoded_bytes", pa.binary())]


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that split texts before the last whitespace preceding each word.

    The pre-tokenizer always splits there too, so the pieces can be encoded independently.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & ~_MAY_BEGIN_SPACE[data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority.

    Texts are pre-tokenized into contractions and runs of letters, digits, symbols and whitespace,
    and each piece is encoded separately. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        merges = [
            (token[:split], token[split:])
            for token in vocabulary
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        self._tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        # Lookup table from token id to bytes. The extra last entry is the fallback for unknown ids.
        token_bytes = ["\ufffd".encode()] * (max(ranks.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy().astype(np.int32)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load the vocabulary from a local file with a Base64 token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to token ids, recovering word boundaries from token byte lengths."""
        ids = array("i")
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            ids.extend(
                self._tokenizer.encode_batch_fast([batch], is_pretokenized=True)[0].ids
            )
        flat_ids = np.array(ids, np.int32)
        return lists(
            np.searchsorted(
                lengths_to_offsets(self._lengths[flat_ids]), to_byte_buffer(words)[1]
            ),
            flat_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each distinct word is encoded only once per batch."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return lists(
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            encoded.values,
        )

    def offsets(self, texts: pa.Array, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return token start and end offsets in code points, widened to whole characters."""
        data, text_offsets = to_byte_buffer(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._lengths[ids.values.to_numpy()])
        list_offsets = ids.offsets.to_numpy()
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
        spans = (
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
        )
        return [lists(list_offsets, positions.astype(np.int32)) for positions in spans]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        batches = bounded_slices(counts, _IDS_PER_BATCH)
        return pa.concat_arrays(
            [self._spell(ids[batch], counts[batch]) for batch in batches]
        )

    def _spell(self, ids: pa.ListArray, counts: np.ndarray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, byte_offsets = to_byte_buffer(self._spellings.take(flat_ids))
        return from_byte_buffer(data, byte_offsets[lengths_to_offsets(counts)]).cast(
            pa.binary()
        )


def encode(
    df: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text into a ``token_ids`` column, without a shuffle.

    ``offsets`` adds ``token_starts`` and ``token_ends``, in code points with exclusive ends.
    ``round_trip`` adds ``decoded_bytes``, decoded from the ids in the same pass. Null or empty text
    produces no tokens. Duplicate rows are preserved, empty input produces empty output, and the
    new columns overwrite existing columns with the same names.
    """
    fields = (
        _TOKEN_ID_FIELDS + _OFFSET_FIELDS * offsets + _DECODED_BYTES_FIELDS * round_trip
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        spans = tokenizer.offsets(texts, ids) if offsets else []
        decoded = [tokenizer.decode(ids)] if round_trip else []
        return pa.StructArray.from_arrays([ids, *spans, *decoded], fields=fields)

    return with_fields(
        df, map_texts(text_col, lambda: encode_batch, pa.struct(fields), SLICE_BYTES)
    )


def decode(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Decode each row's token ids into ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A character truncated at either end of the list is kept in the bytes and becomes U+FFFD in the
    text. Null or unknown ids become U+FFFD in both columns, and a null list is treated as empty.
    """

    def decode_batch(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    decode_udf = arrow_udf(
        decode_batch, from_arrow_type(_DECODED_BYTES_FIELDS[0].type)
    ).asNondeterministic()
    decoded_df = df.withColumn(
        "decoded_bytes", decode_udf(col(ids_col).cast("array<bigint>"))
    )
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))
