import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm import bpe, queries
from tests.comparison import assert_rows
from tests.llm.corpus import collect_by_id, make_documents, random_text, table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u2003\u3000'sé9漢😀\0", "'ll", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.ByteBpe:
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_data_encoding_matches_tiktoken(spark, sample_dir, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        hash_inputs = ",".join(map(str, ids)), doc.text
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        return doc.doc_id, len(ids), *digests

    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert_rows(
        queries.token_round_trip(spark, sample_dir), map(build_expected_row, docs)
    )


def test_tokens_of_split_character_share_offsets(spark, vocabulary):
    encoded = bpe.encode(
        make_documents(spark, ["é", "", "a𓀀 the"]), vocabulary, offsets=True
    )
    assert collect_by_id(encoded, "token_starts") == [[0], [], [0, 1, 1, 1, 1, 2]]
    assert collect_by_id(encoded, "token_ends") == [[1], [], [1, 2, 2, 2, 2, 6]]


def test_decode_reassembles_split_characters_and_replaces_invalid_sequences(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a𓀀")
    encoded = table(
        spark, "doc_id long, token_ids array<int>", enumerate([ids, ids[:3], None])
    )
    unknown_tokens = table(
        spark, "doc_id long, token_ids array<int>", [(3, [-1, None, 10**6])]
    )
    decoded = bpe.decode(encoded.union(unknown_tokens), vocabulary)
    assert collect_by_id(decoded, "decoded_text") == ["a𓀀", "a\ufffd", "", "\ufffd" * 3]
    assert collect_by_id(decoded, "decoded_bytes")[1] == "a𓀀".encode()[:3]


def test_encode_handles_null_empty_long_and_duplicate_rows(
    spark, vocabulary, expected_ids
):
    long_text = random_text(Random(1), 200_000) + "z" * 5_000
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, long_text, "x"),
        (3, "hi", "x"),
        (3, "hi", "x"),
    ]
    docs = table(spark, "doc_id long, text string, token_ids string", rows)
    encoded = bpe.encode(docs, vocabulary)
    assert encoded.columns == docs.columns
    assert_rows(
        encoded.drop("text"),
        [(doc_id, expected_ids(text or "")) for doc_id, text, _ in rows],
    )
    assert bpe.encode(make_documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.ByteBpe({b"a": 0})
