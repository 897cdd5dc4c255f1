"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from tests.llm.support import make_edge_case_documents, random_text
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm import bpe, queries
from tierlake.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    round_trip,
    pretokenize,
)
from tierlake.llm.merging import merge_long_piece, merge_pieces

BYTE_TOKENS = [bytes([value]) for value in range(256)]
EDGE_CASE_CHARS = "aeé中😀 \n\t\x1c\x85\xa0\0'st7²!\u0301"


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary).encode_ordinary


@settings(deadline=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text(st.characters(codec="cp1251")) | st.text()
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {token: rank for rank, token in enumerate(BYTE_TOKENS)}
    encoding = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    [pieces] = pretokenize(pa.array([text]), kind)
    assert not set(pieces) ^ set(encoding.decode(encoding.encode_ordinary(text)))


def test_recent_unicode_characters_round_trip(vocabulary, expected_ids):
    texts = ["a\u088f's \U000323b0're 7\U00011de0'll", "it's"]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pieces_of_varying_length_match_tiktoken(vocabulary, expected_ids):
    letters = random_text(4000, seed=1).replace(" ", "")
    sizes = [*range(70), 511, 512, 513, 9999]
    texts = [
        "<|endoftext|>",
        *(letters[:size] for size in sizes),
        *("a" * size for size in sizes),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=1, max_size=30),
)
def test_merging_handles_ties_and_arbitrary_rank_order(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate([*BYTE_TOKENS, *map(str.encode, tokens)])
    }
    vocabulary = Vocabulary(ranks)
    expected = make_tiktoken_encoding(vocabulary).encode_ordinary(text)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected]
    vectorized_ids = merge_pieces(pa.array([text.encode()]), ranks, vocabulary.pairs)
    assert vectorized_ids.to_pylist() == [merge_long_piece(text.encode(), ranks)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_SIZE", 16)
    docs = make_edge_case_documents(spark, "Grüße 😀").coalesce(1)
    expected = to_sorted_tuples(
        docs.select("doc_id", coalesce("text", lit("")).cast("binary"))
    )
    assert_rows_equal(decode(encode(docs, vocabulary), vocabulary), expected)
    assert_rows_equal(round_trip(docs, vocabulary).drop("token_ids"), expected)
    assert round_trip(docs.limit(0), vocabulary).count() == 0


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [
        (0, [vocabulary.ranks[b"a"]]),
        (1, None),
        (2, [None]),
        (3, [-1]),
        (4, [0, 10**6]),
    ]
    decoded_df = decode(
        make_df(spark, "doc_id long, token_ids array<int>", rows), vocabulary
    )
    assert_rows_equal(
        decoded_df, [(0, b"a"), (1, None), (2, None), (3, None), (4, None)]
    )


def test_query_matches_tiktoken(spark, exports, expected_ids):
    expected = []
    for doc in queries.read_corpus(spark, exports).collect():
        ids = expected_ids(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(queries.token_digests(spark, exports), expected)
