"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are pre-tokenized into pieces using the vocabulary's pattern. Each task processes a few
megabytes of text at a time, applies BPE merges once per distinct piece, and regroups the token ids
by document. There is no shuffle, and only the vocabulary is sent to the executors.
"""

import base64
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, octet_length

from tierlake.llm.documents import sanitized_text
from tierlake.llm.merging import PairTable, merge_pieces
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, followed by numbers, added after Unicode 16. tiktoken uses Unicode 16 and splits them as
# other symbols, whereas the regex package already classifies them as letters and numbers.
POST_UNICODE_16_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
""".split()
_POST_UNICODE_16_CLASS = (
    "["
    + "".join(
        regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in POST_UNICODE_16_CODE_POINTS
    )
    + "]"
)

# Approximate number of bytes or token ids processed per chunk.
CHUNK_SIZE = 2 << 20


def pretokenize(texts: pa.Array, pattern: str) -> list[list[str]]:
    """Split each text into matches of `pattern`, using Unicode 16 letter and number classes."""

    def split_text(text: str, masked_text: str) -> list[str]:
        if text == masked_text:
            return regex.findall(pattern, text)
        return [
            text[slice(*match.span())] for match in regex.finditer(pattern, masked_text)
        ]

    masked_texts = pc.replace_substring_regex(
        texts, _POST_UNICODE_16_CLASS, "\N{REPLACEMENT CHARACTER}"
    )
    return [
        split_text(text.as_py(), masked_text.as_py())
        for text, masked_text in zip(texts, masked_texts)
    ]


class Vocabulary:
    """A BPE vocabulary whose ranks are also the token ids. It must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.ranks = dict(ranks)
        self.pairs = PairTable(ranks)
        self.pattern = pattern
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Pieces in the vocabulary map directly; the rest use BPE merges."""
        pieces = pa.array(pretokenize(texts, self.pattern), pa.list_(pa.binary()))
        dict_encoded = pieces.values.dictionary_encode()
        exact_match_ids = pc.index_in(dict_encoded.dictionary, self.tokens)
        singleton_lists = pa.ListArray.from_arrays(
            np.arange(len(exact_match_ids) + 1, dtype=np.int32), exact_match_ids
        )
        merged_ids = merge_pieces(dict_encoded.dictionary, self.ranks, self.pairs)
        ids = pc.if_else(exact_match_ids.is_valid(), singleton_lists, merged_ids).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, returning null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_in_range, flat_ids, None))
        offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )


def _map_in_chunks(
    df: DataFrame,
    value: Column,
    size: Column,
    func: Callable[[pa.Array], list],
    schema: str,
) -> DataFrame:
    """Apply `func` to `value` in size-bounded chunks, returning `doc_id` and the output columns."""
    input_df = df.select(
        "doc_id", value.alias("value"), coalesce(size, lit(0)).alias("size")
    )
    output_cols = ["doc_id", *(field.split()[0] for field in schema.split(","))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // CHUNK_SIZE
            _, starts, counts = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for chunk in map(batch.slice, starts, counts):
                yield pa.record_batch(
                    [chunk["doc_id"], *func(chunk["value"])], output_cols
                )

    return input_df.mapInArrow(
        process_batches, f"doc_id {input_df.dtypes[0][1]}, {schema}"
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning `doc_id` and an integer array `token_ids`.

    There are no special tokens. Among pairs of equal rank, the leftmost is merged first. Null or
    empty text yields an empty array, and long text is never truncated. Each input row produces one
    output row, including duplicates and rows with a null `doc_id`. Other columns are ignored, and
    an empty input produces an empty result.
    """
    size = octet_length("text")
    schema = "token_ids array<int>"
    return _map_in_chunks(
        docs, sanitized_text(), size, lambda texts: [vocabulary.encode(texts)], schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes.

    `decoded` is null if the array is null or contains a null or unknown id. As in `encode`, each
    input row produces one output row.
    """
    ids, schema = col("token_ids"), "decoded binary"
    return _map_in_chunks(
        encoded_df,
        ids,
        array_size(ids),
        lambda id_lists: [vocabulary.decode(id_lists)],
        schema,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and then decode in a single pass, returning `doc_id`, `token_ids` and `decoded`.

    If `packed` is true, ids are serialized as little-endian uint32, as training data loaders expect.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [_pack_token_ids(ids) if packed else ids, vocabulary.decode(ids)]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return _map_in_chunks(
        docs, sanitized_text(), octet_length("text"), encode_and_decode, schema
    )
