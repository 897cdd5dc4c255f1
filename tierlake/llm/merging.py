"""Vectorized byte-pair encoding (BPE) merges, with pieces stored as rows of padded matrices.

Pieces are bucketed by length into matrices of token ids. Each iteration merges the leftmost
lowest-rank pair in every row, compacts the matrix, and removes rows with no merges left. Only the
ranks of the two pairs adjacent to a merge are recomputed.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.hashing import HASH_MULTIPLIER
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel used both as padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

# Maximum piece length per bucket. Merging a row is quadratic in its length, so the rare pieces
# that exceed the largest bucket fall back to a heap-based merge, which gives the same result.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairTable:
    """An open-addressing hash table that maps a pair of token ids to the merged token's id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self.bits = len(keys).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_TOKEN, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * HASH_MULTIPLIER >> (64 - self.bits)).astype(
            np.int64
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self.keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)


def merge_rows(token_ids: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge each row of a `NO_TOKEN`-padded matrix until no mergeable pairs remain."""
    result = np.full(token_ids.shape, NO_TOKEN, np.int32)
    source_rows = np.arange(len(token_ids))
    token_ids = np.pad(token_ids, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = pair_table.rank(token_ids, np.roll(token_ids, -1, axis=1))
    while True:
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(token_ids)), merge_pos]
        active = merged != NO_TOKEN
        width = token_ids.shape[1]
        result[source_rows[~active], : width - 2] = token_ids[~active, 1:-1]
        if not active.any():
            return result
        keep_mask = (np.arange(width) != merge_pos[:, None] + 1) & active[:, None]
        token_ids = token_ids[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        source_rows = source_rows[active]
        merge_pos = merge_pos[active]
        merged = merged[active]
        rows = np.arange(len(token_ids))
        token_ids[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = pair_table.rank(
            token_ids[rows, merge_pos - 1], merged
        )
        ranks[rows, merge_pos] = pair_table.rank(merged, token_ids[rows, merge_pos + 1])


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge one piece in O(n log n), using a heap and a doubly linked list of token offsets."""
    size, heap = len(piece), []
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and (end := next_start[next_start[start]]) <= size
            and piece[start:end] in ranks
        ):
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if next_start[start] and next_start[next_start[start]] == end:
            next_start[next_start[start]], next_start[start], prev_start[end] = (
                0,
                end,
                start,
            )
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum((matrix != NO_TOKEN).sum(axis=1))])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix[matrix != NO_TOKEN]
    )


def merge_pieces(
    pieces: pa.BinaryArray, ranks: Mapping[bytes, int], pair_table: PairTable
) -> pa.Array:
    """Return the token ids of each piece by applying BPE merges to its individual bytes."""
    byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
    lengths = pc.binary_length(pieces).to_numpy()
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    merged = []
    for bucket, width in enumerate(BUCKET_WIDTHS):
        if (in_bucket := buckets == bucket).any():
            byte_mask = np.arange(width) < lengths[in_bucket, None]
            piece_bytes = np.frombuffer(
                pieces.filter(in_bucket).buffers()[2], np.uint8, byte_mask.sum()
            )
            matrix = np.full(byte_mask.shape, NO_TOKEN, np.int32)
            matrix[byte_mask] = byte_ids[piece_bytes]
            merged.append(_to_list_array(merge_rows(matrix, pair_table)))
    long_pieces = pieces.filter(buckets == len(BUCKET_WIDTHS)).to_pylist()
    merged.append(
        pa.array(
            [merge_long_piece(p, ranks) for p in long_pieces], pa.list_(pa.int32())
        )
    )
    return pa.concat_arrays(merged).take(np.argsort(np.argsort(buckets, kind="stable")))
