"""64-bit hashing of words and n-grams, for use on executors."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Fibonacci hashing constant (2^64 / golden ratio): multiplying mixes every bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram defined by the ascending `offsets` at every position where it fits."""
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.full(count, offsets[-1], np.uint64)
    for offset in offsets:
        hashes += word_hashes[offset : offset + count]
        hashes *= HASH_MULTIPLIER
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like `np.unique`, which is several times slower on hashes than a sort."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
