"""Bloom filter pre-filtering to avoid shuffling wide rows when only a few of them are needed.

The relevant keys are added to a Bloom filter, stored as a broadcast table of bounded size. It has
no false negatives but some false positives, so an exact check must follow. The false positive rate
grows with the number of keys: about 1 in 200 at four million keys.

Each output of a split rescans the input, so the input should be materialized.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tierlake.operators.counting import bit_mask
from tierlake.operators.joins import lookup_join

# Maximum number of 64-bit words to broadcast, regardless of key count. All-zero words are omitted.
SIEVE_WORDS = 1 << 20
_BITS_PER_KEY = 4


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(SIEVE_WORDS))


def _bits(key_hash: Column) -> Column:
    masks = (bit_mask(shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY))
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _split_by_key_filter(
    df: DataFrame, key_hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    word_index = _word(col("_hash"))
    key_mask = _bits(col("_hash"))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    probed_df = hashed_df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(key_mask) == key_mask
    temp_columns = ["_hash", "_word", "_bits"]
    return probed_df.filter(might_match).drop(*temp_columns), probed_df.filter(
        ~might_match
    ).drop(*temp_columns)


def split_possible_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may occur in `other` and rows whose key definitely does not.

    The keys must have the same types on both sides. Matching is null-safe.
    """
    return _split_by_key_filter(df, other.select(xxhash64(*keys).alias("_hash")), keys)


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be duplicated and rows whose key is definitely unique."""
    hash_counts = df.groupBy(xxhash64(*keys).alias("_hash")).count()
    return _split_by_key_filter(df, hash_counts.filter(col("count") > 1), keys)


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Run a `lookup_join` where few rows match, shuffling only those that pass the Bloom filter."""
    candidate_df, unmatched_df = split_possible_matches(df, lookup_df, keys)
    joined_df = lookup_join(candidate_df, lookup_df, keys, how, null_safe)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
