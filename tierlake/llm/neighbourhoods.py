"""Block documents into neighbourhoods so that every similar pair shares at least one.

A single signature tree over the whole corpus would have saturated bitmaps in its upper nodes and
prune nothing, so one tree is built per neighbourhood. Neighbourhoods come from prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): under any global ordering of shingles, the prefixes of two
similar sets overlap. Every ordering finds all pairs, and sorting rare shingles first keeps
boilerplate out of the prefixes.

1. Estimate shingle frequencies over all documents with a fixed-size table of hashed counters.
2. Take roughly the rarest quarter of each document's shingles as its prefix, and prune shingles
   that appear in only one prefix.
3. Count the remaining shingles exactly, and drop as many of each document's most frequent ones as
   possible without missing a pair.
4. Group shingles by their minimum `doc_id` (the `leader`) to form neighbourhoods. A cluster of near
   duplicates therefore produces a few neighbourhoods rather than one per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    get,
    posexplode,
    row_number,
    shiftright,
    when,
)
from xxhash import xxh3_128_digest

from tierlake.llm.hashing import hash_ngrams, sorted_distinct, hash_words
from tierlake.llm.salting import group_size, salted_lookup_join, add_salt_counts
from tierlake.operators.joins import lookup_join
from tierlake.scratch import materialize, materialized_briefly
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The high bits of a shingle's 63-bit hash index its counter. Counters are summed in chunks.
COUNTER_BITS = 20
OTHER_BITS = 63 - COUNTER_BITS
COUNTER_PARTS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: `words` per shingle and the minimum Jaccard `threshold`."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, distinct 63-bit shingle hashes. Too few words form a single shingle."""
        word_hashes = hash_words((text or b"").lower().split())
        offsets = range(max(1, min(self.words, len(word_hashes))))
        return sorted_distinct(
            (hash_ngrams(word_hashes, offsets) >> 1).astype(np.int64)
        )

    def least_overlap(self, size: int) -> int:
        return -(-size * self.ratio.numerator // self.ratio.denominator)

    def extra(self, size: int) -> int:
        """Return the number of prefix shingles beyond the minimum that prefix filtering needs."""
        return self.least_overlap(size) // 16

    def prefix_size(self, size: int) -> int:
        return size - self.least_overlap(size) + 1 + self.extra(size)

    def spare(self, size: int) -> int:
        """Return how many prefix shingles can be dropped, as even the smallest match shares more."""
        return self.extra(self.least_overlap(size))


def _count_shingles(texts: DataFrame, config: SimilarityConfig) -> np.ndarray:
    """Return the number of shingles that hash to each counter, across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(
                    counts, config.shingles(text.as_py()) >> OTHER_BITS, np.uint32(1)
                )
        parts = [part.tobytes() for part in counts.reshape(COUNTER_PARTS, -1)]
        yield pa.record_batch({"part": np.arange(COUNTER_PARTS), "counts": parts})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                increments = np.frombuffer(counts.as_buffer(), np.uint32).astype(
                    np.int64
                )
                totals[part] = totals.get(part, 0) + increments
        for part, total in totals.items():
            yield pa.record_batch({"part": [part], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    partial_counts = (
        texts.select("text").mapInArrow(count_partition, schema).repartition("part")
    )
    totals = sorted(partial_counts.mapInArrow(merge_counts, schema).collect())
    if not totals:
        return np.zeros(1 << COUNTER_BITS, np.int64)
    return np.frombuffer(b"".join(row["counts"] for row in totals), np.int64)


def _compute_prefixes(
    texts: DataFrame, counts: np.ndarray, config: SimilarityConfig
) -> DataFrame:
    """Compute the `fingerprint`, size and prefix tokens of each document's shingle set.

    A token is a shingle hash with the counter index replaced by that counter's frequency rank.
    """
    ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)

    def summarize_text(text: bytes | None) -> tuple[bytes, int, int, np.ndarray]:
        shingles = config.shingles(text)
        size = len(shingles)
        rank = ranks[shingles >> OTHER_BITS].astype(np.int64)
        tokens = np.sort(rank << OTHER_BITS | shingles & ((1 << OTHER_BITS) - 1))
        prefix = tokens[: config.prefix_size(size)].copy()
        return xxh3_128_digest(shingles.tobytes()), size, config.spare(size), prefix

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["doc_id", "fingerprint", "n_shingles", "spare", "prefix"]
        for batch in filter(len, batches):
            columns = zip(*(summarize_text(text.as_py()) for text in batch["text"]))
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, columns)], column_names
            )

    schema = "doc_id long, fingerprint binary, n_shingles long, spare long, prefix array<long>"
    return texts.mapInArrow(summarize_batches, schema)


def _with_canonical_ids(prefixes: DataFrame) -> DataFrame:
    """Add `original`: the minimum id with the same shingle set, or the row's own id if empty."""
    shingle_sets = prefixes.withColumn("rarest", get("prefix", 0)).drop("prefix")
    min_doc_id = F.min(when(col("n_shingles") > 0, col("doc_id"))).alias("original")
    duplicate_groups = (
        shingle_sets.groupBy("fingerprint")
        .agg(group_size(), min_doc_id)
        .filter("group_size > 1")
    )
    canonical_id = when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
    return salted_lookup_join(
        shingle_sets, add_salt_counts(duplicate_groups), ["fingerprint"]
    ).select("doc_id", "n_shingles", "spare", "rarest", canonical_id.alias("original"))


def _prune_singleton_tokens(prefixes: DataFrame, counts: np.ndarray) -> DataFrame:
    """Explode prefixes into `doc_id`, `token` and `from_here`, dropping most singleton tokens.

    `from_here` is the number of shingles from the token to the end of the sorted set.

    A counter is an upper bound on the document frequency of its tokens, so tokens with low counters
    are safe to partition by. Tokens with outlier counters may be hot keys and skip the shuffle.
    """
    prefix_tokens = prefixes.select(
        "*", posexplode("prefix").alias("position", "token")
    ).select(
        "doc_id", "token", (col("n_shingles") - col("position")).alias("from_here")
    )
    n_low_frequency_counters = int((counts <= 2 * counts.mean() + 64).sum())
    is_low_frequency = shiftright("token", OTHER_BITS) < n_low_frequency_counters
    shared_tokens = (
        prefix_tokens.filter(is_low_frequency)
        .withColumn("holders", count("*").over(Window.partitionBy("token")))
        .filter(col("holders") > 1)
    )
    return shared_tokens.drop("holders").union(prefix_tokens.filter(~is_low_frequency))


def _assign_neighbourhood_members(prefix_tokens: DataFrame) -> DataFrame:
    token_stats = add_salt_counts(
        prefix_tokens.groupBy("token")
        .agg(group_size(), count("*").alias("holders"), F.min("doc_id").alias("leader"))
        .filter(col("holders") > 1)
    )
    doc_window = Window.partitionBy("doc_id")
    spare = col("spare")
    position_window = doc_window.orderBy(desc("from_here"))
    frequency_window = doc_window.orderBy(desc("holders"), desc("token"))
    # Similar sets have their first `spare` + 1 shared shingles in both prefixes, so no earlier
    # shingle can add to their overlap.
    max_overlap = when(col("number") == spare + 1, col("from_here") + spare)
    return (
        salted_lookup_join(prefix_tokens, token_stats, ["token"], "inner")
        .withColumn("number", row_number().over(position_window))
        .withColumn("reach", F.max(max_overlap).over(doc_window))
        .withColumn("place", dense_rank().over(frequency_window))
        .filter(col("place") > spare)
        .select("leader", "doc_id", "n_shingles", "reach", "rarest")
        .distinct()
    )


def find_neighbourhoods(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return materialized DataFrames of canonical ids and neighbourhood memberships.

    `texts` must have a long `doc_id` and a binary `text` column.

    The first result has `doc_id`, `n_shingles` and `original` (the canonical id) for each input
    row. The second has one row per canonical document and neighbourhood, with `leader`, `doc_id`,
    `n_shingles`, the `rarest` token, and `reach`, an upper bound on its overlap with a similar set.
    """
    counts = _count_shingles(texts, config)
    with materialized_briefly(_compute_prefixes(texts, counts, config)) as prefixes:
        shingle_sets = materialize(_with_canonical_ids(prefixes))
        canonical_docs = (
            shingle_sets.filter(col("doc_id") == col("original"))
            .groupBy("doc_id")
            .agg(
                *(F.min(name).alias(name) for name in ("n_shingles", "spare", "rarest"))
            )
        )
        prefix_tokens = lookup_join(
            _prune_singleton_tokens(prefixes, counts),
            canonical_docs,
            ["doc_id"],
            "inner",
        )
        prefix_tokens = materialize(prefix_tokens)
    return shingle_sets.drop("spare", "rarest"), materialize(
        _assign_neighbourhood_members(prefix_tokens)
    )
