"""Benchmark contamination detection with spaced seeds, using only built-in Spark functions.

A seed is the hash of the tokens at the `#` positions of a mask, so a substitution at a `-` position
does not affect it (Burkhardt and Kärkkäinen, "Better filtering with gapped q-grams", 2003). Masks
are chosen so that every overlap has at least one matching seed, wherever its substitutions occur.
Document seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding
tokens. An item shorter than the window uses its own length as the window, with a mask to match.

A fixed-size Bloom filter drops nearly all document seeds map-side. Only hits are shuffled,
regardless of the size of the benchmark.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierlake.llm.documents import (
    VERSION_KEYS,
    select_with_version,
    join_findings,
    exclude_documents,
)
from tierlake.llm.expressions import let, tokens_of
from tierlake.operators.joins import broadcast_if_small
from tierlake.scratch import materialize

# The Bloom filter has at most 2^21 rows of two longs (32 MB) and sets three bits per seed.
BLOOM_WORD_INDEX_BITS = 21
BLOOM_BITS_PER_SEED = 3

# Maps each mask required by a benchmark to the window sizes it is used for.
MaskWindows = dict[str, list[int]]


@dataclass(frozen=True)
class SeedConfig:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self):
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"No mask survives substitutions at {uncovered}")

    def substitutions_in(self, window: int) -> int:
        """Return the substitution limit scaled to the given window size, rounded down."""
        return window * self.substitutions // self.window

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of the given window size.

        Masks with more `#` positions are preferred because they produce fewer false positives.
        """
        if window == self.window:
            return self.masks
        gap = self.substitutions_in(window)
        sizes = range(1, window + 1)
        patterns = [("#" * block + "-" * gap) * window for block in sizes]
        masks = {pattern[:span].rstrip("-") for pattern in patterns for span in sizes}
        ranked = sorted(masks, key=lambda mask: (-mask.count("#"), len(mask), mask))
        return (
            next(
                mask
                for mask in ranked
                if _find_uncovered_substitutions([mask], window, gap) is None
            ),
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: Sequence[str], window: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that would break every seed in a window, or None if none exist."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    for positions in combinations(range(window), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


def _max_lookback(masks: MaskWindows) -> int:
    """Return the maximum number of tokens by which an overlap can start before a seed it contains."""
    return max(max(windows) - len(mask) for mask, windows in masks.items())


def _token_at(offset: int) -> Column:
    return get("tokens", col("position") + offset)


def _with_seeds(tokenized: DataFrame, masks: MaskWindows) -> DataFrame:
    """Explode `tokens` into one `seed` row per `mask` index and `position` at which the mask fits."""
    seeds = [
        when(
            col("position") + len(mask) <= size("tokens"),
            xxhash64(lit(mask_index), *map(_token_at, _mask_offsets(mask))),
        )
        for mask_index, mask in enumerate(masks)
    ]
    # With an inner explode, Spark would tokenize twice in order to filter out empty arrays first.
    positions = tokenized.select(
        "*", posexplode_outer("tokens").alias("position", "token")
    )
    seeded = positions.select("*", posexplode(array(*seeds)).alias("mask", "seed"))
    return seeded.filter("seed IS NOT NULL")


def _context_tokens(config: SeedConfig, masks: MaskWindows) -> Column:
    """Return the tokens of all windows that can contain a seed, null-padded at the text boundaries."""
    return array(*map(_token_at, range(-_max_lookback(masks), config.window)))


def _apply_bloom_filter(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Return the document seeds that pass a Bloom filter built from the benchmark seeds."""
    word_index = shiftrightunsigned("seed", 64 - BLOOM_WORD_INDEX_BITS)
    bit_positions = [
        shiftright("seed", 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_BITS_PER_SEED)
    ]
    bit_flags = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    bitmask = reduce(lambda acc, flag: acc.bitwiseOR(flag), bit_flags)
    bloom_filter = benchmark_seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds.join(broadcast(bloom_filter), might_contain, "semi")


def _deduplicate_items(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    items = benchmark.select("item_id", tokens_of(col("text")).alias("tokens"))
    window = least(size("tokens"), lit(config.window))
    non_empty = items.filter(size("tokens") > 0)
    return non_empty.groupBy("tokens").agg(
        F.min("item_id").alias("item_id"), window.alias("window")
    )


def _select_masks(items: DataFrame, config: SeedConfig) -> MaskWindows:
    masks = {}
    for window in sorted({config.window, *items.agg(collect_set("window")).first()[0]}):
        for mask in config.masks_for(window):
            masks.setdefault(mask, []).append(window)
    return masks


def _build_benchmark_seeds(
    items: DataFrame, config: SeedConfig, masks: MaskWindows
) -> DataFrame:
    mask_windows = get(array(*map(lit, masks.values())), col("mask"))
    seeds = _with_seeds(items, masks).filter(
        array_contains(mask_windows, col("window"))
    )
    substitution_limits = lit(
        [config.substitutions_in(window) for window in range(config.window + 1)]
    )
    return seeds.select(
        "seed",
        "item_id",
        _context_tokens(config, masks).alias("item_context"),
        "window",
        get(substitution_limits, col("window")).alias("substitutions"),
    )


def _verified_overlap_starts(lookback: int) -> Column:
    """Return the document positions at which a verified overlap starts around a seed hit."""

    def find_starts(mismatches: Column) -> Column:
        def is_overlap(shift: Column) -> Column:
            window = F.slice(mismatches, shift + 1, col("window"))
            return aggregate(window, lit(0), lambda acc, x: acc + x) <= col(
                "substitutions"
            )

        shifts = F.filter(lit(list(range(lookback + 1))), is_overlap)
        return transform(shifts, lambda shift: col("position") - lookback + shift)

    return let(
        zip_with("context", "item_context", lambda a, b: (a != b).cast("int")),
        find_starts,
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    """Return one row per document version and item, spanning the first to last overlapping token."""
    items = _deduplicate_items(benchmark, config)
    masks = _select_masks(items, config)
    benchmark_seeds = materialize(_build_benchmark_seeds(items, config, masks))
    doc_seeds = _with_seeds(
        select_with_version(docs, tokens_of(col("text")).alias("tokens")), masks
    )
    return (
        _apply_bloom_filter(doc_seeds, benchmark_seeds)
        .select(
            *VERSION_KEYS,
            "position",
            "seed",
            _context_tokens(config, masks).alias("context"),
        )
        .join(broadcast_if_small(benchmark_seeds), "seed")
        .withColumn("starts", _verified_overlap_starts(_max_lookback(masks)))
        .filter(size("starts") > 0)
        .groupBy(*VERSION_KEYS, "item_id")
        .agg(
            F.min(array_min("starts")).alias("start"),
            F.max(array_max("starts") + col("window")).alias("end"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each document's `doc_id` and its `overlaps` with a benchmark of `item_id` and `text`.

    Each entry holds an `item_id` and the document token range (`start`, exclusive `end`) from the
    first overlap with that item to the last. Case and punctuation are ignored. An item shorter than
    the window must match over its full length, with at most the same substitution rate: by default
    one substitution for 7 to 12 tokens and none for fewer. Every item with at least one token is
    searched, so a single-word item overlaps every text containing that word. Items with identical
    tokens are deduplicated and reported under their smallest id.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have no overlaps, texts are never truncated, other columns are ignored, and either
    DataFrame may be empty.
    """
    entries = sort_array(collect_list(struct("item_id", "start", "end")))
    findings = (
        _find_overlaps(docs, benchmark, config)
        .groupBy(*VERSION_KEYS)
        .agg(entries.alias("overlaps"))
    )
    overlaps = coalesce("overlaps", array()).alias("overlaps")
    return join_findings(docs, findings).select("doc_id", overlaps)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop documents for which `find_contamination` reports an overlap, preserving all columns."""
    return exclude_documents(
        docs, _find_overlaps(docs, benchmark, config).select(*VERSION_KEYS).distinct()
    )
