"""An exact edit-distance similarity join that uses blocking to avoid all-pairs comparison.

If two strings are at most k edits apart and one is split into k + 1 segments, the other contains
one of those segments unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join",
2011). Strings are therefore compared only within blocks that share a segment. Blocks skewed by a
common phrase are split recursively on the remaining characters until every block is small.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tierlake.operators.counting import bit_mask
from tierlake.operators.joins import lookup_join
from tierlake.scratch import materialize, materialize_with_count

# A block is compared pairwise if its index or probe side has at most this many strings.
SMALL_BLOCK_SIZE = 64


def _split_blocks_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one block per candidate segment, removing that segment from `rest`.

    An entry is a `text` in a `block`, where `rest` is the substring still to be matched and `size`
    is the length of that substring on the index side. The index side takes each segment at a fixed
    position, while the probe side tries every shift that is possible within `max_edits`.
    """
    segment = col("segment")
    size = col("size")
    remainder = col("rest")
    length_diff = length(remainder) - size
    remaining_edits = max_edits - segment
    shifts = sequence(
        greatest(-segment, length_diff - remaining_edits),
        least(segment, length_diff + remaining_edits),
    )

    def segment_boundary(segment_index: Column) -> Column:
        return floor(segment_index * size / (max_edits + 1)).cast("int") + col("shift")

    start, end = col("start"), col("end")
    return (
        entries.withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(when(col("indexed"), lit([0])).otherwise(shifts)))
        .withColumns(
            {"start": segment_boundary(segment), "end": segment_boundary(segment + 1)}
        )
        .filter((start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", size, segment, remainder.substr(start + 1, end - start)
                ),
                "rest": concat(F.left(remainder, start), substr(remainder, end + 1)),
                "size": size - (end - start),
            }
        )
        .select(*entries.columns)
    )


def _common_prefix_length(texts: Column) -> Column:
    """Compute a group's longest common prefix length by comparing its min and max strings."""
    min_chars = split(F.min(texts), "")
    max_chars = split(F.max(texts), "")
    char_matches = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which leaves edit distances unchanged."""
    remainder = col("rest")
    prefix_length = col("head")
    suffix_length = col("tail")
    min_length = F.min(length(remainder))
    prefix_agg = least(_common_prefix_length(remainder), min_length)
    suffix_agg = least(
        _common_prefix_length(reverse(remainder)), min_length - prefix_agg
    )
    affix_lengths = entries.groupBy("block").agg(
        prefix_agg.alias("head"), suffix_agg.alias("tail")
    )
    stripped_columns = {
        "rest": remainder.substr(
            prefix_length + 1, length(remainder) - prefix_length - suffix_length
        ),
        "size": col("size") - prefix_length - suffix_length,
    }
    return (
        lookup_join(entries, affix_lengths, ["block"])
        .withColumns(stripped_columns)
        .select(*entries.columns)
    )


def _char_parity_bitmap(column: str) -> Column:
    """Build a 64-bit bitmap of the characters that occur an odd number of times in a string.

    One edit flips at most two bits, which prunes most pairs without comparing the strings.
    """
    zero = lit(0).cast("long")
    bitmap = aggregate(
        split(column, ""), zero, lambda acc, c: acc.bitwiseXOR(bit_mask(F.ascii(c)))
    )
    return coalesce(bitmap, zero)


def _verify_candidate_pairs(
    entries: DataFrame, max_edits: int, within: Sequence[str], one_set: bool
) -> DataFrame:
    """Return the pairs of strings that share a block and are within `max_edits` of each other."""
    probe_item = col("item")
    index_item = col("other")
    index_df = (
        entries.filter("indexed").select("block", "item").toDF("other_block", "other")
    )
    # Put the block hash first: a sort-merge join sorts fastest on a high-cardinality numeric key.
    join_condition = [
        col("block") == col("other_block"),
        *(probe_item[c] == index_item[c] for c in within),
    ]
    pairs = entries.filter(~col("indexed")).join(index_df, join_condition)
    pairs = pairs.filter(
        bit_count(probe_item["letters"].bitwiseXOR(index_item["letters"]))
        <= 2 * max_edits
    )
    text = probe_item["text"]
    other_text = index_item["text"]
    if one_set:
        pairs = pairs.filter((length(text) > length(other_text)) | (text > other_text))
    distance = levenshtein(text, other_text, max_edits).alias("edit_distance")
    matches = pairs.select("item.*", other_text.alias("other_text"), distance)
    return matches.filter(col("edit_distance") >= 0).drop("letters").distinct()


def find_similar_texts(
    left: DataFrame,
    right: DataFrame | None,
    max_edits: int,
    within: Sequence[str] = (),
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Find all pairs of `text` values from `left` and `right` at most `max_edits` edits apart.

    Only rows with equal `within` columns are paired. If `right` is None, `left` is self-joined and
    each matching pair of distinct strings is returned once. The result has the `within` columns,
    `text`, `other_text` and `edit_distance`, measured in code points.
    """

    def build_entries(
        df: DataFrame, is_indexed: bool, length_diffs: range
    ) -> DataFrame:
        sizes = array(*(length("rest") - length_diff for length_diff in length_diffs))
        entries = df.select(
            struct(*within, "text", _char_parity_bitmap("text").alias("letters")).alias(
                "item"
            ),
            lit(is_indexed).alias("indexed"),
            xxhash64(lit(0), *within).alias("block"),
            col("text").alias("rest"),
        )
        return entries.withColumn("size", explode(sizes)).filter(col("size") >= 0)

    # In a self-join, only the longer string of a pair needs to probe for the shorter one.
    length_diffs = range(0 if right is None else -max_edits, max_edits + 1)
    entries = build_entries(left, False, length_diffs).union(
        build_entries(left if right is None else right, True, range(1))
    )
    small_block_dfs = []
    while True:
        entries = _split_blocks_by_segment(entries, max_edits)
        smaller_side_count = least(count_if("indexed"), count_if(~col("indexed")))
        block_sizes = (
            entries.filter(col("size") > max_edits)
            .groupBy("block")
            .agg(smaller_side_count.alias("side"))
        )
        large_blocks, num_large_blocks = materialize_with_count(
            block_sizes.filter(col("side") > small_block)
        )
        if not num_large_blocks:
            break
        small_block_dfs.append(entries.join(large_blocks, "block", "left_anti"))
        large_block_entries = materialize(
            entries.join(large_blocks, "block", "left_semi").distinct()
        )
        entries = materialize(_strip_common_affixes(large_block_entries))

    entries = reduce(DataFrame.unionByName, small_block_dfs, entries)
    return _verify_candidate_pairs(entries, max_edits, within, one_set=right is None)
