"""Grouped counts, computed in full or updated incrementally from group transitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    when,
)


def count_by(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of `value_col` per group. Null is a valid grouping key."""
    return df.groupBy(*group_cols).agg(count(value_col).alias(output_col))


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the value's low six bits."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def count_where(
    df: DataFrame,
    conditions: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    once_per: str | None = None,
) -> DataFrame:
    """Count the rows that satisfy each named condition, per group.

    Rows with the same value in the integer column `once_per` are duplicates and count once. To
    avoid shuffling individual rows, each sets one bit in a bitmap covering 64 consecutive ids, and
    the set bits are counted. For sequential ids, this reduces the data 64-fold on the map side.
    """
    if once_per is None:
        return df.groupBy(*group_cols).agg(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )
    row_id = col(once_per).cast("long")
    mask = bit_mask(row_id)
    bitmaps = df.groupBy(*group_cols, shiftright(row_id, 6)).agg(
        *(
            bit_or(when(cond, mask).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )
    return bitmaps.groupBy(*group_cols).agg(
        *(F.sum(bit_count(name)).alias(name) for name in conditions)
    )


def count_group_transitions(
    df: DataFrame, group_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that entered and left each group, as `entered_count` and `left_count`.

    Each row has its current group columns and a `previous` struct with their prior values, which is
    null for new rows. Rows whose group is unchanged are ignored.
    """
    current_group = struct(*group_cols)
    previous_group = struct(*(f"previous.{name}" for name in group_cols))
    has_previous = col("previous").isNotNull()
    transitions = array(
        struct(current_group.alias("group"), lit(True).alias("entered")),
        when(
            has_previous,
            struct(previous_group.alias("group"), lit(False).alias("entered")),
        ),
    )
    return (
        df.filter(~has_previous | (current_group != previous_group))
        .select(*per, inline(transitions))
        .filter(col("entered").isNotNull())
        .select(*per, "group.*", "entered")
        .groupBy(*per, *group_cols)
        .agg(
            count_if("entered").alias("entered_count"),
            count_if(~col("entered")).alias("left_count"),
        )
    )


def apply_count_deltas(
    counts: DataFrame | None,
    transitions: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Apply the output of `count_group_transitions` to existing counts and drop empty groups."""
    deltas = transitions.select(
        *group_cols, (col("entered_count") - col("left_count")).alias(count_col)
    )
    if counts is not None:
        deltas = counts.unionByName(deltas)
    return (
        deltas.groupBy(*group_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(col(count_col) > 0)
    )
