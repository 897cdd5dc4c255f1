"""Salted joins for attaching group aggregates back to their rows when the keys are skewed.

The aggregation also counts the rows in each group. A group that is too large for one task is spread
across as many salts as it needs, and its aggregate row is replicated once per salt. Adaptive query
execution measures compressed bytes, so it would detect skew from duplicate rows much later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierlake.operators.joins import lookup_join
from tierlake.scratch import materialize_with_metrics

ROWS_PER_SALT = 1 << 20

# Each salt has capacity for at least 1 / MAX_HOT_GROUPS of all rows, so fewer than this many groups
# have multiple salts. Only their keys, which are hashes or ids, need to be broadcast.
MAX_HOT_GROUPS = 1 << 18


def group_size() -> Column:
    """Return the row count aggregate that `add_salt_counts` requires in its input."""
    return count("*").alias("group_size")


def add_salt_counts(groups: DataFrame) -> DataFrame:
    """Materialize the groups and replace `group_size` with the number of `salts` each needs."""
    materialized, metrics = materialize_with_metrics(groups, total=F.sum("group_size"))
    rows_per_salt = max(ROWS_PER_SALT, (metrics["total"] or 0) // MAX_HOT_GROUPS + 1)
    return materialized.withColumn(
        "salts", ceil(col("group_size") / rows_per_salt)
    ).drop("group_size")


def deal(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Assign each row one of its group's salts by hashing the row, so retries are deterministic."""
    hot_keys = broadcast(groups.filter(col("salts") > 1).select(*keys, "salts"))
    salt = pmod(xxhash64(*df.columns), coalesce("salts", lit(1)))
    return (
        lookup_join(df, hot_keys, keys, null_safe=null_safe)
        .withColumn("salt", salt)
        .drop("salts")
    )


def salted_lookup_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Run `lookup_join` with hot keys salted. `groups` must come from `add_salt_counts`."""
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    replicated_groups = groups.withColumn("salt", exploded_salts).drop("salts")
    salted_df = deal(df, groups, keys, null_safe)
    return lookup_join(
        salted_df, replicated_groups, [*keys, "salt"], how, null_safe
    ).drop("salt")
