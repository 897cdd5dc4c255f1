"""Skew-tolerant equi-joins against a lookup table with one row per join key.

Spark broadcasts the lookup side if it is under the broadcast threshold or hinted by
`broadcast_if_small`, and shuffles it otherwise. In a shuffle join, adaptive query execution splits
skewed partitions only if both sides come directly from an exchange, which is not the case for a
side just grouped by the join key. Joining with `<=>` hashes on different expressions from the
aggregation, so the lookup side gets its own exchange and skew handling always applies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

# Size limit for the data this library broadcasts to executors, measured as serialized JSON.
BROADCAST_BYTES = 32 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast.

    This scans `df`, so use it on materialized, usually small data such as settings or exceptions.
    """
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (df.agg(size_bytes).first()[0] or 0) < BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is under the size limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def _join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
):
    if not null_safe:
        for key in keys:
            lookup_df = lookup_df.filter(col(key).isNotNull())
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which must have one row per key."""
    return _join_on_keys(df, lookup_df, keys, how, null_safe)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key has a match in `other`."""
    return _join_on_keys(
        df, other.select(*keys).distinct(), keys, "left_semi", null_safe
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key has no match in `other`."""
    return _join_on_keys(
        df, other.select(*keys).distinct(), keys, "left_anti", null_safe
    )
