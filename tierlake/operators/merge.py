"""Upsert operators that take target and source DataFrames and return the updated target.

Keys are matched by equality. A null key never matches unless `null_safe` is set, and unmatched
target rows are always retained.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierlake.operators.joins import lookup_join, anti_join
from tierlake.operators.ranking import EXPANSION_STEP, explode_range
from tierlake.operators.sieve import sparse_lookup_join
from tierlake.scratch import materialize_with_metrics


class SchemaMismatchError(ValueError):
    """The source and target of a merge have different column names or types."""


class AmbiguousMergeError(ValueError):
    """Multiple source rows match the same target key. `conflicts` lists those keys."""

    def __init__(self, conflicts: DataFrame):
        super().__init__("Several source rows match one stored key")
        self.conflicts = conflicts


@dataclass(frozen=True)
class MergeResult:
    """The result of `merge_rows`.

    Attributes:
        rows: The merged table.
        has_conflicts: Whether multiple source rows matched the same target key.
        conflicts: The conflicting keys, with their `source_rows` and `target_rows` counts.
        refused: The source rows with conflicting keys, none of which were applied.
    """

    rows: DataFrame
    has_conflicts: bool
    conflicts: DataFrame
    refused: DataFrame

    def rows_or_raise(self) -> DataFrame:
        if self.has_conflicts:
            raise AmbiguousMergeError(self.conflicts)
        return self.rows


def require_same_columns(target: StructType, source: StructType) -> None:
    """Raise `SchemaMismatchError` unless column names and types match, ignoring order."""
    target_fields, source_fields = (
        {field.simpleString() for field in schema} for schema in (target, source)
    )
    if target_fields != source_fields:
        raise SchemaMismatchError(
            f"The source lacks {sorted(target_fields - source_fields)} and adds {sorted(source_fields - target_fields)}"
        )


def add_missing_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add the source-only columns to the target, filled with nulls."""
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in source.schema
        if field.name not in target.columns
    }
    evolved_df = target.withColumns(missing_columns)
    require_same_columns(evolved_df.schema, source.schema)
    return evolved_df.select(*source.columns)


def _count_key_matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool
) -> DataFrame:
    """Count the `target_rows` and matching `source_rows` for each target key."""
    source_keys = source.select(*keys, lit(True).alias("_offered"))
    for key in () if null_safe else keys:
        source_keys = source_keys.filter(col(key).isNotNull())
    all_keys = source_keys.unionByName(
        target.select(*keys, lit(False).alias("_offered"))
    )
    key_counts = all_keys.groupBy(*keys).agg(
        count_if("_offered").alias("source_rows"),
        count_if(~col("_offered")).alias("target_rows"),
    )
    return key_counts.filter(col("target_rows") > 0)


def _is_mostly_replaced(is_replaced: Column) -> Column:
    """Build an aggregate over `_count_key_matches` that is true if most target rows are replaced."""
    return F.sum(when(is_replaced, 1).otherwise(-1) * col("target_rows")) > 0


def replace_by_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Delete all target rows whose key occurs in the source, then insert the source rows.

    Keys are matched eagerly, using only the key columns. Only the smaller of the replaced and
    retained sets of target rows is then shuffled.
    """
    require_same_columns(target.schema, source.schema)
    is_replaced = col("source_rows") > 0
    retained_key = when(~is_replaced, struct(*keys)).alias("staying")
    counts_query = _count_key_matches(target, source, keys, null_safe).select(
        retained_key, "target_rows"
    )
    key_counts, metrics = materialize_with_metrics(
        counts_query, mostly=_is_mostly_replaced(isnull("staying"))
    )
    if metrics["mostly"]:
        retained_keys_df = key_counts.filter(isnotnull("staying")).select("staying.*")
        retained_df = sparse_lookup_join(
            target, retained_keys_df, keys, "left_semi", null_safe=True
        )
    else:
        retained_df = sparse_lookup_join(
            target, source.select(*keys).distinct(), keys, "left_anti", null_safe
        )
    return retained_df.unionByName(source)


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> MergeResult:
    """Upsert with SQL `MERGE` semantics, allowing duplicate keys on either side.

    Every target row matched by exactly one source row is updated with that row's values. All
    unmatched source rows are inserted. A key matched by multiple source rows is left unchanged and
    reported as a conflict.

    Matches are counted using only the key columns. One pass then removes the replaced keys from the
    target and another tags the source with its counts, which avoids join fan-out.
    """
    require_same_columns(target.schema, source.schema)
    source_count = col("source_rows")
    is_matched = source_count > 0
    is_replaced = source_count == 1
    is_ambiguous = source_count > 1
    key_counts, metrics = materialize_with_metrics(
        _count_key_matches(target, source, keys, null_safe),
        mostly=_is_mostly_replaced(is_replaced),
        conflicts=count_if(is_ambiguous),
        most_copies=coalesce(F.max(when(is_matched, col("target_rows"))), lit(1)),
    )
    duplicate_keys = key_counts.filter(
        is_matched & (greatest("source_rows", "target_rows") > 1)
    )
    copy_count = when(is_ambiguous, 0).otherwise(col("target_rows")).alias("_copies")
    tagged_df = sparse_lookup_join(
        source, duplicate_keys.select(*keys, copy_count), keys, null_safe=null_safe
    )
    tagged_df = tagged_df.fillna({"_copies": 1})
    # Distributing the explode costs a shuffle, which only pays off for heavily duplicated target keys.
    if metrics["most_copies"] > EXPANSION_STEP:
        accepted_df = explode_range(tagged_df, "_copies", "_copy")
    else:
        copy_array = array_repeat(lit(1), col("_copies").cast("int"))
        accepted_df = tagged_df.withColumn("_copy", explode(copy_array))
    key_filter, how = (
        (~is_replaced, "left_semi") if metrics["mostly"] else (is_replaced, "left_anti")
    )
    retained_df = sparse_lookup_join(
        target, key_counts.filter(key_filter).select(*keys), keys, how, null_safe=True
    )
    return MergeResult(
        retained_df.unionByName(accepted_df.select(*source.columns)),
        bool(metrics["conflicts"]),
        key_counts.filter(is_ambiguous),
        tagged_df.filter(col("_copies") == 0).drop("_copies"),
    )


def upsert_by_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows from `merge_rows`, raising `AmbiguousMergeError` on conflicting keys."""
    return merge_rows(target, source, keys, null_safe).rows_or_raise()


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Run `upsert_by_keys` with a single key column."""
    return upsert_by_keys(target, source, [key], null_safe)


def upsert_changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    previous_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert a source with unique keys, skipping updates where `compare_columns` are unchanged.

    Adds a `previous` struct of the keys and `previous_columns`. It holds the old values for updated
    rows and the current values for inserted rows, and is null for all other rows.
    """
    require_same_columns(target.schema, source.schema)
    updates_df = source.select(*keys, struct(*target.columns).alias("_offer"))
    has_changed = struct(*compare_columns) != struct(
        *(f"_offer.{name}" for name in compare_columns)
    )
    needs_update = col("_offer").isNotNull() & has_changed
    previous = struct(*keys, *previous_columns)
    updated_df = lookup_join(target, updates_df, keys).select(
        when(needs_update, col("_offer"))
        .otherwise(struct(*target.columns))
        .alias("_row"),
        when(needs_update, previous).alias("previous"),
    )
    # A full outer join would also find the new keys, but AQE cannot split its skewed partitions.
    inserted_df = anti_join(source, target, keys).withColumn("previous", previous)
    return updated_df.select("_row.*", "previous").unionByName(inserted_df)


def filter_new_or_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the source rows that have a new key or are later in `order` than their target row.

    The target must have one row per key. Adds a `previous` struct with the `order` and
    `previous_columns` values of the superseded row, or null for a new key. The source should have
    few rows per key: skew is not handled, so that an input already grouped by the keys is not
    shuffled again.
    """
    existing_df = target.select(
        *keys, struct(*order, *previous_columns).alias("previous")
    )
    is_newer = struct(*order) > struct(*(f"previous.{name}" for name in order))
    joined_df = source.join(existing_df, list(keys), "left").select(
        *source.columns, "previous"
    )
    return joined_df.filter(col("previous").isNull() | is_newer)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the inputs, with `change` and `row_count`.

    `change` is `added` or `removed`, so an update appears as one of each. The comparison is
    null-safe and needs no key, which suits tables with duplicate keys.
    """
    require_same_columns(before.schema, after.schema)
    signed_df = before.withColumn("_gain", lit(-1)).unionByName(
        after.withColumn("_gain", lit(1))
    )
    count_delta = F.sum("_gain")
    change_type = when(count_delta > 0, "added").otherwise("removed")
    return (
        signed_df.groupBy(*before.columns)
        .agg(change_type.alias("change"), F.abs(count_delta).alias("row_count"))
        .filter(col("row_count") > 0)
    )
