"""Upserts into stored tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from tierlake.operators.joins import semi_join
from tierlake.operators.layout import Layout
from tierlake.operators.merge import merge_rows, replace_by_keys
from tierlake.scratch import materialize
from tierlake.sources.tables import Audit, CommitMetadata, Table

OnConflict = Literal["set_aside", "fail"]


def create_or_upsert(
    source_df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    null_safe: bool = False,
    on_conflict: OnConflict = "fail",
    marks: CommitMetadata | None = None,
    audit: Audit | None = None,
    layout: Layout | None = None,
) -> Table:
    """Create a table from `source_df`, or upsert into the one at `path` using `merge_rows`.

    If several source rows match one target key, `on_conflict="fail"` raises `AmbiguousMergeError`
    before anything is written; `"set_aside"` appends them to the `refused` side table and merges
    the rest. The whole table is rewritten using `layout`, which suits a full-snapshot source.
    """
    table = Table.open(source_df.sparkSession, path)
    if not table.exists or table.has(marks):
        return table.replace(source_df, partition_by, marks, audit, layout=layout)
    merge_result = merge_rows(table.read(), materialize(source_df), keys, null_safe)
    merged_df = (
        merge_result.rows
        if on_conflict == "set_aside"
        else merge_result.rows_or_raise()
    )
    if merge_result.has_conflicts:
        table.side("refused").append(merge_result.refused, marks)
    return table.replace(merged_df, table.partition_by, marks, audit, layout=layout)


def upsert_affected_partitions(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    marks: CommitMetadata | None = None,
    layout: Layout | None = None,
    replaced_df: DataFrame | None = None,
) -> Table:
    """Upsert a small set of changes, rewriting only the affected partitions.

    A row may move between partitions. Unless `replaced_df` provides the partition columns of the
    rows being replaced, the key columns of the whole table are scanned to find them. `changes_df`
    should be materialized.
    """
    if not table.partition_by:
        merged_df = replace_by_keys(table.read(), changes_df, keys)
        return table.replace(merged_df, marks=marks, layout=layout)
    if replaced_df is None:
        replaced_df = semi_join(table.read(), changes_df, keys)
    partition_dfs = [df.select(*table.partition_by) for df in (replaced_df, changes_df)]
    if not (
        affected_partitions := table.partitions_of(DataFrame.union(*partition_dfs))
    ):
        return table
    merged_df = replace_by_keys(
        table.read_partitions(affected_partitions), changes_df, keys
    )
    return table.replace_partitions(merged_df, affected_partitions, marks, layout)
