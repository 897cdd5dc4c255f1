"""Compaction and clustering jobs that rewrite a table's files without changing its data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.layout import ClusteredLayout, pack_files, zorder_layout
from tierlake.operators.ranking import add_row_numbers_in_file_order
from tierlake.sources.tables import Table, write_table


def compact_files(spark: SparkSession, path: str, rows_per_file: int) -> Table:
    """Compact each partition into as few files as possible, with at most `rows_per_file` rows each.

    Row positions are derived from the row counts of preceding files, so only one shuffle of the
    data is needed and large partitions are written by multiple tasks.
    """
    table = Table.open(spark, path)
    numbered_df = add_row_numbers_in_file_order(
        table.read(with_metadata=True), table.partition_by, "_position"
    )
    packed_df = pack_files(
        numbered_df.drop("_metadata"), table.partition_by, "_position", rows_per_file
    )
    return table.replace(
        packed_df, table.partition_by, rebalance=False, rows_per_file=rows_per_file
    )


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    rows_per_file: int,
) -> Table:
    """Overwrite the table at `path`, sorting each partition within and across compacted files."""
    layout = ClusteredLayout(order_by, rows_per_file)
    return Table.open(df.sparkSession, path).replace(df, partition_by, layout=layout)


def write_zordered(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    n_files: int,
    split_ties: bool = True,
) -> Table:
    """Write `df` to `path` as an unpartitioned table of at most `n_files` Z-ordered files."""
    return write_table(zorder_layout(df, columns, n_files, split_ties), path)
