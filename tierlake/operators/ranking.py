"""Skew-resistant top-N, row numbering and row expansion that avoid one task per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tierlake.functions.text import ColumnOrName, as_column
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.scratch import materialize, materialize_with_metrics

# Maximum number of rows that one input row is exploded into within a single task.
EXPANSION_STEP = 10_000

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33

# Maximum number of runs of equal values that `add_row_numbers_low_cardinality` passes to a window.
MAX_RUNS = 200_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark optimizes this pattern into a window group limit: each task emits at most `limit` rows per
    group before the shuffle, so a skewed group is never collected in full by one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def latest_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key."""
    return top_n_per_group(df, keys, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical.

    Only the key is compared, which on wide rows is faster than `distinct` or `dropDuplicates`.
    """
    return latest_by_key(df, keys, keys)


def explode_range(df: DataFrame, last: ColumnOrName, name: str) -> DataFrame:
    """Repeat each row with `name` running from 1 to `last`, dropping rows where `last` is below 1.

    Long ranges are split into chunks, which are repartitioned before they are exploded.
    """
    chunk_starts = sequence(
        lit(1).cast("long"), "_last", lit(EXPANSION_STEP).cast("long")
    )
    chunk_end = least("_last", col("_start") + (EXPANSION_STEP - 1))
    return (
        df.withColumn("_last", as_column(last).cast("long"))
        .filter(col("_last") >= 1)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df))
        .withColumn(name, explode(sequence("_start", chunk_end)))
        .drop("_start", "_last")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for steps that greatly expand their input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tie_breaker(df: DataFrame) -> Column:
    """Build a salt that spreads rows with equal sort keys, even duplicates, over range partitions.

    It does not depend on the row order within a task, so it is deterministic across retries.
    """
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return xxhash64(spark_partition_id(), *hashable_columns)


def add_row_numbers_from_offsets(
    df: DataFrame, within: Sequence[str], part: Column, index: Column, name: str
) -> DataFrame:
    """Number each group's rows from 1, given consecutive `index` values within each `part`.

    The window runs only over per-part row counts; each row then adds its part's offset to its index.
    """
    indexed_df = df.withColumns({"_part": part, "_index": index})
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    offsets_df = materialize(
        indexed_df.groupBy(*within, "_part")
        .agg(count("*").alias("_rows"), F.min("_index").alias("_first"))
        .select(
            *within, "_part", (preceding_count - col("_first") + 1).alias("_offset")
        )
    )
    return lookup_join(
        indexed_df, broadcast_if_small(offsets_df), [*within, "_part"], null_safe=True
    ).select(*df.columns, (col("_index") + col("_offset")).alias(name))


def range_partition_and_sort(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows into range partitions of similar size, regardless of skew.

    Adds `_stretch`, the partition id, and `_place`, a consecutive index within the partition. The
    range boundaries are sampled, so the result is materialized to keep it the same for all readers.
    """
    sorted_df = materialize(
        df.withColumn("_tie", tie_breaker(df))
        .repartitionByRange(*order, "_tie")
        .sortWithinPartitions(*order)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    return sorted_df.withColumn("_stretch", shiftright("_place", _ROW_BITS))


def add_row_numbers(
    df: DataFrame, within: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a `row_number` for groups of any size, range-partitioning each group across tasks."""
    sorted_df = range_partition_and_sort(df, [*within, *order])
    numbered_df = add_row_numbers_from_offsets(
        sorted_df, within, col("_stretch"), col("_place"), name
    )
    return numbered_df.drop("_stretch", "_place")


def add_row_numbers_low_cardinality(
    df: DataFrame, within: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Like `add_row_numbers`, but avoid shuffling the rows if the columns have low cardinality.

    Each partition is sorted locally into runs of equal values, and only the runs are ordered
    globally. Falls back to `add_row_numbers` if the estimated run count exceeds `MAX_RUNS`.
    """
    sort_columns = [*within, *order]
    row_id = monotonically_increasing_id()
    partition_id = shiftright("_place", _ROW_BITS).alias("_stretch")
    sorted_df, metrics = materialize_with_metrics(
        df.sortWithinPartitions(*sort_columns).withColumn("_place", row_id),
        runs=approx_count_distinct(xxhash64(*sort_columns, partition_id)),
    )
    if metrics["runs"] > MAX_RUNS:
        return add_row_numbers(sorted_df.drop("_place"), within, order, name)
    run_key = struct(*order, partition_id)
    return add_row_numbers_from_offsets(
        sorted_df, within, run_key, col("_place"), name
    ).drop("_place")


def add_row_numbers_in_file_order(
    df: DataFrame, within: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1 in Parquet file order, without sorting them.

    `df` must be read directly from files that each contain a single group.
    """
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return add_row_numbers_from_offsets(df, within, file_path, row_index, name)
