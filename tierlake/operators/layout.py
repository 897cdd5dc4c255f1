"""Data layouts that avoid small files and improve data skipping."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    expr,
    from_json,
    get,
    getbit,
    lit,
    shiftleft,
    to_json,
    when,
)

from tierlake.operators.ranking import add_row_numbers_low_cardinality, tie_breaker
from tierlake.scratch import materialize

# Extra bits of bucket resolution per column, beyond what the file count needs, to balance files.
_SPARE_BITS = 4
_SAMPLES_PER_BOUNDARY = 64
_MAX_BITS = 12


def pack_files(
    df: DataFrame, partition_by: Sequence[str], row_number_col: str, rows_per_file: int
) -> DataFrame:
    """Group each partition's rows into chunks of `rows_per_file` by the 1-based `row_number_col`.

    A writer with the same per-file row limit then splits files exactly at chunk boundaries. Every
    chunk is full except the last of each partition, which sorts last in whichever task receives it.
    """
    file_index = expr(f"(`{row_number_col}` - 1) div {rows_per_file:d}")
    return (
        df.repartition(*partition_by, file_index)
        .sortWithinPartitions(*partition_by, row_number_col)
        .drop(row_number_col)
    )


def _quantile_boundaries(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> dict[str, Column]:
    """Estimate an array of quantile bucket boundaries for each column from a fixed-size sample."""
    sample_size = n_buckets * _SAMPLES_PER_BOUNDARY
    sample_df = df.select(*columns).sample(
        fraction=sample_size / max(df.count(), sample_size), seed=0
    )
    sorted_samples = sample_df.agg(
        *(to_json(array_sort(collect_list(c))) for c in columns)
    ).first()
    boundaries = {}
    for name, values_json in zip(columns, sorted_samples):
        values = json.loads(values_json)
        quantiles = [
            values[len(values) * i // n_buckets] for i in range(1, n_buckets) if values
        ]
        data_type = df.schema[name].dataType.simpleString()
        boundaries[name] = from_json(lit(json.dumps(quantiles)), f"array<{data_type}>")
    return boundaries


def _bucket_index(value: Column, boundaries: Column, n_bits: int) -> Column:
    """Count the boundaries below the value using binary search; return 0 for null."""
    step_sizes = array(*(lit(1 << bit) for bit in reversed(range(n_bits))))
    return aggregate(
        step_sizes,
        lit(0),
        lambda low, step: when(
            get(boundaries, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def zorder_layout(
    df: DataFrame, columns: Sequence[str], n_files: int, split_ties: bool = True
) -> DataFrame:
    """Z-order the rows by `columns` into at most `n_files` partitions of similar size.

    Each column is mapped to its quantile bucket before the bits are interleaved, which supports
    strings as well as numbers and is robust to outliers. With `split_ties`, rows that are equal in
    all the columns may span several partitions, so a skewed value does not produce one huge file.
    """
    n_columns = len(columns)
    min_bits = -(-(n_files - 1).bit_length() // n_columns)
    n_bits = min(min_bits + _SPARE_BITS, _MAX_BITS, 62 // n_columns)
    boundaries = _quantile_boundaries(df, columns, 1 << n_bits)
    buckets = {
        f"_bucket{i}": _bucket_index(col(c), boundaries[c], n_bits)
        for i, c in enumerate(columns)
    }
    z_value = sum(
        shiftleft(getbit(bucket, lit(bit)).cast("long"), bit * n_columns + offset)
        for offset, bucket in enumerate(reversed(buckets))
        for bit in range(n_bits)
    )
    sort_cols = ["_z", *columns]
    bucketed_df = df.withColumns(
        {**buckets, "_tie": tie_breaker(df) if split_ties else lit(0)}
    )
    return (
        bucketed_df.select(*df.columns, z_value.alias("_z"), "_tie")
        .repartitionByRange(n_files, *sort_cols, "_tie")
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns)
    )


@dataclass(frozen=True)
class ClusteredLayout:
    """Table layout that sorts each partition by `order_by`, within and across full-size files."""

    order_by: Sequence[str]
    rows_per_file: int

    def arrange(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        numbered_df = add_row_numbers_low_cardinality(
            df, partition_by, self.order_by, "_position"
        )
        return pack_files(numbered_df, partition_by, "_position", self.rows_per_file)


@dataclass(frozen=True)
class ZOrderLayout:
    """Table layout of at most `n_files` Z-ordered files; rows with equal `columns` share a file."""

    columns: Sequence[str]
    n_files: int
    rows_per_file = None

    def arrange(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return zorder_layout(
            materialize(df), self.columns, self.n_files, split_ties=False
        )


Layout = ClusteredLayout | ZOrderLayout
