"""Reports on the distribution of a table's rows across files, computed from the data files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    split,
    struct,
)

from tierlake.sources.tables import Table


def _with_file_position(table: Table) -> DataFrame:
    """Read the table with each row's file path (`file`) and 0-based row index (`file_row`)."""
    return table.read(with_metadata=True).withColumns(
        {"file": col("_metadata.file_path"), "file_row": col("_metadata.row_index")}
    )


def files_per_partition(table: Table, column: str) -> DataFrame:
    """Count each partition's rows, non-null `column` values, files and rows in its largest file."""
    file_stats = (
        _with_file_position(table)
        .groupBy(*table.partition_by, "file")
        .agg(count("*").alias("rows"), count(column).alias("counted"))
    )
    return file_stats.groupBy(*table.partition_by).agg(
        F.sum("rows").alias("row_count"),
        F.sum("counted").alias(f"{column}_count"),
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )


def value_position_ranges(table: Table, column: str) -> DataFrame:
    """Return the row count, position range and file count per partition and `column` value.

    Positions are 1-based and run across a partition's files, ordered by their min and max values.
    """
    partition_cols = list(table.partition_by)
    ranges_per_file = (
        _with_file_position(table)
        .groupBy(*partition_cols, "file", column)
        .agg(
            count("*").alias("rows"),
            F.min("file_row").alias("first"),
            F.max("file_row").alias("last"),
        )
    )
    preceding_files_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("lowest", "highest", "file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = (
        ranges_per_file.groupBy(*partition_cols, "file")
        .agg(
            F.sum("rows").alias("rows"),
            F.min(struct(column)).alias("lowest"),
            F.max(struct(column)).alias("highest"),
        )
        .select(
            "file",
            coalesce(F.sum("rows").over(preceding_files_window) + 1, lit(1)).alias(
                "start"
            ),
        )
    )
    return (
        ranges_per_file.join(file_offsets, "file")
        .groupBy(*partition_cols, column)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(col("start") + col("first")).alias("first_row"),
            F.max(col("start") + col("last")).alias("last_row"),
            count("*").alias("file_count"),
        )
    )


def with_file_number(table: Table) -> DataFrame:
    """Read an unpartitioned table with each row's 1-based file number (`file_no`)."""
    df = table.read(with_metadata=True)
    file_names = "/".join(sorted(path.rsplit("/", 1)[1] for path in df.inputFiles()))
    file_number = array_position(
        split(lit(file_names), "/"), col("_metadata.file_name")
    )
    return df.withColumn("file_no", file_number.cast("int")).drop("_metadata")


def group_layouts(
    curated: Table, column: str, summary: Table, count_col: str
) -> DataFrame:
    """Return each group's curated `value_position_ranges` and its summary rows, total and file."""
    group_cols = [*curated.partition_by, column]
    combined_df = value_position_ranges(curated, column).unionByName(
        with_file_number(summary), True
    )
    return combined_df.groupBy(*group_cols).agg(
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("row_count", "file_count")
        ),
        *(F.max(name).alias(name) for name in ("first_row", "last_row")),
        count("file_no").alias("summary_rows"),
        F.sum(count_col).alias("summary_total"),
        F.max("file_no").alias("summary_file_no"),
    )
