"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tierlake.operators.joins import lookup_join

# The rank error of `percentile_approx` is at most 1 / _ACCURACY of a group's row count.
_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group.

    Each result is the smallest value with at least the given percent of values at or below it.
    `percentiles` maps each output column to a (column, percent) pair. Nulls are ignored.

    A mergeable sketch first gives lower and upper bounds for each percentile. Clamping values to
    those bounds preserves the result and leaves few distinct values for the cumulative count.
    """
    bound_aggs, clamped_structs = [], []
    for name, (column, percent) in percentiles.items():
        probabilities = [
            min(max(percent / 100 + sign * 3 / _ACCURACY, 0.0), 1.0) for sign in (-1, 1)
        ]
        bound_aggs.append(
            percentile_approx(column, probabilities, _ACCURACY).alias(f"_around_{name}")
        )
        lower_bound, upper_bound = (col(f"_around_{name}")[i] for i in (0, 1))
        clamped = when(
            isnotnull(column), least(greatest(col(column), lower_bound), upper_bound)
        )
        clamped_structs.append(
            struct(
                lit(name).alias("_name"),
                lit(percent).alias("_pc"),
                clamped.alias("_at"),
            )
        )
    bounded_df = lookup_join(
        df, df.groupBy(*keys).agg(*bound_aggs), keys, null_safe=True
    )
    histogram = (
        bounded_df.select(*keys, inline(array(*clamped_structs)))
        .groupBy(*keys, "_name", "_pc", "_at")
        .agg(count("_at").alias("_rows"))
    )
    group_window = Window.partitionBy(*keys, "_name")
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_at"))
    reaches_percentile = cumulative_count * 100 >= F.sum("_rows").over(
        group_window
    ) * col("_pc")
    return (
        histogram.withColumn("_at", when(reaches_percentile, col("_at")))
        .groupBy(*keys)
        .agg(
            *(F.min(when(col("_name") == n, col("_at"))).alias(n) for n in percentiles)
        )
    )
