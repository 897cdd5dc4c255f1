"""Approximate analytics using sketches and samples whose size does not grow with the archive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    trim,
    xxhash64,
)

from tierlake.breweries import UNKNOWN
from tierlake.functions.text import fill_default, has_text, trimmed_or_null
from tierlake.functions.utc import seconds_between
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import top_n_per_group
from tierlake.scratch import materialize
from tierlake.sources.tables import Table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of a percentile is at most row count / accuracy.
_PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch with n counters has a count error of at most 3.5 / n of the row count.
_COUNTER_ERROR = 3.5


def _build_id_sketches(records: DataFrame, *group_columns: Column | str) -> DataFrame:
    valid_records = records.withColumn("id", trimmed_or_null("id")).filter(
        isnotnull("id")
    )
    return valid_records.groupBy(*group_columns).agg(
        hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch")
    )


def _trim_or_unknown(name: str) -> Column:
    return fill_default(trimmed_or_null(name), UNKNOWN).alias(name)


def estimate_distinct_listings(records: DataFrame) -> DataFrame:
    """Estimate distinct ids per type and country, merging the HLL sketches for subtotals."""
    grouping_labels = lit(["both", "type", "country", "none"])
    return (
        _build_id_sketches(
            records, _trim_or_unknown("brewery_type"), _trim_or_unknown("country")
        )
        .cube("brewery_type", "country")
        .agg(
            grouping_labels[grouping_id().cast("int")].alias("grouped_by"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listing_estimate"),
        )
        .select("grouped_by", "brewery_type", "country", "listing_estimate")
    )


def store_load_sketches(records: DataFrame, path: str) -> Table:
    """Write an HLL sketch of ids per country and load. Rerunning a load overwrites its partition."""
    sketches = _build_id_sketches(records, _trim_or_unknown("country"), "load_date")
    table = Table.open(records.sparkSession, path)
    if not table.exists:
        return table.replace(sketches, ["load_date"])
    sketches = materialize(sketches)
    return table.replace_partitions(sketches, table.partitions_of(sketches))


def estimate_running_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct ids for each country from stored sketches."""
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("country").orderBy("load_date")
    )
    return sketches.select(
        "country",
        "load_date",
        hll_sketch_estimate("sketch").alias("load_estimate"),
        hll_sketch_estimate(running_sketch).alias("running_estimate"),
    )


def estimate_landing_delays(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the fetch-to-landing delay in seconds, per load."""
    quantiles = [percentile / 100 for percentile in percentiles]
    delays = percentile_approx(
        seconds_between("fetched_at", "landed_at"), quantiles, _PERCENTILE_ACCURACY
    )
    return (
        records.groupBy("load_date")
        .agg(count("*").alias("row_count"), delays.alias("delay_seconds"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "load_date", "row_count", inline(arrays_zip("percent", "delay_seconds"))
        )
        .select("load_date", "percent", "row_count", "delay_seconds")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Return the trimmed values that make up at least `min_share` of a column's non-blank values.

    A single pass with a fixed number of counters avoids shuffling every distinct value. The count
    error is at most a quarter of `min_share`, so values below half of that share are never reported.
    """
    num_counters = math.ceil(_COUNTER_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    trimmed = df.select(*(trim(name).alias(name) for name in columns))
    return (
        trimmed.unpivot([], list(columns), "field_name", "value")
        .filter(has_text("value"))
        .groupBy("field_name")
        .agg(
            count("*").alias("filled_count"),
            expr(f"approx_top_k(value, {top_k}, {num_counters})").alias("top"),
        )
        .select("*", inline("top").alias("field_value", "count_estimate"))
        .filter(col("count_estimate") >= 0.75 * min_share * col("filled_count"))
        .select("field_name", "field_value", "filled_count", "count_estimate")
    )


def draw_audit_sample(curated: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample `size` distinct ids per country by seeded hash, regardless of row order or duplicates."""
    ids = curated.filter(has_text("id")).select("country", "id").distinct()
    populations = ids.groupBy("country").agg(count("*").alias("population"))
    sample_hash = xxhash64(lit(seed).cast("long"), "country", "id")
    sampled = top_n_per_group(ids, ["country"], [sample_hash, "id"], size, "sample_no")
    return lookup_join(sampled, populations, ["country"], null_safe=True).select(
        "country", "sample_no", "id", "population"
    )
