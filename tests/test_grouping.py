"""Tests for counts, row numbering and percentiles on skewed groups against plain Python references."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.support import assert_rows_equal, make_df
from tierlake.operators.counting import count_by, count_where
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.ranking import (
    EXPANSION_STEP,
    explode_range,
    add_row_numbers,
    range_partition_and_sort,
)

GROUPS = ["hot"] * 6 + ["small", "", None]


@pytest.fixture
def many_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_count_by_counts_only_non_null_values(spark):
    df = make_df(
        spark, "g string, id string", [("a", "x"), ("a", "x"), ("a", ""), (None, None)]
    )
    assert_rows_equal(count_by(df, ["g"], "id", "n"), [("a", 3), (None, 0)])


def test_count_where_deduplicates_on_once_per_column(spark):
    rng = random.Random(1)
    numbers = [*range(-130, 130), 2**63 - 1, -(2**63)]
    records = [
        (number, rng.choice(GROUPS), rng.choice([True, False, None]))
        for number in numbers
    ]
    df = make_df(
        spark, "number long, g string, flag boolean", records + records[::3] * 2
    )
    actual_df = count_where(
        df.repartition(3), {"flagged": col("flag")}, ["g"], once_per="number"
    )
    assert_rows_equal(
        actual_df, Counter(group for _, group, flag in records if flag).items()
    )


def test_explode_range_has_no_gaps_at_step_boundaries(spark):
    upper_bounds = [None, -1, 0, 1, EXPANSION_STEP, 2 * EXPANSION_STEP + 1]
    exploded_df = explode_range(
        make_df(spark, "last int", [(bound,) for bound in upper_bounds]), "last", "n"
    )
    actual_df = exploded_df.groupBy("last").agg(
        count("*"), count_distinct("n"), F.max("n")
    )
    assert_rows_equal(actual_df, [(bound,) * 4 for bound in upper_bounds[3:]])


def test_add_row_numbers_matches_row_number_semantics(spark, many_tasks):
    rng = random.Random(2)
    rows = [(rng.choice(GROUPS), rng.randrange(20)) for _ in range(500)]
    expected = [
        (group, value, row_number)
        for group in set(GROUPS)
        for row_number, value in enumerate(sorted(v for g, v in rows if g == group), 1)
    ]
    assert_rows_equal(
        add_row_numbers(make_df(spark, "g string, v int", rows), ["g"], ["v"], "n"),
        expected,
    )


def test_hot_sort_key_is_spread_across_partitions(spark, many_tasks):
    df = spark.range(4_000).withColumn("key", lit("hot"))
    partition_sizes_df = (
        range_partition_and_sort(df, ["key"]).groupBy("_stretch").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1_500


def test_percentiles_are_exact_for_groups_larger_than_sketch(spark):
    rng = random.Random(3)
    values = {
        "hot": [rng.randrange(10**6) for _ in range(70_000)],
        None: [5, 5, 9, 1],
        "one": [7],
    }
    rows = [(group, value) for group in values for value in [*values[group], None]]

    def reference_percentile(group: str | None, percent: int) -> int:
        return sorted(values[group])[math.ceil(len(values[group]) * percent / 100) - 1]

    actual_df = exact_percentiles(
        make_df(spark, "g string, v int", [*rows, ("unknown", None)]),
        ["g"],
        {"median": ("v", 50), "high": ("v", 95)},
    )
    expected = [
        (group, reference_percentile(group, 50), reference_percentile(group, 95))
        for group in values
    ]
    assert_rows_equal(actual_df, [*expected, ("unknown", None, None)])
