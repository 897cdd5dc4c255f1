"""Tests for physical plans: pruning, pre-shuffle reduction and skew handling."""

import re

import pytest
from pyspark.sql.functions import length, when

from tests.support import assert_matches_sql, get_final_plan
from tierlake.catalog import QUERIES
from tierlake.operators import joins
from tierlake.operators.joins import broadcast_if_small, lookup_join, anti_join
from tierlake.quality.sql import DUPLICATE_IDS
from tierlake.sources.archive import latest_records
from tierlake.sources.exports import read_export
from tierlake.sources.tables import write_partitioned


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame where a third of the rows share a key, with AQE thresholds scaled down."""
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    key_expr = "if(id % 3 = 0, 'hot', string(id)) AS key"
    return spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS value"
    )


def get_scanned_columns(plan: str) -> set[str]:
    scans = " ".join(re.findall(r"FileScan parquet \[(.*?)]", plan))
    return set(re.findall(r"(\w+)#", scans))


def test_summary_scans_only_required_columns(spark, exports):
    plan = get_final_plan(QUERIES["count_by"](spark, exports))
    assert get_scanned_columns(plan) == {"id", "brewery_type", "country"}


def test_read_by_area_prunes_partitions(spark, exports):
    plan = get_final_plan(QUERIES["curated_read_by_area"](spark, exports))
    assert re.search(r"PartitionFilters: \[array_contains", plan)


def test_latest_records_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, exports
):
    records_df = read_export(spark, exports, "raw_breweries")
    plan = get_final_plan(latest_records(records_df, values=["country"]))
    assert get_scanned_columns(plan) == {"id", "country", "fetched_at", "record_id"}
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 1


def test_joins_split_skewed_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" in get_final_plan(lookup_join(skewed, counts_df, ["key"]))
    assert "skew=true" in get_final_plan(
        anti_join(skewed, skewed.filter("key < '2'"), ["key"])
    )


def test_join_side_is_broadcast_only_below_size_threshold(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    keys_df = skewed.select("key").distinct()
    small_df = broadcast_if_small(keys_df.filter("length(key) < 3"))
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(skewed, small_df, ["key"], "inner")
    )
    assert "Broadcast" not in get_final_plan(
        lookup_join(skewed, broadcast_if_small(keys_df), ["key"], "inner")
    )


def test_duplicate_id_report_matches_sql_without_broadcast(
    spark, awkward_exports, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    report_df = QUERIES["repeated_id_report"](spark, awkward_exports)
    assert_matches_sql(report_df, DUPLICATE_IDS, awkward_exports)


def test_skewed_partition_is_written_by_multiple_tasks(skewed, path):
    df = skewed.withColumn("place", when(length("key") > 2, "large").otherwise("small"))
    files = write_partitioned(df, path, ["place"]).read().inputFiles()
    assert sum("place=large" in file for file in files) > 2
    assert sum("place=small" in file for file in files) == 1


@pytest.mark.parametrize(
    "name",
    [
        "conform",
        "upsert_by_key",
        "check_accuracy",
        "check_integrity",
        "country_spelling_variants",
        "feed_volume_alerts",
        "load_change_feed",
        "summary_type_mix",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, exports, name):
    plan = get_final_plan(QUERIES[name](spark, exports))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
