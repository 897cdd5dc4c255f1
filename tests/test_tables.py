"""Tests for table storage: round trips, and the atomicity and idempotency of writes."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_rows_equal, get_final_plan, make_df
from tierlake.operators.merge import AmbiguousMergeError, SchemaMismatchError
from tierlake.plans.maintenance import compact_files
from tierlake.sources import tables
from tierlake.sources.keyed_log import KeyedLog
from tierlake.sources.tables import Table, read_table, write_partitioned, write_table
from tierlake.sources.upserts import create_or_upsert, upsert_affected_partitions

SCHEMA = "key string, place string, value int"
PARTITION_VALUES = ["007", "7", "a/b=c", "50%2F", "Zoë", "zoë", "x y+z", "{a,b}*", None]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_round_trip_preserves_partition_values_and_column_order(rows, path):
    data = [("k", place, i) for i, place in enumerate(PARTITION_VALUES)]
    table = write_partitioned(rows(*data, ("k", "", -1)), path, ["place"])
    assert table.read().columns == ["key", "place", "value"]
    assert_rows_equal(table.read(), [*data, ("k", None, -1)])


def test_empty_table_preserves_schema(spark, rows, path):
    write_partitioned(rows(), path, ["place"])
    assert read_table(spark, path).dtypes == rows().dtypes


def test_plain_parquet_is_read_with_explicit_schema(spark, rows, path):
    rows(("a", "007", 1)).write.partitionBy("place").parquet(path)
    assert_rows_equal(read_table(spark, path, SCHEMA), [("a", "007", 1)])


def test_delta_table_is_not_read_as_plain_parquet(spark, rows, path):
    rows(("superseded", "x", 1)).write.parquet(path)
    Path(path, "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, path)


def test_write_rejects_folder_with_unmanaged_data(rows, path):
    rows(("a", "x", 1)).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_table(rows(), path)


def test_failed_write_preserves_existing_rows(spark, rows, path):
    table = write_partitioned(rows(("a", "x", 1), ("b", "y", 2)), path, ["place"])
    failing_col = when(col("key") == "b", raise_error("out of disk")).otherwise(9)
    with pytest.raises(PySparkException, match="out of disk"):
        table.replace(
            table.read().withColumn("value", failing_col), ["place"], rebalance=False
        )
    assert_rows_equal(read_table(spark, path), [("a", "x", 1), ("b", "y", 2)])


def test_uncommitted_first_write_is_not_readable(spark, rows, path):
    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows are too few")

    with pytest.raises(ValueError, match="1 rows"):
        Table.open(spark, path).replace(rows(("a", "x", 1)), audit=fail_audit)
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)


def test_append_skips_already_committed_batch(spark, rows, path):
    for batch_id in (1, 1, 2):
        Table.open(spark, path).append(rows(("a", "x", batch_id)), {"batch": batch_id})
    assert_rows_equal(read_table(spark, path), [("a", "x", 1), ("a", "x", 2)])


def test_write_from_stale_version_fails(spark, rows, path):
    table = write_table(rows(), path)
    table.append(rows(("first", "x", 1)))
    with pytest.raises(FileExistsError):
        table.append(rows(("second", "x", 2)))
    assert_rows_equal(read_table(spark, path), [("first", "x", 1)])


def test_append_rejects_schema_mismatch(rows, path):
    with pytest.raises(SchemaMismatchError):
        write_table(rows(), path).append(rows().drop("value"))


def test_preserves_partition_values_that_are_invalid_folder_names(spark, rows, path):
    long_value, longer_value = "é" * 300, "é" * 301
    data = [
        (key, place, 0)
        for key, place in zip("abcde", [long_value, longer_value, "\0", "sha256-", "x"])
    ]
    table = write_partitioned(rows(*data), path, ["place"])
    assert_rows_equal(table.read().filter(col("place") == long_value), data[:1])
    plan = get_final_plan(table.read().filter("place = 'x'"))
    assert re.search(r"PartitionFilters: \[isnotnull\(place", plan)

    upsert_affected_partitions(table, rows(("a", longer_value, 1)), ["key"])
    assert_rows_equal(
        compact_files(spark, path, 10).read(), [("a", longer_value, 1), *data[1:]]
    )


def test_overwrite_isolates_existing_readers_and_keeps_no_history(rows, path):
    first_version, *later_versions = (
        write_table(rows(("a", "x", i)), path) for i in range(3)
    )
    assert_rows_equal(first_version.read(), [("a", "x", 0)])
    assert later_versions[1].unused_folders() == [
        *first_version.folders,
        *later_versions[0].folders,
    ]
    assert len(list(Path(path, "_pointer").glob("*.json"))) == 2


def test_plain_parquet_read_returns_only_current_rows_after_expire(spark, rows, path):
    for place in "xyz":
        table = create_or_upsert(rows(("a", place, 1)), path, ["key"], ["place"])
    assert table.expire() == []
    assert_rows_equal(spark.read.parquet(path).select("key", "place"), [("a", "z")])


def test_expire_reports_folders_it_cannot_remove(rows, path):
    original_table = write_partitioned(
        rows(("a", "x", 1), ("b", "y", 1)), path, ["place"]
    )
    Path(path, "_write=v0-earlier").mkdir()
    table = upsert_affected_partitions(original_table, rows(("a", "x", 2)), ["key"])
    assert table.expire() == [
        "_write=v0-earlier",
        f"{original_table.folders[0]}/place=x",
    ]
    assert_rows_equal(table.read(), [("a", "x", 2), ("b", "y", 1)])


def test_repeated_appends_are_compacted(spark, rows, path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table = Table.open(spark, path)
    for i in range(13):
        table = table.append(rows(("a", "x", i)), partition_by=["place"])
    assert len(table.folders) == 3
    assert_rows_equal(table.read().select("value"), [(i,) for i in range(13)])


def test_keyed_log_reads_and_writes_one_bucket_for_single_key(
    spark, rows, path, monkeypatch
):
    def open_log() -> KeyedLog:
        return KeyedLog(Table.open(spark, path), ["key"], recency=["value"])

    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    for batch_id in (0, 1):
        open_log().add(
            rows(*((f"k{i}", "x", batch_id) for i in range(200))), {"batch": batch_id}
        )
    assert open_log().table.read().count() == 200
    existing_files = set(Path(path).glob("*/*/*.parquet"))
    update_df = rows(("k7", "y", 2))
    open_log().add(update_df, {"batch": 2})
    (new_file,) = set(Path(path).glob("*/*/*.parquet")) - existing_files
    for file in existing_files:
        if file.parent.name != new_file.parent.name:
            file.write_text("deliberately corrupted, so that reading it would fail")
    assert_rows_equal(open_log().entries_for(update_df), [("k7", "y", 2)])


def test_upsert_creates_table_then_moves_row_between_partitions(rows, path):
    create_or_upsert(rows(("a", "x", 1), ("b", "y", 1)), path, ["key"], ["place"])
    table = create_or_upsert(
        rows(("a", "y", 2), ("c", "y", 2)), path, ["key"], ["place"]
    )
    assert_rows_equal(table.read(), [("a", "y", 2), ("b", "y", 1), ("c", "y", 2)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {"place=y"}


def test_upsert_conflict_raises_or_is_quarantined(spark, rows, path):
    original_table = write_table(rows(("a", "x", 0)), path)
    source_df = rows(("a", "x", 1), ("a", "x", 2), ("b", "x", 3))
    with pytest.raises(AmbiguousMergeError):
        create_or_upsert(source_df, path, ["key"])
    assert Table.open(spark, path).version == original_table.version

    table = create_or_upsert(source_df, path, ["key"], on_conflict="set_aside")
    assert_rows_equal(table.read(), [("a", "x", 0), ("b", "x", 3)])
    assert_rows_equal(table.side("refused").read(), [("a", "x", 1), ("a", "x", 2)])


def test_upsert_rewrites_only_affected_partitions(rows, path):
    data = [(f"k{i}", place, 0) for i, place in enumerate(PARTITION_VALUES)]
    before = write_partitioned(rows(*data), path, ["place"])
    after = upsert_affected_partitions(before, rows(("k2", None, 1)), ["key"])
    assert_rows_equal(after.read(), [*data[:2], ("k2", None, 1), *data[3:]])
    assert (
        len({*before.read().inputFiles()} & {*after.read().inputFiles()})
        == len(PARTITION_VALUES) - 2
    )
