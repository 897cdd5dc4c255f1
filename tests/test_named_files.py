"""Tests for how file reads and writes are batched and distributed across tasks."""

from functools import wraps
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import raw_files
from tierlake.plans.extract import extract_to_raw
from tierlake.sources import named_files
from tierlake.sources.raw_folder import write_raw_pages


@pytest.fixture
def batch_sizes(spark, tmp_path, monkeypatch) -> Path:
    """Return a file where tasks log the size in bytes of each Arrow batch passed to Python."""
    df_class = type(spark.range(0))
    size_log = tmp_path / "batch sizes"
    map_in_arrow = df_class.mapInArrow

    def log_batch_size(batch):
        with size_log.open("a") as log_file:
            print(batch.nbytes, file=log_file)
        return batch

    def map_with_size_logging(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_with_size_logging)
    return size_log


def test_write_limits_records_per_batch(spark, path, batch_sizes):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    files_df = spark.range(500, numPartitions=1).selectExpr(
        "string(id) AS name", "repeat('x', 10000) AS content"
    )
    named_files.write_named_files(files_df, path)
    assert [file.stat().st_size for file in Path(path).iterdir()] == [10_000] * 500
    assert max(map(int, batch_sizes.read_text().split())) < 1_000_000
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == original_limit
    )


def test_selected_files_are_read_by_all_tasks_without_broadcast(spark, path, settings):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 4}
    )
    pages_df = raw_files(spark, *([{"id": str(i)}] for i in range(60)))
    files_df = write_raw_pages(pages_df, path).files(among=pages_df.filter("page > 10"))
    rows = files_df.select("page", "body", spark_partition_id().alias("task")).collect()
    assert sorted(row.page for row in rows) == list(range(11, 61))
    assert len({row.task for row in rows}) == 4


def test_failed_raw_write_restores_session_config_and_can_be_retried(
    spark, path, batch_sizes
):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "1 AS feed_id", "id AS page", "repeat('x', 10000) AS body"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_raw_pages(
            pages_df.filter("if(page < 150, true, raise_error('stopped by the test'))"),
            path,
        )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == original_limit
    )
    assert write_raw_pages(pages_df, path).listing().count() == 200
    assert max(map(int, batch_sizes.read_text().split())) < 1_000_000


def test_write_limits_bytes_per_batch_for_large_files(spark, path, batch_sizes):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS name", "repeat('x', 400000) AS content"
    )
    named_files.write_named_files(files_df, path)
    assert [file.stat().st_size for file in Path(path).iterdir()] == [400_000] * 40
    assert max(map(int, batch_sizes.read_text().split())) < 2_000_000
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_read_limits_bytes_per_batch_for_large_files(
    spark, tmp_path, path, monkeypatch
):
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS name", "concat(id, repeat('x', 400000)) AS content"
    )
    named_files.write_named_files(files_df, path)
    size_log = tmp_path / "sizes"
    arrow_udf = F.arrow_udf

    def with_size_logging(func):
        @wraps(func)
        def wrapper(batches):
            for contents in func(batches):
                with size_log.open("a") as log_file:
                    print(contents.nbytes, file=log_file)
                yield contents

        return wrapper

    monkeypatch.setattr(
        F, "arrow_udf", lambda dtype: lambda f: arrow_udf(with_size_logging(f), dtype)
    )
    content_col = named_files.read_file_content(spark, path, col("name"))
    assert files_df.filter(content_col == col("content")).count() == 40
    assert max(map(int, size_log.read_text().split())) < 2_000_000
