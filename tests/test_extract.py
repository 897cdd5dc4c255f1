"""Tests for landing pages in the raw folder. The truncated response bodies are synthetic."""

import json
import os
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    at,
    march_date,
    get_final_plan,
    make_feed_log,
    raw_files,
    to_sorted_tuples,
)
from tierlake.plans.archiving import archive_new_files
from tierlake.plans.curate import validate_file_records
from tierlake.plans.extract import extract_complete_runs, extract_to_raw
from tierlake.sources.feeds import FeedError, FeedLog
from tierlake.sources.named_files import to_arrow_uri, write_named_files
from tierlake.sources.raw_folder import RawFolder, read_json, write_raw_pages

A, B, C = ([{"id": key}] for key in "abc")


def read_ids(spark, path: str) -> str:
    return "".join(
        key for (key,) in to_sorted_tuples(read_json(spark, path, "id string"))
    )


def test_page_is_written_as_single_line_with_all_fields(spark, path):
    page = [{"id": "two\nlines", "unknown": {"taps": [1, 2.50]}}]
    extract_to_raw(make_feed_log(spark, 1, 1, json.dumps(page, indent=2)), path)
    (file,) = Path(path).glob("*/feed_1_page_1.json")
    (line,) = file.read_text().splitlines()
    assert json.loads(line) == page


def test_empty_and_failed_pages_are_reported_and_skipped(spark, path):
    report_df = extract_to_raw(
        make_feed_log(spark, 1, 5, A, "[]", '[{"id": "cut', B), path, page_size=1
    )
    expected = [
        (1, "ok", None, True),
        (2, "empty", None, False),
        (3, "failed", "bad_body", False),
        (4, "ok", None, True),
        (5, "failed", "missing", False),
    ]
    assert_rows_equal(report_df.select("page", "status", "reason", "landed"), expected)
    assert read_ids(spark, path) == "ab"


def test_on_error_fail_raises_before_writing_any_page(spark, path):
    with pytest.raises(FeedError, match="page 2"):
        extract_to_raw(
            make_feed_log(spark, 1, 2, A), path, page_size=1, on_error="fail"
        )
    assert not Path(path).exists()


def test_shrinking_feed_leaves_stale_pages(spark, path):
    extract_to_raw(make_feed_log(spark, 1, 2, A, B), path, page_size=1)
    extract_to_raw(make_feed_log(spark, 2, 1, C), path, page_size=1)
    assert read_ids(spark, path) == "bc"
    assert_rows_equal(RawFolder(spark, path).inventory(), [(1, 1, 2, 1), (1, 2, 1, 1)])


def test_only_complete_run_replaces_feed(spark, path):
    extract_complete_runs(make_feed_log(spark, 1, 2, A, B), path, page_size=1)
    runs_df = extract_complete_runs(make_feed_log(spark, 2, 2, C), path, page_size=1)
    assert_rows_equal(
        runs_df.select("due_pages", "good_pages", "complete"), [(2, 1, False)]
    )
    assert read_ids(spark, path) == "ab"

    extract_complete_runs(make_feed_log(spark, 3, 1, C), path, page_size=1)
    extract_to_raw(make_feed_log(spark, 4, 1, A, feed_id=2), path, page_size=1)
    assert read_ids(spark, path) == "ac"


def test_replacing_feed_leaves_other_feeds_untouched(spark, lake, path):
    extract_to_raw(make_feed_log(spark, 1, 2, A, B), path, page_size=1)
    extract_to_raw(make_feed_log(spark, 2, 1, A, feed_id=2), path, page_size=1)
    folder, (other_feed_file,) = RawFolder(spark, path), Path(path).glob("*/feed_2_*")
    archive_new_files(folder.files(), lake.curated, at(4))
    original_mtime = other_feed_file.stat().st_mtime_ns

    extract_complete_runs(make_feed_log(spark, 3, 1, C), path, page_size=1)
    assert other_feed_file.stat().st_mtime_ns == original_mtime
    assert read_ids(spark, path) == "ac"
    assert_rows_equal(folder.withdrawn_files().select("feed_id", "page"), [(1, 2)])
    archive_df = archive_new_files(folder.files(), lake.curated, at(5)).read()
    assert_rows_equal(archive_df.filter("day(load_date) = 5").select("id"), [("c",)])

    extract_to_raw(make_feed_log(spark, 4, 2, C, C), path, page_size=1)
    assert read_ids(spark, path) == "acc"


def test_failed_feed_replacement_never_exposes_mixed_runs(spark, path, monkeypatch):
    def write_first_page_then_fail(files_df, folder):
        write_named_files(files_df.filter("name LIKE '%page_1.json'"), folder)
        raise OSError("disk full")

    write_raw_pages(raw_files(spark, A, B), path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "tierlake.sources.raw_folder.write_named_files", write_first_page_then_fail
        )
        extract_complete_runs(make_feed_log(spark, 1, 2, C, C), path, page_size=1)
    assert read_ids(spark, path) == ""
    extract_complete_runs(make_feed_log(spark, 1, 2, C, C), path, page_size=1)
    assert read_ids(spark, path) == "cc"


def test_inflated_total_is_reported_as_one_row_without_blocking_feeds(spark, path):
    logs = make_feed_log(spark, 1, 2 * 10**9, A, B, C), make_feed_log(
        spark, 2, 2**53 - 1, B, feed_id=2
    )
    pages_df = logs[0].pages.filter("page != 2").union(logs[1].pages)
    report_df = extract_to_raw(
        FeedLog(logs[0].runs.union(logs[1].runs), pages_df), path, page_size=1
    )
    expected = [
        (2, 1, "missing"),
        (4, 2 * 10**9 - 3, "missing"),
        (None, 1, "absurd_total"),
    ]
    assert_rows_equal(
        report_df.filter("NOT landed").select("page", "page_count", "reason"), expected
    )
    assert read_ids(spark, path) == "ac"


def test_files_are_listed_on_executors_and_filtered_before_reading(spark, path):
    folder = RawFolder.create(spark, path, subfolders=1)
    folder.land(raw_files(spark, A, B))
    os.utime(Path(path, "00", "feed_1_page_1.json"), (at(1).timestamp(),) * 2)
    recent_df = folder.files().filter(col("modified_at") > at(2)).select("page", "body")
    assert_rows_equal(recent_df, [(2, json.dumps(B))])
    plan_nodes = re.findall(
        "ArrowEvalPython|Filter|MapInArrow|FileScan", get_final_plan(recent_df)
    )
    assert plan_nodes == ["ArrowEvalPython", "Filter", "MapInArrow", "MapInArrow"]


def test_all_readers_preserve_text_of_unquoted_numbers(spark, lake, path):
    numbers = ["12.50", "1e3", "12345678.5", "-0", "7"]
    log = make_feed_log(
        spark, 1, 1, "[" + ", ".join(f'{{"id": {n}}}' for n in numbers) + "]"
    )
    extract_to_raw(log, path)
    files_df = RawFolder(spark, path).files()
    archive_df = archive_new_files(files_df, lake.curated).read()
    scanned_df = read_json(spark, path, "id string")
    for records_df in (
        scanned_df,
        validate_file_records(files_df),
        archive_df,
        log.records(["id"]),
    ):
        assert_rows_equal(records_df.select("id"), [(number,) for number in numbers])


def test_failfast_scan_reports_malformed_file_name(spark, path):
    folder = write_raw_pages(raw_files(spark, A, " "), path)
    assert folder.records("id string", "FAILFAST").count() == 1
    folder.land(raw_files(spark, A, json.dumps(B) + "<html>"))
    with pytest.raises(PySparkException, match="feed_1_page_2.json"):
        folder.records("id string", "FAILFAST").count()


def test_retried_task_rewrites_its_files(spark, settings, path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    files_df = spark.range(20, numPartitions=2).selectExpr(
        "string(id) name", "string(id) content"
    )
    write_named_files(files_df.mapInArrow(fail_first_attempt, files_df.schema), path)
    actual = {file.name: file.read_text() for file in Path(path).iterdir()}
    assert actual == {str(number): str(number) for number in range(20)}


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://lake/raw", "s3://lake/raw"),
        (
            "wasbs://raw@lake.blob.core.windows.net/x",
            "abfss://raw@lake.dfs.core.windows.net/x",
        ),
        ("hdfs://namenode/raw", "hdfs://namenode/raw"),
    ],
)
def test_hadoop_uris_are_converted_to_arrow_uris(hadoop, arrow):
    # The bucket and account names are fictitious.
    assert to_arrow_uri(hadoop) == arrow


def test_archive_ingests_each_file_once_with_sequential_record_ids(spark, path):
    first_df = raw_files(spark, A + B, modified=at(4, 23.9))
    both_df = first_df.union(raw_files(spark, C, modified=at(5)))
    with_malformed_df = both_df.union(raw_files(spark, "<html>", " ", modified=at(6)))
    for day, files_df in enumerate([first_df, both_df, both_df, with_malformed_df], 5):
        archive_table = archive_new_files(files_df, path, at(day))
    actual_df = archive_table.read().select("record_id", "load_date", "id")
    assert_rows_equal(
        actual_df,
        [
            (1, march_date(5), "a"),
            (2, march_date(5), "b"),
            (3, march_date(6), "c"),
            (4, march_date(8), None),
        ],
    )
