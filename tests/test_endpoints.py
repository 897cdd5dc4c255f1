"""Tests for fetching from endpoints, using file-based mocks or stubs instead of HTTP."""

import io
import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, at, march_date, make_df, make_feed_log
from tierlake.quality.fetching import daily_availability, outstanding_pages
from tierlake.sources.feeds import FeedLog, classify_run_pages, plan_runs


def test_page_count_is_derived_from_reported_total(spark):
    pages_by_total = {
        0: 0,
        1: 1,
        200: 1,
        "201": 2,
        450: 3,
        -1: None,
        2.5: None,
        "many": None,
        None: None,
    }
    runs = [
        {"run_id": run_id, "http_status": 200, "body": json.dumps({"total": total})}
        for run_id, total in enumerate(pages_by_total)
    ]
    planned = plan_runs(make_df(spark, "feed_runs", runs), 200)
    assert_rows_equal(
        planned.select("run_id", "due_pages"), enumerate(pages_by_total.values())
    )


def test_availability_reports_attempts_wait_time_and_outage_days(spark):
    valid_body = '{"total": 1}'
    attempts = [
        (1, 0, 503, ""),
        (1, 0.5, 200, valid_body),
        (2, 0, None, None),
        (4, 0, 200, "{}"),
    ]
    runs = [
        (n, 7, march_date(d), 1, at(d, hour), *response)
        for n, (d, hour, *response) in enumerate(attempts)
    ]
    expected = [
        (7, march_date(1), 2, 1, "http", True, 1800.0, 0),
        (7, march_date(2), 1, 1, "no_reply", False, None, 1),
        (7, march_date(4), 1, 1, "bad_body", False, None, 2),
    ]
    assert_rows_equal(daily_availability(make_df(spark, "feed_runs", runs)), expected)


def test_only_pages_failed_or_missing_in_latest_run_are_outstanding(spark):
    valid_page = [{"id": "a"}]
    first = make_feed_log(spark, 1, 4, "<html>", valid_page, "<html>")
    latest = make_feed_log(spark, 2, 3, valid_page, "[")
    log = FeedLog(first.runs.union(latest.runs), first.pages.union(latest.pages))
    expected = [(1, 2, 2, "bad_body", 1, at(1)), (1, 3, 2, "missing", 2, None)]
    assert_rows_equal(outstanding_pages(log, 1), expected)
