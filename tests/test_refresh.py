"""End-to-end tests for the daily refresh: retries, restarts and custom datasets."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, at, make_feed_log
from tierlake.plans.refresh import refresh_lake
from tierlake.sources.feeds import FeedLog
from tierlake.sources.tables import Table, read_table
from tierlake.spec import DatasetSpec

PAGE = [{"id": "a", "brewery_type": "micro", "country": "N"}, {"country": "N"}]


@dataclass
class FlakySource:
    """A source whose first `failures` fetches raise a ConnectionError."""

    log: FeedLog
    failures: int = 0
    calls: int = 0

    def fetch(self, page_size: int) -> FeedLog:
        self.calls += 1
        if self.calls <= self.failures:
            raise ConnectionError("the feed is down")
        return self.log


def test_failed_stage_is_retried_three_times(spark, lake):
    source = FlakySource(make_feed_log(spark, 1, 2, PAGE), failures=7)
    with pytest.raises(ConnectionError):
        refresh_lake(spark, source, lake)
    assert source.calls == 4
    assert not Table.open(spark, lake.curated).exists

    summary = refresh_lake(spark, source, lake).summary
    assert_rows_equal(summary.read(), [("micro", "N", 1), (None, "N", 0)])


def test_restart_applies_each_stage_exactly_once(spark, lake, stop_before_writing):
    refresh_lake(
        spark, make_feed_log(spark, 1, 1, [{"id": "old", "country": "N"}]), lake, at(1)
    )
    source = FlakySource(make_feed_log(spark, 2, 2, PAGE))
    with stop_before_writing(lake.curated):
        refresh_lake(spark, source, lake, at(2))
    assert_rows_equal(read_table(spark, lake.curated).select("id"), [("old",)])
    with stop_before_writing(lake.summary):
        refresh_lake(spark, source, lake, at(2))
    for _ in range(2):
        result = refresh_lake(spark, source, lake, at(2))

    assert source.calls == 1
    assert_rows_equal(result.curated.read().select("id"), [("a",), ("old",), (None,)])
    assert_rows_equal(
        result.summary.read(), [("micro", "N", 1), (None, "N", 1), (None, "N", 1)]
    )


def test_reports_skipped_pages_and_rejected_rows_for_current_run_only(spark, lake):
    duplicates = [{"id": "a", "name": "x"}, {"id": "a", "name": "y"}]
    for run_id in (1, 2, 3):
        result = refresh_lake(
            spark,
            make_feed_log(spark, run_id, 4, duplicates),
            lake,
            at(run_id),
            page_size=2,
        )
    assert_rows_equal(
        result.skipped_pages().select("run_id", "page", "reason"), [(3, 2, "missing")]
    )
    assert_rows_equal(result.refused_rows().select("name"), [("x",), ("y",)])
    assert result.report().endswith("1 pages skipped, 2 records refused")


def test_custom_dataset_requires_only_config(spark, lake):
    field_types = {
        "no": "bigint",
        "due": "date",
        "price": "decimal(9,2)",
        "tags": "array<string>",
    }
    config = {
        "fields": {**field_types, "status": "string"},
        "columns": [
            *field_types,
            {"name": "status", "default": "Unknown", "blank_as_null": True},
        ],
        "keys": ["no"],
        "partition_by": ["status"],
        "group_by": ["status"],
        "counted": "no",
        "count_name": "order_count",
    }
    spec = DatasetSpec.from_dict(config)
    order = {"no": 1, "due": "2024-05-01", "price": 9.5, "tags": ["x"], "status": " "}
    refresh_lake(
        spark, make_feed_log(spark, 1, 2, [order, {"no": "2"}]), lake, at(1), spec
    )
    result = refresh_lake(
        spark,
        make_feed_log(spark, 2, 1, [{"no": 2, "status": "F "}]),
        lake,
        at(2),
        spec,
    )
    expected = [
        (1, date(2024, 5, 1), Decimal("9.50"), ["x"], "Unknown", at(1)),
        (2, None, None, None, "F", at(2)),
    ]
    assert_rows_equal(result.curated.read(), expected)
    assert_rows_equal(result.summary.read(), [("F", 1), ("Unknown", 1)])
