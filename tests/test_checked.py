"""Tests that the daily jobs and their quality checks are idempotent across failures and reruns."""

from tests.support import (
    archive,
    assert_rows_equal,
    at,
    make_curated_table,
    march_date,
    make_df,
    make_feed_log,
    to_sorted_tuples,
)
from tierlake.plans.checked import (
    run_daily_checks,
    curate_with_quality_gate,
    refresh_then_check,
)
from tierlake.sources.tables import read_table


def test_each_day_is_archived_and_logged_once(
    spark, tmp_path, lake, stop_before_writing
):
    archive_path = str(tmp_path / "archive")
    log_path = str(tmp_path / "log")
    job_args = lake, archive_path, log_path, make_df(spark, "countries", [])
    page = [{"id": "a", "name": "x"}, {"id": "b"}]
    refresh_then_check(spark, make_feed_log(spark, 1, 2, page), *job_args, at(1))
    first_day_rows = to_sorted_tuples(read_table(spark, log_path))

    with stop_before_writing(log_path):
        refresh_then_check(spark, make_feed_log(spark, 2, 2, page), *job_args, at(2))
    refresh_then_check(spark, make_feed_log(spark, 2, 2, page), *job_args, at(2))
    refresh_then_check(spark, make_feed_log(spark, 3, 2), *job_args, at(3))
    log_df = run_daily_checks(spark, *job_args, march_date(1)).read()

    assert_rows_equal(
        read_table(spark, archive_path).groupBy("load_date").count(),
        [(march_date(1), 2), (march_date(2), 2)],
    )
    assert_rows_equal(log_df.filter(log_df["run_at"] == at(1, 22)), first_day_rows)
    expected = [(at(1, 22), 29), (at(2, 22), 29), (at(3, 22), 6)]
    assert_rows_equal(log_df.groupBy("run_at").count(), expected)


def test_quality_gate_curates_only_published_records_and_is_idempotent(
    spark, tmp_path, lake
):
    make_curated_table(spark, lake.curated, [{"id": "a", "name": "stored"}])
    rules = make_df(
        spark, "quality_rules", [("named", "k", "name", "present", [], True, 0.4)]
    )
    records_by_day = {
        4: [{"id": "a", "name": "good"}, {"id": "a"}, {"id": "b", "name": "new"}],
        5: [{"id": "a", "name": "held"}, {"id": "b"}],
    }
    paths = str(tmp_path / "gate"), str(tmp_path / "log"), lake.curated, lake.summary
    snapshots = []
    for day in (4, 5, 5):
        curated = curate_with_quality_gate(
            archive(spark, records_by_day), rules, march_date(day), *paths
        )
        snapshots.append([to_sorted_tuples(read_table(spark, path)) for path in paths])
    assert_rows_equal(
        curated.read().select("id", "name"), [("a", "good"), ("b", "new")]
    )
    assert snapshots[1] == snapshots[2]
    assert list(map(len, snapshots[2])) == [5, 2, 2, 2]
