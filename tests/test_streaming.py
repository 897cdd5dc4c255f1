"""Tests that streaming jobs killed mid-batch neither lose nor duplicate records."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import day

from tests.support import (
    archive,
    assert_rows_equal,
    at,
    make_curated_table,
    march_date,
    make_feed_log,
)
from tierlake.sources.tables import Table
from tierlake.streaming import ingest, monitors


@pytest.fixture
def run_interrupted(spark, tmp_path, path, stop_before_writing):
    """Run a job over batches of one DataFrame per input stream, and return its output table.

    On the last batch, the job is killed before it commits the output table (or the side table
    at the path suffix `victim`) and is then restarted.
    """

    def run(job, *batches: list[DataFrame], victim: str = "") -> Table:
        input_dirs = [str(tmp_path / f"inbox{i}") for i in range(len(batches[0]))]

        def process_available() -> None:
            streams = [
                spark.readStream.schema(df.schema).parquet(input_dir)
                for df, input_dir in zip(batches[0], input_dirs)
            ]
            writer = job(*streams, path).option(
                "checkpointLocation", str(tmp_path / "checkpoint")
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        for batch in batches:
            for df, input_dir in zip(batch, input_dirs):
                df.write.mode("append").parquet(input_dir)
            if batch is batches[-1]:
                with stop_before_writing(path + victim):
                    process_available()
            process_available()
        return Table.open(spark, path)

    return run


@pytest.fixture
def newest_first(spark) -> list[list[DataFrame]]:
    """Return two batches: the 5 March load, then all loads (older, redelivered and newer)."""
    records_by_day = {
        4: [{"id": "a", "country": "Late"}, {"name": "no id"}],
        5: [{"id": "a", "country": "N"}, {"id": "b", "country": "Left"}],
        6: [{"id": "b", "country": "N"}],
    }
    records_df = archive(spark, records_by_day)
    return [[records_df.filter(day("load_date") == 5)], [records_df.union(records_df)]]


@pytest.mark.parametrize("victim", ["", "/_responses"])
def test_each_page_is_unpacked_exactly_once(spark, run_interrupted, victim):
    pages_df = make_feed_log(
        spark, 1, 3, [{"id": "a"}], "<html>", [7, {"id": "b"}]
    ).pages
    batches = [pages_df.filter("page = 1")], [pages_df.union(pages_df)]
    table = run_interrupted(ingest.unpack_pages, *batches, victim=victim)
    assert_rows_equal(
        table.read().select("page", "element_no", "id"), [(1, 1, "a"), (3, 2, "b")]
    )
    responses_df = table.side("responses").read().select("page", "reason")
    assert_rows_equal(responses_df, [(1, None), (2, "bad_body"), (3, None)])


def test_each_distinct_record_is_appended_exactly_once(run_interrupted, newest_first):
    table = run_interrupted(ingest.append_distinct_records, *newest_first)
    expected = [("a", "Late"), (None, None), ("a", "N"), ("b", "Left"), ("b", "N")]
    assert_rows_equal(table.read().select("id", "country"), expected)


@pytest.mark.parametrize("victim", ["", "/_recency"])
def test_late_record_does_not_overwrite_newer_record(
    run_interrupted, newest_first, victim
):
    table = run_interrupted(ingest.upsert_curated, *newest_first, victim=victim)
    actual_df = table.read().select("id", "country", "updated_at")
    assert_rows_equal(actual_df, [("a", "N", at(5, 12)), ("b", "N", at(6, 12))])
    assert_rows_equal(table.side("quarantine").read().select("name"), [("no id",)])


def test_stream_upserts_into_table_created_by_batch_job(
    spark, path, run_interrupted, newest_first
):
    existing = [
        {"id": "a", "country": "Newer", "updated_at": at(9)},
        {"id": "b", "country": "Old"},
    ]
    original_table = make_curated_table(spark, path, existing)
    table = run_interrupted(ingest.upsert_curated, *newest_first)
    assert table.read().dtypes == original_table.read().dtypes
    assert_rows_equal(
        table.read().select("id", "country"), [("a", "Newer"), ("b", "N")]
    )


@pytest.mark.parametrize(
    ("job", "memory"),
    [
        (ingest.upsert_curated, "recency"),
        (ingest.maintain_summary, "members"),
        (monitors.watch_quality, "seen"),
    ],
)
def test_single_record_adds_one_file_to_large_state_table(
    spark, run_interrupted, job, memory
):
    records_df = archive(
        spark, {d: [{"id": f"{d} {n}"} for n in range(20)] for d in range(1, 13)}
    )
    batches = [records_df.filter("record_id > 0")], [records_df.filter("record_id = 0")]
    files = run_interrupted(job, *batches).side(memory).read().inputFiles()
    assert len(files) > 10 and sum("_write=v1-" not in file for file in files) == 1


@pytest.mark.parametrize("victim", ["", "/_members"])
def test_group_change_decrements_old_group_exactly_once(
    run_interrupted, newest_first, victim
):
    table = run_interrupted(ingest.maintain_summary, *newest_first, victim=victim)
    assert_rows_equal(table.read(), [(None, "N", 2)])


def test_late_records_are_written_to_side_table(spark, run_interrupted):
    incoming = [
        {"id": "a"},
        {"landed_at": at(4, 13)},
        {"id": "late", "landed_at": at(6)},
    ]
    records_df = archive(spark, {4: incoming})
    table = run_interrupted(
        monitors.watch_quality, [records_df.filter("id = 'a'")], [records_df]
    )
    actual_df = table.read().select("window_start", "checked", "no_id", "late_count")
    assert_rows_equal(actual_df, [(at(4, 12), 2, 1, 1)])
    assert_rows_equal(table.side("late").read().select("id"), [("late",)])


def test_far_out_of_order_record_is_counted_exactly_once(run_interrupted, newest_first):
    table = run_interrupted(monitors.watch_quality, *newest_first, victim="/_seen")
    expected = [(at(4, 12), 2), (at(5, 12), 2), (at(6, 12), 1)]
    assert_rows_equal(table.read().select("window_start", "checked"), expected)


def test_page_can_arrive_before_its_run(spark, run_interrupted):
    feed_log = make_feed_log(spark, 1, 201, [{"id": "a"}], [{"id": "b"}])
    batches = [feed_log.runs.limit(0), feed_log.pages.filter("page = 2")], [
        feed_log.runs,
        feed_log.pages,
    ]
    table = run_interrupted(monitors.track_runs, *batches)
    assert_rows_equal(table.read(), [(1, 2, 2, "complete", at(1), march_date(1))])
