"""Tests for applying archived loads: side outputs, idempotent reruns and late-arriving loads."""

import pytest

from tests.support import (
    archive,
    assert_rows_equal,
    at,
    make_curated_table,
    march_date,
    to_sorted_tuples,
)
from tierlake.operators.merge import SchemaMismatchError
from tierlake.plans import loads, summarize
from tierlake.sources.tables import Table, read_table


def listing(key: str | None, country: str = "N", **fields) -> dict:
    return {"id": key, "country": country, **fields}


def test_strict_merge_skips_rejected_load_and_continues(spark, path):
    make_curated_table(spark, path, [listing("a", name="stored")])
    records_by_day = {
        4: [listing("a", name="x"), listing(" a", name="x"), listing("lost")],
        5: [listing("a", name="new"), listing("b", name="x"), listing("b", name="y")],
        6: [listing("b", name="x"), listing("b", name="z")],
    }
    outcomes, conflicts_df = loads.merge_loads_strictly(
        archive(spark, records_by_day), path
    )
    assert outcomes == {
        march_date(4): "failed",
        march_date(5): "merged",
        march_date(6): "failed",
    }
    assert_rows_equal(
        conflicts_df, [(march_date(4), "a", 2, 1), (march_date(6), "b", 2, 2)]
    )
    stored_df = read_table(spark, path).select("id", "name")
    assert_rows_equal(stored_df, [("a", "new"), ("b", "x"), ("b", "y")])


def test_strict_merge_rejects_source_with_missing_column(spark, path):
    with pytest.raises(SchemaMismatchError, match="phone"):
        loads.merge_loads_strictly(archive(spark, {}).drop("phone"), path)


def test_merge_with_repairs_quarantines_rows_without_id_once(spark, path):
    make_curated_table(
        spark, path, [listing("", name="stored"), listing("a"), listing("a", "")]
    )
    records_df = archive(spark, {4: [listing(" ", name="sent"), listing("b")]})
    for _ in range(2):
        table = loads.merge_with_repairs(records_df, path, at(5))
    assert_rows_equal(table.read().select("id", "country"), [("a", "N"), ("b", "N")])
    quarantined_df = table.side("quarantine").read().select("origin", "name")
    assert_rows_equal(quarantined_df, [("source", "sent"), ("stored", "stored")])


def test_late_replayed_load_does_not_overwrite_newer_data(spark, path):
    records_df = archive(
        spark, {4: [listing("a", "old"), listing("b")], 5: [listing("a", "new")]}
    )
    loads.replay_loads(records_df, path, first=march_date(5))
    table = loads.replay_loads(records_df, path)
    actual_df = table.read().select("id", "country", "updated_at")
    assert_rows_equal(actual_df, [("a", "new", at(5, 21)), ("b", "N", at(4, 21))])
    assert table.marks[loads.APPLIED_LOADS_KEY] == ["2024-03-04", "2024-03-05"]
    assert loads.replay_loads(records_df, path).version == table.version


def test_merge_changes_only_preserves_unchanged_timestamps_and_files(spark, path):
    before = make_curated_table(
        spark, path, [listing("a", "Same"), listing("b", "Left")]
    )
    records_df = archive(spark, {4: [listing("a", " Same"), listing("b", "Entered")]})
    after = loads.merge_changes_only(records_df, path, at(5))
    actual_df = after.read().select("country", "updated_at")
    assert_rows_equal(actual_df, [("Same", at(1)), ("Entered", at(5))])
    (unchanged_file,) = {*before.read().inputFiles()} & {*after.read().inputFiles()}
    assert "country=Same" in unchanged_file
    assert loads.merge_changes_only(records_df, path, at(6)).version == after.version


def test_listing_is_deleted_only_after_grace_period(spark, path):
    make_curated_table(
        spark, path, [listing(key) for key in ("gone", "skipped", "listed", None)]
    )
    records_by_day = {
        4: [listing("gone")],
        5: [listing("skipped")],
        6: [listing("listed")],
    }
    for _ in range(2):
        table = loads.sync_with_deletes(
            archive(spark, records_by_day), path, grace_loads=2
        )
    assert_rows_equal(table.read().select("id"), [("listed",), ("skipped",)])
    assert_rows_equal(table.side("deleted").read().select("id"), [("gone",), (None,)])


@pytest.fixture
def moving(spark):
    """Return an archive of two listings that change country: "a" goes N -> S -> N and "b" goes E -> S."""
    records_by_day = {
        4: [listing("a", "N"), listing("b", "E")],
        5: [listing("a", "S")],
        7: [listing("a", "N"), listing("b", "S")],
    }
    return archive(spark, records_by_day)


def test_incremental_and_repeated_loads_match_full_recompute(moving, lake, path):
    for last_day in (4, 5, 5, 7):
        summary = summarize.apply_loads_to_summary(moving, path, march_date(last_day))
    assert_rows_equal(summary.read(), [(None, "N", 1), (None, "S", 1)])
    full_summary = summarize.apply_loads_to_summary(moving, lake.summary)
    assert_rows_equal(
        summary.side("moves").read(),
        to_sorted_tuples(full_summary.side("moves").read()),
    )


@pytest.mark.parametrize("order", [(7, 4, 5), (4, 7, 5), (5, 4)])
def test_out_of_order_loads_match_full_recompute(moving, lake, path, order):
    for day in order:
        summary = summarize.apply_loads_to_summary(
            moving.filter(f"day(load_date) = {day}"), path
        )
    in_order_summary = summarize.apply_loads_to_summary(
        moving, lake.summary, march_date(max(order))
    )
    assert_rows_equal(summary.read(), to_sorted_tuples(in_order_summary.read()))
    assert summary.read().groupBy().sum().first()[0] == 2


def test_small_load_does_not_rewrite_members_files(spark, path):
    records_df = archive(
        spark, {4: [listing(f"k{n}") for n in range(300)], 5: [listing("k1", "S")]}
    )
    files_before, files_after = (
        set(
            summarize.apply_loads_to_summary(records_df, path, load_date)
            .side("members")
            .read()
            .inputFiles()
        )
        for load_date in (march_date(4), march_date(5))
    )
    assert (
        len(files_before) > 10
        and len(files_after - files_before) == 1
        and files_before < files_after
    )


def test_interrupted_summary_update_completes_on_rerun(
    spark, moving, path, stop_before_writing
):
    summarize.apply_loads_to_summary(moving, path, march_date(4))
    with stop_before_writing(f"{path}/_members"):
        summarize.apply_loads_to_summary(moving, path, march_date(5))
    summarize.apply_loads_to_summary(moving, path)
    assert_rows_equal(read_table(spark, path), [(None, "N", 1), (None, "S", 1)])
    assert Table.open(spark, path).side("moves").read().count() == 7


def test_snapshot_rerun_overwrites_only_its_date_partition(moving, path):
    before = summarize.snapshot_daily_counts(moving, path)
    after = summarize.snapshot_daily_counts(moving, path, march_date(7))
    assert_rows_equal(after.read(), to_sorted_tuples(before.read()))
    (replaced_file,) = {*before.read().inputFiles()} - {*after.read().inputFiles()}
    assert "load_date=2024-03-07" in replaced_file
